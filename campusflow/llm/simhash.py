"""Near-duplicate texts by SimHash fingerprints and the pigeonring filter.

A fingerprint has 64 bits; each is the majority among the hashes of the text's
shingles.  Two fingerprints that differ in at most ``distance`` bits link.  To
find the links without comparing everything, the 64 bits are cut into
``distance + 1`` segments in a ring.  Some segment then starts a chain in which
the first l segments together differ in at most l * distance / segments bits, for
every l: the first segment is equal and the second differs in one bit at most.
Those two segments are the join key; longer chains prune what the join finds
before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from campusflow.llm.components import connected_components
from campusflow.llm.storage import stored
from campusflow.llm.words import Words, blocks

SEED = 42
PROBED_PER_TASK = 20_000


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    ends = ends[shingle - 1:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b - 1], SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every whole text, A-Z in lower case; a null text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"), lower=True)
            data = words.data.tobytes()
            spans = list(zip(words.start.tolist(), words.end.tolist()))
            prints = [fingerprint([data[a:b] for a, b in spans[i:j]], shingle)
                      for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", documents.schema[id_column].dataType), T.StructField("fingerprint", T.LongType())])
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(work, schema)


def _differ(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join every two distinct fingerprints within ``distance`` bits, directly or through others.

    Fingerprints that share a key and lie within the distance of the key's smallest
    one are joined through it, not with each other, so a large group of near
    copies gives about one link each.
    """
    parts = distance + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(parts)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    distinct = prints.select("fingerprint").distinct()
    flips = [[0, *((1 << b) - (1 << 64) * (b == 63) for b in range(cuts[j % parts], cuts[j % parts + 1]))] for j in range(1, parts + 1)]
    key = lambda c, i: c.bitwiseAND(F.lit(masks[i] | masks[(i + 1) % parts]))
    fp = F.col("fingerprint")
    index = distinct.select(fp.alias("a"), F.posexplode(F.array(*(key(fp, i) for i in range(parts)))).alias("start", "key"))
    index = index.withColumn("hub", F.min("a").over(Window.partitionBy("start", "key")))
    # a row becomes up to 70: with a number of partitions, Spark does not merge them before that
    tasks = max(1, distinct.count() // PROBED_PER_TASK)
    probe = distinct.repartition(tasks, "fingerprint").select(fp.alias("b"), F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), key(fp.bitwiseXOR(F.lit(flip)), i).alias("key"))
        for i in range(parts) for flip in flips[i]))).alias("to")).select("b", "to.*")
    a, b, hub = F.col("a"), F.col("b"), F.col("hub")
    chain = F.lit(False)
    for i in range(parts):
        fits, mask = F.lit(True), 0
        for length in range(parts - 1):
            mask |= masks[(i + length) % parts]
            if length > 1:
                fits &= F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask))) <= (length + 1) * distance // parts
        chain |= (F.col("start") == i) & fits
    # the planner does not count the rows that explode makes, and might broadcast them
    return (index.join(probe.hint("merge"), ["start", "key"])
            .where((a != b) & chain & (_differ(a, b) <= distance)
                   & ((a == hub) | (_differ(a, hub) > distance) | (_differ(b, hub) > distance)))
            .select("a", "b"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable by links.

    Texts without words have fingerprint 0 and link like any other.  A text shorter
    than a shingle is one shingle.  Repeated rows stay and share a component; a null
    id stays null and never names a component that holds another id.  An empty table gives no rows.
    """
    prints = stored(fingerprints(documents, shingle, id_column, text_column))
    roots = connected_components(links(prints, distance))
    groups = (prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
              .join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest"))
    smallest = groups.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = groups.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hex) and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
