"""Repeated passages across whole texts, found as paths of a de Bruijn graph and cut out.

Every run of ``length`` consecutive words is an edge of the graph.  Edges are dealt
to buckets by hash; a bucket finds the edges that occur more than once and, for each
occurrence, an earlier one.  Repeated edges are plain rows from then on: neighbours whose
sources advance with them are one nonbranching path, which Spark compacts to one span with one
source.  A span of several edges is proven by its coordinates: each edge matched on
its own, at the same offset.  A span of a single edge has no such witness, so its
words are compared with those of its source before it counts.

To their buckets, edges travel as packed columns, one row for each block of texts and bucket.  Within a
block only the first occurrence travels, so however common a passage is, a
bucket gets it once from each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.storage import small, stored
from campusflow.llm.words import WORD, Words, blocks

LENGTH = 20
BLOCK_BYTES = 3 << 20
EDGES_PER_BUCKET = 800_000
HASH_BYTES = 6
EDGE = (("hash", np.uint64, HASH_BYTES), ("doc", np.int64, 8), ("pos", np.uint32, 4))
MATCH = (("doc", np.int64, 8), ("pos", np.uint32, 4), ("source", np.int64, 8), ("source_pos", np.uint32, 4))


def _pack(columns: dict[str, np.ndarray], layout: tuple) -> bytes:
    """Columns as bytes, equal places of all values together: what is zero or alike then compresses.
    ``doc`` is written as steps from row to row."""
    out = []
    for name, kind, size in layout:
        values = columns[name].astype(kind)
        values = np.diff(values, prepend=kind(0)) if name == "doc" else values
        out.append(values.view(np.uint8).reshape(len(values), -1)[:, :size].T.tobytes())
    return b"".join(out)


def _unpack(data: bytes, layout: tuple) -> dict[str, np.ndarray]:
    rows = len(data) // sum(size for _, _, size in layout)
    out, at = {}, 0
    for name, kind, size in layout:
        full = np.zeros((rows, np.dtype(kind).itemsize), np.uint8)
        full[:, :size] = np.frombuffer(data, np.uint8, rows * size, at).reshape(size, rows).T
        values = full.reshape(-1).view(kind)
        out[name] = np.cumsum(values, dtype=kind) if name == "doc" else values
        at += rows * size
    return out


def _gather(bodies: list[bytes], layout: tuple) -> dict[str, np.ndarray]:
    parts = [_unpack(b, layout) for b in bodies]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, kind) for name, kind, _ in layout}


def _repeats(edge: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(occurrence, source) of every edge that also starts earlier: in a smaller document, or further ahead.

    The source is the last occurrence ahead in the same document, so that it advances along
    a passage that repeats itself, else the first occurrence of all.
    """
    order = np.lexsort((edge["pos"], edge["doc"], edge["hash"]))
    h, doc, pos = (edge[k][order] for k in ("hash", "doc", "pos"))
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.flatnonzero((doc != doc[first]) | (pos != pos[first]))
    ahead = np.where((doc[later] == doc[later - 1]) & (pos[later] != pos[later - 1]) & ~new[later], later - 1, first[later])
    return order[later], order[ahead]


def _matches(edge: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Every repeated edge with its source, in the order of documents and places."""
    later, ahead = _repeats(edge)
    order = np.lexsort((edge["pos"][later], edge["doc"][later]))
    later, ahead = later[order], ahead[order]
    return {"doc": edge["doc"][later], "pos": edge["pos"][later], "source": edge["doc"][ahead], "source_pos": edge["pos"][ahead]}


def compacted(matches: DataFrame) -> DataFrame:
    """Nonbranching paths of ``matches`` (doc_id, pos, source_id, source_pos): neighbouring edges whose sources are neighbours too.

    Such edges lie equally far from their sources, so a path is a run of places without a gap among those.
    ``edges`` counts them; an edge given twice counts once.
    """
    away = ["doc_id", "source_id", "shift"]
    place = F.dense_rank().over(Window.partitionBy(*away).orderBy("pos"))
    return (matches.withColumn("shift", F.col("pos") - F.col("source_pos")).withColumn("path", F.col("pos") - place)
            .groupBy(*away, "path").agg(F.min("pos").alias("start"), (F.max("pos") - F.min("pos") + 1).alias("edges"))
            .select("doc_id", "start", "edges", "source_id", (F.col("start") - F.col("shift")).alias("source_start")))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, edges, source_id, source_start): passages that also start earlier, counted in words.

    A span covers ``edges + length - 1`` words.  Earlier means in a smaller doc_id, or in the
    same document further ahead.  ``documents`` has doc_id (long) and text; null ids and null or short texts
    have no spans, and rows repeated with the same doc_id are the same place, not sources of each other.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, total // 6 // EDGES_PER_BUCKET)
    dealt_schema = pa.schema([("bucket", pa.int32()), ("matched", pa.bool_()), ("body", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=BLOCK_BYTES):
            batch = batch.sort_by("doc_id") if hasattr(batch, "sort_by") else batch
            words = Words(batch.column("text"))
            at, hashes = words.windows(length)
            row = words.row()[at]
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
            edge = {"hash": hashes, "doc": doc, "pos": at - words.first[row]}
            _, first = np.unique(hashes, return_index=True)
            first.sort()
            bucket = ((hashes[first] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, bucket = first[order], bucket[order]
            out = [(int(bucket[part[0]]), False, _pack({k: v[first[part]] for k, v in edge.items()}, EDGE))
                   for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(bucket)) + 1) if len(part)]
            # what repeats within the block is settled here and rides along to any bucket
            known = _matches(edge)
            if len(known["doc"]):
                out.append((int(known["doc"][0] % buckets), True, _pack(known, MATCH)))
            yield pa.RecordBatch.from_pylist([dict(zip(dealt_schema.names, row)) for row in out], dealt_schema)

    def resolve(table: pa.Table) -> pa.Table:
        bodies = {known: [r["body"] for r in table.to_pylist() if r["matched"] is known] for known in (True, False)}
        found = [_matches(_gather(bodies[False], EDGE)), _gather(bodies[True], MATCH)]
        return pa.table({to: np.concatenate([f[name].astype(np.int64) for f in found])
                         for to, name in zip(("doc_id", "pos", "source_id", "source_pos"), ("doc", "pos", "source", "source_pos"))})

    matches = (texts.mapInArrow(deal, "bucket int, matched boolean, body binary").groupBy("bucket")
               .applyInArrow(resolve, "doc_id long, pos long, source_id long, source_pos long"))
    spans = stored(compacted(matches))
    return proven(documents, spans, length)


def proven(documents: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """``spans`` without those of a single edge whose words differ from their source's."""
    single = spans.where("edges = 1")
    asked = stored(single.select("doc_id", F.col("start").alias("place"))
                   .union(single.select("source_id", "source_start"))
                   .groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_set("place").alias("places")))
    rows, places = asked.agg(F.count("*"), F.sum(F.size("places"))).first()

    @F.pandas_udf("array<struct<place long, words string>>")
    def passages(texts: pd.Series, asked: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, asked):
            words = Words(pa.array([text], pa.string()))
            data = words.data.tobytes()
            run = lambda at: b" ".join(data[a:b] for a, b in zip(words.start[at:at + length], words.end[at:at + length]))
            out.append([{"place": int(at), "words": xxhash.xxh3_128_hexdigest(run(at))} for at in places])
        return pd.Series(out)

    read = stored(documents.select("doc_id", "text")
                  .join(small(asked, 16 + 8 * (places or 0) // max(rows, 1)), F.col("doc_id") == F.col("asked_id"))
                  .select("doc_id", F.explode(passages("text", "places")).alias("read"))
                  .select("doc_id", "read.*").groupBy("doc_id", "place").agg(F.min("words").alias("words")))
    here = read.toDF("doc_id", "start", "words")
    there = read.toDF("source_id", "source_start", "source_words")
    same = (single.join(here, ["doc_id", "start"]).join(there, ["source_id", "source_start"])
            .where("words = source_words").select(spans.columns))
    return spans.where("edges > 1").union(same)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with every word cut from ``text`` that a repeated passage covers, and ``removed_words`` added.

    Texts without repeats stay as they are, to the byte; a null text stays null.  Cutting leaves the white space
    around the kept words.  All other columns stay, also one named ``removed_words``, which is replaced.
    """
    cuts = stored(repeated_spans(documents, length).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("edges") + length - 1).alias("stop")))).alias("cuts")))
    rows, spans = cuts.agg(F.count("*"), F.sum(F.size("cuts"))).first()
    joined = (documents.select(F.struct("*").alias("row"))
              .join(small(cuts, 16 + 16 * (spans or 0) // max(rows, 1)), F.col("row.doc_id") == F.col("cut_id"), "left"))
    cut = F.pandas_udf(_cut, "text string, removed long")
    # only texts with something to cut go through Python
    whole = joined.where("cuts is null").select("row", F.col("row.text").alias("kept"), F.lit(0).cast("long").alias("removed"))
    parts = (joined.where("cuts is not null").withColumn("cut", cut("row.text", "cuts"))
             .select("row", F.col("cut.text").alias("kept"), F.col("cut.removed").alias("removed")))
    return whole.union(parts).select(
        *(F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "removed_words"),
        F.col("removed").alias("removed_words"))


def _cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    """Each text without the words of its spans (start, stop), and how many went."""
    out = []
    for text, spans in zip(texts, cuts):
        words = Words(pa.array([text], pa.string()))
        data, kept, removed, done, at = words.data.tobytes()[:-1], [], 0, 0, 0
        for span in spans:
            start, stop = max(span["start"], done), span["stop"]
            if stop > start:
                kept.append(data[at:words.start[start]])
                removed += stop - start
                done, at = stop, words.end[stop - 1]
        out.append((None if text is None else b"".join([*kept, data[at:]]).decode(), removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = without_repeats(documents)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    return kept.select("doc_id", (F.size(words) + F.col("removed_words")).alias("n_words"),
                       F.col("removed_words").alias("n_removed"), F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
