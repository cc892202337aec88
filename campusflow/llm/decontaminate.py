"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and the units behind numbers turn into typed
placeholders (one for all words of a name), other words lose case and punctuation.  The first word of a sentence may be a name or
just begin it, so texts are read both ways, and a third time word for word, which also finds
short questions and those made up of names and numbers.  Windows of the same reading join by hash.
Along each alignment of an item with a document, placeholders filled alike in the item must be
filled alike in the document; otherwise it is another text of the same form.  Different values may become equal.
Words added or left out shift the alignment, so alignments near each other count together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.storage import small, stored
from campusflow.llm.words import Words, blocks, mix, run_hashes

LENGTH = 8
SHARE = 0.5
NEAR = 32  # words by which the pieces of one item may be shifted against each other
MOST_SENT = 2_000_000
BLOCK_BYTES = 1 << 20
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*")
MEASURED = re.compile(rf"({NUMBER.pattern})-?([^\W\d]+|%)")
UNITS = frozenset("mm cm m km in ft mi g kg mg lb oz t ml cl l s min h hour hours day days week weeks month months year years "
                  "minute minutes second seconds % percent euro euros dollar dollars cent cents kmh mph w kw v a hz".split())
#: Words that often begin a sentence and are no names, in English, German, Spanish and French.
COMMON = frozenset("""
    a about after all also although an and another any are as at because before both but by can could did do does during each
    either every few first for from given had has have he her here his how however i if in into is it its let many more most my
    no not now of on once one only or our over she should since so some such than that the their then there these they this
    those though to two under until was we were what when where which while who whom whose why with would you your
    aber alle als am auch auf aus bei da das dem den der die dies diese dieser ein eine einer er es für im ist kann man mit nach
    nicht sie sind und von vor wann warum was welche welcher welches wenn wer wie wir wo zu
    al como con cuando cuál cuáles cuánto cuántos cuántas cómo de del donde dónde el ella en entre es esta este la las lo los para
    pero por qué quién se si sin son su un una y
    au aux avec ce ces cette combien comment dans des du elle est et il ils le les mais ne nous où par pour pourquoi quand que quel
    quelle quelles quels qui sur une vous à""".split())
EDGES = ".,;:!?\"'()[]{}<>*-_"
PLAIN, NUM, UNIT, NAME, MEASURE = range(5)  # a measure is a number with its unit attached
BEGINNINGS, NAMES, LITERAL = range(3)  # readings: uncommon first words of sentences just begin them, or are names; no slots at all
MARKS = mix(np.arange(5, dtype=np.uint64) + np.uint64(1))


def _word(raw: bytes) -> tuple[int, int, bool, bool, bool, bool]:
    """(hash without case and punctuation, kind but for names, capitalised, common, ends a sentence, ends in a mark) of one word."""
    text = raw.decode()
    core = text.strip(EDGES) or text
    lower = core.lower()
    measured = MEASURED.fullmatch(lower)
    kind = (NUM if NUMBER.fullmatch(core) else MEASURE if measured and measured[2] in UNITS else UNIT if lower in UNITS else PLAIN)
    return (xxhash.xxh64_intdigest(lower), kind, core[0].isupper() and not core[1:].isupper(), lower in COMMON,
            text[-1] in ".!?:", text[-1] in EDGES)


class Facts:
    """What is known of each word of some texts."""

    def __init__(self, texts: pa.Array, known: dict[bytes, tuple]):
        self.words = words = Words(texts)
        self.bytes = words.data.tobytes()
        _, one, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(known) > 100_000:
            known.clear()
        facts = []
        for a, b in zip(words.start[one].tolist(), words.end[one].tolist()):
            raw = self.bytes[a:b]
            facts.append(known.get(raw) or known.setdefault(raw, _word(raw)))
        columns = list(zip(*facts)) or [()] * 6
        self.core, kind, self.capital, self.common, ends, marked = (
            np.array(c, t)[which] for c, t in zip(columns, (np.uint64, np.int8, bool, bool, bool, bool)))
        self.begins = np.ones(len(words), bool)  # a sentence
        self.begins[1:] = ends[:-1] | (words.data[words.start[1:] - 1] == 10)
        self.begins[words.first[:-1][np.diff(words.first) > 0]] = True
        self.follows = ~self.begins  # the word before, without a mark between
        self.follows[1:] &= ~marked[:-1]
        counted = np.zeros(len(words), bool)
        counted[1:] = kind[:-1] == NUM
        self.kind = np.where((kind == UNIT) & ~counted, PLAIN, kind)
        self.row = words.row()


class Template:
    """One reading of some texts: for each part, the word it stands at, a hash and a kind of slot."""

    def __init__(self, facts: Facts, reading: int):
        self.facts = facts
        if reading == LITERAL:
            self.word, self.hashes = np.arange(len(facts.words)), facts.core
            self.second, self.kind = np.zeros(len(self.word), bool), np.zeros(len(self.word), np.int8)
            return
        named = ~facts.begins | (~facts.common if reading == NAMES else False)
        kind = np.where((facts.kind == PLAIN) & facts.capital & named, NAME, facts.kind)
        parts = np.where(kind == MEASURE, 2, 1)
        parts[1:][(kind[1:] == NAME) & (kind[:-1] == NAME) & facts.follows[1:]] = 0
        self.word = np.repeat(np.arange(len(kind)), parts)
        self.second = np.diff(self.word, prepend=-1) == 0  # the unit of a measure
        self.kind = kind[self.word]
        self.kind = np.where(self.kind == MEASURE, np.where(self.second, UNIT, NUM), self.kind)
        self.hashes = np.where(self.kind == PLAIN, facts.core[self.word], MARKS[self.kind])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The first part and a hash of each run of ``length`` parts of one text, at least half of them plain."""
        row = self.facts.row[self.word]
        at = np.flatnonzero(~self.second[:max(0, len(row) - length + 1)])
        filled = np.concatenate([[0], np.cumsum(self.kind != PLAIN)])
        at = at[(row[at] == row[at + length - 1]) & (filled[at + length] - filled[at] <= length // 2)]
        return at, run_hashes(self.hashes, at, at + length)

    def slots(self, at: int, length: int) -> list[str]:
        """What fills the placeholders among ``length`` parts."""
        return [self._filling(at + i) for i in np.flatnonzero(self.kind[at:at + length]).tolist()]

    def _filling(self, part: int) -> str:
        words, word = self.facts.words, self.word[part]
        after = self.word[part + 1] if part + 1 < len(self.word) else len(words)
        text = self.facts.bytes[words.start[word]:words.end[max(word, after - 1)]].decode().strip(EDGES).lower()
        return MEASURED.fullmatch(text)[1 + self.second[part]] if self.facts.kind[word] == MEASURE else text


def template_windows(texts: DataFrame, length: int, wanted: np.ndarray | None = None, short: Sequence[int] | None = None) -> DataFrame:
    """(id, reading, length, place, hash, windows, slots) of each run of ``length`` template parts, at least half of them plain.

    ``windows`` is how many the text has in that reading.  With ``wanted`` (sorted hashes), only those windows are returned.
    The literal reading also has windows of the ``short`` lengths; by default, one of its own length for each shorter text.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple] = {}
        readings = [(BEGINNINGS, length), (NAMES, length), *((LITERAL, n) for n in (range(1, length) if short is None else short)), (LITERAL, length)]
        for batch in blocks(batches, limit=BLOCK_BYTES):
            facts = Facts(batch.column("text"), known)
            sizes = np.diff(facts.words.first)
            for reading, size in readings:
                made = Template(facts, reading)
                at, hashes = made.windows(size)
                row = facts.row[made.word[at]]
                if short is None and size < length:
                    whole = sizes[row] == size
                    at, hashes, row = at[whole], hashes[whole], row[whole]
                count = np.bincount(row, minlength=batch.num_rows)
                if wanted is not None:
                    fits = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes if len(wanted) else np.zeros(len(at), bool)
                    at, hashes, row = at[fits], hashes[fits], row[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(np.full(len(at), reading), pa.int32()), pa.array(np.full(len(at), size), pa.int32()),
                     pa.array(made.word[at] - facts.words.first[row], pa.int64()), pa.array(hashes.view(np.int64)),
                     pa.array(count[row], pa.int64()), pa.array([made.slots(i, size) for i in at.tolist()], pa.list_(pa.string()))],
                    ["id", "reading", "length", "place", "hash", "windows", "slots"])
                del made, at, hashes, row  # one reading at a time

    schema = T.StructType([texts.schema["id"], *T._parse_datatype_string(
        "reading int, length int, place long, hash long, windows long, slots array<string>").fields])
    return texts.mapInArrow(work, schema)


def _agree(pairs: Column) -> Column:
    """Whether each value of an item's slots has one value in the document."""
    return F.size(F.array_distinct(pairs["asked"])) == F.size(pairs)


def _with_run(held: Column, run: Column) -> Column:
    """The windows and slots held so far, with those of another alignment if its slots agree."""
    pairs = F.array_union(held["pairs"], run["pairs"])
    return F.when(_agree(pairs), F.struct(F.array_union(held["places"], run["places"]).alias("places"), pairs.alias("pairs"))).otherwise(held)


def contaminated(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, share, start): items of which a document holds at least ``share`` of the windows in one piece.

    ``start`` is the word where the item would begin.  Items shorter than a window are found where all their words
    stand in a row, whatever the case and punctuation; a single word is an item too.  Null texts hold nothing, repeated rows count once, and empty tables give no rows.
    """
    items = stored(template_windows(benchmark.select(F.col("item_id").alias("id"), "text"), length))
    hashes = items.select("hash").distinct()
    wanted = None
    if hashes.count() <= MOST_SENT:  # beyond, all windows of the documents go to the join
        wanted = np.sort(hashes.toArrow().column(0).to_numpy().view(np.uint64))
    short = [r.length for r in items.where(F.col("length") < length).select("length").distinct().collect()]
    found = template_windows(documents.select(F.col("doc_id").alias("id"), "text"), length, wanted, short)
    items = items.select(F.col("id").alias("item_id"), "reading", "length", F.col("place").alias("item_place"), "hash",
                         F.col("windows").alias("item_windows"), F.col("slots").alias("item_slots"))
    aligned = found.join(small(items, 200), ["hash", "reading", "length"]).groupBy(
        F.col("id").alias("doc_id"), "item_id", "reading", "item_windows", (F.col("place") - F.col("item_place")).alias("start"))
    runs = aligned.agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(
        F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("said"))))).alias("pairs")).where(_agree(F.col("pairs")))
    near = Window.partitionBy("doc_id", "item_id", "reading").orderBy("start").rangeBetween(-NEAR, NEAR)
    longest_first = F.sort_array(F.collect_list(F.struct((-F.size("places")).alias("size"), "start", "places", "pairs")).over(near))
    joined = runs.withColumn("near", longest_first).withColumn("all", F.aggregate("near", F.struct("places", "pairs"), _with_run))
    first = F.struct(-F.col("share"), F.array_min("places"), "start")
    return (joined.withColumn("share", F.size("all.places") / F.col("item_windows")).where(F.col("share") >= share)
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min_by("start", first).alias("start")))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
