"""Mixing sources to target weights, with Spark expressions only.

The words of each source are packed end to end into blocks of fixed length.  A source's
target decides how many output slots it fills; every slot draws its output shard at
random, so the sources' counts in a shard are a multinomial draw while their totals stay
exact.  Slot numbers pass through a pseudorandom permutation of the source's block numbers,
one permutation for each time through the source, and slots join blocks by number.  All draws
are hashes of fixed numbers, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campusflow.llm.storage import small, stored
from campusflow.llm.words import WORD

SPACES = r"[\x20\x09-\x0D]*"
ROUNDS = 6
SLOTS_PER_SHARD = 8192
ROWS_PER_GROUP = 500
SLOTS_PER_ROW = 4096
SLOTS_PER_TASK = 1 << 18


def permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..n-1: each round swaps pairs that sum to a drawn number, or leaves them."""
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), n) - x, n)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), index, swap)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, number, source_size, target) from (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn.  They divide ``share`` times all words
    by weight; a target stops at ``most`` times its source's size and the rest is divided among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    listed = (sizes.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(most)))
    # in order of cap per weight: what a unit of weight gets if all sources before are at their cap
    whole = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    unit = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = listed.withColumn("unit", unit).withColumn("place", F.row_number().over(whole))
    free = F.when(F.col("cap") >= F.col("unit") * F.col("weight"), F.col("place"))
    level = F.min_by("unit", free).over(everything)
    return levels.withColumn("level", level).select(
        "source", "number", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mixed(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          block: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(sized documents, placed pieces).

    The first has doc_id, source, size in words, the source's size and target, and ``number``/``offset``, the
    document's place among its source's words.  The second has a row for each piece of a document in each slot
    that takes it: doc_id, number, offset, block, start and words within the document, shard, and slot (order within the shard).
    No piece is taken more often than ``most`` (a whole number) times.  Null texts have no words; documents without
    words are never placed.  Repeated rows are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", size.alias("size")))
    sources = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                     .withColumn("blocks", F.ceil(F.col("source_size") / block))
                     .withColumn("slots", F.when(F.col("source_size") > 0, F.round(
                         F.col("target") / F.col("source_size") * F.col("blocks"))).otherwise(0).cast("long")))
    groups = max(1, sized.count() // ROWS_PER_GROUP)
    known = (sized.withColumnRenamed("source", "name")
             .join(small(sources, 200), F.col("name").eqNullSafe(F.col("source")))
             .select("doc_id", "source", "size", "source_size", "target", "number",
                     F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)).alias("group")))
    # running totals: over the groups of a source, then within each group
    totals = known.groupBy("number", "group").agg(F.sum("size").alias("words"))
    totals = totals.select("number", "group", (F.sum("words").over(Window.partitionBy("number").orderBy("group")) - F.col("words")).alias("base"))
    inside = Window.partitionBy("number", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(known.withColumn("ahead", F.sum("size").over(inside) - F.col("size")).join(totals, ["number", "group"])
                    .withColumn("offset", F.col("base") + F.col("ahead")).drop("group", "base", "ahead"))

    slots = sources.agg(F.sum("slots")).first()[0] or 0
    shards, parts = F.lit(max(1, slots // SLOTS_PER_SHARD)), max(1, slots // SLOTS_PER_TASK)
    rows = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW)))
    spread = (sources.where("slots > 0").select("number", "blocks", "slots", rows.alias("row"))
              .repartition(parts, F.col("number"), F.col("row")))  # with a number, or Spark merges these few rows before they become many
    first = F.col("row") * SLOTS_PER_ROW
    slots = spread.select("number", "blocks", F.explode(
        F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("slots")) - 1)).alias("index"))
    key = F.xxhash64(F.lit(seed), "number", F.floor(F.col("index") / F.col("blocks")))
    draw = lambda what: F.xxhash64(F.lit(seed), F.lit(what), "number", "index")
    slots = slots.select("number", permuted(F.col("index") % F.col("blocks"), F.col("blocks"), key).alias("block"),
                         F.pmod(draw("shard"), shards).alias("shard"), draw("slot").alias("slot"))

    start, stop = F.col("offset"), F.col("offset") + F.col("size")
    numbers = F.sequence(F.floor(start / block), F.floor((stop - 1) / block))
    pieces = placed.where("size > 0").select("doc_id", "number", "offset", "size", F.explode(numbers).alias("block"))
    begin = F.greatest(F.col("block") * block, start)
    pieces = pieces.select("doc_id", "number", "offset", "block", (begin - start).alias("start"),
                           (F.least((F.col("block") + 1) * block, stop) - begin).alias("words"))
    # the planner takes the slots for as few as the sources they come from, and would broadcast them
    return placed, pieces.join(slots.hint("merge"), ["number", "block"])


def mixed_texts(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 256) -> DataFrame:
    """The mix itself: (shard, slot, doc_id, source, start, text), a row for each piece of a document in a slot.

    Sorted by slot, doc_id and start, a shard's rows are its training text.  A piece keeps the white space behind
    its words.  Rows without a doc_id, or with a repeated one, are told apart by source and text.
    """
    documents = documents.select("doc_id", "source", "text", F.struct("doc_id", "source", F.xxhash64("text").alias("hash")).alias("key"))
    placed, pieces = mixed(documents.withColumn("doc_id", F.col("key")), weights, share, most, block)
    if placed.groupBy("doc_id").count().where("count > 1").limit(1).count():  # equal rows: one holds the text of all their places
        documents = documents.dropDuplicates(["key"])
    places = pieces.groupBy(F.col("doc_id").alias("placed_key")).agg(
        F.collect_list(F.struct("shard", "slot", "start", "words")).alias("places"))
    words = F.regexp_extract_all("text", F.lit(WORD + SPACES), F.lit(0))
    cut = lambda words: F.transform("places", lambda p: F.struct(
        p["shard"].alias("shard"), p["slot"].alias("slot"), p["start"].alias("start"),
        F.array_join(F.slice(words, (p["start"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    return (documents
            .join(places.hint("merge"), F.col("key") == F.col("placed_key"))
            .select("doc_id", "source", F.explode(F.flatten(F.transform(F.array(words), cut))).alias("piece"))
            .select("piece.shard", "piece.slot", "doc_id", "source", "piece.start", "piece.text"))


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    sized, pieces = mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = pieces.groupBy("number", "offset").agg(F.sum("words").alias("taken"))
    full = sized.where("size > 0").join(taken, ["number", "offset"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return full.select(*columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")).union(
        sized.where("size = 0").select(*columns, F.lit(0).cast("long")))
