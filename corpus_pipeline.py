"""From raw documents to a training mix, in five stages.

Every stage reads what the one before wrote.  All but the last return the columns of
``documents``; the last returns the pieces of text that fill the output shards.
Texts go to Python 1,000 at a time: Spark counts rows, and texts may be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.decontaminate import contaminated
from campusflow.llm.mixing import mixed_texts
from campusflow.llm.simhash import near_duplicates
from campusflow.llm.storage import small, stored
from campusflow.llm.substrings import without_repeats
from campusflow.llm.toxicity import THRESHOLD, toxicity


def short_batches(spark: SparkSession) -> None:
    """Bound what a task holds of the texts on their way to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    return docs.join(small(stored(ids.select("doc_id").distinct()), 16), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not rejected as toxic."""
    short_batches(spark)
    found = toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, found.where(F.col("toxic") >= THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once; rows without a doc_id stay."""
    short_batches(spark)
    # rows that share a doc_id are told apart by their text
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = stored(near_duplicates(docs.select(key.alias("key"), "text"), id_column="key"))
    if found.where("key is not null").groupBy("key").count().where("count > 1").limit(1).count():
        docs = docs.where("doc_id is null").union(docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))
    copies = stored(found.where("key != component_id").select("key").distinct())
    return docs.withColumn("_key", key).join(small(copies, 24), F.col("_key") == F.col("key"), "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages cut out that also stand in an earlier one."""
    short_batches(spark)
    kept = without_repeats(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_words") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    short_batches(spark)
    return without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix of what is left, by source weights."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
