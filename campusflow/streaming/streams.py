"""Structured Streaming versions of the answer, registration and sales loads.

All streams read appended files of a raw log and run with a checkpoint
folder, so a restart resumes from the last committed micro-batch.

* Clean rows go to Spark's file sink, whose commit log makes each batch
  visible exactly once.
* Aggregates are kept as per-batch partial results: each micro-batch
  writes its partial counts to its own folder (``batch=<id>``) with
  overwrite, so a batch replayed after a failure replaces itself instead of
  counting twice.  The final result merges the partials with one grouped
  aggregate.  Exact distinct counts work this way, which streaming
  aggregation state cannot give.
* Cart-to-payment matching is a stream-stream join bounded by event-time
  watermarks, so each side keeps only 48 hours of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.plans import clean


def read_stream(spark: SparkSession, folder: str, name: str, like: DataFrame,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw log ``name`` in ``folder``: the file or the folder of part files ``name.parquet``.

    New part files dropped into the log's folder are picked up by the next
    micro-batch; the schema is the one of the batch table.
    """
    reader = spark.readStream.schema(like.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{name}.parque[t]")  # a pattern may name a file, a plain path only a folder


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_answers(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Clean answers appended to a table partitioned by dt, dn, exactly once."""
    query = (clean.answers(stream).writeStream.format("parquet")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .option("compression", "zstd")
             .partitionBy("dt", "dn").outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def write_partials(stream: DataFrame, partial_fn, partials_path: str, checkpoint: str) -> None:
    """Write ``partial_fn(batch)`` of every micro-batch to its own batch folder."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (partial_fn(batch).write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{partials_path}/batch={batch_id}"))
    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def read_partials(spark: SparkSession, partials_path: str) -> DataFrame:
    return spark.read.parquet(partials_path).drop("batch")


def paper_stats_partial(batch: DataFrame) -> DataFrame:
    s = C.round_score("score")
    return (batch.groupBy("paperviewid", "dn")
            .agg(F.count(F.lit(1)).alias("answers"), F.count(s).alias("scored"),
                 F.sum(s).alias("sum_score"), F.max(s).alias("max_score")))


def paper_stats_final(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("paperviewid", "dn")
            .agg(F.sum("answers").alias("answers"), F.sum("scored").alias("scored"),
                 F.sum("sum_score").cast("decimal(20,1)").alias("sum_score"),
                 F.max("max_score").cast("decimal(10,1)").alias("max_score"))
            .withColumn("avg_score", (F.col("sum_score") / F.col("scored")).cast("double")))


def hourly_partial(batch: DataFrame) -> DataFrame:
    # cut as text: truncating would go through the session's zone, which may skip this hour
    hour = F.concat(F.substring(C.parse_timestamp("lasttime").cast("string"), 1, 13), F.lit(":00:00"))
    return (batch.select(hour.cast("timestamp_ntz").alias("window_start"),
                         "dn", "userid")
            .where(F.col("window_start").isNotNull())
            .groupBy("window_start", "dn", "userid").agg(F.count(F.lit(1)).alias("answers")))


def hourly_final(partials: DataFrame) -> DataFrame:
    per_user = partials.groupBy("window_start", "dn", "userid").agg(F.sum("answers").alias("n"))
    return (per_user.groupBy("window_start", "dn")
            .agg(F.sum("n").alias("answers"), F.count("userid").alias("learners")))


def registrations_partial(batch: DataFrame) -> DataFrame:
    return (batch.select("dt", "dn", C.parse_id("uid").alias("uid"))
            .groupBy("dt", "dn", "uid").agg(F.count(F.lit(1)).alias("rows")))


def registrations_final(partials: DataFrame) -> DataFrame:
    per_uid = partials.groupBy("dt", "dn", "uid").agg(F.sum("rows").alias("rows"))
    return (per_uid.groupBy("dt", "dn")
            .agg(F.sum("rows").alias("registrations"), F.count("uid").alias("members")))


MATCH_WINDOW = "48 hours"


def _distinct_events(log: DataFrame, time: str, *columns: Column) -> DataFrame:
    """Order, ``columns`` and ``time`` of each row with a time, exact repeats left out.

    The time is an instant in UTC, whatever the session's zone.  Within an order, the hash of a row tells repeats from other rows.
    """
    instant = F.concat(C.parse_timestamp("createtime").cast("string"), F.lit("Z")).cast("timestamp")
    return (log.select("orderid", "dn", *columns, instant.alias(time), C.row_hash(log.columns).alias("row"))
            .where(F.col(time).isNotNull())
            .withWatermark(time, MATCH_WINDOW)
            .dropDuplicatesWithinWatermark(["orderid", "dn", "row"]).drop("row"))


def _as_written(instant: str) -> Column:
    """The time without zone that an instant in UTC was read from."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(instant))


def cart_payment_matches(carts: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs of a cart row and a payment of its order made within 48 hours after it, with the times as the logs have them.

    Both shuffles of a log carry only what a match shows or is found by.
    """
    c = _distinct_events(carts, "cart_ts", C.parse_id("courseid").alias("courseid"))
    p = (_distinct_events(payments, "pay_ts", C.parse_money("paymoney").alias("paymoney"))
         .withColumnsRenamed({"orderid": "p_orderid", "dn": "p_dn"}))
    cond = ((F.col("orderid") == F.col("p_orderid")) & (F.col("dn") == F.col("p_dn"))
            & (F.col("pay_ts") >= F.col("cart_ts"))
            & (F.col("pay_ts") <= F.col("cart_ts") + F.expr(f"INTERVAL {MATCH_WINDOW}")))
    return (c.join(p, cond, "inner")
            .select("orderid", "dn", "courseid", _as_written("cart_ts").alias("cart_time"), _as_written("pay_ts").alias("pay_time"), "paymoney"))


def write_matches(matches: DataFrame, table_path: str, checkpoint: str) -> None:
    query = (matches.writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
