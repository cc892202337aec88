"""Member payment history: cumulative spend per member as dated versions.

Payments count only when their VIP id matches a VIP level of the same
tenant; a NULL amount counts 0.  Each paying day of a member opens a version
holding the member's total up to that day and the greatest level text of
that day ('9' beats '10'); the previous version closes on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions import columns as C
from campusflow.operators.history import build_versions, merge_day

KEYS = ["uid", "dn"]
HISTORY_COLUMNS = ("uid", "paymoney", "vip_level", "start_time", "end_time", "dn")
HISTORY_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("paymoney", T.DecimalType(18, 4)),
    T.StructField("vip_level", T.StringType()), T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()), T.StructField("dn", T.StringType())])


def matched_levels(vip_levels: DataFrame) -> DataFrame:
    return vip_levels.select("vip_id", "dn", "vip_level").distinct()


def daily_amounts(payments: DataFrame, vip_levels: DataFrame, day: str | None = None) -> DataFrame:
    """Per (uid, dn, day): summed matched amounts and the greatest level of the day."""
    pays = payments.where(F.col("uid").isNotNull())
    if day is not None:
        pays = pays.where(F.col("dt") == day)
    per_vip = (pays.groupBy("uid", "dn", "dt", "vip_id")
               .agg(F.sum(F.coalesce("paymoney", F.lit(0).cast("decimal(18,4)"))).alias("amount")))
    # One row per (vip_id, dn): a repeated lookup line must not multiply amounts.
    levels = (matched_levels(vip_levels).groupBy("vip_id", "dn")
              .agg(F.max("vip_level").alias("vip_level")))
    joined = per_vip.join(levels, ["vip_id", "dn"], "inner")
    return (joined.groupBy("uid", "dn", "dt")
            .agg(F.sum("amount").cast("decimal(18,4)").alias("day_amount"),
                 F.max("vip_level").alias("vip_level"))
            .withColumn("start_time", C.day_to_iso("dt"))
            .select("uid", "dn", "start_time", "vip_level", "day_amount"))


def rebuild(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """The whole history from all payments at once (backfill and repair)."""
    return (build_versions(daily_amounts(payments, vip_levels), KEYS)
            .select(*HISTORY_COLUMNS))


def load_day(history: DataFrame, payments: DataFrame, vip_levels: DataFrame, day: str) -> DataFrame:
    """The history after loading ``day``; rerunning a day changes nothing."""
    return (merge_day(history.select(*HISTORY_COLUMNS), daily_amounts(payments, vip_levels, day),
                      KEYS, f"{day[:4]}-{day[4:6]}-{day[6:]}")
            .select(*HISTORY_COLUMNS))


def spend_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Each member's version covering ``as_of`` (yyyy-MM-dd)."""
    return (history.where((F.col("start_time") <= as_of) & (F.col("end_time") > as_of))
            .select("uid", "dn", F.lit(as_of).alias("as_of"), "paymoney", "vip_level"))


def level_changes(history: DataFrame) -> DataFrame:
    """Versions whose level differs from the member's previous version."""
    w = Window.partitionBy(*KEYS).orderBy("start_time")
    prev_level = F.lag("vip_level").over(w)
    prev_money = F.lag("paymoney").over(w)
    has_prev = F.lag("start_time").over(w).isNotNull()
    return (history.select("uid", "dn", F.col("start_time").alias("change_day"),
                           prev_level.alias("old_level"), F.col("vip_level").alias("new_level"),
                           prev_money.alias("paymoney_before"),
                           F.col("paymoney").alias("paymoney_after"), has_prev.alias("_p"))
            .where(F.col("_p") & ~F.col("old_level").eqNullSafe(F.col("new_level")))
            .drop("_p"))
