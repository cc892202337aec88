"""Cumulative type-2 history ("zipper" table) of per-day amounts.

A history row is a version ``[start_time, end_time)`` of one key holding the
cumulative amount up to its start day and that day's attribute.  Versions
of a key never overlap and leave no gaps; the last one ends '9999-12-31'.

Daily merge: only keys with rows or a stored version on the loaded day are recomputed.  Their
stored versions are turned back into per-day amounts (a version's amount
minus the previous one), the loaded day replaces any stored entry for the
same day, and cumulative sums and ends are recomputed with window
functions.  So loading days in order, out of order or twice gives the same
table as a rebuild from all days at once.  Keys without rows on the day
are copied unchanged, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.columns import OPEN_END


def build_versions(daily: DataFrame, keys: list[str], amount: str = "day_amount",
                   attr: str = "vip_level") -> DataFrame:
    """Versions from per-key, per-day rows (``start_time``, ``amount``, ``attr``)."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return (daily
            .withColumn("paymoney", F.sum(amount).over(running).cast("decimal(18,4)"))
            .withColumn("end_time", F.lead("start_time", 1, OPEN_END).over(order))
            .select(*keys, "paymoney", F.col(attr), "start_time", "end_time"))


def to_daily(history: DataFrame, keys: list[str], attr: str = "vip_level") -> DataFrame:
    """Per-day amounts recovered from cumulative versions."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    prev = F.lag("paymoney", 1).over(order)
    return history.select(*keys, "start_time", F.col(attr),
                          (F.col("paymoney") - F.coalesce(prev, F.lit(0))).cast("decimal(18,4)")
                          .alias("day_amount"))


def merge_day(history: DataFrame, day_rows: DataFrame, keys: list[str], start: str,
              attr: str = "vip_level") -> DataFrame:
    """History after loading one day's rows (``keys``, start_time, day_amount, attr); ``start`` is the day.

    Versions that an earlier load of the day opened are replaced, also for keys that have no rows now.
    """
    opened = history.where(F.col("start_time") == start).select(*keys)
    touched = day_rows.select(*keys).union(opened).distinct()
    untouched = history.join(touched, keys, "left_anti")
    affected = history.join(touched, keys, "left_semi")
    kept = to_daily(affected, keys, attr).where(F.col("start_time") != start)
    merged = kept.unionByName(day_rows.select(*keys, "start_time", attr, "day_amount"))
    rebuilt = build_versions(merged, keys, attr=attr)
    return untouched.select(*rebuilt.columns).unionByName(rebuilt)
