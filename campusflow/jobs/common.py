"""Shared plumbing for the runnable jobs: raw inputs, stored tables, the report day.

A job reads the raw logs of one source folder and stores its tables under
that folder's warehouse scope (see ``campusflow.session``).  Stored tables
are read back with their declared schemas, so day and tenant partitions
stay text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.columns import contents
from campusflow.session import dataset_scope
from campusflow.sources import raw as R
from campusflow.sources.sinks import DAY_PARTITIONS, overwrite_partitions, read_stored, read_text, replace_days, write_text

DAY_PATTERN = re.compile(r"^\d{8}$")


def check_day(day: str) -> str:
    """Days are yyyyMMdd text and are always compared as text."""
    if not isinstance(day, str) or not DAY_PATTERN.match(day):
        raise ValueError(f"day must be yyyyMMdd text, got {day!r}")
    return day


def latest_day(df: DataFrame) -> str:
    """The newest dt of a table: the default report day."""
    value = df.agg(F.max("dt")).first()[0]
    if value is None:
        raise ValueError("the table holds no days")
    return check_day(value)


def days_of(df: DataFrame) -> list[str]:
    """The distinct days of a table in order (one short list on the driver)."""
    return [check_day(r[0]) for r in df.select("dt").distinct().orderBy("dt").collect()]


def day_contents(log: DataFrame) -> dict[str, str]:
    """For each day of a log, the number of its rows and a sum of their hashes: it shows when rows come, go or change."""
    rows = log.groupBy("dt").agg(*contents(log.columns))
    return {r.dt: f"{r.n}:{r.sum}" for r in rows.collect() if r.dt is not None}


def fingerprint(df: DataFrame) -> str:
    """The number of rows and a sum of their hashes: it changes when rows come, go or change."""
    n, total = df.agg(*contents(df.columns)).first()
    return f"{n}:{total}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """A session setting for the length of a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


class Job:
    """Inputs and storage of one run over a source folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = R.RawLogs(spark, data_dir)
        self.scope = dataset_scope(spark, data_dir)

    def path(self, *parts: str) -> str:
        return "/".join([self.scope, *parts])

    def store(self, df: DataFrame, name: str, partition_cols=DAY_PARTITIONS, days: Iterable[str] | None = None,
              compression: str = "zstd", gather: bool = True) -> DataFrame:
        """Replace what table ``name`` holds of the days (or other partitions) of ``df``; return the stored table.

        ``days`` says which days ``df`` is about, so that a day without rows is emptied.
        """
        path = self.path(name)
        if tuple(partition_cols) == DAY_PARTITIONS:
            replace_days(df, path, days, compression, gather)
        else:
            overwrite_partitions(df, path, partition_cols, compression, gather)
        return read_stored(self.spark, path, df.schema)

    def changed_days(self, log: DataFrame, name: str) -> list[str]:
        """The days whose rows in ``log`` differ from what ``loaded`` last noted for table ``name``."""
        now, then = day_contents(log), json.loads(read_text(self.spark, self.path("days", name)) or "{}")
        return sorted(d for d in now.keys() | then.keys() if now.get(d) != then.get(d))

    def loaded(self, log: DataFrame, name: str) -> None:
        """Note which rows of ``log`` table ``name`` was loaded from."""
        write_text(self.spark, self.path("days", name), json.dumps(day_contents(log), sort_keys=True))

    def store_day(self, df: DataFrame, name: str, day: str, log: DataFrame | None = None) -> DataFrame:
        """Write ``day`` of ``df`` and all days whose rows in its source ``log`` are new or have changed; return the stored table.

        The log's state is noted last, so a stopped load is repeated.
        """
        log = df if log is None else log
        days = sorted({day, *self.changed_days(log, name)})
        stored = self.store(df.where(F.col("dt").isin(days)), name, days=days)
        self.loaded(log, name)
        return stored

    def stored(self, name: str, schema) -> DataFrame:
        return read_stored(self.spark, self.path(name), schema)
