"""Join strategies for a large fact side against a small or skewed dimension.

* ``spread`` deals rows by key to as many tasks as their number calls for.
* ``broadcast_small`` broadcasts a side only after measuring its bytes.
* ``skew_safe_left_join`` does so too, and salts the join of a larger side.
* ``salted_left_join`` spreads every key of the fact side over ``n`` salts
  taken from a hash of the row itself (deterministic, so reruns agree) and
  copies each dimension row once per salt.  A key that holds a third of
  all rows is then split over ``n`` tasks.  Only the side that is not
  preserved is copied, so inner and fact-preserving joins are supported.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 128 * 1024 * 1024
ROWS_PER_TASK = 500_000
SALT = "_salt"


def spread(df: DataFrame, keys: list[str], rows: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` to more tasks than the session's shuffles have, if these would get over ``per_task`` rows.

    So the memory of a task that sorts or groups its rows does not grow with the table.
    """
    tasks = ceil(rows / per_task)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _measured_bytes(df: DataFrame) -> DataFrame:
    """One row: a bound on the bytes that ``df`` (flat columns) takes in memory."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return df.agg(F.coalesce(F.sum(sum(texts, F.lit(16 + 16 * len(df.columns)).cast("bigint"))), F.lit(0)).alias("bytes"))


def broadcast_small(*sides: DataFrame, max_bytes: int = BROADCAST_BYTES) -> list[DataFrame]:
    """``sides``, each marked for broadcast if its measured size is at most ``max_bytes``, else unchanged.

    One job measures all of them; only their sizes come to the driver.
    """
    sizes = reduce(DataFrame.unionAll, [_measured_bytes(df).withColumn("i", F.lit(i)) for i, df in enumerate(sides)])
    small = {row.i for row in sizes.collect() if row.bytes <= max_bytes}
    return [F.broadcast(df) if i in small else df for i, df in enumerate(sides)]


def skew_safe_join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "left", salts: int = 100,
                   max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A join that no hot key slows down: by broadcast where ``dim`` is small, else salted."""
    side, = broadcast_small(dim, max_bytes=max_bytes)
    return fact.join(side, keys, how) if side is not dim else salted_left_join(fact, dim, keys, salts, how=how)


def skew_safe_left_join(fact: DataFrame, dim: DataFrame, keys: list[str], salts: int = 100,
                        max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    return skew_safe_join(fact, dim, keys, "left", salts, max_bytes)


def salted_left_join(fact: DataFrame, dim: DataFrame, keys: list[str], n: int = 100,
                     salt_from: list[Column | str] | None = None, how: str = "left") -> DataFrame:
    if how not in ("left", "inner"):
        raise ValueError("salting copies the dimension, so only left and inner joins keep rows whole")
    cols = salt_from or fact.columns
    salted_fact = fact.withColumn(SALT, F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int"))
    salted_dim = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_fact.join(salted_dim, keys + [SALT], how).drop(SALT)
