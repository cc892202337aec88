"""Top-k per group and total-order helpers.

``top_n`` filters directly on a rank window, which Spark plans as a
``WindowGroupLimit`` before the shuffle: each task keeps at most k rows per
group, so even a group holding a third of all rows sends only k rows per
task to the final window.

``part_bounds`` finds where equal parts of a group begin, however many rows
and distinct values the group has: no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.skew import skew_safe_join


def top_n(df: DataFrame, partition_by, order_by: list[Column], n: int, rank_col: str = "rk",
          ties: str = "row_number") -> DataFrame:
    """Rows ranked 1..n within each group.

    ``ties='row_number'`` keeps exactly n rows per group; ``'dense_rank'``
    keeps every row of the n best distinct values (ranks 1, 1, 2, 3).
    """
    rank_fn = {"row_number": F.row_number, "dense_rank": F.dense_rank, "rank": F.rank}[ties]
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, rank_fn().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def part_bounds(df: DataFrame, group: list[str], value: str, parts: int, pieces: int = 100) -> DataFrame:
    """One row per group with ``bounds``: the least values of its second, third, ... and last part, NULL for one that is empty.

    A row is in part 1 + the whole part of ``parts`` * L / N, where L of the group's N rows have a lower value; equal
    values share a part.  Rows are counted per distinct value, and these are cut at approximate quantiles into
    ``pieces``, which tasks count through side by side.  The counts are exact wherever the cuts fall.
    """
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_n"))
    cuts = counts.groupBy(*group).agg(F.percentile_approx(value, [i / pieces for i in range(1, pieces)], 10000).alias("_cuts"))
    # a group's cuts take more memory than the size check sees, so it gets a lower limit
    placed = (skew_safe_join(counts, cuts, group, "inner", max_bytes=2 ** 21)
              .withColumn("_piece", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts"))
    so_far = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = (placed.groupBy(*group, "_piece").agg(F.sum("_n").alias("_n"))
              .select(*group, "_piece", so_far(Window.partitionBy(*group).orderBy("_piece")).alias("_before"), F.sum("_n").over(Window.partitionBy(*group)).alias("_all")))
    below = placed.select(*group, "_piece", value, so_far(Window.partitionBy(*group, "_piece").orderBy(value)).alias("_within"))
    lower = F.col("_before") + F.col("_within")
    return (below.join(totals, [*group, "_piece"]).groupBy(*group)
            .agg(F.array(*(F.min(F.when(lower * parts >= F.col("_all") * k, F.col(value))) for k in range(1, parts))).alias("bounds")))
