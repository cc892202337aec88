"""One-pass estimates for dashboards: sketches and a seeded sample.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) keep a small, fixed state per group and
merge partial states map-side, so a group holding a third of all rows costs
no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions import columns as C

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_learners(answers_raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (answers_raw.groupBy("paperviewid", "dn")
            .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("learners_est"),
                 F.count(F.lit(1)).alias("answers")))


def approx_score_quantiles(answers_raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    scored = (answers_raw.select("paperviewid", "dn", C.round_score("score").alias("s"))
              .where(F.col("s").isNotNull()))
    q = F.percentile_approx(F.col("s"), [0.5, 0.9], accuracy)
    return (scored.groupBy("paperviewid", "dn")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("paperviewid", "dn", "n", F.col("q")[0].cast("decimal(10,1)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,1)").alias("p90")))


def sampled_pass_rate(answers_raw: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Pass share (score above 60) per paper from a sample of rows.

    A row's own content, its number among equal rows and the seed decide, so the sample is the same however the
    table is split into files, and equal rows are drawn one by one.
    """
    rows = (answers_raw.select("paperviewid", "dn", C.round_score("score").alias("s"), F.xxhash64(*sorted(answers_raw.columns)).alias("row"))
            .where((F.col("s") >= 0) & (F.col("s") <= 100))
            .groupBy("paperviewid", "dn", "s", "row").count()
            .withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count")))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "row", "number"), F.lit(1_000_000))
    valid = rows.where(draw < round(fraction * 1_000_000))
    return (valid.groupBy("paperviewid", "dn")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 F.avg(F.when(F.col("s") > 60, 1.0).otherwise(0.0)).alias("pass_rate_est")))
