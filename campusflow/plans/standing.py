"""Where learners and members stand among others: best scores on a paper, and how recently, often and much members pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.ranking import part_bounds
from campusflow.operators.skew import skew_safe_join


def paper_standing(raw_answers: DataFrame) -> DataFrame:
    """Each learner's best score on every paper, its dense rank over all tenants and the share of other takers below it.

    Ranks and counts are worked out on a paper's distinct scores, so a paper that everyone took is no larger than others.
    """
    best = (raw_answers.select("userid", "paperviewid", "dn", C.round_score("score").alias("best_score")).where("best_score is not null")
            .groupBy("userid", "paperviewid", "dn").agg(F.max("best_score").alias("best_score")))
    counts = best.groupBy("paperviewid", "best_score").agg(F.count("*").alias("n"))
    paper = Window.partitionBy("paperviewid")
    ranks = counts.select("paperviewid", "best_score", F.dense_rank().over(paper.orderBy(F.desc("best_score"))).alias("rk"), F.sum("n").over(paper).alias("takers"),
                          (F.sum("n").over(paper.orderBy("best_score")) - F.col("n")).alias("beaten"))
    return (skew_safe_join(best, ranks, ["paperviewid", "best_score"], "inner")
            .select("userid", "paperviewid", "dn", "best_score", "rk", "takers", C.exact_ratio("beaten", F.col("takers") - 1).alias("beaten_share")))


def value_scores(payments: DataFrame) -> DataFrame:
    """Paying members scored from 1 to 5 within their tenant by last payment day, number of payment days and revenue.

    Takes the clean payments.  The score is 1 plus the whole part of five times the share of members with a lower value.
    """
    paid = (payments.where("uid is not null and paymoney is not null").groupBy("uid", "dn")
            .agg(F.max("dt").alias("last_paid"), F.countDistinct("dt").alias("pay_days"), F.sum("paymoney").cast("decimal(18,4)").alias("revenue"))
            .withColumn("last_day", F.col("last_paid").cast("int")))
    scores = {"recency": "last_day", "frequency": "pay_days", "money": "revenue"}
    scored = paid
    for score, value in scores.items():
        bounds = part_bounds(paid.select("dn", value), ["dn"], value, 5)
        reached = F.size(F.filter("bounds", lambda bound: bound <= F.col(value)))
        scored = skew_safe_join(scored, bounds, ["dn"]).withColumn(score, 1 + reached).drop("bounds")
    return scored.select("uid", "dn", "last_paid", "pay_days", "revenue", *scores)
