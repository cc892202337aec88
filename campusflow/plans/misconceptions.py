"""Questions that the same learners get wrong: a sign of a misconception behind both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.plans.learning import labelled

TILE = 256


def missed_together(raw_answers: DataFrame, tile: int = TILE) -> DataFrame:
    """For every two questions that a learner answered both of: how many did, how many missed each and both, and the lift.

    Answers shrink to one row per learner and question before anything is paired.  Pairs are then counted inside the
    tasks that make them, so only counts are shuffled.  A learner with more than ``tile`` questions is paired in squares of
    that size, dealt to all tasks.
    """
    seen = (labelled(raw_answers).where("questionid is not null").groupBy("userid", "dn", "questionid")
            .agg(F.max(1 - F.col("question_answer")).alias("missed")))
    learners = seen.groupBy("userid", "dn").agg(F.sort_array(F.collect_list(F.struct("questionid", "missed"))).alias("questions"))
    size = F.size("questions")
    usual = learners.where(size <= tile).select("dn", F.col("questions").alias("left"), F.col("questions").alias("right"))
    last = F.floor((size - 1) / tile).cast("int")
    part = lambda number: F.slice("questions", F.col(number) * tile + 1, tile)
    busy = (learners.where(size > tile).select("dn", "questions", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
            .select("dn", "questions", "i", F.explode(F.sequence("i", "last")).alias("j"))
            .select("dn", part("i").alias("left"), part("j").alias("right")).hint("rebalance"))
    pairs = (usual.unionByName(busy).select("dn", "right", F.inline("left").alias("question_a", "a"))
             .select("dn", "question_a", "a", F.inline("right").alias("question_b", "b")).where("question_a < question_b"))
    both = F.sum(F.col("a") * F.col("b"))
    return (pairs.groupBy("dn", "question_a", "question_b")
            .agg(F.count("*").alias("learners"), F.sum("a").alias("missed_a"), F.sum("b").alias("missed_b"), both.alias("missed_both"))
            .withColumn("lift", F.expr("try_divide(double(missed_both) * learners, double(missed_a) * missed_b)")))
