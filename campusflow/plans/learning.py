"""Learning analytics over the answer log: activity, retention, difficulty, weak points.

Large inputs are reduced by a grouped count before any join: answers are
first summed per (question, day, tenant) or (learner, question, day,
tenant), so joins to the point links and member levels carry counts, not
answer rows, and a hot paper or learner adds no extra rows downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.ranking import top_n
from campusflow.operators.skew import spread
from campusflow.sources.json_lines import typed_log


def labelled(answers_raw: DataFrame) -> DataFrame:
    """Answer rows with a usable right/wrong flag (0 wrong, 1 right)."""
    return answers_raw.where(F.col("question_answer").isin(0, 1))


def point_links(lines: DataFrame) -> DataFrame:
    """Distinct (pointid, questionid, dt, dn) links from the point-question log."""
    return (typed_log(lines, "qz_point_question")
            .select(F.col("pointid").cast("bigint"), F.col("questionid").cast("bigint"), "dt", "dn")
            .distinct())


def point_error_rate(answers_raw: DataFrame, lines: DataFrame) -> DataFrame:
    per_question = (labelled(answers_raw).where(F.col("questionid").isNotNull())
                    .groupBy("questionid", "dt", "dn")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count(F.when(F.col("question_answer") == 0, 1)).alias("w")))
    return (per_question.join(point_links(lines), ["questionid", "dt", "dn"])
            .groupBy("pointid", "dt", "dn")
            .agg(F.sum("n").alias("answers"), F.sum("w").alias("wrong"))
            .withColumn("rate", C.exact_ratio("wrong", "answers"))
            .select("pointid", "dt", "dn", "answers", "wrong", "rate"))


def user_weak_points(answers_raw: DataFrame, lines: DataFrame, min_answers: int = 3,
                     n: int = 3) -> DataFrame:
    per_user = (labelled(answers_raw).where(F.col("questionid").isNotNull())
                .groupBy("userid", "questionid", "dt", "dn")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("question_answer") == 0, 1)).alias("w")))
    per_point = (per_user.join(point_links(lines), ["questionid", "dt", "dn"])
                 .groupBy("userid", "dn", "pointid")
                 .agg(F.sum("n").alias("answers"), F.sum("w").alias("wrong"))
                 .where(F.col("answers") >= min_answers)
                 .withColumn("rate", F.col("wrong") / F.col("answers")))
    ranked = top_n(per_point, ["userid", "dn"],
                   [F.col("rate").desc(), F.col("wrong").desc(), F.col("pointid").asc()], n, "rnk")
    return ranked.select("userid", "dn", "rnk", "pointid", "answers", "wrong", "rate")


def exact_quantiles(values: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Lower quantiles (value at position ceil(q*n)) per group, without collecting a group.

    Values are counted per distinct value first; a running count over the
    distinct values of a group then finds each position.  Memory per group
    is bounded by its distinct values, not its rows.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_cum", F.sum("_c").over(w_run)))
    aggs = []
    for name, q in quantiles.items():
        pos = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= pos, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


def paper_duration_stats(answers_raw: DataFrame) -> DataFrame:
    rows = answers_raw.where(F.col("spendtime").isNotNull()).select("paperviewid", "dn", "spendtime")
    basic = rows.groupBy("paperviewid", "dn").agg(F.count(F.lit(1)).alias("answers"),
                                                  F.avg("spendtime").alias("mean_spend"))
    q = exact_quantiles(rows, ["paperviewid", "dn"], "spendtime",
                        {"median_spend": 0.5, "p90_spend": 0.9})
    return (basic.join(q, ["paperviewid", "dn"])
            .select("paperviewid", "dn", "answers", "mean_spend",
                    F.col("median_spend").cast("bigint"), F.col("p90_spend").cast("bigint")))


def daily_active_learners(answers_raw: DataFrame) -> DataFrame:
    return (answers_raw.groupBy("dt", "dn")
            .agg(F.countDistinct("userid").alias("learners"),
                 F.countDistinct("paperviewid").alias("papers"),
                 F.count(F.lit(1)).alias("answers")))


def learner_retention(answers_raw: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Cohorts by first answer day; retained when active again within ``horizon_days``.

    Per learner only the set of active days is kept, so a very active
    learner costs as much as the number of days, not answers.
    """
    days = (answers_raw.select("userid", "dn", F.to_date("dt", "yyyyMMdd").alias("d"))
            .groupBy("userid", "dn").agg(F.array_sort(F.collect_set("d")).alias("ds")))
    first = F.col("ds")[0]
    retained = F.exists("ds", lambda x: (x > first) & (x <= F.date_add(first, horizon_days)))
    per = days.select("dn", F.date_format(first, "yyyyMMdd").alias("first_dt"),
                      retained.alias("kept"))
    return (per.groupBy("first_dt", "dn")
            .agg(F.count(F.lit(1)).alias("cohort"), F.count(F.when(F.col("kept"), 1)).alias("retained"))
            .withColumn("rate", C.exact_ratio("retained", "cohort"))
            .select("first_dt", "dn", "cohort", "retained", "rate"))


def question_difficulty_drift(answers_raw: DataFrame) -> DataFrame:
    daily = (labelled(answers_raw).where(F.col("questionid").isNotNull())
             .groupBy("questionid", "dn", "dt")
             .agg(F.count(F.lit(1)).alias("answers"),
                  F.count(F.when(F.col("question_answer") == 0, 1)).alias("wrong"))
             .withColumn("rate", F.col("wrong") / F.col("answers")))
    w = Window.partitionBy("questionid", "dn").orderBy("dt")
    return (daily.withColumn("prev_rate", F.lag("rate").over(w))
            .withColumn("delta", F.col("rate") - F.col("prev_rate"))
            .select("questionid", "dn", "dt", "answers", "wrong", "rate", "prev_rate", "delta"))


def score_by_member_level(answers_raw: DataFrame, members_raw: DataFrame) -> DataFrame:
    levels = (members_raw.select(C.parse_id("uid").alias("userid"), "dn", "memberlevel")
              .where(F.col("userid").isNotNull())
              .groupBy("userid", "dn").agg(F.min("memberlevel").alias("memberlevel")))
    score = C.round_score("score")
    per_learner = (answers_raw.groupBy("userid", "dn")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"),
                        F.count(score).alias("sn")))
    return (per_learner.join(levels, ["userid", "dn"], "left")
            .groupBy("dn", "memberlevel")
            .agg(F.count("userid").alias("learners"), F.sum("n").alias("answers"),
                 F.sum("s").alias("s"), F.sum("sn").alias("sn"))
            .select("dn", "memberlevel", "learners", "answers",
                    C.exact_mean("s", "sn", 1, "decimal(4,1)").alias("avgscore")))


def answer_dedup(answers_raw: DataFrame) -> DataFrame:
    return spread(answers_raw, answers_raw.columns, answers_raw.count()).distinct()
