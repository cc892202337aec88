"""Learners over time: study sessions, course progress, questions that tell learners apart, and what cohorts pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions import columns as C
from campusflow.operators.skew import skew_safe_join, spread
from campusflow.sources.json_lines import raw_log

LEARNER = ["userid", "dn"]


def study_sessions(raw_answers: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Answers of a learner split where more than ``gap_minutes`` pass between two; exact repeats count once.

    Times are texts without zone, and their distance is that of the clock, also where a zone would skip an hour.
    Rows are dealt once, by learner. A hash stands for the columns that only tell repeats from other answers; as repeats follow
    each other in order of time, it is compared only with that of the answer before.
    """
    rows = (raw_answers.select(*LEARNER, C.parse_timestamp("lasttime").alias("time"), (F.col("question_answer") == 1).alias("right"),
                               "paperviewid", C.row_hash(raw_answers.columns).alias("row")).where("time is not null"))
    order = Window.partitionBy(*LEARNER).orderBy("time", "row")
    since = F.col("time") - F.lag("time").over(order)
    numbered = (spread(rows, LEARNER, raw_answers.count())
                .withColumn("starts", F.when(since > F.make_dt_interval(mins=F.lit(gap_minutes)), 1).otherwise(0))
                .withColumn("repeats", F.col("row").eqNullSafe(F.lag("row").over(order)))
                .withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.where("not repeats").groupBy(*LEARNER, "session")
            .agg(F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count("*").alias("answers"),
                 F.count(F.when(F.col("right"), 1)).alias("right_answers"), F.countDistinct("paperviewid").alias("papers"))
            .drop("session"))


def question_discrimination(raw_answers: DataFrame) -> DataFrame:
    """How the answers to a question correlate with the same learners' share of right answers to other questions.

    Everything comes from grouped sums: a learner's answers to a question all have the same rest, and its right and
    wrong ones are counts.
    """
    y = F.col("question_answer")
    counts = (raw_answers.where(F.col("questionid").isNotNull() & y.isin(0, 1)).groupBy("questionid", *LEARNER)
              .agg(F.count("*").alias("n"), F.sum(y).alias("right")))
    everyone = Window.partitionBy(*LEARNER)
    others = (counts.withColumn("others", F.sum("n").over(everyone) - F.col("n"))
              .withColumn("others_right", F.sum("right").over(everyone) - F.col("right")).where("others > 0"))
    rest, n, right = F.col("others_right") / F.col("others"), F.col("n"), F.col("right")
    sums = (others.withColumn("rest", rest).groupBy("questionid", "dn")
            .agg(F.sum(n).alias("n"), F.sum(right).alias("y"), F.min("rest").alias("low"), F.max("rest").alias("high"),
                 F.sum(n * F.col("rest")).alias("x"), F.sum(n * F.col("rest") * F.col("rest")).alias("xx"), F.sum(right * F.col("rest")).alias("xy")))
    spread_x, spread_y = n * F.col("xx") - F.col("x") * F.col("x"), n * F.col("y") - F.col("y") * F.col("y")
    known = (F.col("low") < F.col("high")) & (spread_y > 0) & (spread_x > 0)
    r = (n * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(F.when(known, spread_x * spread_y))
    return sums.select("questionid", "dn", n.alias("answers"), (F.col("y") / n).alias("right_share"),
                       F.when(known, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), 6)).alias("discrimination"))


def course_progress(raw_answers: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Distinct questions of a course that a learner answered, and answered right at least once, out of all of them."""
    links = lambda log, *ids: raw_log(lookup_lines, log, [*ids, "dt", "dn"]).select(*(C.parse_id(i).alias(i) for i in ids), "dt", "dn").dropna()
    course = (links("qz_point", "pointid", "courseid").join(links("qz_point_question", "pointid", "questionid"), ["pointid", "dt", "dn"])
              .select("courseid", "questionid", "dn").distinct())
    sizes = course.groupBy("courseid", "dn").agg(F.count("*").alias("questions"))
    seen = (raw_answers.where("questionid is not null").groupBy("questionid", *LEARNER)
            .agg(F.max(F.when(F.col("question_answer") == 1, 1).otherwise(0)).alias("mastered")))
    done = (skew_safe_join(seen, course, ["questionid", "dn"], "inner").groupBy(*LEARNER, "courseid")
            .agg(F.count("*").alias("answered"), F.sum("mastered").alias("mastered")))
    return (skew_safe_join(done, sizes, ["courseid", "dn"], "inner")
            .select(*LEARNER, "courseid", "questions", "answered", "mastered", C.exact_ratio("mastered", "questions").alias("progress")))


def cohort_revenue(registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """What each registration cohort has paid up to every day since its registration, days without payments included.

    Takes the clean tables.  A payment before the registration counts on day 0.
    """
    day = lambda c: F.to_date(c, "yyyyMMdd")
    members = registrations.where("uid is not null").groupBy("uid", "dn").agg(F.min("dt").alias("cohort"))
    sizes = members.groupBy("cohort", "dn").agg(F.count("*").alias("members"))
    last = payments.agg(F.max("dt")).first()[0]
    days = F.greatest(F.lit(0), F.coalesce(F.datediff(day(F.lit(last)), day("cohort")), F.lit(0)))
    calendar = sizes.withColumn("day_no", F.explode(F.sequence(F.lit(0), days)))
    paid = (payments.where("uid is not null and paymoney is not null").groupBy("uid", "dn", "dt").agg(F.sum("paymoney").alias("amount"))
            .join(members, ["uid", "dn"]).withColumn("day_no", F.greatest(F.lit(0), F.datediff(day("dt"), day("cohort")))))
    first = Window.partitionBy("uid", "dn").orderBy("day_no", "dt")
    daily = (paid.withColumn("new", F.when(F.row_number().over(first) == 1, 1).otherwise(0)).groupBy("cohort", "dn", "day_no")
             .agg(F.sum("new").alias("new"), F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("cohort", "dn").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(18,4)")
    return (calendar.join(daily, ["cohort", "dn", "day_no"], "left")
            .select("cohort", "dn", "day_no", "members", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("payers"), total.alias("revenue"))
            .withColumn("per_member", C.exact_mean("revenue", "members", 4, "decimal(18,4)")))
