"""Model jobs: calibration, prediction, recommendation and clustering.

Each function takes ``(spark, data_dir)``, trains on the raw logs of the
folder and stores its model or parameters under the warehouse scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.jobs.common import Job, days_of
from campusflow.plans import clean
from campusflow.plans import models as M
from campusflow.sources.sinks import replace_table


def _tenants(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select("dn").distinct().orderBy("dn").collect()]


def _fit_job(spark: SparkSession, data_dir: str) -> Job:
    """A job whose fits may checkpoint: in the cluster's checkpoint folder, else under the warehouse scope."""
    job = Job(spark, data_dir)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(job.path("checkpoints"))
    return job


def item_response_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of every question; the learners' abilities are stored as ``model/learner_ability``."""
    job = _fit_job(spark, data_dir)
    answers = job.raw.quiz_answer_log
    abilities, difficulties = M.item_response(answers)
    replace_table(abilities, job.path("model/learner_ability"), ("dn",))
    return M.difficulty_report(answers, difficulties)


def answer_correct_model(spark: SparkSession, data_dir: str, cut_day: str | None = None) -> DataFrame:
    """Train on days before the cut (default: the last day) and score the held-out rows."""
    job = Job(spark, data_dir)
    answers = job.raw.quiz_answer_log
    cut_day = cut_day or days_of(answers)[-1]
    model, scored, _ = M.answer_model(answers, cut_day)
    model.write().overwrite().save(job.path("model/answer_correct"))
    replace_table(M.log_loss(scored).withColumn("cut_day", F.lit(cut_day)),
                  job.path("model/answer_correct_holdout"))
    return scored.drop("y")


def paper_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _fit_job(spark, data_dir)
    answers = job.raw.quiz_answer_log
    return M.recommend_papers(answers, _tenants(answers))


def member_payer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    registered = M.registered_members(clean.members(job.raw.member_log),
                                      clean.registrations(job.raw.member_reg_log),
                                      clean.member_payments(job.raw.member_pay_log))
    model, scored = M.payer_model(registered)
    model.write().overwrite().save(job.path("model/member_payer"))
    return scored


def learner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    answers = job.raw.quiz_answer_log
    return M.learner_clusters(answers, _tenants(answers))
