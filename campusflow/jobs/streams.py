"""Streaming jobs: each streams a raw log of ``data_dir`` until caught up.

Progress is kept in a checkpoint folder under the warehouse scope, so
running a job again resumes where the last run stopped: files already
processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.jobs.common import Job
from campusflow.plans import clean
from campusflow.sources import raw as R
from campusflow.sources.sinks import read_stored
from campusflow.streaming import streams as S


def _stream(job: Job, name: str) -> DataFrame:
    return S.read_stream(job.spark, job.data_dir, name, R.read_log(job.spark, job.data_dir, name))


def stream_ingest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    table = job.path("stream/qz_member_paper_question")
    S.ingest_answers(_stream(job, R.QUIZ_ANSWER_LOG), table, job.path("stream/_ckpt/ingest_answers"))
    schema = clean.answers(job.raw.quiz_answer_log).schema
    return read_stored(spark, table, schema)


def _partials_job(job: Job, log: str, name: str, partial_fn, final_fn) -> DataFrame:
    partials = job.path("stream", name, "partials")
    S.write_partials(_stream(job, log), partial_fn, partials, job.path("stream/_ckpt", name))
    return final_fn(S.read_partials(job.spark, partials))


def stream_paper_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partials_job(Job(spark, data_dir), R.QUIZ_ANSWER_LOG, "paper_running_stats",
                         S.paper_stats_partial, S.paper_stats_final)


def stream_hourly_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partials_job(Job(spark, data_dir), R.QUIZ_ANSWER_LOG, "hourly_answers",
                         S.hourly_partial, S.hourly_final)


def stream_registrations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _partials_job(Job(spark, data_dir), R.MEMBER_REG_LOG, "registrations_per_day",
                         S.registrations_partial, S.registrations_final)


def stream_cart_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    # a stream resumes only from state with the same columns: when these change, so do both names, and the logs are read again
    table = job.path("stream/cart_payment_pairs")
    matches = S.cart_payment_matches(_stream(job, R.CART_LOG), _stream(job, R.COURSE_PAY_LOG))
    S.write_matches(matches, table, job.path("stream/_ckpt/cart_payment_pairs"))
    return spark.read.parquet(table)
