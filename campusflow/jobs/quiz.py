"""Quiz area jobs: clean loads, day dimensions, answer detail, reports and analytics.

Each function takes ``(spark, data_dir)``; those about one day also take ``day``
(yyyyMMdd), by default the newest day of the answer log.  Day reports are stored by overwriting their (dt, dn)
partitions, so a rerun of a day leaves one copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusflow.jobs.common import Job, check_day, fingerprint, latest_day, setting
from campusflow.plans import audits as A
from campusflow.plans import clean
from campusflow.plans import estimates as E
from campusflow.plans import export
from campusflow.plans import learning as L
from campusflow.plans import progress as P
from campusflow.plans import quiz as Q
from campusflow.plans import standing
from campusflow.plans.misconceptions import missed_together
from campusflow.sources.specs import QUIZ_DIMENSION_LOGS
from campusflow.sources.sinks import VersionedTable, overwrite_partitions, partition_files, read_stored, read_text, replace_table, write_text

COMPACT_TARGET_BYTES = 128 * 1024 * 1024
OPEN_FILES = 8


def _dims(job: Job) -> dict[str, DataFrame]:
    lines = job.raw.lookup_lines
    return {log: clean.quiz_dimension(lines, log) for log in QUIZ_DIMENSION_LOGS}


def _answers(job: Job) -> DataFrame:
    return clean.answers(job.raw.quiz_answer_log)


def _day(job: Job, day: str | None = None) -> str:
    return check_day(day) if day else latest_day(job.raw.quiz_answer_log)


def _day_dims(job: Job, day: str) -> Q.DayDimensions:
    """The day's five wide tables as stored; they are built again when the lookup lines have changed.

    The mark beside them names the lines' state and the tables' columns.  It
    is written last, so a stopped build is repeated.
    """
    mark, state = job.path("wide", f"_dimensions_{day}"), fingerprint(job.raw.lookup_lines)
    built = json.loads(read_text(job.spark, mark) or "{}")
    if built.get("state") != state:
        wide = Q.day_dimensions(_dims(job), day)
        for name in Q.WIDE_TABLES:
            job.store(getattr(wide, name), f"wide/quiz_{name}_wide", days=[day])
        built = {"state": state, "schemas": {n: getattr(wide, n).schema.jsonValue() for n in Q.WIDE_TABLES}}
        write_text(job.spark, mark, json.dumps(built))

    return _read_dims(job, day, {name: StructType.fromJson(schema) for name, schema in built["schemas"].items()}, [day])


def _read_dims(job: Job, day: str | None, schemas: dict[str, StructType], days: list[str]) -> Q.DayDimensions:
    """The stored wide tables of ``days``."""
    def read(name: str) -> DataFrame:
        rows = job.stored(f"wide/quiz_{name}_wide", schemas[name]).where(F.col("dt").isin(days))
        # Joined as partition columns, dt and dn would make Spark read the answers once more for every join,
        # to choose partitions; with an id in the expression they are plain columns to it.
        plain = {c: F.coalesce(c, F.col(Q.JOIN_KEYS[name]).cast("string")) for c in ("dt", "dn")}
        return rows.select(*(plain[c].alias(c) if c in plain else c for c in schemas[name].names))
    return Q.DayDimensions(day, **{name: read(name) for name in Q.WIDE_TABLES})


def store_dimensions(job: Job, days: list[str], keep: Callable[[str, DataFrame, str], DataFrame]) -> Q.DayDimensions:
    """Build the five wide tables of all ``days`` at once and store them by ``keep`` (name, rows, path)."""
    wide = Q.day_dimensions({log: df.where(F.col("dt").isin(days)) for log, df in _dims(job).items()})
    for name in Q.WIDE_TABLES:
        keep(f"quiz_{name}_wide", getattr(wide, name), f"wide/quiz_{name}_wide")
    return _read_dims(job, None, {name: getattr(wide, name).schema for name in Q.WIDE_TABLES}, days)


def ingest_quiz_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(_answers(job), "clean/qz_member_paper_question")


def ingest_quiz_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all sixteen dimension logs; return row counts per log, day and tenant."""
    job = Job(spark, data_dir)
    counts = []
    for log, df in _dims(job).items():
        stored = job.store(df, f"clean/{log}")
        counts.append(stored.groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(log).alias("log"), "dt", "dn", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _ingest_dim(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    job = Job(spark, data_dir)
    return job.store(clean.quiz_dimension(job.raw.lookup_lines, log), f"clean/{log}")


def ingest_quiz_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_dim(spark, data_dir, "qz_point")


def ingest_quiz_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_dim(spark, data_dir, "qz_question")


def ingest_quiz_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_dim(spark, data_dir, "qz_paper")


def ingest_quiz_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_dim(spark, data_dir, "qz_course")


def ingest_quiz_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_dim(spark, data_dir, "qz_major")


def answer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.answer_dedup(Job(spark, data_dir).raw.quiz_answer_log)


def _wide(spark: SparkSession, data_dir: str, name: str, day: str | None) -> DataFrame:
    job = Job(spark, data_dir)
    return getattr(_day_dims(job, _day(job, day)), name)


def quiz_chapter_wide(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _wide(spark, data_dir, "chapter", day)


def quiz_course_wide(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _wide(spark, data_dir, "course", day)


def quiz_major_wide(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _wide(spark, data_dir, "major", day)


def quiz_paper_wide(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _wide(spark, data_dir, "paper", day)


def quiz_question_wide(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _wide(spark, data_dir, "question", day)


def user_paper_detail(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    job = Job(spark, data_dir)
    day = _day(job, day)
    detail = Q.user_paper_detail(_answers(job), _day_dims(job, day))
    return job.store(detail, "wide/user_paper_detail", days=[day], gather=False).where(F.col("dt") == day)


REPORTS = {
    "paper_avg_time_score": Q.paper_avg_time_score,
    "paper_score_range": Q.paper_score_range,
    "paper_score_segment_users": Q.paper_score_segment_users,
    "paper_pass_rate": Q.paper_pass_rate,
    "question_error_rate": Q.question_error_rate,
}


def _store_report(job: Job, name: str, answers: DataFrame, d: Q.DayDimensions) -> DataFrame:
    if name in REPORTS:
        df = REPORTS[name](Q.weighted_answers(answers, d))
    else:
        df = Q.paper_ranked_users(answers, d, best=name == "paper_top3_users")
    return job.store(df, f"report/{name}", days=[d.day]).where(F.col("dt") == d.day)


def _report(spark: SparkSession, data_dir: str, name: str, day: str | None) -> DataFrame:
    job = Job(spark, data_dir)
    return _store_report(job, name, _answers(job), _day_dims(job, _day(job, day)))


def paper_avg_time_score(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "paper_avg_time_score", day)


def paper_score_range(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "paper_score_range", day)


def paper_top3_users(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "paper_top3_users", day)


def paper_low3_users(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "paper_low3_users", day)


def paper_score_segment_users(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    out = _report(spark, data_dir, "paper_score_segment_users", day)
    return out.orderBy("paperviewid", F.col("score_segment").asc_nulls_first())


def paper_pass_rate(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "paper_pass_rate", day)


def question_error_rate(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    out = _report(spark, data_dir, "question_error_rate", day)
    return out.orderBy(F.col("errcount").desc(), "questionid", "dn")


def point_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.point_error_rate(job.raw.quiz_answer_log, job.raw.lookup_lines)


def user_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.user_weak_points(job.raw.quiz_answer_log, job.raw.lookup_lines)


def paper_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.paper_duration_stats(Job(spark, data_dir).raw.quiz_answer_log)


def daily_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_active_learners(Job(spark, data_dir).raw.quiz_answer_log)


def learner_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.learner_retention(Job(spark, data_dir).raw.quiz_answer_log)


def question_difficulty_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.question_difficulty_drift(Job(spark, data_dir).raw.quiz_answer_log)


def score_by_member_level(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.score_by_member_level(job.raw.quiz_answer_log, job.raw.member_log)


def overwrite_day_partitions(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load all days of the answer log, then reload one day; other days stay as stored."""
    job = Job(spark, data_dir)
    day = _day(job, day)
    path = job.path("reload/qz_member_paper_question")
    answers = _answers(job)
    overwrite_partitions(answers, path)
    overwrite_partitions(answers.where(F.col("dt") == day), path)
    return read_stored(spark, path, answers.schema)


def compact_day_files(spark: SparkSession, data_dir: str, day: str | None = None,
                      target_bytes: int = COMPACT_TARGET_BYTES) -> DataFrame:
    """Rewrite one day of the clean answer table into files of about ``target_bytes``.

    Small files are merged and large ones split: the rows are dealt in ranges
    of tenant and row hash, one range per file.  They are written to a staging
    folder first and then replace the day, so a stop in between loses nothing.
    A task keeps a file open for each of its tenants, up to ``OPEN_FILES``, and need not sort the rows of a large file.
    """
    job = Job(spark, data_dir)
    day = _day(job, day)
    name, answers = "clean/qz_member_paper_question", _answers(job)
    path, staging = job.path(name), job.path("compact", f"dt={day}")
    if not any(held == day for held, _ in partition_files(spark, path)):
        job.store_day(answers, name, day, job.raw.quiz_answer_log)
    files = max(1, -(-_partition_bytes(spark, f"{path}/dt={day}") // target_bytes))
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        replace_table(read_stored(spark, path, answers.schema).where(F.col("dt") == day), staging, ("dt", "dn"))
        staged = read_stored(spark, staging, answers.schema)
        ranges = staged.repartitionByRange(files, "dn", F.xxhash64(*staged.columns))
        overwrite_partitions(ranges, path, gather=False)
    return read_stored(spark, path, answers.schema).where(F.col("dt") == day)


def _partition_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def quiz_daily_run(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load the answer log and sixteen dimension logs, build the day's five dimensions,
    the answer detail and the seven reports; return the question error report."""
    job = Job(spark, data_dir)
    day = _day(job, day)
    answers = job.store_day(_answers(job), "clean/qz_member_paper_question", day, job.raw.quiz_answer_log)
    for log, df in _dims(job).items():
        job.store_day(df, f"clean/{log}", day)
    d = _day_dims(job, day)
    job.store(Q.user_paper_detail(answers, d), "wide/user_paper_detail", days=[day], gather=False)
    for name in (*REPORTS, "paper_top3_users", "paper_low3_users"):
        _store_report(job, name, answers, d)
    out = job.stored("report/question_error_rate", Q.question_error_rate(Q.weighted_answers(answers, d)).schema)
    return out.where(F.col("dt") == day).orderBy(F.col("errcount").desc(), "questionid", "dn")


def approx_distinct_learners_per_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_learners(Job(spark, data_dir).raw.quiz_answer_log)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_score_quantiles(Job(spark, data_dir).raw.quiz_answer_log)


def sampled_paper_pass_rate(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return E.sampled_pass_rate(Job(spark, data_dir).raw.quiz_answer_log, 0.1, seed)


def learner_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.study_sessions(Job(spark, data_dir).raw.quiz_answer_log)


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.question_discrimination(Job(spark, data_dir).raw.quiz_answer_log)


def questions_missed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_together(Job(spark, data_dir).raw.quiz_answer_log)


def learner_course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return P.course_progress(job.raw.quiz_answer_log, job.raw.lookup_lines)


def learner_paper_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.paper_standing(Job(spark, data_dir).raw.quiz_answer_log)


def answer_detail_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return Q.detail_by_point(_answers(job), Q.day_dimensions(_dims(job)), point_error_rate(spark, data_dir))


def anonymous_answer_export(spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 5) -> DataFrame:
    """Publish all answers under learner codes as a table of its own; nothing is published if fewer than ``k`` learners share a trait.

    The same ``secret`` gives the same codes in every export.  By default each export has a new one that is kept nowhere,
    so nobody can link two exports, or a code and a learner.  Spark's own logs of a run can show it: guard them as the raw logs.
    """
    job = Job(spark, data_dir)
    rows = export.anonymous_answers(_answers(job), job.raw.member_log, secret or token_hex(32), k)
    table = VersionedTable(spark, job.path("export/anonymous_answers"), rows.schema)
    table.commit(rows, check=lambda written: export.check_traits(written, k))
    table.empty_old_versions()
    return table.read()


def answer_dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return A.dimension_gaps(_answers(job), Q.day_dimensions(_dims(job)))


def dimension_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.snapshot_changes(Job(spark, data_dir).raw.lookup_lines)
