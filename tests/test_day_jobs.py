"""Day jobs on small copies of the logs: which days they write, how many files, and hand-worked reports."""

from __future__ import annotations

import os
from dataclasses import replace
from glob import glob

import pytest
from pyspark.sql import functions as F

from campusflow.jobs import member, quiz, sales
from campusflow.jobs.common import Job, days_of
from campusflow.operators.skew import broadcast_small, skew_safe_left_join
from campusflow.sources.sinks import overwrite_partitions


@pytest.fixture
def logs(small_dir, tmp_path):
    """The small tables under a path of their own, so that nothing is stored for them yet."""
    os.symlink(small_dir, tmp_path / "logs")
    return str(tmp_path / "logs")


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob(f"{path}/**/*.parquet", recursive=True)}


def test_daily_run_of_a_middle_day_leaves_other_days_alone(spark, logs):
    job = Job(spark, logs)
    days = days_of(job.raw.cart_log)
    sales.sales_daily_run(spark, logs, day=days[4], strategy="plain")
    before = files(job.path("clean/course_pay"))
    sales.sales_daily_run(spark, logs, day=days[4], strategy="plain")
    after = files(job.path("clean/course_pay"))
    assert {f for f in before if f"dt={days[4]}" not in f} == {f for f in after if f"dt={days[4]}" not in f}
    assert not set(before) & {f for f in after if f"dt={days[4]}" in f}
    stored = spark.read.parquet(job.path("wide/sale_course_detail"))
    assert [str(r.dt) for r in stored.select("dt").distinct().collect()] == [days[4]]


def test_a_report_can_be_made_for_a_past_day(spark, logs):
    day = days_of(Job(spark, logs).raw.quiz_answer_log)[2]
    assert {r.dt for r in quiz.paper_score_range(spark, logs, day=day).collect()} == {day}
    with pytest.raises(ValueError):
        quiz.paper_score_range(spark, logs, day="2024-03-13")


def test_compaction_splits_and_merges_by_size(spark, logs):
    job = Job(spark, logs)
    day = quiz._day(job)
    path = f"{job.path('clean/qz_member_paper_question')}/dt={day}"
    rows = sorted(map(str, quiz.compact_day_files(spark, logs).collect()))
    tenants = len(glob(f"{path}/dn=*"))
    assert len(files(path)) == tenants
    size = sum(os.path.getsize(f) for f in files(path))
    split = quiz.compact_day_files(spark, logs, target_bytes=size // 6)
    assert 6 <= len(files(path)) <= 7 + tenants
    assert sorted(map(str, split.collect())) == rows


def test_compaction_does_not_sort_large_files(spark, logs, monkeypatch):
    writers = []

    def write(*args, **options):
        writers.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return overwrite_partitions(*args, **options)
    monkeypatch.setattr(quiz, "overwrite_partitions", write)
    quiz.compact_day_files(spark, logs)
    assert writers and min(writers) > 0  # with none, Spark sorts by partition before it writes


def test_bucketed_tables_hold_one_file_a_bucket(spark, logs):
    sales.ingest_shopping_carts_bucketed(spark, logs)
    for part in glob(Job(spark, logs).path("bucketed/course_shopping_cart_cluster", "dt=*", "dn=*")):
        assert len(files(part)) <= sales.BUCKETS


def test_a_side_is_broadcast_only_when_small(spark):
    fact, dim = spark.range(50).withColumn("k", F.col("id") % 3), spark.createDataFrame([(0, "a"), (1, "b")], "k bigint, v string")
    small, = broadcast_small(dim)
    large, = broadcast_small(dim, max_bytes=10)
    assert small is not dim and large is dim
    joins = [sorted(map(tuple, skew_safe_left_join(fact, dim, ["k"], 4, size).select("id", "v").collect()), key=str)
             for size in (10, 10**6)]
    assert joins[0] == joins[1] and len(joins[0]) == 50
