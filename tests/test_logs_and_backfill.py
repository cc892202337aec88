"""Text logs, erasure, backfills, and audits of the logs, on rows made up here and on the small tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.jobs import member, sales
from campusflow.jobs.common import Job
from campusflow.jobs.erasure import erase_members
from campusflow.plans.audits import dimension_gaps, snapshot_changes
from campusflow.plans.progress import question_discrimination, study_sessions


def rows(df):
    return Counter(map(str, df.collect()))


def write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join(lines) + "\n")


@pytest.fixture
def linked(small_dir, tmp_path):
    """The small tables under a path of their own, where single tables can be replaced."""
    folder = tmp_path / "logs"
    folder.mkdir()
    for name in os.listdir(small_dir):
        os.symlink(f"{small_dir}/{name}", folder / name)
    return str(folder)


def replaced(spark, folder, log, change):
    """``folder`` with one of its logs changed."""
    path = f"{folder}/{log}.parquet"
    changed = change(spark.read.parquet(path)).toPandas()
    os.unlink(path)
    changed.to_parquet(path)


def test_erasure_removes_only_the_members_who_asked(spark, linked):
    job = Job(spark, linked)
    member.ingest_members(spark, linked)
    member.member_profile(spark, linked)
    member.member_payment_history(spark, linked)
    path = job.path("clean/member")
    before = spark.read.parquet(path)
    first = before.orderBy("uid").first()
    least = before.groupBy("dt", "dn").count().orderBy("count").first()
    everyone = before.where((F.col("dt") == least.dt) & (F.col("dn") == least.dn)).select("uid", "dn").distinct()
    asked = [(first.uid, first.dn), (first.uid, first.dn), (None, "webA"), *map(tuple, everyone.collect())]
    asked = spark.createDataFrame(asked, "uid bigint, dn string")
    theirs = before.join(asked.distinct(), ["uid", "dn"], "left_semi").count()
    kept = rows(before.join(asked, ["uid", "dn"], "left_anti").select(before.columns))
    whole = before.count()
    report = [r for r in erase_members(job, asked).collect() if r.table_name == "member_log"]
    assert sum(r.erased for r in report) == theirs > 1 and sum(r.erased + r.kept for r in report) == whole
    assert rows(spark.read.parquet(path)) == kept  # a partition of which nobody is left included
    assert all(r.erased == 0 for r in erase_members(job, asked).collect())
    for table in (spark.read.parquet(job.path("wide/member")), *(spark.read.parquet(job.path("history/member_payments", v))
                  for v in os.listdir(job.path("history/member_payments")) if v.startswith("v="))):
        assert table.join(asked, ["uid", "dn"], "left_semi").count() == 0


def test_rows_gone_from_a_log_leave_the_stored_day(spark, linked):
    day = "20240320"
    assert {r.dn for r in sales.sale_course_detail(spark, linked, day).collect()} == {"webA", "webB", "webC"}
    replaced(spark, linked, "cart_log", lambda log: log.where((F.col("dt") != day) | (F.col("dn") != "webC")))
    assert {r.dn for r in sales.sale_course_detail(spark, linked, day).collect()} == {"webA", "webB"}


def test_history_follows_removed_payments_and_levels(spark, linked):
    member.member_payment_history(spark, linked)
    replaced(spark, linked, "member_pay_log", lambda log: log.where((F.col("dt") != "20240314") | (F.crc32("uid") % 2 == 0)))
    assert rows(member.member_payment_history(spark, linked)) == rows(member.member_payment_history_rebuild(spark, linked))
    replaced(spark, linked, "lookup_lines", lambda lines: lines.where("log != 'vip_level'"))
    assert member.member_payment_history(spark, linked).count() == 0


def test_late_payments_reach_the_daily_profile(spark, linked):
    day, early = "20240320", "20240312"
    whole = spark.read.parquet(f"{linked}/member_pay_log.parquet").toPandas()
    replaced(spark, linked, "member_pay_log", lambda log: log.where((F.col("dt") != early) | (F.crc32("uid") % 2 == 0)))
    member.member_daily_run(spark, linked, day)
    os.unlink(f"{linked}/member_pay_log.parquet")
    whole.to_parquet(f"{linked}/member_pay_log.parquet")
    member.member_daily_run(spark, linked, day)
    total = lambda df: df.where(F.col("dt") == day).agg(F.sum("paymoney")).first()[0]
    assert total(spark.read.parquet(Job(spark, linked).path("wide/member"))) == total(member.member_profile(spark, linked, day))


def test_sessions_end_after_more_than_thirty_minutes(spark):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:00:01", "bad"]
    log = spark.createDataFrame([(1, "a", f"2024-01-01 {t}", i % 2, 5 + i, i) for i, t in enumerate(times)] + [(1, "a", "2024-01-01 10:00:00", 0, 5, 0)],
                                "userid bigint, dn string, lasttime string, question_answer bigint, paperviewid bigint, n int")
    got = sorted((str(r.session_start)[11:], str(r.session_end)[11:], r.answers, r.right_answers, r.papers) for r in study_sessions(log).collect())
    assert got == [("10:00:00", "10:30:00", 2, 1, 2), ("11:00:01", "11:00:01", 2, 1, 2)]


def test_sessions_deal_answers_once_and_tell_rows_apart_by_all_columns(spark):
    at = "2024-03-10 02:10:00"  # skipped by clocks in New York
    rows = [(1, "a", at, 1, 5, "x", None), (1, "a", at, 1, 5, None, "x"), (1, "a", at, 1, 5, "x", None), (1, "a", at + " ", 1, 5, "x", None),
            (1, "a", "2024-03-10 03:15:00", None, 6, None, None), (None, "a", at, 0, 5, None, None), (None, "a", at, 0, 5, None, None)]
    log = spark.createDataFrame(rows, "userid bigint, dn string, lasttime string, question_answer bigint, paperviewid bigint, useranswer string, score string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sessions = study_sessions(log)
        got = {(r.userid, str(r.session_start)[11:], r.answers, r.right_answers, r.papers) for r in sessions.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(1, "02:10:00", 3, 3, 1), (1, "03:15:00", 1, 0, 1), (None, "02:10:00", 1, 0, 1)}
    assert study_sessions(log)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_discrimination_by_hand(spark):
    answers = [(1, 1, 1), (1, 2, 1), (2, 1, 0), (2, 2, 0), (3, 1, 1), (3, 2, 0), (4, 1, 1), (5, 1, None)]
    log = spark.createDataFrame([(u, "a", q, y) for u, q, y in answers], "userid bigint, dn string, questionid bigint, question_answer bigint")
    # learner 4 answered no other question; of y = 1, 0, 1 and rest = 1, 0, 0 the correlation is one half
    assert {tuple(r) for r in question_discrimination(log).collect()} == {(1, "a", 3, 2 / 3, 0.5), (2, "a", 3, 1 / 3, 0.5)}


def test_snapshot_changes_by_hand(spark):
    def line(day, **point):
        return ("qz_point", json.dumps({"dt": day, "dn": "a", "createtime": day, **point}))
    lines = [line("1", pointid=1, x="3"), line("1", pointid=2, x=1), line("1", pointid=3), line("3", x=3, pointid=1, y=None), line("3", pointid="2", x=2),
             line("3", pointid=4), line("3", x=7), ("qz_point", "no object")]
    got = {tuple(r) for r in snapshot_changes(spark.createDataFrame(lines, "log string, line string")).collect()}
    assert got == {("qz_point", i, "a", "3", c) for i, c in (("2", "changed"), ("3", "removed"), ("4", "added"))}
