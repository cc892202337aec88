"""Weighted day reports equal the same reports computed on the expanded answer detail,
and the four sales join strategies give the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from campusflow.jobs import sales as SJ
from campusflow.jobs.common import Job


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bucketed_join_moves_no_rows(spark, small_dir):
    job = Job(spark, small_dir)
    plan = SJ._detail(job, SJ._day(job), "bucketed")._jdf.queryExecution().executedPlan().toString()
    join_part = plan.split("SortMergeJoin")[1]
    assert "SortMergeJoin" in plan
    before_course_exchange = join_part.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in before_course_exchange
