"""Tasks that group or sort answers get no more rows as the log grows. All rows are made up for the test."""

from __future__ import annotations

from campusflow.operators import skew
from campusflow.plans import learning, progress


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew.spread, "__defaults__", (50,))
    rows = spark.createDataFrame([(n % 100, "webA", n % 500, 1, "2024-03-01 10:00:00") for n in range(1000)],
                                 "userid int, dn string, paperviewid int, question_answer int, lasttime string")
    for result, size in ((learning.answer_dedup(rows), 500), (progress.study_sessions(rows), 100)):
        assert result.rdd.getNumPartitions() == 20 and result.count() == size
