"""Questions missed together: hand-worked counts, odd rows, and learners with many questions."""

from __future__ import annotations

from campusflow.plans.misconceptions import missed_together

COLUMNS = "userid bigint, dn string, questionid bigint, question_answer bigint"


def test_counts_learners_not_answers(spark):
    log = spark.createDataFrame([
        (1, "a", 10, 0), (1, "a", 10, 1), (1, "a", 10, 0), (1, "a", 20, 0),  # wrong once is missed, and repeats count once
        (2, "a", 10, 1), (2, "a", 20, 0), (3, "a", 20, 1), (3, "a", 10, 1),
        (4, "a", 10, 0), (4, "b", 20, 0),  # another tenant, another learner
        (5, "a", 10, 0), (5, "a", 20, None), (5, "a", 20, 2), (5, "a", None, 0),
        (6, "b", 10, 1), (6, "b", 20, 0)], COLUMNS)
    rows = sorted(map(tuple, missed_together(log).collect()))
    assert rows == [("a", 10, 20, 3, 1, 2, 1, 1.5), ("b", 10, 20, 1, 0, 1, 0, None)]
    assert missed_together(log.limit(0)).collect() == []


def test_squares_of_a_busy_learner_hold_every_pair_once(spark):
    log = spark.range(40).selectExpr("id % 4 + 1 as userid", "'a' as dn", "id * 7 % 23 as questionid", "id % 3 % 2 as question_answer")
    log = log.union(spark.range(23).selectExpr("9", "'a'", "id", "id % 2"))
    whole = sorted(map(tuple, missed_together(log, tile=100).collect()))
    assert len(whole) == 23 * 22 // 2
    for tile in (1, 5, 22):
        assert sorted(map(tuple, missed_together(log, tile=tile).collect())) == whole
