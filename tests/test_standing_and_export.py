"""Standing among others, points in the answer detail, and the anonymous export, on rows made up here and on the small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.jobs import quiz
from campusflow.jobs.common import Job
from campusflow.operators import skew
from campusflow.operators.ranking import part_bounds
from campusflow.plans.export import anonymous_answers, check_traits
from campusflow.plans.standing import paper_standing, value_scores


def test_standing_by_hand(spark):
    log = [(1, 7, "a", "90"), (1, 7, "a", "20"), (2, 7, "b", "90.04"), (3, 7, "a", "50"), (4, 7, "a", "50"), (5, 7, "a", "x"), (1, 8, "a", "130")]
    got = {tuple(r) for r in paper_standing(spark.createDataFrame(log * 2, "userid bigint, paperviewid bigint, dn string, score string")).collect()}
    high, middle = Decimal("90.0"), Decimal("50.0")
    assert got == {(1, 7, "a", high, 1, 4, Decimal("0.67")), (2, 7, "b", high, 1, 4, Decimal("0.67")), (3, 7, "a", middle, 2, 4, Decimal("0.00")),
                   (4, 7, "a", middle, 2, 4, Decimal("0.00")), (1, 8, "a", Decimal("130.0"), 1, 1, None)}


def test_value_scores_by_hand(spark):
    paid = [(1, "a", "20240101", 10), (2, "a", "20240102", 5), (2, "a", "20240101", 15), (3, "a", "20240102", 20), (4, "a", "20240103", 30), (None, "a", "20240109", 99)]
    payments = spark.createDataFrame(paid, "uid bigint, dn string, dt string, paymoney int").withColumn("paymoney", F.col("paymoney").cast("decimal(18,4)"))
    got = {r.uid: (r.recency, r.frequency, r.money) for r in value_scores(payments).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 4, 2), 3: (2, 1, 2), 4: (4, 1, 4)}


@pytest.mark.parametrize("pieces", [2, 7, 100])
def test_part_bounds_are_exact_wherever_the_cuts_fall(spark, pieces):
    values = [("a", v * v % 97 // (1 + v % 3)) for v in range(500)] + [("b", 1)] * 300 + [("c", None), ("c", 2)]
    bounds = {r.g: r.bounds for r in part_bounds(spark.createDataFrame(values, "g string, v int").where("v is not null"), ["g"], "v", 5, pieces).collect()}
    groups = defaultdict(list)
    for g, v in values:
        if v is not None:
            groups[g].append(v)
    for g, held in groups.items():
        for v in set(held):
            assert sum(b is not None and b <= v for b in bounds[g]) == 5 * sum(o < v for o in held) // len(held)


def test_points_agree_with_the_answer_detail(spark, small_dir):
    job = Job(spark, small_dir)
    got = quiz.answer_detail_by_point(spark, small_dir)
    day = got.agg(F.max("dt")).first()[0]
    s = F.col("score")
    detail = (quiz.user_paper_detail(spark, small_dir, day).groupBy("pointid", "dt", "dn")
              .agg(F.count("*").alias("detail_rows"), F.count(F.when((s >= 0) & (s <= 60), 1)).alias("unpasscount"), F.count(F.when(s > 60, 1)).alias("passcount"),
                   F.round(F.avg(F.when(F.col("question_answer").isin(0, 1), 1 - F.col("question_answer"))), 2).alias("rate")))
    expected = {tuple(r)[:6]: r.rate for r in detail.collect()}
    found = {tuple(r)[:6]: r for r in got.where(F.col("dt") == day).collect()}
    assert expected.keys() == found.keys() and len(found) > 1
    assert all(rate is None or abs(rate - float(found[key].detail_error_rate)) <= 0.0101 for key, rate in expected.items())
    linked = {(r.pointid, r.dt, r.dn): r.rate for r in quiz.point_error_rate(spark, small_dir).collect()}
    assert all(r.linked_error_rate == linked.get((r.pointid, r.dt, r.dn)) for r in got.collect())


def answers(spark, *rows):
    made_up = [(u, dn, 1, 1, 1, q, "A", 1, 5, Decimal("60.0"), "20240101") for u, dn, q in rows]
    return spark.createDataFrame(made_up, "userid bigint, dn string, paperviewid bigint, chapterid bigint, sitecourseid bigint, questionid bigint,"
                                          " useranswer string, question_answer bigint, spendtime bigint, score decimal(10,1), dt string")


def test_export_hides_learners_and_rare_traits(spark):
    members = spark.createDataFrame([(f" {u} ", "a", b, level) for u, b, level in
                                     [(1, "1990-05-01", "2"), (1, " 1989-01-01 ", "1"), (2, "1989-12-31", "1"), (3, "1970-01-01", "1"), (4, "no date", "1"), (5, "1989-02-30", "1")]],
                                    "uid string, dn string, birthday string, memberlevel string")
    log = answers(spark, (1, "a", 1), (1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", 4), (5, "a", 5), (6, "a", 6), (1, "b", 7))
    rows = anonymous_answers(log, members, "made up for this test", k=2).collect()
    assert Counter((r.questionid, r.birth_year, r.memberlevel) for r in rows) == Counter(
        {(1, 1989, "1"): 2, (2, 1989, "1"): 1, (3, None, None): 1, (4, None, "1"): 1, (5, None, "1"): 1, (6, None, None): 1, (7, None, None): 1})
    assert len({r.learner for r in rows}) == 7 and "userid" not in rows[0].asDict()
    other = anonymous_answers(log, members, "another one made up", k=2).collect()
    assert not {r.learner for r in rows} & {r.learner for r in other}
    with pytest.raises(ValueError):
        check_traits(anonymous_answers(log, members, "made up for this test", k=1), 2)


def test_a_broken_export_leaves_the_published_one(spark, small_dir, monkeypatch):
    before = quiz.anonymous_answer_export(spark, small_dir)
    log = Job(spark, small_dir).raw.quiz_answer_log
    assert before.count() == log.count()
    assert before.select("learner").distinct().count() == log.select("userid", "dn").distinct().count()
    folder = Job(spark, small_dir).path("export/anonymous_answers")
    pointer = open(f"{folder}/_CURRENT").read()
    plain = anonymous_answers
    monkeypatch.setattr(quiz.export, "anonymous_answers", lambda a, m, secret, k: plain(a, m, secret, 1))
    with pytest.raises(ValueError):
        quiz.anonymous_answer_export(spark, small_dir)
    assert open(f"{folder}/_CURRENT").read() == pointer
    assert sum(spark.read.parquet(f"{folder}/{v}").count() for v in os.listdir(folder) if v.startswith("v=")) == log.count()


def test_many_learners_are_not_copied_for_the_export(spark, monkeypatch):
    monkeypatch.setattr(skew, "_measured_bytes", lambda df: df.limit(1).select(F.lit(2 ** 40).alias("bytes")))
    answers = spark.createDataFrame([(n, 1, 1, 1, 1, "A", 1, 9, 50, "20240301", "webA") for n in range(6)],
                                    "userid int, paperviewid int, chapterid int, sitecourseid int, questionid int, useranswer string, question_answer int,"
                                    " spendtime int, score int, dt string, dn string")
    members = spark.createDataFrame([(str(n), "webA", "1990-01-01", "2") for n in range(6)], "uid string, dn string, birthday string, memberlevel string")
    rows = anonymous_answers(answers, members, "made up for the test")
    assert "Generate" not in rows._jdf.queryExecution().executedPlan().toString()
    assert Counter((r.birth_year, r.memberlevel) for r in rows.collect()) == {(1990, "2"): 6}
