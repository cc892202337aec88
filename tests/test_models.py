"""The learning models on small inputs whose right results are known. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from campusflow.plans import models


def exact_item_response(answers: list[tuple[int, int, int]]) -> tuple[dict, dict]:
    """Abilities and difficulties by Newton steps on all parameters at once."""
    users, questions = (sorted({a[i] for a in answers}) for i in (0, 1))
    x = np.zeros((len(answers), len(users) + len(questions)))
    for row, (user, question, _) in zip(x, answers):
        row[users.index(user)], row[len(users) + questions.index(question)] = 1, -1
    y, theta = np.array([a[2] for a in answers]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(theta)), x.T @ (p - y) + theta)
    return dict(zip(users, theta)), dict(zip(questions, theta[len(users):]))


def test_item_response_is_the_exact_minimiser(spark):
    draw = random.Random(5)
    answers = {dn: [(u, q, int(draw.random() < 0.2 + 0.06 * (u % 9) + 0.03 * (q % 5)))
                    for u in range(2**40, 2**40 + 25) for q in range(12) if draw.random() < 0.6] * times
               for dn, times in (("webA", 1), ("webB", 3))}
    rows = [(*a, dn) for dn, some in answers.items() for a in some]
    odd = [(1, None, 1, "webA"), (1, 3, 2, "webA"), (None, 3, 1, "webA"), (1, 3, None, "webA")]
    raw = spark.createDataFrame(rows + odd, "userid bigint, questionid bigint, question_answer bigint, dn string")
    abilities, difficulties = models.item_response(raw)
    ability = {(r.dn, r.userid): r.ability for r in abilities.collect()}
    difficulty = {(r.dn, r.questionid): r.difficulty for r in difficulties.collect()}
    for dn, some in answers.items():
        a, b = exact_item_response(some)
        assert {k[1]: v for k, v in ability.items() if k[0] == dn} == pytest.approx(a, rel=1e-4, abs=1e-6)
        assert {k[1]: v for k, v in difficulty.items() if k[0] == dn} == pytest.approx(b, rel=1e-4, abs=1e-6)
    with pytest.raises(RuntimeError):
        models.item_response(raw, max_sweeps=1)


def test_difficulty_report_does_not_group_by_learner(spark):
    rows = [(u, q, (u + q) % 2, "webA") for u in range(6) for q in range(3)] + [(None, 0, 1, "webA"), (0, 0, None, "webA")]
    raw = spark.createDataFrame(rows, "userid int, questionid int, question_answer int, dn string")
    report = models.difficulty_report(raw, spark.createDataFrame([(q, "webA", 0.5) for q in range(3)], "questionid int, dn string, difficulty double"))
    assert "hashpartitioning(userid" not in report._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, report.collect())) == [(q, "webA", 0.5, 6, 0.5) for q in range(3)]


def test_every_learner_gets_all_new_papers_it_can(spark):
    first = 2**33
    taken = {first + u: {(u + j) % 12 for j in range(1 + u % 10)} for u in range(30)}
    rows = [(u, 2**35 + p, "webA") for u, papers in taken.items() for p in papers]
    raw = spark.createDataFrame(rows, "userid bigint, paperviewid bigint, dn string")
    found: dict[int, list[int]] = {}
    for r in models.recommend_papers(raw, ["webA"]).orderBy("userid", "rnk").collect():
        found.setdefault(r.userid, []).append(r.paperviewid - 2**35)
    for user, papers in taken.items():
        assert len(set(found[user])) == len(found[user]) == min(5, 12 - len(papers))
        assert not papers & set(found[user])


def test_learners_are_sent_to_few_blocks_of_papers(spark, monkeypatch):
    blocks = []

    def als(**options):
        fit = ALS(**options)
        blocks.append(fit.getNumItemBlocks())
        return fit
    monkeypatch.setattr(models, "ALS", als)
    raw = spark.createDataFrame([(u, (u + j) % 12, "webA") for u in range(20) for j in range(4)], "userid bigint, paperviewid bigint, dn string")
    assert models.recommend_papers(raw, ["webA"]).count() == 20 * 5 and blocks == [4]


def test_payer_model_scores_only_later_members(spark):
    day = lambda n: f"202403{n:02d}"
    members = spark.createDataFrame([(u, "webA", "1", 1) for u in range(60)], "uid bigint, dn string, memberlevel string, ad_id bigint")
    registrations = spark.createDataFrame(
        [(u, "webA", None, "b", str(u % 2), 1, day(1 + u % 6)) for u in range(60)],
        "uid bigint, dn string, createtime timestamp, bdp_uuid string, regsource string, websiteid bigint, dt string")
    payments = spark.createDataFrame([(u, "webA", 5.0, day(7)) for u in range(1, 60, 2)] + [(0, "webA", 1.0, day(10))],
                                     "uid bigint, dn string, paymoney double, dt string")
    _, scored = models.payer_model(models.registered_members(members, registrations, payments))
    rows = scored.collect()
    assert {r.reg_day for r in rows} == {datetime.date(2024, 3, d) for d in (3, 4, 5, 6)}
    assert all((r.paid_7d is None) == (r.reg_day.day > 3) for r in rows)


def test_answers_are_scored_in_a_session_that_tags_its_jobs(spark):
    rows = [(u, q, "2024-03-01 10:00:00", f"2024030{d}", "webA", (u + q + d) % 2) for u in range(6) for q in range(4) for d in (1, 2, 3)]
    raw = spark.createDataFrame(rows, "userid bigint, questionid bigint, lasttime string, dt string, dn string, question_answer bigint")
    spark.addTag("scores")
    try:
        _, scored, _ = models.answer_model(raw, "20240303")
        assert scored.where("p_right between 0 and 1").repartition(2).count() == 24
    finally:
        spark.removeTag("scores")
