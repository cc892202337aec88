"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string, values string"


def test_bit_planes_give_exact_inner_products():
    draw = np.random.default_rng(0)
    for size, high in ((1, 3), (8, 200), (13, 1 << 23), (64, 256)):
        rows, anchors = (draw.integers(-high, high, (n, size)) for n in (2100, 7))
        assert (H.BitPlanes(rows).scores(anchors) == rows @ anchors.T).all()
        assert (H.BitPlanes(rows * 0 - 5).scores(anchors) == (rows * 0 - 5) @ anchors.T).all()
    assert (H.BitPlanes(np.zeros((3, 4), int)).scores(np.ones((2, 4), int)) == np.zeros((3, 2))).all()


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", block // 10)
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6, 12))[draw.integers(0, 6, 400)] + draw.normal(size=(400, 12)) * draw.choice([0, .5, 1], (400, 1))
    label = draw.integers(0, 4, 400)
    rows = [(i, v.tolist(), int(k), "s", "v") for i, (v, k) in enumerate(zip(x, label))]
    odd = [(1000, None, 1), (1010, [1.0] * 12, None), (1020, [float("inf")] * 12, 1), (1030, [None] * 12, 1), (1040, [1.0] * 3, 1), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows + rows[:20] + [(*r, "s", "v") for r in odd], SCHEMA)
    got = {}
    for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).orderBy("anchor_id", "positive_id", "rank").collect():
        got.setdefault((r.anchor_id, r.positive_id, r.positive_score), []).append((r.rank, r.negative_id, r.negative_score))
    whole = np.floor(x * 256).astype(int)
    want = {}
    for a in range(0, 400, 10):
        scores = whole @ whole[a]
        order = sorted(range(400), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and label[i] == label[a]][:5]:
            found = [i for i in order if label[i] != label[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            if found:
                want[a, p, scores[p]] = [(k, i, scores[i]) for k, i in enumerate(found, 1)]
    assert got == want and len(want) > 50


def test_no_rows(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
