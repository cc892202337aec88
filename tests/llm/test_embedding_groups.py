"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from campusflow.llm import embedding_groups

SCHEMA = "vec_id long, embedding array<float>, label int, digest string, n_links string"


def made(size: int, count: int) -> list:
    """Made-up vectors: at random, copies, near copies in chains and clusters, some in other labels, and odd rows."""
    draw = np.random.default_rng(size)
    x = draw.normal(size=(count, size)).astype(np.float32)
    for i in range(1, count):
        if i % 3:
            x[i] = x[i - 1 - i % 2] + draw.normal(size=size) * draw.choice([0, .05, .2, .3])
    x[60:100] = x[60]
    rows = [(i * 3, v.tolist(), [0, 0, 0, 1, None][draw.integers(5)] if i > 100 else 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * size, [float("nan")] * size, [None] * size, [1.0] * (size + 1), [float("inf")] * size]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(180, x[60].tolist(), 0)]
    return [(*r, "d", "n") for r in rows]


@pytest.mark.parametrize("size, most_in_cell", [(20, 4096), (64, 40), (5, 30)])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, size, most_in_cell):
    monkeypatch.setattr(embedding_groups, "MOST_IN_CELL", most_in_cell)
    rows = made(size, 300)
    got = {}
    for r in embedding_groups.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.vec_id, set()).add((r.n_links, r.component_id))
    x = np.array([r[1] if r[1] and len(r[1]) == size and None not in r[1] else [np.nan] * size for r in rows], float)
    with np.errstate(all="ignore"):
        cosine = (x[:, None] * x[None]).sum(axis=2) / np.sqrt((x * x).sum(axis=1)[:, None] * (x * x).sum(axis=1))
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows)])
    linked = (np.nan_to_num(cosine, nan=-1.0, posinf=-1.0) >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.array([r[0] for r in rows])
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, 10 ** 6).min(axis=1))
    assert linked.sum() > 1000 and len(set(root)) > 50
    for i, r in enumerate(rows):
        assert got[r[0]] == {(linked[i].sum(), root[i])}


def test_no_rows_and_rows_without_id(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0], 1, "", ""), (2, [1.0, 0.0], 1, "", "")], SCHEMA)
    assert {tuple(r) for r in embedding_groups.similar_groups(rows).collect()} == {(None, 0, None), (2, 0, 2)}
    assert embedding_groups.similar_groups(rows.where("false")).count() == 0


@pytest.mark.parametrize("size", [5, 64, 1500])
def test_turned_vectors_are_equal_in_every_batch_and_keep_their_distances(size):
    space, vectors = embedding_groups.Subspaces(size, 0.93), np.random.default_rng(size).normal(size=(300, size))
    vectors[1::2] = vectors[::2] + vectors[1::2] * 0.1
    turned = space.rotated(vectors)
    for batch in (slice(7, 8), slice(3, 300, 5), slice(200, 40, -1)):
        assert (space.rotated(vectors[batch]) == turned[:, batch]).all()
    found = sum(left @ right for left, right in (space.near(turned, block) for block in range(len(space.budget))))
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    assert np.abs(found - (2 - 2 * unit @ unit.T)).max() < embedding_groups.SLACK
