"""Whitening and hard negatives, compared with brute force on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustgate.llm import hard_negatives
from trustgate.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of close vectors, copies, ties and unusable rows."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + draw.normal(size=6) * (0.05 if i % 3 else 1)).tolist(), i % 4)
            for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 4) for i in range(60)]
    nan, infinite = float("nan"), float("inf")
    rows += [(400, None, 1), (401, [1.0, None, 0, 0, 0, 0], 1), (402, [nan] * 6, 1), (403, [infinite] * 6, 2),
             (404, [1.0, 2.0], 1), (405, [], 0), (406, rows[3][1], None)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v],
                                   label, "a", 1) for i, v, label in rows], SCHEMA).repartition(3)


def _usable(rows):
    return [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows
            if v is not None and len(v) == 6 and None not in v and np.isfinite(v).all()]


def test_whitening(spark, vectors):
    rows = _usable(vectors)
    x = np.stack([v for _, v, _ in rows])
    fit = np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - fit.mean(axis=0)) @ parts / np.sqrt(values))[:, ::-1][:, :4]
    found = sorted(whiten(_frame(spark, vectors)).collect())
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i, _, _ in sorted(rows, key=lambda r: r[0])
                                                        for c in (1, 2, 3, 4)]
    whitened = np.array([r.whitened for r in found]).reshape(-1, 4)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened * signs, expected, atol=1e-9)
    n, sums = len(fit), fit.sum(axis=0)
    assert {int(r.deviation) for r in found if r.vec_id == 5} == {int(((n * x[5] - sums) ** 2).sum())}
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())


def test_whitening_of_few_and_no_vectors(spark):
    same = whiten(_frame(spark, [(None, [1, 2], 0), (7, [1, 2], 0), (7, [1, 2], 0)])).collect()
    assert sorted((r.vec_id or 0, r.component, r.whitened, r.n) for r in same) == [
        (0, 1, 0.0, 1), (0, 2, 0.0, 1), (7, 1, 0.0, 1), (7, 1, 0.0, 1), (7, 2, 0.0, 1), (7, 2, 0.0, 1)]
    nothing = whiten(_frame(spark, [(1, None, 0)]))
    assert nothing.columns[0] == "vec_id" and nothing.count() == 0


def test_hard_negatives(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "_STEP_ROWS", 8)
    rows, expected = [r for r in _usable(vectors) if r[2] is not None], []
    for anchor, vector, label in rows:
        if anchor % 10 == 0:
            ranked = sorted((-int(v @ vector), i, other) for i, v, other in rows if i != anchor)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                negatives = [(i, -s) for s, i, other in ranked
                             if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
                expected += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(negatives, 1)]
    found = hard_negatives.mine_hard_negatives(_frame(spark, vectors), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_odd_tables(spark, vectors):
    everything = F.lit(True)
    assert hard_negatives.mine_hard_negatives(_frame(spark, vectors).limit(0), everything).count() == 0
    assert hard_negatives.mine_hard_negatives(_frame(spark, [(400, None, 1)]), everything).count() == 0
    repeated = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 5), (2, [1.0, 0.0], 0), (3, [0.5, 0.0], 1), (None, [1.0, 0.0], 1)]
    found = hard_negatives.mine_hard_negatives(_frame(spark, repeated), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 32768)]


def test_cells_are_visited_by_falling_bound():
    draw = np.random.default_rng(1)
    points = draw.integers(-200, 200, (500, 8)).astype(float)
    index = hard_negatives.CellIndex(points, [hard_negatives.fit_codebook(points[:, :4]),
                                              hard_negatives.fit_codebook(points[:, 4:])])
    visited = list(index.visit(points[0]))
    assert sum(end - start for _, _, start, end in visited) == 500
    assert [v[0] for v in visited] == sorted((v[0] for v in visited), reverse=True)
    for upper, lower, start, end in visited:
        scores = index.vectors[start:end] @ points[0]
        assert lower <= scores.min() and scores.max() <= upper
