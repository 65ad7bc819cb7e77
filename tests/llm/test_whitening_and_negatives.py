"""Whitening and hard negatives against plain computations of the same."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage.llm import hard_negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, id int"
NONE = [(9001, None, 1), (9002, [float("nan")] * 20, 1), (9003, [None] + [1.0] * 19, 1), (9004, [1.0], 1), (9005, [], 1), (9006, [3e38] * 20, 1)]


def _vectors(spark, rows):
    """Rows with two more columns, named like some that the operations use themselves."""
    return spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)


def _points(n, seed):
    random = np.random.default_rng(seed)
    return (0.2 * random.standard_normal((n, 20)) * np.linspace(1, 3, 20) + 0.3 * random.integers(0, 2, (n, 1))).astype(np.float32)


@pytest.mark.parametrize("values", [[1, 2, 3], [1, 1, 5, 5, 5], [0, 0, 0], [1e-12, 1, 1, 2, 1e6], [-3, -1, 0, 2], list(range(40))])
def test_eigenvectors_by_division(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    got, vectors = whitening.eigenvectors(matrix)
    size = max(1.0, np.abs(values).max())
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-13 * size)


def test_whitening_against_numpy(spark):
    points = _points(600, 1)
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + NONE + [(None, points[0].tolist(), 0), (5, points[5].tolist(), 0)]
    got = whitening.whiten(_vectors(spark, rows), most=8).collect()
    x = np.floor(64 * np.vstack([points, points[0], points[5]]).astype(float)).astype(np.int64)
    assert len(got) == len(x) and {r.rows for r in got} == {602}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    far = ((602 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for r in got:
        i = 600 if r.vec_id is None else r.vec_id
        assert int(r.deviation) == far[i] and np.allclose(np.abs(r.whitened), np.abs(white[i]), atol=1e-9)
        assert np.allclose(r.explained, values[::-1][:8] / values.sum()) and 0 <= r.identity_error < 1e-9
    got = np.array([r.whitened for r in got])
    assert np.allclose(got.T @ got / 602, np.eye(8), atol=1e-9)


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    assert whitening.whiten(_vectors(spark, NONE[:2])).count() == 0
    same = whitening.whiten(_vectors(spark, [(i, [1.0, 2.0], 0) for i in range(3)])).collect()
    assert [(r.whitened, int(r.deviation)) for r in same] == [([], 0)] * 3


def _expected(rows, step, positives=5, negatives=3):
    rows = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, v, label in rows}
    out = set()
    for a, (label, vector) in rows.items():
        if a % step:
            continue
        score = sorted((-int(vector @ v), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [x for x in score if rows[x[1]][0] == label][:positives]:
            fits = [x for x in score if rows[x[1]][0] != label and -50 * p <= -100 * x[0] <= -95 * p][:negatives]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(fits)}
    return out


def test_negatives_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    points = _points(500, 2)
    points[40:60] = points[40]  # ties
    points[90] = 0
    rows = [(i, p.tolist(), i % 4) for i, p in enumerate(points)]
    odd = [(510, rows[0][1], None), (7, *rows[7][1:])]
    got = hard_negatives.mine(_vectors(spark, rows + NONE + odd), F.col("id") % 10 == 0)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in got.collect()]
    want = _expected(rows, 10)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 400


def test_negatives_of_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.6, 0.1], 2), (3, [-1.0, 0.0], 2)]
    got = hard_negatives.mine(_vectors(spark, rows), F.col("id") == 0).collect()
    assert {(r.anchor_id, r.positive_id, r.negative_id) for r in got} == {(0, 1, 2)}
    assert hard_negatives.mine(_vectors(spark, NONE[:1]), F.col("id") == 0).count() == 0
