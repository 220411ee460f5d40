import math
import random

import numpy as np
import pytest

from voyage_ledger.llm.whitening import covariances, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def made_up_rows(dims=5, rows=400):
    pick = random.Random(3)
    return [(i, [pick.gauss(0, 1 + k) + (0.5 * i % 3 if k else 0) for k in range(dims)], 7, "x") for i in range(rows)]


def on_grid(rows):
    return np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in r[1]] for r in rows], dtype=np.int64)


def test_whitening_equals_products_of_centred_columns(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fitted = fit_whitening(table, components=3)
    x = on_grid(rows)
    centred = x - x.mean(axis=0)
    expected = centred.T @ centred / len(x)
    values = np.sort(np.linalg.eigvalsh(expected))[::-1]
    assert fitted.n == len(rows) and fitted.sums == x.sum(axis=0).tolist()
    assert fitted.variances == pytest.approx(values[:3], rel=1e-9)
    assert fitted.total == pytest.approx(np.trace(expected), rel=1e-9) and fitted.identity_error < 1e-9

    got = {r.vec_id: r for r in whiten(table, fitted).collect()}
    n, sums = len(rows), x.sum(axis=0)
    assert [got[i].deviation for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    white = np.array([got[i].whitened for i in range(n)])
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    assert white == pytest.approx(centred @ fitted.components / np.sqrt(fitted.variances), abs=1e-9)


def test_covariances_are_exact():
    """Two columns far from zero, one of them almost constant."""
    x = np.array([[10**6, 5], [10**6 + 1, 5], [10**6 + 1, 8]], dtype=object)
    squares = [sum(a * a for a, _ in x), sum((a + b) ** 2 for a, b in x), sum(b * b for _, b in x)]
    found = covariances(3, [sum(x[:, 0]), sum(x[:, 1])], squares)
    assert found == pytest.approx(np.array([[2 / 9, 1 / 3], [1 / 3, 2.0]]), rel=1e-15)


def test_unusable_vectors_are_left_out(spark):
    odd = [(900, None, 1, ""), (901, [], 1, ""), (902, [1.0, None, 1.0], 1, ""), (903, [1.0, float("nan"), 1.0], 1, ""),
           (904, [1.0, float("-inf"), 1.0], 1, ""), (905, [1.0, 2.0], 1, "")]
    rows = made_up_rows(3, 20) + [(None, [1.0, 2.0, 3.0], 1, ""), (5, [1.0, 2.0, 3.0], 1, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    fitted = fit_whitening(table)
    got = whiten(table, fitted).collect()
    assert fitted.n == len(rows) == len(got) and len(got[0].whitened) == 3
    assert sorted(-1 if r.vec_id is None else r.vec_id for r in got) == sorted([*range(20), -1, 5])


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "") for i in range(4)], SCHEMA)
    fitted = fit_whitening(same)
    assert len(fitted.variances) == 0 and [r.whitened for r in whiten(same, fitted).collect()] == [[]] * 4
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None and whiten(empty, None).count() == 0
