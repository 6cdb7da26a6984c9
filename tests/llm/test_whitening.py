"""Whitened components against NumPy's own decomposition, and exact parts against plain integers."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tablewright.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string, component string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    return draw.normal(size=(60, 5)) * [4, 2, 1, 0.5, 0.1] + [900, 0, -3, 0, 0]


def frame(spark, vectors):
    return spark.createDataFrame([(k, [float(x) for x in v], "n", "c") for k, v in enumerate(vectors)], SCHEMA)


def test_components_match_numpy(spark, vectors):
    rows = whitening.whiten(frame(spark, vectors), components=3).collect()
    x = np.floor(1024 * vectors).astype(int) + 100000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.zeros((60, 3))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 60 and r.identity_error < 1e-12
        assert r.deviation == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9)
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-9


def test_unusable_vectors_are_left_out(spark, vectors):
    odd = [(100, None), (101, []), (102, [1.0, None, 1.0, 1.0, 1.0]), (103, [math.nan] * 5), (104, [math.inf] * 5), (105, [1.0])]
    rows = frame(spark, vectors).union(spark.createDataFrame([(k, v, "n", "c") for k, v in odd], SCHEMA))
    assert {r.vec_id for r in whitening.whiten(rows, components=1).collect()} == set(range(60))
    assert whitening.whiten(rows.where("vec_id = 100")).count() == 0
    assert whitening.whiten(rows.limit(0)).count() == 0


def test_directions_without_variance_have_no_value(spark):
    rows = whitening.whiten(frame(spark, [[1, 5, 0], [2, 5, 0], [3, 5, 0]]), components=8).collect()
    assert len(rows) == 9
    assert all((r.whitened is None) == (r.component > 1) and r.explained == (r.component == 1) for r in rows)
    alone = whitening.whiten(frame(spark, [[1, 5, 0]])).collect()
    assert [(r.whitened, r.deviation) for r in alone] == [(None, 0)] * 3


def test_equal_roots_get_vectors_at_right_angles(spark):
    # The corners of a square vary alike in both directions.
    rows = whitening.whiten(frame(spark, [[1, 1], [1, -1], [-1, 1], [-1, -1]]), components=2).collect()
    assert {(r.explained, r.identity_error < 1e-12) for r in rows} == {(0.5, True)}


def test_polynomial_is_exact(spark):
    draw = random.Random(5)
    half = np.array([[draw.randrange(-10**6, 10**6) for _ in range(6)] for _ in range(6)], object)
    matrix = half.T @ half
    # Plain integers: Faddeev-LeVerrier.
    want, step = [1], np.zeros((6, 6), object)
    one = np.eye(6, dtype=int).astype(object)
    for k in range(1, 7):
        step = matrix @ step + want[-1] * one
        want.append(-int(np.trace(matrix @ step)) // k)
    assert whitening.characteristic_polynomial(spark, matrix) == want


def test_roots_close_to_each_other_are_told_apart():
    # (x - 7)^2 (x - 3) (x - 3.5), times 2 with roots doubled: 14, 14, 7 and 6.
    found = whitening.largest_roots([int(c) for c in np.poly([14, 14, 7, 6])], 4)
    assert [Decimal(r) / 2**whitening.ROOT_BITS for r in found] == [14, 14, 7, 6]


def test_products_of_large_entries_stay_exact():
    entries = np.array([[2.0**40 + 1, 3], [5, -(2.0**41) + 1]])
    whole = [[int(x) for x in row] for row in entries]
    want = [[sum(r[i] * r[j] for r in whole) for j in range(2)] for i in range(2)]
    assert whitening.exact_products(entries).tolist() == want
