"""Whitening against exact fractions and plain covariance matrices."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from navstream.llm import whitening

TABLE = "vec_id bigint, embedding array<float>, label int, component int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in rows], TABLE)


def whitened(spark, rows, most=32):
    vectors = whitening.usable_vectors(table(spark, rows))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, most)).collect()


def test_components_are_uncorrelated_and_deviations_exact(spark):
    draw = np.random.default_rng(2)
    made = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 3).astype("f4")
    odd = [(None, made[0].tolist()), (7, None), (8, []), (9, [math.nan] * 6), (10, [None, *made[1][1:].tolist()]), (11, [math.inf] * 6), (12, [1.0])]
    rows = whitened(spark, [*enumerate(made.tolist()), *odd, (0, made[0].tolist())], most=4)
    used = [*made.tolist(), made[0].tolist(), made[0].tolist()]
    x = [[math.floor(64 * c) + 1_000_000 for c in vector] for vector in used]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    assert len(rows) == 4 * n and {row.n for row in rows} == {n}
    covariance = np.array(
        [[float(sum(Fraction(n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x) / n**3) for j in range(6)] for i in range(6)]
    )
    values, vectors = np.linalg.eigh(covariance)
    by_vector = {}
    for row in rows:
        by_vector.setdefault(row.vec_id, {})[row.component] = row
    assert {row.identity_error < 1e-9 for row in rows} == {True}
    for k in range(1, 5):
        assert all(abs(found[k].explained - values[-k] / values.sum()) < 1e-12 for found in by_vector.values())
        want = (np.array(x[:400]) - np.array(sums) / n) @ vectors[:, -k] / math.sqrt(values[-k])
        got = np.array([by_vector[i][k].whitened for i in range(400)])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
    for i in range(400):
        assert by_vector[i][1].deviation == sum((n * c - total) ** 2 for c, total in zip(x[i], sums))


def test_dimensions_that_say_nothing_new_give_no_component(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(a), 1.0, float(b), float(a)]) for i, (a, b) in enumerate(draw.normal(size=(50, 2)))]
    assert {row.component for row in whitened(spark, rows)} == {1, 2}
    assert whitened(spark, rows[:1]) == whitened(spark, []) == []


def test_huge_entries_end_nothing(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(draw.normal(size=(60, 3)).tolist())] + [(99, [3e38, -3e38, 1.0])]
    found = whitened(spark, rows)
    assert {row.deviation for row in found} == {None} and len(found) >= 61
    assert all(math.isfinite(row.whitened) for row in found)
