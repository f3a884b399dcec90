"""Whitening and hard negatives against plain Python on small made-up rows."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from bytemeter.llm import hard_negatives, whitening
from bytemeter.llm.staging import Staging

SCHEMA = "vec_id long, embedding array<float>, label int, n string, vector string, x string, score string, rank string"


def _vectors(spark, rows):
    """Rows (id, vector, label) beside columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], label, *"abcde")
                                  for i, v, label in rows], SCHEMA)


def _odd_rows(size):
    return [(900, None, 1), (901, [None] * size, 1), (902, [float("nan")] * size, 1), (903, [float("inf")] * size, 1),
            (904, [], 1), (905, [1.0], 1)]


def test_whitening_matches_exact_fractions(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((60, 5)) @ rng.standard_normal((5, 5))).astype(np.float32)
    rows = [(i, v, 0) for i, v in enumerate(data)] + [(60, data[0], 0), (60, data[0], 0), (None, data[1], 0)]
    found = whitening.whiten(_vectors(spark, rows + _odd_rows(5)), Staging(spark, "test"), most=3).collect()

    x = [[int(np.floor(np.float64(c) * 64)) + 1_000_000 for c in v] for v in data]
    fit = sorted(set(map(tuple, x)))
    n, means = len(fit), [Fraction(sum(column), len(fit)) for column in zip(*fit)]
    centred = [[v - m for v, m in zip(row, means)] for row in fit]
    covariance = np.array([[float(sum(r[a] * r[b] for r in centred) / n) for b in range(5)] for a in range(5)])
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 3 * len(rows) and {r.n for r in found} == {n} and all(r.identity_error < 1e-9 for r in found)
    for r in found:
        own = x[{60: 0, None: 1}.get(r.vec_id, r.vec_id)]
        assert r.deviation == sum((n * v - n * m) ** 2 for v, m in zip(own, means))
        e = values[-r.component]
        expected = np.array([float(v - m) for v, m in zip(own, means)]) @ vectors[:, -r.component] / np.sqrt(e)
        assert abs(r.whitened) == pytest.approx(abs(expected), rel=1e-9, abs=1e-9)
        assert r.explained == pytest.approx(e / np.trace(covariance))


def test_whitening_of_huge_equal_and_missing_vectors(spark):
    whitened = lambda rows: whitening.whiten(_vectors(spark, rows), Staging(spark, "test")).collect()
    assert whitened([]) == [] and whitened(_odd_rows(2)[:5]) == [] and whitened([(1, [1, 2], 0), (2, [1, 2], 0)]) == []
    huge = whitened([(1, [1e9, 0], 0), (2, [-1e9, 0], 0), (3, [0, 0], 0), (4, [1e30, 0], 0)])
    assert {r.component for r in huge} == {1} and {r.n for r in huge} == {4}
    x = [64 * 10**9, -64 * 10**9, 0, 2**40]
    assert sorted(r.deviation for r in huge) == sorted((4 * v - sum(x)) ** 2 for v in x)


def _mined(rows, anchors, positives=5, negatives=10):
    found = []
    score = lambda a, b: sum(int(p) * int(q) for p, q in zip(a, b))
    rows = {i: (np.floor(np.asarray(v, dtype=np.float32).astype(float) * 256), label) for i, v, label in rows}
    for a in (i for i in rows if i % anchors == 0):
        vector, label = rows[a]
        ranked = sorted((-score(vector, v), i, other) for i, (v, other) in rows.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -30 * p <= -100 * r[0] <= -90 * p][:negatives]
            found += [(a, positive, place, i, -p, -s) for place, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, first", [(4096, 32), (50, 2)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, first):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 5)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((3, 6))
    rows = [(i, np.round(centres[i % 3] * 0.4 + rng.standard_normal(6) * 0.5, 1), i % 3) for i in range(300)]
    rows += [(300 + i, rows[i][1], i % 2) for i in range(40)]  # repeated vectors tie
    rows += [(400, [0] * 6, 1), (410, [0.5] * 6, 7)]  # zero scores, and an anchor without positives
    left_out = [(950, rows[0][1], None), (None, rows[0][1], 0)]
    table = _vectors(spark, rows + rows[:20] + _odd_rows(6) + left_out)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, Staging(spark, "test"))
    assert sorted(tuple(r) for r in found.collect()) == _mined(rows, 10)


def test_sorted_lists_stop_early_and_keep_huge_scores_exact():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (5000, 2))
    vectors[:3] = 2**26, 2**26 - 1
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, np.int64), vectors)
    (places, scores), = lists.nearest(np.array([2**26, 2**26 - 3]), np.ones(5000, bool), [(-2**63, 2**63 - 1)], 3)
    assert places.tolist() == [0, 1, 2] and set(scores.tolist()) == {2**52 + (2**26 - 1) * (2**26 - 3)}


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(_vectors(spark, []), F.col("vec_id") == 0, Staging(spark, "test")).count() == 0
