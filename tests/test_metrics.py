"""Ranking metrics on the documented examples, one ranked list per group."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from askroute.operators import metrics

G = [3, 2, 3, 0, 0, 1, 2, 2, 3, 0]
B = [1, 1, 0, 1, 0, 1, 0, 0, 0, 1]


def ranked(spark, *lists):
    rows = [(f"g{i}", pos, float(rel)) for i, rels in enumerate(lists) for pos, rel in enumerate(rels, start=1)]
    return spark.createDataFrame(rows, "group string, pos int, rel double")


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


@pytest.mark.parametrize(
    "lists, want",
    [
        (([0, 0, 1], [0, 1, 0], [1, 0, 0]), 11 / 18),
        (([0, 0, 0], [0, 1, 0], [1, 0, 0]), 1 / 2),
        (([0, 0, 0, 1], [1, 0, 0], [1, 0, 0]), 3 / 4),
    ],
)
def test_mean_reciprocal_rank(spark, lists, want):
    assert one(metrics.mean_reciprocal_rank(ranked(spark, *lists)), "mrr") == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("rels, want", [([0, 0, 1], 1 / 3), ([0, 1, 0], 1 / 2), ([1, 0, 0], 1.0)])
def test_r_precision(spark, rels, want):
    assert one(metrics.r_precision(ranked(spark, rels)), "r_precision") == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("k, want", [(1, 0.0), (2, 0.0), (3, 1 / 3), (4, None)])
def test_precision_at_k(spark, k, want):
    got = one(metrics.precision_at_k(ranked(spark, [0, 0, 1]), k), "precision_at_k")
    assert got == (None if want is None else pytest.approx(want, abs=1e-9))


def test_precision_at_k_strict_raises_on_short_list(spark):
    with pytest.raises(PySparkException):
        metrics.precision_at_k(ranked(spark, [0, 0, 1]), 4, strict=True).collect()


def test_precision_at_k_rejects_bad_k(spark):
    with pytest.raises(ValueError):
        metrics.precision_at_k(ranked(spark, [0, 0, 1]), 0)


def test_average_precision(spark):
    assert one(metrics.average_precision(ranked(spark, B)), "average_precision") == pytest.approx(47 / 60, abs=1e-9)


def test_mean_average_precision(spark):
    assert one(metrics.mean_average_precision(ranked(spark, B)), "map") == pytest.approx(47 / 60, abs=1e-9)
    assert one(metrics.mean_average_precision(ranked(spark, B, [0])), "map") == pytest.approx(47 / 120, abs=1e-9)


@pytest.mark.parametrize(
    "method, k, want",
    [(0, 1, 3.0), (0, 2, 5.0), (0, 10, 9.6051177392), (0, 11, 9.6051177392), (1, 1, 3.0), (1, 2, 4.2618595071)],
)
def test_dcg_at_k(spark, method, k, want):
    assert one(metrics.dcg_at_k(ranked(spark, G), k, method), "dcg") == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize(
    "rels, k, method, want",
    [(G, 1, 0, 1.0), ([2, 1, 2, 0], 4, 0, 0.9203032078), ([0], 1, 0, 0.0), ([1], 2, 0, 1.0), ([2, 1, 2, 0], 4, 1, 0.9651954696)],
)
def test_ndcg_at_k(spark, rels, k, method, want):
    assert one(metrics.ndcg_at_k(ranked(spark, rels), k, method), "ndcg") == pytest.approx(want, abs=1e-9)


def test_dcg_rejects_unknown_method(spark):
    with pytest.raises(ValueError):
        metrics.dcg_at_k(ranked(spark, G), 3, method=2)


def test_ndcg_between_zero_and_one_for_random_lists(spark):
    import random

    rng = random.Random(7)
    lists = [[rng.choice([0, 0, 1, 2, 3]) for _ in range(rng.randint(1, 30))] for _ in range(40)]
    vals = [r["ndcg"] for r in metrics.ndcg_at_k(ranked(spark, *lists), 5).collect()]
    assert len(vals) == 40 and all(0.0 <= v <= 1.0 + 1e-12 for v in vals)
