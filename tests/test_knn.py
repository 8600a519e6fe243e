"""k-nearest-neighbour scores against a brute-force DuckDB version and hand-made points."""

from __future__ import annotations

from askroute.operators import features, knn
from askroute.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck

KNN_SQL = knn.brute_force_sql(*features.KNN_SCORES_SQL_INPUTS)


def test_knn_matches_brute_force(spark):
    assert_same_rows(jobs.knn_scores(spark, data_dir("sf0.01")), duck("sf0.01"), KNN_SQL, tol=1e-7)


def test_ties_share_slots_and_small_sets(spark):
    train = spark.createDataFrame(
        [(1.0, 0.0), (0.0, 0.0), (1.0, 1.0), (0.0, 1.0), (1.0, 1.0), (0.0, 5.0)], "label double, x double"
    )
    queries = spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "x double")
    got = {r["x"]: r["knn_score"] for r in knn.knn_vector_scores(train, queries, ["x"], k=3).collect()}
    # x=0: two rows at 0 (one answered), then three tied rows at 1 (two answered) share one slot.
    assert abs(got[0.0] - (1 + 2 / 3) / 3) < 1e-12
    # x=1: the three rows at x=1 (two answered) fill k exactly.
    assert abs(got[1.0] - 2 / 3) < 1e-12
    # x=3: nearest are x=1 (3 rows, distance 2), x=5 at distance 2 too: 4 tied rows for 3 slots.
    assert abs(got[3.0] - (3 * 2 / 4) / 3) < 1e-12
    few = knn.knn_vector_scores(train.limit(2), queries, ["x"], k=3).collect()
    assert all(abs(r["knn_score"] - 0.5) < 1e-12 for r in few)
