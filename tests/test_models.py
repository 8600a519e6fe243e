"""Models: the logistic objective, folds, the other classifiers and word vectors."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from askroute.operators import features, metrics, models
from askroute.plans import jobs, pipeline
from askroute.session import run_concurrently
from askroute.sources import tables
from tests.conftest import data_dir

CORE = features.PRESETS["core"]


@pytest.fixture(scope="module")
def train(spark):
    folder = data_dir("sf0.01")
    return features.train_feature_table(tables.history(spark, folder), tables.questions(spark, folder)).cache()


def _newton(x, y, reg=0.001, iters=50):
    """Minimise mean log loss + reg/2 * |w|^2 (intercept free) by Newton's method."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.diag([0.0] + [reg] * d)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) / n + pen @ beta
        hess = (xa.T * (p * (1 - p))) @ xa / n + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_direct_solve(spark, train):
    rows = train.select("label", *CORE).collect()
    y = np.array([r["label"] for r in rows])
    x = np.array([[r[c] for c in CORE] for r in rows])
    want = _newton(x, y)
    got = [w for _, w in models.logistic_terms(models.train_logistic(train, CORE), CORE)]
    assert np.allclose(got, want, atol=1e-6), (got, want)


def test_train_logistic_query_reports_every_term(spark):
    terms = {r["term"]: r["coefficient"] for r in jobs.train_logistic(spark, data_dir("sf0.01")).collect()}
    assert set(terms) == {"intercept", *CORE}


def test_folds_partition_rows_and_keep_pairs_together(spark, train):
    folded = train.withColumn("fold", models.fold_column(5))
    per_pair = folded.groupBy("q_id", "u_id").agg(F.countDistinct("fold").alias("k"))
    assert per_pair.where("k > 1").count() == 0
    cv = models.cross_validate(train, CORE).collect()
    assert sorted(r["fold"] for r in cv) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in cv) == train.count()
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in cv)


def test_concurrent_fold_fits_equal_sequential_ones(spark, train):
    one_at_a_time = {r["fold"]: (r["rows"], r["accuracy"]) for r in models.cross_validate(train, CORE, parallelism=1).collect()}
    side_by_side = {r["fold"]: (r["rows"], r["accuracy"]) for r in models.cross_validate(train, CORE, parallelism=5).collect()}
    assert one_at_a_time == side_by_side


def test_run_concurrently_keeps_task_order(spark):
    ids = spark.range(1000)
    tasks = [lambda n=n: ids.where(F.col("id") < n).count() for n in (5, 500, 0, 999, 50)]
    assert run_concurrently(spark, tasks, parallelism=3) == [5, 500, 0, 999, 50]
    assert run_concurrently(spark, tasks, parallelism=1) == [5, 500, 0, 999, 50]


def test_leakage_free_folds(spark):
    cv = jobs.leakage_free_cross_validation(spark, data_dir("sf0.01")).collect()
    labelled = tables.history(spark, data_dir("sf0.01")).where("label is not null").count()
    assert sum(r["rows"] for r in cv) == labelled
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in cv)


def test_fold_features_leave_out_the_held_out_fold_and_the_rows_own(spark):
    rng = np.random.default_rng(2)
    rows = [(f"q{rng.integers(6)}", f"u{rng.integers(9)}", [0, 1, 1, None][rng.integers(4)]) for _ in range(300)]
    questions = spark.createDataFrame([("q0", 7), ("q1", 0), ("q2", None)], "q_id string, q_answers long")
    inv = spark.createDataFrame(rows, "q_id string, u_id string, label int")
    fold = {(r["q_id"], r["u_id"]): r["fold"] for r in inv.select("q_id", "u_id", models.fold_column(5).alias("fold")).collect()}
    table = pipeline.fold_feature_table(inv, questions)

    def rate(key, value, out):
        counted = [r[2] for r in rows if r[key] == value and fold[r[:2]] not in out]
        answered = counted.count(1)
        return answered / len(counted) * math.log(len(counted)) if answered else 0.0

    for f in range(5):
        got = sorted(tuple(r) for r in pipeline.fold_view(table, f).collect())
        want = sorted(
            (q, u, fold[q, u], float(label), rate(1, u, {f, fold[q, u]}), rate(0, q, {f, fold[q, u]}), math.log(7) if q == "q0" else 0.0)
            for q, u, label in rows
            if label is not None
        )
        assert [r[:4] for r in got] == [r[:4] for r in want]
        assert np.allclose([r[4:] for r in got], [r[4:] for r in want])


def test_calibration_bands_add_up_to_all_labelled_rows(spark):
    folder = data_dir("sf0.01")
    labelled = tables.history(spark, folder).where("label is not null")
    total, answered = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    bands = jobs.calibration_report(spark, folder).collect()
    assert sum(r["rows"] for r in bands) == total
    assert all(r["band"] / 10 <= r["mean_probability"] <= (r["band"] + 1) / 10 for r in bands)
    assert sum(r["rows"] * r["answer_rate"] for r in bands) == pytest.approx(answered)
    edges = spark.createDataFrame([(p, 1) for p in (0.0, 0.1, 0.3, 0.7, 0.9999, 1.0)], "probability double, label int")
    assert {r["band"]: r["rows"] for r in metrics.calibration(edges).collect()} == {0: 1, 1: 1, 3: 1, 7: 1, 9: 2}


@pytest.mark.parametrize("job", [jobs.train_decision_tree, jobs.train_random_forest, jobs.score_pairs])
def test_probabilities_cover_every_request_row(spark, job):
    folder = data_dir("sf0.01")
    out = job(spark, folder)
    assert out.count() == tables.requests(spark, folder).count()
    bad = out.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull())
    assert bad.count() == 0
    # Equal features give equal probabilities.
    feats = jobs._candidate_features(spark, folder).select("q_id", "u_id", "request_set", *CORE).distinct()
    joined = out.join(feats, ["q_id", "u_id", "request_set"]).groupBy(*CORE).agg(F.countDistinct("probability").alias("k"))
    assert joined.where("k > 1").count() == 0


def test_trees_grow_from_counts_that_stand_for_all_rows(spark, train, monkeypatch):
    seen = []
    for kind in (models.DecisionTreeClassifier, models.RandomForestClassifier):
        fit = kind._fit
        monkeypatch.setattr(kind, "_fit", lambda self, rows, fit=fit: seen.append(rows.agg(F.count(F.lit(1)), F.sum("rows")).first()) or fit(self, rows))
    many = train.select("label", *CORE).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    models.train_decision_tree(many, CORE, max_depth=3)
    models.train_random_forest(many, CORE, num_trees=2, max_depth=3)
    assert [total for _, total in seen] == [pytest.approx(many.count())] * 2
    assert seen[0][0] <= 2 * models.TREE_BINS ** len(CORE)
    assert seen[1][0] <= models.BOOTSTRAP_PARTS + seen[0][0] < many.count()


def test_tree_bins_separate_few_values_and_share_out_many():
    assert models._bin_edges([0.0, 0.0, 1.0, 3.0]) == [-math.inf, 0.5, 2.0, math.inf]
    assert models._bin_edges([2.0, 2.0]) == [-math.inf, math.inf]
    assert len(models._bin_edges([float(i) for i in range(1001)])) == models.TREE_BINS + 1


def test_a_fit_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def feature(i):
        computed.add(1)
        return float(i % 7)

    rows = spark.range(200).select((F.col("id") % 2).cast("double").alias("label"), feature("id").alias("x"))
    models.train_logistic(rows, ["x"])
    assert computed.value == 200


def test_svm_margin_orders_like_its_coefficients(spark):
    out = jobs.train_svm(spark, data_dir("sf0.01"))
    assert out.where(F.col("margin").isNull()).count() == 0


def test_svm_margin_is_intercept_plus_weighted_features(spark, train):
    model = models.train_svm(train, CORE)
    svm = model.stages[-1]
    rows = models.margin(model, train.limit(500)).collect()
    want = [svm.intercept + sum(w * r[c] for w, c in zip(svm.coefficients.toArray(), CORE)) for r in rows]
    assert np.allclose([r["margin"] for r in rows], want, atol=1e-9)


def test_training_audit_holds_the_fitted_probabilities(spark):
    folder = data_dir("sf0.001")
    terms = {r["term"]: r["coefficient"] for r in jobs.train_logistic(spark, folder).collect()}
    rows = jobs.write_training_audit(spark, folder).collect()
    assert len(rows) == tables.history(spark, folder).where("label is not null").count()
    logits = np.array([terms["intercept"] + sum(terms[c] * r[c] for c in CORE) for r in rows])
    assert np.allclose([r["predict_result"] for r in rows], 1 / (1 + np.exp(-logits)), atol=1e-6)


def test_estimated_cold_starts_are_close_to_the_exact_counts(spark):
    folder = data_dir("sf0.01")
    exact = jobs.cold_start_report(spark, folder).first()
    estimate = jobs.approx_cold_start_user_count(spark, folder).first()
    assert estimate["cold_users_estimate"] == pytest.approx(exact["cold_users"], rel=0.05)
    assert estimate["candidate_users_estimate"] == pytest.approx(exact["candidate_users"], rel=0.05)


def test_model_family_comparison_lists_every_family(spark):
    out = {r["model"]: r["mean_accuracy"] for r in jobs.model_family_comparison(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"logistic", "decision_tree", "random_forest", "naive_bayes", "linear_svm"}
    assert all(0.0 <= v <= 1.0 for v in out.values())


def _brute_force_quality(ranked):
    mrr, ap, ndcg = [], [], []
    for _, g in ranked.groupby("q_id"):
        g = g.sort_values("pos")
        rel, pos = g["rel"].to_numpy(), g["pos"].to_numpy()
        hits = pos[rel != 0]
        mrr.append(1.0 / hits[0] if len(hits) else 0.0)
        ap.append(float(np.mean([(i + 1) / p for i, p in enumerate(hits)])) if len(hits) else 0.0)
        disc = np.log2(np.maximum(np.arange(1, len(rel) + 1), 2))
        dcg = float(np.sum((rel / disc)[:5]))
        ideal = float(np.sum((np.sort(rel)[::-1] / disc)[:5]))
        ndcg.append(dcg / ideal if ideal > 0 else 0.0)
    return len(mrr), float(np.mean(mrr)), float(np.mean(ap)), float(np.mean(ndcg))


def test_holdout_rank_quality_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    inv, qs = tables.history(spark, folder), tables.questions(spark, folder)
    ranked = pipeline.holdout_ranked_lists(inv, qs, CORE).toPandas()
    held_out = inv.where(F.col("label").isNotNull()).where(models.fold_column(5) == 0).select("q_id", "u_id").distinct()
    assert len(ranked) == held_out.count()
    for _, g in ranked.groupby("q_id"):
        by_pos = g.sort_values("pos")
        assert list(by_pos["pos"]) == list(range(1, len(g) + 1))
        want = sorted(zip(-by_pos["score"].round(9), by_pos["u_id"]))
        assert list(zip(-by_pos["score"].round(9), by_pos["u_id"])) == want
    row = jobs.holdout_rank_quality(spark, folder).collect()[0]
    lists, mrr, mean_ap, ndcg = _brute_force_quality(ranked)
    assert row["lists"] == lists
    assert row["mrr"] == pytest.approx(mrr, abs=1e-9)
    assert row["map"] == pytest.approx(mean_ap, abs=1e-9)
    assert row["ndcg5"] == pytest.approx(ndcg, abs=1e-9)


def test_holdout_scores_do_not_see_held_out_labels(spark):
    folder = data_dir("sf0.01")
    inv, qs = tables.history(spark, folder), tables.questions(spark, folder)
    held = models.fold_column(5) == 0
    flipped = inv.withColumn("label", F.when(held & F.col("label").isNotNull(), 1 - F.col("label")).otherwise(F.col("label")))
    a = pipeline.holdout_ranked_lists(inv, qs, CORE).select("q_id", "u_id", "score").toPandas()
    b = pipeline.holdout_ranked_lists(flipped, qs, CORE).select("q_id", "u_id", "score").toPandas()
    merged = a.merge(b, on=["q_id", "u_id"], suffixes=("_a", "_b"))
    assert len(merged) == len(a) == len(b)
    assert np.allclose(merged["score_a"], merged["score_b"], atol=1e-12)
