"""New invitees against all pairs, and answer probabilities from tag and activity features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askroute.operators import suggestions
from askroute.plans import jobs
from askroute.sources import tables
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_invitees_equal_the_best_of_all_pairs(spark, scale):
    assert_same_rows(jobs.suggest_new_invitees(spark, data_dir(scale)), duck(scale), suggestions.NEW_INVITEES_SQL)


def test_a_question_with_nearly_everyone_invited_gets_the_rest(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "RUN", 4)
    experts = spark.createDataFrame([(f"u{i:02d}", ["1", "2"], [], []) for i in range(30)], "u_id string, u_labels array<string>, u_profile_words array<string>, u_profile_chars array<string>")
    questions = spark.createDataFrame([("busy", "1"), ("new", "2"), ("untagged", ""), ("nobody", "3")], "q_id string, q_label string")
    inv = spark.createDataFrame([("busy", f"u{i:02d}", i % 2) for i in range(27)], "q_id string, u_id string, label int")
    got = suggestions.new_invitees(questions, experts, inv, k=5).collect()
    assert sorted((r["q_id"], r["pos"], r["u_id"]) for r in got) == [("busy", i + 1, f"u{27 + i}") for i in range(3)] + [("new", i + 1, f"u{i:02d}") for i in range(5)]


def test_heuristic_model_scores_every_request_alike_for_equal_features(spark):
    folder = data_dir("sf0.01")
    scored = jobs.heuristic_model_predictions(spark, folder)
    requests = tables.requests(spark, folder)
    assert scored.count() == requests.count() and scored.where("label is null or label <= 0 or label >= 1").count() == 0
    features = jobs.heuristic_features(spark, folder).drop("request_set").distinct()
    slots = [c for c in features.columns if c not in ("q_id", "u_id")]
    joined = scored.distinct().join(features, (F.col("qid") == F.col("q_id")) & (F.col("uid") == F.col("u_id")))
    assert joined.groupBy(*slots).agg((F.max("label") - F.min("label")).alias("gap")).where("gap > 1e-12").count() == 0
