"""Jobs over invitations as they arrive: assignment, features known at a time, drift and stream scoring."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from askroute.operators import as_of, assignment
from askroute.plans import jobs
from askroute.sources import intake, tables
from askroute.streaming import scoring
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


def greedy(pairs, per_question, per_expert):
    """The rule itself: one pass from the best pair down."""
    questions, experts, out = Counter(), Counter(), []
    for q, u, score in sorted(pairs, key=lambda p: (-round(p[2], 9), p[0], p[1])):
        if questions[q] < per_question and experts[u] < per_expert:
            questions[q] += 1
            experts[u] += 1
            out.append((q, questions[q], u, score))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_assignment_equals_one_pass_from_the_best_pair(spark, seed):
    # Made-up scores with many ties; one question is asked of everybody.
    rng = random.Random(seed)
    pairs = {(f"q{0 if rng.random() < 0.3 else rng.randrange(20)}", f"u{rng.randrange(30)}") for _ in range(300)}
    rows = [(q, u, rng.randrange(8) / 4) for q, u in sorted(pairs)]
    got = assignment.assign_invitations(spark.createDataFrame(rows, "q_id string, u_id string, score double"), 3, 2)
    assert sorted(tuple(r) for r in got.collect()) == greedy(rows, 3, 2)


def test_assigned_requests_equal_one_pass(spark):
    folder = data_dir("sf0.01")
    scores = [(r["q_id"], r["u_id"], r["score"]) for r in jobs.rank_candidates(spark, folder).collect()]
    assert sorted(tuple(r) for r in jobs.assign_invitations(spark, folder).collect()) == greedy(scores, 5, 5)


def test_nothing_to_assign(spark):
    empty = spark.createDataFrame([], "q_id string, u_id string, score double")
    assert assignment.assign_invitations(empty).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_features_know_only_what_came_before(spark, scale):
    assert_same_rows(jobs.point_in_time_training_table(spark, data_dir(scale)), duck(scale), as_of.POINT_IN_TIME_SQL)


def test_drift_report_covers_every_arrived_invitation(spark):
    folder = data_dir("sf0.01")
    days = jobs.model_drift_report(spark, folder).collect()
    assert sum(r["rows"] for r in days) == jobs.load_invitations(spark, folder).count()
    assert len({r["day"] for r in days}) == len(days) > 1
    for r in days:
        assert 0 <= r["answer_rate"] <= 1 and 0 < r["mean_probability"] < 1
        assert 0 < r["log_loss"] < math.inf


def test_stream_scores_equal_a_batch_run_after_a_stop_in_mid_batch(spark, monkeypatch):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="askroute-scoring-")
    lines = tables.intake(spark, folder)
    lines.repartition(4, "line_no").write.parquet(f"{root}/landing")
    scoring.save_scorer(tables.history(spark, folder), tables.questions(spark, folder), f"{root}/scorer")
    run = (spark, f"{root}/scorer", f"{root}/landing", f"{root}/out", f"{root}/progress")

    # The second batch stops after its scores are written and before its lines are registered.
    quarantine, calls = intake.quarantine, []

    def stopping(classified):
        calls.append(1)
        if len(calls) == 2:
            return classified.select(F.raise_error(F.lit("stopped")).alias("reason"))
        return quarantine(classified)

    monkeypatch.setattr(intake, "quarantine", stopping)
    with pytest.raises(StreamingQueryException):
        scoring.score_candidate_stream(*run, max_files_per_trigger=1)
    lines.where("line_no % 3 = 0").coalesce(1).write.mode("append").parquet(f"{root}/landing")  # redelivered
    scored = scoring.score_candidate_stream(*run, max_files_per_trigger=1)

    classified = intake.classify_lines(lines)
    wanted = intake.load_candidates(classified)
    assert rows_of_spark(scored.drop("probability")) == rows_of_spark(wanted)
    batch = jobs.score_pairs(spark, folder).select("q_id", "u_id", F.col("probability").alias("p")).distinct()
    both = scored.join(batch, ["q_id", "u_id"])
    assert both.count() > 0 and both.where("abs(probability - p) > 1e-9").count() == 0
    rejected = spark.read.parquet(f"{root}/out/quarantine").select("drop_id", "line_no", "reason")
    asked = F.col("file_kind").isin(*intake.CANDIDATE_KINDS)
    assert rows_of_spark(rejected) == rows_of_spark(quarantine(classified.where(asked)).select("drop_id", "line_no", "reason"))
