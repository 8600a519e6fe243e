"""Properties: skew-safe ranking and joins equal their plain forms, and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askroute.operators import features, stats
from askroute.operators.joins import salted_join
from askroute.operators.ranking import rank_within_groups, score_order
from askroute.plans import jobs
from askroute.sources import tables
from tests.conftest import data_dir, rows_of_spark

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Rows (group, item, score) where group "hot" holds at least a third of all rows.
skewed_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 40), st.integers(-3, 3)), min_size=1, max_size=60
).map(lambda rows: rows + [("hot", i, s) for _, i, s in rows] * 2)


def _expected_positions(rows):
    out = {}
    for group in {g for g, _, _ in rows}:
        members = sorted({(i, s) for g, i, s in rows if g == group}, key=lambda r: (-r[1], r[0]))
        for pos, (item, _) in enumerate(members, start=1):
            out[(group, item)] = pos
    return out


@SLOW
@given(rows=skewed_rows, partitions=st.sampled_from([1, 3, 7]))
def test_rank_within_groups_equals_sorting_each_group(spark, rows, partitions):
    distinct = sorted({(g, i): s for g, i, s in rows}.items())
    df = spark.createDataFrame([(g, f"u{i:03d}", float(s)) for (g, i), s in distinct], "q_id string, u_id string, score double")
    ranked = rank_within_groups(df, "q_id", score_order("score", "u_id"), partitions=partitions)
    got = {(r["q_id"], int(r["u_id"][1:])): r["pos"] for r in ranked.collect()}
    assert got == _expected_positions([(g, i, s) for (g, i), s in distinct])


@SLOW
@given(rows=skewed_rows, buckets=st.sampled_from([1, 4, 16]), how=st.sampled_from(["left", "inner"]))
def test_salted_join_equals_plain_join(spark, rows, buckets, how):
    fact = spark.createDataFrame([(g, i, s) for g, i, s in rows], "key string, item int, v int")
    per_key = spark.createDataFrame([("hot", 1.0), ("a", 2.0), ("c", 3.0)], "key string, w double")
    hot = spark.createDataFrame([("hot",), ("a",)], "key string")
    salted = salted_join(fact, per_key, "key", how, hot=hot, spread_by=["item"], buckets=buckets)
    plain = fact.join(per_key, "key", how)
    assert rows_of_spark(salted.select("key", "item", "v", "w")) == rows_of_spark(plain.select("key", "item", "v", "w"))


def test_statistics_and_features_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    inv, qs = tables.history(spark, folder), tables.questions(spark, folder)
    for make in (
        lambda h: stats.user_answer_stats(h),
        lambda h: stats.question_answer_stats(h),
        lambda h: features.train_feature_table(h, qs),
    ):
        one = rows_of_spark(make(inv.coalesce(1)))
        many = rows_of_spark(make(inv.repartition(13, F.col("label"))))
        assert one == many


def test_feature_tables_keep_their_row_counts(spark):
    folder = data_dir("odd")
    inv, qs, req = tables.history(spark, folder), tables.questions(spark, folder), tables.requests(spark, folder)
    assert features.train_feature_table(inv, qs).count() == inv.where(F.col("label").isNotNull()).count()
    assert features.candidate_features(req, inv, qs).count() == req.count()


PLANNED_JOBS = [
    "user_answer_stats",
    "question_answer_stats",
    "train_features",
    "train_feature_table",
    "predict_feature_table",
    "enrich_candidates",
    "enrich_invitations",
    "heuristic_features",
    "history_tag_affinity",
    "user_tag_answer_count",
    "user_top_tags",
    "answers_by_tagged_users",
    "cold_start_users",
    "cold_start_pair_count",
    "rank_top5_invitees",
    "embedding_corpus",
    "tag_rouge1",
    "word_overlap",
]


def test_plans_have_no_row_at_a_time_udf_or_cross_join(spark, capsys):
    folder = data_dir("sf0.001")
    for name in PLANNED_JOBS:
        getattr(jobs, name)(spark, folder).explain()
        plan = capsys.readouterr().out
        assert "Physical Plan" in plan, name
        for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
