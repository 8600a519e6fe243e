"""Tag reports, labelled heuristic features, browsing by question, hot keys and sparse LibSVM lines."""

from __future__ import annotations

import pytest

from askroute.operators import diagnostics, tags
from askroute.operators.joins import keys_by_frequency, salted_join, salted_side
from askroute.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "tag_answer_rate": (jobs.tag_answer_rate, tags.TAG_ANSWER_RATE_SQL),
    "tag_coverage_report": (jobs.tag_coverage_report, tags.TAG_COVERAGE_REPORT_SQL),
    "labelled_heuristic_features": (jobs.labelled_heuristic_features, tags.LABELLED_HEURISTIC_FEATURES_SQL),
    "browse_by_question": (jobs.browse_by_question, diagnostics.BROWSE_BY_QUESTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("sf0.01")), duck("sf0.01"), sql)


def test_optional_features_take_their_slots(spark):
    names = [*tags.HEURISTIC_SLOTS, *tags.OPTIONAL_FEATURES, "label"]
    row = spark.createDataFrame([tuple(float(i) for i in range(9))], names)
    assert tuple(tags.choose_slots(row).first()) == (0, 1, 2, 3, 4, 8)
    assert tuple(tags.choose_slots(row, ["affinity", "hot_score"]).first()) == (0, 6, 7, 3, 4, 8)


def test_every_key_above_an_even_share_is_spread(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        fact = spark.range(480).selectExpr("if(id < 400, id % 40, id) as k", "id as v")
        assert {r["k"] for r in keys_by_frequency(fact, "k").collect()} >= set(range(40))
        side = spark.range(450).selectExpr("id as k", "id * 2 as w")
        got = salted_join(fact, side, "k", buckets=4).select("k", "v", "w").collect()
        assert sorted(got, key=str) == sorted(fact.join(side, "k", "left").select("k", "v", "w").collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [8, 64, 200])
def test_copies_of_the_small_side_follow_the_rows_of_a_key(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        # Key 0 has half of all rows, 199 others share the rest evenly.
        fact = spark.range(19_900 * 2).selectExpr("if(id % 2 = 0, 0, 1 + (id div 2) % 199) as k", "id as v")
        side = spark.range(200).selectExpr("id as k", "id * 2 as w")
        hot = keys_by_frequency(fact, "k")
        copies = {r["k"]: r["count"] for r in salted_side(side, "k", hot).groupBy("k").count().collect()}
        added = sum(copies.values()) - len(copies)
        assert added < 2 * partitions and copies[0] >= partitions // 2 and set(copies) == set(range(200))
        assert salted_join(fact, side, "k", hot=hot, spread_by=["v"]).where("w = 2 * k").count() == fact.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
