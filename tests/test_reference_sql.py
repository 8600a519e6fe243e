"""Each query against its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from askroute.operators import diagnostics, features, stats, tags
from askroute.plans import jobs, lists
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "user_answer_stats": (jobs.user_answer_stats, stats.USER_ANSWER_STATS_SQL),
    "question_answer_stats": (jobs.question_answer_stats, stats.QUESTION_ANSWER_STATS_SQL),
    "user_activity_score": (jobs.user_activity_score, stats.USER_ACTIVITY_SCORE_SQL),
    "question_ease_score": (jobs.question_ease_score, stats.QUESTION_EASE_SCORE_SQL),
    "log_popularity": (jobs.log_popularity, stats.LOG_POPULARITY_SQL),
    "question_hot_score": (jobs.question_hot_score, stats.QUESTION_HOT_SCORE_SQL),
    "answers_by_tagged_users": (jobs.answers_by_tagged_users, tags.ANSWERS_BY_TAGGED_USERS_SQL),
    "user_top_tags": (jobs.user_top_tags, tags.USER_TOP_TAGS_SQL),
    "user_tag_answer_count": (jobs.user_tag_answer_count, tags.USER_TAG_ANSWER_COUNT_SQL),
    "cold_start_report": (jobs.cold_start_report, diagnostics.COLD_START_REPORT_SQL),
    "cold_start_users": (jobs.cold_start_users, diagnostics.COLD_START_USERS_SQL),
    "cold_start_pair_count": (jobs.cold_start_pair_count, diagnostics.COLD_START_PAIR_COUNT_SQL),
    "cold_start_questions": (jobs.cold_start_questions, diagnostics.COLD_START_QUESTIONS_SQL),
    "validate_profile_keys": (jobs.validate_profile_keys, diagnostics.VALIDATE_PROFILE_KEYS_SQL),
    "train_features": (jobs.train_features, features.TRAIN_FEATURES_SQL),
    "fill_feature_defaults": (jobs.fill_feature_defaults, features.FILL_FEATURE_DEFAULTS_SQL),
    "train_feature_table": (jobs.train_feature_table, features.TRAIN_FEATURE_TABLE_SQL),
    "predict_feature_table": (jobs.predict_feature_table, features.PREDICT_FEATURE_TABLE_SQL),
    "select_feature_set": (jobs.select_feature_set, features.SELECT_FEATURE_SET_SQL),
    "feature_selection_tables": (jobs.feature_selection_tables, features.FEATURE_SELECTION_TABLES_SQL),
    "additive_score": (jobs.additive_score, features.ADDITIVE_SCORE_SQL),
    "zero_low_scores": (jobs.zero_low_scores, features.ZERO_LOW_SCORES_SQL),
    "rank_candidates": (jobs.rank_candidates, lists.RANK_CANDIDATES_SQL),
    "rank_top5_invitees": (jobs.rank_top5_invitees, lists.RANK_TOP5_INVITEES_SQL),
    "mean_reciprocal_rank": (jobs.mean_reciprocal_rank, lists.MEAN_RECIPROCAL_RANK_SQL),
    "r_precision": (jobs.r_precision, lists.R_PRECISION_SQL),
    "precision_at_k": (jobs.precision_at_k, lists.PRECISION_AT_K_SQL),
    "average_precision": (jobs.average_precision, lists.AVERAGE_PRECISION_SQL),
    "mean_average_precision": (jobs.mean_average_precision, lists.MEAN_AVERAGE_PRECISION_SQL),
    "dcg_at_k": (jobs.dcg_at_k, lists.DCG_AT_K_SQL),
    "ndcg_at_k": (jobs.ndcg_at_k, lists.NDCG_AT_K_SQL),
    "additive_ranking_quality": (jobs.additive_ranking_quality, lists.ADDITIVE_RANKING_QUALITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(scale), sql)
