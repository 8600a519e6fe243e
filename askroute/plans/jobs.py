"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds the five tables as ``{name}.parquet``. Jobs that write
outputs write them to a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.functions.columns import sigmoid
from askroute.operators import as_of, assignment, diagnostics, embeddings, features, knn, metrics, models, profiles, stats, suggestions, tags, upsert
from askroute.operators.ranking import rank_candidates as rank_by_score
from askroute.plans import lists
from askroute.plans.ingest import ingest_intake, load_kind
from askroute.plans.pipeline import (
    compare_model_families,
    compare_presets,
    feature_rows,
    held_out_probabilities,
    holdout_ranked_lists,
    leakage_free_cv,
    learned_similarity,
    run_on_heuristics,
    run_pipeline,
)
from askroute.session import fresh_path
from askroute.sources import intake as intake_parsing
from askroute.sources import catalog, sinks, tables
from askroute.streaming import intake_stream, scoring

CORE = features.PRESETS["core"]


def _history(spark, folder):
    return tables.history(spark, folder)


# ---------------------------------------------------------------- statistics


def user_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_answer_stats(_history(spark, folder))


def question_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.question_answer_stats(_history(spark, folder))


def user_activity_score(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_activity_score(_history(spark, folder))


def question_ease_score(spark: SparkSession, folder: str) -> DataFrame:
    return stats.question_ease_score(_history(spark, folder), adjustment=1.0)


def log_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return stats.log_popularity(tables.questions(spark, folder))


def question_hot_score(spark: SparkSession, folder: str) -> DataFrame:
    return stats.question_hot_score(tables.questions(spark, folder))


# ------------------------------------------------------------------ features


def train_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.train_features(_history(spark, folder), tables.questions(spark, folder))


def fill_feature_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return features.fill_feature_defaults(train_features(spark, folder))


def _write_parquet(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def train_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the filled training feature table and return it."""
    table = features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))
    return _write_parquet(table, spark, "train_features")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the filled training feature table as a catalog table (dropped and rebuilt) and scan it back."""
    table = features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))
    return catalog.materialize_table(table, f"{catalog.stage_database(spark)}.train_features", mode="overwrite")


def _candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.candidate_features(
        tables.requests(spark, folder), _history(spark, folder), tables.questions(spark, folder)
    )


def predict_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the filled candidate feature table and return it."""
    return _write_parquet(_candidate_features(spark, folder), spark, "candidate_features")


def select_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    return features.select_feature_set(_candidate_features(spark, folder), "rates", ids=("q_id", "u_id", "request_set"))


def feature_selection_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the core-preset training and candidate tables (same column order); return the training one."""
    train = features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))
    selected = features.select_feature_set(train, "core", label="label")
    cand = features.select_feature_set(_candidate_features(spark, folder), "core", ids=("q_id", "u_id", "request_set"))
    _write_parquet(cand, spark, "selected_candidates")
    return _write_parquet(selected, spark, "selected_training")


def additive_score(spark: SparkSession, folder: str) -> DataFrame:
    feats = train_features(spark, folder)
    return features.additive_score(feats).select("q_id", "u_id", "label", "s")


def zero_low_scores(spark: SparkSession, folder: str) -> DataFrame:
    cand = _candidate_features(spark, folder)
    scored = cand.withColumn("probability", features.stand_in_probability(cand))
    return features.zero_low_scores(scored).select("q_id", "u_id", "request_set", "probability")


# ---------------------------------------------------------- profiles and tags


def split_token_lists(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.split_token_lists(tables.experts(spark, folder)).select("u_id", *profiles.PROFILE_LISTS)


def enrich_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.enrich_candidates(
        tables.requests(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder)
    )


def enrich_invitations(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.enrich_invitations(
        _history(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder)
    )


def tag_match(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_match(enrich_candidates(spark, folder)).select("q_id", "u_id", "request_set", "tag_match")


def tag_rouge1(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_rouge1(enrich_candidates(spark, folder)).select("q_id", "u_id", "request_set", "tag_rouge1")


def word_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return tags.word_overlap(enrich_candidates(spark, folder)).select("q_id", "u_id", "request_set", "word_overlap")


def heuristic_features(spark: SparkSession, folder: str) -> DataFrame:
    return tags.heuristic_features(
        tables.requests(spark, folder), _history(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder)
    )


def labelled_heuristic_features(spark: SparkSession, folder: str) -> DataFrame:
    return tags.labelled_heuristic_features(_history(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder))


def tag_answer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_answer_rate(_history(spark, folder), tables.questions(spark, folder))


def tag_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return tags.tag_coverage_report(tables.questions(spark, folder), tables.experts(spark, folder), _history(spark, folder))


def user_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    return tags.user_top_tags(_history(spark, folder), tables.questions(spark, folder))


def history_tag_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return tags.history_tag_affinity(tables.requests(spark, folder), _history(spark, folder), tables.questions(spark, folder))


def user_tag_answer_count(spark: SparkSession, folder: str) -> DataFrame:
    return tags.user_tag_answer_count(tables.requests(spark, folder), _history(spark, folder), tables.questions(spark, folder))


def answers_by_tagged_users(spark: SparkSession, folder: str) -> DataFrame:
    return tags.answers_by_tagged_users(_history(spark, folder), tables.experts(spark, folder), pattern="18")


# --------------------------------------------------------------- diagnostics


def cold_start_users(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.cold_start_users(tables.requests(spark, folder), _history(spark, folder))


def cold_start_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.cold_start_pair_count(tables.requests(spark, folder), _history(spark, folder))


def cold_start_questions(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.cold_start_questions(tables.requests(spark, folder), _history(spark, folder))


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.cold_start_report(tables.requests(spark, folder), _history(spark, folder))


def approx_cold_start_user_count(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.approx_cold_start_user_count(tables.requests(spark, folder), _history(spark, folder))


def lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every invitation of the most-invited expert (ties: smallest u_id)."""
    inv = _history(spark, folder)
    return diagnostics.lookup_rows_of(inv, "u_id", diagnostics.most_frequent(inv, "u_id")).select("q_id", "u_id", "label")


def search_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of questions titled exactly like the most-invited question whose profile contains '11'."""
    inv = _history(spark, folder)
    qs = tables.questions(spark, folder)
    top_q = diagnostics.most_frequent(inv, "q_id")
    words = qs.join(F.broadcast(top_q), "q_id", "left_semi").select("q_words")
    return diagnostics.search_pairs(inv, tables.experts(spark, folder), qs, words, profile_contains="11", limit=200)


def browse_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.browse_sorted(_history(spark, folder), tables.questions(spark, folder), limit=200)


def browse_by_question(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.browse_by_question(_history(spark, folder), tables.questions(spark, folder))


def validate_profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.validate_profile_keys(tables.experts(spark, folder), tables.questions(spark, folder))


# -------------------------------------------------------------------- ranking


def _scored_requests(spark, folder):
    """Every distinct requested pair with its additive score."""
    requests = tables.requests(spark, folder)
    return lists.additive_scores(requests.select("q_id", "u_id").distinct(), _history(spark, folder), taken_from=requests)


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_requests(spark, folder)
    return rank_by_score(scored, "q_id", "score", "u_id").select("q_id", "pos", "u_id", "score")


def rank_top5_invitees(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored_requests(spark, folder)
    return rank_by_score(scored, "q_id", "score", "u_id", k=5).select(
        "q_id", F.col("pos").cast("int").alias("pos"), "u_id", "score"
    )


def suggest_new_invitees(spark: SparkSession, folder: str) -> DataFrame:
    """Five further experts for every question, out of those who follow its tag and weren't invited."""
    return suggestions.new_invitees(tables.questions(spark, folder), tables.experts(spark, folder), _history(spark, folder))


def _share_lists(spark, folder):
    return lists.lists_by_answer_share(_history(spark, folder))


def mean_reciprocal_rank(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.mean_reciprocal_rank(_share_lists(spark, folder), group="q_id")


def r_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.r_precision(_share_lists(spark, folder), group="q_id")


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precision_at_k(_share_lists(spark, folder), 5, group="q_id")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(_share_lists(spark, folder), group="q_id")


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.mean_average_precision(_share_lists(spark, folder), group="q_id")


def dcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.dcg_at_k(_share_lists(spark, folder), 10, 0, group="q_id")


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ndcg_at_k(_share_lists(spark, folder), 10, 0, group="q_id")


def _list_quality(ranked: DataFrame) -> DataFrame:
    """Number of per-question lists, MRR, MAP and mean NDCG@5 of ranked (q_id, pos, rel) lists."""
    rr = metrics.reciprocal_ranks(ranked, group="q_id")
    ap = metrics.average_precision(ranked, group="q_id")
    nd = metrics.ndcg_at_k(ranked, 5, 0, group="q_id")
    per_list = rr.join(ap, "q_id").join(nd, "q_id")
    return per_list.agg(
        F.count(F.lit(1)).alias("lists"),
        F.avg("rr").alias("mrr"),
        F.avg("average_precision").alias("map"),
        F.avg("ndcg").alias("ndcg5"),
    )


def additive_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """MRR, MAP and mean NDCG@5 of the additive score as a ranker of each question's invited experts."""
    return _list_quality(lists.lists_by_additive_score(_history(spark, folder)))


def holdout_rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """MRR, MAP and mean NDCG@5 of the core logistic model ranking each question's held-out experts.

    The held-out experts are the pairs of one pair-hashed fold of the history;
    neither the model nor any rate feature it uses has seen their labels.
    """
    return _list_quality(holdout_ranked_lists(_history(spark, folder), tables.questions(spark, folder), CORE))


# ---------------------------------------------------------------- raw intake


def _classified(spark, folder):
    return intake_parsing.classify_lines(tables.intake(spark, folder))


def ingest_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_intake(tables.intake(spark, folder), fresh_path(spark, "intake"))


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    return load_kind(tables.intake(spark, folder), fresh_path(spark, "users"), "users")


def load_questions(spark: SparkSession, folder: str) -> DataFrame:
    return load_kind(tables.intake(spark, folder), fresh_path(spark, "questions"), "questions")


def load_invitations(spark: SparkSession, folder: str) -> DataFrame:
    return load_kind(tables.intake(spark, folder), fresh_path(spark, "invitations"), "invitations")


def load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return load_kind(tables.intake(spark, folder), fresh_path(spark, "candidates"), "candidates")


# --------------------------------------------------------------------- sinks


def write_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    train = features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))
    path = fresh_path(spark, "libsvm")
    sinks.write_libsvm(train, CORE, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    train = features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))
    path = fresh_path(spark, "libsvm")
    sinks.write_libsvm(train, CORE, path)
    return sinks.read_libsvm(spark, path, len(CORE))


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Model-free probabilities sigmoid(additive score) for every request row, written as CSV."""
    req = tables.requests(spark, folder).select("q_id", "u_id")
    scored = lists.additive_scores(req, _history(spark, folder), taken_from=req).withColumn("probability", sigmoid(F.col("score")))
    path = fresh_path(spark, "predictions")
    sinks.write_predictions(scored, path)
    return sinks.read_predictions(spark, path)


def write_training_audit(spark: SparkSession, folder: str) -> DataFrame:
    # Read by the fit and by the audit: joined once.
    train = _write_parquet(_train(spark, folder).select("label", *CORE), spark, "audited_rows")
    model = models.train_logistic(train, CORE)
    scored = models.positive_probability(model, train)
    path = fresh_path(spark, "training_audit")
    sinks.write_training_audit(scored, CORE, path)
    return sinks.read_training_audit(spark, path, CORE)


def write_inspection_table(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "inspection")
    sinks.write_inspection_table(enrich_invitations(spark, folder), path)
    return sinks.read_inspection_table(spark, path)


# -------------------------------------------------------------------- models


def _train(spark, folder):
    return features.train_feature_table(_history(spark, folder), tables.questions(spark, folder))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_logistic(_train(spark, folder), CORE)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(models.logistic_terms(model, CORE), schema)


def _score_candidates(spark, folder, scorer):
    cand = _candidate_features(spark, folder)
    return scorer(cand).select("q_id", "u_id", "request_set", "probability")


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_logistic(_train(spark, folder), CORE)
    return _score_candidates(spark, folder, lambda df: models.positive_probability(model, df))


def train_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_decision_tree(_train(spark, folder), CORE)
    return _score_candidates(spark, folder, lambda df: models.positive_probability(model, df))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_random_forest(_train(spark, folder), CORE)
    return _score_candidates(spark, folder, lambda df: models.positive_probability(model, df))


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_naive_bayes(_train(spark, folder), CORE)
    return _score_candidates(spark, folder, model.score)


def train_svm(spark: SparkSession, folder: str) -> DataFrame:
    model = models.train_svm(_train(spark, folder), CORE)
    return models.margin(model, _candidate_features(spark, folder)).select("q_id", "u_id", "request_set", "margin")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return models.cross_validate(_train(spark, folder), CORE, models.train_logistic, folds=5)


def model_family_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return compare_model_families(_train(spark, folder), CORE)


def leakage_free_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    return leakage_free_cv(_history(spark, folder), tables.questions(spark, folder), CORE)


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against real answer rates of held-out invitations, by probability band."""
    scored = held_out_probabilities(_history(spark, folder), tables.questions(spark, folder), CORE)
    return metrics.calibration(scored, "probability", "label")


def train_and_predict(spark: SparkSession, folder: str) -> DataFrame:
    result = run_pipeline(
        tables.history(spark, folder),
        tables.requests(spark, folder),
        tables.questions(spark, folder),
        None,
        "core",
        fresh_path(spark, "run"),
    )
    return result.predictions


def heuristic_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer probabilities from the features of tags and answering activity."""
    requests, experts = tables.requests(spark, folder), tables.experts(spark, folder)
    return run_on_heuristics(_history(spark, folder), requests, experts, tables.questions(spark, folder), fresh_path(spark, "run")).predictions


def tagged_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    result = run_pipeline(
        tables.history(spark, folder),
        tables.requests(spark, folder),
        tables.questions(spark, folder),
        None,
        "tagged",
        fresh_path(spark, "run"),
    )
    return result.predictions


# ---------------------------------------------------------------- embeddings


def _corpus_tables(spark, folder):
    return _history(spark, folder), tables.requests(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder)


def embedding_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.embedding_corpus(*_corpus_tables(spark, folder))


def train_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    corpus = embeddings.embedding_corpus(*_corpus_tables(spark, folder), counted=True)
    return embeddings.train_word_vectors(corpus, size=100, window=5, min_count=5, seed=0)


def _learned_similarity(spark, folder, out_dir):
    return learned_similarity(
        _history(spark, folder),
        tables.requests(spark, folder),
        tables.experts(spark, folder),
        tables.questions(spark, folder),
        out_dir,
    )


TRAIN_WITH_SIMILARITY = ["label", "u_id", "q_id", *features.BASE_FEATURES, features.SIMILARITY]


def similarity_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training and candidate feature tables with the learned similarity; return the training one."""
    out_dir = fresh_path(spark, "similarity")
    _, sims = _learned_similarity(spark, folder, out_dir)
    train = embeddings.attach_similarity(_train(spark, folder), sims).select(*TRAIN_WITH_SIMILARITY)
    cand = embeddings.attach_similarity(_candidate_features(spark, folder), sims).select(
        "q_id", "u_id", "request_set", *features.BASE_FEATURES, features.SIMILARITY
    )
    _write_parquet(cand, spark, "candidate_features_sim")
    return _write_parquet(train, spark, "train_features_sim")


def zeroed_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic run on all eight features; low-rate experts and questions get probability 0."""
    out_dir = fresh_path(spark, "run")
    _, sims = _learned_similarity(spark, folder, out_dir)
    result = run_pipeline(
        _history(spark, folder),
        tables.requests(spark, folder),
        tables.questions(spark, folder),
        sims,
        "all",
        out_dir,
        zero_low=True,
    )
    return result.predictions


def feature_preset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = fresh_path(spark, "presets")
    inv, qs = _history(spark, folder), tables.questions(spark, folder)
    _, sims = _learned_similarity(spark, folder, out_dir)
    rows = inv.where(F.col("label").isNotNull()).select("label", "u_id", "q_id")
    train = feature_rows(rows, inv, qs, with_tag_answers=True, similarity=sims)
    train.write.parquet(f"{out_dir}/train")
    return compare_presets(spark.read.parquet(f"{out_dir}/train"), ["all", "core", "tagged", "tagged_small", "rates"])


# ------------------------------------------------------- upserts and appends


def upsert_expert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the intake's latest profile lines into expert_profiles and write the merged table."""
    updates = intake_parsing.load_users(_classified(spark, folder))
    merged = upsert.upsert_expert_profiles(tables.experts(spark, folder), updates)
    return _write_parquet(merged, spark, "experts_merged")


def upsert_question_posts(spark: SparkSession, folder: str) -> DataFrame:
    updates = intake_parsing.load_questions(_classified(spark, folder))
    merged = upsert.upsert_question_posts(tables.questions(spark, folder), updates)
    return _write_parquet(merged, spark, "questions_merged")


def append_invitation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append the intake's accepted invitation lines to the history once; quarantine the rest."""
    classified = _classified(spark, folder).where(F.col("file_kind") == intake_parsing.INVITED)
    target = fresh_path(spark, "appended_invitations")
    intake_parsing.quarantine(classified).write.mode("error").parquet(f"{target}-quarantine")
    appended = upsert.append_invitation_lines(intake_parsing.load_invitations(classified), target)
    return upsert.history_with_appended(_history(spark, folder), spark.read.parquet(target) if appended else None)


# ----------------------------------------------------------------- streaming

def incremental_intake_load(spark: SparkSession, folder: str) -> DataFrame:
    source, glob = tables.stream_source(spark, folder, tables.INTAKE)
    return intake_stream.incremental_intake_load(
        spark, source, fresh_path(spark, "intake_stream"), fresh_path(spark, "intake_stream_progress"), glob=glob
    )


def stream_user_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    source, glob = tables.stream_source(spark, folder, tables.INTAKE)
    return intake_stream.stream_answer_stats(
        spark, _history(spark, folder), source, "u_id",
        fresh_path(spark, "user_stats_stream"), fresh_path(spark, "user_stats_progress"), glob=glob,
    )


def stream_question_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    source, glob = tables.stream_source(spark, folder, tables.INTAKE)
    return intake_stream.stream_answer_stats(
        spark, _history(spark, folder), source, "q_id",
        fresh_path(spark, "question_stats_stream"), fresh_path(spark, "question_stats_progress"), glob=glob,
    )


def stream_profile_upserts(spark: SparkSession, folder: str) -> DataFrame:
    source, glob = tables.stream_source(spark, folder, tables.INTAKE)
    return intake_stream.stream_profile_upserts(
        spark, tables.experts(spark, folder), source,
        fresh_path(spark, "profile_stream"), fresh_path(spark, "profile_stream_progress"), glob=glob,
    )


def stream_candidate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer probability of every candidate line, scored batch by batch as lines arrive."""
    scorer = fresh_path(spark, "scorer")
    scoring.save_scorer(_history(spark, folder), tables.questions(spark, folder), scorer)
    source, glob = tables.stream_source(spark, folder, tables.INTAKE)
    return scoring.score_candidate_stream(
        spark, scorer, source, fresh_path(spark, "scored_stream"), fresh_path(spark, "scored_stream_progress"), glob=glob
    )


# ---------------------------------------------- features as of a line's arrival


def _rows_as_of(spark, folder):
    wanted = tables.intake(spark, folder).where(F.col("file_kind").isin(intake_parsing.INVITED, intake_parsing.QUESTION_INFO))
    classified = _write_parquet(intake_parsing.classify_lines(wanted), spark, "classified_lines")
    return as_of.training_rows_as_of(classified, _history(spark, folder), tables.questions(spark, folder))


def point_in_time_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write training rows of newly arrived invitations, with features as they were known then, and return them."""
    return _write_parquet(_rows_as_of(spark, folder).drop("received_at"), spark, "point_in_time_rows")


def model_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well the answer model fits the invitations of each later day."""
    model = models.train_logistic(_train(spark, folder), CORE)
    return metrics.fit_by_day(models.positive_probability(model, _rows_as_of(spark, folder)), as_of.utc_day("received_at"))


def assign_invitations(spark: SparkSession, folder: str) -> DataFrame:
    """Invitations to send: the best requested pairs, with at most five per question and five per expert."""
    requests = tables.requests(spark, folder).select("q_id", "u_id")
    scored = lists.additive_scores(requests.distinct(), _history(spark, folder), taken_from=requests)
    return assignment.assign_invitations(scored, per_question=5, per_expert=5)


def knn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Share of answered invitations among the 10 training rows nearest to each distinct candidate pair."""
    train = _train(spark, folder).select("label", *CORE)
    cands = _candidate_features(spark, folder).select("q_id", "u_id", *CORE).distinct()
    return knn.knn_scores(train, cands, CORE, k=10)


# ------------------------------------------------ reference SQL (DuckDB)
# Jobs that compose several operators; the SQL states what each returns.

WRITE_LIBSVM_SQL = f"""
select printf('%.6f', label) || ' 0:' || printf('%.6f', u_weighted_answers_rate) || ' 1:'
       || printf('%.6f', q_weighted_answers_rate) || ' 2:' || printf('%.6f', log_q_answers) || ' ' as line
from ({features.TRAIN_FEATURE_TABLE_SQL}) t
"""

READ_LIBSVM_SQL = f"""
select round(label, 6) as label,
       [round(u_weighted_answers_rate, 6), round(q_weighted_answers_rate, 6), round(log_q_answers, 6)] as features
from ({features.TRAIN_FEATURE_TABLE_SQL}) t
"""

WRITE_PREDICTIONS_SQL = f"""
select q_id as qid, u_id as uid,
       printf('%.6f', 1.0 / (1.0 + exp(-(u_weighted_answers_rate + q_weighted_answers_rate)))) as label
from ({features.PREDICT_FEATURE_TABLE_SQL}) t
"""

WRITE_INSPECTION_TABLE_SQL = f"""
with {profiles.UNIQUE_PROFILES_CTE}
select h.label, q.q_label,
  case when len(list_filter(p.u_labels, lambda x: x <> '')) = 0 then '/'
       else array_to_string(list_filter(p.u_labels, lambda x: x <> ''), '/') end as u_labels,
  case when len(list_filter(q.q_words, lambda x: x <> '')) = 0 then '/'
       else array_to_string(list_filter(q.q_words, lambda x: x <> ''), '/') end as q_words,
  case when len(list_filter(p.u_profile_words, lambda x: x <> '')) = 0 then '/'
       else array_to_string(list_filter(p.u_profile_words, lambda x: x <> ''), '/') end as u_profile_words,
  case when len(list_filter(q.q_chars, lambda x: x <> '')) = 0 then '/'
       else array_to_string(list_filter(q.q_chars, lambda x: x <> ''), '/') end as q_chars,
  case when len(list_filter(p.u_profile_chars, lambda x: x <> '')) = 0 then '/'
       else array_to_string(list_filter(p.u_profile_chars, lambda x: x <> ''), '/') end as u_profile_chars,
  q.q_thumbs, q.q_answers, q.q_g_answers
from invite_history h left join prof p on p.u_id = h.u_id left join question_posts q on q.q_id = h.q_id
"""

TRAIN_NAIVE_BAYES_SQL = f"""
with train as ({features.TRAIN_FEATURE_TABLE_SQL}), cand as ({features.PREDICT_FEATURE_TABLE_SQL}),
s as (
  select label, count(*) as n, sum(u_weighted_answers_rate) as s1, sum(q_weighted_answers_rate) as s2,
         sum(log_q_answers) as s3
  from train group by label
), m as (
  select label, ln(n / (select sum(n) from s)) as lp,
         ln((s1 + 1) / (s1 + s2 + s3 + 3)) as t1, ln((s2 + 1) / (s1 + s2 + s3 + 3)) as t2,
         ln((s3 + 1) / (s1 + s2 + s3 + 3)) as t3
  from s
), m0 as (select * from m where label = 0), m1 as (select * from m where label = 1)
select c.q_id, c.u_id, c.request_set,
  1.0 / (1.0 + exp(
    (m0.lp + c.u_weighted_answers_rate * m0.t1 + c.q_weighted_answers_rate * m0.t2 + c.log_q_answers * m0.t3)
  - (m1.lp + c.u_weighted_answers_rate * m1.t1 + c.q_weighted_answers_rate * m1.t2 + c.log_q_answers * m1.t3)
  )) as probability
from cand c, m0, m1
"""
