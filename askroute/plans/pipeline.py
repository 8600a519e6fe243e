"""End-to-end runs: features -> fit -> cross-validate -> score -> written outputs.

The training and candidate feature tables are written once under the run
folder and read back, which cuts their lineage: the five fold fits, the final
fit and every sink then read the written table instead of recomputing joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import fill_zero, rate_weighted
from askroute.operators import embeddings, features, models, tags
from askroute.operators.joins import frequent_keys, salted_join
from askroute.operators.ranking import rank_within_groups, score_order
from askroute.session import cut_lineage, fresh_path, keep, run_concurrently
from askroute.sources import sinks


def feature_rows(
    rows: DataFrame,
    inv: DataFrame,
    questions: DataFrame,
    with_tag_answers: bool = False,
    similarity: DataFrame | None = None,
    rates: features.RateTables | None = None,
    from_history: bool = False,
) -> DataFrame:
    """Add the filled base features (and lblc / similarity on request) to rows carrying q_id and u_id.

    ``rates`` are stored statistics of the history, if there are any; ``from_history``
    says that the rows are those of the history.
    """
    out = rows
    if with_tag_answers:
        out = tags.attach_tag_answers(out, inv, questions)
    out = features.attach_rate_features(out, rates or features.rate_tables(inv, questions), from_history)
    out = features.fill_feature_defaults(out)
    if similarity is not None:
        out = out.join(similarity.select("q_id", "u_id", features.SIMILARITY), ["q_id", "u_id"], "left").withColumn(
            features.SIMILARITY, fill_zero(F.col(features.SIMILARITY))
        )
    if with_tag_answers:
        out = out.withColumn(features.TAG_ANSWERS, F.col(features.TAG_ANSWERS).cast("double"))
    return out


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class RunResult:
    predictions: DataFrame
    folds: DataFrame
    terms: list[tuple[str, float]]
    paths: dict[str, str]


def fit_and_score(train: DataFrame, cand: DataFrame, cols: list[str], paths: dict[str, str], zero_low: bool = False, folds: int = 5) -> RunResult:
    """Fit on stored training features, score stored candidate features and write every output of a run to ``paths``."""
    sinks.write_libsvm(train, cols, paths["libsvm"])
    # The final fit does not depend on the fold fits: run them side by side.
    fold_scores, model = run_concurrently(
        train.sparkSession,
        [
            lambda: _written(models.cross_validate(train, cols, models.train_logistic, folds), paths["folds"]),
            lambda: models.train_logistic(train, cols, stored=True),
        ]
    )
    scored = models.positive_probability(model, cand)
    if zero_low:
        scored = features.zero_low_scores(scored)
    sinks.write_predictions(scored, paths["predictions"])
    sinks.write_training_audit(models.positive_probability(model, train), cols, paths["audit"])
    predictions = scored.select(F.col("q_id").alias("qid"), F.col("u_id").alias("uid"), F.col("probability").alias("label"))
    return RunResult(predictions, fold_scores, models.logistic_terms(model, cols), paths)


def run_pipeline(
    inv: DataFrame,
    requests: DataFrame,
    questions: DataFrame,
    similarity: DataFrame | None,
    preset: str | Sequence[str],
    out_dir: str,
    zero_low: bool = False,
    folds: int = 5,
) -> RunResult:
    """Fit L2 logistic regression on a feature preset and score every request row.

    Writes: training vectors as zero-based LibSVM, per-fold accuracy, the
    predictions CSV (qid,uid,label with 6 decimals) and the training audit.
    """
    cols = features.preset_columns(preset)
    needs_tags = features.TAG_ANSWERS in cols
    needs_sim = features.SIMILARITY in cols
    if needs_sim and similarity is None:
        raise ValueError("this preset needs a pair similarity table")
    base = out_dir.rstrip("/")
    paths = {k: f"{base}/{k}" for k in ("train", "candidates", "libsvm", "folds", "predictions", "audit", "expert_rates", "question_rates")}
    # Counted once, for training rows, candidates and the search for hot keys alike.
    counted = features.rate_tables(inv, questions)
    rates = features.RateTables(_written(counted.users, paths["expert_rates"]), _written(counted.questions, paths["question_rates"]))
    train_rows = inv.where(F.col("label").isNotNull()).select("label", "u_id", "q_id")
    train = _written(
        feature_rows(train_rows, inv, questions, needs_tags, similarity if needs_sim else None, rates, from_history=True), paths["train"]
    )
    cand_rows = requests.select("q_id", "u_id", "request_set")
    cand = _written(
        feature_rows(cand_rows, inv, questions, needs_tags, similarity if needs_sim else None, rates), paths["candidates"]
    )
    return fit_and_score(train, cand, cols, paths, zero_low, folds)


def run_on_heuristics(inv: DataFrame, requests: DataFrame, experts: DataFrame, questions: DataFrame, out_dir: str) -> RunResult:
    """Fit L2 logistic regression on the tag and activity features and score every request row."""
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("train", "candidates", "libsvm", "folds", "predictions", "audit")}
    train = tags.labelled_heuristic_features(inv, experts, questions).select("q_id", "u_id", *tags.HEURISTIC_SLOTS, F.col("label").cast("double").alias("label"))
    cand = tags.heuristic_features(requests, inv, experts, questions)
    return fit_and_score(_written(train, paths["train"]), _written(cand, paths["candidates"]), tags.HEURISTIC_SLOTS, paths)


MODEL_FAMILIES = {
    "logistic": models.train_logistic,
    "decision_tree": models.train_decision_tree,
    "random_forest": models.train_random_forest,
    "naive_bayes": models.train_naive_bayes,
    "linear_svm": models.train_svm,
}


def compare_model_families(train: DataFrame, cols: Sequence[str], folds: int = 5) -> DataFrame:
    """Mean held-out accuracy of each model family over the same pair-hashed folds."""
    out = None
    for name, trainer in MODEL_FAMILIES.items():
        cv = models.cross_validate(train, cols, trainer, folds)
        row = cv.agg(F.avg("accuracy").alias("mean_accuracy")).select(F.lit(name).alias("model"), "mean_accuracy")
        out = row if out is None else out.unionByName(row)
    return out


def compare_presets(train: DataFrame, presets: Sequence[str], folds: int = 5) -> DataFrame:
    """Mean, min and max five-fold logistic accuracy of each preset on one training table."""
    out = None
    for name in presets:
        cv = models.cross_validate(train, features.preset_columns(name), models.train_logistic, folds)
        row = cv.agg(
            F.avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        ).select(F.lit(name).alias("preset"), "mean_accuracy", "min_accuracy", "max_accuracy")
        out = row if out is None else out.unionByName(row)
    return out


def _counts_by_fold(rows: DataFrame, key: str, folds: int) -> DataFrame:
    """Per key: each fold's rows and answers, as two arrays. NULL labels count as rows."""
    name = key[0]
    count = [F.count_if(F.col("fold") == f) for f in range(folds)]
    answered = [F.count_if((F.col("fold") == f) & (F.col("label") == 1)) for f in range(folds)]
    return rows.groupBy(key).agg(F.array(*count).alias(f"{name}_rows"), F.array(*answered).alias(f"{name}_answers"), F.count(F.lit(1)).alias("n"))


LEAKAGE_FREE_COLUMNS = ("u_weighted_answers_rate", "q_weighted_answers_rate", "log_q_answers")


def fold_feature_table(inv: DataFrame, questions: DataFrame, folds: int = 5) -> DataFrame:
    """Labelled rows with ids, label, fold, log_q_answers and the history's counts by fold of both ids.

    One pass counts all history rows by key and fold. Whatever folds are left out, the
    statistics are sums over the others, so all feature sets come from one join.
    """
    rows = inv.select("q_id", "u_id", F.col("label").cast("double").alias("label")).withColumn("fold", models.fold_column(folds))
    u, q = _counts_by_fold(rows, "u_id", folds), _counts_by_fold(rows, "q_id", folds)
    logs = questions.select("q_id", fill_zero(F.when(F.col("q_answers") > 0, F.ln(F.col("q_answers").cast("double")))).alias("log_q_answers"))
    hot_q = frequent_keys(q, "q_id", "n")
    wide = salted_join(rows.where(F.col("label").isNotNull()), u.drop("n"), "u_id", "left", hot=frequent_keys(u, "u_id", "n"), spread_by=["q_id"])
    wide = salted_join(wide, q.drop("n").join(logs, "q_id", "left"), "q_id", "left", hot=hot_q, spread_by=["u_id"])
    return wide.withColumn("log_q_answers", fill_zero(F.col("log_q_answers")))


def _outside(counts: str, f: int) -> Column:
    """Sum of counts by fold over the folds that are neither ``f`` nor the row's own."""
    own = F.when(F.col("fold") != f, F.get(F.col(counts), F.col("fold"))).otherwise(F.lit(0))
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n) - F.get(F.col(counts), F.lit(f)) - own


def fold_view(table: DataFrame, f: int) -> DataFrame:
    """The rows of a fold feature table with features for a model that is fitted without fold ``f``.

    Rates of a row of fold ``f`` count the rows of all other folds, those of a training
    row the rows outside both ``f`` and its own fold. So no row sees its own label, and
    training rows are described as new ones will be.
    """

    def weighted(name: str) -> Column:
        _, rate = rate_weighted(_outside(f"{name}_answers", f), _outside(f"{name}_rows", f))
        return fill_zero(rate)

    return table.select(
        "q_id", "u_id", "fold", "label", weighted("u").alias("u_weighted_answers_rate"), weighted("q").alias("q_weighted_answers_rate"), "log_q_answers"
    )


def _check_leakage_free(cols: Sequence[str]) -> None:
    if not set(cols) <= set(LEAKAGE_FREE_COLUMNS):
        raise ValueError(f"leakage-free folds support {sorted(LEAKAGE_FREE_COLUMNS)}")


def held_out_probabilities(inv: DataFrame, questions: DataFrame, cols: Sequence[str] = features.PRESETS["core"], folds: int = 5) -> DataFrame:
    """(q_id, u_id, fold, label, probability): every labelled row scored by the model that was fitted without its fold.

    Written once to the shared work folder, so accuracy, calibration and other reports
    read the same scores.
    """
    _check_leakage_free(cols)
    data = keep(fold_feature_table(inv, questions, folds))

    def held_out(f: int) -> DataFrame:
        view = fold_view(data, f)
        model = models.train_logistic(view.where(F.col("fold") != f), list(cols))
        return models.positive_probability(model, view.where(F.col("fold") == f)).select("q_id", "u_id", "fold", "label", "probability")

    parts = run_concurrently(inv.sparkSession, [lambda f=f: held_out(f) for f in range(folds)])
    scored = _written(reduce(DataFrame.unionByName, parts), fresh_path(inv.sparkSession, "held_out_probabilities"))
    data.unpersist()
    return scored


def leakage_free_cv(inv: DataFrame, questions: DataFrame, cols: Sequence[str] = features.PRESETS["core"], folds: int = 5) -> DataFrame:
    """Five-fold accuracy where no row's features, in training or in the held-out fold, count its own label."""
    scored = held_out_probabilities(inv, questions, cols, folds)
    return models.fold_accuracy(scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("double")))


def holdout_ranked_lists(
    inv: DataFrame,
    questions: DataFrame,
    cols: Sequence[str] = features.PRESETS["core"],
    holdout: int = 0,
    folds: int = 5,
) -> DataFrame:
    """(q_id, u_id, score, rel, pos): each question's held-out experts ranked by a model that never saw them.

    The held-out pairs are one pair-hashed fold of the labelled history. The
    logistic model is fitted on the other folds. Every rate feature is counted
    without the held-out fold, and for a training row also without its own fold,
    so no held-out label reaches the model and no row sees its own. rel is the pair's largest label.
    """
    _check_leakage_free(cols)
    if not 0 <= holdout < folds:
        raise ValueError("holdout must name one of the folds")
    view = fold_view(cut_lineage(fold_feature_table(inv, questions, folds)), holdout)
    model = models.train_logistic(view.where(F.col("fold") != holdout), list(cols))
    scored = models.positive_probability(model, view.where(F.col("fold") == holdout), "score")
    pairs = scored.groupBy("q_id", "u_id").agg(F.max("score").alias("score"), F.max("label").alias("rel"))
    return rank_within_groups(pairs, "q_id", score_order("score", "u_id"))


def learned_similarity(
    inv: DataFrame,
    requests: DataFrame,
    experts: DataFrame,
    questions: DataFrame,
    out_dir: str,
    size: int = 100,
    window: int = 5,
    min_count: int = 5,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Train word vectors on the invitation and candidate corpus and score every distinct pair of both.

    Returns (vectors, similarities); both are written under ``out_dir`` and read back.
    """
    corpus = embeddings.embedding_corpus(inv, requests, experts, questions, counted=True)
    vectors = _written(embeddings.train_word_vectors(corpus, size, window, min_count, seed), f"{out_dir}/vectors")
    pairs = inv.select("q_id", "u_id").unionByName(requests.select("q_id", "u_id"))
    words = embeddings.pair_words(pairs, experts, questions)
    sims = _written(embeddings.pair_similarity(words, vectors), f"{out_dir}/similarity")
    return vectors, sims
