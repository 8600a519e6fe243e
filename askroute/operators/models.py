"""Classifiers of answering, on Spark ML, and their cross-validation.

Every trainer takes a DataFrame with named double feature columns and a
``label`` column and returns a fitted ``PipelineModel`` (vector assembly +
estimator), so training and scoring always use one ordered feature list.
Fits are distributed (tree aggregation over partitions); only the fitted
coefficients, a handful of numbers, ever reach the driver.

Folds hash (q_id, u_id), so all rows of one pair share a fold and no global
sort or sample is needed to assign them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.session import DEFAULT_FIT_PARALLELISM, cut_lineage, keep, run_concurrently, work_dir

FEATURES_VEC = "features_vec"
# Spark caps tree depth at 30; "as deep as allowed" means that cap.
MAX_TREE_DEPTH = 30


def _assembler(cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES_VEC, handleInvalid="error")


#: Every iteration of a fit has one task for so many rows, or one per core if there are fewer.
ROWS_A_TASK = 2_000_000


def _fit(estimator, df: DataFrame, cols: Sequence[str], stored: bool = False) -> PipelineModel:
    """Fit on the label and the features alone, kept meanwhile unless they are ``stored``: their count and the fit read them three times.

    Each task of each iteration reports to the driver, so the rows are read in few large parts.
    """
    rows = df.select("label", *cols)
    if not stored:
        rows = keep(rows)
    try:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_A_TASK))
        return Pipeline(stages=[_assembler(cols), estimator]).fit(rows.coalesce(tasks))
    finally:
        if not stored:
            rows.unpersist()


def train_logistic(
    df: DataFrame, cols: Sequence[str], reg: float = 0.001, max_iter: int = 1000, tol: float = 1e-12, stored: bool = False
) -> PipelineModel:
    """L2 logistic regression: mean log loss + reg/2 * |w|^2 on unscaled features, unpenalised intercept.

    ``stored`` says that ``df`` is read from a stored or cached table, so that no second copy is made of it.
    """
    lr = LogisticRegression(
        featuresCol=FEATURES_VEC,
        labelCol="label",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return _fit(lr, df, cols, stored)


# Deep trees: keep each row's node id cached between levels (checkpointed every
# 10 levels) instead of re-walking the tree, and split more nodes per pass. The
# features are bin numbers by then, and every bin is to be a possible split.
DEEP_TREE = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 1024, "maxBins": 256, "weightCol": "rows"}
#: Features are cut into at most this many bins before trees are grown.
TREE_BINS = 32
#: A forest draws its bootstrap samples from about this many equal parts of the rows, or from single rows if there are fewer.
BOOTSTRAP_PARTS = 1 << 17
_QUANTILES = 1000
_CELLS_A_PARTITION = 25_000
_BIN = "_bin_"


def _bin_edges(quantiles: Sequence[float], bins: int = TREE_BINS) -> list[float]:
    """Edges between values, so that bins hold near equal shares; with few different values each has its own bin."""
    values = sorted(set(quantiles))
    if len(values) <= bins:
        chosen = range(1, len(values))
    else:
        share, seen, chosen = len(quantiles) / bins, 0, []
        counts = Counter(quantiles)
        for i, value in enumerate(values[:-1]):
            seen += counts[value]
            if seen >= share * (len(chosen) + 1) and len(chosen) < bins - 1:
                chosen.append(i + 1)
    edges = sorted({(values[i - 1] + values[i]) / 2 for i in chosen})
    return [-math.inf, *edges, math.inf]


def _fit_tree(estimator, df: DataFrame, cols: Sequence[str], parts: int | None = None) -> PipelineModel:
    """Grow trees on the counts of equal binned rows, which stand for all rows and whose number doesn't grow with them.

    With ``parts``, a count is dealt out to rows of an even share, for bootstrap samples.
    """
    rows = keep(df.select("label", *cols))
    try:
        total = rows.count()
        quantiles = rows.approxQuantile(list(cols), [i / _QUANTILES for i in range(_QUANTILES + 1)], 0.25 / _QUANTILES)
        names = [f"{_BIN}{i}" for i in range(len(cols))]
        binner = Bucketizer(splitsArray=[_bin_edges(q) for q in quantiles], inputCols=list(cols), outputCols=names)
        counted = binner.transform(rows).groupBy("label", *names).agg(F.count(F.lit(1)).cast("double").alias("rows"))
        if parts is not None:
            pieces = F.ceil(F.col("rows") / max(1.0, total / parts)).cast("int")
            counted = counted.select("label", *names, (F.col("rows") / pieces).alias("rows"), F.explode(F.array_repeat(F.lit(0), pieces))).drop("col")
        # A level of a tree is a pass over them: a few full partitions are quicker than many small ones.
        cells = keep(counted.orderBy(*names, "label").coalesce(1 + counted.count() // _CELLS_A_PARTITION))
        try:
            grown = Pipeline(stages=[_assembler(names), estimator]).fit(cells)
        finally:
            cells.unpersist()
    finally:
        rows.unpersist()
    return PipelineModel([binner, *grown.stages])


def train_decision_tree(df: DataFrame, cols: Sequence[str], max_depth: int = MAX_TREE_DEPTH, seed: int = 0) -> PipelineModel:
    work_dir(df.sparkSession)
    tree = DecisionTreeClassifier(featuresCol=FEATURES_VEC, labelCol="label", maxDepth=max_depth, seed=seed, **DEEP_TREE)
    return _fit_tree(tree, df, cols)


def train_random_forest(
    df: DataFrame, cols: Sequence[str], num_trees: int = 10, max_depth: int = MAX_TREE_DEPTH, seed: int = 0
) -> PipelineModel:
    work_dir(df.sparkSession)
    forest = RandomForestClassifier(
        featuresCol=FEATURES_VEC, labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed, **DEEP_TREE
    )
    return _fit_tree(forest, df, cols, BOOTSTRAP_PARTS)


def train_svm(df: DataFrame, cols: Sequence[str], reg: float = 0.001, max_iter: int = 200, stored: bool = False) -> PipelineModel:
    """Linear hinge-loss classifier with L2 regularisation; it gives a margin, not a probability."""
    svc = LinearSVC(featuresCol=FEATURES_VEC, labelCol="label", regParam=reg, maxIter=max_iter, standardization=False)
    return _fit(svc, df, cols, stored)


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Score rows with a fitted probabilistic model: the probability of label 1 as a double column."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1)).drop(
        FEATURES_VEC, "rawPrediction", "prediction", *[c for c in scored.columns if c.startswith(_BIN)]
    )


def margin(model: PipelineModel, df: DataFrame, out: str = "margin") -> DataFrame:
    """Signed distance b + w.x of a linear SVM, for ranking."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("rawPrediction")).getItem(1)).drop(
        FEATURES_VEC, "rawPrediction", "prediction"
    )


def predicted_class(model: PipelineModel, df: DataFrame, out: str = "predicted") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, F.col("prediction")).drop(FEATURES_VEC, "rawPrediction", "probability", "prediction")


def logistic_terms(model: PipelineModel, cols: Sequence[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(c, float(w)) for c, w in zip(cols, lr.coefficients.toArray())]


class NaiveBayesModel:
    """Multinomial naive Bayes with add-one smoothing, fitted by one grouped aggregation.

    For class c: prior N_c / N (unsmoothed), theta_cj = (S_cj + 1) / (S_c + d) where S_cj
    sums feature j over the class. Scoring is column arithmetic with the fitted logs.
    """

    def __init__(self, cols: Sequence[str], log_prior: dict[int, float], log_theta: dict[int, list[float]]):
        self.cols = list(cols)
        self.log_prior = log_prior
        self.log_theta = log_theta

    def log_joint(self, c: int) -> Column:
        expr = F.lit(self.log_prior[c])
        for col, lt in zip(self.cols, self.log_theta[c]):
            expr = expr + F.col(col).cast("double") * F.lit(lt)
        return expr

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        l0, l1 = self.log_joint(0), self.log_joint(1)
        # exp(L1) / (exp(L0) + exp(L1)) = sigmoid(L1 - L0), stable for large |L|.
        return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1)))

    def predict(self, df: DataFrame, out: str = "predicted") -> DataFrame:
        return df.withColumn(out, F.when(self.log_joint(1) > self.log_joint(0), F.lit(1.0)).otherwise(F.lit(0.0)))


def train_naive_bayes(df: DataFrame, cols: Sequence[str], smoothing: float = 1.0) -> NaiveBayesModel:
    sums = df.groupBy(F.col("label").cast("int").alias("c")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    )
    rows = {int(r["c"]): r for r in sums.collect()}
    total = sum(int(r["n"]) for r in rows.values())
    d = len(cols)
    log_prior, log_theta = {}, {}
    for c in (0, 1):
        r = rows.get(c)
        n_c = int(r["n"]) if r else 0
        s = [float(r[f"s{i}"] or 0.0) if r else 0.0 for i in range(d)]
        log_prior[c] = math.log(n_c / total) if n_c else float("-inf")
        log_theta[c] = [math.log((s_j + smoothing) / (sum(s) + smoothing * d)) for s_j in s]
    return NaiveBayesModel(cols, log_prior, log_theta)


def fold_column(folds: int = 5) -> Column:
    """Fold 0..folds-1 from a hash of the pair, so a pair's rows share a fold."""
    return F.pmod(F.xxhash64("q_id", "u_id"), F.lit(folds)).cast("int")


Trainer = Callable[[DataFrame, Sequence[str]], object]


def held_out_predictions(model, df: DataFrame) -> DataFrame:
    """A 0/1 ``predicted`` column: probability >= 0.5 for probabilistic models, else the model's class."""
    if isinstance(model, NaiveBayesModel):
        return model.predict(df)
    if isinstance(model.stages[-1], LinearSVCModel):
        return predicted_class(model, df)
    scored = positive_probability(model, df, "_p")
    return scored.withColumn("predicted", F.when(F.col("_p") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))).drop("_p")


def cross_validate(
    features: DataFrame,
    cols: Sequence[str],
    trainer: Trainer = train_logistic,
    folds: int = 5,
    parallelism: int = DEFAULT_FIT_PARALLELISM,
) -> DataFrame:
    """One row per fold: rows held out and the accuracy of a model fitted on the other folds.

    The fold fits are independent and run ``parallelism`` at a time.
    """
    data = keep(features.select("label", *cols, fold_column(folds).alias("fold")))
    if trainer in (train_logistic, train_svm):
        trainer = partial(trainer, stored=True)

    def held_out(f: int) -> DataFrame:
        model = trainer(data.where(F.col("fold") != f), cols)
        return held_out_predictions(model, data.where(F.col("fold") == f)).select("fold", "label", "predicted")

    parts = run_concurrently(features.sparkSession, [lambda f=f: held_out(f) for f in range(folds)], parallelism)
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    result = cut_lineage(fold_accuracy(scored))
    data.unpersist()
    return result


def fold_accuracy(scored: DataFrame) -> DataFrame:
    """Per fold: held-out rows and the share whose predicted class equals the label."""
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("predicted") == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("accuracy"),
    )
