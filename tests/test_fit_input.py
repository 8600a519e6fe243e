"""What a model fit reads: few large parts, and rows that are joined only once."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from askroute.operators import models
from askroute.plans import jobs
from tests.conftest import data_dir


class _CountsParts(Estimator):
    parts = None

    def _fit(self, dataset):
        self.parts = dataset.rdd.getNumPartitions()
        return VectorAssembler(inputCols=["x"], outputCol="y")


def test_small_parts_are_read_together(spark):
    rows = spark.range(1000).repartition(60).select(F.lit(0.0).alias("label"), F.col("id").cast("double").alias("x"))
    estimator = _CountsParts()
    models._fit(estimator, rows, ["x"])
    assert estimator.parts <= spark.sparkContext.defaultParallelism


def test_millions_of_rows_need_no_more_tasks_than_cores(spark):
    rows = spark.range(3_000_000, numPartitions=60).select(F.lit(0.0).alias("label"), F.col("id").cast("double").alias("x"))
    estimator = _CountsParts()
    models._fit(estimator, rows, ["x"])
    assert estimator.parts == spark.sparkContext.defaultParallelism


def test_audited_rows_are_joined_once(spark, monkeypatch):
    plans, fit = [], models.train_logistic

    def watched(df, cols):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return fit(df, cols)

    monkeypatch.setattr(models, "train_logistic", watched)
    assert jobs.write_training_audit(spark, data_dir("sf0.001")).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0]


def test_fits_of_all_folds_read_one_copy_of_the_rows(spark, monkeypatch):
    kept, keep = [], models.keep
    monkeypatch.setattr(models, "keep", lambda df: kept.append(df) or keep(df))
    i = F.col("id")
    rows = spark.range(200).select(i.alias("q_id"), i.alias("u_id"), (i % 2).cast("double").alias("label"), (i % 7).cast("double").alias("x"))
    assert models.cross_validate(rows, ["x"], models.train_logistic, folds=2).count() == 2
    assert len(kept) == 1
