"""Catalog tables: create-if-absent, rebuild, empty typed tables, copies and staged self-rewrites."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.sources import catalog, tables
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def databases(spark):
    root = tempfile.mkdtemp(prefix="askroute-catalog-test-")
    for db in ("stage_a", "stage_b"):
        spark.sql(f"create database if not exists {db} location '{root}/{db}'")
    return "stage_a", "stage_b"


def test_create_if_absent_keeps_the_first_table(spark, databases):
    a, _ = databases
    inv = tables.history(spark, data_dir("sf0.01"))
    first = catalog.materialize_table(inv.where(F.col("label") == 1), f"{a}.answered", mode="ignore")
    n = first.count()
    again = catalog.materialize_table(inv, f"{a}.answered", mode="ignore")
    assert again.count() == n == inv.where(F.col("label") == 1).count()


def test_overwrite_rebuilds_and_copies_between_databases(spark, databases):
    a, b = databases
    qs = tables.questions(spark, data_dir("sf0.01"))
    built = catalog.materialize_table(qs, f"{a}.questions", mode="overwrite")
    assert rows_of_spark(built) == rows_of_spark(qs)
    copied = catalog.materialize_table(spark.table(f"{a}.questions"), f"{b}.questions", mode="overwrite")
    assert rows_of_spark(copied) == rows_of_spark(qs)
    rebuilt = catalog.materialize_table(qs.where(F.col("q_answers") > 0), f"{a}.questions", mode="overwrite")
    assert rebuilt.count() == qs.where(F.col("q_answers") > 0).count()


def test_overwrite_from_the_same_table_is_staged(spark, databases):
    a, _ = databases
    inv = tables.history(spark, data_dir("odd"))
    catalog.materialize_table(inv, f"{a}.history", mode="overwrite")
    stored = spark.table(f"{a}.history")
    doubled = catalog.materialize_table(stored.unionByName(stored), f"{a}.history", mode="overwrite")
    assert doubled.count() == 2 * inv.count()


def test_empty_typed_table(spark, databases):
    a, _ = databases
    schema = T.StructType([T.StructField("q_id", T.StringType()), T.StructField("score", T.DoubleType())])
    empty = catalog.empty_table(spark, f"{a}.scores", schema)
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema.fields] == [("q_id", T.StringType()), ("score", T.DoubleType())]


def test_unknown_mode_is_rejected(spark, databases):
    with pytest.raises(ValueError):
        catalog.materialize_table(spark.range(1), f"{databases[0]}.x", mode="replace")


def test_materialize_table_job_rebuilds_the_training_table(spark):
    from askroute.operators import features
    from askroute.plans import jobs

    folder = data_dir("odd")
    want = features.train_feature_table(tables.history(spark, folder), tables.questions(spark, folder))
    first = jobs.materialize_table(spark, folder)
    assert rows_of_spark(first) == rows_of_spark(want)
    again = jobs.materialize_table(spark, folder)
    assert again.count() == want.count()


def test_stage_tables_live_under_the_work_folder(spark):
    from askroute.plans import jobs
    from askroute.session import work_dir

    table = jobs.materialize_table(spark, data_dir("odd"))
    def local(path):
        return re.sub(r"^file:/*", "/", path)

    root = local(work_dir(spark)).rstrip("/")
    files = table.inputFiles()
    assert files
    assert all(local(f).startswith(root + "/") for f in files), (root, files[:2])
