"""Stages saved as catalog tables and scanned back.

A pipeline stage can be kept as a named table in the session's catalog, so
later jobs (or people) read it by name: created only when absent, dropped and
rebuilt, or created empty with a fixed schema to be filled later. A table can
be copied between databases by materialising ``spark.table`` of the source.

Spark cannot overwrite a table with a plan that reads that same table. Such a
rewrite is staged: the new rows are first written to the shared checkpoint
folder, and the table is then rebuilt from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from askroute.session import cut_lineage, work_dir

MODES = ("ignore", "overwrite", "error", "append")


def _reads_table(df: DataFrame, name: str) -> bool:
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return False
    table_files = set(spark.table(name).inputFiles())
    return bool(table_files) and not table_files.isdisjoint(df.inputFiles())


def materialize_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as catalog table ``name`` and return a DataFrame scanning that table.

    ``ignore`` creates the table only when it is absent (an existing table is
    kept as it is), ``overwrite`` drops and rebuilds it, ``error`` refuses an
    existing table and ``append`` adds rows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    if mode in ("overwrite", "append") and _reads_table(df, name):
        df = cut_lineage(df)
    df.write.mode(mode).format(fmt).saveAsTable(name)
    return spark.table(name)


def empty_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Create ``name`` with ``schema`` and no rows unless it already exists."""
    return materialize_table(spark.createDataFrame([], schema), name, mode="ignore", fmt=fmt)


def stage_database(spark: SparkSession, name: str = "askroute_stage") -> str:
    """A catalog database whose tables live under the shared work folder; returns its name."""
    location = f"{work_dir(spark).rstrip('/')}/catalog/{name}.db"
    spark.sql(f"create database if not exists {name} location '{location}'")
    return name
