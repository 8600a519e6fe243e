"""Reading the five tables of the service from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EXPERTS = "expert_profiles"
QUESTIONS = "question_posts"
HISTORY = "invite_history"
REQUESTS = "invite_requests"
INTAKE = "intake_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the table's files, as (folder, file name filter).

    A stream reads folders only: a table stored as a folder of parts is one, and a
    single file is picked out of the folder that holds it.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    return (table, None) if status.isDirectory() else (folder, f"{name}.parquet")


def experts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPERTS)


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUESTIONS)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)


def intake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTAKE)
