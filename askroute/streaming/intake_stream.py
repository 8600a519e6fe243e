"""Structured Streaming over raw intake lines.

Lines arrive as files of ``intake_lines`` rows in a source folder. Three
streaming jobs share one reader:

* ``incremental_intake_load``: classify each micro-batch and write its typed
  rows, quarantine and line register under a folder per batch id. A replayed
  batch overwrites its own folder, and lines already registered by earlier
  batches are skipped, so every (drop_id, line_no) lands once across restarts
  and redeliveries. Progress lives in the checkpoint folder.
* ``stream_answer_stats``: per-expert or per-question invitation and answer
  counts of the accepted invitation lines of each batch, with the same register
  of lines; the final statistics add all batches to the history.
* ``stream_profile_upserts``: per expert, the line of the highest
  (drop_id, line_no) seen so far (``max_by`` in the state store), so a late
  older line never overwrites a newer one.

Lines are told apart by (drop_id, line_no) in the register, not by a watermark,
so a redelivered line counts once and a line that comes weeks late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.functions.columns import rate_weighted
from askroute.operators.upsert import rows_of_drops, upsert_expert_profiles
from askroute.sources import intake
from askroute.sources.tables import read_if_written

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_intake_stream(
    spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def new_lines(spark: SparkSession, batch: DataFrame, batch_id: int, register_path: str) -> DataFrame:
    """Distinct lines of a batch that no earlier batch has registered, however late they come."""
    lines = intake.distinct_lines(batch)
    register = read_if_written(spark, register_path)
    if register is None:
        return lines
    seen = rows_of_drops(register.where(F.col("batch") < batch_id), lines).select("drop_id", "line_no")
    return lines.join(seen, ["drop_id", "line_no"], "left_anti")


# ----------------------------------------------------------- intake loading

OUTPUT_TABLES = ("lines", "users", "questions", "invitations", "candidates", "quarantine")


def _batch_writer(out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = new_lines(spark, batch, batch_id, f"{out_dir}/lines")
        classified = intake.classify_lines(lines, dedupe=False).persist()
        outputs = {
            "lines": classified.select("drop_id", "line_no", "file_kind", "is_header", "accepted"),
            "users": intake.user_rows(classified),
            "questions": intake.question_rows(classified),
            "invitations": intake.load_invitations(classified),
            "candidates": intake.load_candidates(classified),
            "quarantine": intake.quarantine(classified),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        classified.unpersist()

    return process


def incremental_intake_load(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available intake file, then return per-kind lines, accepted and rejected."""
    stream = read_intake_stream(spark, source, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(_batch_writer(out_dir)), checkpoint)
    return intake_load_summary(spark, out_dir)


def intake_load_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{out_dir}/lines").where(~F.col("is_header"))
    return lines.groupBy("file_kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def latest_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded expert table: per id, the accepted line of the highest (drop_id, line_no)."""
    rows = spark.read.parquet(f"{out_dir}/users").drop("batch")
    cols = ["u_labels", "u_profile_words", "u_profile_chars"]
    best = F.max_by(F.struct(*cols), F.struct("drop_id", "line_no"))
    return rows.groupBy("u_id").agg(best.alias("b")).select("u_id", *[F.col(f"b.{c}").alias(c) for c in cols])


# --------------------------------------------------------- streaming stats


def _count_writer(out_dir: str, key: str):
    """Register the new invitation lines of a batch and count the accepted ones per ``key``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        invited = batch.where(F.col("file_kind") == intake.INVITED)
        lines = new_lines(batch.sparkSession, invited, batch_id, f"{out_dir}/lines").persist()
        counts = intake.load_invitations(intake.classify_lines(lines, dedupe=False)).groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("a")
        )
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")
        lines.select("drop_id", "line_no").write.mode("overwrite").parquet(f"{out_dir}/lines/batch={batch_id}")
        lines.unpersist()

    return process


def _state_writer(out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return process


STAT_NAMES = {
    "u_id": ("invited_count", "answers_count", "u_answers_rate", "u_weighted_answers_rate"),
    "q_id": ("invited_users", "answered_users", "q_answers_rate", "q_weighted_answers_rate"),
}


def stream_answer_stats(
    spark: SparkSession,
    history: DataFrame,
    source: str,
    key: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep counts of streamed invitation lines per ``key`` up to date; return history + stream statistics."""
    stream = read_intake_stream(spark, source, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(_count_writer(out_dir, key)), checkpoint)
    return combined_answer_stats(spark, history, out_dir, key)


def combined_answer_stats(spark: SparkSession, history: DataFrame, out_dir: str, key: str) -> DataFrame:
    """History counts plus the streamed counts of all batches per key, as answer statistics."""
    base = history.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("a"))
    counts = read_if_written(spark, f"{out_dir}/counts")
    if counts is not None:
        base = base.unionByName(counts.drop("batch")).groupBy(key).agg(F.sum("n").alias("n"), F.sum("a").alias("a"))
    rows, answered, rate, weighted = STAT_NAMES[key]
    r, w = rate_weighted(F.col("a"), F.col("n"))
    return base.select(
        key,
        F.col("n").cast("bigint").alias(rows),
        F.when(F.col("a") > 0, F.col("a")).cast("bigint").alias(answered),
        r.alias(rate),
        w.alias(weighted),
    )


# ------------------------------------------------------- profile upserts


def stream_profile_upserts(
    spark: SparkSession,
    experts: DataFrame,
    source: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply streamed profile lines; per id the highest (drop_id, line_no) wins whatever the arrival order."""
    stream = read_intake_stream(spark, source, glob, max_files_per_trigger)
    rows = intake.user_rows(intake.classify_lines(stream.where(F.col("file_kind") == intake.USER_INFO), dedupe=False))
    cols = ["u_labels", "u_profile_words", "u_profile_chars", "drop_id", "line_no"]
    best = rows.groupBy("u_id").agg(F.max_by(F.struct(*cols), F.struct("drop_id", "line_no")).alias("v"))
    flat = best.select("u_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    run_available(flat.writeStream.outputMode("update").foreachBatch(_state_writer(out_dir)), checkpoint)
    return merged_profiles(spark, experts, out_dir)


def merged_profiles(spark: SparkSession, experts: DataFrame, out_dir: str) -> DataFrame:
    versions = read_if_written(spark, out_dir)
    if versions is None:
        return upsert_expert_profiles(experts, experts.limit(0))
    cols = ["u_labels", "u_profile_words", "u_profile_chars"]
    latest = versions.groupBy("u_id").agg(
        F.max_by(F.struct(*cols), F.struct("drop_id", "line_no")).alias("v")
    ).select("u_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    return upsert_expert_profiles(experts, latest)


# Reference SQL (DuckDB): the final statistics equal those of the history plus
# every accepted invitation line.
_ALL_INVITATIONS = intake._CLASSIFIED_CTE + """
, inv as (
  select q_id, u_id, label from invite_history
  union all
  select fields[1], fields[2], cast(fields[3] as int) from c where accepted and file_kind = 'invited_info_train'
)
"""

STREAM_USER_ANSWER_STATS_SQL = _ALL_INVITATIONS + """
select u_id, cast(count(*) as bigint) as invited_count,
       cast(nullif(count(*) filter (where label = 1), 0) as bigint) as answers_count,
       nullif(count(*) filter (where label = 1), 0)::double / count(*) as u_answers_rate,
       nullif(count(*) filter (where label = 1), 0)::double / count(*) * ln(count(*)) as u_weighted_answers_rate
from inv group by u_id
"""

STREAM_QUESTION_ANSWER_STATS_SQL = _ALL_INVITATIONS + """
select q_id, cast(count(*) as bigint) as invited_users,
       cast(nullif(count(*) filter (where label = 1), 0) as bigint) as answered_users,
       nullif(count(*) filter (where label = 1), 0)::double / count(*) as q_answers_rate,
       nullif(count(*) filter (where label = 1), 0)::double / count(*) * ln(count(*)) as q_weighted_answers_rate
from inv group by q_id
"""
