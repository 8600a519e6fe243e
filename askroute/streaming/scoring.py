"""Answer probabilities for candidate lines as they arrive.

``save_scorer`` fits the answer model once and stores it together with the statistics
that its features are looked up in. ``score_candidate_stream`` applies it to each batch
of new lines. Every batch writes its own folders and registers its lines last, so a
batch that was cut off is written again in the same place, and no line is lost or
counted twice. A restart reads the stored model, so it goes on with equal scores.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.operators import features, models
from askroute.session import keep
from askroute.sources import intake
from askroute.sources.tables import read_if_written
from askroute.streaming.intake_stream import new_lines, read_intake_stream, run_available

CORE = features.PRESETS["core"]
SCORED = "drop_id bigint, line_no int, q_id string, u_id string, request_set string, probability double"


def save_scorer(inv: DataFrame, questions: DataFrame, path: str) -> None:
    """Fit the core logistic model on the labelled history and store it, with the statistics, in the new folder ``path``."""
    counted = features.rate_tables(inv, questions)
    counted.users.write.parquet(f"{path}/experts")
    counted.questions.write.parquet(f"{path}/questions")
    taught = inv.where(F.col("label").isNotNull()).select("label", "u_id", "q_id")
    train = keep(features.fill_feature_defaults(features.attach_rate_features(taught, stored_rates(inv.sparkSession, path), from_history=True)))
    models.train_logistic(train, CORE).save(f"{path}/model")
    train.unpersist()


def stored_rates(spark: SparkSession, path: str) -> features.RateTables:
    return features.RateTables(spark.read.parquet(f"{path}/experts"), spark.read.parquet(f"{path}/questions"))


def _score_writer(model: PipelineModel, rates: features.RateTables, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        asked = batch.where(F.col("file_kind").isin(*intake.CANDIDATE_KINDS))
        lines = keep(intake.classify_lines(new_lines(batch.sparkSession, asked, batch_id, f"{out_dir}/lines"), dedupe=False))
        rows = features.fill_feature_defaults(features.attach_rate_features(intake.load_candidates(lines), rates))
        outputs = {
            "scored": models.positive_probability(model, rows).select("drop_id", "line_no", "q_id", "u_id", "request_set", "probability"),
            "quarantine": intake.quarantine(lines),
            "lines": lines.select("drop_id", "line_no"),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        lines.unpersist()

    return process


def score_candidate_stream(
    spark: SparkSession,
    scorer: str,
    source: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every candidate line that has arrived and return all scored so far, one row per accepted line.

    ``scorer`` is a folder written by ``save_scorer``. Rejected lines are in
    ``{out_dir}/quarantine`` with their reason.
    """
    writer = _score_writer(PipelineModel.load(f"{scorer}/model"), stored_rates(spark, scorer), out_dir)
    run_available(read_intake_stream(spark, source, glob, max_files_per_trigger).writeStream.foreachBatch(writer), checkpoint)
    scored = read_if_written(spark, f"{out_dir}/scored")
    return spark.createDataFrame([], SCORED) if scored is None else scored.drop("batch")
