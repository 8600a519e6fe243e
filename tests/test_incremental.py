"""Upserts, appends and the streaming intake: reference SQL, restarts and redeliveries."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from askroute.operators import upsert
from askroute.plans import jobs
from askroute.sources import intake, tables
from askroute.streaming import intake_stream
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark

CASES = {
    "upsert_expert_profiles": (jobs.upsert_expert_profiles, upsert.UPSERT_EXPERT_PROFILES_SQL),
    "upsert_question_posts": (jobs.upsert_question_posts, upsert.UPSERT_QUESTION_POSTS_SQL),
    "append_invitation_lines": (jobs.append_invitation_lines, upsert.APPEND_INVITATION_LINES_SQL),
    "stream_profile_upserts": (jobs.stream_profile_upserts, upsert.UPSERT_EXPERT_PROFILES_SQL),
    "stream_user_answer_stats": (jobs.stream_user_answer_stats, intake_stream.STREAM_USER_ANSWER_STATS_SQL),
    "stream_question_answer_stats": (jobs.stream_question_answer_stats, intake_stream.STREAM_QUESTION_ANSWER_STATS_SQL),
    "incremental_intake_load": (jobs.incremental_intake_load, intake.INGEST_SUMMARY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


def _drops_as_files(spark, folder, out):
    """Write the intake as one file per arrival day, latest days first, with every line redelivered once more."""
    lines = tables.intake(spark, folder)
    days = sorted(r["d"] for r in lines.select(F.to_date("received_at").alias("d")).distinct().collect())
    for i, day in enumerate(reversed(days)):
        part = lines.where(F.to_date("received_at") == F.lit(day))
        part.coalesce(1).write.parquet(f"{out}/day{i:03d}")
    lines.coalesce(1).write.parquet(f"{out}/redelivered")
    return [f"{out}/day{i:03d}" for i in range(len(days))] + [f"{out}/redelivered"]


def test_stream_resumes_without_losing_or_doubling_lines(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="askroute-stream-")
    src = f"{root}/landing"
    staged = _drops_as_files(spark, folder, f"{root}/staged")
    out, ckpt = f"{root}/out", f"{root}/progress"
    # Deliver the files in two runs; the second run restarts from the checkpoint.
    half = len(staged) // 2
    os.makedirs(src)
    for k, batch in enumerate((staged[:half], staged[half:])):
        for j, path in enumerate(batch):
            part = glob.glob(f"{path}/part-*.parquet")[0]
            shutil.copy(part, f"{src}/f{k}_{j:03d}.parquet")
        intake_stream.incremental_intake_load(spark, src, out, ckpt, max_files_per_trigger=3)
    summary = intake_stream.intake_load_summary(spark, out)
    assert_same_rows(summary, duck("sf0.01"), intake.INGEST_SUMMARY_SQL)
    # Every accepted invitation line lands exactly once.
    inv = spark.read.parquet(f"{out}/invitations")
    assert inv.count() == inv.select("drop_id", "line_no").distinct().count()
    # The loaded expert table equals the batch parse, whatever the arrival order.
    batch_users = intake.load_users(intake.classify_lines(tables.intake(spark, folder)))
    assert rows_of_spark(intake_stream.latest_users(spark, out)) == rows_of_spark(batch_users)


def test_profile_stream_ignores_late_older_lines(spark):
    root = tempfile.mkdtemp(prefix="askroute-upsert-")
    uid = "c" * 32  # made-up id for this test
    t = dt.datetime(2026, 3, 1)
    schema = "drop_id bigint, file_kind string, line_no int, received_at timestamp, line string"
    newer = spark.createDataFrame([(5, "user_info", 1, t, f"{uid} 1 2 3")], schema)
    older = spark.createDataFrame([(2, "user_info", 9, t + dt.timedelta(days=3), f"{uid} 7 8 9")], schema)
    experts = spark.createDataFrame([(uid, ["0"], ["0"], ["0"])], "u_id string, u_labels array<string>, u_profile_words array<string>, u_profile_chars array<string>")
    newer.coalesce(1).write.parquet(f"{root}/stage/a")
    os.makedirs(f"{root}/src")
    shutil.copy(glob.glob(f"{root}/stage/a/part-*.parquet")[0], f"{root}/src/a.parquet")
    intake_stream.stream_profile_upserts(spark, experts, f"{root}/src", f"{root}/out", f"{root}/ckpt")
    older.coalesce(1).write.parquet(f"{root}/stage/b")
    shutil.copy(glob.glob(f"{root}/stage/b/part-*.parquet")[0], f"{root}/src/b.parquet")
    merged = intake_stream.stream_profile_upserts(spark, experts, f"{root}/src", f"{root}/out", f"{root}/ckpt").collect()
    assert [(r["u_id"], r["u_labels"]) for r in merged] == [(uid, ["1"])]


def test_append_twice_adds_nothing(spark):
    folder = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="askroute-append-") + "/inv"
    accepted = intake.load_invitations(intake.classify_lines(tables.intake(spark, folder)))
    first = upsert.append_invitation_lines(accepted, target)
    second = upsert.append_invitation_lines(accepted, target, spark.read.parquet(target))
    assert first > 0 and second == 0
    assert spark.read.parquet(target).count() == first


def test_rows_of_drops_keeps_the_drops_asked_for(spark):
    stored = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d"), (None, 1, "e")],
        "drop_id long, line_no int, v string",
    )
    new_rows = spark.createDataFrame([(1, 9), (3, 9), (3, 8), (7, 1), (None, 2)], "drop_id long, line_no int")
    assert sorted(r["v"] for r in upsert.rows_of_drops(stored, new_rows).collect()) == ["a", "b", "d"]


@pytest.mark.parametrize("name", ["stream_profile_upserts", "stream_user_answer_stats", "stream_question_answer_stats", "incremental_intake_load"])
def test_streams_read_a_table_stored_as_a_folder_of_parts(spark, name):
    folder = tempfile.mkdtemp(prefix="askroute-parts-")
    for table in (tables.EXPERTS, tables.HISTORY, tables.INTAKE):
        tables.read_table(spark, data_dir("sf0.001"), table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck("sf0.001"), sql)


def test_a_line_that_comes_weeks_late_counts_once(spark):
    # Made-up lines: two experts are invited, the second line arrives 19 days before the first.
    root = tempfile.mkdtemp(prefix="askroute-late-")
    q, u = "a" * 32, "b" * 32
    history = spark.createDataFrame([(q, u, 0)], "q_id string, u_id string, label int")
    for day, drop in ((25, 1), (6, 2), (6, 2)):
        row = (drop, intake.INVITED, 1, dt.datetime(2026, 3, day), f"{q} {u} 1")
        spark.createDataFrame([row], intake_stream.INTAKE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stats = intake_stream.stream_answer_stats(spark, history, f"{root}/landing", "u_id", f"{root}/out", f"{root}/progress")
    assert [(r["invited_count"], r["answers_count"]) for r in stats.collect()] == [(3, 2)]


def test_appending_the_same_lines_again_adds_nothing(spark):
    target = tempfile.mkdtemp(prefix="askroute-append-") + "/invitations"
    lines = spark.createDataFrame([(1, 1, "q", "u", 1), (1, 2, "q", "v", 0)], "drop_id long, line_no int, q_id string, u_id string, label int")
    assert upsert.append_invitation_lines(lines, target) == 2
    assert upsert.append_invitation_lines(lines, target) == 0
    assert spark.read.parquet(target).count() == 2


def test_an_id_followed_by_a_line_end_is_refused(spark):
    from askroute.functions.columns import hex_id_ok

    ids = [("a" * 32, True), ("a" * 32 + "\r", False), ("a" * 32 + "\u0085", False), ("a" * 32 + "\n", False), ("a" * 33, False), (None, False)]
    rows = spark.createDataFrame(ids, "id string, good boolean")
    assert all(r["good"] == r["got"] for r in rows.select("good", hex_id_ok(F.col("id")).alias("got")).collect())
