"""Parsing raw intake lines: reference SQL on the tables, and hand-made odd lines."""

from __future__ import annotations

import datetime as dt

import pytest

from askroute.plans import jobs
from askroute.sources import intake
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "ingest_raw_files": (jobs.ingest_raw_files, intake.INGEST_SUMMARY_SQL),
    "load_users": (jobs.load_users, intake.LOAD_USERS_SQL),
    "load_questions": (jobs.load_questions, intake.LOAD_QUESTIONS_SQL),
    "load_invitations": (jobs.load_invitations, intake.LOAD_INVITATIONS_SQL),
    "load_candidates": (jobs.load_candidates, intake.LOAD_CANDIDATES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_intake_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


# Made-up ids and lines for this test; they imitate the raw file formats.
A = "a" * 32
B = "b" * 32
C = "0123456789abcdef" * 2


def _lines(spark, rows):
    t = dt.datetime(2026, 3, 1)
    data = [(d, k, n, t, line) for d, k, n, line in rows]
    return spark.createDataFrame(data, "drop_id bigint, file_kind string, line_no int, received_at timestamp, line string")


def test_odd_lines_are_classified(spark):
    rows = [
        (1, "user_info", 1, f"{A} 18/3 10/11 1/2\r"),
        (1, "user_info", 1, f"{A} 18/3 10/11 1/2\r"),  # redelivered copy
        (1, "user_info", 2, f"{A}\t/\t/ /  "),
        (1, "user_info", 3, ""),
        (1, "user_info", 4, f"{A} 1 2"),
        (2, "question_info", 1, f"{B} 5 1/2 3 n/a 1e3 7"),
        (2, "question_info", 2, f"{B.upper()} 5 1/2 3 1 1 1"),
        (3, "invited_info_train", 1, f"{B} {A} 1"),
        (3, "invited_info_train", 2, f"{B} {A} 1.0"),
        (3, "invited_info_train", 3, f"{B} {A} 1"),
        (4, "validate_nolabel", 1, "qid,uid,label\r"),
        (4, "validate_nolabel", 2, f"{B},{A},\r"),
        (4, "validate_nolabel", 3, f" {C},{A} "),
        (4, "validate_nolabel", 4, f"{C},{A},x"),
        (5, "test_nolabel", 1, f"{C},{A}"),
    ]
    classified = intake.classify_lines(_lines(spark, rows))
    summary = {r["file_kind"]: (r["lines"], r["accepted"], r["rejected"]) for r in intake.intake_summary(classified).collect()}
    assert summary == {
        "user_info": (4, 2, 2),
        "question_info": (2, 1, 1),
        "invited_info_train": (3, 2, 1),
        "validate_nolabel": (3, 2, 1),
        "test_nolabel": (1, 1, 0),
    }
    users = {r["u_id"]: r for r in intake.load_users(classified).collect()}
    assert users[A]["u_labels"] == [] and users[A]["u_profile_words"] == []  # line 2 is newer
    q = intake.load_questions(classified).collect()[0]
    assert (q["q_thumbs"], q["q_answers"], q["q_g_answers"]) == (None, None, 7)
    assert q["q_words"] == ["1", "2"]
    inv = intake.load_invitations(classified).collect()
    assert sorted(r["line_no"] for r in inv) == [1, 3]
    cands = intake.load_candidates(classified).collect()
    assert sorted((r["request_set"], r["line_no"]) for r in cands) == [("test", 1), ("validate", 2), ("validate", 3)]
    reasons = {r["line_no"]: r["reason"] for r in intake.quarantine(classified).where("file_kind = 'user_info'").collect()}
    assert reasons == {3: "blank line", 4: "wrong field count"}
