"""Merging intake updates into the dimension tables and appending invitations once.

Merges are set operations: the base rows of ids without an update, plus
exactly one row per updated id. They depend only on the base and the
updates, so rerunning a merge with the same lines gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askroute.operators.profiles import PROFILE_LISTS, QUESTION_ATTRS
from askroute.sources import intake
from askroute.sources.tables import read_if_written

INVITATION_KEYS = ["drop_id", "line_no"]


def rows_of_drops(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows of ``stored`` whose drop_id occurs in ``new_rows``."""
    return stored.join(new_rows.select("drop_id").distinct(), "drop_id", "left_semi")


def upsert_expert_profiles(experts: DataFrame, updates: DataFrame) -> DataFrame:
    """Updated ids get exactly their update; every other stored profile row stays, exact repeats once."""
    cols = ["u_id", *PROFILE_LISTS]
    kept = experts.select(*cols).distinct().join(updates.select("u_id"), "u_id", "left_anti")
    return kept.unionByName(updates.select(*cols))


def upsert_question_posts(questions: DataFrame, updates: DataFrame) -> DataFrame:
    """Updated ids get exactly their update; every other question row stays as stored."""
    cols = ["q_id", *QUESTION_ATTRS]
    kept = questions.select(*cols).join(updates.select("q_id"), "q_id", "left_anti")
    return kept.unionByName(updates.select(*cols))


def new_invitation_lines(accepted: DataFrame, already: DataFrame | None) -> DataFrame:
    """Accepted invitation lines whose (drop_id, line_no) is not yet appended.

    Rows of other drops are dropped from ``already`` before lines are compared.
    """
    if already is None:
        return accepted
    seen = rows_of_drops(already, accepted).select(*INVITATION_KEYS)
    return accepted.join(seen, INVITATION_KEYS, "left_anti")


def append_invitation_lines(
    accepted: DataFrame, target: str, already: DataFrame | None = None
) -> int:
    """Append accepted lines (with their drop_id, line_no) to ``target``; a rerun adds nothing.

    ``already`` names the lines appended before, by default those in ``target``.
    Returns the number of rows appended.
    """
    if already is None:
        already = read_if_written(accepted.sparkSession, target)
    new = new_invitation_lines(accepted.select(*INVITATION_KEYS, "q_id", "u_id", "label"), already)
    new = new.persist()
    n = new.count()
    if n:
        new.write.mode("append").parquet(target)
    new.unpersist()
    return n


def history_with_appended(history: DataFrame, appended: DataFrame | None) -> DataFrame:
    base = history.select("q_id", "u_id", "label")
    if appended is None:
        return base
    return base.unionByName(appended.select("q_id", "u_id", "label"))


# Reference SQL (DuckDB) over views expert_profiles, question_posts, invite_history, intake_lines.
UPSERT_EXPERT_PROFILES_SQL = f"""
with upd as ({intake.LOAD_USERS_SQL})
select * from (select distinct u_id, u_labels, u_profile_words, u_profile_chars from expert_profiles) b
where not exists (select 1 from upd where upd.u_id = b.u_id)
union all
select u_id, u_labels, u_profile_words, u_profile_chars from upd
"""

UPSERT_QUESTION_POSTS_SQL = f"""
with upd as ({intake.LOAD_QUESTIONS_SQL})
select q_id, q_label, q_words, q_chars, q_thumbs, q_answers, q_g_answers from question_posts b
where not exists (select 1 from upd where upd.q_id = b.q_id)
union all
select q_id, q_label, q_words, q_chars, q_thumbs, q_answers, q_g_answers from upd
"""

APPEND_INVITATION_LINES_SQL = f"""
select q_id, u_id, label from invite_history
union all
select q_id, u_id, label from ({intake.LOAD_INVITATIONS_SQL}) a
"""
