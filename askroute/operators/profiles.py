"""Expert profile cleaning and the enrichment joins.

Profiles are dirty: some rows are exact repeats and some ids carry two
different versions with nothing saying which is newer. ``unique_profiles``
keeps one row per id that has exactly one distinct version and drops
ambiguous ids, in a single aggregation (min and max of the whole row agree
only when all of an id's rows are equal).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import drop_empty_tokens
from askroute.operators.joins import keys_by_frequency, salted_join

PROFILE_LISTS = ["u_labels", "u_profile_words", "u_profile_chars"]
QUESTION_ATTRS = ["q_label", "q_words", "q_chars", "q_thumbs", "q_answers", "q_g_answers"]


def split_token_lists(df: DataFrame, cols: Sequence[str] = PROFILE_LISTS) -> DataFrame:
    """Drop empty-string tokens from list columns, keeping order, repeats and everything else."""
    out = df
    for c in cols:
        out = out.withColumn(c, drop_empty_tokens(F.col(c)))
    return out


def unique_profiles(experts: DataFrame) -> DataFrame:
    """One row per u_id whose rows are all identical; ids with conflicting versions are left out."""
    row = F.struct(*[F.col(c) for c in PROFILE_LISTS])
    agg = experts.groupBy("u_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo") == F.col("_hi")).select("u_id", *[F.col(f"_lo.{c}").alias(c) for c in PROFILE_LISTS])


def enrich(
    pairs: DataFrame,
    experts: DataFrame,
    questions: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """Attach every profile and question attribute to each pair; ids stay those of the pair.

    The row count never changes: both joins are left joins on unique keys.
    """
    profiles = unique_profiles(experts)
    qattrs = questions.select("q_id", *QUESTION_ATTRS)
    rows = pairs.select(*keep)
    # Profiles are much longer than questions: joined last, they aren't shuffled once for each pair.
    with_question = salted_join(rows, qattrs, "q_id", "left", hot=keys_by_frequency(rows, "q_id"), spread_by=["u_id"])
    out = salted_join(with_question, profiles, "u_id", "left", hot=keys_by_frequency(rows, "u_id"), spread_by=["q_id"])
    return out.select(*keep, *PROFILE_LISTS, *QUESTION_ATTRS)


def enrich_candidates(requests: DataFrame, experts: DataFrame, questions: DataFrame) -> DataFrame:
    return enrich(requests, experts, questions, ["q_id", "u_id", "request_set"])


def enrich_invitations(inv: DataFrame, experts: DataFrame, questions: DataFrame) -> DataFrame:
    return enrich(inv, experts, questions, ["q_id", "u_id", "label"])


# Reference SQL (DuckDB). Profiles whose rows all agree, one row per id.
UNIQUE_PROFILES_CTE = """
prof as (
  select u_id, min(u_labels) as u_labels, min(u_profile_words) as u_profile_words,
         min(u_profile_chars) as u_profile_chars
  from (select distinct * from expert_profiles) p group by u_id having count(*) = 1
)
"""

SPLIT_TOKEN_LISTS_SQL = """
select u_id, list_filter(u_labels, lambda x: x <> '') as u_labels,
       list_filter(u_profile_words, lambda x: x <> '') as u_profile_words,
       list_filter(u_profile_chars, lambda x: x <> '') as u_profile_chars
from expert_profiles
"""

ENRICH_CANDIDATES_SQL = f"""
with {UNIQUE_PROFILES_CTE}
select r.q_id, r.u_id, r.request_set, p.u_labels, p.u_profile_words, p.u_profile_chars,
       q.q_label, q.q_words, q.q_chars, q.q_thumbs, q.q_answers, q.q_g_answers
from invite_requests r left join prof p on p.u_id = r.u_id left join question_posts q on q.q_id = r.q_id
"""

ENRICH_INVITATIONS_SQL = f"""
with {UNIQUE_PROFILES_CTE}
select h.q_id, h.u_id, h.label, p.u_labels, p.u_profile_words, p.u_profile_chars,
       q.q_label, q.q_words, q.q_chars, q.q_thumbs, q.q_answers, q.q_g_answers
from invite_history h left join prof p on p.u_id = h.u_id left join question_posts q on q.q_id = h.q_id
"""
