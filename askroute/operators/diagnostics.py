"""Inspection and data-quality checks: cold starts, lookups, searches, key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askroute.operators.joins import salted_join
from askroute.operators.profiles import PROFILE_LISTS, unique_profiles
from askroute.operators.ranking import rank_within_groups

COLD_START_REPORT_SQL = """
with cold as (
  select * from invite_requests r
  where not exists (select 1 from invite_history h where h.u_id = r.u_id)
)
select (select cast(count(distinct u_id) as bigint) from invite_requests) as candidate_users,
       (select cast(count(distinct u_id) as bigint) from cold) as cold_users,
       (select cast(count(*) as bigint) from cold) as cold_rows
"""

COLD_START_USERS_SQL = """
select distinct u_id from invite_requests r
where not exists (select 1 from invite_history h where h.u_id = r.u_id)
"""

COLD_START_QUESTIONS_SQL = """
select q_id, cast(count(*) as bigint) as request_rows from invite_requests r
where not exists (select 1 from invite_history h where h.q_id = r.q_id)
group by q_id
"""

COLD_START_PAIR_COUNT_SQL = """
select cast(count(*) as bigint) as cold_rows from invite_requests r
where not exists (select 1 from invite_history h where h.u_id = r.u_id)
"""

VALIDATE_PROFILE_KEYS_SQL = """
select 'expert_profiles' as table_name, u_id as id, cast(count(*) as bigint) as rows,
       cast(count(distinct (u_labels, u_profile_words, u_profile_chars)) as bigint) as distinct_rows
from expert_profiles group by u_id having count(*) > 1
union all
select 'question_posts', q_id, cast(count(*) as bigint),
       cast(count(distinct (q_label, q_words, q_chars, q_thumbs, q_answers, q_g_answers)) as bigint)
from question_posts group by q_id having count(*) > 1
"""


def cold_start_users(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Distinct candidate experts with no history row (any label)."""
    known = inv.select("u_id").distinct()
    return requests.select("u_id").distinct().join(known, "u_id", "left_anti")


def cold_start_pair_count(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Request rows (repeats counted) whose expert has no history; requests are counted per expert first."""
    per_user = requests.groupBy("u_id").agg(F.count(F.lit(1)).alias("_rows"))
    cold = per_user.join(inv.select("u_id").distinct(), "u_id", "left_anti")
    return cold.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("cold_rows"))


def cold_start_report(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """One row: distinct candidate experts, distinct cold experts, and request rows of cold experts.

    Requests are first reduced to (u_id, rows) so the anti-join and both counts
    run on one row per candidate expert.
    """
    per_user = requests.groupBy("u_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = inv.select("u_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_user.join(known, "u_id", "left")
    cold = F.col("_known").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("candidate_users"),
        F.count_if(cold).alias("cold_users"),
        F.coalesce(F.sum(F.when(cold, F.col("_rows"))), F.lit(0)).cast("bigint").alias("cold_rows"),
    )


def cold_start_questions(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Requested questions with no history row (any label), with their request rows, repeats counted.

    Requests are reduced to one row per question before the anti-join.
    """
    per_question = requests.groupBy("q_id").agg(F.count(F.lit(1)).alias("request_rows"))
    known = inv.select("q_id").distinct()
    return per_question.join(known, "q_id", "left_anti")


def approx_cold_start_user_count(requests: DataFrame, inv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct cold and distinct candidate experts (relative sd ``rsd``).

    The anti-join is against the distinct history experts; both counts are
    sketches merged across tasks, never an exact distinct set.
    """
    known = inv.select("u_id").distinct().withColumn("_known", F.lit(True))
    flagged = salted_join(requests.select("u_id", "q_id"), known, "u_id", "left", spread_by=["q_id"])
    return flagged.agg(
        F.approx_count_distinct(F.when(F.col("_known").isNull(), F.col("u_id")), rsd).alias("cold_users_estimate"),
        F.approx_count_distinct("u_id", rsd).alias("candidate_users_estimate"),
    )


def most_frequent(df: DataFrame, key: str) -> DataFrame:
    """The key with the most rows (ties: smallest key), as a one-row DataFrame."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), F.asc(key)).limit(1).select(key)


def lookup_rows(df: DataFrame, column: str, value) -> DataFrame:
    """All rows whose ``column`` equals ``value`` exactly (a literal, pushed into the scan)."""
    return df.where(F.col(column) == F.lit(value))


def lookup_rows_of(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """All rows whose ``column`` is in a small key table (a broadcast semi-join)."""
    return df.join(F.broadcast(keys.select(column)), column, "left_semi")


def search_pairs(
    inv: DataFrame,
    experts: DataFrame,
    questions: DataFrame,
    q_words: DataFrame,
    profile_contains: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """History rows whose question's words equal a given list and whose profile contains a pattern.

    ``q_words`` is a one-row table holding the word list. The result is ordered by
    u_id, q_id, label (NULL last) before the limit, so the first rows are well defined.
    """
    matching_q = questions.join(F.broadcast(q_words.select(F.col("q_words").alias("_w"))), F.col("q_words") == F.col("_w"))
    rows = inv.join(matching_q.select("q_id"), "q_id", "left_semi")
    if profile_contains is not None:
        profiles = unique_profiles(experts).where(F.array_join("u_profile_words", "/").contains(profile_contains))
        rows = rows.join(profiles.select("u_id"), "u_id", "left_semi")
    return rows.select("q_id", "u_id", "label").orderBy(
        F.asc("u_id"), F.asc("q_id"), F.asc_nulls_last("label")
    ).limit(limit)


def browse_sorted(inv: DataFrame, questions: DataFrame, limit: int = 200) -> DataFrame:
    """The first rows of the history by u_id, q_id, label (NULL last), with the question's tag and pos.

    Only the first rows are joined to their tags.
    """
    order = [F.asc("u_id"), F.asc("q_id"), F.asc_nulls_last("label")]
    first = inv.select("u_id", "q_id", "label").orderBy(*order).limit(limit)
    order.append(F.asc_nulls_last("q_label"))
    top = first.join(questions.select("q_id", "q_label"), "q_id", "left").orderBy(*order).limit(limit)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select(
        "pos", "u_id", "q_id", "label", "q_label"
    )


def browse_by_question(inv: DataFrame, questions: DataFrame) -> DataFrame:
    """Every history row with its question's tag, numbered by q_id, u_id and label (NULL last).

    Rows are numbered per sorted partition, so no task holds the whole order.
    """
    rows = inv.select("q_id", "u_id", "label")
    tagged = salted_join(rows, questions.select("q_id", "q_label"), "q_id", "left", spread_by=["u_id"])
    order = [F.asc("q_id"), F.asc("u_id"), F.asc_nulls_last("label")]
    numbered = rank_within_groups(tagged.withColumn("_all", F.lit(0)), "_all", order, pos_type="bigint")
    return numbered.select("pos", "q_id", "u_id", "label", "q_label")


def validate_keys(df: DataFrame, key: str, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Ids on more than one row, with their row count and number of distinct versions."""
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
    return agg.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "rows", "distinct_rows"
    )


def validate_profile_keys(experts: DataFrame, questions: DataFrame) -> DataFrame:
    q_cols = ["q_label", "q_words", "q_chars", "q_thumbs", "q_answers", "q_g_answers"]
    return validate_keys(experts, "u_id", "expert_profiles", PROFILE_LISTS).unionByName(
        validate_keys(questions, "q_id", "question_posts", q_cols)
    )


def require_unique_keys(experts: DataFrame, questions: DataFrame) -> None:
    """Fail a load when any dimension id repeats; the message names a few of them."""
    bad = validate_profile_keys(experts, questions).limit(5).collect()
    if bad:
        names = ", ".join(f"{r['table_name']}:{r['id']}" for r in bad)
        raise ValueError(f"dimension ids repeat: {names}")


LOOKUP_ROWS_SQL = """
with top as (select u_id from invite_history group by u_id order by count(*) desc, u_id limit 1)
select q_id, u_id, label from invite_history where u_id = (select u_id from top)
"""

SEARCH_PAIRS_SQL = """
with prof as (
  select u_id, min(u_profile_words) as w from (select distinct * from expert_profiles) p
  group by u_id having count(*) = 1
), topq as (select q_id from invite_history group by q_id order by count(*) desc, q_id limit 1),
words as (select q_words from question_posts where q_id = (select q_id from topq))
select h.q_id, h.u_id, h.label
from invite_history h join question_posts q on q.q_id = h.q_id join prof p on p.u_id = h.u_id
where q.q_words = (select q_words from words) and array_to_string(p.w, '/') like '%11%'
order by h.u_id, h.q_id, h.label nulls last limit 200
"""

BROWSE_SORTED_SQL = """
select cast(row_number() over (order by h.u_id, h.q_id, h.label nulls last, q.q_label nulls last) as int) as pos,
       h.u_id, h.q_id, h.label, q.q_label
from invite_history h left join question_posts q on q.q_id = h.q_id
order by pos limit 200
"""

BROWSE_BY_QUESTION_SQL = """
select row_number() over (order by h.q_id, h.u_id, h.label nulls last) as pos, h.q_id, h.u_id, h.label, q.q_label
from invite_history h left join question_posts q on q.q_id = h.q_id
"""
