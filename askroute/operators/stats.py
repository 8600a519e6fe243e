"""Per-expert and per-question answer statistics from the invitation history.

Each statistic is one conditional aggregate: a single scan and a single
shuffle of partial counts (Spark combines rows map-side, so a hot key costs
one partial row per task, not a hot task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import ln_positive, rate_weighted, saturate, sigmoid

# Reference SQL (DuckDB) for the per-expert statistics over a view ``invite_history``.
USER_ANSWER_STATS_SQL = """
select u_id,
       cast(count(*) as bigint) as invited_count,
       cast(nullif(count(*) filter (where label = 1), 0) as bigint) as answers_count,
       cast(nullif(count(*) filter (where label = 1), 0) as double) / count(*) as u_answers_rate,
       cast(nullif(count(*) filter (where label = 1), 0) as double) / count(*) * ln(count(*)) as u_weighted_answers_rate
from invite_history group by u_id
"""

QUESTION_ANSWER_STATS_SQL = """
select q_id,
       cast(count(*) as bigint) as invited_users,
       cast(nullif(count(*) filter (where label = 1), 0) as bigint) as answered_users,
       cast(nullif(count(*) filter (where label = 1), 0) as double) / count(*) as q_answers_rate,
       cast(nullif(count(*) filter (where label = 1), 0) as double) / count(*) * ln(count(*)) as q_weighted_answers_rate
from invite_history group by q_id
"""

USER_ACTIVITY_SCORE_SQL = """
select u_id, cast(count(*) as double) / (1 + count(*)) as score
from invite_history where label = 1 group by u_id
"""

QUESTION_EASE_SCORE_SQL = """
select q_id, 1.0 / (1.0 + exp(-cast(count(*) as double) / 1.0)) as score
from invite_history where label = 1 group by q_id
"""

LOG_POPULARITY_SQL = """
select q_id,
       ln(case when q_answers > 0 then q_answers end) as log_q_answers,
       ln(case when q_thumbs > 0 then q_thumbs end) as log_q_thumbs,
       ln(case when q_g_answers > 0 then q_g_answers end) as log_q_g_answers
from question_posts
"""

QUESTION_HOT_SCORE_SQL = """
select q_id,
       (case when q_thumbs > 0 then cast(q_thumbs as double) / (1 + q_thumbs) else 0 end)
     + (case when q_answers > 0 then cast(q_answers as double) / (1 + q_answers) else 0 end)
     + (case when q_g_answers > 0 then cast(q_g_answers as double) / (1 + q_g_answers) else 0 end) as hot_score
from question_posts
"""


def _answer_stats(inv: DataFrame, key: str, rows: str, answered: str, rate: str, weighted: str) -> DataFrame:
    agg = inv.groupBy(key).agg(
        F.count(F.lit(1)).alias(rows),
        F.count_if(F.col("label") == 1).alias("_answered"),
    )
    r, w = rate_weighted(F.col("_answered"), F.col(rows))
    return agg.select(
        key,
        rows,
        F.when(F.col("_answered") > 0, F.col("_answered")).alias(answered),
        r.alias(rate),
        w.alias(weighted),
    )


def user_answer_stats(inv: DataFrame) -> DataFrame:
    """Per expert: invited_count, answers_count (NULL if none), u_answers_rate, u_weighted_answers_rate.

    Every history row counts, repeats and NULL labels included; the weight is
    ln(invited_count), so a single invitation gives weight 0.
    """
    return _answer_stats(inv, "u_id", "invited_count", "answers_count", "u_answers_rate", "u_weighted_answers_rate")


def question_answer_stats(inv: DataFrame) -> DataFrame:
    """Per question: invited_users, answered_users (rows, not distinct experts) and the two rates."""
    return _answer_stats(inv, "q_id", "invited_users", "answered_users", "q_answers_rate", "q_weighted_answers_rate")


def user_activity_score(inv: DataFrame) -> DataFrame:
    """n / (1 + n) for each expert with n >= 1 answered invitations; others have no row."""
    n = inv.where(F.col("label") == 1).groupBy("u_id").agg(F.count(F.lit(1)).alias("n"))
    return n.select("u_id", saturate(F.col("n")).alias("score"))


def question_ease_score(inv: DataFrame, adjustment: float = 1.0) -> DataFrame:
    """sigmoid(n / adjustment) for each question with n >= 1 answered invitations."""
    n = inv.where(F.col("label") == 1).groupBy("q_id").agg(F.count(F.lit(1)).alias("n"))
    return n.select("q_id", sigmoid(F.col("n").cast("double") / F.lit(float(adjustment))).alias("score"))


def log_popularity(questions: DataFrame) -> DataFrame:
    """ln of the answer, up-vote and good-answer counters; 0 or NULL gives NULL."""
    return questions.select(
        "q_id",
        ln_positive(F.col("q_answers")).alias("log_q_answers"),
        ln_positive(F.col("q_thumbs")).alias("log_q_thumbs"),
        ln_positive(F.col("q_g_answers")).alias("log_q_g_answers"),
    )


def hot_score_column() -> Column:
    """Sum of x / (1 + x) over the three counters; NULL and zero counters add 0."""
    parts = [F.when(F.col(c) > 0, saturate(F.col(c))).otherwise(F.lit(0.0)) for c in ("q_thumbs", "q_answers", "q_g_answers")]
    return parts[0] + parts[1] + parts[2]


def question_hot_score(questions: DataFrame) -> DataFrame:
    """The hot score of every question."""
    return questions.select("q_id", hot_score_column().alias("hot_score"))
