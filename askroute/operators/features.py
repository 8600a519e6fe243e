"""Response-rate and popularity features for invitations and candidate pairs.

Features, in their fixed order:

    u_answers_rate, u_weighted_answers_rate, q_answers_rate, q_weighted_answers_rate,
    log_q_answers, log_q_thumbs, log_q_g_answers

Statistics always come from every history row. Rows are joined to the
per-expert and per-question tables with ``salted_join`` so that the trending
question and the most active experts do not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import fill_zero, sigmoid
from askroute.operators.joins import frequent_keys, keys_by_frequency, salted_join
from askroute.operators.stats import log_popularity, question_answer_stats, user_answer_stats

USER_FEATURES = ["u_answers_rate", "u_weighted_answers_rate"]
QUESTION_FEATURES = ["q_answers_rate", "q_weighted_answers_rate", "log_q_answers", "log_q_thumbs", "log_q_g_answers"]
BASE_FEATURES = USER_FEATURES + QUESTION_FEATURES
SIMILARITY = "u_q_sentences_words_sim_w2v"
TAG_ANSWERS = "lblc"

# Named feature lists; the same ordered list serves training and scoring.
PRESETS: dict[str, list[str]] = {
    "all": BASE_FEATURES + [SIMILARITY],
    "core": ["u_weighted_answers_rate", "q_weighted_answers_rate", "log_q_answers"],
    "tagged": ["u_answers_rate", "u_weighted_answers_rate", "q_weighted_answers_rate", "log_q_answers", TAG_ANSWERS],
    "tagged_small": ["u_answers_rate", "q_weighted_answers_rate", "log_q_answers", TAG_ANSWERS],
    "rates": ["u_answers_rate", "u_weighted_answers_rate", "q_answers_rate", "q_weighted_answers_rate", "log_q_answers"],
}


def preset_columns(name_or_cols: str | Sequence[str]) -> list[str]:
    if isinstance(name_or_cols, str):
        if name_or_cols not in PRESETS:
            raise KeyError(f"unknown feature preset {name_or_cols!r}; known: {sorted(PRESETS)}")
        return list(PRESETS[name_or_cols])
    return list(name_or_cols)


@dataclass(frozen=True)
class RateTables:
    """The statistics that features are looked up in, with the counts that tell which keys are hot.

    ``users`` has one row per expert in the history, ``questions`` one per question of
    the history or of question_posts. A run that needs them more than once stores them.
    """

    users: DataFrame
    questions: DataFrame


def rate_tables(inv: DataFrame, questions: DataFrame) -> RateTables:
    users = user_answer_stats(inv).select("u_id", "invited_count", *USER_FEATURES)
    stats = question_answer_stats(inv).select("q_id", "invited_users", "q_answers_rate", "q_weighted_answers_rate")
    return RateTables(users, stats.join(log_popularity(questions), "q_id", "full"))


def attach_rate_features(rows: DataFrame, rates: RateTables, from_history: bool = False) -> DataFrame:
    """Add the seven base features (NULLs kept) to rows that carry q_id and u_id.

    With ``from_history``, the rows are those that the rates were counted from, so the
    counts are known and hot keys needn't be looked for in the rows.
    """
    hot_users = frequent_keys(rates.users, "u_id", "invited_count") if from_history else keys_by_frequency(rows, "u_id")
    hot_questions = frequent_keys(rates.questions.where("invited_users > 0"), "q_id", "invited_users") if from_history else keys_by_frequency(rows, "q_id")
    with_users = salted_join(rows, rates.users.drop("invited_count"), "u_id", "left", hot=hot_users, spread_by=["q_id"])
    return salted_join(with_users, rates.questions.drop("invited_users"), "q_id", "left", hot=hot_questions, spread_by=["u_id"])


def train_features(inv: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per history row (repeats and NULL labels kept): label, ids and the seven features, NULLs kept."""
    out = attach_rate_features(inv.select("label", "u_id", "q_id"), rate_tables(inv, questions), from_history=True)
    return out.select("label", "u_id", "q_id", *BASE_FEATURES)


def fill_feature_defaults(features: DataFrame, cols: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Every NULL feature becomes 0.0; a label column, if present, becomes double (NULL stays NULL)."""
    out = features
    for c in cols:
        out = out.withColumn(c, fill_zero(F.col(c)))
    if "label" in out.columns:
        out = out.withColumn("label", F.col("label").cast("double"))
    return out


def train_feature_table(inv: DataFrame, questions: DataFrame) -> DataFrame:
    """Filled training features: one row per history row with a label, repeats kept."""
    return fill_feature_defaults(train_features(inv, questions)).where(F.col("label").isNotNull())


def candidate_features(requests: DataFrame, inv: DataFrame, questions: DataFrame) -> DataFrame:
    """Filled features for every request row (repeats kept), from training statistics only."""
    rows = requests.select("q_id", "u_id", "request_set")
    out = attach_rate_features(rows, rate_tables(inv, questions))
    return fill_feature_defaults(out.select("q_id", "u_id", "request_set", *BASE_FEATURES))


def select_feature_set(
    features: DataFrame,
    name_or_cols: str | Sequence[str],
    ids: Sequence[str] = ("q_id", "u_id"),
    label: str | None = None,
) -> DataFrame:
    """Project ids, then the preset's features in their fixed order, then the label if given."""
    cols = list(ids) + preset_columns(name_or_cols)
    if label is not None:
        cols.append(label)
    return features.select(*cols)


def additive_score_column(features: DataFrame) -> Column:
    return F.col("u_weighted_answers_rate") + F.col("q_weighted_answers_rate")


def additive_score(features: DataFrame) -> DataFrame:
    """s = weighted expert rate + weighted question rate; NULL when either is NULL."""
    return features.withColumn("s", additive_score_column(features))


def stand_in_probability(features: DataFrame) -> Column:
    """A model-free probability: sigmoid of the additive score on filled features."""
    return sigmoid(fill_zero(F.col("u_weighted_answers_rate")) + fill_zero(F.col("q_weighted_answers_rate")))


def zero_low_scores(
    scored: DataFrame,
    score_col: str = "probability",
    min_u: float = 0.05,
    min_q: float = 0.015,
) -> DataFrame:
    """Force the score to 0 when u_answers_rate < min_u, q_answers_rate < min_q or log_q_answers = 0.

    Expects filled features; rows are never dropped.
    """
    low = (F.col("u_answers_rate") < min_u) | (F.col("q_answers_rate") < min_q) | (F.col("log_q_answers") == 0)
    return scored.withColumn(score_col, F.when(low, F.lit(0.0)).otherwise(F.col(score_col)))


# Reference SQL (DuckDB) over views invite_history, invite_requests and question_posts.
_RATES_CTE = """
with u as (
  select u_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by u_id
), q as (
  select q_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by q_id
), f as (
  select r.*,
    case when u.a > 0 then u.a::double / u.n end as u_answers_rate,
    case when u.a > 0 then u.a::double / u.n * ln(u.n) end as u_weighted_answers_rate,
    case when q.a > 0 then q.a::double / q.n end as q_answers_rate,
    case when q.a > 0 then q.a::double / q.n * ln(q.n) end as q_weighted_answers_rate,
    ln(case when p.q_answers > 0 then p.q_answers end) as log_q_answers,
    ln(case when p.q_thumbs > 0 then p.q_thumbs end) as log_q_thumbs,
    ln(case when p.q_g_answers > 0 then p.q_g_answers end) as log_q_g_answers
  from {rows} r
  left join u on u.u_id = r.u_id
  left join q on q.q_id = r.q_id
  left join question_posts p on p.q_id = r.q_id
)
"""

_FILLED = """
  coalesce(u_answers_rate, 0) as u_answers_rate, coalesce(u_weighted_answers_rate, 0) as u_weighted_answers_rate,
  coalesce(q_answers_rate, 0) as q_answers_rate, coalesce(q_weighted_answers_rate, 0) as q_weighted_answers_rate,
  coalesce(log_q_answers, 0) as log_q_answers, coalesce(log_q_thumbs, 0) as log_q_thumbs,
  coalesce(log_q_g_answers, 0) as log_q_g_answers
"""

TRAIN_FEATURES_SQL = _RATES_CTE.format(rows="invite_history") + """
select label, u_id, q_id, u_answers_rate, u_weighted_answers_rate, q_answers_rate, q_weighted_answers_rate,
       log_q_answers, log_q_thumbs, log_q_g_answers
from f
"""

FILL_FEATURE_DEFAULTS_SQL = _RATES_CTE.format(rows="invite_history") + f"""
select label::double as label, u_id, q_id, {_FILLED} from f
"""

TRAIN_FEATURE_TABLE_SQL = FILL_FEATURE_DEFAULTS_SQL + " where label is not null"

PREDICT_FEATURE_TABLE_SQL = _RATES_CTE.format(rows="invite_requests") + f"""
select q_id, u_id, request_set, {_FILLED} from f
"""

SELECT_FEATURE_SET_SQL = f"""
select q_id, u_id, request_set, u_answers_rate, u_weighted_answers_rate, q_answers_rate,
       q_weighted_answers_rate, log_q_answers
from ({PREDICT_FEATURE_TABLE_SQL}) t
"""

FEATURE_SELECTION_TABLES_SQL = f"""
select q_id, u_id, u_weighted_answers_rate, q_weighted_answers_rate, log_q_answers, label
from ({TRAIN_FEATURE_TABLE_SQL}) t
"""

ADDITIVE_SCORE_SQL = _RATES_CTE.format(rows="invite_history") + """
select q_id, u_id, label, u_weighted_answers_rate + q_weighted_answers_rate as s from f
"""

ZERO_LOW_SCORES_SQL = f"""
select q_id, u_id, request_set,
       case when u_answers_rate < 0.05 or q_answers_rate < 0.015 or log_q_answers = 0 then 0.0
            else 1.0 / (1.0 + exp(-(u_weighted_answers_rate + q_weighted_answers_rate))) end as probability
from ({PREDICT_FEATURE_TABLE_SQL}) t
"""

KNN_SCORES_SQL_INPUTS = (TRAIN_FEATURE_TABLE_SQL, PREDICT_FEATURE_TABLE_SQL)
