"""Topic-tag and word-overlap features of (question, expert) pairs.

Per-pair features are column expressions over an enriched pair (see
``profiles.enrich``); per-expert tag histories are aggregations of the
history joined to each question's tag, aggregated before any join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askroute.functions.columns import drop_empty_tokens, saturate, sigmoid
from askroute.operators.joins import frequent_keys, keys_by_frequency, salted_join
from askroute.operators.profiles import UNIQUE_PROFILES_CTE, enrich_candidates, enrich_invitations, unique_profiles
from askroute.operators.stats import hot_score_column, question_answer_stats, question_ease_score, user_activity_score

ANSWERS_BY_TAGGED_USERS_SQL = """
with prof as (
  select u_id, min(u_labels) as u_labels from (select distinct * from expert_profiles) p
  group by u_id having count(*) = 1
)
select h.u_id, cast(count(*) as bigint) as c
from invite_history h join prof p on h.u_id = p.u_id
where h.label = 1 and array_to_string(p.u_labels, '/') like '%18%'
group by h.u_id
"""

USER_TOP_TAGS_SQL = """
with c as (
  select h.u_id, q.q_label, count(*) as n
  from invite_history h join question_posts q on h.q_id = q.q_id
  group by h.u_id, q.q_label
), r as (
  select *, row_number() over (partition by u_id order by n desc, q_label) as rn,
         count(*) over (partition by u_id) as d
  from c
)
select u_id, q_label, cast(n as bigint) as n from r where rn <= floor(d * 0.5)
"""

USER_TAG_ANSWER_COUNT_SQL = """
with c as (
  select h.u_id, q.q_label, count(*) as n
  from invite_history h join question_posts q on h.q_id = q.q_id
  where h.label = 1 group by h.u_id, q.q_label
)
select r.q_id, r.u_id, r.request_set, cast(coalesce(c.n, 0) as bigint) as lblc
from invite_requests r
left join question_posts q on r.q_id = q.q_id
left join c on c.u_id = r.u_id and c.q_label = q.q_label
"""


def tag_match_column(u_labels: Column, q_label: Column) -> Column:
    hit = (q_label != F.lit("")) & F.array_contains(u_labels, q_label)
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def tag_rouge1_column(u_labels: Column, q_label: Column) -> Column:
    """Unigram recall of the expert's distinct non-empty tags against the single question tag."""
    tags = F.array_distinct(drop_empty_tokens(u_labels))
    n = F.size(tags)
    hit = F.when(F.array_contains(tags, q_label), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.coalesce(F.when(n > 0, hit / n.cast("double")), F.lit(0.0))


def jaccard_column(left: Column, right: Column) -> Column:
    """|A ∩ B| / |A ∪ B| over distinct non-empty tokens; 0 when both are empty or missing."""
    a = F.array_distinct(drop_empty_tokens(F.coalesce(left, F.array().cast("array<string>"))))
    b = F.array_distinct(drop_empty_tokens(F.coalesce(right, F.array().cast("array<string>"))))
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(union > 0, inter.cast("double") / union.cast("double")).otherwise(F.lit(0.0))


def tag_match(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("tag_match", tag_match_column(F.col("u_labels"), F.col("q_label")))


def tag_rouge1(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("tag_rouge1", tag_rouge1_column(F.col("u_labels"), F.col("q_label")))


def word_overlap(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("word_overlap", jaccard_column(F.col("u_profile_words"), F.col("q_words")))


def _with_question_tag(rows: DataFrame, questions: DataFrame, hot_questions: DataFrame | None = None) -> DataFrame:
    """Add each row's question tag (NULL when the question has no row)."""
    hot = hot_questions if hot_questions is not None else keys_by_frequency(rows, "q_id")
    return salted_join(rows, questions.select("q_id", "q_label"), "q_id", "left", hot=hot, spread_by=["u_id"])


def _history_tags(inv: DataFrame, questions: DataFrame) -> DataFrame:
    """History rows with their question's tag; rows whose question has no row are skipped."""
    hot_q = frequent_keys(question_answer_stats(inv), "q_id", "invited_users")
    rows = inv.select("q_id", "u_id", "label")
    return _with_question_tag(rows, questions, hot_q).where(F.col("q_label").isNotNull())


def user_tag_counts(inv: DataFrame, questions: DataFrame, answered_only: bool = False) -> DataFrame:
    """(u_id, q_label, n): the expert's history rows under each question tag."""
    rows = _history_tags(inv, questions)
    if answered_only:
        rows = rows.where(F.col("label") == 1)
    return rows.groupBy("u_id", "q_label").agg(F.count(F.lit(1)).alias("n"))


def user_top_tags(inv: DataFrame, questions: DataFrame, top_rate: float = 0.5, answered_only: bool = False) -> DataFrame:
    """Each expert's floor(d * top_rate) most frequent tags out of its d distinct tags.

    Ties go to the smaller tag text. A window per expert holds at most one row per
    distinct tag, so its size is bounded by the tag vocabulary, not by activity.
    """
    counts = user_tag_counts(inv, questions, answered_only)
    by_user = Window.partitionBy("u_id")
    ranked = counts.withColumn(
        "_rn", F.row_number().over(by_user.orderBy(F.desc("n"), F.asc("q_label")))
    ).withColumn("_d", F.count(F.lit(1)).over(by_user))
    return ranked.where(F.col("_rn") <= F.floor(F.col("_d") * F.lit(top_rate))).select("u_id", "q_label", "n")


def _join_expert_tags(rows: DataFrame, per_tag: DataFrame) -> DataFrame:
    """Left join to a table of one row per (u_id, q_label), with an expert's busy tags spread over tasks."""
    pair = F.struct("u_id", "q_label")
    side = per_tag.withColumn("_expert_tag", pair).drop("u_id", "q_label")
    return salted_join(rows.withColumn("_expert_tag", pair), side, "_expert_tag", "left", spread_by=["q_id"]).drop("_expert_tag")


def history_tag_affinity(requests: DataFrame, inv: DataFrame, questions: DataFrame, top_rate: float = 0.5) -> DataFrame:
    """sigmoid(n) when the request question's tag is one of the expert's top tags with count n, else 0."""
    top = user_top_tags(inv, questions, top_rate)
    rows = _with_question_tag(requests.select("q_id", "u_id", "request_set"), questions)
    out = _join_expert_tags(rows, top)
    return out.select(
        "q_id", "u_id", "request_set", F.coalesce(sigmoid(F.col("n").cast("double")), F.lit(0.0)).alias("affinity")
    )


def attach_tag_answers(rows: DataFrame, inv: DataFrame, questions: DataFrame) -> DataFrame:
    """Add lblc to rows carrying q_id and u_id: the expert's answered history rows under the row
    question's tag (history rows whose question has no row never count); 0 when none."""
    answered = user_tag_counts(inv, questions, answered_only=True).withColumnRenamed("n", "_lblc")
    tagged = _with_question_tag(rows, questions)
    out = _join_expert_tags(tagged, answered)
    return out.withColumn("lblc", F.coalesce(F.col("_lblc"), F.lit(0)).cast("bigint")).drop("_lblc", "q_label")


def user_tag_answer_count(pairs: DataFrame, inv: DataFrame, questions: DataFrame) -> DataFrame:
    """lblc per request row (repeats kept)."""
    keep = ["q_id", "u_id", "request_set"]
    return attach_tag_answers(pairs.select(*keep), inv, questions).select(*keep, "lblc")


def answers_by_tagged_users(inv: DataFrame, experts: DataFrame, pattern: str = "18", exact: bool = False) -> DataFrame:
    """Answer count c per expert whose tags match ``pattern`` (substring of the '/'-joined list by default)."""
    profiles = unique_profiles(experts)
    if exact:
        match = F.array_contains(F.col("u_labels"), F.lit(pattern))
    else:
        match = F.array_join(F.col("u_labels"), "/").contains(pattern)
    tagged = profiles.where(match).select("u_id")
    answers = inv.where(F.col("label") == 1).groupBy("u_id").agg(F.count(F.lit(1)).alias("c"))
    return answers.join(tagged, "u_id", "inner").select("u_id", "c")


HEURISTIC_SLOTS = ["tag_match", "tag_rouge1", "zero_slot", "user_activity_score", "question_ease_score"]
#: Optional features, and the slot that each can take the place of.
OPTIONAL_FEATURES = {"word_overlap": "tag_match", "affinity": "tag_rouge1", "hot_score": "zero_slot"}


def _tag_slots(enriched: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of enriched pairs, followed by the slots that need nothing but their lists."""
    return enriched.select(
        *keep,
        tag_match_column(F.col("u_labels"), F.col("q_label")).alias("tag_match"),
        tag_rouge1_column(F.col("u_labels"), F.col("q_label")).alias("tag_rouge1"),
        F.lit(0.0).alias("zero_slot"),
    )


def _heuristic_slots(pairs: DataFrame, base: DataFrame, inv: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``base``, the ``pairs`` with their tag slots, followed by all five slots."""
    activity = user_activity_score(inv).withColumnRenamed("score", "user_activity_score")
    ease = question_ease_score(inv).withColumnRenamed("score", "question_ease_score")
    out = salted_join(base, activity, "u_id", "left", hot=keys_by_frequency(pairs, "u_id"), spread_by=["q_id"])
    out = salted_join(out, ease, "q_id", "left", hot=keys_by_frequency(pairs, "q_id"), spread_by=["u_id"])
    return out.select(*keep, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in HEURISTIC_SLOTS])


def heuristic_features(requests: DataFrame, inv: DataFrame, experts: DataFrame, questions: DataFrame) -> DataFrame:
    """tag_match, tag_rouge1, an empty slot, expert activity and question ease per request row."""
    keep = ["q_id", "u_id", "request_set"]
    return _heuristic_slots(requests, _tag_slots(enrich_candidates(requests, experts, questions), keep), inv, keep)


def labelled_heuristic_features(inv: DataFrame, experts: DataFrame, questions: DataFrame) -> DataFrame:
    """The five slots, the three optional features and the label of every labelled invitation."""
    enriched = enrich_invitations(inv.where(F.col("label").isNotNull()), experts, questions)
    # Everything that needs the lists of words and tags is found at once, so that no later join carries them.
    compared = enriched.withColumn("word_overlap", jaccard_column(F.col("u_profile_words"), F.col("q_words"))).withColumn("hot_score", hot_score_column())
    narrow = _tag_slots(compared, ["q_id", "u_id", "label", "q_label", "word_overlap", "hot_score"])
    optional = _join_expert_tags(narrow, user_top_tags(inv, questions)).withColumn(
        "affinity", F.coalesce(sigmoid(F.col("n").cast("double")), F.lit(0.0))
    )
    out = _heuristic_slots(inv, optional, inv, ["q_id", "u_id", "label", *OPTIONAL_FEATURES])
    return out.select("q_id", "u_id", *HEURISTIC_SLOTS, *OPTIONAL_FEATURES, F.col("label").cast("double"))


def choose_slots(labelled: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """The five slots with each named optional feature in the place of its slot, and the label last."""
    instead = {OPTIONAL_FEATURES[name]: name for name in optional}
    return labelled.select(*[instead.get(slot, slot) for slot in HEURISTIC_SLOTS], "label")


def tag_answer_rate(inv: DataFrame, questions: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Each expert's answer rate under each question tag, shrunk toward its overall rate.

    ``prior_weight`` is the number of invitations that the overall rate counts as.
    """
    answered = F.count_if(F.col("label") == 1)
    per_tag = _history_tags(inv, questions).groupBy("u_id", "q_label").agg(
        F.count(F.lit(1)).alias("invited_count"), answered.alias("answers_count")
    )
    overall = inv.groupBy("u_id").agg((answered / F.count(F.lit(1))).alias("_rate"))
    shrunk = (F.col("answers_count") + F.lit(prior_weight) * F.col("_rate")) / (F.col("invited_count") + F.lit(prior_weight))
    return per_tag.join(overall, "u_id").select("u_id", "q_label", "invited_count", "answers_count", shrunk.alias("tag_answer_rate"))


def tag_coverage_report(questions: DataFrame, experts: DataFrame, inv: DataFrame) -> DataFrame:
    """Per topic tag: its questions, the experts who follow it, and how its invitations are answered."""
    answers = inv.groupBy("q_id").agg(F.count(F.lit(1)).alias("_invited"), F.count_if(F.col("label") == 1).alias("_answered"))
    demand = (
        questions.select("q_id", F.col("q_label").alias("tag"))
        .join(answers, "q_id", "left")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count_if(F.coalesce("_answered", F.lit(0)) == 0).alias("unanswered_questions"),
            F.sum("_invited").alias("invitations"),
            F.sum("_answered").alias("answered"),
        )
    )
    followed = unique_profiles(experts).select(F.explode(F.array_distinct("u_labels")).alias("tag"))
    supply = followed.groupBy("tag").agg(F.count(F.lit(1)).alias("experts"))
    answering = user_tag_counts(inv, questions, answered_only=True).groupBy(F.col("q_label").alias("tag")).agg(F.count(F.lit(1)).alias("answering_experts"))
    joined = demand.join(supply, "tag", "full").join(answering, "tag", "left").where(F.col("tag") != "")
    counts = ["questions", "unanswered_questions", "experts", "invitations", "answered", "answering_experts"]
    filled = joined.select("tag", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
    return filled.withColumn("answer_rate", F.when(F.col("invitations") > 0, F.col("answered") / F.col("invitations")))


__all__ = [
    "answers_by_tagged_users",
    "choose_slots",
    "heuristic_features",
    "history_tag_affinity",
    "jaccard_column",
    "labelled_heuristic_features",
    "saturate",
    "tag_answer_rate",
    "tag_coverage_report",
    "tag_match",
    "tag_rouge1",
    "attach_tag_answers",
    "user_tag_answer_count",
    "user_top_tags",
    "word_overlap",
]


_PAIR_TAGS_CTE = f"""
with {UNIQUE_PROFILES_CTE}, e as (
  select r.q_id, r.u_id, r.request_set, p.u_labels, p.u_profile_words, q.q_label, q.q_words
  from invite_requests r left join prof p on p.u_id = r.u_id left join question_posts q on q.q_id = r.q_id
), t as (
  select *, list_distinct(list_filter(u_labels, lambda x: x <> '')) as tags,
         list_distinct(list_filter(coalesce(u_profile_words, []), lambda x: x <> '')) as aw,
         list_distinct(list_filter(coalesce(q_words, []), lambda x: x <> '')) as bw
  from e
)
"""

TAG_MATCH_SQL = _PAIR_TAGS_CTE + """
select q_id, u_id, request_set,
       case when q_label <> '' and list_contains(u_labels, q_label) then 1.0 else 0.0 end as tag_match
from t
"""

TAG_ROUGE1_SQL = _PAIR_TAGS_CTE + """
select q_id, u_id, request_set,
       case when len(tags) > 0 then (case when list_contains(tags, q_label) then 1.0 else 0.0 end) / len(tags)
            else 0.0 end as tag_rouge1
from t
"""

WORD_OVERLAP_SQL = _PAIR_TAGS_CTE + """
select q_id, u_id, request_set,
       case when len(list_distinct(list_concat(aw, bw))) > 0
            then len(list_intersect(aw, bw))::double / len(list_distinct(list_concat(aw, bw))) else 0.0 end
         as word_overlap
from t
"""

HEURISTIC_FEATURES_SQL = _PAIR_TAGS_CTE + """
, act as (select u_id, count(*) as n from invite_history where label = 1 group by u_id)
, ease as (select q_id, count(*) as n from invite_history where label = 1 group by q_id)
select t.q_id, t.u_id, t.request_set,
       case when t.q_label <> '' and list_contains(t.u_labels, t.q_label) then 1.0 else 0.0 end as tag_match,
       case when len(t.tags) > 0 then (case when list_contains(t.tags, t.q_label) then 1.0 else 0.0 end) / len(t.tags)
            else 0.0 end as tag_rouge1,
       0.0 as zero_slot,
       coalesce(act.n::double / (1 + act.n), 0) as user_activity_score,
       coalesce(1.0 / (1.0 + exp(-ease.n::double)), 0) as question_ease_score
from t left join act on act.u_id = t.u_id left join ease on ease.q_id = t.q_id
"""

HISTORY_TAG_AFFINITY_SQL = f"""
with top as ({USER_TOP_TAGS_SQL})
select r.q_id, r.u_id, r.request_set, coalesce(1.0 / (1.0 + exp(-top.n::double)), 0) as affinity
from invite_requests r left join question_posts q on q.q_id = r.q_id
left join top on top.u_id = r.u_id and top.q_label = q.q_label
"""

TAG_ANSWER_RATE_SQL = """
with o as (select u_id, count(*) filter (where label = 1)::double / count(*) as r from invite_history group by u_id),
t as (
  select h.u_id, q.q_label, count(*) as n, count(*) filter (where h.label = 1) as a
  from invite_history h join question_posts q on q.q_id = h.q_id group by all
)
select t.u_id, t.q_label, t.n, t.a, (t.a + 10 * o.r) / (t.n + 10) from t join o on o.u_id = t.u_id
"""

TAG_COVERAGE_REPORT_SQL = f"""
with {UNIQUE_PROFILES_CTE},
h as (select q.q_label as tag, h.* from invite_history h join question_posts q on q.q_id = h.q_id),
follow as (select distinct u_id, unnest(u_labels) as tag from prof),
tags as (select q_label as tag from question_posts union select unnest(u_labels) from prof)
select tag,
  (select count(*) from question_posts q where q.q_label = tags.tag),
  (select count(*) from question_posts q where q.q_label = tags.tag and q.q_id not in (select q_id from invite_history where label = 1)),
  (select count(*) from follow f where f.tag = tags.tag),
  (select count(*) from h where h.tag = tags.tag),
  (select count(*) from h where h.tag = tags.tag and label = 1),
  (select count(distinct u_id) from h where h.tag = tags.tag and label = 1),
  (select count(*) filter (where label = 1)::double / nullif(count(*), 0) from h where h.tag = tags.tag)
from tags where tag <> ''
"""

LABELLED_HEURISTIC_FEATURES_SQL = f"""
with {UNIQUE_PROFILES_CTE}, top as ({USER_TOP_TAGS_SQL}), act as (
  select u_id, count(*) as n from invite_history where label = 1 group by u_id
), ease as (select q_id, count(*) as n from invite_history where label = 1 group by q_id),
e as (
  select h.*, p.u_labels, q.* exclude (q_id), list_distinct(list_filter(p.u_labels, lambda x: x <> '')) as tags,
         list_distinct(list_filter(coalesce(p.u_profile_words, []), lambda x: x <> '')) as aw,
         list_distinct(list_filter(coalesce(q.q_words, []), lambda x: x <> '')) as bw
  from invite_history h left join prof p on p.u_id = h.u_id left join question_posts q on q.q_id = h.q_id
  where h.label is not null
)
select e.q_id, e.u_id,
  case when e.q_label <> '' and list_contains(e.u_labels, e.q_label) then 1.0::double else 0.0::double end,
  case when len(tags) > 0 and list_contains(tags, e.q_label) then 1.0::double / len(tags) else 0.0::double end,
  0.0::double,
  coalesce(act.n::double / (1 + act.n), 0),
  coalesce(1.0 / (1.0 + exp(-ease.n::double)), 0),
  case when len(list_distinct(list_concat(aw, bw))) > 0
       then len(list_intersect(aw, bw))::double / len(list_distinct(list_concat(aw, bw))) else 0.0::double end,
  coalesce(1.0 / (1.0 + exp(-top.n::double)), 0),
  (case when q_thumbs > 0 then q_thumbs::double / (1 + q_thumbs) else 0 end)
    + (case when q_answers > 0 then q_answers::double / (1 + q_answers) else 0 end)
    + (case when q_g_answers > 0 then q_g_answers::double / (1 + q_g_answers) else 0 end),
  e.label::double
from e left join act on act.u_id = e.u_id left join ease on ease.q_id = e.q_id
left join top on top.u_id = e.u_id and top.q_label = e.q_label
"""
