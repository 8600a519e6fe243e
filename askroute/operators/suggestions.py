"""Experts to invite that nobody has thought of: top-k over pairs that were never listed.

All (question, follower of its tag) pairs are far too many to form. Within a question
the score differs by the expert's rate only, so every question needs just the head of
its tag's list of experts, deep enough to pass those already invited to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import fill_zero
from askroute.operators.joins import salted_join
from askroute.operators.profiles import unique_profiles
from askroute.operators.ranking import rank_within_groups, score_order, top_k_within_groups
from askroute.operators.stats import question_answer_stats, user_answer_stats
from askroute.session import cut_lineage

#: Read further than needed by this many places, as a question's own rate can change the order of experts
#: whose rates agree to nine decimals.
NEAR_TIES = 5
#: Places of a list are generated in runs of this length, so that no row holds a long array.
RUN = 1024


def tag_lists(experts: DataFrame, inv: DataFrame) -> DataFrame:
    """(q_label, pos, u_id, u_rate): the followers of each tag by weighted answer rate, then id."""
    rates = user_answer_stats(inv).select("u_id", fill_zero(F.col("u_weighted_answers_rate")).alias("u_rate"))
    follows = unique_profiles(experts).select("u_id", F.explode(F.array_distinct("u_labels")).alias("q_label")).where("q_label <> ''")
    rated = follows.join(rates, "u_id", "left").withColumn("u_rate", fill_zero(F.col("u_rate")))
    return rank_within_groups(rated, "q_label", score_order("u_rate", "u_id"), pos_type="long")


def new_invitees(questions: DataFrame, experts: DataFrame, inv: DataFrame, k: int = 5) -> DataFrame:
    """(q_id, pos, u_id, score): per question the ``k`` best followers of its tag that were never invited to it.

    ``score`` adds both weighted answer rates, 0 where there is no history. Experts with
    conflicting profiles are left out, and so are questions without any follower to add.
    """
    listed = cut_lineage(tag_lists(experts, inv))
    invited = inv.select("q_id", "u_id").distinct()
    history = question_answer_stats(inv).select("q_id", fill_zero(F.col("q_weighted_answers_rate")).alias("q_rate"))
    asked = (
        questions.select("q_id", "q_label")
        .join(history, "q_id", "left")
        .join(invited.groupBy("q_id").agg(F.count(F.lit(1)).alias("known")), "q_id", "left")
        .join(listed.groupBy("q_label").agg(F.max("pos").alias("followers")), "q_label")
        .withColumn("depth", F.least("followers", F.lit(k + NEAR_TIES) + F.coalesce("known", F.lit(0))))
    )
    runs = asked.withColumn("start", F.explode(F.expr(f"sequence(1L, depth, {RUN}L)")))
    places = runs.withColumn("pos", F.explode(F.expr(f"sequence(start, least(depth, start + {RUN - 1}))")))
    place = F.struct("q_label", "pos")
    wanted = places.select("q_id", fill_zero(F.col("q_rate")).alias("q_rate"), place.alias("place"))
    # The first places of a popular tag are asked for by all of its questions.
    met = salted_join(wanted, listed.select(place.alias("place"), "u_id", "u_rate"), "place", "inner", spread_by=["q_id"])
    fresh = met.join(invited, ["q_id", "u_id"], "left_anti").withColumn("score", F.col("u_rate") + F.col("q_rate"))
    best = top_k_within_groups(fresh, "q_id", score_order("score", "u_id"), k)
    return best.select("q_id", F.col("pos").cast("int").alias("pos"), "u_id", "score")


# Reference SQL (DuckDB) over views question_posts, expert_profiles and invite_history: all pairs, then the best.
NEW_INVITEES_SQL = """
with u as (
  select u_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by u_id
), q as (
  select q_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by q_id
), profiles as (
  select u_id, any_value(u_labels) as u_labels from (select distinct * from expert_profiles) d group by u_id having count(*) = 1
), follows as (
  select distinct u_id, unnest(u_labels) as q_label from profiles
), pairs as (
  select p.q_id, f.u_id from question_posts p join follows f on f.q_label = p.q_label and p.q_label <> ''
  where not exists (select 1 from invite_history i where i.q_id = p.q_id and i.u_id = f.u_id)
), scored as (
  select p.q_id, p.u_id, coalesce(case when u.a > 0 then u.a::double / u.n * ln(u.n) end, 0)
                       + coalesce(case when q.a > 0 then q.a::double / q.n * ln(q.n) end, 0) as score
  from pairs p left join u on u.u_id = p.u_id left join q on q.q_id = p.q_id
), ranked as (
  select *, cast(row_number() over (partition by q_id order by round(score, 9) desc, u_id) as int) as pos from scored
)
select q_id, pos, u_id, score from ranked where pos <= 5
"""
