"""Ranked expert lists per question, built from the history, for the ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.functions.columns import fill_zero
from askroute.operators.joins import frequent_keys, keys_by_frequency, salted_join
from askroute.operators.ranking import rank_within_groups, score_order
from askroute.operators.stats import question_answer_stats, user_answer_stats


def invited_pairs(inv: DataFrame) -> DataFrame:
    """Distinct (q_id, u_id) with at least one non-NULL label; rel = the pair's largest label."""
    return inv.where(F.col("label").isNotNull()).groupBy("q_id", "u_id").agg(F.max("label").cast("double").alias("rel"))


def answer_share(inv: DataFrame) -> DataFrame:
    """Per expert: rows with label 1 divided by all its rows (0 when it never answered)."""
    return inv.groupBy("u_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count_if(F.col("label") == 1).cast("double") / F.count(F.lit(1))).alias("score"),
    )


def lists_by_answer_share(inv: DataFrame) -> DataFrame:
    """(q_id, u_id, score, rel, pos): each question's invited experts ordered by their answer share."""
    pairs = invited_pairs(inv)
    share = answer_share(inv)
    scored = salted_join(pairs, share.select("u_id", "score"), "u_id", "left", hot=frequent_keys(share, "u_id", "_rows"), spread_by=["q_id"])
    return rank_within_groups(scored.select("q_id", "u_id", "score", "rel"), "q_id", score_order("score", "u_id"))


def additive_scores(pairs: DataFrame, inv: DataFrame, taken_from: DataFrame) -> DataFrame:
    """Add score = u_weighted_answers_rate + q_weighted_answers_rate (each 0 when absent) to pairs.

    ``taken_from`` has the rows that the pairs are the distinct ones of. Hot keys are
    counted there, so the pairs are computed once.
    """
    users = user_answer_stats(inv)
    questions = question_answer_stats(inv)
    if taken_from is inv:
        hot_users, hot_questions = frequent_keys(users, "u_id", "invited_count"), frequent_keys(questions, "q_id", "invited_users")
    else:
        hot_users, hot_questions = keys_by_frequency(taken_from, "u_id"), keys_by_frequency(taken_from, "q_id")
    out = salted_join(pairs, users.select("u_id", "u_weighted_answers_rate"), "u_id", "left", hot=hot_users, spread_by=["q_id"])
    out = salted_join(out, questions.select("q_id", "q_weighted_answers_rate"), "q_id", "left", hot=hot_questions, spread_by=["u_id"])
    score: Column = fill_zero(F.col("u_weighted_answers_rate")) + fill_zero(F.col("q_weighted_answers_rate"))
    return out.withColumn("score", score).drop("u_weighted_answers_rate", "q_weighted_answers_rate")


def lists_by_additive_score(inv: DataFrame) -> DataFrame:
    """(q_id, u_id, score, rel, pos): each question's invited experts ordered by the additive score."""
    scored = additive_scores(invited_pairs(inv), inv, taken_from=inv)
    return rank_within_groups(scored, "q_id", score_order("score", "u_id"))


# Reference SQL (DuckDB). Additive score of request pairs and its rankings.
_PAIR_SCORES_CTE = """
with u as (
  select u_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by u_id
), q as (
  select q_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by q_id
), pairs as (select distinct q_id, u_id from invite_requests),
s as (
  select p.q_id, p.u_id,
         coalesce(case when u.a > 0 then u.a::double / u.n * ln(u.n) end, 0)
       + coalesce(case when q.a > 0 then q.a::double / q.n * ln(q.n) end, 0) as score
  from pairs p left join u on u.u_id = p.u_id left join q on q.q_id = p.q_id
), r as (
  select q_id, cast(row_number() over (partition by q_id order by round(score, 9) desc, u_id) as int) as pos,
         u_id, score
  from s
)
"""

RANK_CANDIDATES_SQL = _PAIR_SCORES_CTE + "select q_id, pos, u_id, score from r"
RANK_TOP5_INVITEES_SQL = _PAIR_SCORES_CTE + "select q_id, pos, u_id, score from r where pos <= 5"

# Lists of each question's invited experts ordered by the expert's answer share.
_SHARE_LISTS_CTE = """
with share as (
  select u_id, (count(*) filter (where label = 1))::double / count(*) as score from invite_history group by u_id
), pairs as (
  select q_id, u_id, max(label)::double as rel from invite_history where label is not null group by q_id, u_id
), ranked as (
  select p.q_id, p.u_id, p.rel,
         row_number() over (partition by p.q_id order by round(s.score, 9) desc, p.u_id) as pos
  from pairs p join share s on s.u_id = p.u_id
), hits as (
  select *, row_number() over (partition by q_id order by pos) as hits_so_far from ranked where rel <> 0
), per_list as (
  select r.q_id,
         coalesce(1.0 / min(case when r.rel <> 0 then r.pos end), 0) as rr,
         coalesce((count(*) filter (where r.rel <> 0))::double / max(case when r.rel <> 0 then r.pos end), 0) as r_precision,
         case when count(*) >= 5 then (count(*) filter (where r.rel <> 0 and r.pos <= 5))::double / 5 end as precision_at_k,
         sum(case when r.pos <= 10 then r.rel / log2(greatest(r.pos, 2)) else 0 end) as dcg
  from ranked r group by r.q_id
), ap as (
  select l.q_id, coalesce(avg(h.hits_so_far::double / h.pos), 0) as average_precision
  from per_list l left join hits h on h.q_id = l.q_id group by l.q_id
), ideal as (
  select q_id, sum(rel / log2(greatest(ipos, 2))) as idcg from (
    select q_id, rel, row_number() over (partition by q_id order by rel desc) as ipos from ranked
  ) t where ipos <= 10 group by q_id
)
"""

MEAN_RECIPROCAL_RANK_SQL = _SHARE_LISTS_CTE + "select avg(rr) as mrr from per_list"
R_PRECISION_SQL = _SHARE_LISTS_CTE + "select q_id, r_precision from per_list"
PRECISION_AT_K_SQL = _SHARE_LISTS_CTE + "select q_id, precision_at_k from per_list"
AVERAGE_PRECISION_SQL = _SHARE_LISTS_CTE + "select q_id, average_precision from ap"
MEAN_AVERAGE_PRECISION_SQL = _SHARE_LISTS_CTE + "select avg(average_precision) as map from ap"
DCG_AT_K_SQL = _SHARE_LISTS_CTE + "select q_id, dcg from per_list"
NDCG_AT_K_SQL = _SHARE_LISTS_CTE + """
select l.q_id, case when i.idcg > 0 then l.dcg / i.idcg else 0 end as ndcg
from per_list l left join ideal i on i.q_id = l.q_id
"""

ADDITIVE_RANKING_QUALITY_SQL = """
with u as (
  select u_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by u_id
), q as (
  select q_id, count(*) as n, count(*) filter (where label = 1) as a from invite_history group by q_id
), pairs as (
  select q_id, u_id, max(label)::double as rel from invite_history where label is not null group by q_id, u_id
), s as (
  select p.*, coalesce(case when u.a > 0 then u.a::double / u.n * ln(u.n) end, 0)
            + coalesce(case when q.a > 0 then q.a::double / q.n * ln(q.n) end, 0) as score
  from pairs p left join u on u.u_id = p.u_id left join q on q.q_id = p.q_id
), ranked as (
  select q_id, u_id, rel, row_number() over (partition by q_id order by round(score, 9) desc, u_id) as pos from s
), hits as (
  select *, row_number() over (partition by q_id order by pos) as hits_so_far from ranked where rel <> 0
), per_list as (
  select q_id, coalesce(1.0 / min(case when rel <> 0 then pos end), 0) as rr,
         sum(case when pos <= 5 then rel / log2(greatest(pos, 2)) else 0 end) as dcg
  from ranked group by q_id
), ap as (
  select l.q_id, coalesce(avg(h.hits_so_far::double / h.pos), 0) as ap
  from per_list l left join hits h on h.q_id = l.q_id group by l.q_id
), ideal as (
  select q_id, sum(rel / log2(greatest(ipos, 2))) as idcg from (
    select q_id, rel, row_number() over (partition by q_id order by rel desc) as ipos from ranked
  ) t where ipos <= 5 group by q_id
)
select cast(count(*) as bigint) as lists, avg(l.rr) as mrr, avg(a.ap) as map,
       avg(case when i.idcg > 0 then l.dcg / i.idcg else 0 end) as ndcg5
from per_list l join ap a on a.q_id = l.q_id left join ideal i on i.q_id = l.q_id
"""
