"""Ranking-quality metrics over many ranked lists at once.

Input ``ranked`` is a long table ``(group, pos, rel)`` with pos starting at 1
and ``hit`` meaning ``rel != 0``. Each metric is a grouped aggregation (partial
aggregation before the shuffle), so a list of any length is never gathered in
one task. The formulas follow the documented definitions:

* mean reciprocal rank: mean over lists of 1 / position of the first hit (0 without a hit);
* r-precision: hits / position of the last hit (0 without a hit);
* precision at k: hits among the first k / k; NULL for a list shorter than k;
* average precision: mean over hits of (hits up to pos) / pos (0 without a hit);
* DCG at k: sum over pos <= k of rel / log2(max(pos, 2)) (method 0) or rel / log2(pos + 1) (method 1);
* NDCG at k: DCG / DCG of the whole list sorted by rel descending, 0 when that is 0.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askroute.operators.ranking import rank_within_groups, top_k_within_groups


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be >= 1")


def _discount(pos: Column, method: int) -> Column:
    if method == 0:
        return F.log2(F.greatest(pos, F.lit(2)).cast("double"))
    if method == 1:
        return F.log2((pos + 1).cast("double"))
    raise ValueError("method must be 0 or 1")


def _hit(rel: str) -> Column:
    return F.col(rel) != 0


def reciprocal_ranks(ranked: DataFrame, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    first = F.min(F.when(_hit(rel), F.col(pos)))
    return ranked.groupBy(group).agg(F.coalesce(F.lit(1.0) / first, F.lit(0.0)).alias("rr"))


def mean_reciprocal_rank(ranked: DataFrame, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    return reciprocal_ranks(ranked, group, pos, rel).agg(F.avg("rr").alias("mrr"))


def r_precision(ranked: DataFrame, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    hits = F.count_if(_hit(rel)).cast("double")
    last = F.max(F.when(_hit(rel), F.col(pos)))
    return ranked.groupBy(group).agg(F.coalesce(hits / last, F.lit(0.0)).alias("r_precision"))


def precision_at_k(
    ranked: DataFrame, k: int, group: str = "group", pos: str = "pos", rel: str = "rel", strict: bool = False
) -> DataFrame:
    """Share of hits in the first k positions; NULL for lists shorter than k (an error with ``strict``)."""
    _check_k(k)
    agg = ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_hit(rel) & (F.col(pos) <= k)).alias("_h"),
    )
    value = F.when(F.col("_n") >= k, F.col("_h").cast("double") / F.lit(float(k)))
    if strict:
        value = F.when(F.col("_n") >= k, value).otherwise(
            F.raise_error(F.concat(F.lit("list shorter than k: "), F.col(group).cast("string")))
        )
    return agg.select(group, value.alias("precision_at_k"))


def average_precision(ranked: DataFrame, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    """Mean over hits of hits-so-far / pos. Hits are numbered with the skew-safe group ranking."""
    hits = ranked.where(_hit(rel)).select(group, pos)
    numbered = rank_within_groups(hits, group, [F.asc(pos)], pos_col="_hits_so_far")
    per_list = numbered.groupBy(group).agg(F.avg(F.col("_hits_so_far") / F.col(pos)).alias("average_precision"))
    lists = ranked.select(group).distinct()
    return lists.join(per_list, group, "left").select(
        group, F.coalesce(F.col("average_precision"), F.lit(0.0)).alias("average_precision")
    )


def mean_average_precision(ranked: DataFrame, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    return average_precision(ranked, group, pos, rel).agg(F.avg("average_precision").alias("map"))


def dcg_at_k(ranked: DataFrame, k: int, method: int = 0, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    _check_k(k)
    gain = F.when(F.col(pos) <= k, F.col(rel).cast("double") / _discount(F.col(pos), method)).otherwise(F.lit(0.0))
    return ranked.groupBy(group).agg(F.sum(gain).alias("dcg"))


def ndcg_at_k(ranked: DataFrame, k: int, method: int = 0, group: str = "group", pos: str = "pos", rel: str = "rel") -> DataFrame:
    """DCG at k over the ideal DCG at k of the whole list re-sorted by rel descending."""
    _check_k(k)
    dcg = dcg_at_k(ranked, k, method, group, pos, rel)
    ideal_top = top_k_within_groups(ranked.select(group, rel), group, [F.desc(rel)], k, pos_col="_ipos")
    idcg = ideal_top.groupBy(group).agg(
        F.sum(F.col(rel).cast("double") / _discount(F.col("_ipos"), method)).alias("_idcg")
    )
    out = dcg.join(idcg, group, "left")
    value = F.when(F.col("_idcg") > 0, F.col("dcg") / F.col("_idcg")).otherwise(F.lit(0.0))
    return out.select(group, value.alias("ndcg"))


def calibration(scored: DataFrame, probability: str = "probability", label: str = "label", bands: int = 10) -> DataFrame:
    """Per probability band that holds any row: its rows, their mean probability and the share with label 1.

    Band i holds i / bands <= p < (i + 1) / bands; the last one also holds p = 1.
    """
    band = reduce(add, [(F.col(probability) >= i / bands).cast("int") for i in range(1, bands)])
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("answer_rate"),
    )


def fit_by_day(scored: DataFrame, day: Column, probability: str = "probability", label: str = "label") -> DataFrame:
    """Per day: rows, the share with label 1, the mean probability given to them, and the mean log loss."""
    of_truth = F.when(F.col(label) == 1, F.col(probability)).otherwise(1 - F.col(probability))
    return scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == 1).cast("double")).alias("answer_rate"),
        F.avg(probability).alias("mean_probability"),
        F.avg(-F.ln(of_truth)).alias("log_loss"),
    )
