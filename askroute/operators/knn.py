"""Exact k-nearest-neighbour answer share in a low-dimensional feature space.

For each candidate point: D = the k-th smallest Euclidean distance (rounded to
9 decimals) to the training rows; N_lt / P_lt count rows (and answered rows)
strictly closer, N_eq / P_eq rows at exactly D; the score is
(P_lt + (k - N_lt) * P_eq / N_eq) / k, so tied rows share the remaining
slots pro rata. With fewer than k training rows the score is the answered
share of all of them.

No all-pairs product is formed. Equal training vectors are first collapsed to
(vector, rows, answered), and equal candidate vectors to one query. Both are
bucketed into grid cells of width w; each query joins the 3^d cells around its
own on the cell key. Every row within distance w of the query lies in those
cells, so a query whose k-th distance is at most w is exact. Unresolved
queries retry with cells ``growth`` times wider, until the cells span the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askroute.operators.joins import salted_join
from askroute.session import cut_lineage

_EPS = 1e-8


def _cells(cols: Sequence[str], w: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(w)).cast("long").alias(f"{prefix}{i}") for i, c in enumerate(cols)]


def _distance(cols: Sequence[str]) -> Column:
    sq = None
    for c in cols:
        term = (F.col(f"q_{c}") - F.col(c)) * (F.col(f"q_{c}") - F.col(c))
        sq = term if sq is None else sq + term
    return F.round(F.sqrt(sq), 9)


def knn_vector_scores(
    train: DataFrame, queries: DataFrame, cols: Sequence[str], k: int = 10, width: float | None = None, growth: float = 4.0
) -> DataFrame:
    """Scores for distinct query vectors: one row per distinct (cols) of ``queries`` with ``knn_score``."""
    cols = list(cols)
    d = len(cols)
    points = cut_lineage(
        train.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("double")).alias("p"))
    )
    pending = cut_lineage(queries.select(*cols).distinct())
    span = points.select(*cols).unionByName(pending.select(*cols)).agg(
        *[(F.max(c) - F.min(c)).alias(c) for c in cols]
    ).collect()[0]
    extent = max([float(span[c] or 0.0) for c in cols] + [1e-9])
    totals = points.agg(F.sum("n").alias("n"), F.sum("p").alias("p")).collect()[0]
    # Fine cells first: dense regions resolve at once; sparse queries widen.
    w = width or extent / 4096.0
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=d)])
    done = []
    while True:
        last = w > extent
        grid = points.select(*cols, "n", "p", *_cells(cols, w, "_c"))
        q = pending.select(*[F.col(c).alias(f"q_{c}") for c in cols], *_cells([c for c in cols], w, "_q"))
        q = q.withColumn("_off", F.explode(offsets)).select(
            *[F.col(f"q_{c}") for c in cols],
            *[(F.col(f"_q{i}") + F.col("_off")[i]).alias(f"_c{i}") for i in range(d)],
        )
        near = q.join(grid, [f"_c{i}" for i in range(d)]).withColumn("_dist", _distance(cols))
        qkey = [f"q_{c}" for c in cols]
        per_dist = near.groupBy(*qkey, "_dist").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
        order = Window.partitionBy(*qkey).orderBy("_dist").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = per_dist.withColumn("_cn", F.sum("n").over(order)).withColumn("_cp", F.sum("p").over(order))
        kth = ranked.where((F.col("_cn") - F.col("n") < k) & (F.col("_cn") >= k))
        score = (F.col("_cp") - F.col("p") + (F.lit(k) - (F.col("_cn") - F.col("n"))) * F.col("p") / F.col("n")) / F.lit(k)
        ok = F.lit(True) if last else F.col("_dist") <= F.lit(w - _EPS)
        resolved = kth.where(ok).select(*[F.col(f"q_{c}").alias(c) for c in cols], score.alias("knn_score"))
        # One materialised table per round: resolved queries carry a score, the rest NULL.
        outcome = cut_lineage(pending.join(resolved.withColumn("_resolved", F.lit(True)), cols, "left"))
        done.append(outcome.where(F.col("_resolved")).select(*cols, "knn_score"))
        pending = outcome.where(F.col("_resolved").isNull()).select(*cols)
        if last:
            if pending.limit(1).count():
                share = float(totals["p"] or 0.0) / float(totals["n"]) if totals["n"] else None
                done.append(pending.withColumn("knn_score", F.lit(share).cast("double")))
            break
        if pending.limit(1).count() == 0:
            break
        w *= growth
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def knn_scores(train: DataFrame, candidates: DataFrame, cols: Sequence[str], k: int = 10, keys: Sequence[str] = ("q_id", "u_id")) -> DataFrame:
    """Attach each candidate's k-NN answer share; candidates sharing a vector share one query."""
    scores = knn_vector_scores(train, candidates, cols, k)
    cands = candidates.select(*keys, F.struct(*cols).alias("_vec"))
    vec_scores = scores.select(F.struct(*cols).alias("_vec"), "knn_score")
    return salted_join(cands, vec_scores, "_vec", "left", spread_by=list(keys)).select(*keys, "knn_score")


# Reference SQL (DuckDB): brute force over all (candidate vector, training vector)
# pairs of the core features, for testing only.
def brute_force_sql(train_sql: str, candidates_sql: str, k: int = 10) -> str:
    return f"""
with train as ({train_sql}), cand as ({candidates_sql}),
pts as (
  select u_weighted_answers_rate as a, q_weighted_answers_rate as b, log_q_answers as c,
         count(*) as n, sum(label) as p
  from train group by all
), cv as (select distinct u_weighted_answers_rate as a, q_weighted_answers_rate as b, log_q_answers as c from cand),
dd as (
  select cv.a as qa, cv.b as qb, cv.c as qc,
         round(sqrt((cv.a - pts.a) ^ 2 + (cv.b - pts.b) ^ 2 + (cv.c - pts.c) ^ 2), 9) as dist,
         sum(pts.n) as n, sum(pts.p) as p
  from cv, pts group by all
), r as (
  select *, sum(n) over w as cn, sum(p) over w as cp from dd
  window w as (partition by qa, qb, qc order by dist rows between unbounded preceding and current row)
), kth as (
  select qa, qb, qc, (cp - p + ({k} - (cn - n)) * p / n) / {k} as s from r where cn - n < {k} and cn >= {k}
)
select distinct cand.q_id, cand.u_id, kth.s as knn_score
from cand join kth on kth.qa = cand.u_weighted_answers_rate and kth.qb = cand.q_weighted_answers_rate
  and kth.qc = cand.log_q_answers
"""
