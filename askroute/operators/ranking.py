"""Positions within groups, for lists whose largest group may hold a third of all rows.

``row_number() over (partition by group ...)`` puts a whole group in one
task. ``rank_within_groups`` instead range-partitions on (group, order), so a
hot group is split over many tasks, numbers rows inside each task with a
streaming pass over the sorted partition, checkpoints that numbered copy (so
every later use sees the same partition boundaries), and adds to each slice
the number of rows of its group in earlier partitions. Only a group that starts before a
partition boundary needs such an offset, so the offset table has at most one
row per partition and is safe to broadcast.

``top_k_within_groups`` uses a plain window with ``row_number() <= k``:
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
task forwards at most k rows per group and hot groups cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.session import cut_lineage, shuffle_partitions

_PART = "_part"
_LOCAL = "_local_pos"


def _local_positions(group: str):
    """Per partition (rows sorted by group then order), 1-based position within each run of a group."""

    def run(batches):
        prev_group = None
        prev_count = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{_LOCAL: pd.Series([], dtype="int64")})
                continue
            g = pdf[group]
            starts = g.ne(g.shift())
            starts.iloc[0] = not (prev_count > 0 and g.iloc[0] == prev_group)
            run_id = starts.cumsum()
            pos = pdf.groupby(run_id, sort=False).cumcount().astype("int64") + 1
            if not starts.iloc[0]:
                pos = pos.where(run_id != run_id.iloc[0], pos + prev_count)
            prev_group = g.iloc[-1]
            prev_count = int(pos.iloc[-1])
            yield pdf.assign(**{_LOCAL: pos.to_numpy()})

    return run


def rank_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    pos_col: str = "pos",
    partitions: int | None = None,
    pos_type: str = "int",
) -> DataFrame:
    """Add ``pos`` = 1, 2, ... within each group under ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranged = ranged.withColumn(_PART, F.spark_partition_id())
    schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    # One materialised copy: a second plan branch would sample its own range bounds
    # and number partitions differently.
    local = cut_lineage(ranged.mapInPandas(_local_positions(group), schema))
    counts = local.groupBy(_PART, group).agg(F.max(_LOCAL).alias("_rows"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .where(F.col("_offset") > 0)
        .select(_PART, group, "_offset")
    )
    out = local.join(F.broadcast(offsets), [_PART, group], "left")
    return out.withColumn(pos_col, (F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0))).cast(pos_type)).drop(
        _PART, _LOCAL, "_offset"
    )


def top_k_within_groups(df: DataFrame, group: str, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first k rows of each group under ``order`` with their positions (partial top-k before the shuffle)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= k)


def score_order(score: str, tie: str, digits: int = 9) -> list[Column]:
    """Score descending (compared after rounding), then the tie-break column ascending."""
    return [F.desc(F.round(F.col(score), digits)), F.asc(tie)]


def rank_candidates(scored: DataFrame, group: str = "q_id", score: str = "score", tie: str = "u_id", k: int | None = None) -> DataFrame:
    """Rank items of each group by score descending then ``tie`` ascending; optionally keep the first k."""
    order = score_order(score, tie)
    if k is not None:
        return top_k_within_groups(scored, group, order, k)
    return rank_within_groups(scored, group, order)
