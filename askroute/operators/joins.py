"""Joins of a large fact table to a per-key table when some keys are very hot.

One trending question or one very active expert can own a large share of all
invitations. A plain shuffle join sends every row of such a key to one task.
``salted_join`` spreads the fact rows of the largest keys over salt values chosen
by a hash of other columns (deterministic, so a retried task sends each row to the
same place) and repeats the key's row of the other table once per salt. A key gets
as many salts as it has partitions' worth of rows, so hot keys are cut to about the
size of a partition, ordinary ones aren't copied at all, and the copies of all keys
together stay below twice the number of partitions. Every row is joined; nothing is
sampled away.

Catalyst still broadcasts the per-key side when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE does so at runtime from real
shuffle sizes), so small dimensions cost no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askroute.session import shuffle_partitions

_SALT = "_salt"
_SALTS = "_salts"


def frequent_keys(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """(key, _salts) of the keys with more rows than a partition's even share, from one row per key with its count.

    Only as many of the largest keys as there are partitions can be among them, so the
    table is safe to broadcast. Shares are taken of those keys' rows together.
    """
    partitions = shuffle_partitions(counts.sparkSession)
    largest = counts.where(F.col(key).isNotNull()).orderBy(F.desc(count_col), F.asc(key)).limit(partitions)
    share = F.col(count_col) * F.lit(float(partitions)) / F.sum(count_col).over(Window.partitionBy())
    return largest.select(key, F.ceil(share).cast("int").alias(_SALTS)).where(F.col(_SALTS) > 1)


def keys_by_frequency(df: DataFrame, key: str) -> DataFrame:
    """The frequent keys of ``df``, from one count per key (partial aggregation before the shuffle)."""
    return frequent_keys(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), key, "_n")


def salted_side(per_key: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """The rows of ``per_key``, one for each salt of their key."""
    salts = F.sequence(F.lit(0), F.coalesce(_SALTS, F.lit(1)) - 1)
    return per_key.join(F.broadcast(hot), key, "left").withColumn(_SALT, F.explode(salts)).drop(_SALTS)


def salted_join(
    fact: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    buckets: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join ``fact`` to ``per_key`` (unique on ``key``) with hot keys spread over salts.

    ``hot`` is a bounded table of keys to spread with their salts (default: the
    frequent keys of ``fact``); ``buckets`` gives all of them the same number.
    ``spread_by`` names fact columns whose hash picks the salt. With ``distinct``,
    repeated fact rows are joined once; the shuffle of the join brings them together.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    if hot is None:
        hot = keys_by_frequency(fact, key)
    if buckets is not None:
        hot = hot.select(key).distinct().withColumn(_SALTS, F.lit(buckets))
    spread_cols = [F.col(c) for c in spread_by] or [F.col(c) for c in fact.columns if c != key]
    salt = F.when(F.col(_SALTS) > 1, F.pmod(F.xxhash64(*spread_cols), F.col(_SALTS)).cast("int")).otherwise(F.lit(0))
    salted_fact = fact.join(F.broadcast(hot), key, "left").withColumn(_SALT, salt).drop(_SALTS)
    if distinct:
        salted_fact = salted_fact.repartition(key, _SALT).distinct()
    return salted_fact.join(salted_side(per_key, key, hot), [key, _SALT], how).drop(_SALT)
