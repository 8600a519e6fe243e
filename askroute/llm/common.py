"""Steps that several corpus operators share: stored stages, checked ids and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askroute.session import cut_lineage, fresh_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan one Parquet table of the corpus."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and scan it from there.

    A lost executor then costs a new read, later steps know the real size, and
    only the columns they name are read.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a key filter: 8 MB, however many keys there are.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the bits of all keys are set, from one column of 64-bit integers."""
    bit = _filter_bit(F.col(keys.columns[0]))
    maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768 + 2, 4096), dtype=np.uint8)
    for row in maps.where("part is not null").toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def _filter_bit(key: Column) -> Column:
    return key.bitwiseXOR(F.shiftrightunsigned(key, 31)).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1


def may_hold(bits: np.ndarray, key: str) -> Column:
    """False only for rows whose key wasn't among those of the filter. Sparing a shuffle the other rows is its whole use."""

    @F.pandas_udf("boolean")
    def found(place: pd.Series) -> pd.Series:
        at = place.fillna(0).to_numpy().astype(np.int64) - 1  # bucket 1 holds the places 1 to 32768
        return pd.Series((bits[at // 32768 + 1, at % 32768 // 8] >> (at % 8)) & 1 == 1)

    return found(_filter_bit(F.col(key)))


def rows_with_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``keys``, and a few others, by DataFrame operations alone.

    The bit map is a table of at most 2,049 rows with 4 KB each, so it can be broadcast for any number of keys.
    """
    wanted, bit = _filter_bit(F.col(keys.columns[0])), _filter_bit(F.col(key))
    maps = keys.groupBy(F.bitmap_bucket_number(wanted).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(wanted)).alias("_bits"))
    placed = df.withColumn("_part", F.bitmap_bucket_number(bit)).withColumn("_at", F.bitmap_bit_position(bit).cast("int"))
    byte = F.ascii(F.decode(F.expr("substring(_bits, _at div 8 + 1, 1)"), "ISO-8859-1"))
    found = placed.join(F.broadcast(stored(maps, "key-filter")), "_part").where(F.getbit(byte, F.pmod("_at", F.lit(8))) == 1)
    return found.select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of the undirected edges (a, b) with the smallest vertex it can reach.

    Returns one row (id, component) per vertex. Alternates the large-star and
    small-star steps: each step links the neighbours of a vertex to their
    smallest member, with a minimum per vertex that Spark computes before the
    shuffle, so a vertex with very many neighbours makes no long group. Every
    round is checkpointed; the number of rounds grows with the logarithm of
    the longest path. Loops (a = b) keep a vertex without neighbours in the result.
    """
    loops = edges.where("a = b").select(F.col("a").alias("id"))
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        now = cut_lineage(small.where("a <> b").distinct())
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    roots = now.select(F.col("b").alias("id")).unionAll(loops).distinct().join(now.select(F.col("a").alias("id")), "id", "left_anti")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots.select("id", F.col("id").alias("component")))


#: Every round has so many times more hubs in a bucket than the one before.
MORE_HUBS = 4


def with_own_elements(members: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Add ``size`` and ``own`` to members: elements of their set, and those that no other member has.

    ``elements`` has (id, element), without repeats. Members with so many elements of their
    own that no set can be similar to theirs are left out.
    """
    wanted = elements.join(members.select("id").distinct(), "id", "left_semi")
    single = wanted.groupBy("element").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.max("id").alias("last"))
    counts = single.where("n = 1").select("id", F.lit(1).alias("own"), F.lit(0).alias("size")).unionAll(wanted.select("id", F.lit(0), F.lit(1)))
    sized = stored(counts.groupBy("id").agg(F.sum("own").alias("own"), F.sum("size").alias("size")), "own-elements")
    # A similar set has at most 100 / percent times as many elements.
    possible = percent * (100 + percent) * F.col("own") <= (100 - percent) * (100 + percent) * F.col("size")
    return members.join(sized.where(possible), "id")


def bucket_links(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], elements: DataFrame, percent: int, name: str) -> DataFrame:
    """Links (id, hub) that join all similar members of every bucket, from rows (bucket, id, weight).

    Members are sets, given by ``elements`` (id, element); two are similar if they share
    ``percent`` of all their elements. ``confirm`` keeps the rows of a table of candidates
    (id, hub, ...) that are. In each round, the members of a bucket are compared with its
    hubs, those of the largest weight. Then the hubs leave, and buckets whose other members
    hang together are settled. Members of one component are never compared with each
    other, and after the first round neither are two that have too many elements of their own.
    """
    found, hubs = None, 1
    open_ = members.select("bucket", "id", "weight", F.col("id").alias("component"), F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("size"))
    by_weight = Window.partitionBy("bucket").orderBy(F.desc("weight"), "id")
    while True:
        chosen = open_.withColumn("turn", F.row_number().over(by_weight)).where(F.col("turn") <= hubs)
        chosen = stored(chosen.select("bucket", F.col("id").alias("hub"), F.col("component").alias("hub_component"), F.col("own").alias("hub_own"), F.col("size").alias("hub_size"), "turn"), f"{name}-hubs")
        # Of two hubs of a bucket, the later one is compared with the earlier.
        turns = open_.join(chosen.select("bucket", F.col("hub").alias("id"), F.col("turn").alias("own_turn")), ["bucket", "id"], "left")
        met = turns.join(chosen, "bucket").where("component <> hub_component and (own_turn is null or own_turn > turn)")
        # What each has alone is part of what they differ in.
        met = met.where((100 + percent) * (F.col("own") + F.col("hub_own")) <= (100 - percent) * (F.col("size") + F.col("hub_size")))
        new = stored(confirm(met.select("id", "hub", "component", "hub_component").distinct()), f"{name}-links")
        found = new.select("id", "hub") if found is None else found.unionAll(new.select("id", "hub"))
        open_ = turns.where("own_turn is null").select("bucket", "id", "weight", "component", "own", "size")
        if not new.isEmpty():
            joined = connected_components(new.select(F.col("component").alias("a"), F.col("hub_component").alias("b")))
            joined = joined.select(F.col("id").alias("component"), F.col("component").alias("now"))
            open_ = open_.join(joined, "component", "left").select("bucket", "id", "weight", F.coalesce("now", "component").alias("component"), "own", "size")
        open_ = stored(open_, f"{name}-members")
        unsettled = open_.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        open_ = stored(open_.join(unsettled.select("bucket"), "bucket"), f"{name}-members")
        if open_.isEmpty():
            return found
        if hubs == 1:
            open_ = stored(with_own_elements(open_.drop("own", "size"), elements, percent), f"{name}-members")
        hubs *= MORE_HUBS
