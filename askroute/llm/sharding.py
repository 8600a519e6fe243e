"""Shuffle a corpus into training shards with two passes over it.

The first pass scatters the documents by seeded hashes into buckets that fit a task's
memory; the second shuffles each bucket with Fisher-Yates and writes it. A shard is a
run of buckets, and a document's slot is its place in that run.

A document's shard depends only on its id and the number of shards: every shard draws a
hash for the id and the highest one has it. With one more shard, documents move into the
new one alone, so a grown corpus rewrites little.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.llm.common import read, stored

SHARDS = 16
SEED = 20240613
#: A bucket is planned to hold about this much text.
BUCKET_BYTES = 8 << 20


def text_bytes() -> Column:
    """UTF-8 bytes of the text plus one; a null has no bytes."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _draws(shards: int) -> Column:
    """What each shard draws for the document's id, as (draw, shard)."""
    return F.array(*[F.struct(F.xxhash64(F.lit(SEED), "doc_id", F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)])


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` with ``shard``, ``grown_shard`` and ``slot``, written and scanned from the shared work folder.

    ``slot`` counts from 0 in each shard without gaps, in shuffled order. Needs
    ``doc_id`` and ``text``; other columns are kept whatever their names, except those of
    the three names, which are replaced. Null texts are kept; a null ``doc_id`` is an id
    like any other. Ids with more rows than a bucket should hold are spread over all
    buckets of their shard. The order depends on the seed and the rows; exact repeats
    are interchangeable. No rows give no rows.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "grown_shard", "slot")]
    total, rows = docs.agg(F.coalesce(F.sum(text_bytes()), F.lit(0)), F.count(F.lit(1))).first()
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    # At most shards * buckets ids can have this many rows, so the list is short.
    busy = docs.groupBy("doc_id").count().where(F.col("count") > max(1000, rows // (shards * buckets)))
    busy = stored(busy.select(F.col("doc_id").alias("busy_id"), F.lit(True).alias("busy")), "sharding-busy-ids")
    # The given columns travel as one, so their names can't clash with those of the steps.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "doc_id", F.xxhash64(F.lit(seed + 2), "doc_id", "text").alias("order"))
    best = F.array_max(_draws(shards))
    new = F.xxhash64(F.lit(SEED), "doc_id", F.lit(shards))
    spread = F.when(F.col("busy"), F.monotonically_increasing_id()).otherwise(F.lit(0))
    scattered = packed.join(busy, F.col("doc_id").eqNullSafe(F.col("busy_id")), "left").withColumn("best", best).select(
        "row",
        F.col("best.shard").alias("shard"),
        F.when(new > F.col("best.draw"), F.lit(shards)).otherwise(F.col("best.shard")).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", spread), F.lit(buckets)).cast("int").alias("bucket"),
        "order",
    )

    def fisher_yates(table: pa.Table) -> pa.Table:
        bucket = [seed, table.column("shard")[0].as_py(), table.column("bucket")[0].as_py()]
        # Rows arrive in any order: a fixed order first makes reruns agree.
        fixed = np.argsort(table.column("order").to_numpy(), kind="stable")
        table = table.drop_columns(["order"]).take(pa.array(fixed[np.random.default_rng(bucket).permutation(len(fixed))]))
        return table.append_column("place", pa.array(np.arange(table.num_rows, dtype=np.int64)))

    schema = T.StructType([f for f in scattered.schema.fields if f.name != "order"] + [T.StructField("place", T.LongType())])
    written = stored(scattered.groupBy("shard", "bucket").applyInArrow(fisher_yates, schema), "shards")
    counts = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("rows")
    starts = stored(counts.select("shard", "bucket", before.alias("before")), "shard-starts")
    placed = written.join(starts, ["shard", "bucket"])
    return placed.select(*[F.col("row").getField(c).alias(c) for c in columns], "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every row of the ``documents`` table lies after sharding, with size and checksum of its text."""
    sharded = shuffled_shards(read(spark, folder, "documents"))
    return sharded.select(
        "doc_id",
        text_bytes().alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
