"""Near-duplicate documents by one-permutation MinHash.

Every distinct set of word shingles gets one signature from a single hash pass: the
hash range is cut into bins, each bin keeps its smallest hash, and an empty bin copies
the bin that a fixed random probe sequence finds first (optimal densification).
Signatures are banded into buckets. Within a bucket, members are compared only with a
hub, so a bucket of n members gives n candidates, not all pairs. The candidates are
then confirmed on the full shingle sets.

A hub is the member that shares the most buckets, with the largest ones counting
most: in a family of edited copies that is the least edited one, which is similar to
most members that are similar to any. A used hub leaves its bucket, and the others go on
with new hubs, more of them each round, until all members left are in one component.
Members of one component are never compared, so a family of copies is settled at once,
and no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.llm import text as tx
from askroute.llm.common import bucket_links, connected_components, key_filter, may_hold, read, stored

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared shingles >= this * all shingles of the two.
SIMILARITY_PERCENT = 85
BANDS = 36
ROWS = 6
PARITY_BITS = 1024


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the n + 1 bounds of the texts in them.

    A text with fewer words than a shingle has its whole word sequence as the only
    shingle; a text without words has none.
    """
    data, bounds = tx.utf8(texts)
    data = tx.LOWER[data]
    starts, ends, docs = tx.word_spans(data, bounds)
    hashed = tx.span_hashes(data, starts, ends)
    first, last, owner = tx.windows(docs, words, short=True)
    shingles = tx.sequence_hashes(hashed, first, last)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` densified minima per set; rows of empty sets hold zeros."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    place = owner * bins + ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(place), dtype=bool)
    first[1:] = place[1:] != place[:-1]  # shingles are sorted, so the first of a bin is its minimum
    out = np.zeros(n * bins, dtype=np.uint64)
    full = np.zeros(n * bins, dtype=bool)
    out[place[first]] = shingles[first]
    full[place[first]] = True
    empty = np.flatnonzero(~full & np.repeat(np.diff(bounds) > 0, bins))
    attempt = 0
    while len(empty):
        attempt += 1
        probe = tx.mix((empty % bins).astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(bins)
        donor = empty // bins * bins + probe.astype(np.int64)
        found = full[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    return out.reshape(n, bins)


def _band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.zeros((len(signature), bands), dtype=np.uint64)
    keys += np.arange(1, bands + 1, dtype=np.uint64)
    for r in range(rows):
        keys = tx.mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, r::rows][:, :bands])
    return keys


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit mark of the set and its bucket keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                shingles, bounds = shingle_sets(part.column("text"), words)
                total = np.zeros((2, len(shingles) + 1), dtype=np.uint64)
                np.cumsum(tx.mix(shingles), out=total[0, 1:])
                np.cumsum(tx.mix(shingles ^ np.uint64(0xA5A5A5A5)), out=total[1, 1:])
                keys = _band_keys(signatures(shingles, bounds, bands * rows), bands, rows)
                has = np.diff(bounds) > 0
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array(np.diff(bounds).astype(np.int64)),
                        "mark1": tx.signed(total[0][bounds[1:]] - total[0][bounds[:-1]]),
                        "mark2": tx.signed(total[1][bounds[1:]] - total[1][bounds[:-1]]),
                        "buckets": tx.lists(keys[has].ravel().view(np.int64), np.concatenate([[0], np.cumsum(has * bands)])),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, mark1 long, mark2 long, buckets array<long>"
    )


def _parity_bits(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of bits per set: whether an odd number of its shingles falls on each bit.

    Two sets differ in at least as many shingles as their bits do.
    """
    n = len(bounds) - 1
    place = np.repeat(np.arange(n), np.diff(bounds)) * PARITY_BITS + (tx.mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(place, minlength=n * PARITY_BITS).reshape(n, PARITY_BITS) & 1 == 1, axis=1)


def _shingles_of(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                shingles, bounds = shingle_sets(part.column("text"), words)
                bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARITY_BITS // 8), part.num_rows, [None, pa.py_buffer(_parity_bits(shingles, bounds))])
                yield pa.record_batch(
                    {
                        "id": part.column("doc_id"),
                        "size": pa.array(np.diff(bounds).astype(np.int64)),
                        "bits": bits.cast(pa.binary()),
                        "shingles": tx.lists(shingles.view(np.int64), bounds),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(sets, "id long, size long, bits binary, shingles array<long>")


@F.pandas_udf(T.LongType())
def _different_bits(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(c), dtype=np.uint64).reshape(len(c), -1) for c in (a, b))
    return pd.Series(np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64))


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (id, hub) whose full shingle sets are similar enough, with their other columns."""

    def both(pairs: DataFrame, *columns: str) -> DataFrame:
        of_hub = sets.select(F.col("id").alias("hub"), *[F.col(c).alias(f"hub_{c}") for c in columns])
        return pairs.join(of_hub, "hub").join(sets.select("id", *columns), "id")

    # Sizes and bits rule most unlike pairs out before any full set is moved.
    total = F.col("size") + F.col("hub_size")
    sized = both(candidates, "size", "bits").where(100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
    likely = sized.where((100 + percent) * _different_bits("bits", "hub_bits") <= (100 - percent) * total).select(*candidates.columns)
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - shared
    return both(stored(likely, "near-duplicate-candidates"), "shingles").where(100 * shared >= percent * union).select(*candidates.columns)


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between similar
    documents, and the document with that id is ``kept``. ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored. A text that is null or has no word has
    no shingles and links with nothing. Rows with one ``doc_id`` are one document:
    what links to either is linked to both. A null ``doc_id`` has a null component
    and is kept. No rows give no rows.
    """
    found = stored(sketches(docs, words, bands, rows), "near-duplicate-sketches")
    full = found.where("doc_id is not null and n_shingles > 0")
    # Equal sets become one representative before any bucket is formed.
    same = full.groupBy("mark1", "mark2").agg(F.min("doc_id").alias("id"), F.first("buckets").alias("buckets"))
    rows_ = same.select("id", F.explode("buckets").alias("bucket"))
    sizes = rows_.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows_ = stored(rows_.join(sizes, "bucket"), "near-duplicate-buckets")
    weights = rows_.groupBy("id").agg(F.sum("n").alias("weight"))
    members = stored(rows_.select("id", "bucket").join(weights, "id"), "near-duplicate-members")

    # Texts are hashed again only where a bucket has company, and never shuffled.
    asked = docs.select(F.col("doc_id").cast("long"), "text").where(may_hold(key_filter(members.select("id")), "doc_id"))
    sets = stored(_shingles_of(asked, words), "near-duplicate-sets")
    elements = sets.select("id", F.explode("shingles").alias("element"))
    links = bucket_links(members, lambda candidates: _confirmed(candidates, sets, percent), elements, percent, "near-duplicate")

    copies = full.join(same.select("mark1", "mark2", "id"), ["mark1", "mark2"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b")
    edges = copies.unionAll(links.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    labels = connected_components(edges)
    component = F.coalesce("component", "doc_id")
    return (
        found.select("doc_id", "n_shingles")
        .join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row, with all its columns, of every group of near duplicates in ``docs``.

    A row is known by its ``doc_id`` and text together. Rows that repeat both give one
    row, and different texts under one ``doc_id`` are different documents.
    """
    row = F.xxhash64("doc_id", "text")
    groups = stored(near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), percent), "near-duplicate-groups")
    rows = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.first("kept").alias("kept"))
    marked = stored(rows.where("n > 1 or not kept").select(F.col("doc_id").alias("_row"), "kept"), "near-duplicates")
    single = docs.join(marked.select("_row"), row == F.col("_row"), "left_anti")
    repeated = docs.withColumn("_row", row).join(marked.where("kept").select("_row"), "_row").dropDuplicates(["_row"])
    return single.unionAll(repeated.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at 85 % shared five-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"))
