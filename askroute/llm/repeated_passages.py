"""Remove passages that stand anywhere else in the corpus.

Texts that share a window of words must meet in one shard without comparing all with
all. Every window names an anchor, the smallest hash among its short word runs, and a
piece of text is a longest run of windows with one anchor. Equal windows have equal
anchors, so only pieces whose anchor occurs again can repeat; all others are done.

The different pieces of a shard form an FM-index. Their windows are searched in it
backwards over wavelet trees, and those that occur at two places are reported as
intervals. Equal pieces are counted before and indexed once. The windows of an anchor
with very many different pieces are counted by hash instead, so that no shard holds
them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm import text as tx
from askroute.llm.common import key_filter, may_hold, read, stored
from askroute.llm.fm_index import FMIndex

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Pieces that one shard's index should hold.
SHARD_PIECES = 10_000
#: An anchor with more different pieces than this is counted by window hash.
BUSY_PIECES = 2_000


def _window_anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of ``span`` consecutive hashes for every start; the first one wins a tie."""
    position = np.arange(len(grams), dtype=np.uint64)
    low = (grams & ~np.uint64((1 << 28) - 1)) | position
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    return (low & np.uint64((1 << 28) - 1)).astype(np.int64)


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Pieces (mark, start, windows, anchor, content) of every text; ``mark`` hashes id and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                data, bounds = tx.utf8(part.column("text"))
                starts, ends, words = tx.word_spans(data, bounds)
                if len(starts) < window:
                    continue
                hashes = tx.span_hashes(data, starts, ends)
                at = np.arange(len(hashes) - ANCHOR_WORDS + 1)
                grams = tx.sequence_hashes(hashes, at, at + ANCHOR_WORDS)
                first, _, owner = tx.windows(words, window)
                if not len(first):
                    continue
                anchor = _window_anchors(grams, window - ANCHOR_WORDS + 1)[first]
                new = np.ones(len(first), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                begin = np.flatnonzero(new)
                count = np.diff(np.append(begin, len(first)))
                start = first[begin]
                yield pa.record_batch(
                    {
                        "mark": part.column("mark").take(pa.array(owner[begin])),
                        "start": pa.array((start - words[:-1][owner[begin]]).astype(np.int32)),
                        "windows": pa.array(count.astype(np.int32)),
                        "anchor": tx.signed(grams[anchor[begin]]),
                        "content": tx.signed(tx.sequence_hashes(hashes, start, start + count + window - 1)),
                    }
                )

    return docs.mapInArrow(cut, "mark long, start int, windows int, anchor long, content long")


def _opened(docs: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """The words of pieces, as rows (content, shard, words), or, for busy anchors, their window hashes."""
    listed = pieces.groupBy("mark").agg(F.collect_list(F.struct("start", "windows", "content", "shard", "busy")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                data, bounds = tx.utf8(part.column("text"))
                starts, ends, words = tx.word_spans(data, bounds)
                hashes = tx.span_hashes(data, starts, ends)
                lists = part.column("pieces")
                piece = pa.RecordBatch.from_struct_array(lists.flatten())
                owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                size = piece.column("windows").to_numpy().astype(np.int64) + window - 1
                first = words[:-1][owner] + piece.column("start").to_numpy()
                busy = piece.column("busy").to_numpy(zero_copy_only=False)
                content, shard = piece.column("content").to_numpy(), piece.column("shard").to_numpy()

                def flat(chosen: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    edges = np.concatenate([[0], np.cumsum(sizes)])
                    return np.repeat(first[chosen] - edges[:-1], sizes) + np.arange(edges[-1]), edges

                plain = np.flatnonzero(~busy)
                at, edges = flat(plain, size[plain])
                none = pa.nulls(len(plain), pa.int64())
                yield pa.record_batch(
                    {"content": pa.array(content[plain]), "shard": pa.array(shard[plain]), "words": tx.lists(hashes[at].view(np.int64), edges), "offset": none.cast(pa.int32()), "window": none}
                )
                often = np.flatnonzero(busy)
                at, edges = flat(often, size[often] - window + 1)
                source = np.repeat(np.arange(len(often)), np.diff(edges))
                yield pa.record_batch(
                    {
                        "content": pa.array(content[often][source]),
                        "shard": pa.array(shard[often][source]),
                        "words": pa.nulls(len(at), pa.list_(pa.int64())),
                        "offset": pa.array((np.arange(len(at)) - edges[:-1][source]).astype(np.int32)),
                        "window": tx.signed(tx.sequence_hashes(hashes, at, at + window)),
                    }
                )

    return docs.join(listed, "mark").select("text", "pieces").mapInArrow(
        cut, "content long, shard long, words array<long>, offset int, window long"
    )


def _search(window: int):
    def search(pieces: pa.Table) -> pa.Table:
        """Intervals of windows (content, low, high) that occur at two places of the shard."""
        lists = pieces.column("words").combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        values = lists.flatten().to_numpy()
        first, last, owner = tx.windows(bounds, window)
        # A window whose hash is alone in the shard cannot repeat, so only the others are searched.
        _, place, count = np.unique(tx.sequence_hashes(values.view(np.uint64), first, last), return_inverse=True, return_counts=True)
        asked = np.flatnonzero(count[place] > 1)
        repeated = np.zeros(len(first), dtype=bool)
        if len(asked):
            index = FMIndex(values, bounds)
            for at in range(0, len(asked), 50_000):
                part = asked[at : at + 50_000]
                repeated[part] = index.matching_lengths(values[first[part][:, None] + np.arange(window)]) >= window
        edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        changes = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
        begin = np.flatnonzero((edge[:-1] == 1) | (repeated & changes))
        stops = np.append((edge[1:] == -1)[:-1] | changes[1:], True) if len(owner) else np.zeros(0, bool)
        end = np.flatnonzero(repeated & stops)
        offset = first - bounds[:-1][owner]
        return pa.table(
            {
                "content": pieces.column("content").combine_chunks().take(pa.array(owner[begin])),
                "low": pa.array(offset[begin].astype(np.int32)),
                "high": pa.array((offset[end] + 1).astype(np.int32)),
            }
        )

    return search


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word spans (mark, low, high) covered by windows that also start elsewhere, from rows (mark, text).

    Spans may overlap. A row for every text counts as a place of its own, also for equal texts.
    """
    pieces = stored(_pieces(docs, window), "passage-pieces")
    anchors = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    met = stored(pieces.join(anchors, "anchor"), "passage-candidates")
    distinct = met.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("mark", "start", "windows")).alias("at"))
    distinct = stored(distinct, "passage-contents")
    kinds = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # A piece that occurs twice as a whole repeats in full; the others may repeat in part.
    whole = distinct.where("n > 1").select("content", F.lit(0).alias("low"), F.col("at.windows").alias("high"))
    open_ = stored(distinct.join(kinds, "anchor"), "passage-kinds")
    shards = max(1, math.ceil(open_.count() / SHARD_PIECES))
    asked = open_.select("at.*", "content", F.pmod("anchor", F.lit(shards)).alias("shard"), (F.col("kinds") > BUSY_PIECES).alias("busy"))
    # The filters keep texts with nothing to compare or remove out of the shuffles.
    opened = stored(_opened(docs.where(may_hold(key_filter(asked.select("mark")), "mark")), asked, window), "passage-words")
    indexed = opened.where("words is not null").select("content", "shard", "words").groupBy("shard").applyInArrow(_search(window), "content long, low int, high int")
    busy = opened.where("window is not null").select("content", "offset", "window")
    often = busy.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = busy.join(often, "window").select("content", F.col("offset").alias("low"), (F.col("offset") + 1).alias("high"))
    found = whole.unionAll(indexed).unionAll(counted).groupBy("content").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    placed = met.join(stored(found, "passage-runs"), "content").select("mark", "start", F.explode("runs").alias("run"))
    return placed.select("mark", (F.col("start") + F.col("run.low")).alias("low"), (F.col("start") + F.col("run.high") + window - 1).alias("high"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Removes every word covered by a run of ``window`` words that also starts anywhere
    else, in the same document or another, judged on the texts as given; so of two
    equal passages neither stays. Kept words are joined by one space. Needs ``doc_id``
    and ``text``; other columns are ignored. A null text has no words, and texts
    shorter than the window stay whole. Repeated rows repeat each other. No rows give
    no rows.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("mark"))
    spans = repeated_spans(marked.select("mark", "text"), window).groupBy("mark").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    spans = stored(spans, "passage-spans")
    touched = marked.withColumn("touched", may_hold(key_filter(spans.select("mark")), "mark"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                data, bounds = tx.utf8(part.column("text"))
                starts, ends, words = tx.word_spans(data, bounds)
                lists = part.column("spans")
                span = pa.RecordBatch.from_struct_array(lists.flatten())
                owner = np.repeat(np.arange(part.num_rows), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
                cover = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(cover, words[:-1][owner] + span.column("low").to_numpy(), 1)
                np.add.at(cover, words[:-1][owner] + span.column("high").to_numpy(), -1)
                kept = np.cumsum(cover)[:-1] == 0
                raw = data.tobytes()
                texts = []
                for i, j in zip(words[:-1], words[1:]):
                    chosen = kept[i:j]
                    texts.append(b" ".join([raw[a:b] for a, b in zip(starts[i:j][chosen].tolist(), ends[i:j][chosen].tolist())]))
                total = np.concatenate([[0], np.cumsum(~kept)])
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_words": pa.array(np.diff(words)),
                        "n_removed": pa.array(total[words[1:]] - total[words[:-1]]),
                        "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                    }
                )

    cut = touched.where("touched").join(spans, "mark", "left").select("doc_id", "text", "spans")
    whole = touched.where("not touched").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return cut.unionAll(whole).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def document_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text of ``documents`` repeats elsewhere, and the checksum of what is left."""
    cleaned = without_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
