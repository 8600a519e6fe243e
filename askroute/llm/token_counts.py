"""Count the tokens of texts without encoding the texts.

A text is cut into pre-tokens at places that no token crosses. Every different
pre-token is encoded once; a text's count is the sum over its pre-tokens. Frequent
pre-tokens are looked up in a table of bounded size while the texts are scanned, and
only the rare ones are joined, so no key of that join is hot.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from askroute.llm import text as tx
from askroute.llm.common import read, stored

TOKEN_LIMIT = 512
#: A pre-token with at least one in so many occurrences is frequent, so there are at most so many of them.
FREQUENT_SHARE = 1 << 20
#: Different pre-tokens that a task counts before it passes them on.
COUNTED_AT_ONCE = 400_000
#: Longer pre-tokens are hashed one by one.
LONG_PRETOKEN = 1 << 16

#: Punctuation that ends a word, if the tokenizer's special strings don't use it.
_CLOSING = b",.;:!?\")"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, if its texts can be cut at white space."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    before = spec.get("pre_tokenizer") or {}
    added = [t["content"] for t in spec.get("added_tokens", [])]
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True) or spec.get("normalizer"):
        raise ValueError("tokens can be counted by pre-token for byte-level tokenizers without a prefix space or a normalizer only")
    if any(c.isspace() for text in added for c in text) or any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in spec.get("added_tokens", [])):
        raise ValueError("special strings that reach over white space can't be counted by pre-token")
    return content


def special_bytes(tokenizer: str) -> bytes:
    """The bytes that the tokenizer's special strings are made of; no text is cut before one of them."""
    return bytes(sorted({b for t in json.loads(tokenizer).get("added_tokens", []) for b in t["content"].encode()}))


def pretoken_spans(data: np.ndarray, bounds: np.ndarray, special: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start of every pre-token, and the n + 1 bounds of the texts in the list of them.

    A cut lies before the last white-space character ahead of a word, and between a
    letter and the punctuation behind it. Only ASCII is looked at, so a cut may be
    missing, but none is in a place that a token could cross.
    """
    guarded = np.zeros(256, dtype=bool)
    guarded[list(special)] = True
    # Lead bytes of white space beyond ASCII: such a character may continue a run.
    guarded_next = np.zeros(256, dtype=bool)
    guarded_next[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    firsts = guarded & (np.arange(256) < 128) & ~np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        blank = tx.SEPARATORS[data]
        cut[:-2] = blank[:-1] & ~blank[1:] & ~(guarded_next | firsts)[data[1:]]
        letter = np.zeros(256, dtype=bool)
        letter[65:91] = letter[97:123] = True
        closing = np.zeros(256, dtype=bool)
        closing[list(_CLOSING)] = True
        closing &= ~guarded
        cut[1:-1] |= letter[data[:-1]] & closing[data[1:]]
    # What follows in the next text doesn't count.
    ends = bounds[1:][np.diff(bounds) > 1] - 1
    cut[ends[tx.SEPARATORS[data[ends]]]] = False
    cut[bounds[:-1]] = True
    cut = cut[:-1]
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, bounds)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Hashes of runs of spans, (first, last, hashes), with a bounded number of bytes at a time."""
    k = 0
    while k < len(starts):
        if ends[k] - starts[k] > LONG_PRETOKEN:
            digest = hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest()
            yield k, k + 1, np.frombuffer(digest, dtype=np.uint64)
            k += 1
            continue
        last = max(k + 1, int(np.searchsorted(ends, starts[k] + tx.CHUNK_BYTES, side="right")))
        long = np.flatnonzero(ends[k:last] - starts[k:last] > LONG_PRETOKEN)
        last = k + int(long[0]) if len(long) else last
        at = starts[k]
        yield k, last, tx.span_hashes(data[at : ends[last - 1]], starts[k:last] - at, ends[k:last] - at)
        k = last


def pretoken_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(key, pretoken, n): how often every pre-token stands in all texts."""
    special = special_bytes(tokenizer)

    def rows(counts: dict[int, int], found: dict[int, bytes]) -> pa.RecordBatch:
        keys = np.fromiter(counts, dtype=np.uint64, count=len(counts))
        return pa.record_batch(
            {"key": tx.signed(keys), "pretoken": pa.array(found.values(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        found: dict[int, bytes] = {}
        for batch in batches:
            for part in tx.chunks(batch):
                data, bounds = tx.utf8(part.column("text"))
                starts, _ = pretoken_spans(data, bounds, special)
                ends = np.append(starts[1:], len(data))
                for first, last, hashes in _hashed(data, starts, ends):
                    keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
                    for key, i, j, times in zip(keys.tolist(), starts[first:last][at].tolist(), ends[first:last][at].tolist(), n.tolist()):
                        if key in counts:
                            counts[key] += times
                        else:
                            counts[key], found[key] = times, data[i:j].tobytes()
                    if len(counts) > COUNTED_AT_ONCE:
                        yield rows(counts, found)
                        counts, found = {}, {}
        yield rows(counts, found)

    counted = docs.select("text").mapInArrow(count, "key long, pretoken binary, n long")
    return counted.groupBy("key", "pretoken").agg(F.sum("n").alias("n"))


def _with_tokens(pretokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add the number of tokens to every (key, pretoken, n)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            texts = batch.column("pretoken").cast(pa.large_binary()).cast(pa.large_string()).to_pylist()
            sizes = [len(e) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.record_batch({"key": batch.column("key"), "n": batch.column("n"), "tokens": pa.array(sizes, pa.int64())})

    return pretokens.mapInArrow(encode, "key long, n long, tokens long")


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``n_tokens`` is what the tokenizer gives for the whole text, its special strings
    handled as the library does by default, and no tokens added. Needs ``doc_id`` and
    ``text``; other columns are ignored. A null text counts as empty and has no tokens.
    Repeated rows and ids give a row each. No rows give no rows.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    special = special_bytes(tokenizer)
    known = stored(_with_tokens(pretoken_counts(docs, tokenizer), tokenizer), "pretokens")
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") * FREQUENT_SHARE >= total
    frequent = known.where(is_frequent).select("key", "tokens").toPandas().sort_values("key")
    # At most FREQUENT_SHARE keys of 8 bytes with 4 bytes each.
    keys, tokens = frequent["key"].to_numpy(np.int64), frequent["tokens"].to_numpy(np.int32)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                data, bounds = tx.utf8(part.column("text"))
                starts, docs_at = pretoken_spans(data, bounds, special)
                ends = np.append(starts[1:], len(data))
                sums = np.zeros(part.num_rows, dtype=np.int64)
                rare, owners = [], []
                for first, last, hashes in _hashed(data, starts, ends):
                    hashes = hashes.view(np.int64)
                    owner = np.searchsorted(docs_at, np.arange(first, last), side="right") - 1
                    different, back = np.unique(hashes, return_inverse=True)
                    at = np.minimum(np.searchsorted(keys, different), max(0, len(keys) - 1))
                    hit = keys[at] == different if len(keys) else np.zeros(len(different), dtype=bool)
                    sums += np.bincount(owner, weights=np.where(hit, tokens[at] if len(keys) else 0, 0)[back], minlength=part.num_rows).astype(np.int64)
                    rare.append(hashes[~hit[back]])
                    owners.append(owner[~hit[back]])
                owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
                left = np.concatenate(rare) if rare else np.zeros(0, np.int64)
                yield pa.record_batch(
                    {
                        "row": part.column("row"),
                        "doc_id": part.column("doc_id"),
                        "n_bytes": pa.array(np.diff(bounds)),
                        "known": pa.array(sums),
                        "rare": tx.lists(left, np.searchsorted(owner, np.arange(part.num_rows + 1))),
                    }
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    # Written once, so the numbers of the rows stay as they are.
    looked_up = stored(numbered.mapInArrow(look_up, "row long, doc_id long, n_bytes long, known long, rare array<long>"), "token-counts")
    rare = looked_up.select("row", F.explode("rare").alias("key")).join(known.where(~is_frequent).select("key", "tokens"), "key")
    summed = rare.groupBy("row").agg(F.sum("tokens").alias("more"))
    n_tokens = F.col("known") + F.coalesce("more", F.lit(0))
    return (
        looked_up.drop("rare").join(summed, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every text of ``documents`` in the 50,000-piece byte-level vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read(spark, folder, "documents"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
