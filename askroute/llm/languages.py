"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each bit, a binary classifier over
byte n-grams tells the languages with +1 from those with -1. A text's language is the
one whose codeword has the smallest total logistic loss against all the bits' margins,
so confident bits weigh more and a wrong bit is outvoted. Texts whose best two
codewords are close are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm import text as tx
from askroute.llm.common import read
from askroute.llm.learning import bounded_sample, fold

#: Text of each language that the fit uses at most.
TRAINING_BYTES = 16_000_000
FOLDS = 3
HELD_OUT_FOLD = 1
UNKNOWN = "und"

NGRAM_BYTES = 3
BUCKETS = 1 << 15
#: A longer text gives no more certainty than one with so many n-grams.
FULL_EVIDENCE = 60
#: A text is ambiguous when its language's probability is below this.
CLEAR_FROM = 0.75


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language, far apart from each other.

    Up to seven languages use every way to split them in two; more use the best of
    many random codes whose length grows with the logarithm of their number.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(seed)
    bits = 10 * int(np.ceil(np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, bits)) for _ in range(100)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every byte n-gram within a text, and the n + 1 bounds of the texts in them."""
    counts = np.maximum(np.diff(bounds) - NGRAM_BYTES + 1, 0)
    if len(data) < NGRAM_BYTES:
        return np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
    value = np.zeros(len(data) - NGRAM_BYTES + 1, dtype=np.uint32)
    for k in range(NGRAM_BYTES):
        value = value * np.uint32(256) + data[k : k + len(value)]
    value = (value * np.uint32(2654435761)) >> np.uint32(32 - 15)
    crosses = np.ones(len(value), dtype=bool)
    for k in range(1, NGRAM_BYTES):
        at = bounds[1:-1] - k
        crosses[at[(at >= 0) & (at < len(value))]] = False
    return value[crosses].astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for part in tx.chunks(batch):
            buckets, bounds = ngram_buckets(*tx.utf8(part.column("text")))
            owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                found = np.bincount(buckets[(names == name)[owner]], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used), "n": pa.array(found[used])})


def fit_languages(labelled: DataFrame, training_bytes: int = TRAINING_BYTES) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages in order, their codewords, and per bucket the log-odds of each bit. ``labelled`` has (lang, text)."""
    sample, _ = bounded_sample(labelled, "lang", training_bytes)
    counted = sample.mapInArrow(_count_ngrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, rows["lang"]), rows["bucket"]] = rows["n"]
    chance = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(names)) if names else np.zeros((0, 0))
    sides = [np.stack([chance[code[:, b] == side].mean(axis=0) for b in range(code.shape[1])], axis=1) for side in (1, -1) if code.size]
    weights = np.clip(np.log(sides[0] / sides[1]), -4, 4).astype(np.float32) if sides else np.zeros((BUCKETS, 0), np.float32)
    return names, code, weights


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Probability of every language for each row of bit margins, from the logistic loss of its codeword."""
    loss = np.logaddexp(0, -margins[:, None, :] * code[None]).sum(axis=2)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return chance / chance.sum(axis=1, keepdims=True)


def language_predictions(docs: DataFrame, training_bytes: int = TRAINING_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``.

    ``docs`` needs ``doc_id``, ``text`` and, to learn from, ``lang``; other columns are
    ignored. Held-out documents and null languages teach nothing. Whole texts are
    judged. A null text, one without a letter, and every text when no language is
    known get ``und`` with score 0. No documents give no rows.
    """
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    lower = docs.select(F.col("doc_id").cast("long"), "lang", F.lower("text").alias("text"), held_out.alias("held_out"))
    names, code, weights = fit_languages(lower.where(~F.col("held_out")).select("lang", "text"), training_bytes)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                buckets, bounds = ngram_buckets(*tx.utf8(part.column("text")))
                sizes = np.diff(bounds)
                known = part.column("has_letter").to_numpy(zero_copy_only=False) & bool(names)
                chance = np.ones((part.num_rows, max(1, len(names))))
                if len(names) > 1:
                    total = np.zeros((part.num_rows, code.shape[1]))
                    some = sizes > 0
                    # One bit at a time, so that a very long text needs a few bytes for each of its own.
                    for bit in range(code.shape[1] if some.any() else 0):
                        total[some, bit] = np.add.reduceat(weights[:, bit][buckets], bounds[:-1][some], dtype=np.float64)
                    margins = total / np.maximum(sizes, 1)[:, None] * np.minimum(sizes, FULL_EVIDENCE)[:, None]
                    chance = decode(margins, code)
                best = chance.argmax(axis=1)
                score = np.where(known, chance[np.arange(len(best)), best], 0.0)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "lang_pred": pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                        "score": pa.array(score),
                        "ambiguous": pa.array(score < CLEAR_FROM),
                    }
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return lower.select("doc_id", "held_out", "text", has_letter.alias("has_letter")).mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``."""
    return language_predictions(read(spark, folder, "documents"))
