"""Document quality by attention-based multiple-instance learning.

Labels are known for documents only, while what makes a text poor is often in a few of
its passages. Every passage is encoded, a gated attention learned from the document
labels says how much each passage counts, and the weighted mean of the encodings is
scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm import text as tx
from askroute.llm.common import read
from askroute.llm.learning import fold, labelled_sample, prior_shift, sigmoid

#: Text of each label that the fit uses at most.
TRAINING_BYTES = 5_000_000
HELD_OUT_FOLDS = 5
GOOD_FROM = 0.3

PASSAGE_WORDS = 64
SHAPE_BUCKETS = 512
WORD_BUCKETS = 128
FEATURES = SHAPE_BUCKETS + WORD_BUCKETS + 1
ENCODING = 24
ATTENTION = 12
#: The fit makes this many steps of ``BATCH`` documents, and at least ``EPOCHS`` passes.
STEPS = 800
EPOCHS = 8
BATCH = 64

#: Bytes by what they look like: letters, capitals, digits and white space are alike, punctuation stands for itself.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[97:123] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48
_SHAPES[9:14] = 32
_SHAPES[128:] = 97


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE_WORDS`` words, and the n + 1 bounds of the texts in them.

    A passage is described by its character shapes, its words and the share of its
    word triples that the document had before. A text without words has one empty passage.
    """
    data, bounds = tx.utf8(texts)
    starts, ends, docs = tx.word_spans(data, bounds)
    sizes = np.diff(docs)
    counts = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    edges = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    passage = edges[:-1][owner] + (np.arange(len(starts)) - docs[:-1][owner]) // PASSAGE_WORDS
    x = np.zeros((edges[-1], FEATURES), dtype=np.float32)
    if not len(starts):
        return x, edges

    # A byte belongs to the passage of the word it is in or behind.
    at = np.searchsorted(starts, np.arange(len(data) - 2), side="right") - 1 if len(data) > 2 else np.zeros(0, np.int64)
    shape = _SHAPES[data]
    code = (shape[:-2] * np.uint32(65537) + shape[1:-1] * np.uint32(257) + shape[2:]) * np.uint32(2654435761) >> np.uint32(23)
    inside = at >= 0
    x[:, :SHAPE_BUCKETS] = np.bincount(passage[at[inside]] * SHAPE_BUCKETS + code[inside], minlength=edges[-1] * SHAPE_BUCKETS).reshape(-1, SHAPE_BUCKETS)
    hashes = tx.span_hashes(data, starts, ends)
    words = (hashes >> np.uint64(64 - 7)).astype(np.int64)
    x[:, SHAPE_BUCKETS:-1] = np.bincount(passage * WORD_BUCKETS + words, minlength=edges[-1] * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
    for part in (x[:, :SHAPE_BUCKETS], x[:, SHAPE_BUCKETS:-1]):
        part /= np.maximum(part.sum(axis=1, keepdims=True), 1)
        np.sqrt(part, out=part)

    first, last, doc = tx.windows(docs, 3)
    if len(first):
        triples = tx.sequence_hashes(hashes, first, last) + tx.mix(doc.astype(np.uint64))
        new = np.zeros(len(triples), dtype=bool)
        new[np.unique(triples, return_index=True)[1]] = True
        in_passage = passage[first]
        total = np.bincount(in_passage, minlength=edges[-1])
        x[:, -1] = np.bincount(in_passage, weights=~new, minlength=edges[-1]) / np.maximum(total, 1)
    return x, edges


class AttentionScorer:
    """A passage encoder, gated attention over a document's passages and a logistic output."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.encode, self.encode_bias = normal(FEATURES, ENCODING) * 4, np.zeros(ENCODING, np.float32)
        self.content, self.gate, self.attend = normal(ENCODING, ATTENTION), normal(ENCODING, ATTENTION), normal(ATTENTION, 1)
        self.output, self.bias = normal(ENCODING, 1), np.zeros(1, np.float32)

    def forward(self, x: np.ndarray, edges: np.ndarray) -> tuple:
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        h = np.tanh(x @ self.encode + self.encode_bias)
        content, gate = np.tanh(h @ self.content), sigmoid(h @ self.gate)
        energy = ((content * gate) @ self.attend)[:, 0]
        energy = np.exp(energy - np.maximum.reduceat(energy, edges[:-1])[owner])
        weight = (energy / np.add.reduceat(energy, edges[:-1])[owner])[:, None]
        document = np.add.reduceat(weight * h, edges[:-1], axis=0)
        return owner, h, content, gate, weight, document, (document @ self.output + self.bias)[:, 0]

    def gradients(self, x: np.ndarray, edges: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        owner, h, content, gate, weight, document, logit = self.forward(x, edges)
        error = ((sigmoid(logit) - y) / len(y)).astype(np.float32)[:, None]
        to_document = (error @ self.output.T)[owner]
        to_weight = (h * to_document).sum(axis=1, keepdims=True)
        to_energy = weight * (to_weight - np.add.reduceat(weight * to_weight, edges[:-1], axis=0)[owner])
        to_mixed = to_energy @ self.attend.T
        to_content = to_mixed * gate * (1 - content**2)
        to_gate = to_mixed * content * gate * (1 - gate)
        to_h = (weight * to_document + to_content @ self.content.T + to_gate @ self.gate.T) * (1 - h**2)
        return {
            "encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "content": h.T @ to_content, "gate": h.T @ to_gate,
            "attend": (content * gate).T @ to_energy, "output": document.T @ error, "bias": error.sum(axis=0),
        }

    def fit(self, x: np.ndarray, edges: np.ndarray, y: np.ndarray, rate: float = 0.005, docs: int = BATCH) -> None:
        """Adam over batches of whole documents, with a little weight decay."""
        rng, step = np.random.default_rng(5), 0
        mean = {k: np.zeros_like(v) for k, v in vars(self).items()}
        spread = {k: np.zeros_like(v) for k, v in vars(self).items()}
        for _ in range(max(EPOCHS, STEPS * docs // len(y))):
            order = rng.permutation(len(y))
            for i in range(0, len(y), docs):
                picked = order[i : i + docs]
                sizes = np.diff(edges)[picked]
                rows = np.repeat(edges[picked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                step += 1
                for k, g in self.gradients(x[rows], np.concatenate([[0], np.cumsum(sizes)]), y[picked]).items():
                    value = getattr(self, k)
                    g = g + 1e-4 * value
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    value -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)


def fit_quality(sample: list[tuple[int, str]], shift: float = 0.0) -> AttentionScorer | float:
    """Train on (quality 0 or 1, text). With one label only, its value is every document's score."""
    kinds = {label for label, _ in sample}
    if len(kinds) < 2:
        return float(kinds.pop()) if kinds else 0.0
    sample = sorted(sample, key=lambda row: (row[1], row[0]))  # Spark gives the rows in any order
    parts = [passages(pa.array([t for _, t in sample[i : i + 300]])) for i in range(0, len(sample), 300)]
    edges = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(e) for _, e in parts]))])
    model = AttentionScorer()
    model.fit(np.concatenate([x for x, _ in parts]), edges, np.array([label for label, _ in sample], np.float32))
    model.bias = model.bias + np.float32(shift)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, training_bytes: int = TRAINING_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if good).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``;
    other columns are ignored. Held-out documents and null labels teach nothing. Whole
    texts are scored; a null text scores as an empty one. Without labels of both kinds
    every score is that of the only kind, or 0. No documents give no rows.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    taught = docs.select("doc_id", "text").where(fold("doc_id", HELD_OUT_FOLDS) != 0)
    sample, shares = labelled_sample(taught, known, "quality", training_bytes)
    model = fit_quality([(r["quality"], r["text"]) for r in sample.collect()], prior_shift(shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                values = np.full(part.num_rows, model) if isinstance(model, float) else sigmoid(model.forward(*passages(part.column("text")))[-1])
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "score": pa.array(values.astype(np.float64))}
                )

    scored = docs.select(F.col("doc_id").cast("long"), "text", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"))
    return scored.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from ``labels``."""
    return quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
