"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that also holds
what is typical of toxic text. Every window (a word with its spaces) is compressed with
both: only text that resembles the toxic examples gets shorter with the second. A
document's score comes from how many windows get shorter and by how much, calibrated on
the labelled documents. A window is framed by a fixed string that both dictionaries
hold, so that even a short one compresses and the two lengths can be compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.llm import text as tx
from askroute.llm.common import read
from askroute.llm.learning import fold, labelled_sample, logistic_fit, prior_shift, sigmoid

#: Text of each label that the fit uses at most.
TRAINING_BYTES = 8_000_000
HELD_OUT_FOLDS = 5
TOXIC_FROM = 0.5

TOXIC_DICTIONARY_BYTES = 1024
ORDINARY_DICTIONARY_BYTES = 8192
#: Typical pieces have these lengths in bytes, are in at least this share of toxic documents, in as many
#: different contexts, and that many times more often than in ordinary documents.
PIECE_BYTES = (6, 7)
PIECE_SHARE = 0.015
PIECE_CONTRAST = 6
#: Words whose two lengths a task remembers.
REMEMBERED_WORDS = 300_000

_FRAME = bytes(range(1, 9)) + bytes(range(14, 31))


def _padded(words: Iterable[bytes], known: dict[bytes, bytes]) -> list[bytes]:
    """Words with a space on either side; equal ones are one object."""
    return [known.setdefault(w, b" " + w + b" ") for w in words]


def _pieces(word: bytes) -> Iterator[tuple[int, int]]:
    for n in PIECE_BYTES:
        for start in range(len(word) - n + 1):
            yield start, start + n


def _typical_pieces(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> set[bytes]:
    """Pieces of words that toxic documents have much more often. Copies of one document count as one context."""
    least = max(4, PIECE_SHARE * len(toxic))
    counts = Counter(p for words in toxic for p in {word[i:j] for word in set(words) for i, j in _pieces(word)})
    frequent = {p: n for p, n in counts.items() if n >= least}
    del counts

    @cache
    def of(word: bytes) -> tuple[bytes, ...]:
        return tuple({word[i:j] for i, j in _pieces(word)} & frequent.keys())

    usual = Counter(p for words in ordinary for p in {p for word in set(words) for p in of(word)})
    typical = {p for p, n in frequent.items() if n / len(toxic) > PIECE_CONTRAST * (usual[p] + 1) / len(ordinary)}
    contexts: dict[bytes, set[bytes]] = defaultdict(set)
    for words in toxic:
        for before, word in zip([b"", *words], words):
            for piece in of(word):
                if piece in typical:
                    contexts[piece].add(before)
    return {p for p in typical if len(contexts[p]) >= least}


def _typical_spans(word: bytes, typical: set[bytes]) -> list[bytes]:
    found = [(i, j) for i, j in _pieces(word) if word[i:j] in typical]
    if not found:
        return []
    covered = np.zeros(len(word) + 2, dtype=bool)
    for i, j in found:
        covered[i + 1 : j + 1] = True
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    return [word[i:j] for i, j in zip(edges[::2], edges[1::2])]


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; too few samples for the trainer are the dictionary themselves, the most frequent last."""
    packed = [b"".join(samples[i : i + 8]) for i in range(0, len(samples), 8)]
    try:
        return zstandard.train_dictionary(size, packed, k=24, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(s for s, _ in reversed(Counter(samples).most_common()))[-size:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn a document's gains into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def open(self) -> None:
        """Prepare the compressors in the process that uses them."""
        fixed = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self._compressors = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            held = zstandard.ZstdCompressionDict(content + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=fixed)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=fixed).compress)
        self._known: dict[int, int] = {}

    def gains(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Bytes that each word saves with the toxic dictionary. Every different word is compressed once."""
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known, (plain, toxic) = self._known, self._compressors
        out = np.zeros(len(distinct), dtype=np.int32)
        for k, (h, i, j) in enumerate(zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist())):
            gain = known.get(h)
            if gain is None:
                window = b" " + raw[i:j] + b" " + _FRAME
                gain = known[h] = len(plain(window)) - len(toxic(window))
            out[k] = gain
        return out[place]

    def features(self, texts: pa.Array) -> np.ndarray:
        data, bounds = tx.utf8(texts)
        starts, ends, docs = tx.word_spans(data, bounds)
        gains = self.gains(data.tobytes(), starts, ends, tx.span_hashes(data, starts, ends))
        hits = [np.concatenate([[0], np.cumsum(gains >= least)]) for least in (2, 3)]
        hits = [(h[docs[1:]] - h[docs[:-1]]).astype(float) for h in hits]
        length = np.diff(docs) + 10.0
        return np.column_stack([np.log1p(h) for h in hits] + [np.sqrt(100 * h / length) for h in hits])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(np.column_stack([self.features(texts), np.ones(len(texts))]) @ self.weights)


def fit_toxicity(sample: list[tuple[int, str]], shift: float = 0.0) -> ToxicityModel | float:
    """Train on (toxic 0 or 1, text). With one label only, its value is every document's score.

    ``shift`` is added to the log-odds, to undo an uneven sampling of the labels.
    """
    texts: list[list[str]] = [[], []]
    for label, value in zip([label for label, _ in sample], pc.utf8_lower(pa.array([t for _, t in sample], pa.large_string())).to_pylist()):
        texts[int(label == 1)].append(value)
    if not texts[0] or not texts[1]:
        return 1.0 if texts[1] else 0.0
    known: dict[bytes, bytes] = {}
    ordinary, toxic = ([_padded(t.encode().split(), known) for t in group] for group in texts)
    del known
    typical = _typical_pieces(toxic, ordinary)
    spans = cache(lambda word: _typical_spans(word, typical))  # most words come many times
    marked = [span + b"\0" for words in toxic for word in words for span in spans(word)]
    plain = [word for words in ordinary for word in words if not spans(word)]
    model = ToxicityModel(_dictionary(ORDINARY_DICTIONARY_BYTES, plain[:: 1 + len(plain) // 200_000]), _dictionary(TOXIC_DICTIONARY_BYTES, marked), np.zeros(5))
    model.open()
    x = np.concatenate([model.features(pa.array(t[i : i + 200])) for t in texts for i in range(0, len(t), 200)])
    model.weights = logistic_fit(x, np.repeat([0.0, 1.0], [len(t) for t in texts]))
    model.weights[-1] += shift
    return ToxicityModel(model.ordinary, model.toxic, model.weights)


def _with_scores(docs: DataFrame, labels: DataFrame, training_bytes: int) -> DataFrame:
    """The rows of ``docs`` with all their columns and their score as ``_toxicity``."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    taught = docs.where(fold("doc_id", HELD_OUT_FOLDS) != 0).select("doc_id", "text")
    sample, shares = labelled_sample(taught, known, "toxic", training_bytes)
    # Spark gives the rows in any order; a fixed one makes reruns agree.
    model = fit_toxicity(sorted((r["toxic"], r["text"]) for r in sample.collect()), prior_shift(shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not isinstance(model, float):
            model.open()
        for batch in batches:
            for part in tx.chunks(batch):
                texts = part.column("text")
                values = np.full(len(texts), model) if isinstance(model, float) else model.scores(pc.utf8_lower(texts))
                yield part.append_column("_toxicity", pa.array(values))

    schema = T.StructType([*docs.schema.fields, T.StructField("_toxicity", T.DoubleType())])
    return docs.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_bytes: int = TRAINING_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if toxic).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``;
    other columns are ignored. Held-out documents and null labels teach nothing. Whole
    texts are scored; a null text scores as an empty one. Without labels of both kinds
    every score is that of the only kind, or 0. No documents give no rows.
    """
    scored = _with_scores(docs.select(F.col("doc_id").cast("long"), "text"), labels, training_bytes)
    return scored.select(
        "doc_id",
        (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, training_bytes: int = TRAINING_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that aren't predicted to be toxic."""
    return _with_scores(docs, labels, training_bytes).where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return toxicity_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))
