"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in three, and the parts are written with markers in another order. All
texts of a batch are rearranged at once: the cuts say by how much each stretch of bytes
moves, a difference array summed up gives every byte its shift, and one scatter writes
the outputs. A gather with the shifts read off the markers gives the texts back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askroute.llm import text as tx
from askroute.llm.common import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
#: Of the rearranged texts, so many start with the suffix.
SUFFIX_FIRST_PERCENT = 20
SEED = 1

_MARKERS = [np.frombuffer(m.encode(), dtype=np.uint8) for m in (PREFIX, SUFFIX, MIDDLE)]
_SIZE = 3
#: Where prefix, middle and suffix move, as (markers, prefixes, middles, suffixes) that come to stand before them.
_FORMS = {"psm": ((1, 0, 0, 0), (3, 0, 0, 1), (2, 0, -1, 0)), "spm": ((2, 0, 0, 1), (3, 0, 0, 1), (1, -1, -1, 0))}
#: Bytes that are moved at a time.
BLOCK = 1 << 20


def _shifts(at: np.ndarray, by: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The shift of every byte, block by block: ``by[i]`` is the change of the shift at byte ``at[i]``."""
    order = np.argsort(at, kind="stable")
    at, by = at[order], by[order]
    before = 0
    for start in range(0, size, BLOCK):
        stop = min(size, start + BLOCK)
        i, j = np.searchsorted(at, [start, stop])
        change = np.zeros(stop - start, dtype=np.int64)
        np.add.at(change, at[i:j] - start, by[i:j])
        change[0] += before
        shift = np.cumsum(change)
        before = shift[-1]
        yield start, stop, shift


def cut_places(data: np.ndarray, bounds: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The byte at which the given code point of each text starts, or where the text ends."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(starts, bounds[:-1])
    return np.append(starts, len(data))[first + characters]


def rearranged(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All outputs one after the other, and their bounds. ``cuts`` holds two places per text, ``forms`` the form's name."""
    moved = forms != "plain"
    edges = np.concatenate([bounds[:-1, None], cuts, bounds[1:, None]], axis=1)
    sizes = np.diff(edges, axis=1)
    out_bounds = bounds + _SIZE * 3 * np.concatenate([[0], np.cumsum(moved)])
    shifts = np.repeat((out_bounds - bounds)[:-1, None], 3, axis=1)
    for form, parts in _FORMS.items():
        of = forms == form
        for k, (markers, *moves) in enumerate(parts):
            shifts[of, k] += markers * _SIZE + sizes[of] @ np.array(moves)
    out = np.empty(out_bounds[-1], dtype=np.uint8)
    at = edges[:, :3].ravel()
    inside = at < len(data)
    by = np.diff(shifts.ravel(), prepend=0)
    for start, stop, shift in _shifts(at[inside], by[inside], len(data)):
        out[np.arange(start, stop) + shift] = data[start:stop]
    # Each marker stands right before its part.
    for k, marker in ((0, 0), (1, 2), (2, 1)):
        places = (edges[:, k] + shifts[:, k])[moved] - _SIZE
        out[places[:, None] + np.arange(_SIZE)] = _MARKERS[marker]
    return out, out_bounds


def restored(data: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that outputs were made of, and their bounds, from the outputs and their forms alone."""
    moved = forms != "plain"
    hit = [np.flatnonzero((data[:-2] == m[0]) & (data[1:-1] == m[1]) & (data[2:] == m[2])) if len(data) > 2 else np.zeros(0, np.int64) for m in _MARKERS]
    # A rearranged output has each marker once. Those of plain ones, and any that runs into the next text, don't count.
    owner = [np.searchsorted(bounds, h, side="right") - 1 for h in hit]
    prefix, suffix, middle = (h[moved[o] & (h + _SIZE <= bounds[o + 1])] for h, o in zip(hit, owner))
    first = forms[moved] == "psm"
    ends = bounds[1:][moved]
    texts = bounds[:-1] - _SIZE * 3 * np.concatenate([[0], np.cumsum(moved)])[:-1]
    text_bounds = np.append(texts, bounds[-1] - _SIZE * 3 * moved.sum())
    # Prefix, middle and suffix as stretches of the outputs.
    prefix_size = np.where(first, suffix, middle) - prefix - _SIZE
    middle_size = ends - middle - _SIZE
    from_ = np.repeat(bounds[:-1, None], 3, axis=1)
    to = np.repeat(texts[:, None], 3, axis=1)
    from_[moved] = np.stack([prefix, middle, suffix], axis=1) + _SIZE
    to[moved] += np.stack([np.zeros_like(prefix_size), prefix_size, prefix_size + middle_size], axis=1)
    out = np.empty(text_bounds[-1], dtype=np.uint8)
    at, by = to.ravel(), np.diff((from_ - to).ravel(), prepend=0)
    inside = at < len(out)
    for start, stop, shift in _shifts(at[inside], by[inside], len(out)):
        out[start:stop] = data[np.arange(start, stop) + shift]
    return out, text_bounds


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts from their bytes and bounds; a batch stays below 2 GB as its chunks are small."""
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _random_part(seed: int, number: int) -> Column:
    """The ``number``-th unsigned 32-bit integer of the hash of seed and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key.cast("binary"), 256), 8 * number + 1, 8), 16, 10).cast("long")


def _apply(df: DataFrame, column: str, change: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Replace the texts in ``column`` batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch, column):
                yield part.set_column(part.schema.get_field_index(column), column, change(part))

    return df.mapInArrow(run, df.schema)


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts code points. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` for texts left as they are: a share of all,
    empty ones and those that hold a marker. The cuts depend on the seed and ``doc_id``
    alone. Needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty, a null ``doc_id`` as an id without digits. Repeated rows give a row each.
    No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    one, two, form, order = (_random_part(seed, k) for k in range(4))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    named = F.when((text == "") | marked | (form % 100 >= 100 - plain_percent), "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    sized = docs.select(
        F.col("doc_id").cast("long"), F.char_length(text).cast("long").alias("n"), named.alias("form"), one.alias("one"), two.alias("two"), text.alias("output")
    )
    places = [F.col(c) % (F.col("n") + 1) for c in ("one", "two")]
    low, high = F.least(*places), F.greatest(*places)
    moved = F.col("form") != "plain"
    cut = sized.select("doc_id", "n", "form", F.when(moved, low).alias("prefix_chars"), F.when(moved, high - low).alias("middle_chars"), "output")

    def rearrange(part: pa.RecordBatch) -> pa.Array:
        data, bounds = tx.utf8(part.column("output"))
        prefix, middle = (part.column(c).fill_null(0).to_numpy() for c in ("prefix_chars", "middle_chars"))
        cuts = np.stack([cut_places(data, bounds, prefix), cut_places(data, bounds, prefix + middle)], axis=1)
        return _strings(*rearranged(data, bounds, cuts, np.array(part.column("form").to_pylist())))

    return _apply(cut, "output", rearrange)


def restored_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` with a further column ``restored``: the text that ``output`` was made of, from ``output`` and ``form``."""

    def restore(part: pa.RecordBatch) -> pa.Array:
        return _strings(*restored(*tx.utf8(part.column("restored")), np.array(part.column("form").to_pylist())))

    return _apply(outputs.withColumn("restored", F.col("output")), "restored", restore)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every text of ``documents`` is rearranged, with hashes of the output and of the text restored from it."""
    outputs = restored_texts(fill_in_middle(read(spark, folder, "documents")))
    digest = {f"{c}_sha256": F.sha2(F.col(c).cast("binary"), 256) for c in ("output", "restored")}
    return outputs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[v.alias(k) for k, v in digest.items()])
