"""Vectorised text hashing inside Arrow batches.

Words, word n-grams and byte n-grams of many documents are hashed with a few NumPy
passes over the UTF-8 bytes. A hash is a polynomial over random 64-bit values modulo
2**64, followed by a bit mixer, so equal sequences get equal hashes on every machine
and different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The separators of ``[^\x20\x09-\x0D]+``.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Western languages (U+00C0 to U+00DE) in lower case."""
    out = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][accented] += 0x20
    return out


_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Texts are handled together up to this many bytes; a longer text is handled alone. Hashing takes about 100 times as much memory.
CHUNK_BYTES = 1 << 18


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the longest run so far is kept."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[:1] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective bit mixer for 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _free_memory() -> None:
    """Hand freed memory back. Spark uses Python workers again for later stages, which would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows with at most ``limit`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    _free_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the n + 1 bounds of the texts in them. A null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def _sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 bounds of the documents in the list of words."""
    solid = ~SEPARATORS[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span."""
    total = _sums(_BYTE_VALUES[data] * _powers(_BASE, len(data)))
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every given run of hashed items (e.g. of words)."""
    total = _sums(mix(values + np.uint64(_BASE)) * _powers(_BASE, len(values)))
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(values) + 1)[starts] + np.uint64(1))


def windows(bounds: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of ``n`` consecutive items within one document.

    With ``short``, a document of 1 to n - 1 items gives one run with all of them.
    """
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - n + 1, 0)
    if short:
        counts = np.where((sizes > 0) & (sizes < n), 1, counts)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    starts = bounds[:-1][owner] + np.arange(len(owner)) - first[owner]
    return starts, np.minimum(starts + n, bounds[1:][owner]), owner


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the 64-bit integers that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A list column from flat values and n + 1 bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
