"""Find benchmark questions in a corpus, also with other numbers, names and units.

Both sides are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined, and so are windows of the
words themselves: a verbatim copy is found whatever it is made of. Matches on one alignment
of a document and an item count together, and the values behind the placeholders must
map consistently: the same value in the item always meets the same value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm import text as tx
from askroute.llm.common import read, stored

WINDOW_WORDS = 8
#: Items with fewer words are only looked for word by word, not as templates.
LEAST_TEMPLATE_WORDS = 4
#: A document holds an item when at least this share of the item's windows match on one alignment.
LEAST_SHARE = 0.3

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms lb lbs pound pounds "
    "ounce ounces ton tons l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros usd eur percent degree degrees "
    "mph kmh km/h w kw watt watts volt volts joule joules"
).split()

#: Window hashes of the benchmark set bits in a filter of this fixed size, so that few other windows leave the scan.
FILTER_BITS = 1 << 23

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[0x21, 0x2E, 0x3A, 0x3F, 0x7C]] = True
#: Keeps hashes of words apart from those of templates.
_LITERAL = np.uint64(0x5851F42D4C957F2D)
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _hash_words(words: list[str]) -> np.ndarray:
    data, bounds = tx.utf8(pa.array(words))
    return tx.span_hashes(data, bounds[:-1], bounds[1:])


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, value hash and placeholder mark of every word, and the n + 1 bounds of the texts in them.

    Words count without the punctuation around them and in lower case; those with
    neither letter nor digit are left out. A name is a capitalised word inside a sentence.
    """
    data, bounds = tx.utf8(texts)
    starts, ends, docs = tx.word_spans(data, bounds)
    core = np.flatnonzero(_LETTER[data] | _DIGIT[data])
    first, last = np.searchsorted(core, starts), np.searchsorted(core, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(docs))
    closes = _ENDS_SENTENCE[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    opens = np.ones(len(starts), dtype=bool)
    if len(starts):
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        opens[1:] = closes[:-1] | (owner[1:] != owner[:-1]) | (lines[starts[1:]] != lines[starts[:-1]])
    real = last > first
    first, last, owner, opens = first[real], last[real], owner[real], opens[real]
    starts, ends = core[first], core[last - 1] + 1
    letters, digits, capitals = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_LETTER, _DIGIT, _UPPER))
    value = tx.span_hashes(tx.lower_latin(data), starts, ends)
    number = (letters[ends] == letters[starts]) & (digits[ends] > digits[starts])
    measured = _DIGIT[data[starts]] & ~number  # such as 5km
    name = _UPPER[data[starts]] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1) & ~opens
    unit = np.isin(value, _hash_words(UNITS))
    unit[1:] &= number[:-1]
    unit[:1] = False
    template = value.copy()
    for kind, mark in ((number | measured, _NUMBER), (name, _NAME), (unit, _UNIT)):
        template[kind] = mark
    return template, value, number | measured | name | unit, np.searchsorted(owner, np.arange(len(texts) + 1))


def _windows(docs: DataFrame, key: str, lengths: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Windows (key, mark, place, window, slots, words): ``slots`` holds the values behind placeholders in order.

    Every window comes with the hash of its words, and again with that of its template
    unless placeholders are the majority there, which says too little. Without
    ``wanted``, a text has only windows of its own length, at most ``WINDOW_WORDS``.
    With it, windows by their words have no slots.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                template, value, slot, bounds = templates(part.column("text"))
                before = np.concatenate([[0], np.cumsum(slot)])
                slots = value[slot]
                for n, literal in product(lengths, (False, True)):
                    if n < LEAST_TEMPLATE_WORDS and not literal:
                        continue
                    first, last, owner = tx.windows(bounds, n)
                    hashes = tx.sequence_hashes(value if literal else template, first, last) + np.uint64(n)
                    if literal:
                        hashes ^= _LITERAL
                    good = literal | (2 * (before[last] - before[first]) <= n)
                    if wanted is None:
                        good &= np.minimum(np.diff(bounds), WINDOW_WORDS)[owner] == n
                    else:
                        good &= wanted[(hashes % np.uint64(FILTER_BITS)).astype(np.int64)]
                    first, last, owner, hashes = first[good], last[good], owner[good], hashes[good]
                    low, counts = before[first], (before[last] - before[first]) * (wanted is None or not literal)
                    edges = np.concatenate([[0], np.cumsum(counts)])
                    flat = np.repeat(low - edges[:-1], counts) + np.arange(edges[-1])
                    yield pa.record_batch(
                        {
                            key: part.column(key).take(pa.array(owner)),
                            "mark": part.column("mark").take(pa.array(owner)),
                            "place": pa.array(first - bounds[:-1][owner]),
                            "window": tx.signed(hashes),
                            "slots": tx.lists(slots[flat].view(np.int64), edges),
                            "words": pa.array(np.diff(bounds)[owner]),
                        }
                    )

    rows = docs.select(F.col(key).cast("long"), "text", F.xxhash64(key, "text").alias("mark"))
    return rows.mapInArrow(cut, f"{key} long, mark long, place long, window long, slots array<long>, words long")


def _word_counts(items: DataFrame) -> list[int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.chunks(batch):
                yield pa.record_batch({"n": pa.array(np.diff(templates(part.column("text"))[3]))})

    sizes = items.select("text").mapInArrow(count, "n long").where("n > 0")
    return [r["n"] for r in sizes.select(F.least("n", F.lit(WINDOW_WORDS)).alias("n")).distinct().collect()]


def benchmark_matches(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``mark``, ``item_id``, ``share`` and ``same_values``.

    ``mark`` hashes id and text of the document. ``share`` is the share of the item's
    windows found on one alignment; ``same_values`` says that numbers, names and units
    are those of the item. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored. Null and empty texts match
    nothing. Items shorter than a window are matched whole, and those of fewer than four
    words only by the same words, wherever these stand in a row. Repeated rows give one match. An empty side gives no rows.
    """
    lengths = _word_counts(items)  # at most WINDOW_WORDS different ones
    whole = F.col("words") - F.least("words", F.lit(WINDOW_WORDS)) + 1
    asked = _windows(items, "item_id", lengths, None).dropDuplicates(["item_id", "mark", "place", "window"])
    asked = stored(asked.where(F.col("window").isNotNull()).withColumn("windows", whole), "benchmark-windows")
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    bits = asked.select(F.col("window").alias("w")).select(F.expr(f"cast(w & {FILTER_BITS - 1} as int)").alias("bit")).distinct().toPandas()
    wanted[bits["bit"]] = True
    found = _windows(docs, "doc_id", lengths, wanted).alias("d").join(asked.alias("i"), F.expr("d.window = i.window"))
    # The same words have the same values behind them.
    given = F.when(F.size("d.slots") == 0, F.col("i.slots")).otherwise(F.col("d.slots"))
    aligned = found.groupBy("d.doc_id", "d.mark", "i.item_id", F.col("i.mark").alias("item_mark"), (F.col("d.place") - F.col("i.place")).alias("shift")).agg(
        F.size(F.collect_set("i.place")).alias("matched"),
        F.max("i.windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip(F.col("i.slots").alias("asked"), given.alias("given"))))).alias("values"),
    )
    consistent = F.size("values") == F.size(F.array_distinct("values.asked"))
    return (
        aligned.withColumn("share", F.col("matched") / F.col("windows"))
        .where(consistent & (F.col("share") >= least_share))
        .groupBy("doc_id", "mark", "item_id")
        .agg(F.max("share").alias("share"), F.max(F.forall("values", lambda v: v["asked"] == v["given"])).alias("same_values"))
    )


def decontaminated(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    held = benchmark_matches(docs, items, least_share).select(F.col("mark").alias("_held_mark")).distinct()
    return docs.join(stored(held, "contaminated"), F.xxhash64("doc_id", "text") == F.col("_held_mark"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row of ``documents`` that holds benchmark items, with their ids."""
    matches = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return matches.groupBy("doc_id", "mark").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"), F.max("same_values").alias("same_values")
    ).drop("mark")
