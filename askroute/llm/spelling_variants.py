"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Every word is described by its rarest bigrams: one edit touches at most one of two
bigrams that don't overlap, so of two near words, one has a pivot (one of two disjoint
rare bigrams) that stands unchanged among the rarest bigrams of the other. The edit
then lies on one side of that bigram, which fixes the bigram's place and all the text on
its other side. Words are joined on that, so only words that are alike meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askroute.llm.common import read, stored

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: One in so many different words of a document gets a made-up misspelling.
MISSPELT_ONE_IN = 97
#: A word takes the form of a near word that is at least this many times as frequent.
FORM_CONTRAST = 2
#: The text beyond a bigram is cut in so many parts; the edit lies in one, the others are equal.
PARTS = 3

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_with_misspellings(docs: DataFrame, one_in: int = MISSPELT_ONE_IN) -> DataFrame:
    """One row (word) per occurrence, A-Z in lower case. In one of ``one_in`` (document, word) pairs, picked by
    checksum, the word lacks a letter in all its places: known misspellings, to see what is found of them."""
    lower = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    mark = words.withColumn("mark", F.crc32(F.concat_ws(":", "id", "word").cast("binary")))
    gone = (F.col("mark") % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), gone), F.substring("word", gone + 2, F.length("word")))
    return mark.select(F.when(F.col("mark") % one_in == 0, shorter).otherwise(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= occurrences)


def rare_bigrams(word: str, counts: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's rarest bigrams, three or more, and of the two disjoint ones among them that are rarest together."""
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    last = sorted((counts[g], g) for g in grams)[2]
    rare = [i for i, g in enumerate(grams) if (counts[g], g) <= last]
    # From left to right: the rarest bigram that ends before this one starts, then the best pair so far.
    best, lightest, waiting = None, None, []
    for at in rare:
        while waiting and waiting[0] <= at - 2:
            earlier = waiting.pop(0)
            if lightest is None or counts[grams[earlier]] < counts[grams[lightest]]:
                lightest = earlier
        if lightest is not None:
            weight = counts[grams[lightest]] + counts[grams[at]]
            if best is None or weight < best[0]:
                best = (weight, lightest, at)
        waiting.append(at)
    return rare, best[1:]


def _keys(word: str, at: int, parts: int) -> Iterator[str]:
    """What a word near to this one shares with it if the bigram at this place is unchanged in both.

    The edit lies behind or ahead of the bigram. With the length of the longer of the two
    words, the text on that side falls into parts, and all but one of them are equal.
    """
    for side, text, start in (("<", word, at), (">", word[::-1], len(word) - at - 2)):
        for longer in (len(word), len(word) + 1):
            beyond = longer - start - 2
            cuts = min(parts, beyond)
            for k in range(cuts):
                equal_to = start + 2 + beyond * k // cuts
                equal_from = len(word) - (beyond - beyond * (k + 1) // cuts)
                yield f"{side}{longer}.{k}.{text[:equal_to]}.{text[equal_from:]}"


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Rows (word, near) for all ordered pairs of different words in ``words`` that are one edit apart.

    Words are distinct and have at least four letters (three bigrams).
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    # Letters are few, so there are a few thousand bigrams at most, however large the corpus is.
    counts = {r["gram"]: r["n"] for r in words.select(F.explode(pairs).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                words, keys, pivots = [], [], []
                for word in batch.column("word").slice(start, 1000).to_pylist():
                    rare, pivot = rare_bigrams(word, counts)
                    for at in rare:
                        new = list(_keys(word, at, parts))
                        keys += new
                        words += [word] * len(new)
                        pivots += [at in pivot] * len(new)
                yield pa.record_batch({"word": pa.array(words, pa.string()), "key": pa.array(keys, pa.string()), "pivot": pa.array(pivots, pa.bool_())})

    indexed = words.select("word").mapInArrow(index, "word string, key string, pivot boolean").select("word", F.xxhash64("key").alias("key"), "pivot")
    indexed = stored(indexed, "spelling-keys")
    others = indexed.select(F.col("word").alias("near"), "key")
    met = indexed.where("pivot").join(others, "key").where("word <> near and levenshtein(word, near, 1) = 1")
    found = met.select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")).distinct()
    found = stored(found, "near-words")
    return found.unionAll(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that the forms lead to.

    Every round doubles the reach. Each form is more frequent than its word by
    ``FORM_CONTRAST`` times at least, so a chain is short and has no ring.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        now = further.select("word", "root")
        if further.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, contrast: int = FORM_CONTRAST) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has (word, n), as ``vocabulary`` gives it. ``form`` is the most frequent
    near word (of equals the first in code-point order) if it is ``contrast`` times as
    frequent as the word, else null; ``root`` is where the forms lead to, the word
    itself if it has none. No words give no rows.
    """
    words = stored(words, "vocabulary")
    links = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = words.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= contrast * F.col("n"))
    formed = formed.select(
        "word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"),
    )
    formed = stored(formed, "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``documents``, some of which are misspelt on purpose.

    Null texts have no words; repeated rows count as often as they stand in the table.
    """
    return spelling_variants(vocabulary(words_with_misspellings(read(spark, folder, "documents"))))
