"""Mix sources to target shares of words without sorting.

A source that should shrink keeps the documents whose seeded hash lies under a
threshold; one that should grow takes all its documents once or more and those under
the threshold once again. The threshold comes from histograms: words are summed by
source and hash bucket, the bucket in which the running sum passes the budget is cut
into finer buckets, and so on until one document is left there. Only that bucket's rows
are read again for the next histogram. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askroute.llm.common import read, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source gives at most this many times its own words.
MAX_REPEATS = 3
#: Relative weights of the sources in code-point order, used again and again.
WEIGHTS = (1, 2, 3)
SEED = 20240607

_HASH_BITS = 60
_LEVEL_BITS = 10


def word_count() -> Column:
    """Words of ``text``; a null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def hash_position(seed: int = SEED) -> Column:
    """A seeded place of the document in [0, 2**60)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source from rows (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share all
    words by weight. A target stops at ``max_repeats`` times its source's size, and
    the excess goes to the others by weight until none is above. With sources in the
    order in which they reach that limit, the level that each next one would be left
    with rises until the first source under its limit, so the highest one holds.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    used = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - used) / left
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``repeats`` of all documents, and the hash ``cut`` under which documents count once more.

    ``sized`` has (source, size, position). Rows of equal position (exact repeats of
    one row) are told apart by ``tied_share``, the share of them to take.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("repeats", repeats.cast("long"))
    # The bucket that the budget ends in: its first position, and the words still to take from there on.
    open_ = plan.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("prefix"))
    closed = None
    shift = _HASH_BITS
    rest = sized
    while True:
        open_ = stored(open_, "mixing-boundary")
        shift -= _LEVEL_BITS
        rows = rest.alias("r").join(open_.alias("o"), F.expr("r.source <=> o.source")).where(
            F.shiftright("r.position", shift + _LEVEL_BITS) == F.col("o.prefix")
        )
        bins = rows.groupBy("r.source", "o.budget", F.shiftright("r.position", shift).alias("prefix")).agg(
            F.sum("size").alias("words"), F.min("position").alias("low"), F.max("position").alias("high")
        )
        before = F.sum("words").over(Window.partitionBy("source").orderBy("prefix")) - F.col("words")
        ends = bins.withColumn("before", before).where("words > 0 and before <= budget and budget < before + words")
        ends = stored(ends.select("source", "prefix", (F.col("budget") - F.col("before")).alias("budget"), "words", "low", "high"), "mixing-boundary")
        done = ends.where("low = high").select("source", F.col("low").alias("cut"), (F.col("budget") / F.col("words")).alias("tied_share"))
        closed = done if closed is None else closed.unionAll(done)
        open_ = ends.where("low < high").select("source", "budget", "prefix")
        if open_.isEmpty():
            break
    # A source whose budget no bucket holds has nothing to take beyond its whole repeats.
    found = plan.alias("p").join(closed.alias("c"), F.expr("p.source <=> c.source"), "left")
    return found.select("p.*", F.coalesce("c.cut", F.lit(0)).alias("cut"), F.coalesce("c.tied_share", F.lit(0.0)).alias("tied_share"))


def _copies(position: str) -> Column:
    """How often a document is taken. A single document at the cut is taken if at least half of it fits the budget;
    of repeated rows there, the share that fits is taken."""
    at_cut = F.col(position) == F.col("cut")
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / F.lit(float(1 << 20))
    tied = F.when(F.col("tied_rows") > 1, spread < F.col("tied_share")).otherwise(F.col("tied_share") >= 0.5)
    return F.col("repeats") + F.when((F.col(position) < F.col("cut")) | (at_cut & tied), 1).otherwise(0)


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The slim table (doc_id, source, size, position) of all documents, and one row per source saying what to take."""
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), hash_position(seed).alias("position")), "mixing-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mixing-targets")
    cuts = stored(thresholds(sized, targets), "mixing-cuts")
    at_cut = sized.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source and d.position = c.cut"))
    tied = at_cut.groupBy("c.source").agg(F.count(F.lit(1)).alias("tied_rows"))
    plan = cuts.alias("c").join(tied.alias("t"), F.expr("c.source <=> t.source"), "left").select("c.*", F.coalesce("t.tied_rows", F.lit(0)).alias("tied_rows"))
    return sized, stored(plan, "mixing-plan")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words ``taken`` from it, repeats counted.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Null texts and
    texts without a word have size 0 and take part without effect; null sources form
    one source. The choice depends on the seed, ``doc_id`` and ``text`` alone, so reruns
    agree; exact repeats of a row that meet the cut are told apart by their place in the
    input. No rows give no rows.
    """
    sized, plan = mixing_plan(docs, weights, max_repeats, seed)
    joined = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies("position")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus itself: rows of ``docs`` with all their columns, whatever their names, each as often as the mix takes it."""
    _, plan = mixing_plan(docs, weights, max_repeats, seed)
    # The given columns travel as one, so their names can't clash with those of the plan.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", hash_position(seed).alias("position"))
    taken = packed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("row", _copies("position").cast("int").alias("copies"))
    repeated = taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table."""
    return mix_report(read(spark, folder, "documents"))
