"""Mix document sources to target weights by weighted fair queueing.

Every source feeds its documents in a shuffled order. A document's virtual
time is the number of words its source has fed up to the document's middle,
divided by the source's target, so a source's last document is left out as
often as it is let in. Sorted by that time, all sources advance in proportion.
The mix is the sorted stream, cut where the word budget is spent. A source
whose target exceeds its size feeds its documents again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import word_count
from blotter.session import cut, new_run_folder
from blotter.sources.sinks import write_parquet

#: Weights of the sources in name order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source's target never exceeds its size times this, so no document is taken more often.
MAX_REPEATS = 3
SHUFFLE_SEED = 17
#: Rows that one sorted range should hold when running totals are formed.
RANGE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``sizes(source, source_size, ...)``, one row per source.

    Sources are numbered by name in code point order, null last. The targets
    share the sum of all sizes by weight; those above ``max_repeats`` times
    their source's size stop there, and the excess goes to the others by
    weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = cut(sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight))
    most = max_repeats * F.col("source_size")
    rate, full = 0.0, None
    while True:
        open_ended = F.col("weight") * rate < most
        now = sources.agg(F.sum("source_size").alias("total"), F.count_if(~open_ended).alias("full"),
                          F.sum(F.when(~open_ended, most)).alias("given"),
                          F.sum(F.when(open_ended, F.col("weight"))).alias("weights")).first()
        if now["full"] == full or not now["weights"]:
            break
        full, rate = now["full"], (now["total"] - (now["given"] or 0)) / now["weights"]
    return sources.withColumn("target", F.least(F.col("weight") * rate, most.cast("double"))).drop("weight")


def running_total(rows: DataFrame, value: str, within: Sequence[str], part: Column, order: Sequence[str]) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including a row, and its ties, in ``order``.

    ``part`` numbers ranges of that order. Only a range is ever sorted in one
    task; what lies before it comes from the sums per range.
    """
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*within, "part").agg(F.sum(value).alias("part_sum")).select(
        *within, "part", F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*within, "part").orderBy(*order)
    return (rows.join(before, [*within, "part"])
            .withColumn("total", F.col("before") + F.sum(value).over(inside)).drop("part", "before"))


def _shuffled_place() -> Column:
    """A place for each document in its source's shuffled order, the same in every run."""
    return F.xxhash64(F.lit(SHUFFLE_SEED), "doc_id", "text")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the document).

    The budget is the number of words of all documents. Each source's words
    in the mix come within about a document of its target. Documents without
    words, null texts included, cost nothing and are taken with their
    neighbours in the shuffled order; sources without any words have target 0
    and are not taken. Rows that repeat a doc_id and its text are taken
    together. Text never leaves its task: the mix is described by one cut per
    source. New columns replace input columns of the same name.
    """
    sized = cut(docs.select("source", word_count(F.col("text")).alias("size"), _shuffled_place().alias("place")))
    sources = cut(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, max_repeats))
    every = sources.agg(F.sum("docs").alias("docs"), F.sum("source_size").alias("words")).first()
    ranges = max(1, (every["docs"] or 0) // RANGE_ROWS)

    place_range = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * ranges)
    queued = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "source_no", "size", "place", "source_size", "target").where("target > 0")
    queued = running_total(queued, "size", ["source_no"], place_range, ["place"])
    repeats = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1)
    timed = queued.withColumn("repeat", F.explode(repeats)).withColumn(
        "time", (F.col("repeat") * F.col("source_size") + F.col("total") - F.col("size") / 2) / F.col("target")).drop("total")
    sent = running_total(timed, "size", [], F.floor(F.col("time") * ranges), ["time", "source_no", "place"])
    last_taken = sent.where(F.col("total") <= (every["words"] or 0)).groupBy("source_no").agg(
        F.max(F.struct("repeat", "place")).alias("last"))

    # From files Spark knows how small this table is, and leaves the documents where they are.
    spark = docs.sparkSession
    cuts = spark.read.parquet(write_parquet(sources.join(last_taken, "source_no", "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "last"), new_run_folder(spark, "source_cuts")))
    whole = F.col("last.repeat") + F.when(_shuffled_place() <= F.col("last.place"), 1).otherwise(0)
    new = ["size", "source_size", "target", "copies"]
    rows = docs.select("source", "text", "doc_id", F.struct("*").alias("row"))
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in new),
        word_count(F.col("text")).alias("size"), "source_size", "target",
        F.coalesce(whole, F.lit(0)).cast("int").alias("copies"))


def take(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix with all their own columns; those taken more than once are repeated."""
    rows = docs.select("source", "text", "doc_id", F.struct("*").alias("own"))
    taken = mix(rows, weights, max_repeats).where("copies > 0").select(
        "own", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*(F.col("own").getField(c).alias(c) for c in docs.columns))
