"""Count words in context over the whole corpus, and hand answers back, with few bytes.

The items of a block of documents (see :mod:`blotter.llm.blocks`) are pairs
of a word and a context. A row of its own for each would cost more than the text. Instead
words are dealt into buckets, and a block has one row per bucket that lists
its words there and their contexts, in order.

All rows of a bucket merge into one, which also notes where each block's items
went. Whoever has an answer for the merged items can so give every block its
own, without a join. A merge takes at most ``FAN_IN`` blocks; what more blocks
there are merge in further levels, so that even the most common word never
brings more to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField

from blotter.llm.batches import map_arrow, ship_package, smaller
from blotter.llm.blocks import lists
from blotter.session import new_run_folder

FAN_IN = 2000

#: Distinct words, the number of contexts of each, then the contexts and counts of all items.
ITEM_COLUMNS = "words array<long>, sizes array<int>, contexts array<smallint>, counts array<long>"
ITEM_TYPES = {"words": pa.int64(), "sizes": pa.int32(), "contexts": pa.int16(), "counts": pa.int64()}
#: Where a merged row's items came from: its sources, how many items each had, and the steps between their places.
MEMBER_COLUMNS = "members array<long>, member_sizes array<int>, steps array<int>"
BLOCK_COLUMNS = f"block long, items array<int>, times array<int>, bucket long, {ITEM_COLUMNS}"
ANSWERS = [StructField("seen", ArrayType(LongType())), StructField("scores", ArrayType(FloatType()))]


def write(df: DataFrame, job: str) -> str:
    """Write ``df``, whose numbers pack well, as a table in a new folder."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return folder


def list_values(row: pa.RecordBatch, name: str) -> np.ndarray:
    """The list that a batch of one row holds."""
    return row.column(name).flatten().to_numpy()


def _packed(word: np.ndarray, context: np.ndarray, counts: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The buckets in order, and the item columns with a row for each; items are in order of bucket, word and context."""
    rows, items = np.unique(bucket, return_counts=True)
    first = np.flatnonzero(np.r_[True, np.diff(word) != 0])
    words = np.unique(bucket[first], return_counts=True)[1]
    values = (word[first], words), (np.diff(np.r_[first, len(word)]), words), (context, items), (counts, items)
    return rows, [lists(v, n, kind) for (v, n), kind in zip(values, ITEM_TYPES.values())]


def in_buckets(block: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """The rows of a block with its list of items dealt into ``buckets``, and renumbered in their order."""
    documents, listed = block.slice(0, len(block) - 1), block.slice(len(block) - 1)
    word, counts = list_values(listed, "first_keys"), list_values(listed, "counts")
    context = list_values(listed, "second_keys").astype(np.uint16).view(np.int16)
    bucket = (word.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((context, word, bucket))
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    rows, packed = _packed(word[order], context[order], counts[order], bucket[order])

    items = documents.column("items")
    columns = {name: documents.column(name) for name in documents.schema.names[:-3]}
    columns["items"] = lists(rank[items.flatten().to_numpy()], items.value_lengths().to_numpy(), pa.int32())
    below = {"block": pa.array(np.full(len(rows), listed.column("block")[0].as_py())), "bucket": pa.array(rows),
             **dict(zip(ITEM_TYPES, packed))}
    kinds = {name: column.type for name, column in [*columns.items(), *below.items()]}
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([columns.get(name, pa.nulls(len(documents), kind)), below.get(name, pa.nulls(len(rows), kind))])
         for name, kind in kinds.items()], names=list(kinds))


def _merge_rows(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    columns = {name: rows[name].combine_chunks() for name in ITEM_TYPES}
    word, context, counts = (np.repeat(columns["words"].flatten().to_numpy(), columns["sizes"].flatten().to_numpy()),
                             columns["contexts"].flatten().to_numpy(), columns["counts"].flatten().to_numpy())
    sizes = columns["contexts"].value_lengths().to_numpy()
    order = np.lexsort((context, word))
    first = np.r_[True, (np.diff(word[order]) != 0) | (np.diff(context[order]) != 0)]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(first) - 1
    steps = np.diff(place, prepend=0)
    starts = np.cumsum(sizes)[:-1]
    steps[starts] = place[starts]
    kept = order[first]
    _, packed = _packed(word[kept], context[kept], np.add.reduceat(counts[order], np.flatnonzero(first)), np.zeros(len(kept), int))
    one = lambda values, kind: lists(values, [len(values)], kind)
    return pa.table([pa.array([k.as_py()]) for k in key] + packed + [
        one(rows["source"].to_numpy(), pa.int64()), one(sizes, pa.int32()), one(steps, pa.int32())],
        names=["source", "bucket", *ITEM_TYPES, "members", "member_sizes", "steps"])


def merge(blocks: DataFrame, fan_in: int = FAN_IN) -> list[DataFrame]:
    """Merge the blocks' items bucket by bucket. The last table returned has one row per bucket."""
    rows = blocks.where("bucket is not null").select(F.col("block").alias("source"), "bucket", *ITEM_TYPES)
    sources, levels = rows.select("source").distinct().count(), []
    ship_package()
    while not levels or sources > 1:
        sources = -(-sources // fan_in)
        group = F.pmod(F.xxhash64("source"), F.lit(max(sources, 1))).alias("group")
        merged = rows.groupBy(group, "bucket").applyInArrow(
            _merge_rows, f"source long, bucket long, {ITEM_COLUMNS}, {MEMBER_COLUMNS}")
        levels.append(blocks.sparkSession.read.parquet(write(merged, "merged_items")))
        rows = levels[-1].select("source", "bucket", *ITEM_TYPES)
    return levels


def _to_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in smaller(batches, 1):
        members, sizes, steps, seen, scores = (
            list_values(row, name) for name in ("members", "member_sizes", "steps", "seen", "scores"))
        ends = np.cumsum(sizes)
        for member, size, end in zip(members, sizes, ends):
            place = np.cumsum(steps[end - size:end])
            yield pa.RecordBatch.from_arrays(
                [pa.array([member]), row.column("bucket"), lists(seen[place], [size], pa.int64()),
                 lists(scores[place], [size], pa.float32())], names=["source", "bucket", "seen", "scores"])


def hand_down(answered: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``(source, bucket, seen, scores)`` for every block, from the last of ``levels`` with these two lists added."""
    schema = "source long, bucket long, seen array<long>, scores array<float>"
    columns = ["bucket", "members", "member_sizes", "steps", "seen", "scores"]
    answers = map_arrow(answered.select(*columns), _to_members, schema)
    for level in reversed(levels[:-1]):
        answers = map_arrow(level.join(answers, ["source", "bucket"]).select(*columns), _to_members, schema)
    return answers
