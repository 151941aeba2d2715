"""Give every document a sum over its items, when an item's value is only known for the whole corpus.

A row per item and document would be many times the text. Instead, the
documents that a task reads together form a block. Distinct items of a block
are numbered, its documents hold numbers, and only the block's short list of
items meets the corpus-wide values. One task then adds up the block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import ship_package

#: Entries (distinct items of a document) that a block should hold.
BLOCK_ENTRIES = 1_500_000

#: Columns that follow the documents' own in a table of blocks. A document has ``items`` and how often it
#: holds each; one more row per block lists the items by number: two keys, and how often the corpus counts them.
BLOCK_COLUMNS = ("block long, items array<int>, times array<int>, "
                 "first_keys array<long>, second_keys array<int>, counts array<long>")


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: ``values`` cut into pieces of ``sizes``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, kind))


class BlockBuilder:
    """Collects documents with their items until a block is full.

    Items come as whole numbers that ``keys`` turns into the two keys by
    which the corpus knows them.
    """

    def __init__(self, fields: Sequence[pa.Field], keys: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.fields, self.keys = list(fields), keys
        self.made = 0
        self._clear()

    def _clear(self) -> None:
        self.documents: list[pa.RecordBatch] = []
        self.sizes, self.items, self.times, self.counted = [], [], [], []
        self.entries = 0

    @property
    def full(self) -> bool:
        return self.entries >= BLOCK_ENTRIES

    def add(self, documents: Sequence[pa.Array], document: np.ndarray, item: np.ndarray, times: np.ndarray,
            weight: np.ndarray) -> None:
        """Add documents, each with at least one item.

        ``document`` numbers the documents of this call and need not be in
        order. ``times`` is how often an item counts for its document; equal
        items of a document are added up. ``weight`` holds one number per
        document: what each of its distinct items adds to the corpus's count.
        A weight of -1 stands for ``times``.
        """
        order = np.lexsort((item, document))
        document, item, times = document[order], item[order], times[order]
        first = np.flatnonzero(np.r_[True, (np.diff(document) != 0) | (np.diff(item) != 0)])
        times = np.add.reduceat(times, first)
        document, item = document[first], item[first]
        weight = weight[document]
        self.documents.append(pa.RecordBatch.from_arrays(list(documents), schema=pa.schema(self.fields)))
        self.sizes.append(np.bincount(document, minlength=len(documents[0])))
        self.items.append(item)
        self.times.append(times)
        self.counted.append(np.where(weight < 0, times, weight))
        self.entries += len(item)

    def finish(self) -> pa.RecordBatch | None:
        """The rows of the block, or nothing if it is empty."""
        if not self.entries:
            return None
        distinct, number = np.unique(np.concatenate(self.items), return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, number, np.concatenate(self.counted))
        first_keys, second_keys = self.keys(distinct)
        documents = pa.Table.from_batches(self.documents).combine_chunks()
        n = len(documents)
        pad = lambda column, kind: pa.concat_arrays([column, pa.nulls(1, kind)])
        tail = lambda values, kind: pa.concat_arrays([pa.nulls(n, pa.list_(kind)), lists(values, [len(values)], kind)])
        sizes = np.concatenate(self.sizes)
        block = (TaskContext.get().partitionId() << 24) + self.made
        columns = [pad(documents.column(f.name).combine_chunks(), f.type) for f in self.fields] + [
            pa.array(np.full(n + 1, block)),
            pad(lists(number, sizes, pa.int32()), pa.list_(pa.int32())),
            pad(lists(np.concatenate(self.times), sizes, pa.int32()), pa.list_(pa.int32())),
            tail(first_keys, pa.int64()), tail(second_keys, pa.int32()), tail(counts, pa.int64())]
        self.made += 1
        self._clear()
        return pa.RecordBatch.from_arrays(columns, names=[
            *(f.name for f in self.fields), "block", "items", "times", "first_keys", "second_keys", "counts"])


def block_items(blocks: DataFrame) -> DataFrame:
    """``(block, number, first_key, second_key, n)``, one row per distinct item of a block."""
    listed = F.posexplode(F.arrays_zip("first_keys", "second_keys", "counts")).alias("number", "item")
    return blocks.where("first_keys is not null").select("block", listed).select(
        "block", "number", F.col("item.first_keys").alias("first_key"), F.col("item.second_keys").alias("second_key"),
        F.col("item.counts").alias("n"))


def sums_of_documents(documents: pa.Table, fields: str, measures: dict[str, np.ndarray]) -> pa.Table:
    """A block's documents with their sums of ``measures``, which hold one value per item number."""
    items = documents["items"].combine_chunks()
    number, times = items.flatten().to_numpy(), documents["times"].combine_chunks().flatten().to_numpy()
    starts = items.offsets.to_numpy()[:-1] - items.offsets[0].as_py()
    sums = [pa.array(np.add.reduceat(values[number] * times, starts) if len(starts) else []) for values in measures.values()]
    names = [field.split()[0] for field in fields.split(", ")]
    return pa.table([*(documents[name] for name in names), *sums], names=[*names, *measures])


def sums_over_items(blocks: DataFrame, fields: str, values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The documents' own ``fields``, and for each of ``measures`` the sum over the document's items.

    ``values(block, number, *measures)`` holds one row per distinct item of a
    block. An item counts as often as the document holds it.
    """
    names = [field.split()[0] for field in fields.split(", ")]

    def add_up(documents: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["number"].to_numpy())
        return sums_of_documents(documents, fields, {m: values[m].to_numpy()[order] for m in measures})

    ship_package()
    documents = blocks.where("items is not null").select("block", *names, "items", "times")
    kinds = dict(values.dtypes)
    schema = ", ".join([fields, *(f"{m} {kinds[m]}" for m in measures)])
    values = values.select(F.col("block").alias("in_block"), "number", *measures)
    return documents.groupBy("block").cogroup(values.groupBy("in_block")).applyInArrow(add_up, schema)
