"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by way of grid cells. Parts that fall into one
coarse cell share the few entries that can be nearest to anything in the
cell's box: an entry is out if even its smallest distance to the box exceeds
another entry's largest. The surviving entries are remembered per cell, and
only they are measured exactly. All arithmetic is in whole numbers, so results
do not depend on how the vectors are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from blotter.llm.batches import map_arrow, smaller
from blotter.session import cut

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component x is kept as the whole number floor(SCALE * x).
SCALE = 1024
#: Larger components count as this one, so that squared distances fit into 64 bits.
LARGEST = 2 ** 28
#: Vectors worked on together, and cells remembered, at most.
ROWS_AT_ONCE = 2_000
CELLS_REMEMBERED = 50_000

Codebooks = list[np.ndarray]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``whole``, the scaled integer components, for those that can be compressed.

    Vectors that are null or hold null or non-finite components are left out,
    as are those whose length differs from the commonest one.
    """
    component = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    sound = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (lengths["n"] if lengths else 0)).withColumn(
        "whole", F.transform("embedding", component))


def split_parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """The consecutive parts of every row; if the length does not divide evenly, the first ones are longer."""
    return np.array_split(vectors, parts, axis=1)


class GridSearch:
    """Nearest entries of one codebook, with the candidates of every cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = entries.std() if entries.size else 0
        self.half = max(1, int(spread / 4))
        self.numbers: dict[bytes, int] = {}
        self.candidates = np.zeros((0, len(entries)), bool)

    def _survivors(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, which entries no other entry beats all over the cell's box."""
        middle = (2 * cells + 1) * self.half
        smallest = np.zeros((len(cells), len(self.entries)), np.int64)
        largest = np.zeros_like(smallest)
        for at in range(cells.shape[1]):
            away = np.abs(middle[:, at, None] - self.entries[None, :, at])
            smallest += np.maximum(away - self.half, 0) ** 2
            largest += (away + self.half) ** 2
        return smallest <= largest.min(axis=1, keepdims=True)

    def _cells(self, parts: np.ndarray) -> np.ndarray:
        """The remembered number of each part's cell."""
        cells = parts // (2 * self.half)
        keys = [row.tobytes() for row in cells]
        if len(self.numbers) > CELLS_REMEMBERED:
            self.numbers, self.candidates = {}, self.candidates[:0]
        new = {key: at for at, key in enumerate(keys) if key not in self.numbers}
        if new:
            self.numbers.update(zip(new, range(len(self.candidates), len(self.candidates) + len(new))))
            self.candidates = np.concatenate([self.candidates, self._survivors(cells[list(new.values())])])
        return np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lower entry."""
        cells = self._cells(parts)
        row, entry = np.nonzero(self.candidates[cells])
        distance = np.zeros(len(row), np.int64)
        for at in range(parts.shape[1]):
            distance += (parts[row, at] - self.entries[entry, at]) ** 2
        first = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moved(whole: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused entries stay."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [GridSearch(book) for book in codebooks]
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in smaller(batches, ROWS_AT_ONCE):
            for search, total, parts in zip(searches, sums, split_parts(_matrix(batch.column(0)), len(codebooks))):
                entry, _ = search.nearest(parts)
                np.add.at(total, entry, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        flat = np.concatenate([total.ravel() for total in sums])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["slot", "total"])

    # One number per component of the codebooks, however many vectors there are.
    totals = map_arrow(whole.select("whole"), task, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in codebooks), np.int64)
    for slot, total in totals:
        flat[slot] = total
    moved, start = [], 0
    for book in codebooks:
        stop = start + len(book) * (book.shape[1] + 1)
        sums = flat[start:stop].reshape(len(book), -1)
        count = sums[:, -1:]
        moved.append(np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), book))
        start = stop
    return moved


def learn_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """One codebook per part, from rows ``(vec_id, whole)``.

    The entries start as the parts of the vectors with the smallest vec_ids,
    null last, and move to the mean of the parts nearest to them ``rounds`` times.
    Fewer vectors give smaller codebooks.
    """
    first = whole.select("vec_id", "whole").orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()
    if not first:
        return [np.zeros((0, 0), np.int64)] * parts
    codebooks = split_parts(np.array([row["whole"] for row in first], np.int64).reshape(len(first), -1), parts)
    for _ in range(rounds):
        codebooks = _moved(whole, codebooks)
    return codebooks


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
    numbers = (str(x) for book in codebooks for x in book.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode(whole: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``whole`` with ``codes``, the entry nearest to each part, and ``error``, the squared distances' sum.

    Replaces the column ``whole``, and input columns of the new names.
    """
    kept = whole.drop("codes", "error")
    at = kept.columns.index("whole")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [GridSearch(book) for book in codebooks]
        for batch in smaller(batches, ROWS_AT_ONCE):
            found = [search.nearest(parts) for search, parts in
                     zip(searches, split_parts(_matrix(batch.column(at)), len(codebooks)))]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.int32)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(codebooks)
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != at),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel())), pa.array(sum(e for _, e in found))],
                names=[*(n for n in batch.schema.names if n != "whole"), "codes", "error"])

    return map_arrow(kept, task, StructType([
        *kept.drop("whole").schema, StructField("codes", ArrayType(IntegerType())), StructField("error", LongType())]))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """The codes of ``vectors(vec_id, embedding, ...)`` and the codebooks to read them with.

    Returns the input's other columns with ``codes`` and ``error`` for every
    vector that :func:`whole_vectors` lets through; repeated rows each get
    theirs. An empty table gives no rows and empty codebooks.
    """
    whole = cut(whole_vectors(vectors).drop("embedding"))
    codebooks = learn_codebooks(whole, parts, entries, rounds)
    return encode(whole, codebooks), codebooks
