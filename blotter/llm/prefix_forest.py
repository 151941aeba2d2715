"""Nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one per random hyperplane,
and keeps the strings in a sorted array, where all vectors that share a prefix
lie side by side. A query descends in every tree to the longest prefix it
shares with any vector, then ascends in all trees at once, a bit at a time,
until its ranges hold enough candidates. Those are scored exactly.

Vectors are dealt into cells of bounded size, each with its own forest, and
queries visit the cells in blocks. The number of candidates is a share of the
cell, found by trying some queries, because vectors without structure have no
small neighbourhood that holds the nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import ship_package
from blotter.session import cut

TREES = 16
STRING_BITS = 48
#: Shares of a cell's vectors that a query may look at. The smallest is taken that finds ``RECALL`` of the
#: true neighbours of ``TRIAL_QUERIES`` queries; vectors in clusters need little, those without structure much.
CANDIDATE_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.75)
RECALL = 0.97
TRIAL_QUERIES = 50
CELL_ROWS = 25_000
QUERY_BLOCK_ROWS = 5_000
SEED = 11


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero or non-finite vectors."""
    values = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", values.alias("embedding")).where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))


def usual_length(vectors: DataFrame) -> int:
    """The commonest length of the vectors, 0 if there are none."""
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return lengths["n"] if lengths else 0


class Forest:
    """Sorted arrays of bit strings over one cell of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = STRING_BITS, seed: int = SEED):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], bits))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One bit string per tree and vector, as an integer."""
        place = np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ planes) > 0).astype(np.uint64) @ place for planes in self.planes])

    def _ranges(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of vectors that share the first ``length`` bits."""
        rest = np.uint64(self.bits - length)
        low = (strings >> rest) << rest
        high = low + ((np.uint64(1) << rest) - np.uint64(1))
        return (np.stack([np.searchsorted(s, v, "left") for s, v in zip(self.sorted, low)]),
                np.stack([np.searchsorted(s, v, "right") for s, v in zip(self.sorted, high)]))

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """Rows of at least ``least`` vectors for each query, found by ascending in all trees at once."""
        strings = self.strings(queries)
        start, stop = self._ranges(strings, self.bits)
        climbing = np.arange(len(queries))
        for length in range(self.bits - 1, -1, -1):
            # The trees overlap, so what they hold together must exceed the wanted number by the share they miss.
            held = 1 - np.prod(1 - (stop - start)[:, climbing] / len(self.vectors), axis=0)
            climbing = climbing[held * len(self.vectors) < least]
            if not len(climbing):
                break
            start[:, climbing], stop[:, climbing] = self._ranges(strings[:, climbing], length)
        for query in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            for rows, first, last in zip(self.order, start[:, query], stop[:, query]):
                seen[rows[first:last]] = True
            yield np.flatnonzero(seen)


def needed_share(forest: Forest, queries: np.ndarray, k: int) -> float:
    """The smallest share of the cell with which some of the queries find most of their ``k`` nearest."""
    trial = queries[:: max(1, len(queries) // TRIAL_QUERIES)]
    k = min(k, len(forest.vectors))
    truth = np.argpartition(-(trial @ forest.vectors.T), k - 1, axis=1)[:, :k]
    for share in CANDIDATE_SHARES[:-1]:
        found = forest.candidates(trial, max(k + 1, int(np.ceil(share * len(forest.vectors)))))
        if np.mean([np.isin(near, rows).mean() for near, rows in zip(truth, found)]) >= RECALL:
            return share
    return CANDIDATE_SHARES[-1]


def best_of_cell(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 share: float | None = None, trees: int = TREES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best candidates in a cell, the query's own row left out."""
    forest = Forest(vectors, trees)
    found = []
    share = needed_share(forest, queries, k) if share is None else share
    least = max(k + 1, int(np.ceil(share * len(ids))))
    for query_id, query, rows in zip(query_ids, queries, forest.candidates(queries, least)):
        rough = vectors[rows] @ query
        if len(rows) > k + 1:
            # Rounding may differ from the exact score in the last digits, so keep whatever comes close.
            floor = np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1]
            rows = rows[rough >= floor - 1e-9 * max(1.0, abs(floor))]
        rows = rows[ids[rows] != query_id]
        score = (vectors[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -score))[:k]
        found.append((np.full(len(best), query_id), ids[rows][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float | None = None,
            trees: int = TREES, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` vectors found nearest to each query: ``query_id, rank, vec_id, score``.

    Both inputs are ``(vec_id, embedding)``. Nearness is the inner product in
    double precision; ties go to the smaller vec_id. A query never finds its
    own vec_id. Vectors that are null or zero, hold null or non-finite
    components, or differ in length from most ``vectors`` take no part, nor do
    null vec_ids. Of equal vectors only the ``k + 1`` smallest vec_ids are
    kept as candidates, since no others can be among the nearest. Repeated
    vec_ids count once. Other columns play no part. ``share`` fixes the part of
    a cell that a query looks at; by default it is found by trial.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    usable = usable_vectors(vectors.where("vec_id is not null").dropDuplicates(["vec_id"]))
    alike = F.size("embedding") == usual_length(usable)
    items = cut(usable.where(alike).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place"))
    asked = cut(usable_vectors(queries.where("vec_id is not null").dropDuplicates(["vec_id"])).where(alike))
    cells = -(-items.count() // cell_rows) or 1
    blocks = -(-asked.count() // QUERY_BLOCK_ROWS) or 1
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    items = items.withColumn("cell", cell).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", block).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))

    def search(cell: pa.Table, block: pa.Table) -> pa.Table:
        if not len(cell) or not len(block):
            return pa.table({"query_id": [], "vec_id": [], "score": []}, schema=found)
        best = best_of_cell(cell["vec_id"].to_numpy(), _matrix(cell), block["vec_id"].to_numpy(), _matrix(block),
                            k, share, trees)
        return pa.table(dict(zip(found.names, best)), schema=found)

    found = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    ship_package()
    per_cell = items.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return per_cell.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
