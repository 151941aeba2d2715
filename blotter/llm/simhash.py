"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint. A vantage-point tree deals the distinct
fingerprints out to shards: each inner node holds a fingerprint and a
distance, and sends closer fingerprints one way and farther ones the other.
By the triangle inequality two fingerprints within ``max_bits`` of each other
can only be parted at a node if one of them lies that near the node's
boundary; such fingerprints also visit the other side. Each shard continues
the tree in memory and compares what is left, so the pairs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import map_arrow, ship_package
from blotter.operators.components import connected_components
from blotter.session import cut

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Distinct fingerprints one shard should hold, and the most shards there are (the tree is sent to every task).
SHARD_SIZE = 200_000
MAX_SHARDS = 65_536
#: Fingerprints drawn to place the nodes of the tree; it only affects balance.
TREE_SAMPLE = 200_000

NODE = [("vantage", "u8"), ("edge", "i2"), ("near", "i4"), ("far", "i4")]

LEAF_SIZE = 128
COMPARED_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased; shingles are runs of ``shingle_words`` words, repeats
    included. A shorter text is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        octets = hashes[start:start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` for every row; ``print`` holds the 64 bits as a signed long."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "print": pa.array(prints.view(np.int64))})

    return map_arrow(docs.select("doc_id", "text"), task, "doc_id long, print long")


def _distance(prints: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(prints ^ other).astype(np.int16)


def _boundary(distances: np.ndarray) -> int | None:
    """A distance that leaves fingerprints on both sides, as even as possible; None if all are equal."""
    low, high = distances.min(), distances.max()
    return None if low == high else int(min(np.median(distances), high - 1))


def shard_tree(sample: np.ndarray, total: int, shard_size: int = SHARD_SIZE) -> np.ndarray:
    """Nodes ``(vantage, boundary, near child, far child)``; a child below zero is shard ``-child - 1``."""
    shard_size = max(shard_size, total / MAX_SHARDS)
    nodes: list[list[int]] = []
    shards = 0

    def grow(part: np.ndarray) -> int:
        nonlocal shards
        if len(part) > 1 and len(part) * total > shard_size * len(sample):
            distances = _distance(part, part[0])
            if (edge := _boundary(distances)) is not None:
                nodes.append([int(part[0]), edge, 0, 0])
                own = len(nodes) - 1
                nodes[own][2] = grow(part[distances <= edge])
                nodes[own][3] = grow(part[distances > edge])
                return own
        shards += 1
        return -shards

    grow(sample)
    return np.array([tuple(node) for node in nodes], dtype=NODE)


def shards_of(tree: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where fingerprints go: row number, shard, and whether the shard is the row's home.

    A fingerprint visits shards on the far side of its own only: the partner
    it may have on the near side visits it.
    """
    found = []
    todo = [(0 if len(tree) else -1, np.arange(len(prints)), np.ones(len(prints), bool))]
    while todo:
        node, rows, home = todo.pop()
        if not len(rows):
            continue
        if node < 0:
            found.append((rows, np.full(len(rows), -node - 1), home))
            continue
        at = tree[node]
        distance = _distance(prints[rows], at["vantage"])
        near = np.where(home, distance <= at["edge"], distance <= at["edge"] + max_bits)
        far = distance > at["edge"] - max_bits
        todo.append((int(at["near"]), rows[near], home[near]))
        todo.append((int(at["far"]), rows[far], (home & (distance > at["edge"]))[far]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2 + (np.empty(0, bool),)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while not np.array_equal(found, higher := parent[found]):
        found = higher
    parent[nodes] = found
    return found


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(parent, a, b)


def linked_sets(prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the ``prints`` the lowest row it is linked with, over any number of links.

    Compares fingerprints at home here with each other and with visitors.
    Links are merged as they are found, never listed.
    """
    parent = np.arange(len(prints))
    todo = [(np.flatnonzero(home), np.flatnonzero(~home))]
    while todo:
        own, visiting = todo.pop()
        if not len(own):
            continue
        edge = None
        if len(own) > LEAF_SIZE:
            vantage = prints[own[len(own) // 2]]
            distance = _distance(prints[own], vantage)
            edge = _boundary(distance)
        if edge is None:
            others = np.concatenate([own, visiting])
            step = max(1, COMPARED_AT_ONCE // len(others))
            for start in range(0, len(own), step):
                block = own[start:start + step]
                a, b = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[others]) <= max_bits)
                _join_sets(parent, block[a], others[b])
            continue
        visitor_distance = _distance(prints[visiting], vantage)
        near = distance <= edge
        todo.append((own[near], visiting[visitor_distance <= edge + max_bits]))
        todo.append((own[~near], np.concatenate([own[near & (distance > edge - max_bits)],
                                                 visiting[visitor_distance > edge - max_bits]])))
    return _roots(parent, np.arange(len(prints)))


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``(u, v)`` that connect distinct fingerprints ``print`` within ``max_bits`` of each other.

    They connect exactly what the pairs connect, with at most one link per
    fingerprint and shard.
    """
    total = prints.count()
    share = min(1.0, TREE_SAMPLE / max(total, 1))
    sample = prints.sample(share, seed=HASH_SEED).limit(2 * TREE_SAMPLE).toPandas() if total > shard_size else None
    drawn = np.sort(sample["print"].to_numpy(np.int64).view(np.uint64)) if sample is not None else np.empty(0, np.uint64)
    tree = shard_tree(np.random.default_rng(HASH_SEED).permutation(drawn), total, shard_size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["print"].to_numpy(zero_copy_only=False)
            rows, shard, home = shards_of(tree, bits.view(np.uint64), max_bits)
            yield pa.record_batch({"shard": pa.array(shard, pa.int32()), "print": pa.array(bits[rows]),
                                   "home": pa.array(home)})

    def link(shard: pa.Table) -> pa.Table:
        bits = np.sort(shard["print"].to_numpy())
        order = np.argsort(shard["print"].to_numpy(), kind="stable")
        lowest = linked_sets(bits.view(np.uint64), shard["home"].to_numpy()[order], max_bits)
        tied = lowest != np.arange(len(bits))
        return pa.table({"u": bits[tied], "v": bits[lowest[tied]]})

    ship_package()
    return (map_arrow(prints.select("print"), deal, "shard int, print long, home boolean")
            .groupBy("shard").applyInArrow(link, "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_size: int = SHARD_SIZE) -> DataFrame:
    """The group of near-duplicates of every document: ``(doc_id, fingerprint, component_id)``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links
    reach, the document's own included. Null, empty and blank texts have the
    fingerprint zero and are linked like any other. Every input row gives one
    row, repeated rows too; a null doc_id is never a component_id unless all
    of its group have none. Other columns play no part.
    """
    prints = cut(fingerprints(docs, shingle_words))
    first = cut(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")))
    reached = connected_components(print_links(first, max_bits, shard_size))
    groups = (first.join(reached, first["print"] == reached["node"], "left")
              .select("print", "first_doc", F.coalesce("root", "print").alias("root")))
    lowest = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labels = cut(groups.join(lowest, "root").select("print", "component_id"))
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
