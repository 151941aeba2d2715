"""Remove passages that an earlier document, or an earlier place, already holds.

Every run of ``window`` words is an edge of a de Bruijn graph over the corpus.
Neighbouring edges of a document are compacted into one path as long as they
share an anchor, the word group inside them with the lowest hash. Equal edges
have equal anchors, so only paths under the same anchor can meet:

* where all paths under an anchor are equal, the graph does not branch there,
  and the earliest path is fresh as a whole;
* where they differ, the earliest of each kind of path is taken apart, and its
  edges are compared one by one, read again from the text at their coordinates.

What comes back to a document are its fresh edges; all others repeat. So only
minima are ever formed, which combine before each shuffle, and no occurrence of
a frequent passage is joined with the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import WordHashes, map_arrow, words_of

WINDOW_WORDS = 20
ANCHOR_WORDS = 6

#: Documents drawn to find anchors with very many different paths, and how many paths make one crowded.
#: Crowded anchors are dealt out by path instead; which ones are found affects balance only.
SAMPLE_DOCS = 5_000
CROWDED_PATHS = 25
MAX_CROWDED = 10_000

#: A place in a text is packed into one long: a tag of the text, the first edge, the number of edges, a flag.
TAG_BITS, START_BITS, COUNT_BITS = 20, 34, 8

BASE = 0x9E3779B97F4A7C15
OTHER_SEED = 0xD6E8FEB86659FD93


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class RunHashes:
    """Hashes of any run of words of one text, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, hashes: np.ndarray):
        if len(self.powers) <= len(hashes):
            size = 2 * len(hashes) + 1
            for name, factor in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, factor, np.uint64)
                factors[0] = 1
                setattr(RunHashes, name, np.cumprod(factors))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.powers[:len(hashes)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverses[start])


def paths_of(hashes: np.ndarray, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[np.ndarray, ...]:
    """Paths of one text: hash of the anchor, hash of all words, first edge, number of edges."""
    edges = len(hashes) - window + 1
    if edges < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    runs = RunHashes(hashes)
    at = np.arange(len(hashes) - anchor + 1)
    groups = runs.of(at, at + anchor)
    lowest = np.lib.stride_tricks.sliding_window_view(groups, window - anchor + 1).argmin(axis=1) + np.arange(edges)
    start = np.flatnonzero(np.diff(lowest, prepend=-1))
    count = np.diff(start, append=edges)
    return groups[lowest[start]], runs.of(start, start + count + window - 1), start, count


def pack_places(text: str | None, start: np.ndarray, count: np.ndarray | int, crowded: np.ndarray | bool = False) -> np.ndarray:
    """Places ``start`` .. ``start + count`` of a text, which sort by start."""
    tag = xxhash.xxh3_64_intdigest(text or "") >> (64 - TAG_BITS)
    return (((tag << START_BITS | start) << COUNT_BITS | count) << 1) | crowded


def unpack_places(text: str | None, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and count of those ``places`` that lie in this text."""
    places = places >> 1
    own = places[places >> (START_BITS + COUNT_BITS) == xxhash.xxh3_64_intdigest(text or "") >> (64 - TAG_BITS)]
    return own >> COUNT_BITS & ((1 << START_BITS) - 1), own & ((1 << COUNT_BITS) - 1)


def _earliest_of_batch(one: list[np.ndarray], two: list[np.ndarray], doc: list[int], place: list[np.ndarray]) -> pa.RecordBatch:
    """One row per distinct pair of hashes: the lowest document with it, and its first place there."""
    docs = np.repeat(np.array(doc, np.int64), list(map(len, one)))
    one, two, place = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (one, two, place))
    order = np.lexsort((docs, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    first = order[new]
    return pa.record_batch({"one": one[first].view(np.int64), "two": two[first].view(np.int64),
                            "doc": docs[first], "place": place[first].astype(np.int64)})


EARLIEST = "one long, two long, doc long, place long"


def corpus_paths(texts: DataFrame, window: int, anchor: int, crowded: np.ndarray) -> DataFrame:
    """The earliest place of each path in every batch of ``texts(doc_id, doc, text)``.

    ``one`` and ``two`` are the hashes of its anchor and its words, in this
    order, or the other way round under ``crowded`` anchors.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            one, two, place = [], [], []
            for text in batch["text"].to_pylist():
                anchors, path, start, count = paths_of(known.of(words_of(text)), window, anchor)
                turned = np.isin(anchors, crowded)
                one.append(np.where(turned, path, anchors))
                two.append(np.where(turned, anchors, path))
                place.append(pack_places(text, start, count, turned))
            yield _earliest_of_batch(one, two, batch["doc"].to_pylist(), place)

    return map_arrow(texts, task, EARLIEST)


def single_edges(texts: DataFrame, window: int) -> DataFrame:
    """The earliest place of each edge within the stretches ``places`` of ``texts``, in every batch."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            one, two, place = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"]):
                start, count = unpack_places(text, places.values.to_numpy())
                start = np.sort(np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum()))
                hashes = known.of(words_of(text))
                one.append(RunHashes(hashes).of(start, start + window))
                two.append(RunHashes(_mixed(hashes ^ np.uint64(OTHER_SEED))).of(start, start + window))
                place.append(pack_places(text, start, 1))
            yield _earliest_of_batch(one, two, batch["doc"].to_pylist(), place)

    return map_arrow(texts, task, EARLIEST)


def crowded_anchors(texts: DataFrame, window: int, anchor: int) -> np.ndarray:
    """Anchors with very many different paths, from a sample of documents."""
    share = min(1.0, SAMPLE_DOCS / max(texts.count(), 1))
    sampled = corpus_paths(texts.sample(share, seed=1), window, anchor, np.empty(0, np.uint64))
    often = sampled.groupBy("one").count().where(F.col("count") >= CROWDED_PATHS).orderBy(F.desc("count"), "one")
    return np.array([row["one"] for row in often.limit(MAX_CROWDED).collect()], np.int64).view(np.uint64)


def fresh_places(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(doc, places)``: the edges of each document that occur nowhere earlier."""
    paths = corpus_paths(texts, window, anchor, crowded_anchors(texts, window, anchor))
    earliest = F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place")
    under_anchor = Window.partitionBy("one")
    kinds = paths.repartition("one").groupBy("one", "two").agg(*earliest).withColumn(
        "branches", (F.min("two").over(under_anchor) != F.max("two").over(under_anchor)) | (F.col("place") % 2 == 1))
    places = F.collect_list("place").alias("places")
    apart = kinds.where("branches").groupBy("doc").agg(places)
    edges = single_edges(texts.join(apart, "doc"), window).groupBy("one", "two").agg(*earliest)
    return kinds.where("not branches").select("doc", "place").unionByName(edges.select("doc", "place")).groupBy("doc").agg(places)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Texts without the words that repeat an earlier passage.

    A word goes if any run of ``window`` words around it also starts earlier:
    in a document with a smaller doc_id, or earlier in the same one. Runs are
    judged on the input. Returns ``doc_id, n_words, n_removed, kept`` (what
    stays, joined by single spaces) and ``kept_sha256``, one row per input
    row. Null and empty texts have no words. Documents without a doc_id come
    before all others, in an order that their texts decide. Rows that repeat a
    doc_id and its text are one document, and all get its result; of different
    texts under one doc_id, either may count as the earlier. Other columns
    play no part.
    """
    if not 0 < anchor < window < 1 << COUNT_BITS:
        raise ValueError(f"anchor and window must fit 0 < anchor < window < {1 << COUNT_BITS}")
    no_id = F.lit(-(1 << 62)) - F.shiftrightunsigned(F.xxhash64("text"), 2)
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc"), "text")
    marked = texts.join(fresh_places(texts, window, anchor), "doc", "left")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, kept = [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"]):
                words = words_of(text)
                repeats = np.ones(max(0, len(words) - window + 1), np.int64)
                if places.is_valid:
                    start, count = unpack_places(text, places.values.to_numpy())
                    repeats[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())] = 0
                goes = np.convolve(repeats, np.ones(window, np.int64))[:len(words)] > 0 if repeats.any() else None
                total.append(len(words))
                kept.append(words if goes is None else [w for w, g in zip(words, goes.tolist()) if not g])
            joined = [b" ".join(words) for words in kept]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()), "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array([n - len(k) for n, k in zip(total, kept)], pa.int64()),
                "kept": pa.array(joined, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in joined], pa.string())})

    return map_arrow(marked, task, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
