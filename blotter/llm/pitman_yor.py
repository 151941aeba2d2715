"""Score texts with a hierarchical Pitman-Yor language model.

Words are dishes, and each context is a restaurant that serves them. The
context of a word is how the word before it ends: its last two bytes, so there
are at most 65,536 restaurants however large the corpus. All of them share one
parent restaurant, which gets a customer for every table of its children, and
the parent's new tables draw a word evenly.

Gibbs sampling redraws how many tables a word's customers occupy, given what
all others do. The counts lie in buckets of words, so a task redraws whole words
on its own; tasks share nothing but the number of tables per restaurant. A
word's probability is the average over the last samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm import tallies
from blotter.llm.batches import Numbering, WordHashes, map_arrow, ship_package, smaller
from blotter.llm.blocks import BlockBuilder, lists, sums_of_documents
from blotter.llm.tallies import list_values

#: The token that ends every text. Its context also opens the next one.
END = b""
CONTEXTS = 1 << 16
TEXTS_AT_ONCE = 500
WORDS_REMEMBERED = 600_000
#: Bytes of text for each bucket of words. Buckets grow in number, not in size.
BUCKET_BYTES = 8 << 20
FIELDS = "doc_id long, learned boolean, n_tokens long"

#: Passes over the counts that settle the restaurants' numbers of tables, and the sweeps of each.
PASSES = 2
BURN_IN, SAMPLES = 3, 5
STRENGTH = 1.0
#: Tables of up to this many customers are redrawn from their exact distribution. Further customers
#: open the expected number of tables; their effect on a probability is below one in this number.
SEATED_EXACTLY = 60


@dataclass
class Seating:
    """What the restaurants of all words share."""

    discount: float
    root_discount: float
    even: float
    customers: np.ndarray
    tables: np.ndarray
    root_customers: float
    root_tables: float


def table_weights(discount: float, most: int = SEATED_EXACTLY) -> np.ndarray:
    """``out[c, t]``: log of the summed weights of all ways to seat c customers at t tables."""
    out = np.full((most + 1, most + 1), -np.inf)
    out[0, 0] = 0
    with np.errstate(divide="ignore"):
        for c in range(most):
            t = np.arange(1, c + 2)
            out[c + 1, t] = np.logaddexp(out[c, t - 1], out[c, t] + np.log(np.maximum(c - t * discount, 0)))
    return out


def _chance(*keys: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 that depends on the keys alone, so reruns agree."""
    value = np.uint64(0x9E3779B97F4A7C15)
    for key in keys:
        value = (value ^ np.asarray(key).astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
        value = value ^ (value >> np.uint64(32))
    return (value >> np.uint64(11)) / 2.0 ** 53


def draw_tables(customers: np.ndarray, opening: np.ndarray, weights: np.ndarray, discount: float,
                chance: np.ndarray) -> np.ndarray:
    """How many tables the ``customers`` of a dish occupy, drawn given everything else.

    t tables are as likely as ``opening`` to the power of t, times the ways
    to seat the customers at t tables.
    """
    most = len(weights) - 1
    few = np.minimum(customers, most).astype(np.int64)
    tables = np.minimum(few, 1).astype(float)
    order = np.flatnonzero(few > 1)
    order = order[np.argsort(few[order].astype(np.uint8), kind="stable")]
    for at in np.split(order, np.flatnonzero(np.diff(few[order])) + 1):
        if not len(at):
            continue
        c = few[at[0]]
        t = np.arange(1, c + 1)
        likely = weights[c, 1:c + 1] + t * np.log(opening[at])[:, None]
        likely = np.cumsum(np.exp(likely - likely.max(axis=1, keepdims=True)), axis=1)
        tables[at] = 1 + (likely < chance[at, None] * likely[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > most)
    if len(many):
        seated, ways = tables[many], opening[many]
        further = ways * np.log((customers[many] - discount * seated + ways) / (most - discount * seated + ways))
        tables[many] = np.minimum(np.floor(seated + further + chance[many]), customers[many])
    return tables


class Restaurants:
    """The seating of some words: one entry per word and context."""

    def __init__(self, seating: Seating, words: np.ndarray, sizes: np.ndarray, context: np.ndarray, n: np.ndarray):
        self.seating, self.words, self.context, self.n = seating, words, context, n
        self.of = np.repeat(np.arange(len(words)), sizes)
        self.entry_words = words[self.of]
        self.weights = table_weights(seating.discount)
        self.root_weights = table_weights(seating.root_discount)
        self.tables = np.minimum(n, 1).astype(float)
        self._seat_parent(0)

    def _seat_parent(self, sweep: int) -> None:
        s = self.seating
        self.parent_customers = np.bincount(self.of, self.tables, len(self.words))
        opening = np.full(len(self.words), (STRENGTH + s.root_discount * s.root_tables) * s.even)
        self.parent_tables = draw_tables(self.parent_customers, opening, self.root_weights, s.root_discount,
                                         _chance(self.words, sweep))

    def parent_probability(self) -> np.ndarray:
        s = self.seating
        return (self.parent_customers - s.root_discount * self.parent_tables
                + (STRENGTH + s.root_discount * s.root_tables) * s.even) / (STRENGTH + s.root_customers)

    def redraw(self, sweep: int) -> None:
        """One Gibbs sweep over all contexts of each word, then over the parent."""
        opening = (STRENGTH + self.seating.discount * self.seating.tables[self.context]) * self.parent_probability()[self.of]
        self.tables = draw_tables(self.n, opening, self.weights, self.seating.discount,
                                  _chance(self.entry_words, self.context, sweep))
        self._seat_parent(sweep)

    def sample(self) -> None:
        """Settle, then keep the average of some samples as the numbers of tables and of the parent's customers."""
        kept = []
        for sweep in range(1, BURN_IN + SAMPLES + 1):
            self.redraw(sweep)
            if sweep > BURN_IN:
                kept.append((self.tables, self.parent_customers, self.parent_tables))
        self.tables, self.parent_customers, self.parent_tables = (sum(x) / SAMPLES for x in zip(*kept))

    def probability(self, totals: Seating) -> np.ndarray:
        """Of each word in its context, averaged over the samples whose totals these are."""
        self.seating = totals
        own = self.n - totals.discount * self.tables
        passed_on = STRENGTH + totals.discount * totals.tables[self.context]
        return (own + passed_on * self.parent_probability()[self.of]) / (STRENGTH + totals.customers[self.context])


def _restaurants(batches: Iterator[pa.RecordBatch], seating: Seating) -> Iterator[tuple[Restaurants, pa.RecordBatch]]:
    """The seating of each row's words, and the row."""
    for row in smaller(batches, 1):
        words, sizes, contexts, counts = (list_values(row, name) for name in ("words", "sizes", "contexts", "counts"))
        yield Restaurants(seating, words, sizes, contexts.view(np.uint16).astype(np.int64), counts), row


def _totals(task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], words: DataFrame, size: int) -> np.ndarray:
    """The sum of the ``size`` numbers that ``task`` finds in each partition."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = task(batches)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "total"])

    out = np.zeros(size)
    # At most one row per number.
    for place, total in map_arrow(words, found, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        out[place] = total
    return out


def _count_tables(words: DataFrame, seating: Seating) -> Seating:
    """The restaurants' average totals over the samples drawn given ``seating``."""
    def task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(CONTEXTS + 2)
        for here, _ in _restaurants(batches, seating):
            here.sample()
            total[:CONTEXTS] += np.bincount(here.context, here.tables, CONTEXTS)
            total[CONTEXTS:] += here.parent_customers.sum(), here.parent_tables.sum()
        return total

    total = _totals(task, words, CONTEXTS + 2)
    return Seating(seating.discount, seating.root_discount, seating.even, seating.customers,
                   total[:CONTEXTS], total[CONTEXTS], total[CONTEXTS + 1])


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many counts are 1 and 2, kept away from the ends."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


def _count_customers(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Customers and occupied dishes of each restaurant, then six facts on all words."""
    total = np.zeros(2 * CONTEXTS + 6)
    for row in smaller(batches, 1):
        sizes, contexts, counts = (list_values(row, name) for name in ("sizes", "contexts", "counts"))
        contexts = contexts.view(np.uint16)
        total[:CONTEXTS] += np.bincount(contexts, counts, CONTEXTS)
        total[CONTEXTS:2 * CONTEXTS] += np.bincount(contexts, counts > 0, CONTEXTS)
        seen = np.bincount(np.repeat(np.arange(len(sizes)), sizes), counts > 0)
        total[2 * CONTEXTS:] += [counts.sum(), (seen > 0).sum(), (counts == 1).sum(), (counts == 2).sum(),
                                 (seen == 1).sum(), (seen == 2).sum()]
    return total


def fit(words: DataFrame) -> tuple[Seating, Seating, int, int]:
    """Settle the restaurants over ``words``, lists of items (see :mod:`blotter.llm.tallies`), each word in one row.

    Returns what the last samples were drawn from and their average totals,
    then the number of tokens and of distinct ones.
    """
    facts = _totals(_count_customers, words, 2 * CONTEXTS + 6)
    customers, tables = facts[:CONTEXTS], facts[CONTEXTS:2 * CONTEXTS]
    tokens, distinct, once, twice, one_context, two_contexts = map(int, facts[2 * CONTEXTS:])
    seating = Seating(_discount(once, twice), _discount(one_context, two_contexts),
                      1 / (distinct + 1), customers, tables, float(tables.sum()), float(distinct))
    for _ in range(PASSES):
        before, seating = seating, _count_tables(words, seating)
    return before, seating, tokens, distinct


def log_probabilities(words: DataFrame, seating: Seating, totals: Seating) -> DataFrame:
    """``words`` with ``seen``, how often each item's word was learned, and ``scores``, its log10 probability in its context.

    The samples are those that :func:`fit` drew last, so the probabilities of
    a context add up to 1.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for here, row in _restaurants(batches, seating):
            here.sample()
            seen = np.bincount(here.of, here.n, len(here.words)).astype(np.int64)[here.of]
            scores = np.log10(here.probability(totals))
            yield pa.RecordBatch.from_arrays(
                [*row.columns, lists(seen, [len(seen)], pa.int64()), lists(scores, [len(scores)], pa.float32())],
                names=[*row.schema.names, "seen", "scores"])

    return map_arrow(words, task, StructType([*words.schema, *tallies.ANSWERS]))


def _read_texts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of documents with their words in context, from ``(doc_id, text, learned)``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = BlockBuilder([pa.field("doc_id", pa.int64()), pa.field("learned", pa.bool_()), pa.field("n_tokens", pa.int64())],
                             lambda codes: (hashes[codes >> 16], codes & 0xFFFF))
        numbers, hash_of = Numbering(), WordHashes()
        hashes, opens = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in smaller(batches, TEXTS_AT_ONCE):
            found = []
            for text in batch.column("text").to_pylist():
                # bytes.lower changes A to Z alone.
                found.append(numbers.of([*(text or "").encode().lower().split(), END]))
            new = list(numbers)[len(hashes):]
            hashes = np.r_[hashes, hash_of.of(new).view(np.int64)]
            hash_of.clear()
            opens = np.r_[opens, np.array([int.from_bytes(word[-2:]) for word in new], np.int64)]
            sizes = np.array(list(map(len, found)))
            word = np.concatenate(found)
            context = np.r_[0, opens[word[:-1]]]
            block.add([batch.column("doc_id"), batch.column("learned"), pa.array(sizes)],
                      np.repeat(np.arange(len(found)), sizes), word << 16 | context, np.ones(len(word), np.int64),
                      np.where(batch.column("learned").to_numpy(zero_copy_only=False), -1, 0))
            if block.full or len(numbers) > WORDS_REMEMBERED:
                yield tallies.in_buckets(block.finish(), buckets)
                numbers, hashes, opens = Numbering(), hashes[:0], opens[:0]
        if (last := block.finish()) is not None:
            yield tallies.in_buckets(last, buckets)

    return task


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text of ``docs(doc_id, text)`` with a model of those for which ``learned`` is true.

    A text is its words, A to Z in lower case, and one closing token; null
    counts as empty. Words that the model has never seen share one place in
    its vocabulary. Returns, one row per input row: ``doc_id, learned,
    n_tokens``, ``n_known`` (tokens the model has seen), ``train_tokens`` (all
    it has learned from), ``base_score`` and ``score``, the log10 probability
    of the text by word frequency alone and by the model. With nothing to
    learn from, both are 0. Single words' scores travel in single precision. Where ``learned`` is null it counts as true.
    Other columns play no part.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learned, F.lit(True)).alias("learned"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = spark.read.parquet(tallies.write(
        map_arrow(texts, _read_texts(size // BUCKET_BYTES + 1), f"{FIELDS}, {tallies.BLOCK_COLUMNS}"), "texts_to_score"))
    levels = tallies.merge(blocks)
    seating, totals, tokens, distinct = fit(levels[-1])
    answers = tallies.hand_down(log_probabilities(levels[-1], seating, totals), levels)

    def add_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        seen, scores = (answers[name].combine_chunks().flatten().to_numpy() for name in ("seen", "scores"))
        values = [seen > 0, np.log10((seen + 1) / (tokens + distinct + 1)), scores.astype(float)]
        return sums_of_documents(documents, FIELDS, dict(zip(("n_known", "base_score", "score"), values)))

    names = [field.split()[0] for field in FIELDS.split(", ")]
    documents = blocks.where("items is not null").select("block", *names, "items", "times")
    ship_package()
    return documents.groupBy("block").cogroup(answers.groupBy("source")).applyInArrow(
        add_up, f"{FIELDS}, n_known long, base_score double, score double").select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
