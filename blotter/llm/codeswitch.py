"""Language of texts, word by word, with a linear-chain conditional random field.

Each word gets a score per language from its affixes, character n-grams and
an entry in a learned lexicon; learned transitions tie neighbouring words
together. Forward-backward turns both into the probability of each language
at each word, so a text that switches between languages is labelled in parts.
A text's language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from blotter.llm.batches import Numbering, map_arrow, smaller

UNDETERMINED = "und"
#: Training sample: documents per language, and characters taken from each at a random place.
DOCS_PER_LANGUAGE = 250
SAMPLE_CHARS = 2_000
#: Share of training sequences that switch from one document to another.
SWITCH_SHARE = 0.3
SEQUENCE_WORDS = 20
TRAINING_ROUNDS = 30
LEARNING_RATE = 0.5
WEIGHT_DECAY = 1e-4
LEXICON_MIN_COUNT, LEXICON_MIN_SHARE = 3, 0.8
FEATURE_BUCKETS = 1 << 16

#: Texts are decoded in blocks of words that overlap by a context on each side.
BLOCK_WORDS, CONTEXT_WORDS = 1_024, 32
WORDS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 2_500

WORD = re.compile(r"[^\W\d_]+")


def by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their positions and a matrix of code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(at) and lengths[at[0]]:
            yield at, np.array([words[i] for i in at]).view(np.uint32).reshape(len(at), -1)


def _hashed(codes: np.ndarray, kind: int) -> np.ndarray:
    value = np.full(len(codes), kind + 0x9E3779B97F4A7C15, np.uint64)
    for column in codes.T:
        value = (value ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
    return value


def _feature_matrix(codes: np.ndarray, lexicon: np.ndarray, lexicon_label: np.ndarray, labels: int) -> np.ndarray:
    """Hashed prefixes, suffixes and inner n-grams of equal-length words, then their lexicon feature."""
    length = codes.shape[1]
    parts = [(1, codes[:, :n]) for n in range(1, min(4, length) + 1)]
    parts += [(2, codes[:, length - n:]) for n in range(1, min(4, length) + 1)]
    parts += [(3, codes[:, i:i + n]) for n in (2, 3) for i in range(length - n + 1)]
    hashed = [_hashed(part, kind * 8 + part.shape[1]) % np.uint64(FEATURE_BUCKETS - labels - 1) for kind, part in parts]
    return np.stack([*hashed, FEATURE_BUCKETS - 1 - _lexicon_entry(codes, lexicon, lexicon_label, labels)],
                    axis=1).astype(np.int64)


def _lexicon_entry(codes: np.ndarray, lexicon: np.ndarray, lexicon_label: np.ndarray, labels: int) -> np.ndarray:
    keys = _hashed(codes, 0)
    if not len(lexicon):
        return np.full(len(keys), labels, np.uint64)
    at = np.minimum(np.searchsorted(lexicon, keys), len(lexicon) - 1)
    return np.where(lexicon[at] == keys, lexicon_label[at], labels).astype(np.uint64)


@dataclass
class LanguageField:
    """A trained field: feature weights, transitions and the lexicon, over ``labels``."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_label: np.ndarray

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        scores = np.zeros((len(words), len(self.labels)), np.float32)
        for at, codes in by_length(words):
            for start in range(0, len(at), 20_000):
                rows = slice(start, start + 20_000)
                features = _feature_matrix(codes[rows], self.lexicon, self.lexicon_label, len(self.labels))
                scores[at[rows]] = self.weights[features].sum(axis=1) / np.sqrt(features.shape[1])
        return scores


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities, scaled forward values, and scaled values of what follows each step.

    All are ``[step, sequence, label]``, like ``scores``; sequences shorter
    than the first axis are padded.
    """
    steps = len(scores)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        state = (forward[t - 1] @ move) * emit[t]
        forward[t] = state / state.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        state = (backward[t + 1] * emit[t + 1]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
        backward[t] = np.where((t >= lengths - 1)[:, None], 1, state)
    found = forward * backward
    found /= found.sum(axis=2, keepdims=True)
    return found, forward, emit * backward


def expected_moves(forward: np.ndarray, ahead: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of moves between labels over sequences of full length."""
    move = np.exp(transitions)
    forward, ahead = forward[:-1].reshape(-1, len(move)), ahead[1:].reshape(-1, len(move))
    weight = ((forward @ move) * ahead).sum(axis=1, keepdims=True)
    return (forward / weight).T @ ahead * move


def _lexicon(words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that occur often enough and mostly in one language, and that language."""
    total = counts.sum(axis=1)
    good = (total >= LEXICON_MIN_COUNT) & (counts.max(axis=1) >= LEXICON_MIN_SHARE * total)
    keys = np.zeros(len(words), np.uint64)
    for at, codes in by_length(words):
        keys[at] = _hashed(codes, 0)
    order = np.argsort(keys[good])
    return keys[good][order], counts[good].argmax(axis=1)[order]


def train(texts: Sequence[str], languages: Sequence[str], seed: int = 5) -> LanguageField | None:
    """Fit the field to texts of known language; None if there is nothing to learn from.

    Training sequences are pieces of the texts; some join pieces of two texts,
    so that switching has a learned cost.
    """
    labels = sorted(set(languages))
    number = {label: i for i, label in enumerate(labels)}
    vocabulary = Numbering()
    pieces, piece_label = [], []
    for text, language in zip(texts, languages):
        ids = vocabulary.of(WORD.findall(text.lower())).tolist()
        for start in range(0, len(ids) - SEQUENCE_WORDS + 1, SEQUENCE_WORDS):
            pieces.append(ids[start:start + SEQUENCE_WORDS])
            piece_label.append(number[language])
        if 0 < len(ids) < SEQUENCE_WORDS:
            pieces.append((ids * SEQUENCE_WORDS)[:SEQUENCE_WORDS])
            piece_label.append(number[language])
    if not pieces:
        return None
    words = list(vocabulary)
    tokens = np.array(pieces)
    truth = np.repeat(np.array(piece_label)[:, None], SEQUENCE_WORDS, axis=1)
    counts = np.zeros((len(words), len(labels)))
    np.add.at(counts, (tokens.ravel(), truth.ravel()), 1)
    lexicon, lexicon_label = _lexicon(words, counts)

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(tokens))
    switch_at = np.where(rng.random(len(tokens)) < SWITCH_SHARE, rng.integers(1, SEQUENCE_WORDS, len(tokens)), SEQUENCE_WORDS)
    second = np.arange(SEQUENCE_WORDS) >= switch_at[:, None]
    tokens, truth = np.where(second, tokens[order], tokens), np.where(second, truth[order], truth)

    groups = [(at, _feature_matrix(codes, lexicon, lexicon_label, len(labels))) for at, codes in by_length(words)]
    field = LanguageField(labels, np.zeros((FEATURE_BUCKETS, len(labels)), np.float32),
                          np.zeros((len(labels), len(labels)), np.float32), lexicon, lexicon_label)
    lengths = np.full(len(tokens), SEQUENCE_WORDS)
    true_moves = np.zeros_like(field.transitions)
    np.add.at(true_moves, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    seen = np.full_like(field.weights, 1e-8), np.full_like(field.transitions, 1e-8)
    for _ in range(TRAINING_ROUNDS):
        scores = np.zeros((len(words), len(labels)), np.float32)
        for at, features in groups:
            scores[at] = field.weights[features].sum(axis=1) / np.sqrt(features.shape[1])
        found, forward, ahead = forward_backward(scores[tokens.T], lengths, field.transitions)
        moves = expected_moves(forward, ahead, field.transitions)
        found[np.arange(SEQUENCE_WORDS)[:, None], np.arange(len(tokens)), truth.T] -= 1
        slope = np.stack([np.bincount(tokens.T.ravel(), found[:, :, k].ravel(), len(words)) for k in range(len(labels))], 1)
        weight_slope = WEIGHT_DECAY * len(tokens) * field.weights
        for at, features in groups:
            share = slope[at] / np.sqrt(features.shape[1])
            for k in range(len(labels)):
                weight_slope[:, k] += np.bincount(features.ravel(), np.repeat(share[:, k], features.shape[1]), FEATURE_BUCKETS)
        for value, gradient, past in ((field.weights, weight_slope, seen[0]), (field.transitions, moves - true_moves, seen[1])):
            past += gradient ** 2
            value -= LEARNING_RATE * gradient / np.sqrt(past)
    return field


def _blocks(words: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Overlapping stretches of a text and the part of each that counts."""
    for start in range(0, len(words), BLOCK_WORDS):
        first = max(0, start - CONTEXT_WORDS)
        stop = min(len(words), start + BLOCK_WORDS)
        yield words[first:min(len(words), stop + CONTEXT_WORDS)], start - first, stop - first


def label_texts(field: LanguageField, texts: Sequence[str | None]) -> np.ndarray:
    """Expected number of words in each language, one row per text."""
    vocabulary = Numbering()
    shares = np.zeros((len(texts), len(field.labels)))
    blocks: list[tuple[int, np.ndarray, int, int]] = []
    for row, text in enumerate(texts):
        ids = vocabulary.of(WORD.findall(text.lower()) if text else [])
        blocks += [(row, *block) for block in _blocks(ids)]
    words = list(vocabulary)
    scores = field.word_scores(words)
    lettered = np.fromiter((w.isalpha() or any(map(str.isalpha, w)) for w in words), bool, len(words))
    blocks.sort(key=lambda block: len(block[1]))
    while blocks:
        longest = len(blocks[-1][1])
        group = blocks[-max(1, WORDS_AT_ONCE // longest):]
        del blocks[-len(group):]
        tokens = np.zeros((longest, len(group)), np.int32)
        counted = np.zeros((longest, len(group)), bool)
        for column, (_, ids, first, stop) in enumerate(group):
            tokens[:len(ids), column] = ids
            counted[first:stop, column] = lettered[ids[first:stop]]
        found, _, _ = forward_backward(scores[tokens], np.array([len(g[1]) for g in group]), field.transitions)
        np.add.at(shares, [g[0] for g in group], np.einsum("tsk,ts->sk", found, counted, dtype=float))
    return shares


def training_sample(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE,
                    chars: int = SAMPLE_CHARS) -> DataFrame:
    """``(text, lang)``: a piece of up to ``docs_per_language`` documents of each language.

    Ranks narrow rows only; the few chosen ids then fetch their texts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    return labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select(
        F.substring("text", start, F.lit(chars)).alias("text"), "lang")


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words in that language.

    ``labelled(doc_id, text, lang)`` is what the field learns from; only a
    bounded sample of it comes to the driver. Predictions use the text alone.
    A null text, a text without letters, or nothing to learn from gives
    ``und`` and score 0. Columns of the same names are replaced.
    """
    sample = training_sample(labelled).orderBy("lang", "text").toPandas()
    field = train(sample["text"].tolist(), sample["lang"].tolist())
    kept = docs.drop("lang_pred", "score")
    if field is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    at = kept.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*field.labels, UNDETERMINED], dtype=object)
        for batch in smaller(batches, TEXTS_AT_ONCE):
            shares = label_texts(field, batch.column(at).to_pylist())
            total = shares.sum(axis=1)
            best = np.where(total > 0, shares.argmax(axis=1), len(field.labels))
            score = np.minimum(shares.max(axis=1) / np.maximum(total, 1e-30), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_arrow(kept, task, schema)


def held_out(doc_id: Column, remainder: int = 2, of: int = 4) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == remainder, F.lit(False))
