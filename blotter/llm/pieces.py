"""Encode and decode text with the pieces of a SentencePiece model, many words at a time.

A text is the sequence of pieces with the highest sum of scores. Pieces never
reach over a word's start, so each distinct word of a batch is solved once, and
words of equal length are solved together: at every end position the hashes of
all substrings that end there are looked up in the sorted piece keys, and the
best way to reach each position is kept as a backpointer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from blotter.llm.batches import Numbering, map_arrow, smaller
from blotter.llm.codeswitch import by_length

SPACE = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a character outside the vocabulary costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Texts whose words are solved together.
TEXTS_AT_ONCE = 1_000
TEXTS_DECODED_AT_ONCE = 250


def _keys(codes: np.ndarray) -> np.ndarray:
    value = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        value = value * HASH_BASE + column + np.uint64(1)
    return value


def piece_scores(model: sentencepiece.SentencePieceProcessor, ids: Sequence[int]) -> np.ndarray:
    """Log-probabilities of pieces.

    Unigram models store them. Merge-based models store negative ranks
    instead; a piece of rank r is then given the Zipf weight 1 / (r + 2).
    """
    scores = np.array([model.get_score(i) for i in ids])
    if np.any(scores != np.round(scores)):
        return scores
    return -np.log(np.minimum(-scores, model.get_piece_size()) + 2)


@dataclass
class PieceTable:
    """The pieces of a model, sorted by key, and how to write and read their ids."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_score: float
    unknown_id: int
    byte_ids: np.ndarray | None
    octets: np.ndarray
    octet_starts: np.ndarray
    word: re.Pattern

    @classmethod
    def load(cls, model: sentencepiece.SentencePieceProcessor) -> PieceTable:
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        keys = np.zeros(len(ids), np.uint64)
        for at, codes in by_length([names[i] for i in ids]):
            keys[at] = _keys(codes)
        order = np.argsort(keys)
        scores = piece_scores(model, ids)
        octets = {names[i]: i for i in every if model.is_byte(i)}
        byte_ids = np.array([octets[f"<0x{b:02X}>"] for b in range(256)], np.int32) if octets else None
        written = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                   else " ⁇ ".encode() if model.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in every]
        lines = "" if any("\n" in name for name in names) else "\n"
        word = re.compile(f"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+" + (f"|{lines}" if lines else ""))
        return cls(keys[order], np.array(ids, np.int32)[order], scores[order], max(len(names[i]) for i in ids),
                   scores.min() - UNKNOWN_PENALTY, model.unk_id(), byte_ids,
                   np.frombuffer(b"".join(written), np.uint8), np.cumsum([0, *map(len, written)]), word)

    def _solve(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best segmentation of equal-length words: per end position the piece that ends there and its length."""
        words, length = codes.shape
        prefix = np.zeros((length + 1, words), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * HASH_BASE + codes[:, i] + np.uint64(1)
        power = HASH_BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        best = np.full((length + 1, words), -np.inf)
        best[0] = 0
        piece = np.full((length + 1, words), -1, np.int32)
        width = np.ones((length + 1, words), np.int32)
        for end in range(1, length + 1):
            start = np.arange(max(0, end - self.longest), end)
            key = prefix[end] - prefix[start] * power[end - start][:, None]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            reach = best[start] + np.where(known, self.scores[at], -np.inf)
            unknown = ~known[-1]
            reach[-1, unknown] = best[end - 1, unknown] + self.unknown_score
            choice = reach.argmax(axis=0), np.arange(words)
            best[end] = reach[choice]
            width[end] = end - start[choice[0]]
            piece[end] = np.where(known[choice], self.ids[at[choice]], -1)
        return piece, width

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word starts in it."""
        found = []
        for at, codes in by_length(words):
            piece, width = self._solve(codes)
            place = np.full(len(at), codes.shape[1])
            step = 0
            while (open_ := np.flatnonzero(place)).size:
                end = place[open_]
                ids = piece[end, open_]
                found.append((at[open_], np.full(len(open_), -step), ids, codes[open_, end - 1]))
                place[open_] -= width[end, open_]
                step += 1
        if not found:
            return np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, back, ids, code = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((back, word))
        word, ids, code = word[order], ids[order], code[order]
        repeats = np.ones(len(ids), np.int64)
        if (odd := np.flatnonzero(ids < 0)).size:
            if self.byte_ids is None:
                ids[odd] = self.unknown_id
            else:
                octets = [chr(c).encode() for c in code[odd]]
                repeats[odd] = list(map(len, octets))
                spread = np.repeat(ids, repeats)
                spread[spread < 0] = self.byte_ids[np.frombuffer(b"".join(octets), np.uint8)]
                ids = spread
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bincount(np.repeat(word, repeats), minlength=len(words)), out=starts[1:])
        return ids, starts

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a null or empty text has none."""
        vocabulary = Numbering()
        rows = [vocabulary.of(self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []) for text in texts]
        ids, starts = self._encode_words(list(vocabulary))
        return [ids[_stretches(starts, words)] for words in rows]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ``ids``, each up to its place in ``ends``; bytes that form no character are replaced."""
        octets = self.octets[_stretches(self.octet_starts, ids)].tobytes()
        stops = np.cumsum([0, *np.diff(self.octet_starts)[ids]])[ends].tolist()
        return [octets[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip([0, *stops], stops)]

    def gives_back(self, texts: Sequence[str | None], encoded: Sequence[np.ndarray]) -> list[bool]:
        """Whether each text is what its pieces decode to."""
        decoded = self.decode(np.concatenate(encoded), np.cumsum(list(map(len, encoded))))
        return [(text or "") == again for text, again in zip(texts, decoded)]


def _stretches(starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions ``starts[i]`` up to ``starts[i + 1]`` for each ``i`` in ``chosen``, one after the other."""
    size = starts[chosen + 1] - starts[chosen]
    shift = np.repeat(starts[chosen] - np.cumsum(size) + size, size)
    return shift + np.arange(len(shift))


def load_pieces(model_file: str) -> PieceTable:
    """The pieces of a model file; a vocabulary has a fixed size, so tasks carry it along."""
    return PieceTable.load(sentencepiece.SentencePieceProcessor(model_file=model_file))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of ``text``, and ``exact``.

    The pieces stand for the whole text, white space included. ``exact`` tells
    whether decoding them gives the text back, which only fails for characters
    the model cannot write. A null text has null pieces and is exact, an empty
    one has none. Input columns of these names are replaced.
    """
    kept = docs.drop("pieces", "exact")
    table, at = load_pieces(model_file), kept.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, TEXTS_AT_ONCE):
            texts = batch.column(at).to_pylist()
            encoded = table.encode(texts)
            exact = [same for start in range(0, len(texts), TEXTS_DECODED_AT_ONCE) for same in table.gives_back(
                texts[start:start + TEXTS_DECODED_AT_ONCE], encoded[start:start + TEXTS_DECODED_AT_ONCE])]
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(encoded).astype(np.int32)), mask=batch.column(at).is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces, pa.array(exact, pa.bool_())],
                                             names=[*batch.schema.names, "pieces", "exact"])

    return map_arrow(kept, task, StructType([
        *kept.schema, StructField("pieces", ArrayType(IntegerType())), StructField("exact", BooleanType())]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``pieces``; null pieces give null."""
    kept = encoded.drop("decoded")
    table, at = load_pieces(model_file), kept.columns.index("pieces")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, TEXTS_DECODED_AT_ONCE):
            lists = batch.column(at)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            texts = table.decode(lists.flatten().to_numpy(), ends)
            texts = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts],
                                             names=[*batch.schema.names, "decoded"])

    return map_arrow(kept, task, StructType([*kept.schema, StructField("decoded", StringType())]))
