"""Align the tokens of two tokenizers and count which of their ids stand for the same text.

Equal texts are brought together by a shuffle on the full text, and each
distinct text is tokenised and aligned once; the counts take its number of
copies into account. Where tokens of both tokenizers end at the same byte, a
group of tokens ends, and all tokens of a group are linked.

Neither tokenizer lets a token reach from one word into the next, so a task
aligns each distinct word once and remembers it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import Numbering, map_arrow, smaller
from blotter.llm.blocks import BLOCK_COLUMNS, BlockBuilder, block_items, sums_over_items
from blotter.llm.pieces import SPACE, _stretches
from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet

#: Texts aligned together, and characters of words that a task remembers.
TEXTS_AT_ONCE = 500
CHARS_REMEMBERED = 4_000_000

#: Where a word ends and the next begins: before a single space between two other characters.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
SPACES = re.compile(r"\s\s")

MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def split_words(text: str) -> list[str]:
    """The words of ``text`` without the space before each; longer white space stays inside a word."""
    if SPACES.search(text) or text[0].isspace() or text[-1].isspace():
        return [word[1:] for word in WORD_START.split(" " + text)]
    return text.split(" ")


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned words, numbered as they come. ``a`` is a byte-level tokenizer, ``b`` a SentencePiece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        octets = byte_alphabet()
        vocabulary = self.a.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():
            # A special token is never found in a text, and is written as it is.
            self.a_sizes[at] = len(token) if all(c in octets for c in token) else len(token.encode())
        self.b_octets = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                         else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                         else self.b.id_to_piece(i).replace(SPACE, " ").encode()
                         for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self.b_octets)))
        self.pairs = Numbering()
        self.forget()

    def forget(self) -> None:
        """Start over with no words and no pairs."""
        self.words = Numbering()
        self.chars = 0
        self.sizes = np.zeros((0, 4), np.int64)
        self.exact = np.zeros(0, bool)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.link_starts = np.zeros(1, np.int64)

    def learn(self) -> None:
        """Align the words numbered since the last call."""
        new = list(self.words)[len(self.groups):]
        if not new:
            return
        self.chars += sum(map(len, new))
        a_ids = [e.ids for e in self.a.encode_batch_fast([" " + word for word in new], add_special_tokens=False)]
        b_ids = self.b.encode(new, num_threads=1) if new else []
        octets = [b" " + word.encode() for word in new]
        exact = np.array([b"".join(map(self.b_octets.__getitem__, ids)) == o and self.a_sizes[a].sum() == len(o)
                          for a, ids, o in zip(a_ids, b_ids, octets)])
        # Words that do not come back byte for byte have no tokens.
        a_ids = [ids if ok else [] for ids, ok in zip(a_ids, exact)]
        b_ids = [ids if ok else [] for ids, ok in zip(b_ids, exact)]
        a, b = (np.array([i for ids in x for i in ids], np.int64) for x in (a_ids, b_ids))
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_end, b_end)
        a_stop, b_stop = np.searchsorted(a_end, ends, "right"), np.searchsorted(b_end, ends, "right")
        a_start, b_start = np.r_[0, a_stop][:-1], np.r_[0, b_stop][:-1]
        word_stop = np.searchsorted(ends, np.cumsum(np.where(exact, list(map(len, octets)), 0)), "right")
        word_start = np.r_[0, word_stop][:-1]

        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        written = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:l]) for i, j, k, l in
                   zip(a_start.tolist(), a_stop.tolist(), b_start.tolist(), b_stop.tolist())]
        self.groups += [";".join(written[i:j]) for i, j in zip(word_start.tolist(), word_stop.tolist())]

        # All links of a group: every A token meets the group's B tokens.
        wide = b_stop - b_start
        per_a = np.repeat(wide, a_stop - a_start)
        from_b = np.repeat(b_start, a_stop - a_start)
        at_b = np.repeat(from_b - np.cumsum(per_a) + per_a, per_a) + np.arange(per_a.sum())
        codes = (np.repeat(a, per_a) << 32) | b[at_b]
        links = (a_stop - a_start) * wide
        total = np.r_[0, np.cumsum(links)]
        n_links = total[word_stop] - total[word_start]
        self.links = np.concatenate([self.links, codes])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(n_links)])
        self.sizes = np.concatenate([self.sizes, np.column_stack(
            [list(map(len, a_ids)), list(map(len, b_ids)), word_stop - word_start, n_links]).astype(np.int64)])
        self.exact = np.concatenate([self.exact, exact])


def _align(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(byte_level, pieces)
    fields = [pa.field("digest", pa.binary()), *(pa.field(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
              pa.field("groups_sha256", pa.string())]
    block = BlockBuilder(fields, lambda codes: (codes >> 32, codes & 0xFFFFFFFF))
    for batch in smaller(batches, TEXTS_AT_ONCE):
        texts = batch.column(0).to_pylist()
        words = [aligner.words.of(split_words(text)) for text in texts]
        aligner.learn()
        kept = [i for i, found in enumerate(words) if aligner.exact[found].all()]
        if kept:
            words = [words[i] for i in kept]
            document = np.repeat(np.arange(len(kept)), list(map(len, words)))
            word = np.concatenate(words)
            starts = np.searchsorted(document, np.arange(len(kept)))
            sizes = np.add.reduceat(aligner.sizes[word], starts)
            digests = [hashlib.sha256(texts[i].encode()).digest() for i in kept]
            groups = [hashlib.sha256(";".join(map(aligner.groups.__getitem__, found.tolist())).encode()).hexdigest()
                      for found in words]
            # A word that a text repeats is written out once.
            once, times = np.unique(document * len(aligner.groups) + word, return_counts=True)
            document, word = np.divmod(once, len(aligner.groups))
            links = aligner.link_starts[word + 1] - aligner.link_starts[word]
            block.add([pa.array(digests, pa.binary()), *(pa.array(sizes[:, i]) for i in range(4)), pa.array(groups)],
                      np.repeat(document, links), aligner.links[_stretches(aligner.link_starts, word)],
                      np.repeat(times, links), batch.column(1).to_numpy()[kept])
        if aligner.chars > CHARS_REMEMBERED:
            aligner.forget()
        if block.full:
            yield block.finish()
    if (last := block.finish()) is not None:
        yield last


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Add what two tokenizers make of ``text``, and how common its pairs of linked ids are.

    ``byte_level_file`` is a byte-level tokenizer (A), given the text after a
    space; ``piece_file`` a SentencePiece model (B), which puts the space there
    itself. New columns: ``n_a, n_b`` (tokens), ``n_groups, n_links``,
    ``n_best`` (links whose pair is held by as many documents as any pair with
    the same A id), ``count_sum`` (over links, the number of documents that
    hold the pair) and ``groups_sha256`` (of the groups' ids in order). They
    replace input columns of the same name.

    Texts that are null or empty, or that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty string.
    """
    spark: SparkSession = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        byte_level, pieces = a.read(), b.read()
    texts = docs.where("text <> ''").groupBy("text").count()
    blocks = spark.read.parquet(write_parquet(
        map_arrow(texts, lambda batches: _align(batches, byte_level, pieces), f"{MEASURES}, {BLOCK_COLUMNS}"),
        new_run_folder(spark, "aligned_texts")))

    held = block_items(blocks)
    pairs = held.groupBy("first_key", "second_key").agg(F.sum("n").alias("docs"))
    pairs = spark.read.parquet(write_parquet(pairs, new_run_folder(spark, "linked_pairs")))
    most = pairs.groupBy("first_key").agg(F.max("docs").alias("most"))
    rated = pairs.join(most, "first_key").select(
        "first_key", "second_key", F.col("docs").alias("count_sum"), (F.col("docs") == F.col("most")).cast("long").alias("n_best"))
    values = held.join(rated, ["first_key", "second_key"])
    measured = sums_over_items(blocks, MEASURES, values, ["n_best", "count_sum"])

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = [docs[c] for c in docs.columns if c not in [*numbers, "groups_sha256"]]
    return docs.join(measured, F.unhex(F.sha2(docs["text"], 256)) == measured["digest"], "left").select(
        *kept, *(F.coalesce(measured[n], F.lit(0)).cast("long").alias(n) for n in numbers),
        F.coalesce(measured["groups_sha256"], F.lit("")).alias("groups_sha256"))
