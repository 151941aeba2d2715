"""Token counts that follow edits without encoding whole texts again.

A tokenizer first splits a text into pre-tokens and encodes each on its own,
so a text's count is the sum over its pre-tokens. Each document keeps a segment
tree over blocks of pre-tokens, with the characters and tokens below every
node. An edit descends the tree to the block it touches, encodes from there
until the new pre-tokens fall back in step with an old block, and updates the
sums on the way up.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from blotter.llm.batches import map_arrow

#: How the byte-level vocabularies split text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token's end that can decide where it ends.
LOOKAHEAD = 2
BLOCK_PRETOKENS = 64
#: A block that edits have made this many times too large is split by building the tree anew.
OVERFULL = 8


class PretokenCounts(dict):
    """Tokens per distinct pre-token, encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT)

    def __missing__(self, pretoken: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        count = self[pretoken] = len(self.encoding.encode_ordinary(pretoken))
        return count


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank per line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenTree:
    """A text and the segment tree over its blocks of pre-tokens.

    ``chars[i]`` and ``tokens[i]`` are the sums below node ``i``; its children
    are ``2 i`` and ``2 i + 1``, the root is 1, and the second half are blocks.
    """

    def __init__(self, text: str, counts: PretokenCounts, chars: np.ndarray | None = None, tokens: np.ndarray | None = None):
        self.text, self.counts, self.encoded_chars = text, counts, 0
        if chars is None:
            self._build()
        else:
            self.chars, self.tokens = chars, tokens

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _build(self) -> None:
        pretokens = self.counts.split.findall(self.text)
        sizes = np.array([[len(p), self.counts[p]] for p in pretokens] or [[0, 0]], np.int64)
        blocks = np.add.reduceat(sizes, np.arange(0, len(sizes), BLOCK_PRETOKENS))
        width = 1 << (len(blocks) - 1).bit_length()
        tree = np.zeros((2 * width, 2), np.int64)
        tree[width:width + len(blocks)] = blocks
        while width > 1:
            width //= 2
            tree[width:2 * width] = tree[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)
        self.chars, self.tokens = tree[:, 0].copy(), tree[:, 1].copy()
        self.encoded_chars += len(self.text)

    def _block_at(self, position: int) -> tuple[int, int]:
        """The block that holds a character, and where the block starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set_block(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters at ``start`` by ``inserted``."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(removed, 0), len(self.text))
        shift = len(inserted) - (stop - start)
        first, begin = self._block_at(max(0, start - LOOKAHEAD))
        self.text = self.text[:start] + inserted + self.text[stop:]
        block, edge = first, begin + int(self.chars[first])
        tokens, end, pretokens = 0, begin, 0
        for match in self.counts.split.finditer(self.text, begin):
            tokens, end, pretokens = tokens + self.counts[match[0]], match.end(), pretokens + 1
            while block + 1 < len(self.chars) and (edge < stop or edge + shift < end):
                block += 1
                edge += int(self.chars[block])
            if edge >= stop and edge + shift == end:
                break
        else:
            block = len(self.chars) - 1
        self.encoded_chars += end - begin
        for emptied in range(first + 1, block + 1):
            if self.chars[emptied]:
                self._set_block(emptied, 0, 0)
        self._set_block(first, end - begin, tokens)
        if pretokens > OVERFULL * BLOCK_PRETOKENS:
            self._build()


TREE = StructType([StructField("chars", ArrayType(LongType())), StructField("tokens", ArrayType(LongType()))])


def _with_trees(docs: DataFrame, ranks_file: str, added: list[StructField],
                visit: Callable[[dict, PretokenCounts], tuple]) -> DataFrame:
    """``docs`` with new columns; ``visit(row, counts)`` gives their values as a tuple."""
    ranks = read_ranks(ranks_file)
    names = [field.name for field in added]
    kept = docs.drop(*names)
    old_names = kept.columns
    used = [c for c in ("text", "token_tree", "edits") if c in docs.columns]
    types = pa.schema([(f.name, _ARROW[f.dataType.typeName()]) for f in added])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PretokenCounts(ranks)
        for batch in batches:
            rows = zip(*(batch[c] for c in used))
            values = list(zip(*(visit(dict(zip(used, row)), counts) for row in rows)))
            columns = [pa.array(v, t) for v, t in zip(values, types.types)]
            yield pa.RecordBatch.from_arrays([batch[c] for c in old_names] + columns, names=old_names + names)

    return map_arrow(docs, task, StructType([*kept.schema, *added]))


_ARROW = {"struct": pa.struct([("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))]),
          "long": pa.int64(), "string": pa.string()}


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``token_tree`` and ``n_tokens``; a null text counts as empty."""

    def visit(row: dict, counts: PretokenCounts) -> tuple:
        tree = TokenTree(row["text"].as_py() or "", counts)
        return {"chars": tree.chars, "tokens": tree.tokens}, tree.total

    return _with_trees(docs, ranks_file, [StructField("token_tree", TREE), StructField("n_tokens", LongType())], visit)


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """Edit the texts of :func:`count_tokens` and bring their counts up to date.

    ``edits`` is an array of ``(start, removed, inserted)`` per document, in
    the order they happen; places are characters of the text as it then is,
    and those outside it are moved to its ends. Null edits change nothing, and
    null parts count as zero or empty. Returns the same columns with the new
    ``text``, ``token_tree`` and ``n_tokens``, and ``encoded_chars``, the
    number of characters that had to be encoded again.
    """

    def visit(row: dict, counts: PretokenCounts) -> tuple:
        old = row["token_tree"]
        tree = TokenTree(row["text"].as_py() or "", counts,
                         *(np.array(old[part].values.to_numpy()) for part in ("chars", "tokens")))
        for edit in row["edits"].as_py() or ():
            if edit:
                tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
        return tree.text, {"chars": tree.chars, "tokens": tree.tokens}, tree.total, tree.encoded_chars

    return _with_trees(counted, ranks_file, [
        StructField("text", StringType()), StructField("token_tree", TREE), StructField("n_tokens", LongType()),
        StructField("encoded_chars", LongType())], visit)
