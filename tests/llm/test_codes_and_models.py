"""Vector codes, token alignment and text scores against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from blotter.llm import alignment, grid_codes, pitman_yor, tallies
from blotter.llm.queries import tokenizer_file

VECTORS = "vec_id long, embedding array<double>, codes string, whole string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks with every distance measured."""
    bounds = np.cumsum([0, *(len(p) for p in np.array_split(np.arange(vectors.shape[1]), parts))])
    books, codes, error = [], [], np.zeros(len(vectors), int)
    for a, b in zip(bounds, bounds[1:]):
        part = vectors[:, a:b]
        book = part[:entries].copy()
        for number in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            if number < rounds:
                for entry in set(nearest.tolist()):
                    book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        books.append(book)
        codes.append(nearest)
        error += distance.min(axis=1)
    return np.stack(codes, axis=1), error, books


@pytest.mark.parametrize("length, clustered", [(8, True), (10, False), (3, True)])
def test_vector_codes(spark, length, clustered):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(6, length))
    vectors = centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, length)) * (0.02 if clustered else 1)
    vectors[50:60] = vectors[40]
    vectors[7] = 0
    rows = [(int(i), list(map(float, v)), "x", "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x", "x"), (901, [1.0] * (length - 1) + [None], "x", "x"), (902, [math.inf] * length, "x", "x"),
           (903, [math.nan] * length, "x", "x"), (904, [1.0], "x", "x"), (905, [], "x", "x")]
    coded, books = grid_codes.compress(spark.createDataFrame(rows + odd, VECTORS).repartition(3), entries=20)
    found = {r["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()}
    codes, error, expected = plain_codes(np.floor(vectors * 1024).astype(int), 4, 20, 4)
    assert found == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), error.tolist()))}
    assert grid_codes.codebooks_digest(books) == grid_codes.codebooks_digest(expected)


def test_vector_codes_of_nothing(spark):
    coded, books = grid_codes.compress(spark.createDataFrame([(1, None, "x", "x")], VECTORS))
    assert coded.count() == 0 and len(books) == 4 and grid_codes.codebooks_digest(books) == hashlib.sha256(b"").hexdigest()


def plain_alignment(text, a, b):
    """Groups of ids whose tokens end together, walking over the bytes; None if a tokenizer changes the text."""
    octets, whole = alignment.byte_alphabet(), (" " + text).encode()
    sides = []
    for ids, written in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(octets[c] for c in a.id_to_token(i))),
                         (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                          else b.id_to_piece(i).replace("▁", " ").encode())):
        tokens = [written(i) for i in ids]
        if b"".join(tokens) != whole:
            return None
        sides.append(list(zip(ids, np.cumsum(list(map(len, tokens))).tolist())))
    groups, start = [], 0
    for end in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        groups.append(tuple([i for i, e in side if start < e <= end] for side in sides))
        start = end
    return groups


def test_alignment_equals_plain_version(spark):
    words = ["the", "unbelievable", "naïve", "Ωmega", "x" * 50, "it's", "don't.", "3,141", "<|endoftext|>", "<s>", "日本語", "🙂"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    texts += ["a  b", " lead", "trail ", "\n", " ", "tab\tand\r\nline\n\nend", "a▁b", "a ▁ b", "no break", "nul\x00", texts[0], texts[0],
              " ".join(words * 40)]
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rows = [*enumerate(texts), (900, None), (901, ""), (3, texts[3])]
    groups = [plain_alignment(text, a, b) if text else None for _, text in rows]
    links = [[(x, y) for g in found or [] for x in g[0] for y in g[1]] for found in groups]
    docs = collections.Counter(pair for found in links for pair in set(found))
    most = collections.Counter()
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    expected = []
    for (doc, _), found, pairs in zip(rows, groups, links):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found or [])
        expected.append((doc, "kept", sum(len(x) for x, _ in found or []), sum(len(y) for _, y in found or []), len(found or []),
                         len(pairs), sum(docs[p] == most[p[0]] for p in pairs), sum(docs[p] for p in pairs),
                         hashlib.sha256(written.encode()).hexdigest() if found else ""))
    table = spark.createDataFrame([(doc, text, "kept", "x") for doc, text in rows], "doc_id long, text string, digest string, n_a string")
    got = alignment.align(table, *files).drop("text").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_alignment_of_nothing(spark):
    table = spark.createDataFrame([(1, None)], "doc_id long, text string")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert [r["n_a"] for r in alignment.align(table, *files).collect()] == [0]
    assert alignment.align(table.limit(0), *files).count() == 0


def test_table_weights_count_all_seatings():
    """Each weight is the sum over all ways to seat customers one by one."""
    discount = 0.3
    weights = collections.Counter({(1,): 1.0})
    for customers in range(2, 7):
        more = collections.Counter()
        for tables, weight in weights.items():
            for at, size in enumerate(tables):
                more[tables[:at] + (size + 1,) + tables[at + 1:]] += weight * (size - discount)
            more[tables + (1,)] += weight
        weights = more
        for t in range(1, customers + 1):
            total = sum(w for tables, w in weights.items() if len(tables) == t)
            assert np.exp(pitman_yor.table_weights(discount, 6)[customers, t]) == pytest.approx(total)


def test_text_scores(spark):
    rng = random.Random(2)
    follow = {w: rng.sample([f"{a}{b}" for a in "bcdfg" for b in "aeiou"], 3) for w in [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]}

    def sentence(n):
        words = [rng.choice(list(follow))]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [sentence(rng.randint(1, 60)) for _ in range(300)] + ["Ba BA ba", "", None, " \t", "never seen words", "ba " * 20_000, "Éa éa"]
    table = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, score string, word string")
    learned = F.col("doc_id") % 3 != 0
    found = {r["doc_id"]: r for r in pitman_yor.score(table, learned).collect()}
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        row = found[i]
        assert (row["learned"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (i % 3 != 0, len(t), sum(w in counts for w in t), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t))
        assert row["score"] < 0
    held = [found[i] for i in range(0, 300, 3)]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_probabilities_add_up(spark):
    """In each context, all words and the place for unseen ones share a probability of 1."""
    words = [(w, [(c, (w * c) % 4 * w) for c in range(5)]) for w in range(1, 30) if w % 4]

    def table(words):
        return spark.createDataFrame([([w for w, _ in words], [len(c) for _, c in words], [c for _, cs in words for c, _ in cs],
                                       [n for _, cs in words for _, n in cs])], tallies.ITEM_COLUMNS)

    seating, totals, _, _ = pitman_yor.fit(table(words))
    unseen = table([(99, [(c, 0) for c in range(5)])])
    total = collections.Counter()
    for r in pitman_yor.log_probabilities(table(words).union(unseen), seating, totals).collect():
        for context, score in zip(r["contexts"], r["scores"]):
            total[context] += 10 ** score
    assert all(total[c] == pytest.approx(1) for c in range(1, 5))


@pytest.mark.parametrize("fan_in", [2, 3, 100])
def test_merged_items_go_back_to_their_blocks(spark, fan_in):
    rng = random.Random(fan_in)
    blocks = [{(rng.randrange(-20, 20), rng.randrange(4)): rng.randrange(5) for _ in range(rng.randrange(1, 60))} for _ in range(7)]
    batches = []
    for number, block in enumerate(blocks):
        keys = sorted(block)
        listed = pa.RecordBatch.from_pylist(
            [{"block": number, "items": [0], "times": [1], "first_keys": None, "second_keys": None, "counts": None},
             {"block": number, "items": None, "times": None, "first_keys": [w for w, _ in keys],
              "second_keys": [c for _, c in keys], "counts": [block[k] for k in keys]}],
            pa.schema([("block", pa.int64()), ("items", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
                       ("first_keys", pa.list_(pa.int64())), ("second_keys", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))
        batches += tallies.in_buckets(listed, 3).to_pylist()
    names = [field.split()[0] for field in tallies.BLOCK_COLUMNS.split(", ")]
    table = spark.createDataFrame([tuple(row[n] for n in names) for row in batches], tallies.BLOCK_COLUMNS)
    levels = tallies.merge(table, fan_in)
    assert len(levels) == {2: 3, 3: 2, 100: 1}[fan_in]
    total = sum((collections.Counter(b) for b in blocks), collections.Counter())
    # Each item's corpus-wide count stands in for an answer.
    answered = levels[-1].withColumn("seen", F.col("counts")).withColumn("scores", F.col("counts").cast("array<float>"))
    answers = {(r["source"], r["bucket"]): r["seen"] for r in tallies.hand_down(answered, levels).collect()}
    rows = [r for r in batches if r["bucket"] is not None]
    assert len(answers) == len(rows)
    for row in rows:
        items = zip(np.repeat(row["words"], row["sizes"]).tolist(), row["contexts"])
        assert answers[row["block"], row["bucket"]] == [total[item] for item in items]


def test_text_scores_without_anything_to_learn(spark):
    table = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {r["base_score"] for r in pitman_yor.score(table, F.lit(False)).collect()} == {0.0}
    assert pitman_yor.score(table.limit(0), F.lit(True)).count() == 0
