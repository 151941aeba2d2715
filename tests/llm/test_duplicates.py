"""Exact copies, near copies and repeated passages, each against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from blotter.llm import digest_index, repeated_spans, simhash
from blotter.operators.components import connected_components

SCHEMA = "doc_id long, text string, kept string, digest string, print string, place string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented word salad with copies, near copies, shared passages, nulls, blanks and one very long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [rng.choices(words, k=rng.choice([3, 19, 20, 21, 200])) for _ in range(40)]
    texts += [t[:50] + passage + t[50:] for t in texts[:15]] + texts[:5] * 3
    texts += [t[:-1] + ["changed"] for t in texts if len(t) > 100][:8]
    texts += [["again"] * 90, passage[:20], passage[1:] + passage, rng.choices(words, k=30_000), ["word", "pair"] * 40]
    rows = [(i, "  ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \n\t"), (903, None)]
    rng.shuffle(rows)
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA).cache()


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_exact_copies_keep_the_largest_id(spark, docs):
    rows = rows_of(docs)
    groups = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    expected = {(doc, max(same), len(same), doc == max(same), hashlib.sha256(text.encode()).hexdigest())
                for text, same in groups.items() for doc in same}
    assert set(map(tuple, digest_index.deduplicate(docs, digest_index.open_index(spark)).collect())) == expected


def test_index_remembers_earlier_loads(spark):
    index = digest_index.open_index(spark, buckets=3)
    first = spark.createDataFrame([(5, "a"), (4, "a"), (None, "n"), (None, "n")], "doc_id long, text string")
    second = spark.createDataFrame([(9, "a"), (8, "b"), (7, "b"), (7, "b"), (8, "b")], "doc_id long, text string")
    assert sorted(r["text"] for r in digest_index.first_copies(first, index).collect()) == ["a", "n"]
    decisions = digest_index.deduplicate(second, index).collect()
    assert {(r["doc_id"], r["keep_id"]) for r in decisions} == {(9, 5), (8, 8), (7, 8)}
    assert [r["doc_id"] for r in decisions if r["kept"]] == [8]
    assert digest_index.first_copies(second, index).count() == 0
    assert spark.table(index).count() == 3


def test_first_copies_keeps_columns(spark, docs):
    kept = digest_index.first_copies(docs, digest_index.open_index(spark))
    assert kept.columns == docs.columns
    assert kept.count() == len({text or "" for _, text in rows_of(docs)})


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    import xxhash
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs):
    rows = rows_of(docs)
    prints = {doc: plain_fingerprint(text) for doc, text in rows}
    group = {doc: doc for doc in prints}
    for _ in range(len(rows)):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
        if all(group[group[a]] == group[a] for a in group):
            break
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        doc: (f"{prints[doc]:016x}", group[doc]) for doc in prints}


def test_links_cross_shards(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = centres ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ np.uint64(4)
    prints = np.unique(np.concatenate([centres, near])).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in prints], "print long")
    links = connected_components(simhash.print_links(frame, max_bits=2, shard_size=40)).collect()
    root = {int(p): int(p) for p in prints} | {r["node"]: r["root"] for r in links}
    close = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 2
    expected = prints.copy()
    for _ in range(20):
        expected = np.array([expected[row].min() for row in close])
    assert [root[int(p)] for p in prints] == expected.tolist()
    assert len(set(root.values())) < len(prints)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (5, None)], "u long, v long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


def plain_removal(rows, window):
    seen, result = {}, {}
    for doc, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        result[doc] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return result


def test_repeated_passages_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWDED_PATHS", 5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeated_spans.remove_repeats(docs).collect()}
    assert found == plain_removal(rows_of(docs), 20)
    assert sum(removed > 0 for _, removed, _ in found.values()) > 20


def test_documents_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (3, text), (3, text), (None, "short"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    removed = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in repeated_spans.remove_repeats(frame).collect())
    assert removed == [("3", 30, 30), ("3", 30, 30), ("None", 0, 0), ("None", 1, 0), ("None", 30, 0)]
    assert {r["component_id"] for r in simhash.near_duplicates(frame).collect() if r["doc_id"]} == {3}


def test_no_documents(spark, docs):
    none = docs.limit(0)
    assert digest_index.deduplicate(none, digest_index.open_index(spark)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0


def test_index_keeps_its_buckets(spark, tmp_path):
    folder = str(tmp_path / "index")
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    assert digest_index.first_copies(texts, digest_index.open_index(spark, folder, buckets=4)).count() == 200
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        assert digest_index.first_copies(texts, digest_index.open_index(spark, folder)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with pytest.raises(ValueError):
        digest_index.open_index(spark, folder, buckets=3)


def test_repeated_load_keeps_its_texts(spark):
    index = digest_index.open_index(spark)
    texts = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, text string")
    for _ in range(2):
        assert {r["doc_id"] for r in digest_index.first_copies(texts, index, load="monday").collect()} == {2, 3}
    assert digest_index.first_copies(texts, index, load="tuesday").count() == 0
