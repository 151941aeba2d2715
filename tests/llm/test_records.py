"""Nearest vectors, revisits, preference pairs and token trees on small made-up rows."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from blotter.llm import preferences, prefix_forest, revisits, token_trees
from blotter.llm.queries import tokenizer_file


def test_nearest_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1200, 16))
    vectors[300:700] = vectors[300]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = prefix_forest.nearest(frame, frame.where("vec_id % 20 = 0"), k=20, cell_rows=500).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(by_query) == list(range(0, 1200, 20)) and {len(v) for v in by_query.values()} == {20}
    hits = 0
    for query, ids in by_query.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:20]
        hits += len(set(best) & set(ids))
        assert ids == sorted(ids, key=lambda i: (-scores[i], i))
    assert hits >= 0.9 * 20 * len(by_query)
    few = frame.where("vec_id < 5")
    assert prefix_forest.nearest(few, few).count() == 20
    assert prefix_forest.nearest(frame.limit(0), frame).count() == 0


CAPTURES = ("record_id long, url string, captured_at timestamp, record_type string, headers map<string,string>, "
            "body_digest string, page string")


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: datetime.datetime(2024, 1, day, hour)
    rows = [
        (1, "http://A.example:80/p?q#f", at(1), "response", {"ETag": '"1"', "Content-Length": "9", "X": "old"}, "d1"),
        (2, "https://a.example/p?q", at(3), "response", {"etag": '"2"'}, "d2"),
        (3, "https://a.example/p?q", at(2), "revisit", {"ETAG": 'W/"1"', "content-length": "0", "x": "new", "Y": "y"}, None),
        (4, "https://a.example/p?q", at(3, 5), "revisit", {"etag": '"1"'}, None),
        (5, "https://a.example/p?q", at(3), "revisit", None, None),
        (6, "https://a.example/other", at(9), "revisit", {}, None),
        (7, None, at(9), "revisit", {"etag": '"1"'}, None),
        (8, "https://a.example/p?q", None, "revisit", None, None),
        (5, "https://a.example/p?q", at(3), "revisit", None, None),
    ]
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame([(*r, "x") for r in rows], CAPTURES)).collect()}
    assert {i: (r["response_id"], r["outcome"]) for i, r in found.items()} == {
        3: (1, "resolved"), 4: (2, "changed"), 5: (1, "resolved"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    assert found[3]["headers"] == {"etag": 'W/"1"', "content-length": "9", "x": "new", "y": "y"}
    assert (found[3]["body_digest"], found[4]["headers"]) == ("d1", None)
    assert revisits.resolve_revisits(spark.createDataFrame([], CAPTURES)).count() == 0


def test_preference_pairs(spark):
    """The conversations are made up."""
    schema = "pair_id long, turn int, role string, text string, prompt string"
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", None), (2, 0, "user", "same"), (None, 0, "user", "x"), (3, 0, None, "one side")]
    bad = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "same")]
    frames = [spark.createDataFrame([(*r, "x") for r in rows], schema) for rows in (good, bad)]
    found = {r["pair_id"]: r for r in preferences.format_preferences(*frames).collect()}
    assert sorted(found) == [1, 2, 3]
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in found[1]["chosen"]] == [("<|assistant|>\n", False), ("yes<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)]
    assert [tuple(p) for p in found[1]["rejected"]] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert (found[2]["prompt_turns"], found[2]["chosen"], found[2]["rejected"]) == (1, [], [])
    assert (found[3]["prompt"], len(found[3]["chosen"]), found[3]["rejected"]) == ("", 2, [])
    assert preferences.format_preferences(frames[0].limit(0), frames[1].limit(0)).count() == 0


@pytest.fixture(scope="module")
def counts():
    return token_trees.PretokenCounts(token_trees.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def test_edited_trees_match_full_counts(counts):
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "'", "'ll", "re", "12", "!", "é", "word ", "日本", " the", "l"]
    for _ in range(150):
        text = "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 300, 3000])))
        tree = token_trees.TokenTree(text, counts)
        for _ in range(10):
            start, removed = rng.randint(-1, len(text) + 1), rng.choice([0, 1, 5, 200])
            inserted = "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 400])))
            tree.edit(start, removed, inserted)
            start = min(max(start, 0), len(text))
            text = text[:start] + inserted + text[start + removed:]
            assert (tree.text, tree.total) == (text, len(counts.encoding.encode_ordinary(text)))


def test_edits_encode_only_what_they_touch(spark, counts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    text = "some words " * 20_000
    edits = [(100_000, 3, "new"), None, (None, None, None)]
    rows = [(1, text, edits, "x"), (2, None, [(5, 5, "from nothing")], "x"), (3, "untouched", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>, n_tokens string")
    found = {r["doc_id"]: r for r in token_trees.apply_edits(token_trees.count_tokens(docs, ranks), ranks).collect()}
    for r in found.values():
        assert r["n_tokens"] == len(counts.encoding.encode_ordinary(r["text"]))
    assert found[1]["encoded_chars"] < 2_000 and found[2]["text"] == "from nothing" and found[3]["encoded_chars"] == 0
    assert token_trees.count_tokens(docs.limit(0), ranks).count() == 0
