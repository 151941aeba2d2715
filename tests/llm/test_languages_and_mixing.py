"""Language labels, piece encoding and source mixing on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest

from blotter.llm import codeswitch, mixing, pieces
from blotter.llm.queries import PIECE_MODEL, tokenizer_file

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "lich"], "cc": ["eau", "oi", "ment", "que"]}


def sentence(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented languages made of syllables."""
    rng = random.Random(3)
    return spark.createDataFrame([(i, sentence(rng, lang, 40), lang, "x") for i in range(60) for lang in [sorted(SYLLABLES)[i % 3]]],
                                 "doc_id long, text string, lang string, score string")


def test_languages_of_unseen_and_switching_texts(spark, labelled):
    rng = random.Random(4)
    texts = {i: sentence(rng, sorted(SYLLABLES)[i % 3], 30) for i in range(30)}
    texts |= {100: sentence(rng, "aa", 90) + " " + sentence(rng, "bb", 30), 101: None, 102: "", 103: "12 ² --", 104: sentence(rng, "cc", 5_000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in codeswitch.identify_languages(docs, labelled).collect()}
    assert all(found[i]["lang_pred"] == sorted(SYLLABLES)[i % 3] for i in range(30))
    assert found[100]["lang_pred"] == "aa" and found[100]["score"] == pytest.approx(0.75, abs=0.05)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (101, 102, 103)] == [("und", 0.0)] * 3
    assert found[104]["lang_pred"] == "cc"


def test_nothing_to_learn_from(labelled):
    found = codeswitch.identify_languages(labelled, labelled.limit(0)).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)} and len(found) == 60
    assert codeswitch.identify_languages(labelled.limit(0), labelled).count() == 0


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    held = codeswitch.held_out(docs["doc_id"])
    found = codeswitch.identify_languages(docs.where(held), docs.where(~held)).where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


ODD_TEXTS = ["", " ", "  two  blanks ", "line\n\nbreaks\tand tabs", "日本語 é́ 😀 ﷽", "\x00 zero", "x" * 500, "plain words again and again", None]


def test_pieces_give_the_text_back(spark, small_dir):
    model = tokenizer_file(PIECE_MODEL)
    docs = spark.createDataFrame([(t, 1) for t in ODD_TEXTS], "text string, pieces int").select("text", "pieces").unionByName(
        spark.read.parquet(os.path.join(small_dir, "documents.parquet")).selectExpr("text", "1 as pieces"))
    rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert all(r["decoded"] == r["text"] and r["exact"] for r in rows) and len(rows) > 200
    assert {r["text"]: r["pieces"] for r in rows}[None] is None
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_pieces_match_the_unigram_encoder(spark, small_dir):
    """The library, given the same scores as a unigram model, finds the same best sums."""
    sentencepiece = pytest.importorskip("sentencepiece")
    protocol = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    path = tokenizer_file(PIECE_MODEL)
    merges = sentencepiece.SentencePieceProcessor(model_file=path)
    model = protocol.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for i, score in enumerate(pieces.piece_scores(merges, range(len(model.pieces)))):
        model.pieces[i].score = score
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    table = pieces.load_pieces(path)
    score = dict(zip(table.ids.tolist(), table.scores.tolist()))
    total = lambda ids: sum(score.get(int(i), table.unknown_score) for i in ids)  # of one text
    words = {w for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect() for w in r["text"].split()}
    words = [w for w in sorted(words) if all(c in "abcdefghijklmnopqrstuvwxyz.," for c in w)]
    for own, other in zip(table.encode(words), unigram.encode(words)):
        assert total(own) == pytest.approx(total(other), abs=1e-4)


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("b", 1000), ("a", 10), (None, 500), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a may take 30 of the 1510 words and c none; b weighs 2 and the unnamed source 5.
    assert found == pytest.approx({"a": 30.0, "c": 0.0, "b": 1480 * 2 / 7, None: 1480 * 5 / 7})


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["hot", "hot", "hot", "cold", "rare", None]), 1) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(5000, None, "cold", 1)], "doc_id long, text string, source string, size int")
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == 1501
    assert sum(r["size"] * r["copies"] for r in mixed) <= sum(r["size"] for r in mixed)
    for source in ("hot", "cold", "rare", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 60
        assert max(r["copies"] for r in own) <= 3
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    assert sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, mixed), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0
