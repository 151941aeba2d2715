"""The corpus pipeline and each of its stages, on small made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import simhash

#: Names that the operators use for their own columns.
CLASHING = ["kept_id", "text_sha256", "kept_row", "cut_source", "last", "size", "target", "copies", "copy", "lang_pred",
            "score", "row", "own", "others", "key"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def documents(spark):
    """Invented texts in two made-up languages: exact and near copies, nulls, blanks, ties and a very long text."""
    rng = random.Random(3)
    words = {"aa": [a + b + "a" for a in "klmnp" for b in ("ara", "oma", "ita")],
             "uu": [a + b + "u" for a in "brstv" for b in ("udu", "eku", "ovu")]}
    rows = [(lang, " ".join(rng.choices(words[lang], k=80))) for lang in ("aa", "uu") for _ in range(40)]
    rows += rows[:6] + [rows[0]] * 4 + [(lang, text + " tail") for lang, text in rows[10:14]]
    rows += [("aa", " ".join(rng.choices(words["aa"], k=20_000))), ("uu", None), ("uu", ""), (None, " \n "), (None, "123 456")]
    table = [(i, text, lang, [None, "x", "y"][i % 3], len(text or "")) for i, (lang, text) in enumerate(rows)]
    table += [table[3], (None, rows[5][1], None, "x", 9)]
    return spark.createDataFrame([(*row, *(f"{c}-{row[0]}" for c in CLASHING)) for row in table], SCHEMA)


@pytest.fixture(scope="module")
def stages(spark):
    """The rows that each stage gets and returns."""
    docs, seen = documents(spark).cache(), []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, "").cache()
        kept.count()
        seen.append((name, docs, kept))
        docs = kept
    return seen


def test_stages_keep_columns_and_values(stages):
    for name, before, after in stages[:-1]:
        assert after.columns == before.columns, name
        assert after.exceptAll(before).distinct().join(before, "doc_id", "left_anti").count() == 0, name
        assert after.subtract(before).count() == 0, name


def test_stage_decisions(stages):
    language, exact, near, mix, encoding = stages
    kept = {r["text"] for r in language[2].select("text").collect()}
    assert not kept & {None, "", " \n ", "123 456"}
    clean = {r["text"] for r in language[1].where("length(text) > 100").select("text").collect()}
    assert clean <= kept
    assert exact[2].count() == exact[1].select("text").distinct().count() == exact[2].select("text").distinct().count()
    groups = simhash.near_duplicates(near[1], shingle_words=3, max_bits=2)
    assert near[2].count() == groups.select("component_id").distinct().count()
    assert mix[2].groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert encoding[2].count() == mix[2].count() and encoding[2].where("not exact").count() == 0


def test_empty_documents(spark):
    docs = documents(spark).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name


def test_run_reads_the_table(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).where("n_pieces > 0").count() > 40
