"""Fuzzy search, batched search and the concept filter."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import concepts, search
from blotter.plans import jobs
from blotter.sources.sinks import write_text_lines


def _rows(spark, data):
    return spark.createDataFrame(
        data, "row_id bigint, incident_number string, offense_code_group string, "
              "occurred_on_date string, street string, lat string, long string",
    )


def test_phrase_scores(spark):
    df = spark.createDataFrame([("HECLA ST",), ("",), ("   ",)], "f string")
    cases = {"HECLA": [0, 5, 10000], "HEKLA ST": [1, 7, 20000], "hecla": [5, 5, 10000], "": [0, 0, 0], "ST": [0, 2, 10000]}
    for phrase, expected in cases.items():
        got = [r[0] for r in df.select(search.phrase_score(F.col("f"), phrase)).collect()]
        assert got == expected, phrase


def test_split_words_matches_field_split():
    assert search.split_words("") == [""]
    assert search.split_words("   ") == []
    assert search.split_words("  Disorderly ") == ["", "", "Disorderly"]


def test_date_filter(spark):
    rows = _rows(spark, [(1, "I1", "Vandalism", "8/21/18 0:00", "HECLA ST", "", ""),
                         (2, "I2", "Vandalism", "bad", "HECLA ST", "", "")])
    assert [r.row_id for r in search.date_filtered(rows, year=2018).collect()] == [1]
    assert search.date_filtered(rows, month=9).count() == 0


def test_top_k_order_and_ties(spark):
    rows = _rows(spark, [(1, "a", "Theft", "1/1/17 0:00", "", "", ""),
                         (2, "b", "Theft", "1/1/17 0:00", "", "", ""),
                         (3, "c", "Thef", "1/1/17 0:00", "", "", "")])
    request = search.SearchRequest(ty="Thex")
    got = [(r.rank, r.row_id) for r in search.search(rows, request, top=2).collect()]
    assert got == [(1, 3), (2, 1)]


def test_search_plan_is_top_k(spark, small_dir):
    plan = jobs.incident_search(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan


def test_batch_search_equals_one_by_one(spark, medium_dir):
    rows = jobs.extract_scan(spark, medium_dir).cache()
    requests = jobs.read_table(spark, medium_dir, "search_requests")
    batch = {}
    for r in search.search_batch(rows, requests).collect():
        batch.setdefault(r.request_id, []).append((r.rank, r.row_id, r.score))
    for req in requests.collect():
        single = search.search(rows, search.SearchRequest(req.ty, req.street, req.year, req.month, req.day))
        expected = [(r.rank, r.row_id, r.score) for r in single.collect()]
        assert sorted(batch.get(req.request_id, [])) == expected, req.request_id
    rows.unpersist()


def test_concept_filter_small_case(spark):
    vectors = spark.createDataFrame(
        [("anchor", [0.0, 0.0]), ("near", [3.0, 4.0]), ("far", [6.0, 8.0])], "word string, vector array<double>"
    )
    # Made-up extract lines; the category text is the second comma piece.
    lines = spark.createDataFrame(
        [(1, "I1,Near far,x"), (2, "I2,far,x"), (3, "I3,unknown,x"), (4, "I4")], "line_id bigint, line string"
    )
    vocab = concepts.concept_vocabulary(vectors, lines, "anchor")
    assert sorted(r.word for r in vocab.collect()) == ["anchor", "far", "near"]
    distances = concepts.word_anchor_distance(vocab, "anchor")
    dist = {r.line_id: r.min_distance for r in concepts.line_concept_distance(lines, distances).collect()}
    assert dist == {1: 5.0, 2: 10.0, 3: None, 4: None}
    assert [r.line_id for r in concepts.concept_filter(lines, distances, 6.1).collect()] == [1]
    assert concepts.concept_filter(lines, distances, 5.0).count() == 0
    assert [r.line_id for r in concepts.lines_near(lines, spark.createDataFrame([("near",)], "word string")).collect()] == [1]


def test_missing_anchor_raises(spark):
    vectors = spark.createDataFrame([("near", [3.0, 4.0])], "word string, vector array<double>")
    try:
        concepts.anchor_vector(vectors, "violence")
    except ValueError:
        return
    raise AssertionError("expected an error for a missing anchor")


def test_wider_threshold_never_loses_lines(spark, small_dir):
    narrow = {r.line_id for r in jobs.concept_filter_lines(spark, small_dir, 5.0).collect()}
    wide = {r.line_id for r in jobs.concept_filter_lines(spark, small_dir, 6.1).collect()}
    assert narrow <= wide


def test_many_requests_are_answered_in_one_plan(spark, small_dir):
    rows = jobs.extract_scan(spark, small_dir)
    requests = jobs.read_table(spark, small_dir, "search_requests")
    whole = {(r.request_id, r.rank): (r.row_id, r.score) for r in search.search_batch(rows, requests).collect()}
    copies = requests.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(7)))).withColumn(
        "request_id", F.col("request_id") + F.col("copy") * 1_000_000)
    assert copies.count() > 256
    many = {(r.request_id, r.rank): (r.row_id, r.score) for r in search.search_batch(rows, copies).collect()}
    assert many == {(i + c * 1_000_000, rank): found for (i, rank), found in whole.items() for c in range(8)}


def test_search_treats_missing_parts_as_any(spark):
    rows = spark.createDataFrame([(1, "Theft", "1/2/15 3:04", "ELM ST"), (2, "Theft", "1/3/16 3:04", "ELM ST")],
                                 "row_id bigint, offense_code_group string, occurred_on_date string, street string")
    requests = spark.createDataFrame([(1, None, None, None, None, "Theft"), (2, 2016, None, 0, "", "")],
                                     "request_id bigint, year int, month int, day int, street string, ty string")
    found = {(r.request_id, r.rank, r.row_id) for r in search.search_batch(rows, requests).collect()}
    assert found == {(1, 1, 1), (1, 2, 2), (2, 1, 2)}


def test_filter_writes_the_kept_lines_in_order(spark, small_dir, tmp_path):
    kept = {r.line_id: r.line for r in jobs.concept_filter_lines(spark, small_dir).collect()}
    frame = spark.createDataFrame(list(kept.items()), "line_id bigint, line string").repartition(5)
    folder = write_text_lines(frame, "line", str(tmp_path / "lines"), ["line_id"])
    parts = sorted(p for p in (tmp_path / "lines").iterdir() if p.name.startswith("part-"))
    assert folder and [line for p in parts for line in p.read_text().splitlines()] == [kept[i] for i in sorted(kept)]
