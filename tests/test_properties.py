"""Properties: split rules against a plain reference, and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.text import split_dropping_trailing
from blotter.operators import profiles, search, tokens
from blotter.plans import jobs
from blotter.sources import incident_lines as src


def _reference_split(text: str, delimiter: str) -> list[str]:
    """Split at every delimiter, then drop trailing empty pieces (but keep one for '')."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab ,é", max_size=12), min_size=1, max_size=20))
def test_split_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        split_dropping_trailing(F.col("s"), ",").alias("c"), split_dropping_trailing(F.col("s"), " ").alias("w")
    ).collect()
    for text, row in zip(texts, got):
        assert row.c == _reference_split(text, ","), text
        assert row.w == _reference_split(text, " "), text
        assert search.split_words(text) == _reference_split(text, " "), text


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_counts_do_not_depend_on_partitioning(spark, small_dir):
    lines = jobs.read_table(spark, small_dir, "incident_lines")
    few, many = lines.repartition(3), lines.repartition(17, "file_name")
    for build in (profiles.count_by_date, profiles.density_grid, profiles.count_by_weekday):
        assert _rows(build(src.typed_incidents(few))) == _rows(build(src.typed_incidents(many)))
    assert _rows(tokens.token_counts(few)) == _rows(tokens.token_counts(many))


def test_search_does_not_depend_on_partitioning(spark, small_dir):
    rows = jobs.extract_scan(spark, small_dir)
    request = search.SearchRequest(ty="Larceny", street="", year=0, month=0, day=0)
    assert _rows(search.search(rows.repartition(2), request)) == _rows(search.search(rows.repartition(13), request))


def test_quarantine_reasons_cover_every_rejected_line(spark):
    # Made-up lines of every kind the exports contain.
    texts = ["", ",,,", "junk", "a,b", "x," * 17 + "x"]
    rows = [(i + 2, "f.csv", i + 2, datetime.datetime(2020, 1, 1), t) for i, t in enumerate(texts)]
    rows.append((1, "f.csv", 1, datetime.datetime(2020, 1, 1), "HEADER"))
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string")
    quarantined = src.quarantined_lines(lines).count()
    typed = src.typed_incidents(lines).count()
    assert quarantined + typed + 1 == len(rows)


def test_approximate_distinct_counts_within_five_percent(spark, medium_dir):
    approx = {(r.year, r.month): r.n_incidents for r in jobs.approx_distinct_incidents_by_month(spark, medium_dir).collect()}
    exact = {(r.year, r.month): r.n for r in jobs.typed(spark, medium_dir).groupBy("year", "month")
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_within_rank_window(spark, medium_dir):
    import math

    got = {r.district: r for r in jobs.approx_daily_count_quantiles(spark, medium_dir).collect()}
    daily = {}
    for r in jobs.district_daily_counts(spark, medium_dir).collect():
        daily.setdefault(r.district, []).append(r.n)
    assert set(got) == set(daily)
    for district, values in daily.items():
        values.sort()
        n = len(values)
        assert got[district].days == n
        window = max(1.0, 0.01 * n)
        for p, value in ((0.5, got[district].p50), (0.9, got[district].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= window for rank in ranks), (district, p)
