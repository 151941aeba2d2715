"""Line parsing: splitting rules, the typed ingest and the CSV reading."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from blotter.functions.text import split_dropping_trailing
from blotter.operators import dedup
from blotter.operators.tables import sort_rows, table_difference
from blotter.plans import jobs
from blotter.sources import incident_lines as src
from blotter.sources.extract import extract_rows
from blotter.sources.sinks import write_json
from blotter.sources.word_vectors import word_vectors

HEADER = (
    "INCIDENT_NUMBER,OFFENSE_CODE,OFFENSE_CODE_GROUP,OFFENSE_DESCRIPTION,DISTRICT,REPORTING_AREA,"
    "SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET,Lat,Long,Location"
)
# A made-up export line that yields the expected typed row below.
GOLDEN = (
    'I182070943,1402,Vandalism,VANDALISM,x,x,,8/21/18 0:00,2018,8,Tuesday,0,x,HECLA ST,'
    '42.30682138,-71.06030035,"(42.30682138, -71.06030035)"'
)


def _lines(spark, texts):
    rows = [(i + 1, "feed000_2018_08.csv", i + 1, datetime.datetime(2018, 9, 1), t)
            for i, t in enumerate([HEADER] + texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string")


def test_split_drops_trailing_empty_pieces(spark):
    df = spark.createDataFrame([("",), (",,,",), ("a,b,,",), ("a,,b",), (",a",)], "s string")
    got = [r[0] for r in df.select(split_dropping_trailing(F.col("s"), ",")).collect()]
    assert got == [[""], [], ["a", "b"], ["a", "", "b"], ["", "a"]]


def test_golden_row_by_table_difference(spark):
    typed = src.typed_incidents(_lines(spark, [GOLDEN])).drop("line_id", "district", "occurred_on")
    expected = spark.createDataFrame(
        [("I182070943", 1402, "Vandalism", "VANDALISM", 2018, 8, 21, 0, "Tuesday", "HECLA ST",
          42.30682138, -71.06030035)], typed.schema,
    )
    assert typed.count() == expected.count()
    assert table_difference(expected, typed).count() == 0
    assert table_difference(typed, expected).count() == 0


def test_golden_row(spark):
    typed = src.typed_incidents(_lines(spark, [GOLDEN])).collect()
    assert len(typed) == 1
    r = typed[0]
    assert (r.id, r.offense_code, r.offense_code_group, r.offense_description) == (
        "I182070943", 1402, "Vandalism", "VANDALISM")
    assert (r.year, r.month, r.day, r.hour, r.day_of_week, r.street) == (2018, 8, 21, 0, "Tuesday", "HECLA ST")
    assert (r.latitude, r.longitude) == (42.30682138, -71.06030035)
    assert r.occurred_on == datetime.date(2018, 8, 21)


def test_typed_ingest_edge_lines(spark):
    no_lat = GOLDEN.replace("42.30682138,-71.06030035,", ",-71.06030035,", 1)
    extra_comma = GOLDEN.replace("VANDALISM,x", "VANDALISM, EXTRA,x", 1)
    trailing = GOLDEN + ",,"
    bad_code = GOLDEN.replace(",1402,", ",UNK,", 1)
    padded = GOLDEN.replace(",1402,", ",01402,", 1)
    bad_year = GOLDEN.replace(",2018,8,", ",,8,", 1)
    lines = _lines(spark, [no_lat, extra_comma, trailing, bad_code, padded, bad_year, ""])
    reasons = {r.line_id: r.reason for r in src.quarantined_lines(lines).collect()}
    assert reasons == {2: "no_latitude", 3: "pieces", 5: "unparsable", 8: "pieces"}
    typed = {r.line_id: r for r in src.typed_incidents(lines).collect()}
    assert set(typed) == {4, 6, 7}
    assert typed[6].offense_code == 1402
    assert typed[7].year is None


def test_quarantine_law(spark, small_dir):
    from blotter.plans import jobs

    lines = jobs.incident_lines(spark, small_dir)
    files = lines.select("file_name").distinct().count()
    assert (src.typed_incidents(lines).count() + src.quarantined_lines(lines).count() + files
            == lines.count())


def test_csv_scan_quotes_and_malformed(spark):
    quoted = GOLDEN.replace("VANDALISM,x", '"VANDALISM, ""BIG""",x', 1)
    open_quote = GOLDEN[:-10]
    lines = _lines(spark, [GOLDEN, quoted, open_quote, "", HEADER, GOLDEN + ","])
    rows = {r.line_id: r for r in src.csv_scan(lines).collect()}
    assert set(rows) == {2, 3}
    assert rows[3].OFFENSE_DESCRIPTION == 'VANDALISM, "BIG"'
    assert rows[2].SHOOTING is None
    assert rows[2].Location == "(42.30682138, -71.06030035)"
    diff = {r.line_id: r.side for r in src.ingest_path_difference(lines).collect()}
    assert diff == {3: "csv_only", 4: "split_only", 7: "split_only"}


def test_extract_rows_skip_headers_and_pad(spark):
    df = spark.createDataFrame(
        [(1, "INCIDENT_NUMBER,OFFENSE_CODE_GROUP,OCCURRED_ON_DATE,STREET,Lat,Long"),
         (2, "I1,Larceny,6/9/17 17:56,MAIN ST,42.3,-71.1"), (3, "I2,Fraud")],
        "line_id bigint, line string",
    )
    rows = {r.row_id: r for r in extract_rows(df).collect()}
    assert set(rows) == {2, 3}
    assert rows[3].street == "" and rows[3].long == ""


def test_word_vectors_last_line_wins_and_malformed_dropped(spark):
    df = spark.createDataFrame(
        [(1, "near 1 2"), (2, "far 6 8"), (3, "near 3 4 "), (4, "bad 1"), (5, "Near 0 0"), (6, "odd x 1")],
        "line_no bigint, line string",
    )
    got = {r.word: (list(r.vector), r.line_no) for r in word_vectors(df, dimensions=2).collect()}
    assert got == {"near": ([3.0, 4.0], 3), "far": ([6.0, 8.0], 2), "Near": ([0.0, 0.0], 5)}


def test_sort_rows_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, None), (1, "a")], "k int, v string")
    assert [tuple(r) for r in sort_rows(df, ["k", "v"]).collect()] == [(None, "z"), (1, None), (1, "a"), (2, "b")]


def _files(spark, files):
    """Made-up export files: name, arrival day and lines."""
    rows = [(100 * f + i, name, i + 1, datetime.datetime(2018, 9, day), line)
            for f, (name, day, texts) in enumerate(files) for i, line in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string")


def test_every_file_is_read_by_its_own_header(spark):
    lines = _files(spark, [("a.csv", 1, ["x,y", "1,2", "x,y", "y,z,x"]), ("b.csv", 2, ["y,z,x", '5,"6,7",', "1,2", "y,z,x"]),
                           ("c.csv", 3, ["x,y", "8,"])])
    rows = {r.line_id: (r.x, r.y, r.z) for r in src.csv_scan(lines).collect()}
    assert rows == {1: ("1", "2", None), 101: (None, "5", "6,7"), 201: ("8", None, None)}
    assert {(r.line_id, r.side) for r in src.ingest_path_difference(lines).collect()} == {(i, "csv_only") for i in rows}


def _report(number, street, code="1402"):
    return GOLDEN.replace("I182070943", number).replace("HECLA ST", street).replace("1402", code)


def test_merging_file_by_file_equals_one_merge(spark, monkeypatch):
    files = [("a.csv", 1, [HEADER, _report("I1", "OLD"), _report("I2", "SAME")]),
             ("b.csv", 2, [HEADER, _report("I1", "NEW"), _report("I1", "NEWER"), _report("I3", "X")]),
             ("c.csv", 3, [HEADER, _report("I2", "SAME"), _report("I1", "OLD", "7")])]
    lines = _files(spark, files)
    columns = dedup.read_merged(spark, jobs.merge_exports(lines)).columns
    whole = sorted(map(tuple, dedup.read_merged(spark, jobs.merge_exports(lines)).collect()))
    table = None
    for name in ("a.csv", "c.csv", "b.csv", "a.csv"):
        before, table = table, jobs.merge_exports(lines.where(F.col("file_name") == name), table)
    assert sorted(map(tuple, dedup.read_merged(spark, table).select(columns).collect())) == whole
    # The last merge brought I1 and I2 alone: the parts of other records are shared, not written again.
    parts = [{r["part"]: r["folder"] for r in spark.read.parquet(t).where("folder is not null").collect()} for t in (before, table)]
    assert 1 <= sum(parts[0][part] == folder for part, folder in parts[1].items()) < len(parts[1])
    assert dedup.read_merged(spark, jobs.merge_exports(lines.limit(0))).count() == 0

    monkeypatch.setattr(jobs, "incident_lines", lambda *_: lines)
    changes = jobs.incident_table_difference(spark, "", datetime.datetime(2018, 9, 2)).collect()
    assert {(r.side, r.id, r.offense_code, r.street) for r in changes} == {
        ("removed", "I1", 1402, "OLD"), ("added", "I1", 1402, "NEWER"), ("added", "I3", 1402, "X"), ("added", "I1", 7, "OLD")}
    versions = {(r.id, r.offense_code, r.version, r.street, r.valid_from.day, r.valid_to and r.valid_to.day)
                for r in jobs.incident_history(spark, "").collect()}
    assert versions == {("I1", 1402, 1, "OLD", 1, 2), ("I1", 1402, 2, "NEWER", 2, None), ("I1", 7, 1, "OLD", 3, None),
                        ("I2", 1402, 1, "SAME", 1, None), ("I3", 1402, 1, "X", 2, None)}


def test_table_difference_shuffles_each_record_once(spark, monkeypatch):
    """An export without a date counts as the oldest, and only in the newer table."""
    files = [("a.csv", 1, [HEADER, _report("I1", "OLD"), _report("I2", "SAME"), _report("I3", "OLD"), _report("I4", "OLD")]),
             ("b.csv", 3, [HEADER, _report("I1", "NEW"), _report("I2", "SAME"), _report("I2", "SAME")]),
             ("undated.csv", 4, [HEADER, _report("I1", "X"), _report("I3", "X"), _report("I5", "X")])]
    lines = _files(spark, files).withColumn("received_at", F.expr("if(file_name = 'undated.csv', null, received_at)"))
    monkeypatch.setattr(jobs, "incident_lines", lambda *_: lines)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        changes = jobs.incident_table_difference(spark, "", datetime.datetime(2018, 9, 2))
        assert sorted((r.side, r.id, r.street) for r in changes.collect()) == [
            ("added", "I1", "NEW"), ("added", "I5", "X"), ("removed", "I1", "OLD")]
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # One exchange for the older exports, one for the newer ones.
    assert plan.count("- Exchange ") == 2


def test_json_records_keep_null_fields(spark, tmp_path):
    write_json(spark.createDataFrame([(None, 1), (2, None)], "year int, n int").coalesce(1), str(tmp_path / "rows"))
    written = [json.loads(line) for p in (tmp_path / "rows").glob("part-*") for line in p.read_text().splitlines()]
    assert sorted(written, key=str) == [{"year": 2, "n": None}, {"year": None, "n": 1}]
