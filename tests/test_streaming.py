"""Streaming jobs: a restart resumes without losing or repeating lines."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from blotter.operators import dedup, record_layers
from blotter.plans import jobs
from blotter.sources.incident_lines import typed_incidents
from blotter.streaming import incidents as streams


def _land(lines, files, landing, start):
    for i, name in enumerate(files, start=start):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"batch-{i:04d}"))


def test_ingest_and_counts_survive_restart(spark, small_dir):
    lines = jobs.read_table(spark, small_dir, "incident_lines").cache()
    files = [r.file_name for r in lines.select("file_name", "received_at").distinct()
             .orderBy("received_at", "file_name").collect()]
    root = tempfile.mkdtemp(prefix="blotter-stream-test-")
    landing = os.path.join(root, "landing")
    out, bad, counts = (os.path.join(root, p) for p in ("incidents", "quarantine", "counts"))
    os.makedirs(landing)

    def run():
        streams.await_all(streams.start_incident_ingest(spark, landing + "/*", out, bad, os.path.join(root, "ck")))
        streams.await_all([streams.start_daily_counts(spark, landing + "/*", counts, os.path.join(root, "ck_counts"))])

    half = len(files) // 2
    _land(lines, files[:half], landing, 0)
    run()
    run()
    _land(lines, files[half:], landing, half)
    run()

    streamed = sorted(r.line_id for r in spark.read.parquet(out).select("line_id").collect())
    batch = sorted(r.line_id for r in typed_incidents(lines).select("line_id").collect())
    assert streamed == batch
    expected = sorted(map(tuple, jobs.count_by_date(spark, small_dir).collect()), key=repr)
    got = sorted(map(tuple, streams.latest_snapshot(spark, counts).select("year", "month", "day", "n").collect()), key=repr)
    assert got == expected
    lines.unpersist()


def test_interrupted_attempts_are_not_read(spark, tmp_path):
    """The second batch is retried, and an attempt at the third one breaks off."""
    table = str(tmp_path / "counts")
    for version, attempt, n in ((0, "a", 1), (1, "a", 2), (1, "b", 2), (2, "z", 99)):
        folder = os.path.join(table, f"version={version:012d}", f"attempt={attempt}")
        spark.createDataFrame([(n, str(n))], "line_id bigint, line string").write.parquet(folder)
    os.remove(os.path.join(folder, "_SUCCESS"))
    assert [r.line_id for r in streams.latest_snapshot(spark, table).collect()] == [2]
    assert sorted(r.line_id for r in streams.concept_lines(spark, table).collect()) == [1, 2]


def test_live_incidents_survive_restarts_and_list_each_change_once(spark, small_dir, tmp_path):
    lines = jobs.read_table(spark, small_dir, "incident_lines").cache()
    files = [r.file_name for r in lines.select("file_name", "received_at").distinct()
             .orderBy("received_at", "file_name").collect()]
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    run = lambda where: streams.await_all([streams.start_live_incidents(
        spark, landing + "/*", table, where, jobs.RECORD_COLUMNS, files_per_batch=1000)])
    half = len(files) // 2
    _land(lines, files[:half], landing, 0)
    run(checkpoint)
    # The table is complete but the stream's progress is lost, as when a job dies just before it is noted.
    run(checkpoint + "-lost")
    run(checkpoint)
    _land(lines, files[half:], landing, half)
    run(checkpoint)

    live = streams.live_incidents(spark, table).select(*jobs.MERGED_COLUMNS)
    merged = jobs.incident_merge_upsert(spark, small_dir)
    assert live.exceptAll(merged).isEmpty() and merged.exceptAll(live).isEmpty()
    changes = streams.live_changes(spark, table)
    assert changes.where("change = 'added'").count() == live.count()
    history = jobs.incident_history(spark, small_dir)
    entry = ["id", "offense_code", "line_id"]
    assert sorted(map(tuple, changes.select(*entry).collect())) == sorted(map(tuple, history.select(*entry).collect()))
    lines.unpersist()


def _exports(spark, *rows):
    """Made-up records ``(id, month of the export, street)``."""
    at = lambda month: datetime.datetime(2020, month, 1)
    records = [(i, name, 1, street, at(month), f"{month}.csv", 2) for i, (name, month, street) in enumerate(rows)]
    return spark.createDataFrame(records, "line_id bigint, id string, offense_code int, street string, "
                                          "received_at timestamp_ntz, file_name string, line_no int")


def test_rows_of_the_live_table_stay_where_they_are(spark, tmp_path, monkeypatch):
    """New rows are shuffled once and the table's own never, also after its layers were merged."""
    monkeypatch.setattr(record_layers, "MOST_LAYERS", 3)
    # A quote and a blank in the path.
    folder, threshold = str(tmp_path / "it's a table"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    first = _exports(spark, ("A", 1, "x"), ("B", 1, None), ("C", 1, "x"))
    name = record_layers.open_layers(spark, folder, ", ".join(f"{c} {t}" for c, t in first.dtypes), 5)
    batches = [first, _exports(spark, ("A", 2, "y"), ("B", 2, None), ("A", 3, "x")), _exports(spark, ("D", 4, "x"), ("C", 4, "z")),
               _exports(spark, ("A", 2, "late"), ("D", 5, "x"), ("B", 5, "w"))]
    added, layers, sizes = [], [], []
    for batch in batches:
        layer, layers = record_layers.add_layer(batch, name, 5, layers, ["id", "offense_code", "street"])
        added.append(layer)
        sizes.append(len(layers))
    assert sizes == [1, 2, 1, 2]
    current = record_layers.current_rows(spark, name, layers)
    assert {(r.id, r.street, r.file_name) for r in current.collect()} == {
        ("A", "x", "3.csv"), ("B", "w", "5.csv"), ("C", "z", "4.csv"), ("D", "x", "5.csv")}
    changes = record_layers.changed_rows(spark, name, added).select("change", "id", "file_name", "street").collect()
    assert sorted(map(tuple, changes), key=repr) == sorted([
        ("added", "A", "1.csv", "x"), ("added", "B", "1.csv", None), ("added", "C", "1.csv", "x"), ("added", "D", "4.csv", "x"),
        ("changed", "A", "2.csv", "y"), ("changed", "A", "3.csv", "x"), ("changed", "B", "5.csv", "w"),
        ("changed", "C", "4.csv", "z")], key=repr)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        merged = dedup.record_changes(first.repartition(5, "id", "offense_code"), current, ["street"])
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.count("Exchange ") == 1
