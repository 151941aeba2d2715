"""Continuous jobs over export files as they land in a folder.

Each landed file is a Parquet file of raw lines
``(line_id, file_name, line_no, received_at, line)``, one or more whole
export files. Files are taken oldest first, so they are processed in arrival
order, and progress lives in a checkpoint folder: a restarted query resumes
after the last committed batch.

* Typed ingest is stateless (every line is judged on its own), so typed rows
  and rejected lines go to Spark's file sink, whose commit log makes each
  line appear exactly once even across restarts.
* Counts are streaming aggregations without a watermark: a late line adds to
  its own day however late it arrives, so no day is ever closed. The state
  holds one row per group (days, or districts by month), which stays small.
  Each batch publishes the complete table as a new snapshot folder; readers
  take the newest one. Nothing is ever deleted, so a retried batch can only add
  another copy of the same snapshot.
* The concept filter joins the lines of each batch with the table of near words
  and publishes the kept lines per batch.
* The live incidents table gets a layer of new rows and their changes per batch.
  Each batch publishes which layers now make up the table, all written before.

A published folder counts only once Spark has marked it as complete, so the
traces of an interrupted attempt are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import concepts, dedup, profiles, record_layers
from blotter.sources.incident_lines import quarantined_lines, typed_incidents

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string"
EXTRACT_LINE_SCHEMA = "line_id bigint, line string"
LIVE_SCHEMA = (
    "line_id bigint, id string, offense_code int, offense_code_group string, offense_description string, district string, "
    "year int, month int, day int, hour int, day_of_week string, street string, latitude double, longitude double, "
    "occurred_on date, received_at timestamp_ntz, file_name string, line_no int")


def read_landed_lines(spark: SparkSession, landing: str, schema: str = LINE_SCHEMA,
                      files_per_batch: int = 4) -> DataFrame:
    """A stream of the raw lines in ``landing``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _file_sink(df: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def start_incident_ingest(spark: SparkSession, landing: str, incidents: str, quarantine: str,
                          checkpoints: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append typed incidents and rejected lines as export files land.

    Returns the two running queries: typed rows into ``incidents`` and
    rejected lines with their reason into ``quarantine``.
    """
    lines = read_landed_lines(spark, landing)
    return [
        _file_sink(typed_incidents(lines), incidents, os.path.join(checkpoints, "incidents"), available_now),
        _file_sink(quarantined_lines(lines), quarantine, os.path.join(checkpoints, "quarantine"), available_now),
    ]


def _snapshot_writer(table: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(table, f"version={batch_id:012d}", f"attempt={uuid.uuid4().hex}")
        batch.write.mode("errorifexists").parquet(folder)

    return publish


def start_snapshot_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          aggregate: Callable[[DataFrame], DataFrame],
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``aggregate(typed incidents)`` current as snapshots in ``table``."""
    counts = aggregate(typed_incidents(read_landed_lines(spark, landing)))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Incidents per (year, month, day), kept current as files land."""
    return start_snapshot_counts(spark, landing, table, checkpoint, profiles.count_by_date, available_now)


def start_district_month_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Incidents per (district, month start), kept current as files land."""
    return start_snapshot_counts(
        spark, landing, table, checkpoint, profiles.district_month_counts, available_now
    )


def _published(spark: SparkSession, table: str) -> list[str]:
    """One complete folder per batch of ``table``, in batch order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(table, "version=*", "attempt=*", "_SUCCESS"))
    marks = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(mark.getPath().getParent().toString() for mark in marks or ())
    return list({os.path.dirname(folder): folder for folder in folders}.values())


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot written by :func:`start_snapshot_counts`."""
    published = _published(spark, table)
    if not published:
        raise ValueError(f"no complete snapshot in {table}")
    return spark.read.parquet(published[-1])


def start_concept_filter(spark: SparkSession, landing: str, vectors: DataFrame, output: str,
                         checkpoint: str, anchor: str = concepts.DEFAULT_ANCHOR,
                         threshold: float = concepts.DEFAULT_THRESHOLD,
                         available_now: bool = True) -> StreamingQuery:
    """Publish extract lines near the concept in ``output``, batch by batch as they land.

    The vocabulary is every word with a vector, so a line's result never
    depends on lines that come later. :func:`concept_lines` reads the result.
    """
    distances = concepts.word_anchor_distance(vectors.select("word", "vector"), anchor)
    near = concepts.near_words(distances, threshold)
    publish = _snapshot_writer(output)
    lines = read_landed_lines(spark, landing, EXTRACT_LINE_SCHEMA)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: publish(concepts.lines_near(batch, near).select("line_id", "line"), batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def concept_lines(spark: SparkSession, output: str) -> DataFrame:
    """All lines that :func:`start_concept_filter` has kept so far."""
    return spark.read.schema(EXTRACT_LINE_SCHEMA).parquet(*_published(spark, output))


def start_live_incidents(spark: SparkSession, landing: str, table: str, checkpoint: str, columns: Sequence[str],
                         files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Merge export files into the current incidents ``table`` as they land, and list every change.

    A landed file holds whole export files. Later exports replace the rows of
    their (id, offense_code); a change is a new record or another value in one of ``columns``.
    ``table`` and ``checkpoint`` belong together: a batch that the table
    already has is not merged again. Read the results with
    :func:`live_incidents` and :func:`live_changes`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        published = _published(session, table)
        if any(os.path.basename(os.path.dirname(folder)) == f"version={batch_id:012d}" for folder in published):
            return
        if published:
            name, buckets, layers = _live_layers(session, table)
        else:
            buckets, layers = int(session.conf.get("spark.sql.shuffle.partitions")), []
            name = record_layers.open_layers(session, os.path.join(table, "layers"), LIVE_SCHEMA, buckets)
        updates = typed_incidents(batch, list(dedup.MERGE_ORDER))
        added, layers = record_layers.add_layer(updates, name, buckets, layers, columns)
        _snapshot_writer(table)(session.range(1).select(
            F.lit(buckets).alias("buckets"), F.lit(added).alias("added"), F.array(*map(F.lit, layers)).alias("layers")), batch_id)

    writer = (read_landed_lines(spark, landing, files_per_batch=files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _live_layers(spark: SparkSession, table: str) -> tuple[str, int, list[str]]:
    """The session table over the layers of ``table``, its number of buckets and the layers with the current rows."""
    newest = latest_snapshot(spark, table).first()
    name = record_layers.open_layers(spark, os.path.join(table, "layers"), LIVE_SCHEMA, newest["buckets"])
    return name, newest["buckets"], newest["layers"]


def live_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table kept by :func:`start_live_incidents`."""
    name, _, layers = _live_layers(spark, table)
    return record_layers.current_rows(spark, name, layers)


def live_changes(spark: SparkSession, table: str) -> DataFrame:
    """Every change so far: ``change`` ('added' or 'changed'), the file that made it, and the record as it left it."""
    name, _, _ = _live_layers(spark, table)
    added = [r["added"] for r in spark.read.parquet(*_published(spark, table)).select("added").collect()]
    return record_layers.changed_rows(spark, name, added)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
