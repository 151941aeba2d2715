"""Deduplication and keyed merging.

Survivors are chosen with ``min_by`` / ``max_by`` over an explicit order,
never with an arbitrary ``dropDuplicates``, so reruns pick the same row.
These are aggregates, so Spark reduces each key inside every task before
the shuffle: a key carried by a third of all rows still sends only one
partial row per task, where a ``row_number`` window would sort all of that
key's rows in one task. Keys that are nearly unique gain nothing from it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import write_parquet


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values."""
    return _keep_extreme(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` values."""
    return _keep_extreme(df, keys, order, F.max_by)


def _keep_extreme(df, keys, order, pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    survivor = pick(F.struct(*others), ordering).alias("_row")
    return df.groupBy(*keys).agg(survivor).select(*keys, "_row.*").select(*df.columns)


def dedup_offense_codes(codes: DataFrame) -> DataFrame:
    """One row per exact code text with its smallest name and conflict counts."""
    return codes.groupBy("code").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("name").alias("n_names"),
    )


MERGE_ORDER = ("received_at", "file_name", "line_no")


def merge_upsert(current: DataFrame | None, updates: DataFrame,
                 keys: Sequence[str] = ("id", "offense_code"),
                 order: Sequence[str] = MERGE_ORDER) -> DataFrame:
    """Insert or replace rows of ``current`` by ``keys`` with ``updates``.

    The later row by ``order`` wins, so merging files in any order, or the
    same file twice, gives the same table as merging them once in arrival
    order. Both inputs carry the ``order`` columns.
    """
    merged = updates if current is None else current.unionByName(updates)
    return keep_last(merged, list(keys), list(order))


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def merge_into_parts(updates: DataFrame, folder: str, current: str | None = None,
                     keys: Sequence[str] = ("id", "offense_code"), parts: int | None = None) -> str:
    """Merge ``updates`` into a table kept in parts by a hash of ``keys``, and return the new table's list.

    A table is a small list of its parts' folders, so the new one can share
    the parts without changes. Files go into the new ``folder``. A new table gets
    ``parts`` parts, or else the session's number of shuffle partitions, and
    keeps that number ever after.
    """
    spark = updates.sparkSession
    if current:
        listed = {r["part"]: r["folder"] for r in spark.read.parquet(current).collect()}
    else:
        listed = dict.fromkeys(range(parts or int(spark.conf.get("spark.sql.shuffle.partitions"))))
    updates = updates.withColumn("part", _part(keys, len(listed)))
    rows, touched = os.path.join(folder, "rows"), set(listed)
    if current:
        # Written once: the new rows say which parts to read.
        updates = spark.read.parquet(write_parquet(updates, os.path.join(folder, "updates")))
        touched = {r["part"] for r in updates.select("part").distinct().collect()}
    before = [listed[part] for part in sorted(touched) if listed[part]]
    old = spark.read.parquet(*before).withColumn("part", _part(keys, len(listed))) if before else None
    merged = merge_upsert(old, updates, [*keys, "part"]).select(*updates.columns)
    write_parquet(merged.repartition("part"), rows, ["part"])
    filled = {r["part"] for r in spark.read.schema(merged.schema).parquet(rows).select("part").distinct().collect()}
    write_parquet(spark.createDataFrame([], merged.drop("part").schema), os.path.join(folder, "empty"))
    listed |= {part: os.path.join(rows, f"part={part}") for part in filled}
    return write_parquet(spark.createDataFrame(sorted(listed.items()), "part int, folder string"), os.path.join(folder, "parts"))


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that :func:`merge_into_parts` has listed in ``table``."""
    empty = spark.read.parquet(os.path.join(os.path.dirname(table), "empty"))
    folders = [r["folder"] for r in spark.read.parquet(table).where("folder is not null").orderBy("part").collect()]
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def record_changes(updates: DataFrame, before: DataFrame | None, columns: Sequence[str],
                   keys: Sequence[str] = ("id", "offense_code")) -> DataFrame:
    """The last row of each record in each file of ``updates``, and its ``change`` to a table with the rows ``before``.

    A record is 'added' with the first file that has it, 'changed' with each
    later one that gives any of ``columns`` another value, and 'none' with the
    others. Rows older than the table's own are left out. ``before`` has one
    row per record, and ``keys`` are never null. Inputs that are both dealt out
    by ``keys`` into as many partitions are not shuffled again.
    """
    content, place = F.struct(*columns), F.struct(*MERGE_ORDER)
    rows = keep_last(updates, [*keys, "received_at", "file_name"], ["line_no"])
    if before is None:
        known = F.lit(None)
    else:
        rows = rows.join(before.select(*keys, place.alias("_place"), content.alias("_known")), list(keys), "left")
        rows, known = rows.where(F.col("_place").isNull() | (place > F.col("_place"))), F.col("_known")
    arrival = Window.partitionBy(*keys).orderBy("received_at", "file_name")
    rows = rows.withColumn("_before", F.coalesce(F.lag(content).over(arrival), known))
    return rows.select(*updates.columns, F.when(F.col("_before").isNull(), "added").when(
        F.col("_before").eqNullSafe(content), "none").otherwise("changed").alias("change"))


def record_versions(updates: DataFrame, columns: Sequence[str],
                    keys: Sequence[str] = ("id", "offense_code")) -> DataFrame:
    """Every version of each record, with its number and period of validity.

    Files count in order of arrival, each with its last row of a record. A
    row starts a version unless all ``columns`` equal those of the row before
    it. ``valid_to`` is null for the last version. A record's rows, one per
    file that has it, meet in one task.
    """
    per_file = keep_last(updates, [*keys, "received_at", "file_name"], ["line_no"])
    arrival = Window.partitionBy(*keys).orderBy("received_at", "file_name")
    content = F.struct(*columns)
    started = per_file.withColumn("_before", F.lag(content).over(arrival)).where(~F.col("_before").eqNullSafe(content))
    return started.select(
        "*", F.row_number().over(arrival).cast("int").alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrival).alias("valid_to")).drop("_before")
