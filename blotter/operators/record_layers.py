"""A table of current records that takes in new exports without moving the rows it has.

Rows lie in buckets by a hash of their key. New rows are shuffled once, into the
same buckets, and written as a layer beside the older ones; those are read in
place. The newest row of a record is its current one. Each layer also says what
its rows changed, so it is the list of changes as well. Once there are
``MOST_LAYERS``, their current rows are written together as one.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dedup import MERGE_ORDER, keep_last, record_changes

KEYS = ("id", "offense_code")
#: Layers that a table may have before they are merged.
MOST_LAYERS = 12


def open_layers(spark: SparkSession, folder: str, schema: str, buckets: int) -> str:
    """Name of a session table over the layers in ``folder``, whose rows have the columns ``schema``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    name = f"record_layers_{hashlib.sha256(os.path.join(folder, str(buckets)).encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, layer STRING, change STRING) USING parquet "
              f"PARTITIONED BY (layer, change) CLUSTERED BY ({', '.join(KEYS)}) INTO {buckets} BUCKETS "
              "LOCATION '" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'")
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        spark.catalog.recoverPartitions(name)
    # Another session may have added layers.
    spark.catalog.refreshTable(name)
    return name


def current_rows(spark: SparkSession, name: str, layers: Sequence[str]) -> DataFrame:
    """The newest row of every record in ``layers``."""
    rows = spark.table(name).where(F.col("layer").isin(list(layers))).drop("layer", "change")
    return keep_last(rows, KEYS, MERGE_ORDER)


def changed_rows(spark: SparkSession, name: str, layers: Sequence[str]) -> DataFrame:
    """The rows of ``layers`` that added or changed a record."""
    first = ["change", "received_at", "file_name", "line_id"]
    rows = spark.table(name).where(F.col("layer").isin(list(layers)) & (F.col("change") != "none")).drop("layer", "line_no")
    return rows.select(*first, *(c for c in rows.columns if c not in first))


def _write_layer(rows: DataFrame, name: str) -> str:
    layer = uuid.uuid4().hex
    columns = [c for c in rows.sparkSession.table(name).columns if c != "layer" and c != "change"]
    rows.select(*columns, F.lit(layer).alias("layer"), "change").write.insertInto(name)
    return layer


def add_layer(updates: DataFrame, name: str, buckets: int, layers: Sequence[str],
              columns: Sequence[str]) -> tuple[str, list[str]]:
    """Write ``updates`` as a layer on top of ``layers``; a change is a new record or another value in ``columns``.

    Returns the new layer and those that now hold the current rows. All rows
    of a record in ``updates`` meet in one task.
    """
    spark = updates.sparkSession
    before = current_rows(spark, name, layers) if layers else None
    added = _write_layer(record_changes(updates.repartition(buckets, *KEYS), before, columns, KEYS), name)
    layers = [*layers, added]
    if len(layers) >= MOST_LAYERS:
        layers = [_write_layer(current_rows(spark, name, layers).withColumn("change", F.lit("none")), name)]
    return added, layers
