"""Read text files from disk as the numbered lines that all jobs start from.

Spark cuts large files into blocks and reads them in parallel, so no task
knows how many lines come before its own. Lines are therefore numbered inside
their block as they are read, and the blocks' line counts, added up in file
order, say where each block starts. The text itself is read twice but never
shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import cut
from blotter.sources.sinks import write_parquet
from blotter.sources.tables import EXTRACT_LINES, INCIDENT_LINES, WORD_VECTORS, table_path

#: The table of block starts is sent to every task up to this many blocks, and joined by a shuffle beyond.
BLOCKS_SENT_TO_TASKS = 1_000_000


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_path, file_name, file_no, received_at, line_no, line)`` of UTF-8 text files or folders of them.

    A line ends at a line feed, a carriage return or the two together, and is
    otherwise unchanged; empty lines count. ``line_no`` starts at 1 in each
    file, ``file_no`` numbers the files by path from 0, and ``received_at`` is
    when the file was last changed.
    """
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("place"),
        *(F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_name", "file_block_start")),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"))
    blocks = lines.groupBy("file_path", "file_block_start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # One row per block from here on.
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut(blocks.select(
        "file_path", "file_block_start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.dense_rank().over(Window.orderBy("file_path")) - 1).alias("file_no")))
    if starts.count() <= BLOCKS_SENT_TO_TASKS:
        starts = F.broadcast(starts)
    return lines.join(starts, ["file_path", "file_block_start"]).select(
        "file_path", "file_name", "file_no", "received_at",
        (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def _line_id(lines: DataFrame) -> DataFrame:
    """Add an id that ascends by file, then line; a file may have up to 2^36 lines."""
    return lines.withColumn("line_id", F.shiftleft(F.col("file_no").cast("long"), 36) + F.col("line_no"))


def import_text_files(spark: SparkSession, data_dir: str, incidents: str | Sequence[str] | None = None,
                      extract: str | None = None, vectors: str | None = None) -> None:
    """Write raw text files as the tables of the data folder ``data_dir``, which may not have them yet.

    ``incidents`` are the export files, ``extract`` the search extract and
    ``vectors`` the word-vector file. Those left out are not written.
    """
    if incidents is not None:
        write_parquet(_line_id(numbered_lines(spark, incidents)).select(
            "line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "received_at", "line"),
            table_path(data_dir, INCIDENT_LINES))
    if extract is not None:
        write_parquet(_line_id(numbered_lines(spark, extract)).select("line_id", "line"), table_path(data_dir, EXTRACT_LINES))
    if vectors is not None:
        write_parquet(numbered_lines(spark, vectors).select("line_no", "line"), table_path(data_dir, WORD_VECTORS))


def load_text_files(spark: SparkSession, folder: str, written: str) -> DataFrame:
    """Number the lines of a folder of raw files, write them as a table in ``written`` and return that.

    ``extract.csv`` is the search extract (source 'extract'), ``vectors.txt``
    the word vectors ('vectors'), and every other file an export ('incidents').
    """
    source = F.when(F.col("file_name") == "extract.csv", "extract").when(
        F.col("file_name") == "vectors.txt", "vectors").otherwise("incidents")
    lines = numbered_lines(spark, os.path.join(folder, "*")).select(source.alias("source"), "file_name", "line_no", "line")
    return spark.read.parquet(write_parquet(lines, written))
