"""Writers for the jobs' outputs.

Every writer targets a folder that does not exist yet, so no run ever
removes files it did not make itself. Jobs pick such a folder with
:func:`blotter.session.new_run_folder`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a Parquet table into the new folder ``folder``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def write_text_lines(df: DataFrame, column: str, folder: str, order_by: Sequence[str]) -> str:
    """Write one text line per row, the rows sorted by ``order_by``.

    The sort range-partitions the rows, so part files follow one another in
    order and each is written in order.
    """
    df.orderBy(*order_by).select(column).write.mode("errorifexists").text(folder)
    return folder


def write_json(df: DataFrame, folder: str) -> str:
    """Write ``df`` as JSON records, null fields included, into the new folder ``folder``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    return folder
