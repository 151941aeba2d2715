"""Whole-table operations: ordering and set difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` in ascending order of ``keys``, nulls first.

    A global sort: Spark samples the keys, range-partitions the rows and
    sorts each range, so no single task holds the whole table.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def table_difference(left: DataFrame, right: DataFrame, sides: Sequence[str] = (), keys: Sequence[str] = ()) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (EXCEPT DISTINCT).

    Columns are matched by position, as in SQL. Spark plans it as a
    null-safe left anti join after deduplicating both sides.

    ``sides``, a name for each table, asks for the rows that only ``right``
    has as well, with the name of their table in a first column ``side``. This
    needs ``keys``: columns that are never null and that no two rows of a table
    share. Each row is then compared with the other table's row of its keys
    alone, so tables that already lie by ``keys`` are not shuffled again.
    """
    if not sides:
        return left.subtract(right)
    row = F.struct(*left.columns)
    pairs = left.select(*keys, row.alias("_left")).join(
        right.toDF(*left.columns).select(*keys, row.alias("_right")), list(keys), "full")
    only = [F.struct(F.lit(side).alias("side"), F.col(table).alias("row")) for side, table in zip(sides, ("_left", "_right"))]
    return (pairs.where(~F.col("_left").eqNullSafe(F.col("_right"))).select(F.inline(F.array(*only)))
            .where("row is not null").select("side", "row.*"))
