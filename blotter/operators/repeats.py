"""Incidents that follow an earlier one of their kind close by and soon after."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut

#: How far back a repeat looks, in days, and how far around, in squared degrees.
MAX_DAYS = 14
MAX_DISTANCE2 = 0.000004


def _cell(side: float) -> Column:
    return F.struct(F.floor(F.col("latitude") / side).alias("y"), F.floor(F.col("longitude") / side).alias("x"))


def _days_since_own_cell(spots: DataFrame, side: float, max_days: int) -> DataFrame:
    """``spots`` with ``since``: days back to the last earlier incident in a cell so small that all of it is near."""
    spots = spots.withColumn("cell", _cell(side))
    earlier = Window.partitionBy("offense_code_group", "cell").orderBy("day")  # one row per day
    days = spots.select("offense_code_group", "cell", "day").distinct().select(
        F.col("offense_code_group").alias("kind"), F.col("cell").alias("in_cell"), F.col("day").alias("on_day"),
        (F.col("day") - F.lag("day").over(earlier)).alias("since")).where(F.col("since") <= max_days)
    same = F.col("offense_code_group").eqNullSafe(F.col("kind")) & (F.col("cell") == F.col("in_cell")) & (F.col("day") == F.col("on_day"))
    return spots.join(days, same, "left").select("offense_code_group", "day", "latitude", "longitude", "n", "since")


def _block(day: Column, max_days: int) -> Column:
    return F.floor(day / max_days)


def _looked_at(asking: DataFrame, side: float, max_days: int) -> DataFrame:
    """``asking`` once for each tile and block of days that can hold an incident within half a tile and later than ``since``."""
    tiles = lambda at: F.explode(F.sequence(F.floor(at / side - 0.5), F.floor(at / side + 0.5)))
    first = F.col("day") - F.coalesce(F.col("since") - 1, F.lit(max_days))
    return (asking.withColumn("y", tiles(F.col("latitude"))).withColumn("x", tiles(F.col("longitude")))
            .withColumn("block", F.explode(F.sequence(_block(first, max_days), _block(F.col("day") - 1, max_days)))))


def near_repeats(incidents: DataFrame, max_days: int = MAX_DAYS, max_distance2: float = MAX_DISTANCE2) -> DataFrame:
    """How soon incidents recur: ``offense_code_group, days_since, n``.

    ``days_since`` is the number of days from an incident back to the latest
    earlier one of its group within ``max_distance2``, null if there is none
    in ``max_days``. Incidents of one day never count as earlier. Rows without
    a date or a coordinate are left out; a null group is a group of its own.

    Where incidents are dense, most have one of the day before in their own
    small cell, and that settles them. Only the others look at the tiles that
    the distance reaches, for later days than their own cell gave, so the number
    of pairs compared does not grow with the square of a busy place.
    """
    spots = cut(incidents.where("occurred_on is not null and latitude is not null and longitude is not null").groupBy(
        "offense_code_group", F.unix_date("occurred_on").alias("day"), "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))
    # Both sides leave room for rounding: a small cell's diagonal is below the distance, half a tile above it.
    reach = math.sqrt(max_distance2)
    settled = cut(_days_since_own_cell(spots, 0.99 * reach / math.sqrt(2), max_days))
    side = 2.02 * reach
    a = _looked_at(settled.where("since is null or since > 1"), side, max_days).alias("a")
    b = spots.select("*", _cell(side).alias("tile"), _block(F.col("day"), max_days).alias("block")).select("*", "tile.*").alias("b")
    back = F.col("a.day") - F.col("b.day")
    apart = [F.col(f"a.{c}") - F.col(f"b.{c}") for c in ("latitude", "longitude")]
    found = a.join(b, F.col("a.offense_code_group").eqNullSafe(F.col("b.offense_code_group"))
                   & (F.col("a.y") == F.col("b.y")) & (F.col("a.x") == F.col("b.x")) & (F.col("a.block") == F.col("b.block"))
                   & (back >= 1) & (back < F.coalesce("a.since", F.lit(max_days + 1)))
                   & (apart[0] * apart[0] + apart[1] * apart[1] <= max_distance2))
    place = ["offense_code_group", "day", "latitude", "longitude"]
    closer = found.select(*(f"a.{c}" for c in place), F.lit(0).cast("long").alias("n"), back.alias("since"))
    return (settled.unionByName(closer).groupBy(*place).agg(F.sum("n").alias("n"), F.min("since").alias("days_since"))
            .groupBy("offense_code_group", "days_since").agg(F.sum("n").alias("n")))
