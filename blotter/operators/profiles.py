"""Frequency profiles of the typed incidents: the tables behind the charts.

Every profile is one ``groupBy`` with a count, so Spark plans a partial
(map-side) aggregation before the shuffle: a hot key such as the traffic
collision group costs one partial row per task, not a skewed partition.
Only the grouped columns are read, so the scan below prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import iso_weekday, month_start, week_start

# Side of a square map cell, in degrees.
DEFAULT_CELL_DEGREES = 0.005


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_by_date(incidents: DataFrame) -> DataFrame:
    """Rows per (year, month, day); days without incidents are absent."""
    return _count(incidents, "year", "month", "day")


def count_by_month(incidents: DataFrame) -> DataFrame:
    """Rows per month of the year, all years together."""
    return _count(incidents, "month")


def count_by_hour(incidents: DataFrame) -> DataFrame:
    """Rows per hour of the day."""
    return _count(incidents, "hour")


def count_by_week(incidents: DataFrame) -> DataFrame:
    """Rows per Monday-started calendar week."""
    return _count(incidents, week_start(F.col("occurred_on")).alias("week_start"))


def count_by_weekday(incidents: DataFrame) -> DataFrame:
    """Rows per weekday text, with the ISO weekday number of its dates.

    ``weekday_no`` is null when the dates of a group disagree, which exposes
    exports whose weekday text does not fit the date.
    """
    weekday = iso_weekday(F.col("occurred_on"))
    return incidents.groupBy("day_of_week").agg(
        F.when(F.min(weekday) == F.max(weekday), F.min(weekday)).alias("weekday_no"),
        F.count(F.lit(1)).alias("n"),
    )


def count_by_category(incidents: DataFrame) -> DataFrame:
    """Rows per offense group with a dense 1..N rank, largest first.

    The rank window runs over the aggregated groups only, one row per
    category, so its single partition stays small whatever the input size.
    """
    counts = _count(incidents, "offense_code_group")
    order = Window.orderBy(F.col("n").desc(), F.col("offense_code_group").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(order))


def weekday_hour_matrix(incidents: DataFrame) -> DataFrame:
    """Rows per (weekday text, hour)."""
    return _count(incidents, "day_of_week", "hour")


def category_month_trend(incidents: DataFrame) -> DataFrame:
    """Rows per (offense group, year, month)."""
    return _count(incidents, "offense_code_group", "year", "month")


def district_daily_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (district, date); a null district is its own series."""
    return _count(incidents, "district", "occurred_on")


def district_month_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (district, first day of the month)."""
    return _count(incidents, "district", month_start(F.col("occurred_on")).alias("month_start"))


def valid_points(incidents: DataFrame) -> DataFrame:
    """Incidents whose coordinates are both known (-1 marks an unknown one)."""
    return incidents.where((F.col("latitude") != F.lit(-1.0)) & (F.col("longitude") != F.lit(-1.0)))


def _cells(cell: float):
    size = F.lit(float(cell))
    return (
        F.floor(F.col("latitude") / size).cast("bigint").alias("cell_y"),
        F.floor(F.col("longitude") / size).cast("bigint").alias("cell_x"),
    )


def density_grid(incidents: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Rows per occupied square map cell of side ``cell`` degrees."""
    return _count(valid_points(incidents), *_cells(cell))


def density_grid_by_category(incidents: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The density grid for every offense group at once."""
    return _count(valid_points(incidents), "offense_code_group", *_cells(cell))


#: Heat that a point gives to cells 0, 1, 2 and 3 steps away in one direction, in 64ths.
HEAT_SPREAD = (20, 15, 6, 1)
FINE_CELL_DEGREES = 0.001


def heat_map_pyramid(incidents: DataFrame, levels: int = 7, cell: float = FINE_CELL_DEGREES) -> DataFrame:
    """A smooth heat map at ``levels`` zoom levels: ``level, cell_y, cell_x, n, heat``.

    Each point spreads a heat of 1 over the cells around its own. Points are
    counted per cell first; the counts are then spread along the rows and,
    in a second pass, along the columns. Each level's cells are four times
    those of the level before. Heat is added up in whole numbers, so levels
    agree exactly.
    """
    reach = len(HEAT_SPREAD) - 1
    steps = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.lit(HEAT_SPREAD[abs(d)]).alias("w"))
                                for d in range(-reach, reach + 1)))).alias("step")
    spread = density_grid(incidents, cell).withColumn("heat", F.col("n"))
    for axis in ("cell_x", "cell_y"):
        other = "cell_y" if axis == "cell_x" else "cell_x"
        spread = spread.select(other, axis, "n", "heat", steps).groupBy(
            other, (F.col(axis) + F.col("step.d")).alias(axis)).agg(
            F.sum(F.when(F.col("step.d") == 0, F.col("n")).otherwise(0)).alias("n"),
            F.sum(F.col("heat") * F.col("step.w")).alias("heat"))
    whole = float(sum(HEAT_SPREAD) * 2 - HEAT_SPREAD[0]) ** 2
    at = lambda axis: F.floor(F.col(axis) / F.pow(F.lit(2.0), "level")).alias(axis)
    return spread.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).groupBy(
        "level", at("cell_y"), at("cell_x")).agg(F.sum("n").alias("n"), (F.sum("heat") / F.lit(whole)).alias("heat"))


def year_to_date(incidents: DataFrame, keys: tuple[str, ...] = ("district", "offense_code_group")) -> DataFrame:
    """Incidents per month and group, this year so far against the same months of last year.

    Every combination of ``keys`` that occurs has a row for every calendar
    month from the first to the last of ``occurred_on``. ``ytd_before`` is null
    unless last year's months are covered from January, and ``change`` also
    where last year had none.
    """
    month = F.trunc("occurred_on", "month").alias("month_start")
    counts = incidents.groupBy(*keys, month).agg(F.count("*").alias("n"))
    bounds = counts.agg(F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"))
    # One row: the months that the whole table covers.
    months = bounds.select("first_month", F.explode(
        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    every = counts.select(*keys).distinct().join(F.broadcast(months)).withColumn("n", F.lit(0))
    filled = every.unionByName(counts, allowMissingColumns=True).groupBy(*keys, "month_start").agg(
        F.sum("n").alias("n"), F.max("first_month").alias("first_month"))
    of_year = Window.partitionBy(*keys, F.year("month_start")).orderBy("month_start")
    summed = filled.withColumn("ytd", F.sum("n").over(of_year))
    before = F.lag("ytd", 12).over(Window.partitionBy(*keys).orderBy("month_start"))
    covered = F.add_months(F.trunc("month_start", "year"), -12) >= F.col("first_month")
    return summed.withColumn("ytd_before", F.when(covered, before)).select(
        *keys, "month_start", "n", "ytd", "ytd_before",
        F.when(F.col("ytd_before") > 0, (F.col("ytd") - F.col("ytd_before")) / F.col("ytd_before")).alias("change"))


def approx_distinct_incidents_by_month(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct incident numbers per (year, month).

    HyperLogLog++ sketches merge map-side, so the cost per group is a fixed
    few kilobytes however many rows it holds.
    """
    return incidents.groupBy("year", "month").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_incidents")
    )


def approx_daily_count_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per district.

    ``daily`` is the output of :func:`district_daily_counts`. The quantile
    sketch bounds the rank error to ``days / accuracy``.
    """
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return daily.groupBy("district").agg(
        F.count(F.lit(1)).alias("days"), q.alias("_q")
    ).select(
        "district", "days",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )
