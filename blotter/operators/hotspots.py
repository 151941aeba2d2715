"""Areas of the density grid where incidents concentrate significantly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.session import cut

#: A cell is hot from this many standard deviations on (5% of cells by chance, both ends counted).
HOT_Z = 1.96


def _neighbour_cells(steps: list[tuple[int, int]]):
    return F.inline(F.array(*[
        F.struct((F.col("cell_y") + y).alias("y"), (F.col("cell_x") + x).alias("x"), F.lit((y, x) == (0, 0)).alias("own"))
        for y, x in steps]))


def hot_cells(grid: DataFrame, hot_z: float = HOT_Z) -> DataFrame:
    """The cells of ``grid(cell_y, cell_x, n)`` with a significantly busy neighbourhood, with ``z``.

    ``z`` is the Getis-Ord statistic over a cell and the occupied cells that
    touch it by side or corner. Cells alike in count are never hot.
    """
    sums = grid.agg(F.count(F.lit(1)).alias("cells"), F.avg("n").alias("mean"),
                    F.avg(F.col("n").cast("double") * F.col("n")).alias("square")).first()
    spread = math.sqrt(max(0.0, sums["square"] - sums["mean"] ** 2)) if sums["cells"] > 1 else 0.0
    if not spread:
        return grid.withColumn("z", F.lit(None).cast("double")).where("false")
    cells, k = float(sums["cells"]), F.col("k")
    around = [(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]
    seen = grid.select("n", _neighbour_cells(around)).groupBy(F.col("y").alias("cell_y"), F.col("x").alias("cell_x")).agg(
        F.max(F.when(F.col("own"), F.col("n"))).alias("n"), F.sum("n").alias("near"), F.count(F.lit(1)).alias("k"))
    deviation = F.lit(spread) * F.sqrt((k * cells - k * k) / (cells - 1))
    z = F.when(deviation > 0, (F.col("near") - k * sums["mean"]) / deviation)
    return seen.where("n is not null").select("cell_y", "cell_x", "n", z.alias("z")).where(F.col("z") >= hot_z)


def hotspot_regions(grid: DataFrame) -> DataFrame:
    """Hot cells joined into regions: ``cell_y, cell_x, n, z, region``.

    Hot cells that touch belong together. Regions are numbered from 1, the
    busiest first; ties go to the region with the smallest cell.
    """
    hot = cut(hot_cells(cut(grid)))
    cell = F.struct("cell_y", "cell_x")
    ahead = hot.select(cell.alias("u"), _neighbour_cells([(0, 1), (1, -1), (1, 0), (1, 1)]))
    links = ahead.select("u", F.struct(F.col("y").alias("cell_y"), F.col("x").alias("cell_x")).alias("v")).join(
        hot.select(cell.alias("v")), "v", "left_semi")
    placed = hot.withColumn("node", cell).join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    order = Window.orderBy(F.desc("total"), "root")  # one row per region
    regions = placed.groupBy("root").agg(F.sum("n").alias("total")).select(
        "root", F.row_number().over(order).cast("int").alias("region"))
    return placed.join(regions, "root").select("cell_y", "cell_x", "n", "z", "region")
