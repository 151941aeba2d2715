"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut


def _hang_on_lowest(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``v`` of every node ``u`` to the lowest node around ``u``.

    The minimum is combined inside each task and written out before the
    join, so adaptive execution can split a node that has very many links.
    """
    lowest = cut(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
    return links.join(lowest, "u").where(keep)


def _star_round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _hang_on_lowest(both, "v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    large = cut(large)
    small = _hang_on_lowest(large, "true")
    return cut(small.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
               .unionByName(small.select("u", F.col("low").alias("v"))).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links(u, v)`` but the roots themselves.

    ``root`` is the lowest node that can be reached. Alternating large-star
    and small-star rounds hang nodes on ever lower neighbours until nothing
    changes; the number of rounds grows with the logarithm of a chain's
    length. Self links and repeated links are fine; rows with a null end are
    ignored, and no links give no rows.
    """
    links = cut(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before, now = None, _state(links)
    while now[0] and now != before:
        links = _star_round(links)
        before, now = now, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
