"""Offense groups that occur together in one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet


def offense_pairs(incidents: DataFrame) -> DataFrame:
    """Pairs of offense groups that share incidents: ``group_a, group_b, n, n_a, n_b, lift``.

    An incident is one ``id``, its groups the distinct ones of all its rows.
    ``n`` incidents have both groups, ``n_a`` and ``n_b`` have each; ``lift``
    is how many times more often they meet than if groups were independent.
    ``group_a`` comes before ``group_b`` in code point order.
    """
    spark = incidents.sparkSession
    per_incident = incidents.groupBy("id").agg(F.sort_array(F.collect_set("offense_code_group")).alias("groups"))
    sets = spark.read.parquet(write_parquet(per_incident, new_run_folder(spark, "incident_groups")))
    single = sets.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    later = F.explode(F.slice("groups", F.col("place") + 2, F.size("groups")))
    pairs = (sets.where(F.size("groups") > 1).select("groups", F.posexplode("groups").alias("place", "group_a"))
             .select("group_a", later.alias("group_b")).groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.join(single.select(F.col("group").alias("group_a"), F.col("n").alias("n_a")), "group_a")
            .join(single.select(F.col("group").alias("group_b"), F.col("n").alias("n_b")), "group_b")
            .select("group_a", "group_b", "n", "n_a", "n_b",
                    (F.col("n") * F.lit(float(sets.count())) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
