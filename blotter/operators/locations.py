"""Coordinates for incidents that were exported without any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import new_run_folder
from blotter.sources.incident_lines import REASON_NO_LATITUDE
from blotter.sources.sinks import write_parquet


def street_key(street: Column) -> Column:
    """A street in lower case with single spaces and none around it; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(street, " +", " "))), F.lit(""))


def _mean_points(known: DataFrame, key: str, prefix: str) -> DataFrame:
    return known.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg("latitude").alias(f"{prefix}_latitude"), F.avg("longitude").alias(f"{prefix}_longitude"))


def repair_locations(classified: DataFrame) -> DataFrame:
    """A place for every incident line that lacks one: ``line_id, id, latitude, longitude, located_by``.

    ``classified`` are lines with their typed columns and rejection reason.
    Lines to repair are accepted ones with an unknown coordinate (-1), and
    those rejected for want of a latitude alone. They get the mean of the
    known points of the same incident number (``incident``), else of the same
    street (``street``), else none. A mean is one row per key, formed inside
    each task first, so a busy street costs no more than others.
    """
    spark = classified.sparkSession
    accepted = F.col("reason").isNull()
    unknown = (F.col("latitude") == -1) | (F.col("longitude") == -1)
    typed = F.col("offense_code").isNotNull() & F.col("month").isNotNull() & F.col("hour").isNotNull() & F.col("occurred_on").isNotNull()
    lost = (accepted & unknown) | ((F.col("reason") == REASON_NO_LATITUDE) & typed)
    lines = classified.select("line_id", "id", street_key(F.col("street")).alias("street"), "latitude", "longitude",
                              F.coalesce(lost, F.lit(False)).alias("lost"), accepted.alias("accepted"))
    lines = spark.read.parquet(write_parquet(lines.where("lost or accepted"), new_run_folder(spark, "incident_points")))
    known = lines.where("not lost")
    found = lines.where("lost").select("line_id", "id", "street").join(
        _mean_points(known, "id", "own"), "id", "left").join(_mean_points(known, "street", "street"), "street", "left")
    return found.select(
        "line_id", "id", F.coalesce("own_latitude", "street_latitude").alias("latitude"),
        F.coalesce("own_longitude", "street_longitude").alias("longitude"),
        F.when(F.col("own_latitude").isNotNull(), "incident").when(F.col("street_latitude").isNotNull(), "street")
        .otherwise("none").alias("located_by"))
