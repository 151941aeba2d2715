"""Joining incidents to the offense code list.

Code keys are compared as exact strings, so '00289', '289' and ' 289' are
three codes. The code list is tiny next to the incidents and one code (the
traffic collisions) carries a large share of them, so a shuffled join on
the code would put that share in one task. The full outer join is therefore
written as a left join plus the codes no incident uses, which
keeps the incidents where they are as long as Spark finds the list small enough
to broadcast. If it is not, adaptive execution can split the hot code of a left
join, which it could not do in a full outer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.tables import sort_rows

JOIN_COLUMNS = ["INCIDENT_NUMBER", "NAME", "OFFENSE_CODE_GROUP", "DISTRICT", "Lat", "Long"]


def incident_code_join(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Full outer join of incidents (``OFFENSE_CODE``) and codes (``code``, ``name``).

    Returns the six report columns, sorted by incident number, nulls first.
    """
    codes = codes.select(F.col("code"), F.col("name").alias("NAME"))
    inc = incidents.select("INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP",
                           "DISTRICT", "Lat", "Long")
    left = inc.join(codes, inc["OFFENSE_CODE"] == codes["code"], "left")
    used = inc.select(F.col("OFFENSE_CODE").alias("code")).where(F.col("code").isNotNull()).distinct()
    unused = codes.join(used, "code", "left_anti").select(
        F.lit(None).cast("string").alias("INCIDENT_NUMBER"), "NAME",
        *[F.lit(None).cast("string").alias(c) for c in JOIN_COLUMNS[2:]],
    )
    return sort_rows(left.select(*JOIN_COLUMNS).unionByName(unused), ["INCIDENT_NUMBER", "NAME"])


def unmatched_offense_codes(incident_codes: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes found on exactly one side, with their row counts.

    ``incident_codes`` has an ``OFFENSE_CODE`` column (nulls ignored) and
    ``codes`` a ``code`` column. Both sides are aggregated before the join,
    so the join sees one row per distinct code.
    """
    used = (
        incident_codes.where(F.col("OFFENSE_CODE").isNotNull())
        .groupBy(F.col("OFFENSE_CODE").alias("code"))
        .agg(F.count(F.lit(1)).alias("n_used"))
    )
    listed = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n_listed"))
    both = used.join(listed, "code", "full")
    return both.where(F.col("n_used").isNull() | F.col("n_listed").isNull()).select(
        "code",
        F.when(F.col("n_listed").isNull(), F.lit("incidents_only")).otherwise(F.lit("list_only")).alias("side"),
        F.coalesce("n_used", "n_listed").alias("n"),
    )
