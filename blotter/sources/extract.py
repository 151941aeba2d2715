"""Read the six-column search extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_COLUMNS = ["incident_number", "offense_code_group", "occurred_on_date", "street", "lat", "long"]

# First field of the extract's header line, which recurs inside the file.
HEADER_FIRST_FIELD = "INCIDENT_NUMBER"


def extract_rows(lines: DataFrame) -> DataFrame:
    """Extract rows from ``(line_id, line)``, header lines skipped.

    Lines are split at every comma, quotes ignored; missing pieces become
    empty strings, so no column is ever null. ``row_id`` is the line id.
    """
    pieces = F.split(F.col("line"), ",")
    return lines.where(F.substring_index("line", ",", 1) != F.lit(HEADER_FIRST_FIELD)).select(
        F.col("line_id").alias("row_id"),
        *[
            F.coalesce(F.get(pieces, F.lit(i)), F.lit("")).alias(name)
            for i, name in enumerate(EXTRACT_COLUMNS)
        ],
    )
