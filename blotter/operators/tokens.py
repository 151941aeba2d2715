"""Token counts over the raw export lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import split_dropping_trailing

# Tokens the token report leaves out, compared case-sensitively.
STOP_TOKENS = ("ads", "dsa")


def token_counts(lines: DataFrame, stop: Sequence[str] = STOP_TOKENS) -> DataFrame:
    """Occurrences of every comma-separated token of every line.

    Lines are split at each comma, quotes ignored, with trailing empty
    pieces dropped. The count is a partial aggregation, so frequent tokens
    such as the empty one collapse inside each task before the shuffle.
    """
    tokens = lines.select(F.explode(split_dropping_trailing(F.col("line"), ",")).alias("token"))
    if stop:
        tokens = tokens.where(~F.col("token").isin(*stop))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def first_tokens(counts: DataFrame, rows: int = 10) -> DataFrame:
    """The ``rows`` smallest tokens in code-point order, ranked from 1.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point. The limit plans as a per-task top-k followed by one small merge.
    """
    first = counts.orderBy("token").limit(rows)
    return first.select(
        F.row_number().over(Window.orderBy("token")).cast("int").alias("rank"), "token", "n"
    )
