"""Daily series and moving averages over them, as Spark window functions.

A series is ``(keys..., date, y)`` with one row per date from its first to
its last date, zeros filled. Moving averages are windows partitioned by the
series keys and ordered by date, so each series is handled by one task and
different series run in parallel. A series holds one row per day, so its
size is set by the time span, not by the number of incidents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the weighted moving average of the daily series.
DEFAULT_KERNEL = (0.25, 0.5, 0.25)


def fill_daily(counts: DataFrame, keys: Sequence[str] = (), date: str = "occurred_on",
               value: str = "n", step_days: int = 1) -> DataFrame:
    """``(keys..., date, y)`` with every date from each series' first to last.

    Dates without a count get 0. Keys are matched null-safely, so a null
    key is a series of its own.
    """
    bounds = counts.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    step = F.expr(f"INTERVAL {int(step_days)} DAYS")
    days = bounds.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.explode(F.sequence("_lo", "_hi", step)).alias("_d"),
    )
    facts = counts.select(*keys, date, F.col(value).alias("_n"))
    cond = [F.col(f"_k{i}").eqNullSafe(F.col(k)) for i, k in enumerate(keys)] + [F.col("_d") == F.col(date)]
    joined = days.join(facts, reduce(lambda a, b: a & b, cond), "left")
    return joined.select(
        *[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], F.col("_d").alias(date),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("y"),
    )


def _window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date)


def weighted_moving_average(series: DataFrame, kernel: Sequence[float] = DEFAULT_KERNEL,
                            keys: Sequence[str] = (), date: str = "occurred_on") -> DataFrame:
    """``wma[j] = sum(kernel[i] * y[j+i])`` for every date with a full frame.

    The kernel is not flipped; the last ``len(kernel) - 1`` dates of each
    series have no row.
    """
    w = _window(keys, date)
    terms = [F.lit(float(k)) * F.lead("y", i).over(w) for i, k in enumerate(kernel)]
    wma = reduce(lambda a, b: a + b, terms)
    return series.select(*keys, date, wma.alias("wma")).where(F.col("wma").isNotNull())


def centred_moving_average(period: int, keys: Sequence[str] = (), date: str = "occurred_on") -> Column:
    """Centred moving average of ``y`` for ``period``, null on partial frames.

    Odd periods average ``period`` values; even periods use ``period + 1``
    values with half weight at both ends.
    """
    w = _window(keys, date)
    h = period // 2
    if period % 2:
        frame = w.rowsBetween(-h, h)
        full = F.count("y").over(frame) == F.lit(period)
        return F.when(full, F.sum("y").over(frame) / F.lit(float(period)))
    inner = w.rowsBetween(-(h - 1), h - 1)
    ends = F.lag("y", h).over(w) + F.lead("y", h).over(w)
    # Sum first, divide once: exact for whole counts.
    return F.when(
        ends.isNotNull(),
        (F.lit(0.5) * ends + F.sum("y").over(inner)) / F.lit(float(period)),
    )
