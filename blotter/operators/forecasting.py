"""Holt-Winters jobs over many series, one series per task.

The incident counts are aggregated by Spark first (one row per series and
period), then ``groupBy(keys).applyInPandas`` hands each series to one task,
where :mod:`blotter.operators.holtwinters` runs the recurrence with NumPy.
Series are independent, so they spread over the cluster; a series has one
row per period, so its size is bounded by its time span.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.operators import holtwinters as hw

SINGLE_SERIES_KEY = "_series"


def _ship_code_with_functions() -> None:
    """Send this package's code along with the per-series functions.

    The grouped functions call into this package on the executors. Pickling
    the package by value lets them run where it is not installed, as when a
    job is started from a notebook or a checkout.
    """
    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def _series_values(pdf: pd.DataFrame, date: str, value: str, fill: bool, step_days: int):
    """Sorted dates and values of one series, zero-filled when ``fill``."""
    pdf = pdf.sort_values(date)
    dates = pd.to_datetime(pdf[date])
    values = pdf[value].to_numpy(dtype=float)
    if fill and len(pdf):
        full = pd.date_range(dates.iloc[0], dates.iloc[-1], freq=f"{step_days}D")
        values = pd.Series(values, index=dates.to_numpy()).reindex(full, fill_value=0.0).to_numpy(dtype=float)
        dates = pd.Series(full)
    return dates.reset_index(drop=True), values


def per_series(counts: DataFrame, keys: Sequence[str], schema: str,
               task: Callable[[pd.Series, np.ndarray], list[dict]],
               date: str = "occurred_on", value: str = "n", fill: bool = True,
               step_days: int = 1) -> DataFrame:
    """Run ``task(dates, y)`` on every series of ``counts`` in parallel.

    ``counts`` has one row per (keys..., date) with a count in ``value``.
    ``task`` returns output rows as dicts without the key columns; ``schema``
    names the task's columns, which follow the keys in the result.
    """
    _ship_code_with_functions()
    keys = list(keys)
    if not keys:
        counts = counts.withColumn(SINGLE_SERIES_KEY, F.lit(0))
        group_keys = [SINGLE_SERIES_KEY]
    else:
        group_keys = keys
    task_schema = StructType.fromDDL(schema)
    out_schema = StructType(_key_fields(counts, group_keys) + list(task_schema.fields))
    names = [f.name for f in out_schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        dates, y = _series_values(pdf, date, value, fill, step_days)
        rows = task(dates, y)
        key_values = {k: pdf[k].iloc[0] for k in group_keys}
        frame = pd.DataFrame([{**key_values, **r} for r in rows], columns=names)
        return frame

    # The rows are few (one per series and period) but each series costs a
    # fit, so the series are hashed over as many partitions as the cluster
    # runs tasks at once; an explicit count is not merged away by adaptive
    # execution, which would otherwise pack every series into one task.
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    spread_series = counts.select(*group_keys, date, value).repartition(parallelism, *group_keys)
    result = spread_series.groupBy(*group_keys).applyInPandas(run, out_schema)
    return result.drop(SINGLE_SERIES_KEY) if not keys else result


def _days(dates: pd.Series, index: int, offset_days: int = 0):
    return (dates.iloc[index] + pd.Timedelta(days=offset_days)).date()


# ---------------------------------------------------------------- tasks


def initial_state_task(period: int, model: str = hw.ADDITIVE):
    def task(dates, y):
        if len(y) < 2 * period:
            return []
        level, trend, season = hw.initial_state(y, period, model)
        return [
            {"phase": j, "level": level, "trend": trend, "season": float(season[j])}
            for j in range(period)
        ]

    return task


INITIAL_STATE_SCHEMA = "phase int, level double, trend double, season double"


def components_task(period: int, params=hw.START_POINT, model: str = hw.ADDITIVE):
    def task(dates, y):
        if len(y) < 2 * period:
            return []
        _, _, _, _, path = hw.run(y, period, *params, model=model, keep_path=True)
        return [
            {
                "t": t, "occurred_on": _days(dates, t), "y": float(y[t]),
                "fitted": float(path["fitted"][t - period, 0]),
                "level": float(path["level"][t - period, 0]),
                "trend": float(path["trend"][t - period, 0]),
                "season": float(path["season"][t - period, 0]),
            }
            for t in range(period, len(y))
        ]

    return task


COMPONENTS_SCHEMA = (
    "t int, occurred_on date, y double, fitted double, level double, trend double, season double"
)


def sse_task(period: int, params=hw.START_POINT, model: str = hw.ADDITIVE):
    def task(dates, y):
        if len(y) < 2 * period:
            return [{"n": len(y), "sse": None, "status": "too_short"}]
        sse = hw.run(y, period, *params, model=model)[0][0]
        return [{"n": len(y), "sse": float(sse), "status": "ok"}]

    return task


SSE_SCHEMA = "n int, sse double, status string"


def fit_task(period: int, model: str = hw.ADDITIVE):
    def task(dates, y):
        if len(y) < 2 * period:
            return [{"alpha": None, "beta": None, "gamma": None, "sse": None}]
        a, b, g, sse = hw.fit(y, period, model)
        return [{"alpha": a, "beta": b, "gamma": g, "sse": sse}]

    return task


FIT_SCHEMA = "alpha double, beta double, gamma double, sse double"


def _forecast_rows(dates, y, period, params, model, horizon, step_days):
    _, level, trend, ring, _ = hw.run(y, period, *params, model=model)
    values = hw.forecast(level[0], trend[0], ring[0], len(y), period, horizon, model)
    last = len(y) - 1
    return [
        {"h": h, "forecast_on": _days(dates, last, step_days * h), "forecast": float(values[h - 1])}
        for h in range(1, horizon + 1)
    ]


def forecast_task(period: int, horizon: int, params=hw.START_POINT, model: str = hw.ADDITIVE,
                  step_days: int = 1):
    def task(dates, y):
        if len(y) < 2 * period:
            return []
        return _forecast_rows(dates, y, period, params, model, horizon, step_days)

    return task


FORECAST_SCHEMA = "h int, forecast_on date, forecast double"


def fit_forecast_task(period: int, horizon: int, model: str = hw.ADDITIVE, step_days: int = 1,
                      short_row: bool = False):
    """Fit the parameters, then forecast with them.

    A series shorter than two periods gives no rows, or with ``short_row``
    a single row with h 0 and status 'too_short'.
    """

    def task(dates, y):
        if len(y) < 2 * period:
            if not short_row:
                return []
            return [{"h": 0, "forecast_on": None, "forecast": None, "alpha": None, "beta": None,
                     "gamma": None, "sse": None, "status": "too_short"}]
        a, b, g, sse = hw.fit(y, period, model)
        rows = _forecast_rows(dates, y, period, (a, b, g), model, horizon, step_days)
        return [{**r, "alpha": a, "beta": b, "gamma": g, "sse": sse, "status": "ok"} for r in rows]

    return task


FIT_FORECAST_SCHEMA = (
    "h int, forecast_on date, forecast double, alpha double, beta double, gamma double, "
    "sse double, status string"
)


def backtest_task(period: int, horizon: int, origins: int, model: str = hw.ADDITIVE):
    """Refit at ``origins`` cut-offs, ``horizon`` apart, ending ``horizon`` before the end.

    Each cut-off uses only the values up to it; the forecasts for the next
    ``horizon`` periods are scored against the values that followed.
    """

    def task(dates, y):
        rows = []
        n = len(y)
        for k in range(origins, 0, -1):
            cut = n - k * horizon
            if cut < 2 * period:
                continue
            train = y[:cut]
            a, b, g, _ = hw.fit(train, period, model)
            _, level, trend, ring, _ = hw.run(train, period, a, b, g, model=model)
            values = hw.forecast(level[0], trend[0], ring[0], cut, period, horizon, model)
            for h in range(1, horizon + 1):
                actual = float(y[cut - 1 + h])
                rows.append({
                    "cutoff": _days(dates, cut - 1), "h": h, "forecast_on": _days(dates, cut - 1 + h),
                    "forecast": float(values[h - 1]), "actual": actual,
                    "abs_error": abs(float(values[h - 1]) - actual),
                    "alpha": a, "beta": b, "gamma": g,
                })
        return rows

    return task


BACKTEST_SCHEMA = (
    "cutoff date, h int, forecast_on date, forecast double, actual double, abs_error double, "
    "alpha double, beta double, gamma double"
)


def forecast_range_task(period: int, horizon: int, outside: int = 20):
    """Fit and forecast, with a range that leaves out one in ``outside`` earlier misses on each side.

    The series is ended early after each of its days, from two periods on, and
    forecast from there with the same parameters. One run over the series
    passes through all those states, so each costs only its forecasts.
    """
    def task(dates, y):
        n = len(y)
        if n < 2 * period:
            return []
        a, b, g, _ = hw.fit(y, period)
        _, level, trend, ring, path = hw.run(y, period, a, b, g, keep_path=True)
        ahead = hw.forecast(level[0], trend[0], ring[0], n, period, horizon)
        # S[0 .. n-1]: the starting season, then one new value per step.
        seasons = np.concatenate([hw.initial_state(y, period)[2], path["season"][:, 0]])
        ends = np.arange(2 * period, n)
        rows = []
        for h in range(1, horizon + 1):
            j = ends[ends + h <= n]
            earlier = (path["level"][j - period - 1, 0] + h * path["trend"][j - period - 1, 0]
                       + seasons[j - period + (h - 1) % period])
            misses = np.sort(y[j + h - 1] - earlier)
            m, point = len(misses), float(ahead[h - 1])
            # Rounded up to whole misses, counted from 0.
            low, high = -(-m // outside) - 1, -(-m * (outside - 1) // outside) - 1
            rows.append({"h": h, "forecast_on": _days(dates, n - 1, h), "forecast": point,
                         "low": point + float(misses[low]) if m else None,
                         "high": point + float(misses[high]) if m else None,
                         "misses": m, "alpha": a, "beta": b, "gamma": g})
        return rows

    return task


RANGE_SCHEMA = ("h int, forecast_on date, forecast double, low double, high double, misses int, "
                "alpha double, beta double, gamma double")


def season_lengths_task(noise: float = 0.01):
    """Cycles that stand out in the power spectrum, as they would by chance in ``noise`` of all series."""
    def task(dates, y):
        most = len(y) // 2
        if most < 2 or np.ptp(y) == 0:
            return []
        power = np.abs(np.fft.rfft(y - y.mean())[1:most + 1]) ** 2
        share = power / power.sum()
        found = np.flatnonzero(share > np.log(most / noise) / most) + 1
        return [{"cycles": int(k), "period": len(y) / int(k), "share": float(share[k - 1])} for k in found if k >= 2]

    return task


SEASON_SCHEMA = "cycles int, period double, share double"


def level_runs(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the cheapest division of ``x`` into runs starts its runs.

    A division costs the squared distances to its runs' means, and ``penalty``
    for every run after the first. Runs have ``shortest`` values at least. Of
    equally cheap divisions that with the fewest runs is chosen, then the one
    with the earliest changes.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    total, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    even = 1e-9 * max(squares[-1], 1e-300)
    cost, runs, ends = np.full(n + 1, np.inf), np.zeros(n + 1), np.zeros(n + 1, int)
    cost[n] = -penalty
    # Ends that can never be part of the cheapest division again are dropped.
    open_ends = np.array([n])
    for start in range(n - shortest, -1, -1):
        if start + shortest < n and np.isfinite(cost[start + shortest]):
            open_ends = np.r_[start + shortest, open_ends]
        size = open_ends - start
        inside = squares[open_ends] - squares[start] - (total[open_ends] - total[start]) ** 2 / size
        whole = inside + penalty + cost[open_ends]
        near = np.flatnonzero(whole <= whole.min() + even)
        best = near[np.lexsort((open_ends[near], runs[open_ends[near]]))[0]]
        cost[start], runs[start], ends[start] = whole[best], runs[open_ends[best]] + 1, open_ends[best]
        open_ends = open_ends[inside + cost[open_ends] <= whole.min() + penalty + even]
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def level_changes_task(shortest: int = 28, strictness: float = 3.0):
    """Runs of days at a lasting level, the month of the year aside."""
    def task(dates, y):
        month = dates.dt.month.to_numpy()
        usual = np.bincount(month, y, 13) / np.maximum(np.bincount(month, minlength=13), 1)
        x = y - usual[month]
        jitter = np.mean(np.diff(x) ** 2) / 2 if len(x) > 1 else 0.0
        starts = level_runs(x, shortest, strictness * jitter * np.log(len(x)))
        return [{"run": i, "first_on": _days(dates, a), "last_on": _days(dates, b - 1), "mean_count": float(y[a:b].mean())}
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(y)]), 1)]

    return task


LEVEL_SCHEMA = "run int, first_on date, last_on date, mean_count double"


def unusual_days(components: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Days whose count lies more than ``deviations`` standard errors from the fitted value.

    ``components`` has ``district, occurred_on, y, fitted``. The standard error
    is that of the district's whole series, one row per day; ``z`` is the
    day's error in its units. A series that is fitted exactly has no such day.
    """
    error = F.col("y") - F.col("fitted")
    spread = F.sqrt(F.avg(error * error).over(Window.partitionBy("district")))
    rated = components.select("district", "occurred_on", "y", "fitted", error.alias("error"), spread.alias("spread"))
    return rated.where(F.abs("error") > F.lit(float(deviations)) * F.col("spread")).select(
        "district", "occurred_on", "y", "fitted", (F.col("error") / F.col("spread")).alias("z"))
