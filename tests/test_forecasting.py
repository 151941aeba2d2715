"""Holt-Winters: the hand-derived series, fit guarantees and the Spark jobs."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from blotter.operators import forecasting, smoothing
from blotter.operators import holtwinters as hw
from blotter.plans import jobs

Y = np.array([10, 20, 14, 24, 18, 28], dtype=float)


def test_initial_state():
    level, trend, season = hw.initial_state(Y, 2)
    assert (level, trend) == (14.0, 2.0)
    assert list(season) == [-4.0, 4.0]


def test_components_sse_and_forecast():
    sse, level, trend, ring, path = hw.run(Y, 2, 0.5, 0.5, 0.5, keep_path=True)
    assert list(path["fitted"][:, 0]) == [12, 23.5, 18.875, 28.46875]
    assert list(path["level"][:, 0]) == [17, 19.75, 21.9375, 24.109375]
    assert list(path["trend"][:, 0]) == [2.5, 2.625, 2.40625, 2.2890625]
    assert list(path["season"][:, 0]) == [-3.5, 4.125, -3.71875, 4.0078125]
    assert sse[0] == 5.2353515625
    assert list(hw.forecast(level[0], trend[0], ring[0], 6, 2, 2)) == [22.6796875, 32.6953125]


def test_unknown_model_rejected():
    with pytest.raises(ValueError):
        hw.initial_state(Y, 2, "quadratic")


@pytest.mark.parametrize("model", [hw.ADDITIVE, hw.MULTIPLICATIVE])
def test_fit_beats_grid_and_start(model):
    rng = np.random.default_rng(7)
    t = np.arange(140)
    y = 20 + 0.05 * t + 4 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, len(t))
    a, b, g, sse = hw.fit(y, 7, model)
    grid = hw._grid(0.1)
    best_grid = np.nanmin(hw._sse_of(y, 7, grid, model))
    start = hw.run(y, 7, *hw.START_POINT, model=model)[0][0]
    assert sse <= best_grid * (1 + 1e-9) and sse <= start
    assert abs(hw.run(y, 7, a, b, g, model=model)[0][0] - sse) <= 1e-9 * max(1.0, sse)
    assert all(0 <= v <= 1 for v in (a, b, g))


def test_per_series_runs_each_series(spark):
    base = datetime.date(2020, 1, 1)
    rows = [("A", base + datetime.timedelta(days=i), int(v)) for i, v in enumerate([10, 20, 14, 24, 18, 28])]
    rows += [(None, base, 3), (None, base + datetime.timedelta(days=2), 5)]
    counts = spark.createDataFrame(rows, "district string, occurred_on date, n bigint")
    comps = forecasting.per_series(counts, ["district"], forecasting.COMPONENTS_SCHEMA,
                                   forecasting.components_task(2, (0.5, 0.5, 0.5)))
    got = {(r.district, r.t): r.fitted for r in comps.collect()}
    assert got == {("A", 2): 12.0, ("A", 3): 23.5, ("A", 4): 18.875, ("A", 5): 28.46875}
    sse = {r.district: (r.n, r.sse, r.status) for r in forecasting.per_series(
        counts, ["district"], forecasting.SSE_SCHEMA, forecasting.sse_task(2, (0.5, 0.5, 0.5))).collect()}
    assert sse["A"] == (6, 5.2353515625, "ok")
    assert sse[None] == (3, None, "too_short")


def test_district_jobs_consistent(spark, small_dir):
    fitted = {r.district: r for r in jobs.hw_fit(spark, small_dir).collect()}
    forecasts = jobs.district_forecast(spark, small_dir).collect()
    for r in forecasts:
        f = fitted[r.district]
        assert (r.alpha, r.beta, r.gamma) == (f.alpha, f.beta, f.gamma)
    assert {r.h for r in forecasts} == set(range(1, 29))
    start = {r.district: r.sse for r in jobs.hw_sse(spark, small_dir).collect()}
    for d, f in fitted.items():
        if f.sse is not None:
            assert f.sse <= start[d] + 1e-9


def _year_table(spark, monkeypatch, counts):
    """Typed incidents with a given number per day, in place of the parsed exports."""
    first = datetime.date(2015, 1, 1)
    rows = [("Theft", first + datetime.timedelta(days=day)) for day, n in enumerate(counts) for _ in range(int(n))]
    frame = spark.createDataFrame(rows, "offense_code_group string, occurred_on date")
    monkeypatch.setattr(jobs, "typed", lambda *_: frame)
    return first + datetime.timedelta(days=len(counts) - 1)


def test_daily_forecast_fits_and_predicts_a_year(spark, monkeypatch):
    rng = np.random.default_rng(5)
    day = np.arange(800)
    y = np.maximum(1, np.round(6 + 3 * np.sin(2 * np.pi * day / 365) + rng.normal(0, 1, 800)))
    last = _year_table(spark, monkeypatch, y)
    rows = sorted(jobs.daily_count_forecast(spark, "").collect(), key=lambda r: r.h)
    assert [(r.h, r.forecast_on) for r in rows] == [(h, last + datetime.timedelta(days=h)) for h in range(1, 366)]
    (a, b, g, sse), = {(r.alpha, r.beta, r.gamma, r.sse) for r in rows}
    found, level, trend, season = _scalar_components(list(y), 365, a, b, g)
    assert sse == pytest.approx(found, rel=1e-9)
    assert sse <= hw.run(y, 365, *hw.START_POINT)[0][0] * (1 + 1e-9)
    assert sse <= np.nanmin(hw._sse_of(y, 365, hw._grid(0.1), hw.ADDITIVE)) * (1 + 1e-9)
    expected = [int(level[-1] + h * trend[-1] + season[435 + h - 1]) for h in range(1, 366)]
    assert sum(r.n != n for r, n in zip(rows, expected)) <= 1  # truncation may fall either way at a whole number


def test_weekly_forecast_per_category(spark, monkeypatch):
    weeks = np.tile(np.arange(1, 53), 3)
    last = _year_table(spark, monkeypatch, np.repeat(weeks, 7)[:110 * 7])
    rows = {r.h: r for r in jobs.category_weekly_forecast(spark, "").collect()}
    assert sorted(rows) == list(range(1, 53)) and {r.status for r in rows.values()} == {"ok"}
    monday = last - datetime.timedelta(days=last.weekday())
    assert rows[3].forecast_on == monday + datetime.timedelta(days=21)
    _year_table(spark, monkeypatch, [1] * 100)
    assert [(r.h, r.status, r.forecast) for r in jobs.category_weekly_forecast(spark, "").collect()] == [(0, "too_short", None)]


def test_multiplicative_fit_of_districts(spark, small_dir):
    counts = {}
    for r in jobs.district_daily_counts(spark, small_dir).orderBy("occurred_on").collect():
        counts.setdefault(r.district, []).append(float(r.n))
    fitted = jobs.hw_fit_multiplicative(spark, small_dir).collect()
    assert {r.district for r in fitted} == set(counts)
    for r in fitted:
        y = np.array(counts[r.district])
        if len(y) < 14:
            assert r.sse is None
            continue
        assert r.sse == pytest.approx(_scalar_components(list(y), 7, r.alpha, r.beta, r.gamma, True)[0], rel=1e-9)
        assert r.sse <= np.nanmin(hw._sse_of(y, 7, hw._grid(0.1), hw.MULTIPLICATIVE)) * (1 + 1e-9)


def test_backtest_of_a_steady_series_has_no_error():
    dates = pd.Series(pd.date_range("2020-01-01", periods=500))
    rows = forecasting.backtest_task(7, 28, 12)(dates, np.tile([3.0, 5, 4, 6, 5, 8, 9], 72)[:500])
    assert len(rows) == 12 * 28
    assert max(abs(r["forecast"] - r["actual"]) for r in rows) < 1e-6


def test_moving_average_does_not_flip_its_kernel(spark):
    days = [(datetime.date(2020, 1, d), d * d) for d in range(1, 6)]
    series = spark.createDataFrame(days, "occurred_on date, y bigint")
    found = smoothing.weighted_moving_average(series, (0.5, 0.25, 0.0)).orderBy("occurred_on").collect()
    assert [r.wma for r in found] == [0.5 * 1 + 0.25 * 4, 0.5 * 4 + 0.25 * 9, 0.5 * 9 + 0.25 * 16]


def _scalar_components(y, p, a, b, g, multiplicative=False):
    """Plain loop of the recurrence, straight from its formulas."""
    level, trend, season = hw.initial_state(y, p, hw.MULTIPLICATIVE if multiplicative else hw.ADDITIVE)
    L, B, S = [level], [trend], list(season)
    sse = 0.0
    for i in range(len(y) - p):
        fitted = (L[i] + B[i]) * S[i] if multiplicative else L[i] + B[i] + S[i]
        sse += (y[i + p] - fitted) ** 2
        weight = y[i + p] / S[i] if multiplicative else y[i + p] - S[i]
        L.append(a * weight + (1 - a) * (L[i] + B[i]))
        B.append(b * (L[i + 1] - L[i]) + (1 - b) * B[i])
        s_weight = y[i + p] / L[i + 1] if multiplicative else y[i + p] - L[i + 1]
        S.append(g * s_weight + (1 - g) * S[i])
    return sse, L, B, S


@pytest.mark.parametrize("multiplicative", [False, True])
def test_vectorised_recurrence_equals_plain_loop(spark, small_dir, multiplicative):
    from pyspark.sql import functions as F

    counts = jobs.district_daily_counts(spark, small_dir).where(F.col("district") == "C6").orderBy("occurred_on")
    y = np.array([r.n for r in counts.collect()], dtype=float)
    rng = np.random.default_rng(3)
    params = rng.uniform(0, 1, size=(20, 3))
    model = hw.MULTIPLICATIVE if multiplicative else hw.ADDITIVE
    sse = hw.run(y, 7, params[:, 0], params[:, 1], params[:, 2], model=model)[0]
    for k, (a, b, g) in enumerate(params):
        expected, L, B, S = _scalar_components(list(y), 7, a, b, g, multiplicative)
        assert sse[k] == pytest.approx(expected, rel=1e-12)
    a, b, g = params[0]
    _, level, trend, ring, _ = hw.run(y, 7, a, b, g, model=model)
    expected, L, B, S = _scalar_components(list(y), 7, a, b, g, multiplicative)
    n = len(y)
    got = hw.forecast(level[0], trend[0], ring[0], n, 7, 10, model)
    want = [((L[n - 7] + h * B[n - 7]) * S[n - 7 + (h - 1) % 7]) if multiplicative
            else (L[n - 7] + h * B[n - 7] + S[n - 7 + (h - 1) % 7]) for h in range(1, 11)]
    assert np.allclose(got, want, rtol=1e-12)


def _start_state_by_hand(y, p, multiplicative=False):
    """The start state written out from its description, with plain loops."""
    head = [float(v) for v in y[: 2 * p]]
    h = p // 2
    m = {}
    for t in range(h, 2 * p - h):
        if p % 2:
            m[t] = sum(head[t - h:t + h + 1]) / p
        else:
            m[t] = (0.5 * head[t - h] + sum(head[t - h + 1:t + h]) + 0.5 * head[t + h]) / p
    ts = sorted(m)
    xs = list(range(1, len(ts) + 1))
    ms = [m[t] for t in ts]
    xbar, mbar = sum(xs) / len(xs), sum(ms) / len(ms)
    slope = sum((x - xbar) * (v - mbar) for x, v in zip(xs, ms)) / sum((x - xbar) ** 2 for x in xs)
    level = mbar - slope * xbar
    r = []
    for i in range(2 * p):
        if i in m and m[i] != 0:
            r.append(head[i] / m[i] if multiplicative else head[i] - m[i])
        else:
            r.append(0.0)
    s = []
    for j in range(p):
        a, b = r[j], r[j + p]
        s.append(a + b if a == 0 or b == 0 else (a + b) / 2)
    centre = sum(s) / p
    return level, slope, [v / centre if multiplicative else v - centre for v in s]


@pytest.mark.parametrize("p", [7, 4])
@pytest.mark.parametrize("multiplicative", [False, True])
def test_start_state_matches_description(p, multiplicative):
    rng = np.random.default_rng(p)
    y = rng.poisson(6, size=5 * p).astype(float) + 1
    y[2] = 0 if not multiplicative else y[2]
    level, trend, season = hw.initial_state(y, p, hw.MULTIPLICATIVE if multiplicative else hw.ADDITIVE)
    want_level, want_trend, want_season = _start_state_by_hand(y, p, multiplicative)
    assert level == pytest.approx(want_level, rel=1e-12, abs=1e-12)
    assert trend == pytest.approx(want_trend, rel=1e-12, abs=1e-12)
    assert np.allclose(season, want_season, rtol=1e-12, atol=1e-12)


def test_exact_mean_keeps_zero_residual():
    # Seven counts summing to 7: the centred mean is exactly 1, so a count of 1
    # there leaves a residual of exactly 0, which the phase rule treats as missing.
    y = np.array([2, 1, 1, 1, 1, 1, 0, 0, 0, 0, 3, 4, 1, 2], dtype=float)
    _, _, season = hw.initial_state(y, 7)
    _, _, want = _start_state_by_hand(list(y), 7)
    assert np.allclose(season, want, rtol=0, atol=1e-15)
    assert season[0] == pytest.approx(-0.5510204081632654)
