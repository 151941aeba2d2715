"""Suggestions, chosen seeds, the heat map pyramid, forecast ranges, level changes and seasons against plain versions."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pandas as pd
import pytest

from blotter.operators import clustering, forecasting, profiles, suggestions
from blotter.operators import holtwinters as hw
from blotter.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_everything(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcé", k=rng.choice([1, 2, 3, 5, 8, 12])))
    rows = [(" ".join(word() for _ in range(3)), word().upper()) for _ in range(60)] + [(None, ""), ("  ", None)]
    asked = [(i, " ".join(word() for _ in range(2)), word()) for i in range(40)] + [(90, None, " "), (91, "zzzzzzzzzzzz", "q  q")]
    known = {"ty": collections.Counter(w for a, _ in rows for w in (a or "").lower().split(" ") if w),
             "street": collections.Counter(w for _, b in rows for w in (b or "").lower().split(" ") if w)}
    expected = set()
    for request, ty, street in asked:
        for field, text in (("ty", ty), ("street", street)):
            for position, w in enumerate([w for w in (text or "").lower().split(" ") if w], 1):
                if w not in known[field]:
                    distance, _, best = min((edits(w, k), -n, k) for k, n in known[field].items())
                    expected.add((request, field, position, w, *((best, distance) if distance < 5 else (None, None))))
    found = suggestions.suggest(spark.createDataFrame(asked, "request_id long, ty string, street string"),
                                spark.createDataFrame(rows, "a string, b string"), {"ty": "a", "street": "b"})
    assert set(map(tuple, found.collect())) == expected


def test_chosen_seeds(spark, small_dir):
    few = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0), (None, 1.0)], "x double, y double")
    assert clustering.chosen_seeds(few, 10) == [(1, 1.0, 2.0), (2, 3.0, 4.0)]
    points = clustering.points(jobs.typed(spark, small_dir)).select("x", "y").cache()
    seeds = clustering.chosen_seeds(points, 10)
    assert seeds == clustering.chosen_seeds(points.repartition(5), 10)
    assert {(x, y) for _, x, y in seeds} <= set(map(tuple, points.collect())) and len(set(seeds)) == 10
    given = sum(r["sse"] for r in jobs.location_clustering(spark, small_dir).collect())
    assert sum(r.sse for r in clustering.fit(points, {0: seeds})) <= 1.1 * given


def test_heat_map_equals_direct_sum(spark):
    rng = random.Random(5)
    points = [(42 + rng.randint(0, 9) / 1000 + 0.0005, -71 - rng.randint(0, 9) / 1000 - 0.0005) for _ in range(30)] + [(-1.0, -1.0)]
    weight = {d: w / 64 for d, w in zip(range(-3, 4), (1, 6, 15, 20, 15, 6, 1))}
    heat, n = collections.Counter(), collections.Counter()
    for y, x in points[:-1]:
        cell = int(np.floor(y / 0.001)), int(np.floor(x / 0.001))
        for level in range(3):
            n[level, cell[0] >> level, cell[1] >> level] += 1
            for dy, dx in itertools.product(weight, weight):
                heat[level, (cell[0] + dy) >> level, (cell[1] + dx) >> level] += weight[dy] * weight[dx]
    table = spark.createDataFrame(points, "latitude double, longitude double")
    found = {(r["level"], r["cell_y"], r["cell_x"]): (r["n"], r["heat"]) for r in profiles.heat_map_pyramid(table, 3).collect()}
    assert found == {k: (n[k], pytest.approx(h)) for k, h in heat.items()}


def test_forecast_ranges_equal_shortened_series():
    rng = np.random.default_rng(1)
    y = rng.poisson(5, 60) + np.tile([0, 1, 2, 3, 2, 1, 0], 9)[:60]
    dates = pd.Series(pd.date_range("2020-01-01", periods=60))
    for row in forecasting.forecast_range_task(7, 10)(dates, y.astype(float)):
        misses = []
        for j in range(14, 60):
            if j + row["h"] <= 60:
                _, level, trend, ring, _ = hw.run(y[:j], 7, row["alpha"], row["beta"], row["gamma"])
                misses.append(y[j + row["h"] - 1] - hw.forecast(level[0], trend[0], ring[0], j, 7, row["h"])[-1])
        misses.sort()
        m = len(misses)
        assert row["misses"] == m
        assert row["low"] - row["forecast"] == pytest.approx(misses[-(-m // 20) - 1])
        assert row["high"] - row["forecast"] == pytest.approx(misses[-(-19 * m // 20) - 1])


@pytest.mark.parametrize("seed", range(6))
def test_level_runs_equal_all_divisions(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.normal(size=4) * 2, 4)[:rng.integers(3, 16)] + rng.normal(size=16)[:1]
    x = x if seed else np.zeros(12)
    n, shortest, penalty = len(x), 3, 0.0 if seed == 0 else 1.5

    def cost(starts):
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(starts, [*starts[1:], n])) + penalty * (len(starts) - 1)

    every = [[0, *cuts] for k in range(n // shortest + 1) for cuts in itertools.combinations(range(1, n), k)
             if all(b - a >= shortest for a, b in zip([0, *cuts], [*cuts, n]))] or [[0]]
    best = min(every, key=lambda starts: (round(cost(starts), 9), len(starts), starts))
    assert forecasting.level_runs(x, shortest, penalty) == best


def test_season_lengths_finds_planted_seasons_only():
    rng = np.random.default_rng(3)
    task, dates = forecasting.season_lengths_task(), None
    t = np.arange(1_000)
    assert [r["period"] for r in task(dates, 20 + 5 * np.sin(2 * np.pi * t / 50) + rng.normal(size=1_000))] == [50.0]
    assert sum(bool(task(dates, rng.poisson(5, 700).astype(float))) for _ in range(50)) <= 4
    assert task(dates, np.full(30, 2.0)) == [] and task(dates, np.array([1.0])) == []


def test_year_to_date(spark):
    rows = [("A", "x", "2020-01-05"), ("A", "x", "2020-02-05"), ("A", "x", "2021-02-01"), ("A", "x", "2021-02-02"), (None, "x", "2021-03-01")]
    table = spark.createDataFrame(rows, "district string, offense_code_group string, day string").selectExpr(
        "district", "offense_code_group", "date(day) AS occurred_on")
    found = {(r["district"], r["month_start"].isoformat()[:7]): tuple(r)[3:] for r in profiles.year_to_date(table).collect()}
    assert len(found) == 2 * 15
    assert found["A", "2020-03"] == (0, 2, None, None)
    assert found["A", "2021-01"] == (0, 0, 1, -1.0)
    assert found["A", "2021-02"] == (2, 2, 2, 0.0)
    assert found[None, "2021-03"] == (1, 1, 0, None)
