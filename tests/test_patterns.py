"""Hot spots, word ranks, offense pairs and repaired locations on small rows with known results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from blotter.operators import concepts, forecasting, hotspots, locations, offenses, repeats, textrank
from blotter.plans import jobs


def brute_force_regions(cells):
    counts = list(cells.values())
    total, mean = len(counts), sum(counts) / len(counts)
    s = math.sqrt(sum(n * n for n in counts) / total - mean ** 2)
    around = lambda c: [(c[0] + y, c[1] + x) for y in (-1, 0, 1) for x in (-1, 0, 1) if (c[0] + y, c[1] + x) in cells]
    hot = {}
    for c in cells:
        near = around(c)
        below = s * math.sqrt((total * len(near) - len(near) ** 2) / (total - 1))
        if below and (sum(cells[m] for m in near) - mean * len(near)) / below >= 1.96:
            hot[c] = (sum(cells[m] for m in near) - mean * len(near)) / below
    regions, seen = [], set()
    for c in sorted(hot):
        if c not in seen:
            region, todo = set(), [c]
            while todo:
                at = todo.pop()
                if at not in region:
                    region.add(at)
                    todo += [m for m in around(at) if m in hot]
            seen |= region
            regions.append(region)
    regions.sort(key=lambda r: (-sum(cells[c] for c in r), min(r)))
    return {c: (cells[c], round(hot[c], 9), i) for i, r in enumerate(regions, start=1) for c in r}


def found_regions(grid):
    return {(r["cell_y"], r["cell_x"]): (r["n"], round(r["z"], 9), r["region"]) for r in hotspots.hotspot_regions(grid).collect()}


def test_hotspots_equal_brute_force(spark, small_dir):
    rng = np.random.default_rng(3)
    cells = {(int(y), int(x)): int(rng.integers(1, 5)) for y in range(-10, 10) for x in range(-10, 10) if rng.random() < 0.8}
    for at in [(-8, -8), (-8, -7), (-7, -6), (5, 5), (6, 4), (0, 9)]:
        cells[at] = 60
    grid = spark.createDataFrame([(*c, n) for c, n in cells.items()], "cell_y long, cell_x long, n long")
    expected = brute_force_regions(cells)
    assert len({region for *_, region in expected.values()}) >= 3
    assert found_regions(grid) == expected
    real = jobs.density_grid(spark, small_dir)
    assert found_regions(real) == brute_force_regions({(r["cell_y"], r["cell_x"]): r["n"] for r in real.collect()})


@pytest.mark.parametrize("cells", [[], [(1, 1, 5)], [(1, 1, 5), (1, 2, 5), (4, 4, 5)]])
def test_even_grids_have_no_hotspots(spark, cells):
    assert found_regions(spark.createDataFrame(cells, "cell_y long, cell_x long, n long")) == {}


def exact_ranks(links):
    words = sorted({r["u"] for r in links})
    at = {w: i for i, w in enumerate(words)}
    weight = np.zeros((len(words), len(words)))
    for r in links:
        weight[at[r["v"]], at[r["u"]]] = r["weight"]
    score = np.linalg.solve(np.eye(len(words)) - 0.85 * weight / weight.sum(axis=0), np.full(len(words), 0.15))
    return {w: ((weight[:, i] > 0).sum(), score[i]) for w, i in at.items()}


def test_word_ranks(spark, small_dir):
    rows = spark.createDataFrame([("A  b", "C "), ("", ""), ("x", "X")], "offense_code_group string, street string")
    ranks = {r["word"]: (r["links"], r["score"]) for r in textrank.rank_words(textrank.word_links(rows)).collect()}
    assert ranks == {"a": (1, pytest.approx(0.77027, rel=1e-3)), "b": (2, pytest.approx(1.45946, rel=1e-3)),
                     "c": (1, pytest.approx(0.77027, rel=1e-3))}
    assert textrank.rank_words(textrank.word_links(rows.where("false"))).collect() == []
    links = textrank.word_links(jobs.extract_scan(spark, small_dir))
    ranks = {r["word"]: (r["links"], r["score"]) for r in textrank.rank_words(links).collect()}
    expected = exact_ranks(links.collect())
    assert ranks == {w: (n, pytest.approx(score, rel=1e-3)) for w, (n, score) in expected.items()}


def test_offense_pairs(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "a"), ("2", "b"), ("2", "c"), ("2", "a"), ("3", "c"), ("4", "B")]
    found = offenses.offense_pairs(spark.createDataFrame(rows, "id string, offense_code_group string")).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 2, 2, 2.0), ("a", "c", 1, 2, 2, 1.0), ("b", "c", 1, 2, 2, 1.0)]


def test_locations_come_from_the_incident_then_the_street(spark):
    day = datetime.date(2018, 1, 1)
    fields = ("line_id long, id string, street string, latitude double, longitude double, reason string, "
              "offense_code int, month int, hour int, occurred_on date")
    rows = [
        (1, "a", "Main  St ", 42.0, -71.0, None, 1, 1, 1, day), (2, "a", "x", 44.0, -73.0, None, 1, 1, 1, day),
        (3, "a", "main st", -1.0, -71.0, None, 1, 1, 1, day),
        (4, "b", " MAIN ST", None, None, "no_latitude", 1, 1, 1, day),
        (5, "b", "main st", None, None, "no_latitude", None, 1, 1, day),
        (6, "c", "  ", -1.0, -1.0, None, 1, 1, 1, day), (7, "d", "", 1.0, 1.0, None, 1, 1, 1, day),
        (8, None, None, None, None, "pieces", None, None, None, None),
    ]
    found = locations.repair_locations(spark.createDataFrame(rows, fields)).collect()
    assert sorted(map(tuple, found)) == [
        (3, "a", 43.0, -72.0, "incident"), (4, "b", 42.0, -71.0, "street"), (6, "c", None, None, "none")]


def test_unusual_days(spark):
    day = lambda i: datetime.date(2018, 1, 1) + datetime.timedelta(days=i)
    rows = [(None, day(i), 5.0 if i else 30.0, 5.0) for i in range(20)] + [("exact", day(i), 1.0, 1.0) for i in range(5)]
    found = forecasting.unusual_days(spark.createDataFrame(rows, "district string, occurred_on date, y double, fitted double"))
    assert [tuple(r) for r in found.collect()] == [(None, day(0), 30.0, 5.0, pytest.approx(math.sqrt(20)))]


def test_concept_tags_need_every_anchor(spark):
    vectors = spark.createDataFrame([("theft", [0.0, 0.0]), ("bike", [3.0, 4.0])], "word string, vector array<double>")
    lines = spark.createDataFrame([(1, "i,Bike unknown,x"), (2, "i,THEFT bike"), (3, "i"), (4, "")], "line_id long, line string")
    tagged = concepts.concept_tags(lines, vectors, ["theft", "bike"], threshold=5.0).collect()
    assert sorted(map(tuple, tagged)) == [(1, "bike", 0.0), (2, "bike", 0.0), (2, "theft", 0.0)]
    with pytest.raises(ValueError, match="fraud"):
        concepts.concept_tags(lines, vectors, ["theft", "fraud"])


def test_near_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    day = lambda i: datetime.date(2018, 1, 1) + datetime.timedelta(days=int(i))
    rows = [(str(rng.choice(["a", "b"])), day(rng.integers(0, 90)), 42.3 + rng.random() * 0.008, -71.0 + rng.random() * 0.008)
            for _ in range(400)]
    rows += [("busy", day(i), 42.3, -71.0) for i in range(0, 40, 2) for _ in range(5)]  # one place, every other day
    rows += [("busy", day(i), 42.3 + 0.0015, -71.0) for i in range(0, 40, 3)]
    rows += [(None, day(0), 42.0, -71.0), (None, day(14), 42.0, -71.0), (None, day(29), 42.0, -71.0)]
    expected = {}
    for kind, on, y, x in rows:
        back = [(on - d).days for k, d, v, u in rows if k == kind and 1 <= (on - d).days <= 14
                and (y - v) * (y - v) + (x - u) * (x - u) <= 0.000004]
        key = kind, min(back, default=None)
        expected[key] = expected.get(key, 0) + 1
    assert expected[None, 14] == 1 and expected[None, None] == 2
    fields = "offense_code_group string, occurred_on date, latitude double, longitude double"
    found = repeats.near_repeats(spark.createDataFrame([*rows, ("a", None, 42.3, -71.0), ("a", day(1), None, -71.0)], fields))
    assert {(r["offense_code_group"], r["days_since"]): r["n"] for r in found.collect()} == expected
    assert repeats.near_repeats(spark.createDataFrame([], fields)).collect() == []


def test_near_repeats_look_only_where_the_distance_reaches(spark):
    rng = np.random.default_rng(8)
    rows = [(i, i // 3, 42.3 + rng.random(), -71.0 + rng.random(), None if i % 2 else 2) for i in range(300)]
    asking = spark.createDataFrame(rows, "i int, day int, latitude double, longitude double, since int")
    looks = {r["i"]: r["count"] for r in repeats._looked_at(asking, 0.004, 14).groupBy("i").count().collect()}
    # Four tiles and two blocks of days, or only the day before if there was one two days ago.
    assert len(looks) == 300 and max(looks.values()) == 8
    assert {looks[i] for i in range(0, 300, 2)} == {4}
