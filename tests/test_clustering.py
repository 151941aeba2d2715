"""k-means: the small literal cases, laws of the fit, and a brute-force check."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import clustering
from blotter.plans import jobs


def _points(spark, pts):
    return spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "line_id bigint, x double, y double"
    )


def _step(spark, pts, cents):
    return {r.cluster_id: r for r in clustering.one_step(_points(spark, pts), cents).collect()}


def test_means(spark):
    got = _step(spark, [(1, 0), (-1, 0)], [(1, 5.0, 5.0)])[1]
    assert (got.latitude, got.longitude) == (0.0, 0.0)
    got = _step(spark, [(2, 0), (0, 0)], [(1, 5.0, 5.0)])[1]
    assert (got.latitude, got.longitude) == (1.0, 0.0)


def test_nearest(spark):
    got = {r.line_id: r.cluster_id for r in clustering.assign(_points(spark, [(0, 0), (4, 0)]), [(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 0.0)]).collect()}
    assert got == {0: 1, 1: 3}


def test_filters_on_the_cluster_do_not_repeat_the_search(spark):
    """Beneath the filter would stand one more search, and the parsing of the coordinates once per centroid."""
    step = clustering.one_step(_points(spark, [(0, 0), (4, 0)]), [(1, 1.0, 0.0), (2, 3.0, 0.0)])
    assert step._jdf.queryExecution().optimizedPlan().toString().count("array_min") == 1


def test_classify_and_update(spark):
    pts = [(0, 4), (0, 5), (0, -4), (0, -5)]
    got = _step(spark, pts, [(1, 0.0, 6.0), (2, 0.0, -6.0)])
    assert (got[1].size, got[2].size) == (2, 2)
    assert (got[1].latitude, got[1].longitude) == (0.0, 4.5)
    assert (got[2].latitude, got[2].longitude) == (0.0, -4.5)


def test_empty_cluster_keeps_its_centroid(spark):
    got = _step(spark, [(0, 0), (2, 0)], [(1, 1.0, 0.0), (2, 9.0, 9.0)])
    assert got[2].size == 0 and (got[2].latitude, got[2].longitude) == (9.0, 9.0)
    assert got[2].shift2 == 0.0 and got[2].sse_before == 0.0


def test_equal_seeds_tie_to_smaller_id(spark):
    got = {r.cluster_id: r.size for r in clustering.one_step(_points(spark, [(0, 0), (1, 1)]), [(1, 0.5, 0.5), (2, 0.5, 0.5)]).collect()}
    assert got == {1: 2, 2: 0}


def _lloyd(points, seeds, eta=1e-18, max_rounds=52):
    cents = np.array([[x, y] for _, x, y in seeds], dtype=float)
    for rounds in range(1, max_rounds + 1):
        d = ((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        label = d.argmin(axis=1)
        new = cents.copy()
        for k in range(len(cents)):
            if (label == k).any():
                new[k] = points[label == k].mean(axis=0)
        shift = ((new - cents) ** 2).sum(axis=1).max()
        cents = new
        if shift <= eta:
            break
    d = ((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    return cents, np.bincount(d.argmin(axis=1), minlength=len(cents)), rounds


def test_fit_matches_brute_force(spark, small_dir):
    pts = clustering.points(jobs.typed(spark, small_dir))
    seeds = clustering.seed_centroids(jobs.read_table(spark, small_dir, "cluster_seeds"), 1)
    result = sorted(clustering.fit(pts, {1: seeds}), key=lambda r: r.cluster_id)
    arr = np.array([(r.x, r.y) for r in pts.select("x", "y").collect()])
    cents, sizes, rounds = _lloyd(arr, seeds)
    assert [r.size for r in result] == list(sizes)
    assert sum(r.size for r in result) == len(arr)
    assert result[0].rounds == rounds
    assert np.allclose([(r.x, r.y) for r in result], cents, atol=1e-12)


def test_fit_never_raises_sse(spark, small_dir):
    step = jobs.kmeans_step(spark, small_dir).collect()
    fitted = jobs.location_clustering(spark, small_dir).collect()
    assert sum(r.sse for r in fitted) <= sum(r.sse_before for r in step) + 1e-12


def test_multi_seed_sets(spark, small_dir):
    rows = jobs.kmeans_multi_seed_fit(spark, small_dir).collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r.seed_set, []).append(r)
    assert {k: len(v) for k, v in by_set.items()} == {1: 10, 2: 5, 3: 20, 4: 10}
    n_points = clustering.points(jobs.typed(spark, small_dir)).count()
    assert all(sum(r.size for r in v) == n_points for v in by_set.values())
    far = [r for r in by_set[4] if r.cluster_id == 10][0]
    assert far.size == 0
    seeds = clustering.seed_centroids(jobs.read_table(spark, small_dir, "cluster_seeds"), 4)
    first = {r.cluster_id: r.size for r in clustering.one_step(clustering.points(jobs.typed(spark, small_dir)), seeds).collect()}
    assert first[2] == 0


def test_multi_seed_fit_equals_single_fit(spark, small_dir):
    multi = sorted(
        (r.cluster_id, r.latitude, r.longitude, r.size, r.rounds)
        for r in jobs.kmeans_multi_seed_fit(spark, small_dir).collect() if r.seed_set == 1
    )
    single = sorted(
        (r.cluster_id, r.latitude, r.longitude, r.size, r.rounds)
        for r in jobs.location_clustering(spark, small_dir).collect()
    )
    assert [m[0] for m in multi] == [s[0] for s in single]
    assert [m[3:] for m in multi] == [s[3:] for s in single]
    assert np.allclose([m[1:3] for m in multi], [s[1:3] for s in single], atol=1e-12)


def test_cluster_month_counts_sum_to_points(spark, small_dir):
    rows = jobs.cluster_month_counts(spark, small_dir).collect()
    n_points = clustering.points(jobs.typed(spark, small_dir)).count()
    assert sum(r.n for r in rows) == n_points
    by_month = {}
    for r in rows:
        by_month[r.month_start] = by_month.get(r.month_start, 0.0) + r.share_of_month
    assert all(abs(v - 1.0) < 1e-9 for v in by_month.values())
    sizes = {r.cluster_id: r.size for r in jobs.location_clustering(spark, small_dir).collect()}
    per_cluster = {}
    for r in rows:
        per_cluster[r.cluster_id] = per_cluster.get(r.cluster_id, 0) + r.n
    assert all(per_cluster.get(c, 0) == s for c, s in sizes.items())


def test_cluster_errors_and_category_mix(spark, small_dir):
    final = {r.cluster_id: r for r in jobs.location_clustering(spark, small_dir).collect()}
    pts = clustering.points(jobs.typed(spark, small_dir)).collect()
    errors, mix = {}, {}
    for p in pts:
        dist2, cluster = min(((p.x - c.latitude) ** 2 + (p.y - c.longitude) ** 2, i) for i, c in final.items())
        errors.setdefault(cluster, []).append(dist2)
        mix[cluster, p.offense_code_group] = mix.get((cluster, p.offense_code_group), 0) + 1
    for r in jobs.kmeans_cluster_mse(spark, small_dir).collect():
        own = errors.get(r.cluster_id, [])
        assert (r.size, r.ok) == (len(own), np.mean(own) < 0.001 if own else None)
        assert r.mse is None if not own else r.mse == pytest.approx(np.mean(own), rel=1e-9)
    found = {(r.cluster_id, r.offense_code_group): (r.n, r.share) for r in jobs.cluster_category_mix(spark, small_dir).collect()}
    assert found == {key: (n, pytest.approx(n / len(errors[key[0]]))) for key, n in mix.items()}
