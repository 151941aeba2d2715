"""Lloyd's k-means over incident locations, from given seed centroids.

Points stay distributed; only the k centroids travel to the driver. A round
is one job: every task finds the nearest centroids of its points and adds up
counts and coordinates, one row per cluster, and a grouped sum over those rows
returns k of them. Several models (seed sets) are fitted as concurrent jobs over the
same cached points.

Clusters are identified by seed order. Ties go to the smaller id, so of two
equal seeds the later one gets no points; an empty cluster keeps its
centroid and reports size 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import new_run_folder
from blotter.sources.sinks import write_parquet
from blotter.sources.tables import spread

# Convergence: stop once no centroid moves more than this squared distance.
DEFAULT_ETA = 1e-18
# Most rounds run.
DEFAULT_MAX_ROUNDS = 52
# Distances held at once by a task of a fit.
DISTANCES_AT_ONCE = 1 << 20
# Models fitted as concurrent jobs.
MAX_PARALLEL_MODELS = 8

Centroids = list[tuple[int, float, float]]


def seed_centroids(seeds: DataFrame, seed_set: int) -> Centroids:
    """The ``(cluster_id, x, y)`` seeds of one set, by seed order."""
    rows = (
        seeds.where(F.col("seed_set") == F.lit(seed_set))
        .select("seed_order", "latitude", "longitude")
        .orderBy("seed_order")
        .collect()
    )
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def seed_sets(seeds: DataFrame) -> list[int]:
    return [int(r[0]) for r in seeds.select("seed_set").distinct().orderBy("seed_set").collect()]


def points(incidents: DataFrame) -> DataFrame:
    """``(line_id, x, y, ...)``: valid locations, x latitude and y longitude."""
    return incidents.where(
        (F.col("latitude") != F.lit(-1.0)) & (F.col("longitude") != F.lit(-1.0))
    ).withColumn("x", F.col("latitude")).withColumn("y", F.col("longitude"))


def _double(value: float) -> str:
    """A SQL double literal that parses back to exactly ``value``."""
    return f"{float(value)!r}D"


def nearest(centroids: Centroids, x: str = "x", y: str = "y") -> Column:
    """struct(dist2, cluster_id) of the nearest centroid; ties to the smaller id.

    Written as one SQL expression, so building it costs one call into the
    JVM however many centroids there are; a fit builds it every round.
    """
    candidates = ", ".join(
        f"named_struct('dist2', ({x} - {_double(cx)}) * ({x} - {_double(cx)})"
        f" + ({y} - {_double(cy)}) * ({y} - {_double(cy)}), 'cluster_id', {int(cid)})"
        for cid, cx, cy in centroids
    )
    return F.expr(f"array_min(array({candidates}))")


def assign(pts: DataFrame, centroids: Centroids) -> DataFrame:
    """Each point with ``cluster_id`` and ``dist2`` to its nearest centroid.

    The search happens inside a one-element ``explode``, which filters on its
    result cannot pass; beneath it they would repeat the search, and whatever
    computes the coordinates, once per centroid.
    """
    best = F.explode(F.array(nearest(centroids)))
    return pts.select("*", best.alias("_best")).withColumn(
        "cluster_id", F.col("_best.cluster_id")
    ).withColumn("dist2", F.col("_best.dist2")).drop("_best")


def _round_stats(pts: DataFrame, centroids: Centroids) -> dict[int, tuple]:
    """Per cluster: (size, sum x, sum y, sum dist2) of its points.

    Each task adds up its own points with NumPy and sends one row per cluster.
    The centroids are data, not part of the plan's code, so a round never
    waits for new code to be compiled.
    """
    if not centroids:
        return {}
    places = np.array(sorted(centroids), dtype=float)
    step = max(1, DISTANCES_AT_ONCE // len(places))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(places)))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                x, y = (part[c].to_numpy(zero_copy_only=False) for c in ("x", "y"))
                dist2 = (x[:, None] - places[:, 1]) ** 2 + (y[:, None] - places[:, 2]) ** 2
                best = dist2.argmin(axis=1)
                for row, value in enumerate((None, x, y, dist2[np.arange(len(x)), best])):
                    sums[row] += np.bincount(best, value, len(places))
        yield pa.record_batch([pa.array(places[:, 0].astype(np.int32)), *map(pa.array, sums)],
                              names=["cluster_id", "size", "sx", "sy", "sse"])

    parts = pts.select("x", "y").where("x is not null and y is not null").mapInArrow(
        add_up, "cluster_id int, size double, sx double, sy double, sse double")
    stats = parts.groupBy("cluster_id").agg(*[F.sum(c).alias(c) for c in ("size", "sx", "sy", "sse")]).collect()
    return {int(r["cluster_id"]): (int(r["size"]), r["sx"], r["sy"], r["sse"]) for r in stats}


@dataclass
class ClusterResult:
    """One fitted cluster of one model."""

    model: int
    cluster_id: int
    x: float
    y: float
    size: int
    sse: float
    rounds: int


def _move(centroids: Centroids, stats: Mapping[int, tuple]) -> Centroids:
    moved = []
    for cid, cx, cy in centroids:
        size, sx, sy, _ = stats.get(cid, (0, None, None, None))
        moved.append((cid, sx / size, sy / size) if size else (cid, cx, cy))
    return moved


def _max_shift2(old: Centroids, new: Centroids) -> float:
    return max(((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 for a, b in zip(old, new)), default=0.0)


def _fit_one(cached: DataFrame, model: int, seeds: Centroids, eta: float,
             max_rounds: int) -> list[ClusterResult]:
    current = list(seeds)
    rounds = 0
    while True:
        stats = _round_stats(cached, current)
        moved = _move(current, stats)
        rounds += 1
        shift = _max_shift2(current, moved)
        unchanged = moved == current
        current = moved
        if shift <= eta or rounds >= max_rounds:
            break
    # Unmoved centroids give the same assignment, so the last round's
    # statistics are already those of the final centroids.
    final = stats if unchanged else _round_stats(cached, current)
    results = []
    for cid, cx, cy in current:
        size, _, _, sse = final.get(cid, (0, None, None, 0.0))
        results.append(ClusterResult(model, cid, cx, cy, size, float(sse or 0.0), rounds))
    return results


def fit(pts: DataFrame, models: Mapping[int, Centroids], eta: float = DEFAULT_ETA,
        max_rounds: int = DEFAULT_MAX_ROUNDS) -> list[ClusterResult]:
    """Fit every model from its seeds; one distributed job per model and round.

    A model stops after the first round in which no centroid moved by more
    than ``eta`` (squared), or after ``max_rounds``. Sizes and errors are
    measured against the final centroids. ``pts`` needs columns x and y; they
    are written once as a table in the session's output folder, so a lost
    executor re-reads two columns instead of parsing the raw input again, and
    that table is cached for the duration of the fit. Several models run as
    concurrent jobs over the same cached points.
    """
    spark = pts.sparkSession
    written = write_parquet(pts.select("x", "y"), new_run_folder(spark, "cluster_points"))
    cached = spread(spark.read.parquet(written)).persist()
    try:
        if len(models) == 1:
            (m, seeds), = models.items()
            return _fit_one(cached, m, seeds, eta, max_rounds)
        with ThreadPoolExecutor(max_workers=min(len(models), MAX_PARALLEL_MODELS)) as pool:
            futures = [pool.submit(_fit_one, cached, m, seeds, eta, max_rounds)
                       for m, seeds in sorted(models.items())]
            return [r for f in futures for r in f.result()]
    finally:
        cached.unpersist()


# Seeding: rounds of drawing, and points expected per cluster and round.
SEEDING_ROUNDS = 5
DRAWN_PER_CLUSTER = 20
# Seedings tried on the drawn points.
SEEDING_TRIALS = 50


def _draw(pts: DataFrame, drawn: np.ndarray, wanted: int, number: int) -> np.ndarray:
    """About ``wanted`` points, each as likely as its squared distance to the points drawn before.

    The chance hangs on the coordinates alone, so a rerun draws the same points.
    """
    def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return ((x[:, None] - drawn[:, 0]) ** 2 + (y[:, None] - drawn[:, 1]) ** 2).min(axis=1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[c].to_numpy(zero_copy_only=False) for c in ("x", "y"))
            step = max(1, DISTANCES_AT_ONCE // len(drawn))
            far = [distances(x[i:i + step], y[i:i + step]) for i in range(0, len(x), step)]
            yield pa.record_batch([batch["x"], batch["y"], pa.array(np.concatenate(far) if far else x), batch["n"]],
                                  names=["x", "y", "dist2", "n"])

    rated = pts.mapInArrow(rate, "x double, y double, dist2 double, n long")
    cost = rated.agg(F.sum(F.col("dist2") * F.col("n"))).first()[0] or 0.0
    if cost <= 0:
        return drawn[:0]
    chance = (F.xxhash64("x", "y", F.lit(number)) / F.lit(2.0 ** 64)) + 0.5
    taken = rated.where(chance < F.col("dist2") * F.col("n") * F.lit(wanted / cost)).select("x", "y").collect()
    return np.array(sorted(map(tuple, taken)), float).reshape(-1, 2)


def chosen_seeds(pts: DataFrame, k: int) -> Centroids:
    """``k`` different points to start from, spread over the data by squared distance.

    A few rounds draw some hundred points in parallel; each stands for the
    points nearest to it. Many seedings are then tried on these few, and the
    best one's points are the seeds, numbered from 1. With fewer than ``k``
    different points each is a seed. Reruns choose the same.
    """
    places = pts.where("x is not null and y is not null").groupBy("x", "y").agg(F.count("*").alias("n")).persist()
    try:
        few = places.select("x", "y").orderBy("x", "y").limit(k + 1).collect()
        if len(few) <= k:
            return [(i, x, y) for i, (x, y) in enumerate(few, 1)]
        first = places.orderBy(F.xxhash64("x", "y"), "x", "y").select("x", "y").first()
        drawn = np.array([tuple(first)], float)
        for number in range(SEEDING_ROUNDS):
            drawn = np.unique(np.concatenate([drawn, _draw(places, drawn, DRAWN_PER_CLUSTER * k, number)]), axis=0)
        drawn = np.unique(np.concatenate([drawn, np.array([tuple(p) for p in few], float)]), axis=0)
        stats = _round_stats(pts, [(i, x, y) for i, (x, y) in enumerate(drawn.tolist())])
    finally:
        places.unpersist()
    weight = np.array([stats.get(i, (0,))[0] for i in range(len(drawn))], float)
    return [(i, x, y) for i, (x, y) in enumerate(_best_seeding(drawn, weight, k).tolist(), 1)]


def _best_seeding(drawn: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """``k`` of the drawn points from which a weighted k-means ends best."""
    rng = np.random.default_rng(0)
    to_all = ((drawn[:, None] - drawn[None]) ** 2).sum(axis=2)
    best, least = None, np.inf
    for _ in range(SEEDING_TRIALS):
        seeds = [int(rng.choice(len(drawn), p=weight / weight.sum()))]
        while len(seeds) < k:
            far = to_all[seeds].min(axis=0)
            likely = far * np.maximum(weight, 1e-9)
            seeds.append(int(rng.choice(len(drawn), p=likely / likely.sum())))
        centres = drawn[seeds]
        for _ in range(30):
            dist2 = ((drawn[:, None] - centres[None]) ** 2).sum(axis=2)
            own = dist2.argmin(axis=1)
            size = np.bincount(own, weight, k)
            moved = np.stack([np.bincount(own, weight * drawn[:, i], k) for i in (0, 1)], axis=1)
            centres = np.where(size[:, None] > 0, moved / np.maximum(size, 1e-300)[:, None], centres)
        cost = (((drawn[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weight).sum()
        near = ((centres[:, None] - drawn[None]) ** 2).sum(axis=2).argmin(axis=1)
        if cost < least and len(set(near.tolist())) == k:
            best, least = near, cost
    return drawn[best if best is not None else seeds]


def one_step(pts: DataFrame, centroids: Centroids) -> DataFrame:
    """One round from ``centroids``: sizes, moved centroids, shifts and errors.

    Returns one row per centroid, empty clusters included (they keep their
    place). The k aggregated rows are joined to the k old centroids given as
    a small literal table.
    """
    spark = pts.sparkSession
    old = spark.createDataFrame(
        [(cid, cx, cy) for cid, cx, cy in centroids], "cluster_id int, old_x double, old_y double"
    )
    stats = assign(pts, centroids).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.sum("dist2").alias("sse_before"),
    )
    joined = F.broadcast(old).join(stats, "cluster_id", "left")
    size = F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    lat = F.when(size > 0, F.col("mx")).otherwise(F.col("old_x"))
    lon = F.when(size > 0, F.col("my")).otherwise(F.col("old_y"))
    return joined.select(
        F.col("cluster_id").cast("int"), size.alias("size"), lat.alias("latitude"),
        lon.alias("longitude"),
        ((lat - F.col("old_x")) * (lat - F.col("old_x")) + (lon - F.col("old_y")) * (lon - F.col("old_y"))).alias("shift2"),
        F.coalesce(F.col("sse_before"), F.lit(0.0)).alias("sse_before"),
    )


def results_frame(spark, results: Sequence[ClusterResult]) -> DataFrame:
    """Fitted clusters as a DataFrame, one row per (model, cluster)."""
    return spark.createDataFrame(
        [(r.model, r.cluster_id, r.x, r.y, r.size, r.sse, r.rounds) for r in results],
        "seed_set int, cluster_id int, latitude double, longitude double, size bigint, sse double, rounds int",
    )


def centroids_of(results: Sequence[ClusterResult], model: int) -> Centroids:
    return [(r.cluster_id, r.x, r.y) for r in results if r.model == model]
