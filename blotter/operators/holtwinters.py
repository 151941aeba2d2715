"""Holt-Winters exponential smoothing for many series at once.

Spark does the data work: it counts incidents into series, shuffles each
series to one task with ``groupBy(keys).applyInPandas`` and explodes the
forecast horizon. The recurrence itself is sequential in time, so inside
a task NumPy runs it once per series; a series is bounded by its number of
periods (days or weeks), never by the number of incidents behind it.

Parameter search evaluates the whole 0.1-step grid (11^3 points, which
includes the usual start point 0.3, 0.1, 0.1) in one vectorised pass of the
recurrence, then shrinks a local grid around the best point. Every accepted
answer is therefore at least as good as the grid and the start point.

Recurrence, for i = 0 .. n-p-1 (additive form; the multiplicative form
multiplies and divides by the season instead of adding and subtracting)::

    fitted[i+p] = L[i] + B[i] + S[i]
    L[i+1] = alpha (y[i+p] - S[i]) + (1 - alpha) (L[i] + B[i])
    B[i+1] = beta (L[i+1] - L[i]) + (1 - beta) B[i]
    S[i+p] = gamma (y[i+p] - L[i+1]) + (1 - gamma) S[i]
    forecast[h] = L[n-p] + h B[n-p] + S[n-p + (h-1) mod p]

The start state comes from the first two periods: a centred moving average
gives the level and trend by least squares, and the detrended values,
averaged per phase and centred, give the seasonal indices.
"""

from __future__ import annotations

import numpy as np

ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"
START_POINT = (0.3, 0.1, 0.1)
GRID_STEP = 0.1


def _check_model(model: str) -> bool:
    kind = model.lower()
    if kind not in (ADDITIVE, MULTIPLICATIVE):
        raise ValueError(f"unknown Holt-Winters model {model!r}")
    return kind == MULTIPLICATIVE


def centred_means(values: np.ndarray, period: int) -> np.ndarray:
    """Centred moving averages of ``values`` over full windows only.

    Odd periods: the mean of ``period`` values. Even periods: ``period + 1``
    values with half weight at both ends, divided by ``period``. Each window
    is summed first and divided once, so integer counts give exact averages
    and an exactly zero residual stays zero.
    """
    values = np.asarray(values, dtype=float)
    h = period // 2
    out = []
    for t in range(h, len(values) - h):
        if period % 2:
            total = values[t - h:t + h + 1].sum()
        else:
            total = 0.5 * values[t - h] + values[t - h + 1:t + h].sum() + 0.5 * values[t + h]
        out.append(total / period)
    return np.array(out)


def initial_state(y: np.ndarray, period: int, model: str = ADDITIVE):
    """(level, trend, season[period]) from the first two periods of ``y``."""
    multiplicative = _check_model(model)
    head = np.asarray(y[: 2 * period], dtype=float)
    trend_line = centred_means(head, period)
    half = period // 2
    aligned = np.zeros(2 * period)
    aligned[half:half + len(trend_line)] = trend_line
    known = aligned != 0
    detrended = np.zeros(2 * period)
    if multiplicative:
        detrended[known] = head[known] / aligned[known]
    else:
        detrended[known] = head[known] - aligned[known]
    first, second = detrended[:period], detrended[period:]
    either_zero = (first == 0) | (second == 0)
    phase = np.where(either_zero, first + second, (first + second) / 2)
    centre = phase.sum() / period
    season = phase / centre if multiplicative else phase - centre
    x = np.arange(1, len(trend_line) + 1, dtype=float)
    xbar, ybar = x.mean(), trend_line.mean()
    slope = ((x - xbar) * (trend_line - ybar)).sum() / ((x - xbar) ** 2).sum()
    level = ybar - slope * xbar
    return float(level), float(slope), season


def run(y: np.ndarray, period: int, alpha, beta, gamma, model: str = ADDITIVE,
        keep_path: bool = False):
    """Run the recurrence for one or many parameter triples at once.

    ``alpha``, ``beta`` and ``gamma`` are scalars or equal-length arrays.
    Returns ``(sse, level, trend, season_ring)`` for the final state, where
    ``season_ring[:, j % period]`` holds S[j] of the last period; with
    ``keep_path`` also the per-step fitted, level, trend and season values.
    """
    multiplicative = _check_model(model)
    y = np.asarray(y, dtype=float)
    a = np.atleast_1d(np.asarray(alpha, dtype=float))
    b = np.atleast_1d(np.asarray(beta, dtype=float))
    g = np.atleast_1d(np.asarray(gamma, dtype=float))
    level0, trend0, season0 = initial_state(y, period, model)
    m = max(len(a), len(b), len(g))
    level = np.full(m, level0)
    trend = np.full(m, trend0)
    ring = np.tile(season0, (m, 1))
    sse = np.zeros(m)
    steps = len(y) - period
    path = None
    if keep_path:
        path = {k: np.zeros((steps, m)) for k in ("fitted", "level", "trend", "season")}
    with np.errstate(all="ignore"):
        for i in range(steps):
            slot = i % period
            s = ring[:, slot]
            obs = y[i + period]
            base = level + trend
            fitted = base * s if multiplicative else base + s
            err = obs - fitted
            sse += err * err
            new_level = a * (obs / s if multiplicative else obs - s) + (1 - a) * base
            trend = b * (new_level - level) + (1 - b) * trend
            new_season = g * (obs / new_level if multiplicative else obs - new_level) + (1 - g) * s
            ring[:, slot] = new_season
            level = new_level
            if keep_path:
                path["fitted"][i] = fitted
                path["level"][i] = level
                path["trend"][i] = trend
                path["season"][i] = new_season
    return sse, level, trend, ring, path


def forecast(level: float, trend: float, ring: np.ndarray, n: int, period: int,
             horizon: int, model: str = ADDITIVE) -> np.ndarray:
    """Forecasts for h = 1 .. horizon from the final state of a length-n series."""
    multiplicative = _check_model(model)
    h = np.arange(1, horizon + 1, dtype=float)
    idx = (n - period + (np.arange(horizon) % period)) % period
    season = np.asarray(ring)[idx]
    base = level + h * trend
    return base * season if multiplicative else base + season


def _grid(step: float) -> np.ndarray:
    values = np.round(np.arange(0.0, 1.0 + step / 2, step), 10)
    a, b, g = np.meshgrid(values, values, values, indexing="ij")
    return np.stack([a.ravel(), b.ravel(), g.ravel()], axis=1)


def _sse_of(y, period, params, model):
    sse = run(y, period, params[:, 0], params[:, 1], params[:, 2], model)[0]
    return np.where(np.isfinite(sse), sse, np.inf)


def fit(y: np.ndarray, period: int, model: str = ADDITIVE, refinements: int = 6):
    """(alpha, beta, gamma, sse) minimising the one-step squared error.

    Searches the 0.1-step grid on [0, 1]^3, then ``refinements`` rounds of a
    5x5x5 local grid whose spacing halves each round, clipped to [0, 1].
    The best point found is returned with its own sse.
    """
    candidates = _grid(GRID_STEP)
    sse = _sse_of(y, period, candidates, model)
    best = int(np.argmin(sse))
    point, best_sse = candidates[best].copy(), float(sse[best])
    step = GRID_STEP / 2
    offsets = np.array([-2, -1, 0, 1, 2], dtype=float)
    for _ in range(refinements):
        axes = [np.clip(point[k] + offsets * step, 0.0, 1.0) for k in range(3)]
        a, b, g = np.meshgrid(*axes, indexing="ij")
        local = np.unique(np.stack([a.ravel(), b.ravel(), g.ravel()], axis=1), axis=0)
        local_sse = _sse_of(y, period, local, model)
        i = int(np.argmin(local_sse))
        if local_sse[i] < best_sse:
            point, best_sse = local[i].copy(), float(local_sse[i])
        step /= 2
    final = float(_sse_of(y, period, point[None, :], model)[0])
    return float(point[0]), float(point[1]), float(point[2]), final
