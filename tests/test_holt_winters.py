"""Holt-Winters against a plain-Python recursion written independently of the library."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.operators import holt_winters as hw
from deskpulse.plans import queries
from tests.conftest import data_folder


def recursion(y, m, alpha, beta, gamma, level, trend, season):
    """One-step predictions and final state, one period at a time."""
    s = list(season)  # s[-m..-1]
    preds = []
    for t, value in enumerate(y):
        s_old = s[t]
        preds.append(level + trend + s_old)
        new_level = alpha * (value - s_old) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        s.append(gamma * (value - level - trend) + (1 - gamma) * s_old)
        level, trend = new_level, new_trend
    return preds, level, trend, s


def brute_force_forecast(y, m, alpha, beta, gamma, h):
    """Least-squares initial state from a design built column by column, then the forecast."""
    k = m + 2

    def predictions(state):
        return np.array(recursion(y, m, alpha, beta, gamma, state[0], state[1], state[2:])[0])

    base = predictions(np.zeros(k))
    cols = [predictions(np.eye(k)[j]) - base for j in range(k)]
    design = np.array(cols).T
    # Seasonals sum to zero: express the last one through the others.
    reduce = np.zeros((k, k - 1))
    reduce[: k - 1, : k - 1] = np.eye(k - 1)
    reduce[k - 1, 2:] = -1.0
    z, *_ = np.linalg.lstsq(design @ reduce, np.asarray(y) - base, rcond=None)
    state = reduce @ z
    _, level, trend, s = recursion(y, m, alpha, beta, gamma, state[0], state[1], state[2:])
    n = len(y)
    # s holds s[-m..n-1]; s[N + j - m] with N = n - 1 sits at index n - 1 + j.
    return [level + j * trend + s[n - 1 + j] for j in range(1, h + 1)], state, design, base


def test_state_is_least_squares_optimum():
    rng = np.random.default_rng(7)
    t = np.arange(60)
    y = 20 + 0.3 * t + 5 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, 60)
    params = (0.3, 0.05, 0.1)
    state, sse = hw.fit_initial_state(y, 12, *params)
    want, state_bf, design, base = brute_force_forecast(y, 12, *params, h=8)
    assert np.isclose(sum(state[2:]), 0.0, atol=1e-8)
    resid = y - base - design @ state
    assert sse == pytest.approx(float(resid @ resid), rel=1e-9)
    # First-order optimality within the zero-sum constraint.
    reduce = np.zeros((14, 13))
    reduce[:13, :13] = np.eye(13)
    reduce[13, 2:] = -1.0
    assert np.abs((design @ reduce).T @ resid).max() < 1e-6 * max(1.0, np.abs(y).sum())
    got = hw.forecast(y, 12, *params, horizon=8)
    assert got == pytest.approx(want, rel=1e-8, abs=1e-8)


def test_fixed_query_matches_brute_force(spark):
    folder = data_folder("sf0.01")
    got = queries.holt_winters_fixed(spark, folder).orderBy("step").collect()
    t = queries.tickets(spark, folder).where(F.col("priority") == "P2")
    from deskpulse.operators import series
    s = series.iqr_clip(series.weekly_series(t, []), [])
    y = [r["y_clipped"] for r in s.orderBy("week_end").collect()]
    if len(y) < 104:
        assert got == []
        return
    want, *_ = brute_force_forecast(np.array(y), 52, *queries.HW_FIXED_PARAMS, h=12)
    assert [r["forecast"] for r in got] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_fixed_by_service_matches_brute_force(spark):
    from deskpulse.operators import series

    folder = data_folder("sf0.01")
    got = queries.holt_winters_fixed_by_service(spark, folder)
    services = [r[0] for r in got.select("service").distinct().orderBy("service").limit(2).collect()]
    t = queries.tickets(spark, folder)
    for name in services:
        one = t.where(F.col("service") == name)
        s = series.iqr_clip(series.weekly_series(one, []), [])
        y = np.array([r["y_clipped"] for r in s.orderBy("week_end").collect()])
        want, *_ = brute_force_forecast(y, 52, *queries.HW_FIXED_PARAMS, h=12)
        rows = got.where(F.col("service") == name).orderBy("step").collect()
        assert [r["forecast"] for r in rows] == pytest.approx(want, rel=1e-6, abs=1e-6)
