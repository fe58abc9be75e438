"""Additive Holt-Winters forecasts for many series at once.

Spark builds and clips each series; ``groupBy(keys).applyInPandas`` then fits
and forecasts every series on the executors.  A series is a few hundred
periods whatever the ticket volume, so each group is small and bounded.

Model (undamped, untransformed), ``m`` the period:

    l[t] = alpha (y[t] - s[t-m]) + (1 - alpha) (l[t-1] + b[t-1])
    b[t] = beta (l[t] - l[t-1]) + (1 - beta) b[t-1]
    s[t] = gamma (y[t] - l[t-1] - b[t-1]) + (1 - gamma) s[t-m]
    forecast[j] = l[N] + j b[N] + s[N + j - m ceil(j / m)]

For given smoothing parameters the one-step errors are affine in the initial
state ``(l, b, s[-m..-1])``, so the state minimising their squared sum (with
seasonals summing to zero) is an ordinary least-squares solution.  Fitted mode
searches the smoothing parameters on a coarse-to-fine grid under
``0 <= beta <= alpha <= 1`` and ``0 <= gamma <= 1 - alpha``.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None


#: Smoothing parameters (alpha, beta, gamma) of forecasts that are not fitted.
HW_FIXED_PARAMS = (0.3, 0.05, 0.1)


def _ship_by_value():
    """Serialise this module's fitting code with the task.

    Executors then need only numpy and pandas, not this package installed.
    """
    if _cloudpickle is not None and hasattr(_cloudpickle, "register_pickle_by_value"):
        _cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run(y: np.ndarray, level, trend, season, alpha, beta, gamma, data_weight):
    """Run the recursions for many initial states and parameter sets at once.

    States have shape ``(C, R)`` (``season`` adds a trailing ``m``): ``C``
    parameter candidates, each with ``R`` runs.  ``alpha``, ``beta``, ``gamma``
    have shape ``(C, 1)``; ``data_weight`` (``R``) says which runs see the data
    (1) and which see zeros (0).  Returns one-step predictions ``(N, C, R)``
    and the final states.
    """
    m = season.shape[-1]
    level, trend, season = level.copy(), trend.copy(), season.copy()
    preds = np.empty((len(y),) + level.shape)
    for t, value in enumerate(y):
        yt = value * data_weight
        slot = t % m
        s_old = season[..., slot].copy()
        preds[t] = level + trend + s_old
        new_level = alpha * (yt - s_old) + (1 - alpha) * (level + trend)
        season[..., slot] = gamma * (yt - level - trend) + (1 - gamma) * s_old
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return preds, level, trend, season


def _initial_states(y: np.ndarray, m: int, params: np.ndarray, exact: bool = True):
    """Least-squares initial states for each parameter row; returns (states, sse).

    ``exact`` solves with a pseudo-inverse (minimum-norm where the design is
    rank deficient); otherwise the normal equations with a vanishing ridge
    are solved, which is much faster and is what the parameter search uses.

    Runs ``m + 2`` unit initial states with zero data plus one run with the
    data and a zero state; the one-step predictions of any initial state are
    then a linear combination of those runs.
    """
    k = m + 2
    c = params.shape[0]
    runs = k + 1
    level = np.zeros((c, runs))
    trend = np.zeros((c, runs))
    season = np.zeros((c, runs, m))
    level[:, 0] = 1.0
    trend[:, 1] = 1.0
    season[:, 2:k, :] = np.eye(m)
    data_weight = np.zeros(runs)
    data_weight[k] = 1.0
    alpha, beta, gamma = (params[:, i:i + 1] for i in range(3))
    preds, *_ = _run(y, level, trend, season, alpha, beta, gamma, data_weight)
    design = np.transpose(preds[:, :, :k], (1, 0, 2))       # (C, N, k)
    target = (y[:, None] - preds[:, :, k]).T                 # (C, N)
    # Seasonals sum to zero: the last one is minus the sum of the others.
    basis = np.zeros((k, k - 1))
    basis[: k - 1, : k - 1] = np.eye(k - 1)
    basis[k - 1, 2:] = -1.0
    reduced = design @ basis                                  # (C, N, k-1)
    if exact:
        z = np.einsum("cij,cj->ci", np.linalg.pinv(reduced), target)
    else:
        rt = np.transpose(reduced, (0, 2, 1))
        gram = rt @ reduced
        rhs = (rt @ target[..., None])[..., 0]
        ridge = 1e-10 * np.trace(gram, axis1=1, axis2=2)[:, None, None] * np.eye(k - 1)
        z = np.linalg.solve(gram + ridge, rhs[..., None])[..., 0]
    states = z @ basis.T                                      # (C, k)
    resid = target - (design @ states[..., None])[..., 0]
    return states, (resid * resid).sum(axis=1)


def fit_initial_state(y: np.ndarray, m: int, alpha: float, beta: float, gamma: float):
    """Least-squares initial state ``(l, b, s[-m..-1])`` for fixed parameters; returns (state, sse)."""
    states, sse = _initial_states(np.asarray(y, float), m, np.array([[alpha, beta, gamma]]))
    return states[0], float(sse[0])


def forecast(y: np.ndarray, m: int, alpha: float, beta: float, gamma: float,
             horizon: int, state=None):
    """Forecast ``horizon`` steps; the initial state is fitted when not given."""
    y = np.asarray(y, float)
    if state is None:
        state, _ = fit_initial_state(y, m, alpha, beta, gamma)
    one = np.ones((1, 1))
    level = np.array([[state[0]]])
    trend = np.array([[state[1]]])
    season = np.array([[state[2:]]])
    _, level, trend, season = _run(y, level, trend, season, alpha * one, beta * one,
                                   gamma * one, np.ones(1))
    steps = np.arange(1, horizon + 1)
    slots = (len(y) - 1 + steps) % m
    return level[0, 0] + steps * trend[0, 0] + season[0, 0, slots]


def _grid(lo, hi, num):
    return np.unique(np.clip(np.linspace(lo, hi, num), 0.0, 1.0))


def fit_parameters(y: np.ndarray, m: int, rounds: int = 3, num: int = 6):
    """Coarse-to-fine grid search of (alpha, beta, gamma) minimising the SSE.

    Every candidate of a round is evaluated in one vectorised pass.
    """
    y = np.asarray(y, float)
    best = None
    box = [(0.0, 1.0)] * 3
    for _ in range(rounds):
        axes = [_grid(lo, hi, num) for lo, hi in box]
        cand = np.array([p for p in itertools.product(*axes)
                         if p[1] <= p[0] and p[2] <= 1.0 - p[0] + 1e-12])
        _, sse = _initial_states(y, m, cand, exact=False)
        i = int(np.argmin(sse))
        if best is None or sse[i] < best[0]:
            best = (float(sse[i]), *map(float, cand[i]))
        widths = [(hi - lo) / (num - 1) for lo, hi in box]
        box = [(max(0.0, v - w), min(1.0, v + w)) for v, w in zip(best[1:], widths)]
    return best[1], best[2], best[3], best[0]


def _label(last: pd.Timestamp, step: int, step_days):
    """Label of a future period: ``step_days`` days per step, or month ends when None."""
    if step_days is None:
        return (last + pd.offsets.MonthEnd(step)).date()
    return (last + pd.Timedelta(days=step_days * step)).date()


def _forecast_group(keys, period, horizon, params, step_days):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        y = pdf["y"].to_numpy(dtype=float)
        if len(y) < 2 * period:
            return pd.DataFrame(columns=[*keys, "step", "period_end", "forecast",
                                         "alpha", "beta", "gamma"])
        if params is None:
            alpha, beta, gamma, _ = fit_parameters(y, period)
        else:
            alpha, beta, gamma = params
        values = forecast(y, period, alpha, beta, gamma, horizon)
        last = pd.Timestamp(pdf["period_end"].iloc[-1])
        steps = np.arange(1, horizon + 1)
        out = pd.DataFrame({
            "step": steps.astype("int32"),
            "period_end": [_label(last, int(s), step_days) for s in steps],
            "forecast": values.astype(float),
            "alpha": float(alpha), "beta": float(beta), "gamma": float(gamma)})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "step", "period_end", "forecast", "alpha", "beta", "gamma"]]
    return fn


def holt_winters(series: DataFrame, keys, period: int = 52, horizon: int = 12,
                 params=None, step_days: int = 7) -> DataFrame:
    """Forecast every series in ``series`` (keys, period_end, idx, y).

    ``params=(alpha, beta, gamma)`` fixes the smoothing parameters; ``None``
    fits them per series.  Series shorter than two periods give no rows.
    Future labels advance ``step_days`` days per step, or by month ends when
    ``step_days`` is None.
    """
    keys = list(keys)
    _ship_by_value()
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("step", T.IntegerType()), T.StructField("period_end", T.DateType()),
        T.StructField("forecast", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()), T.StructField("gamma", T.DoubleType())])
    data = series.select(*keys, "period_end", "idx", F.col("y").cast("double").alias("y"))
    if keys:
        # Fitting is CPU-bound while the series themselves are tiny, so adaptive
        # execution would coalesce them into a single task.  An explicit
        # partition count (which adaptive execution leaves alone) of twice the
        # cores spreads and balances the series; the grouped map reuses this
        # hash partitioning without another shuffle.
        spark = series.sparkSession
        parts = 2 * max(spark.sparkContext.defaultParallelism,
                        int(spark.conf.get("spark.sql.shuffle.partitions")))
        data = data.repartition(parts, *keys)
        return data.groupBy(*keys).applyInPandas(
            _forecast_group(keys, period, horizon, params, step_days), schema)
    # A single series: group on a constant so it is still fitted on an executor.
    fn = _forecast_group([], period, horizon, params, step_days)
    return data.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        lambda pdf: fn(pdf.drop(columns=["_all"])), schema)
