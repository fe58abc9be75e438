"""Additive seasonal decomposition of many series in one job.

With ``m`` the period and ``h = m // 2``:

* trend is the centred moving average, with half weights at both ends of the
  window when ``m`` is even, null for the first and last ``h`` points;
* phase ``p`` is the mean of the non-null detrended values at positions
  ``idx % m == p``; seasonal is the phase minus the mean of all ``m`` phases;
* resid is ``y - trend - seasonal``.

Everything is a window over one series (partitioned by the series keys and
ordered by ``idx``), so many series decompose in parallel and no Python runs.
Window frames are literals, so each period is a separate plan; callers with
mixed periods decompose each period and union the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _trend_expr(col: str, keys, m: int):
    h = m // 2
    ordered = Window.partitionBy(*keys).orderBy("idx")
    y = F.col(col)
    window_sum = F.sum(y).over(ordered.rowsBetween(-h, h))
    back, ahead = F.lag(y, h).over(ordered), F.lead(y, h).over(ordered)
    trend = (window_sum - (back + ahead) / 2.0) / m if m % 2 == 0 else window_sum / m
    return F.when(back.isNotNull() & ahead.isNotNull(), trend)


def centered_trend(series: DataFrame, keys, period: int, col: str = "y",
                   out: str = "trend") -> DataFrame:
    """Add the centred moving average of ``col`` (null for the first and last ``period // 2``)."""
    return series.withColumn(out, _trend_expr(col, keys, int(period)))


def seasonal_component(series: DataFrame, keys, period, col: str = "y",
                       trend: str = "trend", out: str = "seasonal") -> DataFrame:
    """Add each point's phase mean of the detrended values, centred on zero across phases.

    ``period`` is a number or the name of a column holding each series' period.
    """
    m = F.col(period) if isinstance(period, str) else F.lit(int(period))
    whole = Window.partitionBy(*keys)
    by_phase = Window.partitionBy(*keys, "_phase")
    out_df = series.withColumn("_phase", F.col("idx") % m)
    out_df = (out_df.withColumn("_phase_mean", F.avg(F.col(col) - F.col(trend)).over(by_phase))
                    .withColumn("_phase_rows", F.count(F.lit(1)).over(by_phase)))
    # Each phase contributes its mean once: sum over rows of mean / rows-in-phase.
    mean_of_phases = F.sum(F.col("_phase_mean") / F.col("_phase_rows")).over(whole) / m
    out_df = out_df.withColumn(out, F.col("_phase_mean") - mean_of_phases)
    return out_df.drop("_phase", "_phase_mean", "_phase_rows")


def decompose(series: DataFrame, keys, period: int, col: str = "y",
              min_cycles: int = 2) -> DataFrame:
    """Add trend, seasonal and resid to every point of series long enough to model.

    Series with fewer than ``min_cycles * period`` points give no rows.
    """
    m = int(period)
    whole = Window.partitionBy(*keys)
    out = series.withColumn("_n", F.count(F.lit(1)).over(whole)).where(F.col("_n") >= min_cycles * m)
    out = centered_trend(out, keys, m, col)
    out = seasonal_component(out, keys, m, col)
    out = out.withColumn("resid", F.col(col) - F.col("trend") - F.col("seasonal"))
    return out.drop("_n")


def decompose_by_period(series: DataFrame, keys, col: str = "y", periods=(52, 4),
                        min_cycles: int = 2) -> DataFrame:
    """Decompose series whose ``period`` column differs by key, in one branch.

    Window frames must be literals, so the trend is computed for every listed
    period and each row keeps the one of its own period; the seasonal step
    partitions by the row's own phase.  Series are small, so the extra window
    costs little, while a single branch reads the tickets only once.
    """
    whole = Window.partitionBy(*keys)
    out = series.withColumn("_n", F.count(F.lit(1)).over(whole)).where(
        F.col("_n") >= F.lit(min_cycles) * F.col("period"))
    trend = None
    for m in periods:
        expr = _trend_expr(col, keys, int(m))
        cond = F.col("period") == m
        trend = F.when(cond, expr) if trend is None else trend.when(cond, expr)
    out = out.withColumn("trend", trend)
    out = seasonal_component(out, keys, "period", col)
    out = out.withColumn("resid", F.col(col) - F.col("trend") - F.col("seasonal"))
    return out.drop("_n")
