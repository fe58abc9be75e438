"""Year-on-year forecasts from calendar-month means, for one or many series.

The forecast for a future month is the mean number of tickets that calendar
month had in past years (only months with tickets count, rounded half to
even); a month never seen falls back to the median monthly count, rounded
down.  All steps are aggregates over per-month counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.common import join_on_keys, materialize
from deskpulse.operators.series import EPOCH_MONTH, adaptive_from_counts, iqr_clip, period_counts

HORIZON = 6


def month_counts(df: DataFrame, keys, ts: str = "opened_at") -> DataFrame:
    """Sparse monthly counts: keys, month (first day), month_num, n."""
    month = F.trunc(F.to_date(F.col(ts)), "month")
    out = df.groupBy(*keys, month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return out.withColumn("month_num", F.month("month"))


def month_of_year_mean(counts: DataFrame, keys) -> DataFrame:
    """Mean tickets per calendar month over the year-months that had any."""
    out = counts.groupBy(*keys, "month_num").agg(
        F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_months"))
    mean = F.bround(F.col("_total").cast("decimal(38,6)") / F.col("_months"), 0)
    return out.select(*keys, F.col("month_num").cast("int").alias("month_num"),
                      mean.cast("bigint").alias("mean_n"))


def _forecast_steps(rows: DataFrame, keys, steps: int) -> DataFrame:
    """Forecast rows from per-month rows carrying ``_last``, ``fallback``, ``month_num``, ``mean_n``.

    Every month row proposes its calendar-month mean for each horizon step
    whose month falls on the same calendar month; the per-step aggregate keeps
    that mean or, if no year had that month, the fallback.  One branch: no
    join back to a separate table of means.
    """
    step = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    cand = rows.select(*keys, "_last", "fallback", "month_num", "mean_n", step)
    target = F.add_months("_last", F.col("step"))
    match = F.when(F.month(target) == F.col("month_num"), F.col("mean_n"))
    out = cand.groupBy(*keys, "step").agg(
        F.max(match).alias("_mean"), F.max("fallback").alias("fallback"),
        F.max(target).alias("_month"))
    return out.select(*keys, F.col("step").cast("int").alias("step"),
                      F.date_format("_month", "yyyy-MM").alias("month_year"),
                      F.coalesce(F.col("_mean"), F.col("fallback")).cast("bigint").alias("forecast"))


def _with_means(counts: DataFrame, keys) -> DataFrame:
    """Attach each calendar month's mean (half to even) to the month rows."""
    by_month = Window.partitionBy(*keys, "month_num")
    mean = F.bround(F.sum("n").over(by_month).cast("decimal(38,6)")
                    / F.count(F.lit(1)).over(by_month), 0).cast("bigint")
    return counts.withColumn("mean_n", mean)


def yoy_forecast(df: DataFrame, keys=(), steps: int = HORIZON, ts: str = "opened_at") -> DataFrame:
    """Forecast ``steps`` months after each series' latest month with tickets.

    Fallback: the median of the series' monthly counts, rounded down.  No rows
    for a series without tickets.
    """
    return yoy_from_counts(month_counts(df, list(keys), ts), keys, steps)


def yoy_from_counts(counts: DataFrame, keys=(), steps: int = HORIZON) -> DataFrame:
    """:func:`yoy_forecast` from monthly counts: keys, ``month``, ``month_num`` and ``n``."""
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    rows = _with_means(counts, keys).select(
        *keys, "month_num", "mean_n", F.max("month").over(whole).alias("_last"),
        F.floor(F.percentile("n", 0.5).over(whole)).cast("bigint").alias("fallback"))
    return _forecast_steps(rows, keys, steps)


def yoy_forecast_cleaned(df: DataFrame, keys=(), steps: int = HORIZON, ts: str = "opened_at",
                         min_weeks: int = 104) -> DataFrame:
    """Like :func:`yoy_forecast`, but start month and fallback come from the
    dense series (weekly when long enough, else monthly) clipped to its fences.

    On the weekly branch the fallback is a weekly median, and the last Sunday
    label decides the start month.  Means still come from raw monthly counts.
    """
    keys = list(keys)
    # Raw monthly means and the clipped dense series both come from one small
    # table of counts per key, week and month, materialised once.
    both = materialize(period_counts(df, keys, ts))
    clipped = iqr_clip(adaptive_from_counts(both, keys, min_weeks), keys, "y", "y_clipped")
    anchor = clipped.groupBy(*keys).agg(
        F.trunc(F.max("period_end"), "month").alias("_last"),
        F.floor(F.percentile("y_clipped", 0.5)).cast("bigint").alias("fallback"))
    month = F.add_months(F.lit(EPOCH_MONTH).cast("date"), F.col("_m"))
    counts = both.groupBy(*keys, month.alias("month")).agg(F.sum("n").alias("n"))
    counts = counts.withColumn("month_num", F.month("month"))
    means = _with_means(counts, keys).select(*keys, "month_num", "mean_n")
    rows = join_on_keys(means, anchor, keys, "inner")
    return _forecast_steps(rows, keys, steps)

