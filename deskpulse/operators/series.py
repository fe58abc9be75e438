"""Gap-free ticket-count series, grain choice, IQR fences, clipping and outliers.

Tickets are reduced to counts per key and period before anything else, so the
calendar fill, windows and fences below see a few hundred rows per series
however many tickets there are.  A series is any set of grouping columns
(``keys``); null key values form their own series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.times import week_end

WEEK = "week"
MONTH = "month"
PERIODS = {WEEK: 52, MONTH: 4}
HORIZONS = {WEEK: 12, MONTH: 6}
MIN_WEEKS = 104


EPOCH_SUNDAY = "1970-01-04"
EPOCH_MONTH = "1970-01-01"


def period_ordinal(ts, grain: str):
    """Consecutive integer number of the period holding ``ts`` (weeks or months)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if grain == WEEK:
        return (F.datediff(week_end(c), F.lit(EPOCH_SUNDAY).cast("date")) / 7).cast("int")
    return ((F.year(c) - 1970) * 12 + F.month(c) - 1).cast("int")


def ordinal_end(ordinal, grain):
    """Label of a period ordinal: its Sunday for weeks, its last day for months.

    ``grain`` is a grain name or a column holding one per row.
    """
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    week = F.date_add(F.lit(EPOCH_SUNDAY).cast("date"), o * 7)
    month = F.last_day(F.add_months(F.lit(EPOCH_MONTH).cast("date"), o))
    if isinstance(grain, str):
        return week if grain == WEEK else month
    return F.when(grain == WEEK, week).otherwise(month)


def fill_gaps(sparse: DataFrame, keys, carry=()) -> DataFrame:
    """Zero-fill each key's periods from its first to its last ordinal.

    ``sparse`` holds keys, ``_ord`` (period ordinal) and ``n``; ``carry`` names
    per-key columns to keep.  Each row emits itself and zero rows for the gap
    up to the key's next non-empty period, found with ``lead`` over one
    partitioning by key, so the fill is a single pass with one shuffle.
    Output: keys, carry, ``_ord``, ``idx`` (from 0 per key) and ``y``.
    """
    ordered = Window.partitionBy(*keys).orderBy("_ord")
    whole = Window.partitionBy(*keys)
    nxt = F.lead("_ord").over(ordered)
    rows = sparse.select(*keys, *carry, "_ord", "n", nxt.alias("_next"),
                         F.min("_ord").over(whole).alias("_first"))
    stop = F.coalesce(F.col("_next") - 1, F.col("_ord"))
    rows = rows.select(*keys, *carry, "_first", F.col("_ord").alias("_own"), "n",
                       F.explode(F.sequence("_ord", stop)).alias("_ord"))
    y = F.when(F.col("_ord") == F.col("_own"), F.col("n")).otherwise(F.lit(0))
    return rows.select(*keys, *carry, "_ord", (F.col("_ord") - F.col("_first")).alias("idx"),
                       y.cast("double").alias("y"))


def sparse_counts(df: DataFrame, keys, grain: str, ts: str = "opened_at") -> DataFrame:
    """Records per key and period ordinal, only periods that have records."""
    return df.groupBy(*keys, period_ordinal(ts, grain).alias("_ord")).agg(
        F.count(F.lit(1)).alias("n"))


def dense_series(df: DataFrame, keys, grain: str, ts: str = "opened_at") -> DataFrame:
    """Dense series of ``df`` per key: keys, period_end, idx, y."""
    dense = fill_gaps(sparse_counts(df, keys, grain, ts), keys)
    return dense.select(*keys, ordinal_end("_ord", grain).alias("period_end"), "idx", "y")


def weekly_series(df: DataFrame, keys, ts: str = "opened_at") -> DataFrame:
    """Monday-to-Sunday weekly counts labelled by the Sunday (``week_end``)."""
    return dense_series(df, keys, WEEK, ts).withColumnRenamed("period_end", "week_end")


def monthly_series(df: DataFrame, keys, ts: str = "opened_at") -> DataFrame:
    """Monthly counts labelled by the month's last day (``period_end``)."""
    return dense_series(df, keys, MONTH, ts)


def dense_series_by_grain(df: DataFrame, keys, grain: str = "grain",
                          ts: str = "opened_at") -> DataFrame:
    """Dense series whose grain (``week`` or ``month``) is a per-key column of ``df``.

    Output: keys, grain, period, period_end, idx, y; one branch for all grains.
    """
    ordinal = F.when(F.col(grain) == WEEK, period_ordinal(ts, WEEK)).otherwise(
        period_ordinal(ts, MONTH))
    sparse = df.groupBy(*keys, F.col(grain).alias("grain"), ordinal.alias("_ord")).agg(
        F.count(F.lit(1)).alias("n"))
    dense = fill_gaps(sparse, keys, carry=["grain"])
    period = F.when(F.col("grain") == WEEK, F.lit(PERIODS[WEEK])).otherwise(F.lit(PERIODS[MONTH]))
    return dense.select(*keys, "grain", period.alias("period"),
                        ordinal_end("_ord", F.col("grain")).alias("period_end"),
                        F.col("idx").cast("int").alias("idx"), "y")


def period_counts(df: DataFrame, keys, ts: str = "opened_at") -> DataFrame:
    """Records per key, week ordinal (``_w``) and month ordinal (``_m``)."""
    return df.groupBy(*keys, period_ordinal(ts, WEEK).alias("_w"),
                      period_ordinal(ts, MONTH).alias("_m")).agg(F.count(F.lit(1)).alias("n"))


def adaptive_from_counts(both: DataFrame, keys, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """The adaptive series from :func:`period_counts` rows."""
    whole = Window.partitionBy(*keys)
    span = F.max("_w").over(whole) - F.min("_w").over(whole) + 1
    grain = F.when(span >= min_weeks, F.lit(WEEK)).otherwise(F.lit(MONTH))
    chosen = both.withColumn("grain", grain).select(
        *keys, "grain", F.when(F.col("grain") == WEEK, F.col("_w")).otherwise(F.col("_m"))
        .alias("_ord"), "n")
    sparse = chosen.groupBy(*keys, "grain", "_ord").agg(F.sum("n").alias("n"))
    dense = fill_gaps(sparse, keys, carry=["grain"])
    period = F.when(F.col("grain") == WEEK, F.lit(PERIODS[WEEK])).otherwise(F.lit(PERIODS[MONTH]))
    return dense.select(*keys, "grain", period.alias("period"),
                        ordinal_end("_ord", F.col("grain")).alias("period_end"),
                        F.col("idx").cast("int").alias("idx"), "y")


def adaptive_series(df: DataFrame, keys, ts: str = "opened_at",
                    min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per key: weekly series with period 52 if it has ``min_weeks`` weeks, else monthly, period 4.

    One pass: tickets are counted per key, week and month together; a window
    per key measures the weekly span and picks the grain; the chosen periods
    are rolled up and gap-filled in the same partitioning.
    """
    return adaptive_from_counts(period_counts(df, keys, ts), keys, min_weeks)


QUARTILES = [0.25, 0.5, 0.75]


def _fence_cols(q, k: float):
    q1, med, q3 = q[0], q[1], q[2]
    return q1, med, q3, q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)


def iqr_fences(series: DataFrame, keys, col: str = "y", k: float = 1.5) -> DataFrame:
    """Exact quartiles (linear interpolation), median and k-IQR fences per key.

    ``percentile`` is exact; each series holds a bounded number of periods.
    """
    q = F.percentile(F.col(col), QUARTILES)
    agg = series.groupBy(*keys).agg(q.alias("_q"))
    q1, med, q3, lo, hi = _fence_cols(F.col("_q"), k)
    return agg.select(*keys, q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      lo.alias("lo"), hi.alias("hi"))


def with_fences(series: DataFrame, keys, col: str = "y", k: float = 1.5) -> DataFrame:
    """Attach q1, median, q3, lo and hi of each row's series (a window per key)."""
    w = Window.partitionBy(*keys)
    q = F.percentile(F.col(col), QUARTILES).over(w)
    out = series.withColumn("_q", q)
    q1, med, q3, lo, hi = _fence_cols(F.col("_q"), k)
    return out.select("*", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      lo.alias("lo"), hi.alias("hi")).drop("_q")


def clip_value(y, lo, hi, median):
    """Clamp to the fences; a null value becomes the median."""
    y = F.col(y) if isinstance(y, str) else y
    return F.when(y.isNull(), median).otherwise(F.least(F.greatest(y, lo), hi))


def iqr_clip(series: DataFrame, keys, col: str = "y", out: str = "y_clipped",
             k: float = 1.5) -> DataFrame:
    """Add ``out``: each value limited to its series' k-IQR fences."""
    f = with_fences(series, keys, col, k)
    return f.withColumn(out, clip_value(col, F.col("lo"), F.col("hi"), F.col("median"))).drop(
        "q1", "q3", "lo", "hi", "median")


def iqr_outliers(series: DataFrame, keys, col: str = "y", k: float = 1.5) -> DataFrame:
    """Rows strictly outside their series' fences, with the fences and median."""
    f = with_fences(series, keys, col, k)
    return f.where((F.col(col) < F.col("lo")) | (F.col(col) > F.col("hi")))


def history_status(adaptive: DataFrame, keys) -> DataFrame:
    """Per key: chosen grain and period, series length and model eligibility."""
    out = adaptive.groupBy(*keys, "grain", "period").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return out.withColumn("eligible", F.col("n") >= 2 * F.col("period"))


def future_periods(adaptive: DataFrame, keys) -> DataFrame:
    """Labels of the forecast horizon after each key's last period.

    Weekly series get 12 steps of 7 days; monthly series 6 month ends.
    """
    last = adaptive.groupBy(*keys, "grain").agg(F.max("period_end").alias("_last"))
    steps = F.when(F.col("grain") == WEEK, F.lit(HORIZONS[WEEK])).otherwise(F.lit(HORIZONS[MONTH]))
    out = last.select(*keys, "grain", "_last", F.explode(F.sequence(F.lit(1), steps)).alias("step"))
    label = F.when(F.col("grain") == WEEK, F.date_add("_last", F.col("step") * 7)).otherwise(
        F.last_day(F.add_months("_last", F.col("step"))))
    return out.select(*keys, F.col("step").cast("int").alias("step"), label.alias("period_end"))
