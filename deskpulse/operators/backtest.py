"""Forecasts made again from every past period, and compared with what came.

Tickets are read once, for the counts per period.  Every period with tickets but the
last is an origin: a forecast is made from the counts up to it, so that nothing a
forecast rests on is younger than its origin.  All origins are forecast in one job,
as series of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators import forecast as fc
from deskpulse.operators import series
from deskpulse.operators.holt_winters import holt_winters


def histories(counts: DataFrame) -> DataFrame:
    """For each origin (``origin``, a period number) the counts up to it, as rows ``_ord`` and ``n``.

    ``last`` is the last period of the whole series.  The table grows with the
    square of the number of periods, not with the tickets.
    """
    in_time = Window.orderBy("_ord")
    rolled = counts.select(
        F.col("_ord").alias("origin"), F.max("_ord").over(Window.partitionBy()).alias("last"),
        F.collect_list(F.struct("_ord", "n")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("held"))
    return rolled.where("origin < last").select("origin", "last", F.explode("held").alias("h")).select(
        "origin", "last", "h._ord", "h.n")


def compared(forecasts: DataFrame, counts: DataFrame, method: str, grain: str) -> DataFrame:
    """Forecasts (``origin``, ``last``, ``step``, ``forecast``) beside the counts that came, up to the last period."""
    actual = counts.select(F.col("_ord").alias("period"), F.col("n").alias("actual"))
    rows = (forecasts.withColumn("period", F.col("origin") + F.col("step")).where("period <= last")
            .join(actual, "period", "left").fillna(0, ["actual"]))
    value = F.col("forecast").cast("double")
    return rows.select(
        F.lit(method).alias("method"), series.ordinal_end("origin", grain).alias("origin"),
        F.col("step").cast("int").alias("step"), series.ordinal_end("period", grain).alias("period_end"),
        value.alias("forecast"), "actual", (value - F.col("actual")).alias("error"))


def backtest_yoy(counts: DataFrame) -> DataFrame:
    """Year-on-year forecasts from every month with tickets; ``counts`` has ``_ord`` (month number) and ``n``."""
    month = F.add_months(F.lit(series.EPOCH_MONTH).cast("date"), F.col("_ord"))
    held = histories(counts).withColumn("month", month).withColumn("month_num", F.month("month"))
    return compared(fc.yoy_from_counts(held, ["origin", "last"]), counts, "yoy", series.MONTH)


def backtest_holt_winters(counts: DataFrame, params) -> DataFrame:
    """Holt-Winters forecasts of the clipped series from every week with tickets and enough history."""
    keys = ["origin", "last"]
    dense = series.fill_gaps(histories(counts), keys).withColumn(
        "period_end", series.ordinal_end("_ord", series.WEEK))
    clipped = series.iqr_clip(dense, keys).drop("y").withColumnRenamed("y_clipped", "y")
    return compared(holt_winters(clipped, keys, 52, 12, params), counts, "holt_winters", series.WEEK)


def mean_errors(backtest: DataFrame) -> DataFrame:
    """Mean absolute error per method and step, with the number of forecasts behind it."""
    return backtest.groupBy("method", "step").agg(
        F.avg(F.abs("error")).alias("mean_absolute_error"), F.count("*").alias("forecasts"))
