"""Resolution times by month, quarter and year from summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary: at most about 25 KB, with ranks within 0.3% of the number of records.
SKETCH_SIZE = 1000

GRAINS = ("month", "quarter", "year")


def monthly_summaries(records: DataFrame) -> DataFrame:
    """One row per month and group with the number of records and a quantile sketch of their hours.

    Records without hours, open time or group are left out.
    """
    used = records.select("assignment_group", F.trunc("opened_at", "month").alias("month"), "hours").dropna()
    return used.groupBy("month", "assignment_group").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("sketch"))


def quartiles_by_period(summaries: DataFrame) -> DataFrame:
    """Counts and approximate quartiles per month, quarter and year, from monthly summaries alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("month", g).alias("period_start"))
                                 for g in GRAINS]))
    merged = (summaries.select(starts.alias("period"), "assignment_group", "n", "sketch")
              .groupBy("period", "assignment_group")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("period.*", "assignment_group", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
