"""Quantiles, IQR fences and box-plot statistics of resolution times.

Exact quantiles use linear interpolation between order statistics: with
values sorted ``v0..v(n-1)``, the p-quantile sits at position ``p * (n - 1)``.

On raw tickets one group (a common flag value, a big team) can hold a large
share of all rows, so the exact method never gathers a group's rows.  It counts
tickets per (group, value) first, with a map-side partial aggregate, and then
ranks the distinct values with a distributed prefix sum over log-scale value
buckets (see :func:`_ranked`), so neither a group's rows nor its distinct
values meet in one task.  :func:`approx_box_stats` offers Spark's mergeable
quantile sketch where an approximation is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.common import join_on_keys, materialize


BOX_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts_by(df: DataFrame, keys, col: str) -> DataFrame:
    """(keys, value, c): rows per group and distinct non-null value."""
    return (df.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))


BUCKETS_PER_DOUBLING = 64


def value_bucket(v, resolution: int = BUCKETS_PER_DOUBLING):
    """Monotone log-scale bucket of a value: ``resolution`` buckets per doubling, by sign."""
    return (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * resolution)).cast("long")


def _ranked(counts: DataFrame, keys) -> DataFrame:
    """(keys, v, c) rows with each value's rank range ``[_start, _end)`` and the group's ``n``.

    A distributed prefix sum: values fall into monotone buckets; a running sum
    over each group's small table of bucket totals gives every bucket its
    offset, and the running sum inside a bucket is a window partitioned by
    (group, bucket).  A hot group's values are therefore spread over many
    tasks instead of being sorted in one.
    """
    # The counts feed two branches (bucket totals and the ranked rows); they are
    # materialised once so the extract is scanned and de-duplicated only once.
    counts = materialize(counts.withColumn("_b", value_bucket(F.col("v"))))
    totals = counts.groupBy(*keys, "_b").agg(F.sum("c").alias("_bt"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    offsets = totals.select(*keys, "_b", (F.sum("_bt").over(by_bucket) - F.col("_bt")).alias("_off"),
                            F.sum("_bt").over(Window.partitionBy(*keys)).alias("n"))
    # One row per group and bucket: a small table the planner may broadcast.
    joined = join_on_keys(counts, offsets, [*keys, "_b"])
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = joined.withColumn("_end", F.col("_off") + F.sum("c").over(in_bucket))
    return ranked.withColumn("_start", F.col("_end") - F.col("c"))


def _quantile_stats(ranked: DataFrame, keys, quantiles=BOX_QUANTILES) -> DataFrame:
    """Per group: ``n`` and each quantile, interpolated between the values at the two ranks
    around ``p * (n - 1)``."""
    aggs = [F.first("n").alias("n")]
    for name, p in quantiles.items():
        pos = F.lit(p) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            aggs.append(F.max(F.when(hit, F.col("v"))).alias(f"_{name}_{side}"))
    stats = ranked.groupBy(*keys).agg(*aggs)
    out = [*keys, "n"]
    for name, p in quantiles.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return stats.select(*out)


def exact_quantiles(counts: DataFrame, keys, quantiles=BOX_QUANTILES) -> DataFrame:
    """Exact interpolated quantiles per group from (keys, v, c) value counts.

    Returns keys, ``n`` and one column per quantile name.
    """
    return _quantile_stats(_ranked(counts, keys), keys, quantiles)


def box_stats(df: DataFrame, keys, col: str, k: float = 1.5) -> DataFrame:
    """n, quartiles, k-IQR fences, whiskers and the count beyond the fences per group.

    Whiskers are the smallest and largest values inside the fences (inclusive).
    """
    ranked = _ranked(value_counts_by(df, keys, col), keys)
    q = _quantile_stats(ranked, keys)
    iqr = F.col("q3") - F.col("q1")
    q = q.select("*", (F.col("q1") - F.lit(k) * iqr).alias("lo_fence"),
                 (F.col("q3") + F.lit(k) * iqr).alias("hi_fence"))
    # One row per group on the right: a small table the planner may broadcast.
    rows = join_on_keys(ranked.select(*keys, "v", "c"), q.select(*keys, "lo_fence", "hi_fence"), keys)
    inside = (F.col("v") >= F.col("lo_fence")) & (F.col("v") <= F.col("hi_fence"))
    whiskers = rows.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.sum(F.when(~inside, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("beyond"))
    return join_on_keys(q, whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "lo_fence", "hi_fence", "whisker_lo", "whisker_hi",
        "beyond")


def upper_fence_stats(df: DataFrame, keys, col: str, k: float = 1.5) -> DataFrame:
    """n, quartiles, upper fence and the count strictly above it per group."""
    ranked = _ranked(value_counts_by(df, keys, col), keys)
    q = _quantile_stats(ranked, keys)
    q = q.withColumn("hi_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    rows = join_on_keys(ranked.select(*keys, "v", "c"), q.select(*keys, "hi_fence"), keys)
    over = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("v") > F.col("hi_fence"), F.col("c")).otherwise(F.lit(0)))
        .cast("bigint").alias("over_fence"))
    return join_on_keys(q, over, keys).select(*keys, "n", "q1", "median", "q3", "hi_fence",
                                              "over_fence")


def approx_box_stats(df: DataFrame, keys, col: str, k: float = 1.5,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and fences per group with an exact ``n``.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact position; its sketches merge on the map
    side, so a hot group costs no more than any other.
    """
    q = F.percentile_approx(F.col(col), list(BOX_QUANTILES.values()), accuracy)
    agg = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return agg.select(*keys, "n", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      (q1 - F.lit(k) * (q3 - q1)).alias("lo_fence"),
                      (q3 + F.lit(k) * (q3 - q1)).alias("hi_fence"))
