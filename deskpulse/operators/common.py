"""Small building blocks shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into a single row.

    The frames are stacked (each contributes its own columns, nulls elsewhere)
    and folded with ``max``, so no join, let alone a cartesian one, is planned.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def rank_by_count(df: DataFrame, label: str, count: str = "n", partition=(),
                  rank_col: str = "rank"):
    """Add a 1-based rank: ``count`` descending, ties by ``label`` ascending.

    Meant for already aggregated rows (one per label), so the window sorts
    distinct labels, never raw tickets.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition).orderBy(F.col(count).desc(), F.col(label).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def sized_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it is small.

    Counts the rows (a dimension-sized job) and marks the frame for broadcast
    when it holds at most ``max_rows``; a larger frame is returned as is, so the
    planner falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null key is a group of its own).

    With no keys the right side must hold one row; it is then attached to every
    left row through a constant key.
    """
    keys = list(keys)
    if not keys:
        lk = left.withColumn("_one", F.lit(1))
        rk = right.withColumn("_one", F.lit(1))
        return lk.join(rk, "_one", how).drop("_one")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results several branches read.

    Uses a reliable checkpoint in the shared ``spark.checkpoint.dir`` when the
    session names one (lost executors then cost nothing to recompute), else
    keeps the rows in memory and on executor disks.  Meant for aggregated,
    bounded tables, not raw extracts.
    """
    spark = df.sparkSession
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def distributed_rank(df: DataFrame, key: str, order, name: str = "rank") -> DataFrame:
    """Number the rows of each non-null ``key`` from 1 in ``order``, however many rows a key has.

    Rows are sorted over all tasks; each range is numbered on its own and shifted
    by the rows of its key in the ranges before it.  ``order`` must tell rows of a
    key apart for the numbers to be repeatable.
    """
    from pyspark.sql import Window

    ranges = materialize(df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranges.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order))
    return (ranges.withColumn("_inside", inside).join(shifts, [key, "_range"])
            .withColumn(name, F.col("_inside") + F.col("_shift")).drop("_range", "_inside", "_shift"))
