"""Tables of a corpus folder, staged intermediate tables, and running totals over large groups."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor reaches.

    A local session without the setting gets a new temporary folder; any other
    session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then survive lost executors without repeating the work above,
    and Spark knows the table's true size when it plans joins.  The files stay
    in the shared folder, under that folder's own retention rule.
    """
    path = os.path.join(shared_folder(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.staged_path = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``staged`` returned, once nothing will read it again."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.staged_path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def square_buckets(rows: int) -> int:
    """About the square root of the row count.

    With so many buckets, both the rows of one bucket and the list of all
    buckets stay small next to the table.
    """
    return max(1, math.isqrt(rows))


def hash_bucket(value: Column, buckets: int) -> Column:
    """Which of ``buckets`` equal ranges a 64-bit hash falls into, in the hash's own order."""
    return F.floor((value / F.lit(2.0**64) + F.lit(0.5)) * F.lit(buckets)).cast("long")


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                  value: Column, name: str) -> DataFrame:
    """Add the total of ``value`` up to and including each row, within ``keys``.

    ``bucket`` must not fall as ``order`` rises.  Each bucket is summed on its
    own and then shifted by the totals of the buckets before it, so that a key
    with most of the rows is still spread over many tasks.
    """
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (df.groupBy(*keys, bucket).agg(F.sum(value).alias("_total"))
              .withColumn("_shift", F.coalesce(F.sum("_total").over(before), F.lit(0)))
              .drop("_total"))
    summed = df.withColumn("_inside", F.sum(value).over(inside))
    return (summed.join(shifts, [*keys, bucket])
            .withColumn(name, F.col("_inside") + F.col("_shift")).drop("_inside", "_shift"))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_id``, ``_hash`` and ``_copy``, which together name one row of ``documents``.

    Equal ids with different texts get different hashes, and rows repeated as a
    whole are numbered, so decisions made on light rows can be carried back to
    the rows with text.  A null id counts as an id of its own.
    """
    keyed = df.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        "_hash": F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull())})
    same = Window.partitionBy("_id", "_hash").orderBy(F.lit(0))
    return keyed.withColumn("_copy", F.row_number().over(same))


ROW_KEY = ["_id", "_hash", "_copy"]
