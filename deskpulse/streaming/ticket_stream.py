"""Streaming jobs over ticket-extract deliveries.

Deliveries are Parquet files of raw ticket records dropped into a folder in
``extracted_at`` order.  Each job reads them with Structured Streaming,
de-duplicates repeated deliveries of a ``row_id`` and keeps its result table
current.  Progress and operator state live in a checkpoint folder, so a job
stopped at any point resumes without losing or double-counting a record.

De-duplication remembers every ``row_id`` (one small key each, on disk in the
state store), so a record counts once and is never dropped for arriving late.

Result tables are merge-on-read logs: after each micro-batch a job appends the
rows whose value changed (the new absolute count or latest ticket state, taken
from the checkpointed operator state) under ``batch_id=<n>``, and readers take
each key's row from its newest batch.  Nothing is overwritten or deleted: a
micro-batch re-run after a failure appends the same rows again, which the
readers' pick makes harmless.  ``compact_table`` writes the current state to a
new folder when the log grows long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.classify import is_automated
from deskpulse.functions.times import calendar_keys, parse_timestamp, week_end
from deskpulse.operators.ingest import TICKET_COLUMNS, latest_ticket_state

RAW_TICKET_SCHEMA = T.StructType([
    T.StructField("number", T.StringType()), T.StructField("opened_at", T.StringType()),
    T.StructField("created_at", T.StringType()), T.StructField("priority", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("description_clean", T.StringType()),
    T.StructField("assignment_group", T.StringType()),
    T.StructField("assigned_to", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()), T.StructField("row_id", T.LongType()),
])


def ticket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                  schema: T.StructType = RAW_TICKET_SCHEMA) -> DataFrame:
    """Raw ticket deliveries under ``source`` as a stream (subfolders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def distinct_deliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a ``row_id``, however late they arrive.

    The state is one small key per ``row_id``, kept on disk by the state store,
    so no record is dropped for lateness.
    """
    return stream.dropDuplicates(["row_id"])


def weekly_volume_counts(stream: DataFrame) -> DataFrame:
    """Running counts per priority (exact text) and week of valid ``opened_at``."""
    recs = distinct_deliveries(stream).select(
        "priority", parse_timestamp("opened_at").alias("opened_at"))
    recs = recs.where(F.col("opened_at").isNotNull())
    return recs.groupBy("priority", week_end("opened_at").alias("week_end")).agg(
        F.count(F.lit(1)).alias("n"))


def source_by_month_counts(stream: DataFrame, priority: str = "P1") -> DataFrame:
    """Running monthly alert and human counts of one priority."""
    recs = distinct_deliveries(stream).select(
        "priority", "description_clean", parse_timestamp("opened_at").alias("opened_at"))
    recs = recs.where(F.col("opened_at").isNotNull() & (F.col("priority") == priority))
    auto = is_automated("description_clean")
    out = recs.groupBy(calendar_keys("opened_at")["month_year"].alias("month_year")).agg(
        F.count_if(auto).alias("automated"), F.count_if(~auto).alias("human_reported"))
    return out


def _append_batches(table: str, shape=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if shape is None else shape(batch)
        out.write.mode("append").parquet(os.path.join(table, f"batch_id={batch_id}"))
    return write


def _run(query_builder, checkpoint: str, available_now: bool, timeout: float | None):
    query = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    handle = query.start()
    if available_now:
        handle.awaitTermination(timeout)
    return handle


def run_weekly_volume(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      timeout: float | None = None):
    """Keep ``table`` (priority, week_end, n) current from deliveries under ``source``.

    With ``available_now`` the job processes what has arrived and stops; run it
    again later (same checkpoint) to pick up new deliveries.
    """
    counts = weekly_volume_counts(ticket_stream(spark, source, max_files_per_trigger))
    builder = counts.writeStream.outputMode("update").foreachBatch(_append_batches(table))
    return _run(builder, checkpoint, available_now, timeout)


def run_source_by_month(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        timeout: float | None = None):
    """Keep ``table`` (month_year, automated, human_reported, total) current."""
    counts = source_by_month_counts(ticket_stream(spark, source, max_files_per_trigger))
    counts = counts.withColumn("total", F.col("automated") + F.col("human_reported"))
    builder = counts.writeStream.outputMode("update").foreachBatch(_append_batches(table))
    return _run(builder, checkpoint, available_now, timeout)


WEEKLY_KEYS = ["priority", "week_end"]
MONTHLY_KEYS = ["month_year"]


def read_latest(spark: SparkSession, table: str, keys) -> DataFrame:
    """Current rows of a merge-on-read result table: each key's row from its newest batch.

    The pick is a ranking window with a limit of one per key, cut per
    partition before its shuffle; null key values form their own key.
    """
    log = spark.read.parquet(table)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    out = log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
    return out.drop("_r", "batch_id")


def read_count_table(spark: SparkSession, table: str, keys=WEEKLY_KEYS) -> DataFrame:
    return read_latest(spark, table, keys)


def compact_table(spark: SparkSession, table: str, keys, target: str) -> None:
    """Write the current rows of ``table`` to the new folder ``target``."""
    read_latest(spark, table, keys).write.mode("errorifexists").parquet(target)


# ------------------------------------------------------------ ticket upserts

_PAYLOAD = [c for c in TICKET_COLUMNS if c not in ("extracted_at", "row_id", "number")]


def ticket_state_updates(stream: DataFrame) -> DataFrame:
    """Per ticket number: latest record (by extracted_at, then row_id) and version count."""
    recs = distinct_deliveries(stream).where(F.col("number").isNotNull()).select(
        "row_id", "number", parse_timestamp("opened_at").alias("opened_at"),
        parse_timestamp("created_at").alias("created_at"), "priority", "description",
        "description_clean", "assignment_group", "assigned_to", "service", "extracted_at")
    latest = F.max(F.struct("extracted_at", "row_id", *_PAYLOAD)).alias("latest")
    return recs.groupBy("number").agg(latest, F.count(F.lit(1)).alias("versions"))


def _ticket_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("latest.row_id").alias("row_id"), "number",
        *[F.col(f"latest.{c}").alias(c) for c in _PAYLOAD],
        F.col("latest.extracted_at").alias("extracted_at"), "versions")


def run_ticket_upserts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       timeout: float | None = None):
    """Upsert each micro-batch of deliveries into the ticket table keyed by number."""
    updates = ticket_state_updates(ticket_stream(spark, source, max_files_per_trigger))
    builder = updates.writeStream.outputMode("update").foreachBatch(
        _append_batches(table, _ticket_rows))
    return _run(builder, checkpoint, available_now, timeout)


def read_ticket_table(spark: SparkSession, table: str) -> DataFrame:
    """Current ticket table: each number's row from the newest batch that touched it."""
    return read_latest(spark, table, ["number"]).select(*TICKET_COLUMNS, "versions")


def batch_ticket_table(records: DataFrame) -> DataFrame:
    """The table the stream converges to, computed in one batch job."""
    return latest_ticket_state(records).select(*TICKET_COLUMNS, "versions")
