"""Shared inputs of the named jobs: ingested tickets, located records, regions.

A folder may hold the raw extracts (``tickets.parquet`` ...) or tables written
by the load jobs (``tickets/load_id=...``).  Loaded tables are already typed
and free of repeated deliveries, so jobs reading them skip the
de-duplication shuffle; the load completed last is used.  A folder that has the
raw extract is read from that, whatever else lies there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.classify import automated_flag, is_automated
from deskpulse.functions.text import normalize_text
from deskpulse.operators.ingest import (ingest_located, ingest_tickets, latest_ticket_state, rejected_ticket_rows,
                                        typed_tickets)
from deskpulse.operators.location import building_regions
from deskpulse.plans.load import has_load, read_load
from deskpulse.sources.tables import read_buildings, read_located, read_tickets, table_path


def loaded_table(spark: SparkSession, folder: str, name: str, extract: str | None = None):
    """The loaded table ``name``, or None where ``folder`` has the raw ``extract`` or no load."""
    path = os.path.join(folder, name)
    raw = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, extract or name))
    if raw.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(raw):
        return None
    return read_load(spark, path) if has_load(spark, path) else None


def tickets(spark: SparkSession, folder: str, *priorities: str, **tags: Column) -> DataFrame:
    """Ingested tickets: typed, repeated deliveries removed, valid open time.

    With ``priorities``, only tickets of these (exact text).  Copies of a record
    are identical, so they are picked before copies are removed: the filter
    reaches the scan, and other tickets are neither read in full nor shuffled.
    For the same reason texts are turned into ``tags`` (further columns) there.
    """
    loaded = loaded_table(spark, folder, "tickets")
    source = loaded if loaded is not None else read_tickets(spark, folder)
    if priorities:
        source = source.where(F.col("priority").isin(*priorities))
    return source.withColumns(tags) if loaded is not None else ingest_tickets(source, **tags)


def located(spark: SparkSession, folder: str, where: Column | None = None, **tags: Column) -> DataFrame:
    """Located records: normalised text, typed times, hours.

    ``where`` picks records before copies are removed.  It must hold for the raw
    extract and for loaded records alike, whose texts are normalised already.
    Normalised texts are turned into ``tags`` (further columns) there as well.
    """
    loaded = loaded_table(spark, folder, "located_tickets")
    source = loaded if loaded is not None else read_located(spark, folder)
    if where is not None:
        source = source.where(where)
    return source.withColumns(tags) if loaded is not None else ingest_located(source, **tags)


def of_priority(*priorities: str) -> Column:
    """Picks located records of these priorities, before or after their text is normalised."""
    return normalize_text("priority").isin(*priorities)


def ticket_states(spark: SparkSession, folder: str, **tags: Column) -> DataFrame:
    """Each ticket number's latest state from the raw extract: open time, service and ``tags``."""
    records = typed_tickets(read_tickets(spark, folder), **tags)
    return latest_ticket_state(records.select("row_id", "number", "extracted_at", "opened_at", "service", *tags))


def regions(spark: SparkSession, folder: str) -> DataFrame:
    """The region dimension from the building list."""
    loaded = loaded_table(spark, folder, "building_regions", "buildings")
    return loaded if loaded is not None else building_regions(read_buildings(spark, folder))


def ticket_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket records as they come: the raw extract, or the loaded table."""
    loaded = loaded_table(spark, folder, "tickets")
    return loaded if loaded is not None else read_tickets(spark, folder)


def rejected_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the ticket extract, or of its load."""
    loaded = loaded_table(spark, folder, "rejected_ticket_rows", "tickets")
    return loaded if loaded is not None else rejected_ticket_rows(read_tickets(spark, folder))


def flagged_hours(records: DataFrame) -> DataFrame:
    """Hours of located records that have both hours and an outlier flag."""
    return records.select("is_outlier", "hours").where(
        F.col("is_outlier").isNotNull() & F.col("hours").isNotNull())


def human_p1_flag(t: DataFrame | None = None) -> Column:
    """P1 (exact text) and not written by a tool, by the text or by the ``automated`` column of ``t``."""
    automated = is_automated("description_clean") if t is None else automated_flag(t)
    return (F.col("priority") == "P1") & ~automated


def priority_series_input(t: DataFrame) -> DataFrame:
    """Tickets tagged with the modelled series: 'P1' human-reported P1, 'P2' all P2."""
    label = F.when(human_p1_flag(t), F.lit("P1")).when(F.col("priority") == "P2", F.lit("P2"))
    return t.select(label.alias("priority"), "opened_at").where(F.col("priority").isNotNull())
