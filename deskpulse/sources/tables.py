"""Load the service-desk tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Readers only name columns; the
Parquet scan prunes the rest and receives any filters pushed down by later
operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICKETS = "tickets"
LOCATED_TICKETS = "located_tickets"
BUILDINGS = "buildings"

# Columns of the raw ticket extract, all text except the export time and position.
RAW_TICKET_COLUMNS = ["number", "opened_at", "created_at", "priority", "description",
                      "description_clean", "assignment_group", "assigned_to", "service",
                      "extracted_at", "row_id"]
RAW_LOCATED_COLUMNS = ["number", "opened_at", "closed_at", "created_at", "priority",
                       "description", "description_clean", "assignment_group",
                       "assigned_to", "region", "duration_sec", "business_duration",
                       "is_outlier", "row_id"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _ntz(df: DataFrame, name: str) -> DataFrame:
    if name in df.columns and dict(df.dtypes)[name] == "timestamp":
        return df.withColumn(name, F.col(name).cast("timestamp_ntz"))
    return df


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ticket extract (times still text; ``extracted_at`` wall-clock)."""
    return _ntz(read_table(spark, folder, TICKETS), "extracted_at")


def read_located(spark: SparkSession, folder: str) -> DataFrame:
    """The raw located extract."""
    return read_table(spark, folder, LOCATED_TICKETS)


def read_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The building list behind the region dimension (a few dozen rows)."""
    return read_table(spark, folder, BUILDINGS)


def conform_columns(df: DataFrame, mapping: dict[str, tuple[str, str]],
                    required=()) -> DataFrame:
    """Select and rename columns by name, tolerating absent optional ones.

    ``mapping`` maps a source header to ``(our_name, spark_type)``; values that
    do not cast become null.  A header missing from ``df`` is skipped unless it
    is listed in ``required``.
    """
    present = set(df.columns)
    cols = []
    for source, (name, spark_type) in mapping.items():
        if source not in present:
            if source in required:
                raise ValueError(f"missing required column {source!r}")
            continue
        c = F.col(f"`{source}`")
        if spark_type != "string":
            c = c.try_cast(spark_type)
        cols.append(c.alias(name))
    return df.select(*cols)
