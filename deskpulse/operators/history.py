"""Each ticket's history of priority, group and resolver, with validity times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ("priority", "assignment_group", "assigned_to")


def _changes(versions: DataFrame, within, order) -> DataFrame:
    """Versions whose state differs from the one before them, nulls being equal; the first always stays."""
    before = F.lag("state").over(Window.partitionBy(*within).orderBy(*order))
    return versions.withColumn("same", before.eqNullSafe(F.col("state"))).where(~F.col("same")).drop("same")


def ticket_history(records: DataFrame) -> DataFrame:
    """One row per unbroken run of exported versions of a ticket with the same state.

    ``records`` holds typed ticket rows in any order, repeats included.  Of
    versions exported at the same time the greatest ``row_id`` counts; tickets
    without a number are left out.  ``valid_to`` is null on a ticket's last row.
    Versions that change nothing are dropped per day first, so that a ticket
    exported over and over isn't gathered whole.  Records that come partitioned by
    ``number`` are neither shuffled again nor sorted more than once.
    """
    state = F.struct(*STATE_COLUMNS).alias("state")
    versions = (records.where(F.col("number").isNotNull())
                .groupBy("number", F.to_date("extracted_at").alias("day"), "extracted_at")
                .agg(F.max(F.struct("row_id", state)).alias("last"))
                .select("number", "day", "extracted_at", "last.state"))
    # The day comes first in each order, as in the grouping: so one sort serves all steps.
    runs = _changes(_changes(versions, ["number", "day"], ["extracted_at"]), ["number"], ["day", "extracted_at"])
    in_time = Window.partitionBy("number").orderBy("day", "extracted_at")
    return runs.select("number", F.row_number().over(in_time).alias("state_no"),
                       F.col("extracted_at").alias("valid_from"),
                       F.lead("extracted_at").over(in_time).alias("valid_to"), "state.*")
