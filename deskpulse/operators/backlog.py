"""The backlog of open records at the end of every day.

A record changes the backlog on at most three days: when it is opened, when it
becomes overdue and when it is closed.  These changes are added up per group and
day, and running sums turn them into the backlog, so that a record which stays
open for years costs no more than one closed the next day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.common import materialize

COUNTS = ["open_tickets", "overdue", "overdue_p1"]


def first_midnight(ts: str) -> Column:
    """The day that begins with the first midnight at or after a time."""
    day = F.to_date(ts)
    return F.when(F.col(ts) == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def backlog_changes(records: DataFrame, key: str) -> DataFrame:
    """What records add to and take from the backlog, per ``key`` and ``day``.

    The snapshot of a day is taken at the midnight that ends it.  ``opened`` tells
    days on which a record was opened, even one that no snapshot finds open.
    """
    start, late = F.to_date("opened_at"), first_midnight("opened_at")
    gone = F.coalesce(F.date_sub(first_midnight("closed_at"), 1), F.lit("9999-12-31").cast("date"))
    # (day, records open, of these overdue, of these critical)
    is_open, is_late = (start < gone).cast("long"), (late < gone).cast("long")
    critical = F.when(F.col("priority") == "P1", is_late).otherwise(F.lit(0).cast("long"))
    none = F.lit(0).cast("long")

    def change(day, opened, *counts):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), *[c.alias(n) for c, n in zip(counts, COUNTS)])

    changes = F.array(change(start, True, is_open, none, none), change(late, False, none, is_late, critical),
                      change(gone, False, -is_open, -is_late, -critical))
    return (records.where(F.col("opened_at").isNotNull()).select(key, F.explode(changes).alias("change"))
            .groupBy(key, "change.day")
            .agg(F.max("change.opened").alias("opened"), *[F.sum(f"change.{c}").alias(c) for c in COUNTS]))


def daily_backlog(records: DataFrame, key: str = "assignment_group") -> DataFrame:
    """Open records per day and ``key`` (null is a key of its own), and those open for 24 hours or more.

    Days run from the first to the last on which a record was opened; a key has a
    row for every day that ends with one of its records open.  ``records`` has
    ``opened_at``, ``closed_at`` and ``priority``; one without a close time is
    still open, one closed before it was opened never was.
    """
    changes = materialize(backlog_changes(records, key))
    last_day = F.lit(changes.where("opened").agg(F.max("day")).first()[0]).cast("date")
    in_time = Window.partitionBy(key).orderBy("day")
    held = changes.select(key, "day", F.lead("day").over(in_time).alias("next"),
                          *[F.sum(c).over(in_time).alias(c) for c in COUNTS])
    until = F.least(F.coalesce(F.date_sub("next", 1), last_day), last_day)
    return (held.where((F.col("open_tickets") > 0) & (F.col("day") <= last_day))
            .select(F.explode(F.sequence("day", until)).alias("day"), key, *COUNTS))
