"""Bursts: runs of repeated events with no long gap between them.

Two events in the same fixed slot of one gap's length can't be further apart than
the gap, so they are always in one burst.  Events are therefore counted per key and
slot first, partly before the shuffle, and only slots are compared with the slots
before them: a tool that sends millions of alerts a day gives 24 rows a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.classify import matches, mentions_logic_app

PAGER_PATTERN = "pagerduty"


def alert_tool(text) -> Column:
    """The tool that wrote an alert, ``PagerDuty`` or ``LogicApp``; null for other texts."""
    return (F.when(matches(text, PAGER_PATTERN), F.lit("PagerDuty"))
            .when(mentions_logic_app(text), F.lit("LogicApp")))


def bursts(events: DataFrame, keys, ts: str, label: str, gap_minutes: int = 60) -> DataFrame:
    """One row per burst of each key (null keys are keys of their own).

    An event at most ``gap_minutes`` after the one before it belongs to the same
    burst.  Columns: ``keys``, ``start``, ``end``, ``first`` (the ``label`` of the
    earliest event, the smallest of several) and ``n``.  Events without a time
    are left out.
    """
    seconds = F.unix_timestamp(F.col(ts).cast("timestamp"))
    slots = (events.where(F.col(ts).isNotNull())
             .groupBy(*keys, F.floor(seconds / (60 * gap_minutes)).alias("slot"))
             .agg(F.min(F.struct(F.col(ts).alias("start"), F.col(label).alias("first"))).alias("head"),
                  F.max(ts).alias("end"), F.count("*").alias("n")))
    in_time = Window.partitionBy(*keys).orderBy("slot")
    gap = F.col("head.start") - F.lag("end").over(in_time)
    fresh = F.coalesce(gap > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    runs = slots.withColumn("fresh", fresh.cast("int")).withColumn("burst", F.sum("fresh").over(in_time))
    return (runs.groupBy(*keys, "burst")
            .agg(F.min("head").alias("head"), F.max("end").alias("end"), F.sum("n").alias("n"))
            .select(*keys, "head.start", "end", "head.first", "n"))


def alert_bursts(tickets: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Bursts of repeated alerts per tool and service, with the tickets that suppression would have saved.

    ``tickets`` has one row per ticket and its ``tool`` (see :func:`alert_tool`);
    tickets without a tool are left out.
    """
    found = bursts(tickets.where(F.col("tool").isNotNull()), ["tool", "service"], "opened_at", "number", gap_minutes)
    return found.select("tool", "service", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"),
                        F.col("first").alias("first_number"), F.col("n").alias("tickets"),
                        (F.col("n") - 1).alias("suppressed"))
