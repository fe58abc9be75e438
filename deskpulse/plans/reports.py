"""End-to-end dashboards as bundles of tables, and their export.

Each report builds several tables from one ingested input.  What the sections need
to know of a ticket's text is tagged first; the records are then persisted without
any text (memory and disk), so the sections share one scan and one de-duplication.
A lost executor only recomputes its own blocks from the lineage.  A bundle can
be written out table by table (:func:`export_report_tables`) or stacked into
one long table of numbers (:func:`stack_tables`).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.classify import is_automated, mentions_logic_app
from deskpulse.operators import backtest
from deskpulse.operators import decompose as dec
from deskpulse.operators import enrich, filters, location, quantiles, series, summary
from deskpulse.operators import forecast as fc
from deskpulse.operators import workload as wl
from deskpulse.operators.common import materialize
from deskpulse.operators.holt_winters import HW_FIXED_PARAMS, holt_winters
from deskpulse.plans.inputs import (flagged_hours, human_p1_flag, located, of_priority, priority_series_input,
                                    regions, ticket_records, tickets)
from deskpulse.session import checkpoint_path
from deskpulse.sources.sinks import write_report

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def _clip(s: DataFrame, keys) -> DataFrame:
    return (series.iqr_clip(s, keys, "y", "_yc").withColumnRenamed("y", "y_raw")
            .withColumnRenamed("_yc", "y"))


def incident_tables(t: DataFrame) -> dict[str, DataFrame]:
    """Incident dashboard: volume, workload, noise removal, source split, forecasts."""
    p1h = t.where(human_p1_flag(t))
    p2 = t.where(F.col("priority") == "P2").withColumn("series", F.lit("p2"))
    p2_weekly = _clip(series.dense_series(p2, ["series"], series.WEEK), ["series"])
    p1_monthly = _clip(series.monthly_series(p1h.withColumn("series", F.lit("human_p1")),
                                             ["series"]), ["series"])
    return {
        "kpis": wl.dashboard_kpis(t),
        "monthly_volume": wl.monthly_volume(t),
        "top_assignment_groups": wl.top_assignment_groups(t, 5),
        "service_pareto": wl.service_pareto(t),
        "source_by_month": wl.source_by_month(t),
        "resolver_before_after": wl.resolver_before_after(t, 3),
        "noise_removal_totals": wl.noise_removal_totals(t),
        "yoy_forecast": fc.yoy_forecast(p1h),
        "p2_weekly": p2_weekly.select("series", "period_end", "idx", "y_raw", "y"),
        "p2_holt_winters": holt_winters(p2_weekly, ["series"], 52, 12, None),
        "p1_decomposition": dec.decompose(p1_monthly, ["series"], 4),
        "p2_decomposition": dec.decompose(p2_weekly, ["series"], 52),
    }


def location_tables(records: DataFrame, dim: DataFrame, critical: DataFrame) -> dict[str, DataFrame]:
    """Location dashboard: region and issue matrices, group summaries, split counts.

    Only the group summaries read texts; they take the P1 and P2 records on their own (``critical``).
    """
    dim = location.region_dimension(dim)
    return {
        "location_priority_matrix": location.location_priority_matrix(records, dim),
        "issue_priority_matrix": location.issue_priority_matrix(records, dim),
        "incident_group_summary": summary.incident_group_summary(critical),
        "location_split_counts": location.location_split_counts(records, dim),
    }


def priority_tables(t: DataFrame) -> dict[str, DataFrame]:
    """Per-priority batch forecast: grain, clipping, decomposition and forecasts.

    Human-reported P1 is forecast year on year from its dense clipped series;
    P2 by Holt-Winters fitted at its chosen grain.
    """
    tagged = priority_series_input(t)
    chosen = series.adaptive_series(tagged, ["priority"])
    clipped = _clip(chosen, ["priority"])
    weekly = clipped.where(F.col("grain") == series.WEEK)
    monthly = clipped.where(F.col("grain") == series.MONTH)
    p2 = F.col("priority") == "P2"
    hw = (holt_winters(weekly.where(p2), ["priority"], 52, 12, None)
          .unionByName(holt_winters(monthly.where(p2), ["priority"], 4, 6, None, step_days=None)))
    return {
        "history_status": series.history_status(chosen, ["priority"]),
        "outlier_periods": series.iqr_outliers(chosen, ["priority"]).select(
            "priority", "grain", "period_end", "y", "lo", "hi", "median"),
        "decomposition": dec.decompose_by_period(clipped, ["priority"]).select(
            "priority", "grain", "period", "period_end", "idx", "y_raw", "y", "trend",
            "seasonal", "resid"),
        "p1_yoy_forecast": fc.yoy_forecast_cleaned(t.where(human_p1_flag(t))),
        "p2_holt_winters": hw,
    }


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One long table (section, label, metric, value) of every numeric cell.

    ``label`` joins the row's text and date cells with `` | ``.
    """
    parts = []
    for section, df in tables.items():
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
        labels = [f.name for f in df.schema.fields if f.name not in numeric]
        if not numeric:
            continue
        label = (F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                      for c in labels]) if labels else F.lit(""))
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
            for c in numeric]))
        parts.append(df.select(F.lit(section).alias("section"), label.alias("label"),
                               cells.alias("cell"))
                     .select("section", "label", "cell.metric", "cell.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns the report sections read; only these are kept in the shared copy.
INCIDENT_COLUMNS = ["opened_at", "priority", "automated", "workflow_noise", "assignment_group", "assigned_to",
                    "service"]
LOCATED_REPORT_COLUMNS = ["row_id", "created_at", "priority", "issue_group", "assignment_group", "region", "hours",
                          "is_outlier"]


def _tickets(spark, folder):
    # Every section asks about alerts and workflow noise among P1 tickets only; other texts aren't searched (false).
    def among_p1(tag):
        return F.when(F.col("priority") == "P1", tag).otherwise(F.lit(False))

    tags = {"automated": among_p1(is_automated("description_clean")),
            "workflow_noise": among_p1(mentions_logic_app("description_clean"))}
    return tickets(spark, folder, **tags).select(*INCIDENT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


def _located(spark, folder):
    records = located(spark, folder, issue_group=location.issue_group())
    return records.select(*LOCATED_REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


def _location_tables(spark, folder, records):
    return location_tables(records, regions(spark, folder), located(spark, folder, of_priority("P1", "P2")))


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """The incident dashboard's numbers as (section, label, metric, value)."""
    return stack_tables(incident_tables(_tickets(spark, folder)))


def location_report(spark: SparkSession, folder: str) -> DataFrame:
    """The location dashboard's numbers as (section, label, metric, value)."""
    return stack_tables(_location_tables(spark, folder, _located(spark, folder)))


def priority_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-priority forecast report's numbers as (section, label, metric, value)."""
    return stack_tables(priority_tables(_tickets(spark, folder)))


def detail_tables(spark: SparkSession, folder: str, t: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """Tables behind single charts and listings, some of them row by row."""
    return {
        "incident_surge_sample": filters.surge_sample(ticket_records(spark, folder)),
        "incident_top_resolvers": wl.top_resolvers(t.where(F.col("priority") == "P1"), 3),
        "incident_hotspot_matrix": location.hotspot_matrix(
            enrich.prepare_incidents(tickets(spark, folder, "P1"))),
        "location_flagged_outliers": filters.flagged_outliers(records),
        "location_top_groups": wl.top_assignment_groups(records, 15),
        "location_duration_box_stats": quantiles.box_stats(flagged_hours(records), ["is_outlier"], "hours"),
    }


def forecast_backtest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How far the dashboards' forecasts would have been off, had they been made in every past period.

    Year-on-year forecasts of human-reported P1 tickets (months) and Holt-Winters
    forecasts of P2 tickets (weeks, fixed parameters).  Writes ``forecast_backtest``
    and the mean errors per step, ``forecast_errors``, to ``target`` or a fresh
    shared folder; returns the first.
    """
    target = target or checkpoint_path(spark, "forecast-backtest", uuid.uuid4().hex)
    t = tickets(spark, folder, "P1", "P2", automated=is_automated("description_clean"))
    p2 = F.col("priority") == "P2"
    period = F.when(p2, series.period_ordinal("opened_at", series.WEEK)).otherwise(
        series.period_ordinal("opened_at", series.MONTH))
    counts = materialize(t.where(p2 | ~F.col("automated")).groupBy("priority", period.alias("_ord"))
                         .agg(F.count("*").alias("n")))
    months, weeks = (counts.where(F.col("priority") == p).select("_ord", "n") for p in ("P1", "P2"))
    found = backtest.backtest_yoy(months).union(backtest.backtest_holt_winters(weeks, HW_FIXED_PARAMS))
    path = write_report({"forecast_backtest": found}, target)["forecast_backtest"]
    found = spark.read.parquet(path)
    write_report({"forecast_errors": backtest.mean_errors(found)}, target)
    return found


def export_report_tables(spark: SparkSession, folder: str, target: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Write every dashboard table to ``target/<table>``; returns (table, rows, path).

    Without a target the tables go to a fresh folder below the shared
    ``spark.checkpoint.dir``.
    """
    if target is None:
        target = checkpoint_path(spark, "report-export", uuid.uuid4().hex)
    t, records = _tickets(spark, folder), _located(spark, folder)
    tables = {f"incident_{k}": v for k, v in incident_tables(t).items()}
    tables |= {f"location_{k}": v for k, v in _location_tables(spark, folder, records).items()}
    tables |= {f"priority_{k}": v for k, v in priority_tables(t).items()}
    written = write_report(tables | detail_tables(spark, folder, t, records), target, fmt)
    t.unpersist()
    records.unpersist()
    rows = None
    for name, path in written.items():
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        part = reader.load(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
