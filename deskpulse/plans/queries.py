"""The named jobs of the incident analytics library.

Every function takes ``(spark, folder)``, where ``folder`` holds
``tickets.parquet``, ``located_tickets.parquet`` and ``buildings.parquet``, and
returns a DataFrame.  They are thin compositions of the operators in
:mod:`deskpulse.operators`.  Load jobs write their tables below the shared
``spark.checkpoint.dir`` first and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import session
from deskpulse.functions.classify import is_automated as _is_automated
from deskpulse.functions.classify import tag_issue_group as _tag_issue_group
from deskpulse.functions.classify import tag_source as _tag_source
from deskpulse.functions.durations import business_duration_hours as _bd_hours
from deskpulse.operators import backlog, bursts, confirmations, period_quantiles
from deskpulse.operators import decompose as dec
from deskpulse.operators import enrich, filters, location, quantiles, series, summary
from deskpulse.operators import forecast as fc
from deskpulse.operators import workload as wl
from deskpulse.operators.holt_winters import HW_FIXED_PARAMS, holt_winters
from deskpulse.plans import inputs, load, ticket_store
from deskpulse.plans.inputs import human_p1_flag, located, priority_series_input, regions, tickets
from deskpulse.sources import sinks
from deskpulse.sources.tables import read_tickets


# ---------------------------------------------------------------- ingestion

def _loaded(spark: SparkSession, folder: str, table: str, extract: str, job) -> DataFrame:
    """A table as its load job writes it: the folder's own load, or a new one of the raw extract."""
    found = inputs.loaded_table(spark, folder, table, extract)
    if found is None:
        found = load.read_load(spark, job(spark, folder, session.new_folder(spark, "load"), "extract")[table])
    return found


def ingest_ticket_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ticket extract; the typed table, one row per record with a valid open time."""
    return _loaded(spark, folder, "tickets", "tickets", load.load_ticket_extract)


def rejected_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ticket extract; the quarantined records (no valid open time) with the reason."""
    return _loaded(spark, folder, "rejected_ticket_rows", "tickets", load.load_ticket_extract)


def merge_ticket_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ticket extract into a new store; each number's latest exported state and version count."""
    return _stored(spark, folder, "tickets")


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ticket extract into a new store; each ticket's states with the times when they held."""
    return _stored(spark, folder, "ticket_history")


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    store = session.new_folder(spark, "ticket-store")
    ticket_store.apply_delivery(spark, read_tickets(spark, folder), store, "extract")
    return ticket_store.read_store(spark, store, table)


def ticket_extract_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts of the raw ticket extract, as recorded before a load."""
    path = load.check_ticket_extract(spark, folder, session.new_folder(spark, "load"), "extract")
    return spark.read.parquet(path).drop("load_id", "checked_at")


def ingest_located_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the located extract; the typed table, every record kept."""
    return _loaded(spark, folder, "located_tickets", "located_tickets", load.load_located_extract)


def located_extract_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts of the raw located extract, as recorded before a load."""
    path = load.check_located_extract(spark, folder, session.new_folder(spark, "load"), "extract")
    return spark.read.parquet(path).drop("load_id", "checked_at")


def building_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised campus regions of the building list."""
    return regions(spark, folder)


# ---------------------------------------------------------- classification

def prepare_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with calendar keys, building and coarse issue type."""
    return enrich.prepare_incidents(tickets(spark, folder))


def classify_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Alert/human source and fine issue group per ticket."""
    tags = {"source": _tag_source("description_clean"), "issue_group": _tag_issue_group("description_clean")}
    return tickets(spark, folder, **tags).select("row_id", *tags)


def canonical_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical incident description per ticket."""
    return enrich.canonical_descriptions(tickets(spark, folder))


def human_reported_p1(spark: SparkSession, folder: str) -> DataFrame:
    """P1 tickets reported by people."""
    return filters.human_reported(tickets(spark, folder, "P1"), "P1")


def exclude_logic_app(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets without workflow-failure noise."""
    return filters.exclude_logic_app(tickets(spark, folder))


def exclude_noise_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Located records without alert-noise phrases."""
    return filters.exclude_noise_phrases(located(spark, folder)).select(
        "row_id", "priority", "region", "description_clean")


def surge_sample(spark: SparkSession, folder: str) -> DataFrame:
    """First ten tickets of each alert storm by file order."""
    return filters.surge_sample(inputs.ticket_records(spark, folder))


def flagged_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Located records flagged upstream as resolution-time outliers."""
    return filters.flagged_outliers(located(spark, folder, F.lower("is_outlier") == "true"))


# ---------------------------------------------------------------- durations

def duration_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution hours per located record."""
    return located(spark, folder).select("row_id", "hours")


def business_duration_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Business-hours resolution time per located record, from the text field."""
    return located(spark, folder).select("row_id", _bd_hours("business_duration").alias("hours"))


def duration_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot statistics of hours per outlier-flag text."""
    return quantiles.box_stats(inputs.flagged_hours(located(spark, folder)), ["is_outlier"], "hours")


def approx_duration_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles and fences of hours per outlier-flag text."""
    return quantiles.approx_box_stats(inputs.flagged_hours(located(spark, folder)), ["is_outlier"], "hours")


def resolution_times_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of hours per group and month, quarter and year, from monthly summaries that it stores first."""
    summaries = period_quantiles.monthly_summaries(located(spark, folder))
    path = sinks.write_report({"monthly_resolution_times": summaries}, session.new_folder(spark, "resolution-times"))
    return period_quantiles.quartiles_by_period(spark.read.parquet(path["monthly_resolution_times"]))


def duration_fences_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution-time quartiles and long-running counts per assignment group."""
    recs = located(spark, folder).select("assignment_group", "hours").where(
        F.col("hours").isNotNull() & F.col("assignment_group").isNotNull())
    return quantiles.upper_fence_stats(recs, ["assignment_group"], "hours")


# ----------------------------------------------------------------- workload

def _with_flag(spark, folder):
    return tickets(spark, folder, automated=_is_automated("description_clean"))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of all tickets and of human-reported P1."""
    return wl.monthly_volume(_with_flag(spark, folder))


def monthly_volume_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per business service."""
    return wl.monthly_volume_by(tickets(spark, folder), ["service"])


def assignment_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per assignment group."""
    return wl.value_counts(tickets(spark, folder), "assignment_group")


def top_assignment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest assignment groups."""
    return wl.top_assignment_groups(tickets(spark, folder), 5)


def top_groups_located(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen assignment groups with most located records."""
    return wl.top_assignment_groups(located(spark, folder), 15)


def top_resolvers(spark: SparkSession, folder: str) -> DataFrame:
    """Top three P1 resolvers before and after workflow-noise removal."""
    return wl.top_resolvers(tickets(spark, folder, "P1"), 3)


def resolver_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Top three P1 resolvers with their counts after noise removal."""
    return wl.resolver_before_after(tickets(spark, folder, "P1"), 3)


def noise_removal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """P1 totals before and after workflow-noise removal."""
    return wl.noise_removal_totals(tickets(spark, folder, "P1"))


def source_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly P1 counts split into alerts and human reports."""
    return wl.source_by_month(tickets(spark, folder, "P1"))


def source_split_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Alert share of each business service's tickets."""
    return wl.source_split_by(_with_flag(spark, folder), "service")


def service_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto table of business services."""
    return wl.service_pareto(tickets(spark, folder)).select("service", "n", "rank", "cum_pct")


def pareto_head(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen largest services flagged up to the 80 percent line."""
    return wl.pareto_head(wl.service_pareto(tickets(spark, folder)))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the incident dashboard."""
    return wl.dashboard_kpis(_with_flag(spark, folder))


# ----------------------------------------------------------------- location

def _critical(spark, folder):
    return located(spark, folder, inputs.of_priority("P1", "P2"))


def located_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Located records whose region is in the building dimension."""
    return location.located_incidents(located(spark, folder), regions(spark, folder)).select(
        "row_id", "region", "priority")


def unlocated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Located records whose region is not in the building dimension."""
    return location.unlocated_incidents(located(spark, folder), regions(spark, folder)).select(
        "row_id", "region", "priority")


def location_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the located and unlocated halves."""
    return location.location_split_counts(located(spark, folder), regions(spark, folder))


def rows_in_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """P1/P2 located records of the ten busiest regions."""
    return location.rows_in_top_regions(_critical(spark, folder), regions(spark, folder)).select(
        "row_id", "region", "priority")


def location_priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """P1/P2 counts of the ten busiest regions."""
    return location.location_priority_matrix(_critical(spark, folder), regions(spark, folder))


def issue_priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """P1/P2 counts per issue group of unlocated records, noise removed."""
    return location.issue_priority_matrix(_critical(spark, folder), regions(spark, folder))


def hotspot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Building by issue-type counts of human-reported P1 tickets."""
    return location.hotspot_matrix(enrich.prepare_incidents(tickets(spark, folder, "P1")))


def incident_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten recurring incident groups for P1 and P2."""
    return summary.incident_group_summary(_critical(spark, folder))


# ------------------------------------------------------- alerts and backlog

def alert_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of repeated tool alerts, and the tickets that suppressing the repeats would have saved."""
    return bursts.alert_bursts(inputs.ticket_states(spark, folder, tool=bursts.alert_tool("description_clean")))


def confirmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per service, the machine alerts that a person's report followed within an hour, and how early they warned."""
    return confirmations.confirmed_alerts(
        inputs.ticket_states(spark, folder, automated=_is_automated("description_clean")))


def overdue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open P1 and P2 records per team at the end of every day, and those due for a 24-hour check-in."""
    return backlog.daily_backlog(_critical(spark, folder))


# ------------------------------------------------------------------- series

def weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free weekly counts per priority."""
    return series.weekly_series(tickets(spark, folder), ["priority"])


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly counts per priority."""
    return series.monthly_series(tickets(spark, folder), ["priority"])


def weekly_series_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free weekly counts per assignment group."""
    t = tickets(spark, folder).where(F.col("assignment_group").isNotNull())
    return series.weekly_series(t, ["assignment_group"])


def adaptive_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (period 52) or monthly (period 4) series per priority, by history length."""
    return series.adaptive_series(tickets(spark, folder), ["priority"])


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 1.5-IQR fences of each priority's weekly counts."""
    return series.iqr_fences(weekly_series(spark, folder), ["priority"])


def iqr_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly priority series clamped to their fences."""
    out = series.iqr_clip(weekly_series(spark, folder), ["priority"])
    return out.select("priority", "week_end", "idx", "y", "y_clipped")


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks outside their priority's fences."""
    out = series.iqr_outliers(weekly_series(spark, folder), ["priority"])
    return out.select("priority", "week_end", "y", "median")


def history_status(spark: SparkSession, folder: str) -> DataFrame:
    """Series length and model eligibility per priority."""
    return series.history_status(adaptive_series(spark, folder), ["priority"])


def future_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast-horizon labels after each priority's last period."""
    return series.future_periods(adaptive_series(spark, folder), ["priority"])


def volume_outliers_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Service months outside the service's own fences."""
    t = tickets(spark, folder).where(F.col("service").isNotNull())
    out = series.iqr_outliers(series.monthly_series(t, ["service"]), ["service"])
    return out.select("service", "period_end", "y", "lo", "hi")


def _clipped(s: DataFrame, keys) -> DataFrame:
    return series.iqr_clip(s, keys, "y", "_yc").withColumnRenamed("y", "y_raw") \
        .withColumnRenamed("_yc", "y")


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decomposition of the clipped human P1 monthly (period 4) and P2 weekly (period 52) series."""
    t = tickets(spark, folder, "P1", "P2")
    label = F.when(human_p1_flag(), F.lit("human_p1")).when(F.col("priority") == "P2", F.lit("p2"))
    tagged = t.select(label.alias("series"), "opened_at").where(F.col("series").isNotNull())
    tagged = tagged.withColumn("grain", F.when(F.col("series") == "p2", F.lit(series.WEEK))
                               .otherwise(F.lit(series.MONTH)))
    dense = _clipped(series.dense_series_by_grain(tagged, ["series"]), ["series"])
    out = dec.decompose_by_period(dense, ["series"])
    return out.select("series", "period_end", "idx", "y", "trend", "seasonal", "resid")


def decomposition_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Period-4 decomposition of every service's clipped monthly series."""
    t = tickets(spark, folder).where(F.col("service").isNotNull())
    out = dec.decompose(_clipped(series.monthly_series(t, ["service"]), ["service"]), ["service"], 4)
    return out.select("service", "period_end", "idx", "y", "trend", "seasonal", "resid")


def _priority_series(spark, folder):
    return series.adaptive_series(priority_series_input(tickets(spark, folder, "P1", "P2")), ["priority"])


def priority_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decomposition of human P1 and all P2 at the grain their history allows."""
    out = dec.decompose_by_period(_clipped(_priority_series(spark, folder), ["priority"]),
                                  ["priority"])
    return out.select("priority", "grain", "period", "period_end", "idx", "y_raw", "y", "trend",
                      "seasonal", "resid")


def priority_outlier_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of human P1 and all P2 whose count was capped, with the cap."""
    out = series.iqr_outliers(_priority_series(spark, folder), ["priority"])
    capped = F.when(F.col("y") < F.col("lo"), F.col("lo")).otherwise(F.col("hi"))
    return out.select("priority", "grain", "period_end", "y", capped.alias("capped_to"), "median")


# ----------------------------------------------------------------- forecast

def month_of_year_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean human P1 tickets per calendar month over the years."""
    t = tickets(spark, folder, "P1").where(human_p1_flag())
    return fc.month_of_year_mean(fc.month_counts(t, []), [])


def yoy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month year-on-year forecast of human P1 tickets."""
    return fc.yoy_forecast(tickets(spark, folder, "P1").where(human_p1_flag()))


def yoy_forecast_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year forecast anchored on the dense, clipped human P1 series."""
    return fc.yoy_forecast_cleaned(tickets(spark, folder, "P1").where(human_p1_flag()))


def yoy_forecast_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year forecast of human P1 tickets per service."""
    t = tickets(spark, folder, "P1").where(human_p1_flag() & F.col("service").isNotNull())
    return fc.yoy_forecast(t, ["service"])


def _p2_weekly_clipped(spark, folder):
    t = tickets(spark, folder, "P2").where(F.col("priority") == "P2").withColumn("series", F.lit("p2"))
    return _clipped(series.dense_series(t, ["series"], series.WEEK), ["series"])


def _service_weekly_clipped(spark, folder):
    t = tickets(spark, folder).where(F.col("service").isNotNull())
    return _clipped(series.dense_series(t, ["service"], series.WEEK), ["service"])


def holt_winters_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters forecast of clipped weekly P2 with fixed smoothing parameters."""
    out = holt_winters(_p2_weekly_clipped(spark, folder), ["series"], 52, 12, HW_FIXED_PARAMS)
    return out.select("step", "period_end", "forecast")


def holt_winters_fixed_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-parameter Holt-Winters forecasts of every service's clipped weekly series."""
    out = holt_winters(_service_weekly_clipped(spark, folder), ["service"], 52, 12,
                       HW_FIXED_PARAMS)
    return out.select("service", "step", "period_end", "forecast")


def holt_winters_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters forecast of clipped weekly P2 with parameters fitted to the series."""
    out = holt_winters(_p2_weekly_clipped(spark, folder), ["series"], 52, 12, None)
    return out.select("step", "period_end", "forecast", "alpha", "beta", "gamma")


def holt_winters_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted Holt-Winters forecasts of every service's clipped weekly series."""
    out = holt_winters(_service_weekly_clipped(spark, folder), ["service"], 52, 12, None)
    return out.select("service", "step", "period_end", "forecast", "alpha", "beta", "gamma")


__all__ = [name for name in dir() if not name.startswith("_")]
