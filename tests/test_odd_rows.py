"""Jobs without a DuckDB statement still run on the small copy with nulls and repeats."""

import os

import pytest

from deskpulse.plans import queries, reports
from deskpulse.plans.oracle import statements
from tests.conftest import data_folder

ODD = data_folder("odd")
WITHOUT_SQL = sorted(
    name for name in queries.__all__
    if callable(getattr(queries, name)) and name[0].islower() and name not in statements()
    and name not in ("tickets", "located", "regions", "human_p1_flag", "priority_series_input",
                     "holt_winters"))


@pytest.mark.skipif(not os.path.exists(os.path.join(ODD, "tickets.parquet")), reason="no odd copy")
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_runs_on_odd_rows(spark, name):
    df = getattr(queries, name)(spark, ODD)
    rows = df.collect()
    assert df.columns and isinstance(rows, list)


@pytest.mark.skipif(not os.path.exists(os.path.join(ODD, "tickets.parquet")), reason="no odd copy")
@pytest.mark.parametrize("name", ["incident_report", "location_report", "priority_report"])
def test_report_runs_on_odd_rows(spark, name):
    df = getattr(reports, name)(spark, ODD)
    assert df.columns == ["section", "label", "metric", "value"]
    assert df.count() > 0


def test_export_writes_every_table(spark, scratch):
    out = reports.export_report_tables(spark, ODD, os.path.join(scratch, "export"))
    written = out.collect()
    assert {r["table"] for r in written} == {
        "incident_kpis", "incident_monthly_volume", "incident_top_assignment_groups",
        "incident_service_pareto", "incident_source_by_month", "incident_resolver_before_after",
        "incident_noise_removal_totals", "incident_yoy_forecast", "incident_p2_weekly",
        "incident_p2_holt_winters", "incident_p1_decomposition", "incident_p2_decomposition",
        "incident_surge_sample", "incident_top_resolvers", "incident_hotspot_matrix",
        "location_location_priority_matrix", "location_issue_priority_matrix",
        "location_incident_group_summary", "location_location_split_counts",
        "location_flagged_outliers", "location_top_groups", "location_duration_box_stats",
        "priority_history_status", "priority_outlier_periods", "priority_decomposition",
        "priority_p1_yoy_forecast", "priority_p2_holt_winters"}
    assert all(os.path.exists(r["path"]) for r in written)
