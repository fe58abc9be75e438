"""Physical plans: filters reach the scan, no Python in relational jobs, bounded broadcasts."""

import re

import pytest

from deskpulse.operators import ingest
from deskpulse.plans import queries, reports
from deskpulse.sources.tables import read_tickets
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PYTHON_JOBS = {"holt_winters_fixed", "holt_winters_fixed_by_service", "holt_winters_fitted",
               "holt_winters_by_service"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in queries.__all__
                                  if callable(getattr(queries, n)) and n[0].islower()
                                  and n not in ("tickets", "located", "regions", "human_p1_flag",
                                                "priority_series_input", "holt_winters")])
def test_no_python_outside_model_fitting(spark, name):
    plan = _plan(getattr(queries, name)(spark, FOLDER))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == (name in PYTHON_JOBS)


def test_surge_prefix_reaches_the_scan(spark):
    df = queries.surge_sample(spark, FOLDER)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(description,Failed LogicApp)" in text


def test_scans_read_only_needed_columns(spark):
    df = queries.source_by_month(spark, FOLDER)
    text = _plan(df)
    assert "service" not in text.split("ReadSchema")[1].split("\n")[0]


def test_reports_shuffle_tags_instead_of_texts(spark, scratch):
    # Made-up records; one of them was delivered twice.
    texts = ["vpn down ", "pagerduty ping", None]
    records = [(i, None, None, None, None, "p1", t, t, None, None, " north", 7200.0, None, "true")
               for i, t in enumerate(texts)]
    text_columns = [c for c in ingest.LOCATED_COLUMNS if c != "hours"]
    schema = ", ".join(f"{c} {'long' if c == 'row_id' else 'double' if c == 'duration_sec' else 'string'}"
                       for c in text_columns)
    spark.createDataFrame([*records, records[0]], schema).write.parquet(f"{scratch}/located_tickets.parquet")
    found = reports._located(spark, scratch)
    try:
        assert {(r.row_id, r.issue_group) for r in found.collect()} == {
            (0, "System Outages"), (1, None), (2, "Other / Uncategorized")}
        assert found.count() == 3
        assert "first(hours" in _plan(found) and "first(description_clean" not in _plan(found)
    finally:
        found.unpersist()


def test_reports_search_texts_of_p1_tickets_only(spark, scratch):
    # Made-up alerts of several priorities.
    records = [(i, p, "failed logicapp sync", "2024-01-05 10:00:00") for i, p in enumerate(["P1", "P2", None])]
    tickets = spark.createDataFrame(records, "row_id long, priority string, description_clean string, opened_at string")
    others = [c for c in ingest.TICKET_COLUMNS if c not in tickets.columns]
    tickets.selectExpr("*", *[f"string(null) {c}" for c in others]).write.parquet(f"{scratch}/tickets.parquet")
    found = reports._tickets(spark, scratch)
    try:
        assert {(r.priority, r.automated, r.workflow_noise) for r in found.collect()} == {
            ("P1", True, True), ("P2", False, False), (None, False, False)}
    finally:
        found.unpersist()


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


@pytest.mark.parametrize("name", ["incident_group_summary", "surge_sample"])
def test_first_n_picks_are_limited_before_the_shuffle(spark, name):
    assert "WindowGroupLimit" in _executed(getattr(queries, name)(spark, FOLDER))


def test_region_dimension_is_broadcast(spark):
    plan = _executed(queries.located_incidents(spark, FOLDER))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["dashboard_kpis", "top_resolvers",
                                  "resolver_before_after", "adaptive_series",
                                  "seasonal_decomposition", "priority_decomposition",
                                  "yoy_forecast", "surge_sample"])
def test_jobs_read_the_ticket_extract_once(spark, name):
    plan = _executed(getattr(queries, name)(spark, FOLDER))
    assert plan.count("/tickets.parquet]") == 1


def test_checks_before_a_load_read_the_ticket_extract_once(spark):
    assert _executed(ingest.ticket_extract_checks(read_tickets(spark, FOLDER))).count("/tickets.parquet]") == 1


@pytest.mark.parametrize("name", ["incident_report", "location_report", "priority_report"])
def test_reports_keep_records_without_their_text(spark, name):
    kept = re.findall(r"InMemoryRelation \[([^\]]*)\]", _plan(getattr(reports, name)(spark, FOLDER)))
    assert kept and not any("description" in columns for columns in kept)
