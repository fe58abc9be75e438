"""Bursts, surges, backlog and backtests on small made-up records, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.classify import is_automated
from deskpulse.operators import forecast as fc
from deskpulse.operators import series
from deskpulse.operators.backlog import daily_backlog
from deskpulse.operators.bursts import alert_bursts, alert_tool
from deskpulse.operators.common import distributed_rank
from deskpulse.operators.holt_winters import HW_FIXED_PARAMS, holt_winters
from deskpulse.plans import inputs, reports
from tests.conftest import data_folder, rows

START = dt.datetime(2024, 2, 28, 22, 0)
ALERTS = "number string, opened_at timestamp_ntz, tool string, service string"


def plain_bursts(alerts, gap=dt.timedelta(minutes=60)):
    held = defaultdict(list)
    for number, at, tool, service in alerts:
        if tool and at:
            held[tool, service].append((at, number))
    out = []
    for key, events in held.items():
        events.sort()
        runs = [[events[0]]]
        for event in events[1:]:
            if event[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(event)
        out += [(*key, run[0][0], run[-1][0], run[0][1], len(run), len(run) - 1) for run in runs]
    return Counter(out)


def test_bursts_across_hours_and_days(spark):
    rng = random.Random(1)
    alerts, at = [], START
    for i in range(600):
        at += dt.timedelta(minutes=rng.choice([0, 1, 20, 59, 60, 61, 200]), seconds=rng.choice([0, 0, 1]))
        alerts.append((f"INC{rng.randrange(10**6)}", at, rng.choice(["PagerDuty", "LogicApp", "PagerDuty", None]),
                       rng.choice(["a", "a", None])))
    alerts.append(("INC1", None, "PagerDuty", "a"))
    got = alert_bursts(spark.createDataFrame(alerts, ALERTS).repartition(5))
    assert Counter(rows(got)) == plain_bursts(alerts)


def test_burst_that_runs_for_days_is_one(spark):
    alerts = [(f"N{i:04}", START + dt.timedelta(minutes=60 * i), "PagerDuty", "a") for i in range(80)]
    (burst,) = alert_bursts(spark.createDataFrame(alerts, ALERTS)).collect()
    assert (burst.burst_start, burst.burst_end, burst.first_number, burst.suppressed) == (
        START, alerts[-1][1], "N0000", 79)


def test_alert_tool(spark):
    texts = ["PAGERDUTY and logic app", "failed Logic-App", "logicapp", "logic  app", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(alert_tool("t"))
    assert [r[0] for r in df.collect()] == ["PagerDuty", "LogicApp", "LogicApp", None, None, None]


def test_backlog_equals_looking_at_every_midnight(spark):
    rng = random.Random(2)
    midnight = dt.datetime(2024, 2, 27)
    records = [(midnight, midnight, "P1", "g"), (midnight, midnight + dt.timedelta(days=1), "P1", "g"),
               (midnight, midnight + dt.timedelta(days=1, seconds=1), "P1", "g"), (None, None, "P1", "g"),
               (midnight + dt.timedelta(days=20), midnight, "P1", "never open")]
    for _ in range(200):
        opened = midnight + dt.timedelta(hours=rng.randrange(400))
        closed = rng.choice([None, opened + dt.timedelta(hours=rng.randrange(-30, 300))])
        records.append((opened, closed, rng.choice(["P1", "P2"]), rng.choice(["g", "h", None])))
    days = [midnight + dt.timedelta(days=i) for i in range(21)]
    expected = {}
    for day in days:
        end = day + dt.timedelta(days=1)
        for opened, closed, priority, group in records:
            if opened and opened < end and (closed is None or closed > end) and (closed is None or closed > opened):
                late = end - opened >= dt.timedelta(hours=24)
                a, b, c = expected.get((day.date(), group), (0, 0, 0))
                expected[day.date(), group] = (a + 1, b + late, c + (late and priority == "P1"))
    schema = "opened_at timestamp_ntz, closed_at timestamp_ntz, priority string, assignment_group string"
    got = {(r[0], r[1]): tuple(r[2:]) for r in daily_backlog(spark.createDataFrame(records, schema)).collect()}
    assert got == expected
    assert daily_backlog(spark.createDataFrame([], schema)).collect() == []


def test_ranks_over_many_ranges(spark):
    data = [(k, (i * 7) % 50) for k in "ab" for i in range(50)]
    df = spark.createDataFrame(data, "k string, v int").repartition(6)
    assert {(r.k, r.v + 1, r.rank) for r in distributed_rank(df, "k", [F.col("v")]).collect()} == {
        (k, v + 1, v + 1) for k in "ab" for v in range(50)}


@pytest.fixture(scope="module")
def backtest(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("backtest"))
    return reports.forecast_backtest(spark, data_folder("sf0.01"), target).collect(), target


def test_backtest_equals_forecasting_from_older_tickets_only(spark, backtest):
    t = inputs.tickets(spark, data_folder("sf0.01"), "P1", "P2").cache()
    found, _ = backtest
    for method, picked in (("yoy", (F.col("priority") == "P1") & ~is_automated("description_clean")),
                           ("holt_winters", F.col("priority") == "P2")):
        origins = sorted({r.origin for r in found if r.method == method})
        for origin in (origins[0], origins[len(origins) // 2]):
            old = t.where(picked & (F.to_date("opened_at") <= F.lit(origin)))
            if method == "yoy":
                expected = {r.step: r.forecast for r in fc.yoy_forecast(old).collect()}
            else:
                dense = series.iqr_clip(series.dense_series(old, [], series.WEEK), []).drop("y")
                again = holt_winters(dense.withColumnRenamed("y_clipped", "y"), [], 52, 12, HW_FIXED_PARAMS)
                expected = {r.step: r.forecast for r in again.collect()}
            got = {r.step: r.forecast for r in found if r.method == method and r.origin == origin}
            assert got == pytest.approx(expected)
    t.unpersist()


def test_backtest_rows_and_errors(spark, backtest):
    found, target = backtest
    assert all(r.error == r.forecast - r.actual for r in found)
    assert len({(r.method, r.origin, r.step) for r in found}) == len(found)
    sizes = defaultdict(list)
    for r in found:
        sizes[r.method, r.step].append(abs(r.error))
    errors = {(r.method, r.step): r.mean_absolute_error for r in spark.read.parquet(f"{target}/forecast_errors").collect()}
    assert errors == pytest.approx({k: sum(v) / len(v) for k, v in sizes.items()})
    assert set(sizes) == {("yoy", s) for s in range(1, 7)} | {("holt_winters", s) for s in range(1, 13)}
