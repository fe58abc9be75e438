"""The ticket store over made-up deliveries, and jobs that build on stored tables."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest

from deskpulse.operators import ingest
from deskpulse.operators.confirmations import confirmed_alerts
from deskpulse.operators.history import ticket_history
from deskpulse.operators.period_quantiles import monthly_summaries, quartiles_by_period
from deskpulse.plans import ticket_store
from deskpulse.plans.ticket_store import applied_deliveries, apply_delivery, read_store
from tests.conftest import rows

START = dt.datetime(2024, 3, 1)
RAW = ("row_id bigint, number string, opened_at string, created_at string, priority string, description string, "
       "description_clean string, assignment_group string, assigned_to string, service string, "
       "extracted_at timestamp_ntz")


def record(row_id, number, hours, priority="P1", group="g", person=None):
    return (row_id, number, "2024-03-01 08:00:00", "never", priority, "d", "D", group, person, "s",
            START + dt.timedelta(hours=hours))


def made_up_records():
    rng = random.Random(4)
    found = [record(i, rng.choice([None, "", "inc1", "INC1 ", "INC2", "INC3"]), rng.randrange(60),
                    rng.choice(["P1", "P2", None]), rng.choice(["g", None])) for i in range(150)]
    return found + [record(500 + i, "HOT", i, "P3") for i in range(60)] + found[:20]


def plain_history(records):
    versions = {}
    for r in sorted(set(records), key=lambda r: r[0]):
        if r[1] is not None:
            versions.setdefault(r[1], {})[r[10]] = (r[4], r[7], r[8])
    out = []
    for number, states in versions.items():
        runs = []
        for at in sorted(states):
            if not runs or runs[-1][1] != states[at]:
                runs.append((at, states[at]))
        ends = [at for at, _ in runs[1:]] + [None]
        out += [(number, i + 1, at, end, *state) for i, ((at, state), end) in enumerate(zip(runs, ends))]
    return Counter(out)


def test_history_equals_walking_through_the_versions(spark):
    records = made_up_records()
    typed = ingest.typed_tickets(spark.createDataFrame(records, RAW).repartition(5))
    assert Counter(rows(ticket_history(typed))) == plain_history(records)


def test_history_of_records_partitioned_by_number_takes_one_shuffle_and_one_sort(spark):
    records = made_up_records() + [record(700 + i, "DAY", i / 9, f"P{i // 3 % 2}") for i in range(30)]
    found = ticket_history(ingest.typed_tickets(spark.createDataFrame(records, RAW)).repartition("number"))
    assert Counter(rows(found)) == plain_history(records)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1 and len(re.findall(r"\bSort \[", plan)) == 1


@pytest.mark.parametrize("limit, gathered", [(60, True), (59, False)])
def test_only_tickets_with_few_records_are_gathered_for_their_history(spark, scratch, monkeypatch, limit, gathered):
    plans = []

    def noted(records):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        return ticket_history(records)

    monkeypatch.setattr(ticket_store, "GATHERED", limit)
    monkeypatch.setattr(ticket_store, "ticket_history", noted)
    records = made_up_records()      # one ticket has 60 records, the others have fewer
    apply_delivery(spark, spark.createDataFrame(records, RAW), scratch, "all", n_buckets=4)
    assert ["Repartition" in plan for plan in plans] == [gathered]
    assert Counter(rows(read_store(spark, scratch, "ticket_history"))) == plain_history(records)


def test_deliveries_in_any_order_and_repeated_give_the_same_tables(spark, scratch):
    records = made_up_records()
    parts = [records[i::3] for i in range(3)]
    whole = rows(ingest.merge_ticket_extracts(spark.createDataFrame(records, RAW)))
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 0, 1])):
        store = os.path.join(scratch, name)
        for i, part in enumerate(order):
            assert apply_delivery(spark, spark.createDataFrame(parts[part], RAW), store, f"d{i}", n_buckets=4)
        assert not apply_delivery(spark, spark.createDataFrame(parts[0], RAW), store, "d0")
        assert Counter(rows(read_store(spark, store, "tickets"))) == Counter(whole)
        assert Counter(rows(read_store(spark, store, "ticket_history"))) == plain_history(records)


def test_latest_records_are_stored_with_their_versions(spark, scratch):
    records = made_up_records() + [(900, "EMPTY", *[None] * 8, START)]
    apply_delivery(spark, spark.createDataFrame(records, RAW).repartition(5), scratch, "all", n_buckets=4)
    (entry,) = applied_deliveries(spark, scratch)
    stored = spark.read.parquet(os.path.join(scratch, entry.folder, "records")).drop("bucket")
    assert stored.count() == len({r[0] for r in records if r[1] is not None})
    latest = rows(stored.where("versions is not null"))
    assert Counter(latest) == Counter(rows(ingest.merge_ticket_extracts(spark.createDataFrame(records, RAW))))
    assert Counter(latest) == Counter(rows(read_store(spark, scratch, "tickets")))


def test_only_buckets_of_delivered_tickets_are_rewritten(spark, scratch):
    first = spark.createDataFrame([record(i, f"INC{i}", 0) for i in range(40)], RAW)
    apply_delivery(spark, first, scratch, "first", n_buckets=8)
    apply_delivery(spark, spark.createDataFrame([record(99, "INC7", 5, "P4")], RAW), scratch, "late")
    apply_delivery(spark, spark.createDataFrame([record(100, None, 5)], RAW), scratch, "no numbers")
    assert [len(entry.buckets) for entry in applied_deliveries(spark, scratch)] == [8, 1, 0]
    states = {r.number: (r.priority, r.versions) for r in read_store(spark, scratch, "tickets").collect()}
    assert len(states) == 40 and states["INC7"] == ("P4", 2) and states["INC8"] == ("P1", 1)


def test_delivery_that_stops_half_way_changes_nothing(spark, scratch, monkeypatch):
    apply_delivery(spark, spark.createDataFrame([record(1, "INC1", 0)], RAW), scratch, "first")
    before = rows(read_store(spark, scratch, "tickets"))
    late = spark.createDataFrame([record(2, "INC1", 9, "P2")], RAW)

    def stop(records):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ticket_store, "ticket_history", stop)
        with pytest.raises(RuntimeError):
            apply_delivery(spark, late, scratch, "late")
    assert rows(read_store(spark, scratch, "tickets")) == before
    assert apply_delivery(spark, late, scratch, "late")
    (state,) = read_store(spark, scratch, "tickets").collect()
    assert (state.row_id, state.priority, state.versions) == (2, "P2", 2)


def test_empty_store(spark, scratch):
    assert read_store(spark, scratch, "ticket_history").collect() == []
    assert apply_delivery(spark, spark.createDataFrame([], RAW), scratch, "nothing")
    assert read_store(spark, scratch, "tickets").collect() == []


def test_confirmed_alerts_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    tickets = [(rng.choice(["a", "a", "b", None]), rng.choice([None] + [START + dt.timedelta(
        minutes=rng.randrange(4000), seconds=rng.choice([0, 0, 1]))] * 9), rng.random() < 0.7) for _ in range(400)]
    tickets += [("edge", START, True), ("edge", START + dt.timedelta(minutes=60), False),
                ("late", START, True), ("late", START + dt.timedelta(minutes=60, seconds=1), False),
                ("same", START, True), ("same", START, True), ("same", START, False), ("quiet", START, False)]
    expected = {}
    for service in {s for s, _, _ in tickets if s}:
        mine = [(at, auto) for s, at, auto in tickets if s == service and at]
        leads = [min((r - at for r, auto in mine if not auto and r >= at), default=None)
                 for at, automated in mine if automated]
        near = [lead.total_seconds() / 60 for lead in leads if lead is not None and lead <= dt.timedelta(hours=1)]
        if leads:
            expected[service] = (len(leads), len(near), pytest.approx(100 * len(near) / len(leads)),
                                 pytest.approx(sum(near) / len(near)) if near else None)
    df = spark.createDataFrame(tickets, "service string, opened_at timestamp_ntz, automated boolean").repartition(4)
    assert {r[0]: tuple(r[1:]) for r in confirmed_alerts(df).collect()} == expected


def test_quartiles_of_merged_months_stay_within_their_bound(spark):
    rng = random.Random(6)
    records = [(rng.choice(["g", "g", "h"]), dt.datetime(2024, rng.randrange(1, 13), 5), rng.choice(
        [0.0, rng.expovariate(0.1)])) for _ in range(30_000)]
    records += [("one", START, 3.0), ("g", None, 1.0), (None, START, 1.0), ("g", START, None)]
    schema = "assignment_group string, opened_at timestamp_ntz, hours double"
    held = {}
    for group, at, hours in records:
        if group and at and hours is not None:
            for grain, month in (("month", at.month), ("quarter", (at.month - 1) // 3 * 3 + 1), ("year", 1)):
                held.setdefault((grain, dt.date(2024, month, 1), group), []).append(hours)
    found = quartiles_by_period(monthly_summaries(spark.createDataFrame(records, schema).repartition(6))).collect()
    assert {tuple(r[:3]): r.n for r in found} == {key: len(hours) for key, hours in held.items()}
    for r in found:
        hours = sorted(held[tuple(r[:3])])
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            places = [i for i, h in enumerate(hours) if h == value]
            assert min(abs(i - p * (r.n - 1)) for i in places) <= 1 + 0.01 * r.n
    assert quartiles_by_period(monthly_summaries(spark.createDataFrame([], schema))).collect() == []
