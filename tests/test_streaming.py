"""Streaming jobs: stop, restart and replayed deliveries converge to the batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from deskpulse.functions.times import week_end
from deskpulse.operators import ingest, workload
from deskpulse.streaming import ticket_stream as ts

T = dt.datetime

# Made-up ticket deliveries: a copy of one record, a re-exported number, a late
# record for an old week, an invalid open time and a null number.
DELIVERIES = [
    [("INC1", "2024-01-02 10:00:00", None, "P1", "d", "vpn slow", "g", "u", "s", T(2024, 1, 2), 1),
     ("INC1", "2024-01-02 10:00:00", None, "P1", "d", "vpn slow", "g", "u", "s", T(2024, 1, 2), 1),
     ("INC2", "1/3/2024 9:05", None, "P1", "d", "pagerduty ping", "g", "u", "s", T(2024, 1, 3), 2)],
    [("INC1", "2024-01-02 10:00:00", None, "P2", "d", "vpn slow", "g", "u", "s", T(2024, 2, 1), 3),
     ("INC3", "tbd", None, "P3", "d", "x", "g", "u", "s", T(2024, 2, 2), 4),
     (None, "2024-02-02 08:00:00", None, "P2", "d", "x", "g", "u", "s", T(2024, 2, 2), 5)],
    [("INC4", "2023-12-01 08:00:00", None, "P1", "d", "printer", "g", "u", "s", T(2024, 3, 1), 6)],
]

RAW = ts.RAW_TICKET_SCHEMA.names


def _deliver(spark, folder, i, rows):
    df = spark.createDataFrame(rows, ts.RAW_TICKET_SCHEMA)
    df.write.parquet(os.path.join(folder, f"delivery_{i:03d}"))


def _run_all(spark, scratch, runner):
    source, table, ckpt = (os.path.join(scratch, p) for p in ("source", "table", "ckpt"))
    os.makedirs(source)
    _deliver(spark, source, 0, DELIVERIES[0])
    runner(spark, source, table, ckpt)
    _deliver(spark, source, 1, DELIVERIES[1])
    _deliver(spark, source, 2, DELIVERIES[2])
    _deliver(spark, source, 3, DELIVERIES[2])  # the same delivery again
    runner(spark, source, table, ckpt)
    runner(spark, source, table, ckpt)  # nothing new: nothing changes
    return table


def _batch(spark):
    rows = [r for d in DELIVERIES for r in d]
    return spark.createDataFrame(rows, ts.RAW_TICKET_SCHEMA)


def test_weekly_volume_stream(spark, scratch):
    table = _run_all(spark, scratch, ts.run_weekly_volume)
    got = sorted(tuple(r) for r in ts.read_count_table(spark, table)
                 .select("priority", "week_end", "n").collect())
    t = ingest.ingest_tickets(_batch(spark))
    want = sorted(tuple(r) for r in t.groupBy("priority", week_end("opened_at").alias("week_end"))
                  .agg(F.count("*").alias("n")).collect())
    assert got == want
    assert (("P1", dt.date(2023, 12, 3), 1) in got)


def test_source_by_month_stream(spark, scratch):
    table = _run_all(spark, scratch, ts.run_source_by_month)
    got = sorted(tuple(r) for r in ts.read_count_table(spark, table, ts.MONTHLY_KEYS)
                 .select("month_year", "automated", "human_reported", "total").collect())
    want = sorted(tuple(r) for r in workload.source_by_month(ingest.ingest_tickets(_batch(spark))).collect())
    assert got == want == [("2023-12", 0, 1, 1), ("2024-01", 1, 1, 2)]


def test_ticket_upserts_stream(spark, scratch):
    table = _run_all(spark, scratch, ts.run_ticket_upserts)
    got = sorted(tuple(r) for r in ts.read_ticket_table(spark, table).collect())
    want = sorted(tuple(r) for r in ts.batch_ticket_table(ingest.typed_tickets(_batch(spark))).collect())
    assert got == want
    inc1 = [r for r in got if r[1] == "INC1"][0]
    assert inc1[0] == 3 and inc1[-1] == 2


def test_deliveries_a_month_late_count(spark, scratch):
    old, new = [r for d in DELIVERIES for r in d][:2]
    at = RAW.index("extracted_at")
    row_id = RAW.index("row_id")

    def delivered(row, when, number):
        row = list(row)
        row[at], row[row_id] = when, number
        return tuple(row)

    late = delivered(old, dt.datetime(2024, 2, 1), 901)
    slices = [[delivered(new, dt.datetime(2024, 3, 1), 900)], [late], [late]]
    source = os.path.join(scratch, "late")
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, ts.RAW_TICKET_SCHEMA).coalesce(1).write.parquet(f"{source}/{i}")
        ts.run_weekly_volume(spark, source, f"{scratch}/weeks", f"{scratch}/ckpt")
    got = ts.read_count_table(spark, f"{scratch}/weeks").groupBy().sum("n").first()[0]
    valid = ingest.ingest_tickets(spark.createDataFrame(slices[0] + slices[1], ts.RAW_TICKET_SCHEMA))
    assert got == valid.count() > 0
