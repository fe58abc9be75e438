"""Invariants over the sf0.01 tables: partitions, totals, shares, fences, keyed runs."""

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import decompose, location, series, workload
from deskpulse.plans import inputs, queries
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")


def test_located_and_unlocated_partition_the_records(spark):
    recs = inputs.located(spark, FOLDER)
    dim = inputs.regions(spark, FOLDER)
    a = {r[0] for r in location.located_incidents(recs, dim).select("row_id").collect()}
    b = {r[0] for r in location.unlocated_incidents(recs, dim).select("row_id").collect()}
    every = {r[0] for r in recs.select("row_id").collect()}
    assert not (a & b) and a | b == every


def test_ingest_and_quarantine_partition_row_ids(spark):
    good = {r[0] for r in queries.ingest_ticket_extract(spark, FOLDER).select("row_id").collect()}
    bad = {r[0] for r in queries.rejected_ticket_rows(spark, FOLDER).select("row_id").collect()}
    raw = {r[0] for r in spark.read.parquet(f"{FOLDER}/tickets.parquet").select("row_id").collect()}
    assert not (good & bad) and good | bad == raw


def test_resampling_preserves_totals(spark):
    t = inputs.tickets(spark, FOLDER)
    weekly = series.weekly_series(t, ["priority"]).groupBy("priority").agg(F.sum("y").alias("y"))
    counts = t.groupBy("priority").count()
    joined = weekly.join(counts, weekly.priority.eqNullSafe(counts.priority))
    assert all(r["y"] == r["count"] for r in joined.collect())
    monthly_total = series.monthly_series(t, ["priority"]).agg(F.sum("y")).collect()[0][0]
    assert monthly_total == t.count()


def test_weekly_series_are_consecutive(spark):
    w = series.weekly_series(inputs.tickets(spark, FOLDER), ["priority"])
    stats = w.groupBy("priority").agg(F.count("*").alias("n"), F.max("idx").alias("m"),
                                      F.min("week_end").alias("a"), F.max("week_end").alias("b"))
    for r in stats.collect():
        assert r["n"] == r["m"] + 1 == (r["b"] - r["a"]).days // 7 + 1


def test_pareto_ends_at_100(spark):
    p = queries.service_pareto(spark, FOLDER).orderBy(F.col("rank").desc()).first()
    assert p["cum_pct"] == pytest.approx(100.0)


def test_clipped_values_stay_inside_fences(spark):
    w = series.weekly_series(inputs.tickets(spark, FOLDER), ["priority"])
    f = series.with_fences(w, ["priority"])
    c = series.iqr_clip(w, ["priority"]).join(f.select("priority", "week_end", "lo", "hi"),
                                              ["priority", "week_end"])
    assert c.where((F.col("y_clipped") < F.col("lo")) | (F.col("y_clipped") > F.col("hi"))).count() == 0


def test_seasonal_effects_sum_to_zero_over_a_cycle(spark):
    d = queries.decomposition_by_service(spark, FOLDER)
    phases = d.groupBy("service", F.col("idx") % 4).agg(F.first("seasonal").alias("s"))
    sums = phases.groupBy("service").agg(F.sum("s").alias("s")).collect()
    assert sums and all(abs(r["s"]) < 1e-9 for r in sums)


def test_repartitioning_changes_nothing(spark):
    t = inputs.tickets(spark, FOLDER)
    a = sorted(workload.monthly_volume(t).collect())
    b = sorted(workload.monthly_volume(t.repartition(37, "row_id")).collect())
    assert a == b


def test_keyed_run_equals_separate_runs(spark):
    t = inputs.tickets(spark, FOLDER).where(F.col("service").isNotNull())
    m = series.monthly_series(t, ["service"])
    keyed = decompose.decompose(series.iqr_clip(m, ["service"]), ["service"], 4, "y_clipped")
    services = [r[0] for r in keyed.select("service").distinct().limit(3).collect()]
    for s in services:
        one = t.where(F.col("service") == s)
        alone = decompose.decompose(series.iqr_clip(series.monthly_series(one, ["service"]), ["service"]),
                                    ["service"], 4, "y_clipped")
        a = sorted((r["period_end"], round(r["seasonal"], 9)) for r in keyed.where(F.col("service") == s).collect())
        b = sorted((r["period_end"], round(r["seasonal"], 9)) for r in alone.collect())
        assert a == b


def test_approx_quartiles_rank_within_bound(spark):
    approx = queries.approx_duration_box_stats(spark, FOLDER).collect()
    recs = inputs.located(spark, FOLDER).where(F.col("is_outlier").isNotNull() & F.col("hours").isNotNull())
    for r in approx:
        vals = sorted(x[0] for x in recs.where(F.col("is_outlier") == r["is_outlier"]).select("hours").collect())
        n = len(vals)
        assert r["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(i - target) for i in ranks) <= max(0.001 * n, 1)
