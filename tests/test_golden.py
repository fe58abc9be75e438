"""Small hand-built inputs with hand-derived results, including odd rows.

Every ticket, text and name below is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.functions.classify import (canonical_description, has_noise_phrase, is_automated,
                                          mentions_logic_app, tag_building, tag_issue_group,
                                          tag_issue_type)
from deskpulse.functions.durations import business_duration_hours
from deskpulse.functions.text import strip_ws
from deskpulse.functions.times import TIME_FORMATS, parse_mixed_timestamp, parse_timestamp
from deskpulse.operators import decompose, filters, forecast, location, series, summary, workload
from deskpulse.operators.holt_winters import holt_winters
from deskpulse.operators.quantiles import box_stats
from tests.conftest import rows

D = dt.date
T = dt.datetime

# (phrase, automated, logic app, noise phrase, building, issue type, issue group, canonical)
# The phrases are made up for the test; dashes mean the default label.
PHRASES = [
    ("Failed LogicApp sync", True, True, True, "-", "-", "-", "-"),
    ("PagerDuty ping alert", True, False, True, "-", "-", "-", "-"),
    ("LogicApp timeout", True, True, False, "-", "-", "-", "-"),
    ("Logic failure in batch", False, False, True, "-", "-", "-", "-"),
    ("Zabbix host unreachable", True, False, False, "-", "Cloud/Server", "-", "-"),
    ("Switch 4 down in Wolf Hall", True, False, False, "Wolf Hall", "Network/Wi-Fi", "System Outages", "-"),
    ("WiFi slow in Nedderman Hall", False, False, False, "Nedderman Hall", "Network/Wi-Fi", "Network Issues", "-"),
    ("Wi-Fi slow in Davis Hall", False, False, False, "Davis Hall", "-", "Network Issues", "-"),
    ("Database error in Life Science", False, False, False, "Life Science", "Cloud/Server", "-", "-"),
    ("Password reset at University Hall", False, False, False, "University Hall", "Security/Account", "Login / Access Issues", "PASSWORD / ACCESS ISSUE"),
    ("Projector broken in Pickard Hall", False, False, False, "Pickard Hall", "-", "Hardware Issues", "-"),
    ("Verbose server log", False, False, False, "ERB", "Cloud/Server", "-", "-"),
    ("Printer jam in COBA", False, False, False, "COBA", "-", "Printing Issues", "-"),
    ("Account compromised by phishing", False, False, False, "-", "Security/Account", "Security / Compromised Accounts", "-"),
    ("M365 Defender alert", False, False, False, "-", "-", "Security Alerts / Phishing", "M365 DEFENDER INCIDENT ALERT"),
    ("Defender incident alert 7", False, False, False, "-", "-", "Security Alerts / Phishing", "M365 DEFENDER INCIDENT ALERT"),
    ("Account locked", False, False, False, "-", "Security/Account", "Login / Access Issues", "PASSWORD / ACCESS ISSUE"),
    ("Locked out of laptop", False, False, False, "-", "-", "Login / Access Issues", "PASSWORD / ACCESS ISSUE"),
    ("VPN not working", False, False, False, "-", "-", "System Outages", "VPN ISSUE"),
    ("VPN slow", False, False, False, "-", "-", "VPN Issues", "-"),
    ("Outlook issue", False, False, False, "-", "-", "Email Issues", "EMAIL ISSUE"),
    ("Voicemail full", False, False, False, "-", "-", "Email Issues", "-"),
    ("Phone silent", False, False, False, "-", "-", "Phone / Communication Issues", "-"),
    ("Canvas grades missing", False, False, False, "-", "-", "Application Issues", "-"),
    ("Download stalls", False, False, False, "-", "-", "System Outages", "-"),
    ("Davis Hall and Wolf Hall router login", False, False, False, "Wolf Hall", "Network/Wi-Fi", "Login / Access Issues", "-"),
    ("Portal is down", True, False, False, "-", "-", "System Outages", "-"),
    ("Monitoring integration check", True, False, False, "-", "-", "Hardware Issues", "-"),
    (None, False, False, False, "-", "-", "-", "NAN"),
]


def test_phrase_classification(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PHRASES)], "i int, t string")
    out = df.select("i", is_automated("t"), mentions_logic_app("t"), has_noise_phrase("t"),
                    tag_building("t"), tag_issue_type("t"), tag_issue_group("t"),
                    canonical_description("t")).orderBy("i").collect()
    defaults = ["Campus Wide/Other", "General Technical", "Other / Uncategorized", None]
    for r, p in zip(out, PHRASES):
        text = p[0]
        expect = list(p[1:4])
        for j, v in enumerate(p[4:]):
            if v == "-":
                v = defaults[j] if j < 3 else (text.strip().upper() if text else "NAN")
            expect.append(v)
        assert list(r)[1:] == expect, text


def test_mixed_timestamps(spark):
    df = spark.createDataFrame([("2025-04-07 09:05:00",), ("4/7/2025 9:05",), ("junk",),
                                (" \t2025-04-07T09:05:00\t",), ("2025-02-29 10:00:00",),
                                ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [T(2025, 4, 7, 9, 5), T(2025, 4, 7, 9, 5), None, T(2025, 4, 7, 9, 5), None,
                   None, None]
    with pytest.raises(Exception):
        df.select(parse_mixed_timestamp("s", strict=True)).collect()


def test_time_rule_reads_what_its_patterns_read(spark):
    dates = [("2024", "02", "29"), ("2023", "02", "29"), ("0000", "1", "1"), ("9999", "12", "31"), ("2024", "13", "01"),
             ("2024", "4", "31"), ("2024", "00", "10")]
    times = ["00:00:00", "23:59:59", "24:00:00", "7:05", "07:05:60", "7:5", "07:05:09.5", "07:05Z"]
    texts = [form.format(y=y, m=m, d=d, t=t) for y, m, d in dates for t in times
             for form in ("{y}-{m}-{d} {t}", "{y}-{m}-{d}T{t}", "{m}/{d}/{y} {t}", "\u3000{m}/{d}/{y} {t}\n")]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", parse_timestamp("s").cast("string").alias("got"),
                    parse_timestamp("s", TIME_FORMATS).cast("string").alias("expect")).collect()
    assert [(r.s, r.got) for r in out] == [(r.s, r.expect) for r in out]
    assert sum(r.got is not None for r in out) > 20


def test_strip_removes_what_python_strips(spark):
    edges = [chr(i) for i in range(1, 0x3100) if chr(i).isspace()] + ["\u200b", "\u180e", "x", "\u00e9"]
    texts = [f"{c}{c}a {c}b{c}" for c in edges]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(strip_ws("s")).collect()
    assert [r[0] for r in got] == [t.strip() for t in texts]


def test_business_duration(spark):
    df = spark.createDataFrame([("2 days 03:30:00",), ("1 day 00:00:36",), ("00:30:00",),
                                ("2 days 24:00:00",), ("soon",), (None,)], "s string")
    got = [r[0] for r in df.select(business_duration_hours("s")).collect()]
    assert got == [51.5, 24.01, 0.5, None, None, None]


def test_weekly_and_monthly_resample(spark):
    df = spark.createDataFrame([(T(2024, 1, 7, 23, 59, 59),), (T(2024, 1, 8),),
                                (T(2024, 1, 28, 12),)], "opened_at timestamp_ntz")
    w = rows(series.weekly_series(df, []).orderBy("week_end"))
    assert w == [(D(2024, 1, 7), 0, 1.0), (D(2024, 1, 14), 1, 1.0), (D(2024, 1, 21), 2, 0.0),
                 (D(2024, 1, 28), 3, 1.0)]
    m = spark.createDataFrame([(T(2024, 1, 31),), (T(2024, 3, 1),)], "opened_at timestamp_ntz")
    assert rows(series.monthly_series(m, []).orderBy("period_end")) == [
        (D(2024, 1, 31), 0, 1.0), (D(2024, 2, 29), 1, 0.0), (D(2024, 3, 31), 2, 1.0)]


@pytest.mark.parametrize("last,grain", [(T(2024, 12, 15), "month"), (T(2024, 12, 16), "week")])
def test_adaptive_grain(spark, last, grain):
    df = spark.createDataFrame([("a", T(2023, 1, 1)), ("a", last)], "k string, opened_at timestamp_ntz")
    out = series.adaptive_series(df, ["k"])
    assert {r[0] for r in out.select("grain").collect()} == {grain}


def test_fences_clip_outliers_and_box(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]
    s = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, idx int, y double")
    f = rows(series.iqr_fences(s, ["k"]))
    assert f == [("a", 2.25, 3.5, 4.75, -1.5, 8.5)]
    clipped = [r[0] for r in series.iqr_clip(s, ["k"]).orderBy("idx").select("y_clipped").collect()]
    assert clipped == [1.0, 2.0, 3.0, 4.0, 5.0, 8.5, 3.5]
    outl = series.iqr_outliers(s, ["k"]).select("y").collect()
    assert [r[0] for r in outl] == [100.0]
    box = rows(box_stats(s, ["k"], "y"))
    assert box == [("a", 6, 2.25, 3.5, 4.75, -1.5, 8.5, 1.0, 5.0, 1)]
    flat = spark.createDataFrame([("a", i, v) for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 9.0])],
                                 "k string, idx int, y double")
    assert [r[0] for r in series.iqr_clip(flat, ["k"]).select("y_clipped").collect()] == [0.0] * 5


GOLDEN = [13, 10, 8, 15, 17, 14, 12, 19, 21, 18, 16, 23]


def test_decomposition_golden(spark):
    s = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(GOLDEN)],
                              "k string, idx int, y double")
    out = decompose.decompose(s, ["k"], 4).orderBy("idx").collect()
    trend = [r["trend"] for r in out]
    assert trend[:2] == [None, None] and trend[-2:] == [None, None]
    assert trend[2:-2] == pytest.approx([12, 13, 14, 15, 16, 17, 18, 19])
    assert [r["seasonal"] for r in out] == pytest.approx([3, -1, -4, 2] * 3)
    assert [r["resid"] for r in out[2:-2]] == pytest.approx([0.0] * 8, abs=1e-9)
    short = s.where(F.col("idx") < 7)
    assert decompose.decompose(short, ["k"], 4).count() == 0


def test_history_status(spark):
    def status(n):
        s = spark.createDataFrame([("a", "month", 4, D(2024, 1, 31), i, 1.0) for i in range(n)],
                                  "k string, grain string, period int, period_end date, idx int, y double")
        return series.history_status(s, ["k"]).collect()[0]["eligible"]
    assert status(7) is False and status(8) is True


def test_holt_winters_golden(spark):
    s = spark.createDataFrame([("a", D(2024, 1, 31), i, float(v)) for i, v in enumerate(GOLDEN)],
                              "k string, period_end date, idx int, y double")
    fitted = holt_winters(s, ["k"], 4, 6, None, step_days=None).orderBy("step").collect()
    assert [r["forecast"] for r in fitted] == pytest.approx([25, 22, 20, 27, 29, 26], abs=1e-6)
    fixed = holt_winters(s, ["k"], 4, 6, (0.3, 0.05, 0.1)).orderBy("step").collect()
    assert [r["forecast"] for r in fixed] == pytest.approx([25, 22, 20, 27, 29, 26], abs=1e-6)


def _months(spark):
    counts = {(2023, 1): 2, (2023, 2): 3, (2023, 3): 5, (2024, 1): 3, (2024, 2): 4, (2024, 12): 6}
    data = [(T(y, m, 15),) for (y, m), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(data, "opened_at timestamp_ntz")


def test_yoy_forecasts(spark):
    df = _months(spark)
    raw = rows(forecast.yoy_forecast(df).orderBy("step"))
    assert raw == [(1, "2025-01", 2), (2, "2025-02", 4), (3, "2025-03", 5), (4, "2025-04", 3),
                   (5, "2025-05", 3), (6, "2025-06", 3)]
    cleaned = rows(forecast.yoy_forecast_cleaned(df).orderBy("step"))
    assert [r[2] for r in cleaned] == [2, 4, 5, 0, 0, 0]
    empty = df.where(F.lit(False))
    assert forecast.yoy_forecast(empty).count() == 0


def test_pareto(spark):
    data = [("a",)] * 5 + [("b",)] * 3 + [("c",), ("d",), (None,), (None,)]
    df = spark.createDataFrame(data, "service string")
    p = workload.service_pareto(df)
    assert [r["cum_pct"] for r in p.orderBy("rank").collect()] == [50.0, 80.0, 90.0, 100.0]
    head = workload.pareto_head(p).orderBy("rank").collect()
    assert [r["within_80"] for r in head] == [True, True, False, False]


def test_resolvers_zero_fill(spark):
    data = ([("A", "Failed LogicApp sync")] * 4 + [("A", "printer")]
            + [("B", "x")] * 4 + [("C", "x")] * 3 + [("D", "x")] * 2)
    df = spark.createDataFrame([("P1", a, t) for a, t in data],
                               "priority string, assigned_to string, description_clean string")
    out = rows(workload.resolver_before_after(df).orderBy("rank"))
    assert out == [(1, "A", 5, 0, 1), (2, "B", 4, 4, 4), (3, "C", 3, 3, 3)]
    assert rows(workload.noise_removal_totals(df)) == [(14, 10, 4)]


def test_located_split(spark):
    recs = spark.createDataFrame([(1, "NORTH"), (2, "X"), (3, "NAN")], "row_id long, region string")
    dim = spark.createDataFrame([("North",), ("NORTH ",)], "region string")
    regions = location.building_regions(dim)
    assert rows(location.location_split_counts(recs, regions)) == [(1, 2)]
    with_null = location.building_regions(dim.union(spark.createDataFrame([(None,)], "region string")))
    assert rows(location.location_split_counts(recs, with_null)) == [(2, 1)]


def test_group_summary_details(spark):
    schema = ("row_id long, priority string, number string, assigned_to string, description string, "
              "description_clean string, opened_at timestamp_ntz, closed_at timestamp_ntz")
    data = [(1, "P1", "I4", "b", None, "VPN SLOW", T(2025, 1, 2, 3, 4), None),
            (2, "P1", None, "a", "x", "VPN SLOW", None, None),
            (3, "P1", "I2", "b", "y", "VPN SLOW", None, T(2025, 2, 1)),
            (4, "P1", "I1", "a", "z", "VPN SLOW", None, None)]
    out = summary.incident_group_summary(spark.createDataFrame(data, schema)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["occurrences"], r["primary_assignee"], r["sample_ids"], r["sample_description"]) == (
        3, "a", "I4, nan, I2", "x")
    assert (r["first_opened"], r["latest_closed"]) == ("01-02-2025 03:04", "02-01-2025 00:00")


def test_flagged_outliers(spark):
    data = [(i, v, None, None) for i, v in enumerate(["True", "TRUE", "true", "1", "yes", None, " True"])]
    df = spark.createDataFrame(data, "row_id long, is_outlier string, created_at timestamp_ntz, hours double")
    assert sorted(r[0] for r in filters.flagged_outliers(df).collect()) == [0, 1, 2]


def test_group_aggregates(spark):
    schema = "row_id long, g string, number string, assigned_to string, description string"
    data = [(1, "x", "I4", "b", None), (2, "x", None, "a", "x"), (3, "x", "I2", "b", "y"),
            (4, "x", "I1", "a", "z"), (5, "y", None, None, None)]
    df = spark.createDataFrame(data, schema)
    assert sorted(rows(summary.group_mode(df, ["g"], "assigned_to"))) == [("x", "a"), ("y", "")]
    assert sorted(rows(summary.sample_ids(df, ["g"]))) == [("x", "I4, nan, I2"), ("y", "nan")]
    assert sorted(rows(summary.first_non_null(df, ["g"]))) == [("x", "x"), ("y", "")]
    span = summary.group_span(df.withColumn("opened_at", F.lit(None).cast("timestamp"))
                              .withColumn("closed_at", F.lit(None).cast("timestamp")), ["g"])
    assert sorted((r["g"], r["occurrences"]) for r in span.collect()) == [("x", 3), ("y", 0)]


def test_small_filters(spark):
    df = spark.createDataFrame([("P1", 1), (" P2", 2), ("P2", 3), (None, 4)], "priority string, n int")
    assert [r["n"] for r in filters.filter_priority(df, ["P2"]).collect()] == [3]
    assert [r["n"] for r in filters.ordered_head(df, [F.col("n").desc()], 2).collect()] == [4, 3]
