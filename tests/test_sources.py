"""Sources and sinks: CSV and workbook readers, report writer, load jobs."""

import os
import zipfile

import pytest

from deskpulse.operators.ingest import rejected_ticket_rows
from deskpulse.plans import load
from deskpulse.sources.csv import scan_csv, scan_csv_latin1, scan_numbered_csv
from deskpulse.sources.csv_parts import read_lines
from deskpulse.sources.sinks import write_report
from deskpulse.sources.workbooks import scan_workbooks
from tests.conftest import data_folder


def test_csv_latin1_multiline_and_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "wb") as f:
        f.write(b'number,short_description,Campus Region\n'
                b'INC1,"caf\xe9 wifi\nsecond line",NA\n'
                b'INC2,plain,north\n')
    rows = sorted(tuple(r) for r in scan_csv_latin1(spark, path).collect())
    assert rows == [("INC1", "café wifi\nsecond line", None), ("INC2", "plain", "north")]
    utf = scan_csv(spark, path)
    assert utf.count() == 2


def _workbook(path, header, rows):
    # A minimal made-up workbook: shared strings for text, plain numbers otherwise.
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        strings.append(v)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate([header] + rows, start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                   'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats'
                   '.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/s1.xml"'
                   ' Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/s1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_scan_workbooks(spark, scratch):
    _workbook(os.path.join(scratch, "a.xlsx"), ["Building", "Campus Region"],
              [["Wolf Hall", " North "], ["ERB", None]])
    _workbook(os.path.join(scratch, "b.xlsx"), ["Campus Region", "Building", "Floors"],
              [["south", "COBA", 3]])
    df = scan_workbooks(spark, scratch, ["Building", "Campus Region", "Floors"])
    got = sorted(tuple(r)[:3] for r in df.collect())
    assert got == [("COBA", "south", "3"), ("ERB", None, None), ("Wolf Hall", " North ", None)]


def test_write_report_round_trip(spark, scratch):
    t = spark.createDataFrame([(1, "a"), (2, None)], "n long, s string")
    written = write_report({"t": t}, scratch)
    with pytest.raises(Exception):
        write_report({"t": t}, scratch)  # an existing table is never replaced
    assert sorted(tuple(r) for r in spark.read.parquet(written["t"]).collect()) == [(1, "a"), (2, None)]
    written = write_report({"t": t}, os.path.join(scratch, "csv"), fmt="csv")
    back = spark.read.option("header", "true").csv(written["t"]).collect()
    assert sorted(r["n"] for r in back) == ["1", "2"]


def test_load_is_repeatable(spark, scratch):
    folder = data_folder("sf0.001")
    first = load.load_ticket_extract(spark, folder, scratch, "load-1")
    a = sorted(tuple(r) for r in load.read_load(spark, first["tickets"], "load-1").collect())
    load.load_ticket_extract(spark, folder, scratch, "load-2")
    b = sorted(tuple(r) for r in load.read_load(spark, first["tickets"]).collect())
    assert a == b
    with pytest.raises(Exception):
        load.load_ticket_extract(spark, folder, scratch, "load-2")  # never replaced
    checks = spark.read.parquet(first["ticket_extract_checks"])
    assert {"load-1", "load-2"} <= {r[0] for r in checks.select("load_id").collect()}
    q = load.read_load(spark, first["rejected_ticket_rows"])
    assert q.count() > 0 and not ({r[0] for r in q.select("row_id").collect()} & {x[0] for x in a})
    located = load.load_located_extract(spark, folder, scratch, "load-1")
    assert load.read_load(spark, located["located_tickets"]).count() > 0


def test_conform_csv_headers(spark, scratch):
    from deskpulse.sources.csv import TICKET_HEADERS
    from deskpulse.sources.tables import conform_columns

    path = os.path.join(scratch, "tickets.csv")
    with open(path, "w") as f:
        # A made-up export with the desk tool's headers, one optional column absent.
        f.write("number,opened at,priority,short_description_cleaned,assigned_to\n"
                "INC1,2025-04-07 09:05:00,P1,vpn slow,alice\n"
                "INC2,N/A,P2,,\n")
    df = conform_columns(scan_csv(spark, path), TICKET_HEADERS, required=["number"])
    assert df.columns == ["number", "opened_at", "priority", "description_clean", "assigned_to"]
    assert sorted(tuple(r) for r in df.collect()) == [
        ("INC1", "2025-04-07 09:05:00", "P1", "vpn slow", "alice"), ("INC2", None, "P2", None, None)]
    with pytest.raises(ValueError):
        conform_columns(df.drop("number"), TICKET_HEADERS, required=["number"])


def test_jobs_run_on_loaded_tables(spark, scratch):
    from deskpulse.plans import queries

    folder = data_folder("sf0.001")
    load.load_ticket_extract(spark, folder, scratch, "2025-01-01")
    load.load_located_extract(spark, folder, scratch, "2025-01-01")
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    for job in (queries.monthly_volume, queries.incident_group_summary,
                queries.location_priority_matrix, queries.weekly_series):
        raw = sorted((tuple(r) for r in job(spark, folder).collect()), key=key)
        loaded_df = job(spark, scratch)
        assert sorted((tuple(r) for r in loaded_df.collect()), key=key) == raw
    plan = queries.monthly_volume(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "load_id=2025-01-01" in plan and "SortAggregate" not in plan


def test_import_csv_exports_feeds_the_jobs(spark, scratch):
    from deskpulse.plans import queries

    # Made-up exports with the desk tool's headers.
    tickets_csv = os.path.join(scratch, "incidents.csv")
    with open(tickets_csv, "w") as f:
        f.write("number,opened at,sys_created_on,priority,short_description,"
                "short_description_cleaned,assignment_group,assigned_to,u_business_service\n"
                "INC1,2025-04-07 09:05:00,4/7/2025 9:00,P1,PagerDuty ping,pagerduty ping,Ops,a,Web\n"
                "INC2,2025-04-08 10:00:00,,P1,VPN slow,vpn slow,Net,b,VPN\n"
                "INC3,NaT,,P2,Printer,printer,Desk,c,Print\n")
    located_csv = os.path.join(scratch, "located.csv")
    with open(located_csv, "wb") as f:
        f.write(b"number,opened at,closed at,priority,short_description_cleaned,assigned_to,"
                b"Campus Region,calc_duration_sec,is_outlier\n"
                b"INC9,2025-04-07 09:05:00,2025-04-07 10:05:00,P1,caf\xe9 wifi down,a, north ,3600,False\n"
                b"INC8,2025-04-07 09:05:00,,P2,vpn slow,b,x,,True\n")
    books = os.path.join(scratch, "books")
    os.makedirs(books)
    _workbook(os.path.join(books, "b.xlsx"), ["Building", "Campus Region"], [["Wolf Hall", "North"]])
    target = os.path.join(scratch, "desk")
    load.import_csv_exports(spark, tickets_csv, located_csv, books, target)
    assert [tuple(r) for r in queries.source_by_month(spark, target).collect()] == [("2025-04", 1, 1, 2)]
    assert [r["row_id"] for r in queries.rejected_ticket_rows(spark, target).collect()] == [2]
    assert queries.location_split_counts(spark, target).collect()[0][:] == (1, 1)
    hours = sorted((r["hours"] is None, r["hours"]) for r in queries.duration_hours(spark, target).collect())
    assert hours == [(False, 1.0), (True, None)]


def test_newest_complete_load_is_read_and_a_stopped_one_resumes(spark, scratch):
    table = os.path.join(scratch, "t")
    for load_id, n in (("load-9", 1), ("load-10", 2)):
        load._write_versions(spark, {table: spark.range(n)}, load_id)
    # Made up: a folder that a stopped load left without its completion mark.
    os.makedirs(os.path.join(table, "load_id=load-11"))
    assert load.read_load(spark, table).count() == 2
    with pytest.raises(FileNotFoundError):
        load.read_load(spark, table, "load-11")
    other = os.path.join(scratch, "other")
    load._write_versions(spark, {other: spark.range(5)}, "load-11")
    load._write_versions(spark, {table: spark.range(3), other: spark.range(9)}, "load-11")
    assert load.read_load(spark, table).count() == 3
    assert load.read_load(spark, other, "load-11").count() == 5   # the complete part stayed
    with pytest.raises(FileExistsError):
        load._write_versions(spark, {table: spark.range(4)}, "load-11")


def test_csv_loads_number_records_through_files_with_different_columns(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    # Made-up exports: a quoted line break, edge white space, an invalid time, an absent column.
    files = {"1.csv": 'number,opened at,short_description\nINC5,2025-04-07 09:05:00," a ""b"",\nc\\ "\n'
                      'INC4,N/A,x\n',
             "2.csv": "short_description,number,opened at,assignment_group\nlonger text than the others,INC3,"
                      "4/7/2025 9:05,Net\n",
             "3.csv": "number,opened at\nINC2,2025-04-07T09:05:00\n"}
    for name, text in files.items():
        with open(os.path.join(source, name), "w") as f:
            f.write(text)
    paths = load.load_ticket_csv(spark, source, target, "1")
    rows = load.read_load(spark, paths["tickets"]).orderBy("row_id")
    assert [tuple(r) for r in rows.select("row_id", "number", "description", "assignment_group").collect()] == [
        (0, "INC5", ' a "b",\nc\\ ', None), (2, "INC3", "longer text than the others", "Net"),
        (3, "INC2", None, None)]
    bad = load.read_load(spark, paths["rejected_ticket_rows"]).collect()
    assert [(r["row_id"], r["number"], r["reason"]) for r in bad] == [(1, "INC4", "missing")]
    # The numbers are ready when the records are read: nothing is counted again.
    plan = scan_numbered_csv(spark, source)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan and "Window" not in plan


def test_quarantine_removes_copies_of_invalid_rows_only(spark):
    # Made-up rows: copies, a null number, missing and invalid times.
    rows = [(1, "INC1", "2025-04-07 09:05:00"), (2, "INC2", "soon"), (2, "INC2", "soon"), (3, None, None),
            (3, None, None), (4, "INC2", " "), (5, "INC5", "2025-02-30 09:05:00")]
    found = rejected_ticket_rows(spark.createDataFrame(rows, "row_id bigint, number string, opened_at string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, "INC2", "soon", "invalid"), (3, None, None, "missing"), (4, "INC2", " ", "missing"),
        (5, "INC5", "2025-02-30 09:05:00", "invalid")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")   # plans list the last step first


@pytest.mark.parametrize("encoding, line_end", [("UTF-8", "\n"), ("ISO-8859-1", "\r\n")])
def test_large_csv_files_are_read_by_several_tasks(spark, scratch, encoding, line_end):
    # A made-up export with line breaks, quotes and commas in its texts.
    texts = [f'caf\xe9 {i}, "a"{line_end * (i % 4)}INC{i},"' for i in range(300)]
    path = os.path.join(scratch, "large.csv")
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(f"number,text{line_end}")
        f.writelines('INC{},"{}"{}'.format(i, t.replace('"', '""'), line_end) for i, t in enumerate(texts))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        tasks = read_lines(spark, [path]).rdd.getNumPartitions()
        found = scan_numbered_csv(spark, path, encoding, large=1000).orderBy("row_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert tasks > 5
    assert [tuple(r[c] for c in ("row_id", "number", "text")) for r in found] == [
        (i, f"INC{i}", t) for i, t in enumerate(texts)]


def test_located_csv_takes_hours_from_the_seconds_column_or_else_the_text(spark, scratch):
    # Made-up exports, with and without the seconds column.
    head, row = "number,business_duration,Campus Region", "INC1,1 days 01:30:00,caf\xe9"
    for name, text in (("text", f"{head}\n{row}\n"),
                       ("seconds", f"{head},calc_duration_sec\n{row},7200\n{row},\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="latin-1") as f:
            f.write(text)
        paths = load.load_located_csv(spark, os.path.join(scratch, f"{name}.csv"),
                                      os.path.join(scratch, name), "1")
        rows = load.read_load(spark, paths["located_tickets"]).orderBy("row_id").collect()
        assert [r["hours"] for r in rows] == ([25.5] if name == "text" else [2.0, None])
        assert rows[0]["region"] == "CAF\u00c9"
