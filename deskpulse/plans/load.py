"""Load jobs: validate an extract, then write its typed table and quarantine.

Each load first computes the extract's validation counts and appends them,
stamped with the load id and time, to a checks table beside the typed table;
then it writes the typed table (and for tickets the quarantine) as a new
version, ``<table>/load_id=<id>``.  Nothing already stored is replaced or
removed.  A version counts once Spark has marked it as complete, and
:func:`read_load` reads the one completed last.  A load that stopped half-way
is resumed by running it again with the same id: complete parts are kept, and
unfinished ones are written anew beside what is left of them.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.durations import business_duration_hours
from deskpulse.operators import ingest
from deskpulse.operators.location import building_regions
from deskpulse.sources.csv import LOCATED_HEADERS, TICKET_HEADERS, scan_numbered_csv
from deskpulse.sources.tables import (RAW_LOCATED_COLUMNS, RAW_TICKET_COLUMNS, conform_columns,
                                      read_buildings, read_located, read_tickets)
from deskpulse.sources.workbooks import scan_workbooks


RETRY = ".retry-"   # marks a version folder written after an unfinished one


def _folders(spark: SparkSession, path: str) -> dict[str, int | None]:
    """Version folders under ``path``, with the time when each was completed (None: unfinished)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = status.getPath().getName()
        if name.startswith("load_id="):
            mark = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[name] = fs.getFileStatus(mark).getModificationTime() if fs.exists(mark) else None
    return found


def _complete_versions(spark: SparkSession, path: str) -> dict[str, tuple[int, str]]:
    """Completion time and folder name of each complete version, by load id."""
    return {name.split("=", 1)[1].split(RETRY)[0]: (at, name)
            for name, at in _folders(spark, path).items() if at is not None}


def _write_versions(spark: SparkSession, tables: dict, load_id: str) -> None:
    """Write each table (by path) as version ``load_id``, unless that part is complete."""
    missing = [p for p in tables if load_id not in _complete_versions(spark, p)]
    if not missing:
        raise FileExistsError(f"load {load_id} is complete and never replaced")
    for path in missing:
        tries = sum(name.split("=", 1)[1].split(RETRY)[0] == load_id for name in _folders(spark, path))
        name = f"load_id={load_id}{RETRY}{tries}" if tries else f"load_id={load_id}"
        tables[path].write.mode("errorifexists").parquet(os.path.join(path, name))


def _record_checks(spark: SparkSession, checks, path: str, load_id: str) -> None:
    """Append the counts of a load, once."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if (fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS"))
            and not spark.read.parquet(path).where(F.col("load_id") == load_id).isEmpty()):
        return
    stamped = checks.select(F.lit(load_id).alias("load_id"),
                            F.current_timestamp().alias("checked_at"), "*")
    stamped.write.mode("append").parquet(path)


def check_ticket_extract(spark: SparkSession, source: str, target: str, load_id: str) -> str:
    """Count what is wrong with ``source``'s ticket extract and record it for a load; returns the table's path."""
    path = os.path.join(target, "ticket_extract_checks")
    _record_checks(spark, ingest.ticket_extract_checks(read_tickets(spark, source)), path, load_id)
    return path


def check_located_extract(spark: SparkSession, source: str, target: str, load_id: str) -> str:
    """The same for ``source``'s located extract."""
    path = os.path.join(target, "located_extract_checks")
    regions = building_regions(read_buildings(spark, source))
    _record_checks(spark, ingest.located_extract_checks(read_located(spark, source), regions), path, load_id)
    return path


def load_ticket_extract(spark: SparkSession, source: str, target: str, load_id: str) -> dict:
    """Check and load ``source``'s ticket extract into ``target``.

    Writes ``tickets`` (typed, one row per record with a valid open time),
    ``rejected_ticket_rows`` (the quarantine) and appends to
    ``ticket_extract_checks``.  Returns the folders written.
    """
    raw = read_tickets(spark, source)
    paths = {name: os.path.join(target, name) for name in ("tickets", "rejected_ticket_rows")}
    paths["ticket_extract_checks"] = check_ticket_extract(spark, source, target, load_id)
    _write_versions(spark, {paths["tickets"]: ingest.ingest_tickets(raw),
                            paths["rejected_ticket_rows"]: ingest.rejected_ticket_rows(raw)}, load_id)
    return paths


def load_located_extract(spark: SparkSession, source: str, target: str, load_id: str) -> dict:
    """Check and load ``source``'s located extract into ``target`` (no record dropped)."""
    raw = read_located(spark, source)
    regions = building_regions(read_buildings(spark, source))
    paths = {name: os.path.join(target, name) for name in ("located_tickets", "building_regions")}
    paths["located_extract_checks"] = check_located_extract(spark, source, target, load_id)
    _write_versions(spark, {paths["located_tickets"]: ingest.ingest_located(raw),
                            paths["building_regions"]: regions}, load_id)
    return paths


def read_load(spark: SparkSession, path: str, load_id: str | None = None):
    """A loaded table: the given version, or the one completed last."""
    versions = _complete_versions(spark, path)
    if load_id is None and versions:
        load_id = max(versions, key=lambda v: (versions[v][0], v))
    if load_id not in versions:
        raise FileNotFoundError(f"no complete load {load_id or ''} under {path}")
    return spark.read.parquet(os.path.join(path, versions[load_id][1]))


def has_load(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one complete version."""
    return bool(_complete_versions(spark, path))


def read_csv_export(spark: SparkSession, path: str, headers: dict, columns,
                    encoding: str = "UTF-8", multiline: bool = True):
    """Records of CSV exports under the names used here, numbered by ``row_id`` from 0 in file order.

    ``headers`` maps the files' headers to names and types.  Of ``columns``,
    texts that no file has are null; an absent seconds column stays absent, so
    that durations can be taken from their text.
    """
    raw = scan_numbered_csv(spark, path, encoding, multiline)
    found = conform_columns(raw, {**headers, "row_id": ("row_id", "bigint")}, required=["number"])
    absent = [c for c in columns if c not in (*found.columns, "duration_sec", "extracted_at")]
    return found.withColumns({c: F.lit(None).cast("string") for c in absent})


def load_ticket_csv(spark: SparkSession, source: str, target: str, load_id: str,
                    multiline: bool = True) -> dict:
    """Load UTF-8 CSV exports of tickets into ``target``.

    Writes ``tickets`` (typed, records with a valid open time) and
    ``rejected_ticket_rows`` (the others).  CSV exports have no export time.
    """
    raw = read_csv_export(spark, source, TICKET_HEADERS, RAW_TICKET_COLUMNS, multiline=multiline)
    typed = ingest.typed_tickets(raw.withColumn("extracted_at", F.lit(None))).drop("extracted_at")
    paths = {name: os.path.join(target, name) for name in ("tickets", "rejected_ticket_rows")}
    _write_versions(spark, {paths["tickets"]: typed.where(F.col("opened_at").isNotNull()),
                            paths["rejected_ticket_rows"]: ingest.rejected_ticket_rows(raw)}, load_id)
    return paths


def load_located_csv(spark: SparkSession, source: str, target: str, load_id: str,
                     multiline: bool = True) -> dict:
    """Load Latin-1 CSV exports of located tickets into ``target``; no record is dropped.

    Hours come from the seconds column, or from the business-duration text in
    exports that lack that column.
    """
    raw = read_csv_export(spark, source, LOCATED_HEADERS, RAW_LOCATED_COLUMNS, "ISO-8859-1", multiline)
    paths = {"located_tickets": os.path.join(target, "located_tickets")}
    _write_versions(spark, {paths["located_tickets"]: ingest.ingest_located(raw)}, load_id)
    return paths


def import_csv_exports(spark: SparkSession, tickets_csv: str, located_csv: str,
                       workbooks: str, target: str) -> dict:
    """Turn the desk tool's exports into a table folder every named job can read.

    ``tickets_csv`` and ``located_csv`` are CSV exports with the tool's headers
    (the located one Latin-1); ``workbooks`` is a folder of .xlsx building
    lists with a ``Campus Region`` column.  Writes ``tickets.parquet``,
    ``located_tickets.parquet`` and ``buildings.parquet`` under ``target``
    (new folders; existing ones are an error).  ``row_id`` numbers the records
    through the files in order, and ``extracted_at`` is the import time.  A
    located export without the seconds column gets its seconds from the
    business-duration text.
    """
    tickets = read_csv_export(spark, tickets_csv, TICKET_HEADERS, RAW_TICKET_COLUMNS).withColumn(
        "extracted_at", F.current_timestamp().cast("timestamp_ntz"))
    located = read_csv_export(spark, located_csv, LOCATED_HEADERS, RAW_LOCATED_COLUMNS, "ISO-8859-1")
    if "duration_sec" not in located.columns:
        located = located.withColumn("duration_sec", business_duration_hours("business_duration") * 3600)
    buildings = scan_workbooks(spark, workbooks, ["Campus Region"]).select(
        F.monotonically_increasing_id().alias("building_id"),
        F.col("source_file").alias("building_name"), F.col("`Campus Region`").alias("region"))
    paths = {}
    for name, df in (("tickets", tickets.select(*RAW_TICKET_COLUMNS)),
                     ("located_tickets", located.select(*RAW_LOCATED_COLUMNS)), ("buildings", buildings)):
        paths[name] = os.path.join(target, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(paths[name])
    return paths
