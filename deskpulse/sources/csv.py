"""CSV ticket extracts with a header row.

Columns are read as text by header name (an explicit schema would bind by
position) and typed later by the ingest operators.  Tokens that spreadsheet
tools write for a missing value become null, quoted fields may span lines,
and Latin-1 extracts are decoded as ISO-8859-1.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.session import checkpoint_path
from deskpulse.sources.csv_parts import join_lines, read_lines

# Cell texts read as missing values.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null"]

# Files with line breaks in fields are read by one task each up to this many bytes.
LARGE_FILE = 128 << 20


def _read_csv(spark: SparkSession, path, encoding: str, multiline: bool) -> DataFrame:
    return (spark.read.option("header", "true").option("escape", '"')
            .option("multiLine", str(multiline).lower()).option("encoding", encoding)
            .option("inferSchema", "false").csv(path))


def scan_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
             multiline: bool = True) -> DataFrame:
    """Read CSV files with a header row as text columns, missing tokens nulled.

    Fields may hold line breaks, which keeps each file in one task; pass
    ``multiline=False`` for files without them, and large ones are split.
    """
    raw = _read_csv(spark, path, encoding, multiline)
    return raw.select(*[F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS), F.lit(None))
                        .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def scan_csv_latin1(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a Latin-1 (ISO-8859-1) CSV extract."""
    return scan_csv(spark, path, encoding="ISO-8859-1", multiline=multiline)


def _files_by_header(spark: SparkSession, path: str) -> list[list[tuple[str, int, str]]]:
    """The files under ``path``, grouped by their first line, each with its size and line end.

    The line end is empty for files that can only be read from their beginning.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    groups = defaultdict(list)
    for name in spark.read.text(path).inputFiles():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        system = file.getFileSystem(conf)
        stream = system.open(file)
        header = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "ISO-8859-1")).readLine() or ""
        size, line_end = system.getFileStatus(file).getLen(), ""
        # Encodings of several bytes a character have zero bytes in the header.
        if header and "\0" not in header and codecs.getCodec(file) is None:
            stream.seek(len(header))
            first, second = stream.read(), stream.read()
            line_end = "\n" if first == 10 else "\r\n" if (first, second) == (13, 10) else ""
        stream.close()
        groups[header].append((file.toString(), size, line_end))
    return list(groups.values())


def _read_csv_in_parts(lines: DataFrame, columns, encoding: str, line_end: str) -> DataFrame:
    """The cells of large files, as :func:`_read_csv` gives them, from their persisted lines."""
    names = ", ".join("`" + c.replace("`", "``") + "` string" for c in columns)
    text = F.regexp_replace("_text", r"\r\z", "") if line_end == "\r\n" else F.col("_text")
    return join_lines(lines, encoding).select(
        "_file", "_block", "_place", F.from_csv(text, names, {"escape": '"', "lineSep": "\n"}).alias("_cells")).select(
        "_file", "_block", "_place", "_cells.*")


def scan_numbered_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                      multiline: bool = True, large: int = LARGE_FILE) -> DataFrame:
    """Like :func:`scan_csv`, with ``row_id``: each record's place, from 0, through the files by name.

    Columns are matched by name, also between files: a file without a column
    that others have gives null there.  The files are parsed once, into a table
    in the shared checkpoint folder, so that numbers stay the same however
    often the result is read.  A file of more than ``large`` bytes is read by
    several tasks, also where fields hold line breaks.
    """
    parts, persisted = [], []
    for files in _files_by_header(spark, path):
        columns = _read_csv(spark, files[0][0], encoding, multiline).columns
        by_line_end = defaultdict(list)
        for name, size, line_end in files:
            in_parts = multiline and size > large and encoding in ("UTF-8", "ISO-8859-1")
            by_line_end[line_end if in_parts else ""].append(name)
        for line_end, names in by_line_end.items():
            if line_end:
                persisted.append(read_lines(spark, names).persist(StorageLevel.DISK_ONLY))
                raw = _read_csv_in_parts(persisted[-1], columns, encoding, line_end)
            else:
                raw = _read_csv(spark, names, encoding, multiline).select(
                    "*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_place"))
            cells = [F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in columns]
            parts.append(raw.select(*cells, "_file", "_block", "_place"))
    stored = checkpoint_path(spark, f"csv-records-{uuid.uuid4().hex}")
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.parquet(stored)
    for lines in persisted:
        lines.unpersist()
    records = spark.read.parquet(stored)
    # One row per file or part of a file; its records have consecutive places.
    before = F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")
    blocks = (records.groupBy("_file", "_block")
              .agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
              .select("_file", "_block", (before - F.col("_first")).alias("_shift")))
    # Stored too, or every read of the result would count all records again.
    blocks.write.parquet(f"{stored}-blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{stored}-blocks")
    # Broadcast: in a shuffle, all records of a file or part would meet in one task.
    return (records.join(F.broadcast(blocks), ["_file", "_block"])
            .withColumn("row_id", F.col("_place") + F.col("_shift"))
            .drop("_file", "_block", "_place", "_shift"))


# Source headers of the desk's CSV exports and the names and types used here.
TICKET_HEADERS = {
    "number": ("number", "string"), "opened at": ("opened_at", "string"),
    "sys_created_on": ("created_at", "string"), "priority": ("priority", "string"),
    "short_description": ("description", "string"),
    "short_description_cleaned": ("description_clean", "string"),
    "assignment_group": ("assignment_group", "string"), "assigned_to": ("assigned_to", "string"),
    "u_business_service": ("service", "string"),
}
LOCATED_HEADERS = {
    **{k: v for k, v in TICKET_HEADERS.items() if k != "u_business_service"},
    "closed at": ("closed_at", "string"), "Campus Region": ("region", "string"),
    "calc_duration_sec": ("duration_sec", "double"),
    "business_duration": ("business_duration", "string"), "is_outlier": ("is_outlier", "string"),
}
