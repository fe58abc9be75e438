"""Spreadsheet workbooks (.xlsx) as a Spark table.

Spark has no Excel source, so a folder of workbooks is listed with the
``binaryFile`` source and each file is decoded on an executor by
``mapInPandas``: the first sheet, first row as the header.  Cells come back as
text; callers cast what they need.  An .xlsx file is a zip of XML parts, read
here with the standard library only.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _cell_text(cell, strings) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    text = v.text
    if re.fullmatch(r"-?\d+\.0+", text):
        text = text.split(".")[0]
    return text


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of an .xlsx file, as text cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            cells[_column_index(ref) if ref else pos] = _cell_text(cell, strings)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode(columns):
    def fn(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                position = {name: i for i, name in enumerate(header)}
                for r in rows[1:]:
                    if all(v is None for v in r):
                        continue
                    rec = {c: (r[position[c]] if c in position and position[c] < len(r) else None)
                           for c in columns}
                    rec["source_file"] = path
                    out.append(rec)
            yield pd.DataFrame(out, columns=[*columns, "source_file"])
    return fn


def scan_workbooks(spark: SparkSession, path: str, columns) -> DataFrame:
    """Load every ``*.xlsx`` under ``path`` as one table of text columns.

    ``columns`` names the header cells to keep (absent ones give null); a
    ``source_file`` column tells which workbook each row came from.
    """
    if _cloudpickle is not None and hasattr(_cloudpickle, "register_pickle_by_value"):
        _cloudpickle.register_pickle_by_value(sys.modules[__name__])
    columns = list(columns)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField("source_file", T.StringType())])
    return files.mapInPandas(_decode(columns), schema)
