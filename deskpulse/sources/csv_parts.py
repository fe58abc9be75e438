"""Large CSV files whose fields may hold line breaks, read by many tasks each.

Spark's reader can't start in the middle of such a file: whether a line begins a
record depends on the quotes before it.  Here the file is read as lines, in
blocks.  A first pass finds how each block ends, with and without a quoted field
open at its start; so the second can join lines to records in all blocks
at once.  Only records that go on in the next batch of lines are joined by a
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A line that ends in an open quoted field, read from the start of a field and without doubled quotes.
OPEN_FIELD = r'^(?:(?:"[^"]*"[^,]*|[^",][^,]*|),)*+"[^"]*$'

ENDS = "_file string, _block long, _closed boolean, _opened boolean"
RECORDS = "_file string, _block long, _batch long, _place long, _inside boolean, _goes_on boolean, _record binary"


def _open_at(part, start: bool):
    """Whether a quoted field is open before each line and after the last, if ``start`` holds before the first."""
    closed, opened = (part.column(c).to_numpy(zero_copy_only=False) for c in ("_closed", "_opened"))
    # Some lines end alike whatever was before them; after the last of these, only turns matter.
    known = np.maximum.accumulate(np.where(closed == opened, np.arange(len(closed)), -1))
    turns = np.cumsum(closed & ~opened)
    odd = (turns - np.where(known >= 0, turns[known], 0)) % 2 == 1
    after = np.where(known >= 0, closed[known], start) ^ odd
    return np.concatenate([[start], after[:-1]]), bool(after[-1])


def _by_block(batches):
    """Batches cut where another block begins, each with its file and block."""
    for batch in batches:
        file, block = batch.column("_file"), batch.column("_block").to_numpy()
        names = file.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(names) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(block)]):
            if b > a:
                yield (file[int(a)].as_py(), int(block[a])), batch.slice(a, b - a)


def _block_ends(batches):
    ends = {}
    for block, part in _by_block(batches):
        ends[block] = [_open_at(part, start)[1] for start in ends.get(block, (False, True))]
    rows = [(*block, *end) for block, end in ends.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.bool_(), pa.bool_()))],
        ["_file", "_block", "_closed", "_opened"])


def _records(batches, starts):
    """Lines joined to records, numbered within their block; the header and empty lines are left out."""
    current, is_open, count = None, False, 0
    for number, (block, part) in enumerate(_by_block(batches)):
        header = block != current and block[1] == 0
        if block != current:
            current, is_open, count = block, starts[block], 0
        before, is_open = _open_at(part, is_open)
        offsets = np.union1d(np.flatnonzero(~before), [0, len(before)]).astype("int32")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), part.column("_line")), b"\n")
        n = len(joined)
        inside = before[offsets[:-1]]
        goes_on = (np.arange(n) == n - 1) & is_open
        empty = pc.is_in(joined, pa.array([b"", b"\r"])).to_numpy(zero_copy_only=False)
        keep = inside | goes_on | ~empty
        if header and keep.any():
            keep[np.argmax(keep)] = False
        place = count + np.cumsum(keep & ~inside) - 1
        count += int((keep & ~inside).sum())
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(block[0], n), pa.repeat(pa.scalar(block[1], pa.int64()), n),
             pa.repeat(pa.scalar(number, pa.int64()), n), pa.array(place, pa.int64()), pa.array(inside),
             pa.array(goes_on), joined],
            ["_file", "_block", "_batch", "_place", "_inside", "_goes_on", "_record"]).filter(pa.array(keep))


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Lines of files with the file and block that they come from, and what they do to a quoted field."""
    line = F.col("value")
    flags = [F.replace(text, F.lit('""'), F.lit("")).rlike(OPEN_FIELD).alias(name)
             for name, text in (("_closed", line), ("_opened", F.concat(F.lit('"'), line)))]
    return spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        line.cast("binary").alias("_line"), *flags)


def join_lines(lines: DataFrame, encoding: str) -> DataFrame:
    """The records of CSV files, each as one text, with ``_file``, ``_block`` and ``_place`` (from 0 in the block).

    ``lines`` (see :func:`read_lines`) is read several times and must be persisted,
    so that its blocks stay the same.
    """
    starts, last, is_open = {}, None, False
    for file, block, closed, opened in sorted(map(tuple, lines.drop("_line").mapInArrow(_block_ends, ENDS).collect())):
        starts[file, block] = is_open = is_open and file == last
        last, is_open = file, opened if is_open else closed
    text = F.col("_record").cast("string") if encoding == "UTF-8" else F.decode("_record", encoding)
    found = lines.mapInArrow(lambda batches: _records(batches, starts), RECORDS).withColumn("_text", text)
    in_parts = F.col("_inside") | F.col("_goes_on")
    in_order = Window.partitionBy("_file").orderBy("_block", "_batch", "_place")
    parts = (found.where(in_parts).withColumn("_n", F.row_number().over(in_order))
             .withColumn("_start", F.sum((~F.col("_inside")).cast("int")).over(in_order)))
    joined = parts.groupBy("_file", "_start").agg(
        F.min(F.struct("_n", "_block", "_place")).alias("_at"),
        F.sort_array(F.collect_list(F.struct("_n", "_text"))).alias("_texts"))
    return found.where(~in_parts).select("_file", "_block", "_place", "_text").unionByName(joined.select(
        "_file", "_at._block", "_at._place", F.array_join("_texts._text", "\n").alias("_text")))
