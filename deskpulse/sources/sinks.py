"""Persist report tables: one folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_report(tables: dict[str, DataFrame], path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> dict[str, str]:
    """Write each table to ``path/<name>`` in ``fmt``; returns the folders written.

    By default an existing folder is an error, never silently replaced.
    """
    written = {}
    for name, df in tables.items():
        target = os.path.join(path, name)
        writer = df.write.mode(mode)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.format(fmt).save(target)
        written[name] = target
    return written
