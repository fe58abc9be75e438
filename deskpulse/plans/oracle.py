"""DuckDB statements of what the named jobs return, for checking them.

Each ``sql/<job>.sql`` file is an independent DuckDB query over the tables
registered as views under their own names (``tickets``, ``located_tickets``,
``buildings``).  :func:`compare` runs a job and its statement over the same
folder and reports rows that differ.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
TABLES = ("tickets", "located_tickets", "buildings")


def statements() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job with a statement."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as f:
                out[name[:-4]] = f.read()
    return out


def _norm(v):
    """Comparable form of a cell: numbers as floats, times as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if f != f else f + 0.0
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().strftime("%Y-%m-%d %H:%M:%S")
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def diff_rows(left, right, tol: float = 1e-6):
    """Rows of ``left`` and of ``right`` without a partner, doubles within ``tol``.

    Rows are paired by their non-double cells first, then in sorted order.
    """
    def key(row):
        return tuple(None if isinstance(v, float) else v for v in row)

    groups_l, groups_r = {}, {}
    for r in left:
        groups_l.setdefault(key(r), []).append(r)
    for r in right:
        groups_r.setdefault(key(r), []).append(r)
    only_l, only_r = [], []
    for k in set(groups_l) | set(groups_r):
        a = sorted(groups_l.get(k, []), key=_sort_key)
        b = sorted(groups_r.get(k, []), key=_sort_key)
        used = [False] * len(b)
        for ra in a:
            match = next((i for i, rb in enumerate(b) if not used[i]
                          and all(_close(x, y, tol) for x, y in zip(ra, rb))), None)
            if match is None:
                only_l.append(ra)
            else:
                used[match] = True
        only_r.extend(rb for i, rb in enumerate(b) if not used[i])
    return only_l, only_r


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark, folder: str, job, sql: str):
    """Return (spark columns, sql columns, rows only in Spark, rows only in SQL)."""
    df = job(spark, folder)
    s_cols = df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    d_cols, rows = duckdb_rows(folder, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in rows]
    only_s, only_d = diff_rows(s_rows, d_rows)
    return s_cols, list(d_cols), only_s, only_d
