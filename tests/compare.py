"""Compare a Spark result with a DuckDB result row by row, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["movie_ratings", "movies", "rating_lines", "movie_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_equal(spark_rows, duck_rows, columns, tol=1e-6):
    """True when both row lists hold the same rows in some order; returns (ok, message)."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    if len(s) != len(d):
        return False, f"row count {len(s)} != {len(d)}"
    # sort keys by the non-float columns first to align rows
    def key(r):
        return tuple((0, repr(v)) if not isinstance(v, float) else (1, "") for v in r)
    s = sorted(s, key=key)
    d = sorted(d, key=key)
    for a, b in zip(s, d):
        for i, (x, y) in enumerate(zip(a, b)):
            if not _close(x, y, tol):
                return False, f"column {columns[i]}: {a} != {b}"
    return True, "ok"


def compare(df, con, sql, tol=1e-6):
    cols = df.columns
    srows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    dcols = [c[0] for c in res.description]
    drows = res.fetchall()
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns {cols} != {dcols}"
    return rows_equal(srows, drows, cols, tol)
