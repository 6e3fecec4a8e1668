"""Compare Spark results with DuckDB answers over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file under root."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        if isinstance(v, int) and abs(v) > 2**53:
            return (2, str(v))
        return (2, f"{f:.9e}" if abs(f) >= 1e12 else f"{f:.6f}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v).hex())
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (7, str(v))


def rows_of(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(_row_value(v)) for v in r))
    return sorted(out)


def _row_value(v):
    if hasattr(v, "asDict"):
        return {k: _row_value(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_row_value(x) for x in v]
    return v


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    res = con.execute(sql).fetchall()
    return sorted(tuple(_norm(v) for v in r) for r in res)


def _close(a, b) -> bool:
    """Normalised values equal, numbers within a relative 1e-9 (sums of doubles
    depend on the order rows are added in)."""
    if a[0] != b[0]:
        return False
    if a[0] == 2 and a[1] != "nan" and b[1] != "nan":
        fa, fb = float(a[1]), float(b[1])
        return abs(fa - fb) <= 1e-9 * max(1.0, abs(fa)) + 2e-6
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _coarse(row):
    return tuple((v[0], f"{float(v[1]):.3e}") if v[0] == 2 and v[1] != "nan" else v for v in row)


def _rows_close(got, want) -> bool:
    if len(got) != len(want):
        return False
    g, w = sorted(got, key=_coarse), sorted(want, key=_coarse)
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w))


def assert_same(df, root: str, sql: str) -> int:
    """Assert the DataFrame equals the SQL answer as a multiset; returns row count."""
    got = rows_of(df)
    want = sql_rows(root, sql)
    if got != want and not _rows_close(got, want):
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
