"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((2, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((0, v))
        else:
            key.append((1, repr(v)))
    return tuple(key)


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in r) for r in rows), key=_sort_key)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str):
    """The Spark frame and the SQL give the same multiset of rows and the same column names."""
    got = normal_rows(tuple(r) for r in df.collect())
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = normal_rows(result.fetchall())
    assert names == list(df.columns), (names, df.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
