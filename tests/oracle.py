"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["service_logs", "raw_log_lines", "chat_requests", "generations", "rag_corpus",
          "expected_answers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=False), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df, digits=9):
    return [tuple(norm(v, digits) for v in tuple(row)) for row in df.collect()]


def rows_of_duck(con, sql, digits=9):
    return [tuple(norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def same_rows(left, right):
    key = lambda r: repr(r)
    return sorted(left, key=key) == sorted(right, key=key)


def assert_same(df, sql: str, root: str, digits: int = 9, ordered: bool = False):
    con = duck(root)
    expect = rows_of_duck(con, sql, digits)
    got = rows_of_spark(df, digits)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in con.execute(sql).description]
    if ordered:
        assert got == expect
    else:
        if not same_rows(got, expect):
            extra = set(got) - set(expect)
            missing = set(expect) - set(got)
            raise AssertionError(
                f"{len(got)} vs {len(expect)} rows; extra {sorted(extra, key=repr)[:5]}; "
                f"missing {sorted(missing, key=repr)[:5]}")
    return got
