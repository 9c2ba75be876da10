"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, int) and not isinstance(value, bool):
        return Decimal(value).normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def rows(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def assert_same(df, folder: str, sql: str) -> None:
    """Same columns in the same order and the same multiset of rows."""
    columns, expected = duckdb_result(folder, sql)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = rows(df.collect())
    want = rows(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())} rows; "
            f"expected but absent: {missing}; present but unexpected: {extra}"
        )
