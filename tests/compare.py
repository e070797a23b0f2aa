"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("teams", "players", "matches", "player_stats", "player_transfers",
          "sheet_rows", "quality_errors")


def data_dir(name: str) -> str:
    """Folder of one table set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(source, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2 ** 53 else (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, source: str) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    cols, expected = duckdb_rows(sql, source)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
