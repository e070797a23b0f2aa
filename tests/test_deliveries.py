"""Targets that deliveries change in part, and the issue log's last run."""

import os

from linesman.plans import changes, history, monthly_totals
from linesman.plans.upsert import create_keyed, merge_into


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def sums(spark, path):
    return sorted((str(r["month"]), r["PlayerID"], r["stat_rows"], r["goals"])
                  for r in monthly_totals.read_totals(spark, path).collect())


def test_only_touched_months_are_rewritten(spark, scratch):
    path = f"{scratch}/totals"
    stats = spark.createDataFrame(
        [(1, 10, 2, 0, 90), (1, 11, None, 0, 90), (2, 10, 1, 0, 5), (2, 12, 1, 0, 5), (1, 10, 2, 0, 90)],
        "PlayerID long, MatchID long, Goals int, Assists int, MinutesPlayed int")
    matches = spark.sql("""select * from values (10L, timestamp_ntz'2024-01-31 23:59:59'),
                           (11L, timestamp_ntz'2024-02-01 00:00:00'), (12L, null) as t(MatchID, MatchDate)""")
    monthly_totals.take_in(spark, path, monthly_totals.totals_by_month(stats, matches), "first")
    first, before = files(path), sums(spark, path)
    assert before == [("2024-01-01", 1, 2, 4), ("2024-01-01", 2, 1, 1), ("2024-02-01", 1, 1, 0), ("None", 2, 1, 1)]
    late = monthly_totals.totals_by_month(stats.filter("MatchID <> 11 and PlayerID = 2"), matches)
    for _ in range(2):
        months = monthly_totals.take_in(spark, path, late, "second")
        assert {r["month"] and str(r["month"]) for r in months.collect()} == {"2024-01-01", None}
        assert sums(spark, path) == [("2024-01-01", 1, 2, 4), ("2024-01-01", 2, 2, 2), ("2024-02-01", 1, 1, 0),
                                     ("None", 2, 2, 2)]
    monthly_totals.take_in(spark, path, monthly_totals.totals_by_month(stats, matches), "first")
    assert sums(spark, path)[1] == ("2024-01-01", 2, 2, 2)
    assert {f for f in first if "2024-02" in f} == {f for f in files(path) if "2024-02" in f}


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/keyed"
    create_keyed(spark.sql("select id as k, id as _row, 'old' as v from range(200)"), path, "k", buckets=32)
    first = files(path)
    delivery = spark.sql("select * from values (7L, 301L, 'a'), (7L, 302L, 'b'), (500L, 303L, 'new') as t(k, _row, v)")
    for action in ("inserted", "updated"):
        rows = {r["k"]: (r["v"], r["action"]) for r in merge_into(spark, path, delivery, "k", buckets=32).collect()}
        assert len(rows) == 201 and rows[7] == ("b", "updated") and rows[500] == ("new", action)
        assert rows[8] == ("old", "unchanged")
    assert spark.read.parquet(path).count() == 201
    assert len(first - files(path)) <= 2


def run(spark, days):
    """A made-up log: each day's entries as (table, type, text)."""
    rows, n = [], 0
    for day, entries in enumerate(days, start=1):
        for entry in entries:
            rows.append((n := n + 1, *entry, f"2024-01-{day:02} 02:00:00"))
    log = spark.createDataFrame(rows, "ErrorID long, TableName string, ErrorType string, ErrorDescription string, at string")
    found = history.latest_run(log.selectExpr("*", "cast(at as timestamp_ntz) as ErrorDateTime")).collect()
    return {(r["TableName"], r["ErrorType"]): (r["latest_rows"], r["previous_rows"], r["change"]) for r in found}


def test_latest_run_leaves_out_what_was_logged_again(spark):
    a, b, c = ("T", "x", "5 rows"), ("T", "y", "7 rows"), ("T", "x", "9 rows")
    assert run(spark, [[a, b], [a, b, c]]) == {("T", "x"): (9, 5, 4), ("T", "y"): (0, 7, -7)}
    assert run(spark, [[a, b], [b, a, c]]) == {("T", "x"): (9, 5, 4), ("T", "y"): (7, 7, 0)}
    assert run(spark, [[a, b], [a, b]]) == {("T", "x"): (5, 5, 0), ("T", "y"): (7, 7, 0)}
    assert run(spark, [[a], [a, b], [a, b, c]]) == {("T", "x"): (9, 0, 9), ("T", "y"): (0, 7, -7)}
    assert run(spark, [[a, ("T", "z", "many rows")]]) == {("T", "x"): (5, None, None), ("T", "z"): (None, None, None)}
    assert run(spark, []) == {}


def changed(df):
    return {r["key_value"]: (r["change"], r["changed_columns"]) for r in df.collect()}


def test_changes_between_deliveries(spark):
    schema = "k long, name string, b int, _row long"
    old = spark.createDataFrame([(1, "a", 1, 1), (2, "b", None, 2), (3, "c", 3, 3), (None, "n", 1, 4)], schema)
    new = spark.createDataFrame([(1, "a", 1, 9), (2, "B", 5, 2), (4, "d", 3, 3), (None, "m", 1, 4)], schema)
    assert changed(changes.keyed_changes(old, new, "k")) == {
        2: ("changed", ["b", "name"]), 3: ("removed", []), 4: ("added", []), None: ("changed", ["name"])}
    assert changed(changes.keyed_changes(new, old, "k"))[4] == ("removed", [])
    rows = "select * from values (1L, 5), (1L, 5), (2L, 5), (3L, 1), (5L, null) as t(k, v)"
    other = "select * from values (1L, 5), (2L, 5), (4L, 1), (5L, null) as t(k, v)"
    assert changed(changes.grouped_changes(spark.sql(rows), spark.sql(other), "k")) == {
        1: ("changed", []), 3: ("removed", []), 4: ("added", [])}
