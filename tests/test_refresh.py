"""Refresh runs: reruns, restarts, failures and the issue log."""

import os

import pytest
from pyspark.sql import functions as F

from linesman.plans import football as fb
from linesman.plans import refresh
from linesman.sinks import issue_log
from linesman.sinks.targets import Target, refresh_table, refresh_tables, run_status
from linesman.sources.tables import read_football, read_table
from tests import golden


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return golden.write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def target_rows(spark, layout, table):
    return sorted(tuple(r) for r in layout.target(table).read(spark).collect())


def test_rerun_gives_same_targets_and_logs_each_run_once(spark, source, scratch):
    layout = refresh.RefreshLayout(scratch)
    st = fb.stage(read_football(spark, source))
    history = read_table(spark, source, "quality_errors")
    first = refresh.run_refresh(spark, st, layout, "run-1", history)
    before = {t: target_rows(spark, layout, t) for t in fb.TABLE_ORDER}
    refresh.run_refresh(spark, st, layout, "run-1", history)
    assert {t: target_rows(spark, layout, t) for t in fb.TABLE_ORDER} == before
    log = issue_log.read_log(spark, layout.issue_log)
    assert log.filter(F.col("RunID") == "run-1").count() == 9
    assert log.filter(F.col("RunID").isNull()).count() == 2
    ids = sorted(r["ErrorID"] for r in log.filter(F.col("RunID") == "run-1").collect())
    assert ids == list(range(3, 12))
    assert all(r.success for r in first.loads)
    statuses = {r["run_status"] for r in first.summary.collect()}
    assert statuses == {"SUCCESS"}


def test_second_run_continues_numbering(spark, source, scratch):
    df = refresh.issue_log_rerun(spark, source, root=scratch)
    got = sorted((r["RunID"], r["Seq"], r["ErrorID"]) for r in df.collect())
    assert [g[2] for g in got if g[0] == "run-1"] == list(range(3, 12))
    assert [g[2] for g in got if g[0] == "run-2"] == list(range(12, 21))


def test_restart_logs_each_issue_once(spark, source, scratch):
    out = refresh.refresh_restart(spark, source, root=scratch)
    assert sorted(r["Seq"] for r in out.collect()) == list(range(1, 10))
    layout = refresh.RefreshLayout(scratch)
    st = fb.stage(read_football(spark, source))
    cleaned = fb.clean(st).by_table()
    for table in fb.TABLE_ORDER:
        assert layout.target(table).read(spark).count() == cleaned[table].count()


def test_failed_table_does_not_stop_later_tables(spark, scratch):
    good = spark.range(3)
    bad = spark.range(3).select(F.raise_error(F.lit("made-up load failure")).alias("id"))
    results = refresh_tables(spark, {"A": good, "B": bad, "C": good}, scratch)
    assert [(r.table_name, r.success, r.actual) for r in results] == [
        ("A", True, 3), ("B", False, 0), ("C", True, 3)]
    assert "made-up load failure" in results[1].error
    assert run_status(results) == "PARTIAL SUCCESS"
    assert run_status([]) == "PARTIAL SUCCESS"


def test_reconciliation_counts_written_rows(spark, scratch):
    result = refresh_table(spark, spark.range(10), f"{scratch}/t", "t")
    assert (result.expected, result.actual, result.success, result.error) == (10, 10, True, None)


def test_unparseable_contract_fails_before_any_write(spark, tmp_path, scratch):
    # A made-up junk contract date.
    bad = [p if p[0] != 12 else p[:4] + ("31/12/2026",) + p[5:] for p in golden.PLAYERS]
    src = golden.write_golden(spark, str(tmp_path), players=bad)
    layout = refresh.RefreshLayout(scratch)
    st = fb.stage(read_football(spark, src))
    with pytest.raises(Exception, match="unparseable ContractUntil"):
        refresh.run_refresh(spark, st, layout, "run-1")
    assert not os.path.exists(f"{scratch}/targets")
    assert not os.path.exists(layout.issue_log)


def test_view_follows_reloaded_targets(spark, source, scratch):
    layout = refresh.RefreshLayout(scratch)
    st = fb.stage(read_football(spark, source))
    refresh.run_refresh(spark, st, layout, "run-1", view_clock=golden.AS_OF)
    assert spark.table(refresh.VIEW_NAME).count() == 4
    players = layout.target(fb.PLAYERS)
    assert refresh_table(spark, players.read(spark).filter("PlayerID <> 12"), players, "Players").success
    assert spark.table(refresh.VIEW_NAME).count() == 3


def test_summary_counts_orphan_rows_per_target(spark, source, scratch):
    df = refresh.refresh_end_to_end(spark, source, root=scratch)
    got = {r["table_name"]: (r["expected"], r["actual"], r["orphans"], r["run_status"])
           for r in df.collect()}
    assert got == {"Teams": (5, 5, 0, "SUCCESS"), "Players": (4, 4, 0, "SUCCESS"),
                   "Matches": (4, 4, 0, "SUCCESS"), "PlayerStats": (10, 10, 2, "SUCCESS"),
                   "PlayerTransfers": (5, 5, 1, "SUCCESS")}


def test_catalog_target_round_trip(spark):
    spark.sql("DROP VIEW IF EXISTS linesman_catalog_probe")
    target = Target("catalog", "linesman_catalog_probe")
    first = refresh_table(spark, spark.range(7), target, "probe")
    second = refresh_table(spark, spark.range(4), target, "probe")
    assert (first.actual, second.expected, second.actual, second.success) == (7, 4, 4, True)
    spark.sql("DROP VIEW linesman_catalog_probe")


def test_type_violations(spark):
    from linesman.operators.rules import type_violations

    # Made-up text cells, one of them junk.
    df = spark.createDataFrame([("12", "2024-01-01"), ("1O", None), (None, "2024-02-30")],
                               "a string, d string")
    got = {r["column_name"]: (r["non_null"], r["invalid"])
           for r in type_violations(df, {"a": "bigint", "d": "date"}).collect()}
    assert got == {"a": (2, 1), "d": (2, 1)}


def test_partitioned_target_prunes_on_read(spark, scratch):
    df = spark.range(20).selectExpr("id", "id % 4 AS part")
    result = refresh_table(spark, df, Target("parquet", f"{scratch}/p", partition_by=("part",)),
                           "p")
    assert (result.expected, result.actual) == (20, 20)
    plan = spark.read.parquet(f"{scratch}/p").filter("part = 1")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan


def test_failed_log_append_does_not_stop_the_load(spark, source, scratch):
    layout = refresh.RefreshLayout(scratch)
    # Made-up obstruction: a plain file where the issue log folder should be.
    with open(layout.issue_log, "w") as f:
        f.write("not a table")
    st = fb.stage(read_football(spark, source))
    report = refresh.run_refresh(spark, st, layout, "run-1")
    assert report.log_error
    assert all(r.success for r in report.loads)


@pytest.mark.parametrize("kind", ["catalog", "parquet"])
def test_a_broken_load_keeps_the_former_rows(spark, scratch, kind):
    target = Target(kind, "linesman_broken_load" if kind == "catalog" else f"{scratch}/t", folder=f"{scratch}/v")
    # A made-up fault after most rows were written.
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 990, F.col("id")).otherwise(
        F.raise_error(F.lit("made-up load failure")).cast("long")).alias("id"))
    assert not refresh_table(spark, broken, target, "t").success
    for rows in (7, 5, 3):
        assert refresh_table(spark, spark.range(rows), target, "t").actual == rows
        reader = target.read(spark)
        failed = refresh_table(spark, broken, target, "t")
        assert (failed.expected, failed.actual, failed.success) == (1000, 0, False)
        assert reader.count() == target.read(spark).count() == rows
    if kind == "catalog":
        spark.sql("DROP VIEW linesman_broken_load")
