"""From Excel workbooks to the published view."""

import collections
import os

from pyspark.sql import functions as F

from linesman.plans import football as fb
from linesman.plans import reference_sql, refresh
from linesman.plans.workbook_refresh import refresh_from_workbooks
from linesman.sources import workbooks
from tests.compare import assert_same, data_dir
from tests.xlsx import write_xlsx

TABLES = {fb.TEAMS: "teams", fb.PLAYERS: "players", fb.MATCHES: "matches",
          fb.PLAYER_STATS: "player_stats", fb.PLAYER_TRANSFERS: "player_transfers"}


def write_folder(source, folder):
    by_file = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in source.collect():
        by_file[r["SourceFile"]][r["SheetName"]].append((r["RowNumber"], list(r["Cells"])))
    for i, (name, sheets) in enumerate(by_file.items()):
        os.makedirs(f"{folder}/{i % 2}", exist_ok=True)
        write_xlsx(f"{folder}/{i % 2}/{name}", {s: sorted(rows) for s, rows in sheets.items()})
    return {name: f"{i % 2}/{name}" for i, name in enumerate(by_file)}


def test_view_over_workbooks_equals_reference_sql(spark, tmp_path, scratch):
    source = spark.read.parquet(f"{data_dir('sf0.1')}/sheet_rows.parquet")
    names = write_folder(source, str(tmp_path))
    layout = refresh.RefreshLayout(scratch)
    for _ in range(2):
        done = refresh_from_workbooks(spark, str(tmp_path), layout, "run-1", fb.PINNED_AS_OF)
        assert all(r.success for r in done.report.loads)
        assert not done.report.log_error and not done.report.view_error
    # The same tables as typed files, with plain row numbers.
    accepted, rejected = workbooks.extract(source)
    assert {names[r["SourceFile"]] for r in rejected.collect()} == {
        r["SourceFile"] for r in done.rejected.collect()}
    rows = accepted.toPandas()
    rows["SourceFile"] = rows["SourceFile"].map(names)
    rows = rows.sort_values(["SourceFile", "RowNumber"])
    numbers = {key: i for i, key in enumerate(zip(rows["SourceFile"], rows["SheetName"], rows["RowNumber"]))}
    number = F.udf(lambda f, s, r: numbers[names[f], s, r], "long")("SourceFile", "SheetName", "RowNumber")
    plain = str(tmp_path / "typed")
    for sheet, table in TABLES.items():
        part = accepted.filter(F.col("SheetName") == sheet).withColumn("_row", number)
        part = part.withColumn("ContractUntil", F.col("ContractUntil").cast("string"))
        typed = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").schema
        part = part.withColumns({f.name: F.lit(None).cast(f.dataType) for f in typed if f.name not in part.columns})
        part.coalesce(1).write.parquet(f"{plain}/{table}")
        [file] = [f for f in os.listdir(f"{plain}/{table}") if f.endswith(".parquet")]
        os.link(f"{plain}/{table}/{file}", f"{plain}/{table}.parquet")
    view = spark.table(refresh.VIEW_NAME)
    assert assert_same(view, reference_sql.ORACLES["player_profile"], plain) > 0
    assert view.count() == spark.table("Players").count()


def test_all_workbooks_rejected(spark, tmp_path, scratch):
    # A made-up workbook with a junk contract end.
    write_xlsx(str(tmp_path / "a.xlsx"), {
        "Teams": [(1, ["TeamID", "TeamName", "Country"]), (2, ["1", "A", "France"])],
        "Players": [(1, ["PlayerID", "Name", "TeamID", "DateOfBirth", "ContractUntil"]),
                    (2, ["5", "Ann", "1", "2000-01-01", "soon"])]})
    done = refresh_from_workbooks(spark, str(tmp_path), refresh.RefreshLayout(scratch), "r", fb.PINNED_AS_OF)
    assert [r["SourceFile"] for r in done.rejected.collect()] == ["a.xlsx"]
    assert spark.table(refresh.VIEW_NAME).count() == 0 and spark.table("Teams").count() == 0


def test_long_sheets_are_read_in_batches(monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_TOGETHER", 100)
    import io
    import tracemalloc

    import pandas as pd
    out = io.BytesIO()
    write_xlsx(out, {"PlayerStats": [(i, [str(i), "90"]) for i in range(1, 60_001)]})
    files = pd.DataFrame({"path": ["/in/x.xlsx"], "content": [out.getvalue()]})
    tracemalloc.start()
    rows = sum(len(batch) for batch in workbooks.decoder("/in")(iter([files])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 60_000 and peak < 5_000_000
