"""A refresh with a broken target, odd numbers and real spreadsheet dates."""

import io
import os
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from linesman.operators.graph import connected_components
from linesman.plans import cleaning, refresh
from linesman.plans import football as fb
from linesman.sinks.targets import Target
from linesman.sources.tables import QUALITY_ERRORS, read_football, read_table
from linesman.sources.workbooks import read_workbooks

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def test_refresh_reports_a_target_that_cannot_be_written(spark, scratch):
    st = fb.stage(read_football(spark, SOURCE))

    class Layout(refresh.RefreshLayout):
        def target(self, table):
            return Target("catalog", "no_database.Teams") if table == fb.TEAMS else super().target(table)

    report = refresh.run_refresh(spark, st, Layout(scratch), "run-1",
                                 read_table(spark, SOURCE, QUALITY_ERRORS))
    rows = report.summary.collect()
    assert len(rows) == 5 and sum(r["success"] for r in rows) == 4
    assert {r["run_status"] for r in rows} == {"PARTIAL SUCCESS"}
    assert report.orphans.count() == 8
    assert report.view_error


def test_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(spark.range(152), edges).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(151)} | {151: 151}


def workbook(value: str, settings: str) -> bytes:
    """A made-up workbook with one date-styled cell."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>'
                                      '<sheet name="Players" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" s="1"><v>{value}</v></c>'
                   f'<c r="B1"><v>{value}</v></c></row></sheetData></worksheet>')
    return out.getvalue()


def test_dates_and_equal_file_names(spark, tmp_path):
    for folder, value, settings in (("a", "46203", ""), ("b", "44741.5", '<workbookPr date1904="1"/>')):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.xlsx").write_bytes(workbook(value, settings))
    rows = {r["SourceFile"]: r["Cells"] for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert rows == {"a/x.xlsx": ["2026-06-30", "46203"],
                    "b/x.xlsx": ["2026-06-30 12:00:00", "44741.5"]}


def test_every_table_may_be_empty(spark):
    inputs = read_football(spark, SOURCE)
    for name in inputs.as_dict():
        field = {"player_stats": "stats", "player_transfers": "transfers"}.get(name, name)
        emptied = replace(inputs, **{field: getattr(inputs, field).limit(0)})
        counts = fb.stage_counts(fb.stage(emptied)).filter(F.col("table_name") == {
            "teams": fb.TEAMS, "players": fb.PLAYERS, "matches": fb.MATCHES,
            "player_stats": fb.PLAYER_STATS, "player_transfers": fb.PLAYER_TRANSFERS}[name]).first()
        assert (counts["rows_in"], counts["after_self"], counts["after_fk"], counts["flagged"]) == (0,) * 4


def test_unreadable_contract_fails_although_the_team_is_unknown(spark, scratch):
    inputs = read_football(spark, SOURCE).as_dict()
    junk = inputs["players"].limit(1).withColumns(
        {"PlayerID": F.lit(-5).cast("long"), "TeamID": F.lit(-5).cast("long"),
         "ContractUntil": F.lit("soon")})
    for name, df in inputs.items():
        df = df.unionByName(junk) if name == "players" else df
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(Exception, match="ContractUntil"):
        cleaning.clean_players(spark, scratch)
