"""Workbook typing, checks and the .xlsx decoder."""

import collections
import datetime as dt
import io
import zipfile

import pytest

from linesman.sources import workbook_sql, workbooks
from tests.compare import assert_same, data_dir, normalized
from tests.xlsx import MAIN, write_xlsx

CASES = [
    (workbooks.workbook_extract, workbook_sql.WORKBOOK_EXTRACT),
    (workbooks.sheet_header_check, workbook_sql.SHEET_HEADER_CHECK),
    (workbooks.workbook_type_check, workbook_sql.WORKBOOK_TYPE_CHECK),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    source = data_dir(tables)
    assert_same(job(spark, source), sql, source)


SCHEMA = "SourceFile string, SheetName string, RowNumber int, Cells array<string>"


def sheet_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_typing_rules(spark):
    # Made-up delivery: numbers as 12 and 12.0, dates with and without time, junk.
    rows = [
        ("a.xlsx", "PlayerStats", 1, ["MatchID", "PlayerID", "Goals", "RedCards", "MinutesPlayed"]),
        ("a.xlsx", "PlayerStats", 2, ["7", " 8.0 ", "1O", "-1", None]),
        ("a.xlsx", "PlayerStats", 3, ["9", "10", "2.5", "#REF!", " "]),
        ("a.xlsx", "Players", 1, ["Name", "PlayerID", "ContractUntil", "DateOfBirth"]),
        ("a.xlsx", "Players", 2, ["  Ann ", "8", "2026-06-30 00:00:00", "2000-02-30"]),
    ]
    out = {(r["SheetName"], r["RowNumber"]): r for r in
           workbooks.extract(sheet_rows(spark, rows))[0].collect()}
    first = out[("PlayerStats", 2)]
    assert (first["MatchID"], first["PlayerID"], first["Goals"], first["RedCards"],
            first["MinutesPlayed"], first["Assists"]) == (7, 8, None, -1, None, 0)
    second = out[("PlayerStats", 3)]
    assert (second["Goals"], second["RedCards"], second["MinutesPlayed"]) == (None, None, None)
    player = out[("Players", 2)]
    assert player["Name"] == "  Ann "
    assert player["ContractUntil"] == dt.datetime(2026, 6, 30)
    assert player["DateOfBirth"] is None


def test_bad_contract_rejects_whole_workbook(spark):
    rows = [
        ("good.xlsx", "Teams", 1, ["TeamID"]), ("good.xlsx", "Teams", 2, ["1"]),
        ("bad.xlsx", "Teams", 1, ["TeamID"]), ("bad.xlsx", "Teams", 2, ["2"]),
        ("bad.xlsx", "Players", 1, ["PlayerID", "ContractUntil"]),
        ("bad.xlsx", "Players", 2, ["5", "TBD"]),
        ("bad.xlsx", "Players", 3, ["6", " "]),
    ]
    accepted, rejected = workbooks.extract(sheet_rows(spark, rows))
    assert [r["SourceFile"] for r in accepted.collect()] == ["good.xlsx"]
    assert [r["SourceFile"] for r in rejected.collect()] == ["bad.xlsx"]


def test_xlsx_round_trip_equals_sheet_rows(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('sf0.1')}/sheet_rows.parquet")
    by_file = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in source.collect():
        by_file[r["SourceFile"]][r["SheetName"]].append((r["RowNumber"], list(r["Cells"])))
    for name, sheets in by_file.items():
        write_xlsx(str(tmp_path / name), {s: sorted(rows) for s, rows in sheets.items()})
    decoded = workbooks.read_workbooks(spark, str(tmp_path))
    want = workbooks.extract(source)[0]
    got = workbooks.extract(decoded)[0]
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())
    assert decoded.select("SourceFile").distinct().count() == len(by_file)


def test_line_breaks_do_not_fit_numbers_and_dates(spark):
    # Made-up cells that end in a line break.
    rows = [("a.xlsx", "Players", 1, ["PlayerID", "DateOfBirth"]),
            ("a.xlsx", "Players", 2, ["12\n", "2000-01-01\n"])]
    row = workbooks.extract(sheet_rows(spark, rows))[0].first()
    assert (row["PlayerID"], row["DateOfBirth"]) == (None, None)


def sheet_xml(*rows: str) -> bytes:
    """A made-up workbook with one sheet and two shared texts."""
    out = io.BytesIO()
    write_xlsx(out, {"Teams": [(1, ["Paris", "Lyon"])]})
    changed = io.BytesIO()
    with zipfile.ZipFile(out) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name) if "sheet1" not in name else
                         f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return changed.getvalue()


PLAIN = ['<row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t></t></is></c></row>',
         '<row r="2" spans="1:2"><c r="B2" s="1"/></row>', '<row r="4"></row>',
         '<row r="5"><c r="AA5" t="b"><v>1</v></c><c r="B5"><v>7.0</v></c></row>']
TEXTS = [(1, ["Lyon", None, ""]), (2, [None, None]), (4, []), (5, [None, "7.0"] + [None] * 24 + ["TRUE"])]


def test_plain_sheets_need_no_xml_parser(monkeypatch):
    monkeypatch.setattr(workbooks, "_SheetParser", None)
    rows = list(workbooks.decode_workbook("x", sheet_xml(*PLAIN)))
    assert rows == [("x", "Teams", number, texts) for number, texts in TEXTS]


@pytest.mark.parametrize("odd, texts", [
    ('<row r="6"><c r="A6" t="inlineStr"><is><t>A &amp; B</t></is></c></row>', ["A & B"]),
    ('<row r="6"><!-- <c r="B6"/> --><c r="A6"><f>1+1</f><v>2</v></c></row>', ["2"]),
    ("<row r='6'><c t='s' r='A6'><v>0</v></c></row>", ["Paris"]), ('<row r="6"/>', []),
    ('<row><c t="inlineStr"><is><r><t>A</t></r><r><t>B</t></r></is></c></row>', ["AB"])])
def test_odd_rows_are_read_as_well(odd, texts):
    for before in (PLAIN, PLAIN + [f'<row r="5"><c r="A5"><v>{i}</v></c></row>' for i in range(9000)]):
        rows = list(workbooks.decode_workbook("x", sheet_xml(*before, odd)))
        assert len(rows) == len(before) + 1 and rows[-1] == ("x", "Teams", 6, texts)
        assert rows[:4] == [("x", "Teams", number, shown) for number, shown in TEXTS]
