"""Import of archived stat rows from workbooks."""

import datetime as dt
import re
import zipfile

import pytest

from linesman.sources.stat_archive import import_stats
from linesman.sources.workbooks import decode_workbook
from tests.xlsx import write_xlsx

HEADER = ["PlayerID", "MatchID", "Goals", "Assists", "YellowCards", "RedCards", "MinutesPlayed", "RecordedAt"]


def test_columns_are_found_by_header(spark, tmp_path):
    full = ["4100000007", "5000000001", "2", None, "0", "1", "90", "2024-05-01 18:03:04.000005"]
    write_xlsx(str(tmp_path / "a.xlsx"), {"PlayerStats": [(1, HEADER), (2, full), (3, full), (4, [None] * 8)]})
    write_xlsx(str(tmp_path / "b.xlsx"), {
        "PlayerStats": [(1, ["Notes", "Goals", "PlayerID"]), (2, ["late", None, "7"])], "Teams": [(1, ["TeamID"]), (2, ["3"])]})
    got = [tuple(r) for r in import_stats(spark, str(tmp_path)).collect()]
    row = (4100000007, 5000000001, 2, None, 0, 1, 90, dt.datetime(2024, 5, 1, 18, 3, 4, 5))
    assert sorted(got, key=repr) == sorted([row, row, (None,) * 8, (7,) + (None,) * 7], key=repr)


@pytest.mark.parametrize("column, cell", [("Goals", "two"), ("RecordedAt", "yesterday"), ("RecordedAt", "2024-02-30")])
def test_unreadable_cells_are_named(spark, tmp_path, column, cell):
    write_xlsx(str(tmp_path / "a.xlsx"), {"PlayerStats": [(1, ["PlayerID", column]), (2, ["1", cell])]})
    with pytest.raises(Exception, match=f"unreadable {column} in a.xlsx, row 2"):
        import_stats(spark, str(tmp_path)).collect()


def test_cells_without_a_place_follow_each_other(tmp_path):
    path = tmp_path / "a.xlsx"
    write_xlsx(str(path), {"PlayerStats": [(1, ["PlayerID", "Goals"]), (2, ["7", "2"])]})
    with zipfile.ZipFile(path) as whole, zipfile.ZipFile(tmp_path / "b.xlsx", "w") as bare:
        for name in whole.namelist():
            text = whole.read(name).decode()
            bare.writestr(name, re.sub(r'(<(?:c|row))\b([^>]*?) r="[A-Z0-9]+"', r"\1\2", text))
    rows = [list(decode_workbook("x", (tmp_path / name).read_bytes())) for name in ("a.xlsx", "b.xlsx")]
    assert rows[0] == rows[1] == [("x", "PlayerStats", 1, ["PlayerID", "Goals"]), ("x", "PlayerStats", 2, ["7", "2"])]
