"""Import of archived stat rows from Excel workbooks, without losing a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.sinks.files import staged
from linesman.sources.workbooks import INTEGER, non_empty, read_columns, typed

SHEET = "PlayerStats"
INTEGERS = {"PlayerID": "bigint", "MatchID": "bigint", "Goals": "int", "Assists": "int",
            "YellowCards": "int", "RedCards": "int", "MinutesPlayed": "int"}
#: A day, and a time of day with up to six digits after the second.
MOMENT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def _or_fail(name: str) -> Column:
    cell, value = F.col(name), F.col(f"typed_{name}")
    return F.when(value.isNull() & non_empty(cell), F.raise_error(F.concat(
        F.lit(f"unreadable {name} in "), "SourceFile", F.lit(", row "), F.col("RowNumber").cast("string"),
        F.lit(": "), cell))).otherwise(value).alias(name)


def import_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the ``PlayerStats`` sheets of all workbooks below ``folder``.

    Columns are found by their header.  An empty cell, or a column that a workbook lacks,
    gives null; other columns are ignored.  A cell that does not fit its column's type
    fails the job and is named, since an archive holds the only copy of its rows.  Sheets
    may be as long as the format allows: they are decoded in small batches, and the typed
    rows are written to the shared folder once, so no task holds a sheet.
    """
    cells = read_columns(spark, folder, SHEET, [*INTEGERS, "RecordedAt"])
    moment = F.trim("RecordedAt")
    values = cells.withColumns({
        **{f"typed_{name}": typed(F.col(name), INTEGER, kind) for name, kind in INTEGERS.items()},
        "typed_RecordedAt": F.when(moment.rlike(MOMENT_TEXT), moment.try_cast("timestamp_ntz"))})
    return staged(values.select(*[_or_fail(name) for name in (*INTEGERS, "RecordedAt")]), "stat-archive")
