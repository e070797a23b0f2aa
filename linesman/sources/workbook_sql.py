"""Reference SQL (DuckDB dialect) for the workbook jobs.

Written independently of the Spark expressions; the tests run it over the
``sheet_rows`` table and compare.  The per-column expressions are generated
from the column list in :mod:`linesman.sources.workbooks`.
"""

from __future__ import annotations

from linesman.sources.workbooks import COLUMNS, DATE, INTEGER, REQUIRED, SHEETS, TEXT

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE",
               "timestamp_ntz": "TIMESTAMP"}


def _raw(name: str) -> str:
    return (f"(CASE WHEN list_position(header, '{name}') > 0 "
            f"THEN Cells[list_position(header, '{name}')] END)")


def _typed(name: str, kind: str, spark_type: str) -> str:
    raw = _raw(name)
    if kind == TEXT:
        return raw
    t = f"trim({raw})"
    if kind == INTEGER:
        return (f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+(\\.0+)?$') THEN "
                f"TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS {_DUCK_TYPES[spark_type]}) END)")
    day = (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?$') "
           f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)")
    return day if kind == DATE else f"CAST({day} AS TIMESTAMP)"


_BOUND = """
WITH headers AS (SELECT SourceFile, SheetName, Cells AS header FROM sheet_rows WHERE RowNumber = 1),
bound AS (SELECT d.SourceFile, d.SheetName, d.RowNumber, d.Cells, h.header
          FROM sheet_rows d JOIN headers h USING (SourceFile, SheetName)
          WHERE d.RowNumber >= 2)
"""

_SHEET_LIST = ", ".join(f"'{s}'" for s in SHEETS)


def _extract_columns() -> str:
    cols = []
    for name, kind, spark_type in COLUMNS:
        value = _typed(name, kind, spark_type)
        if name == "Assists":
            value = (f"(CASE WHEN SheetName = 'PlayerStats' AND NOT list_contains(header, 'Assists') "
                     f"THEN 0 ELSE {value} END)")
        cols.append(f"CAST({value} AS {_DUCK_TYPES[spark_type]}) AS {name}")
    return ",\n       ".join(cols)


_CONTRACT_BAD = (f"(SheetName = 'Players' AND {_raw('ContractUntil')} IS NOT NULL "
                 f"AND trim({_raw('ContractUntil')}) <> '' "
                 f"AND {_typed('ContractUntil', 'timestamp', 'timestamp_ntz')} IS NULL)")

WORKBOOK_EXTRACT = _BOUND + f""",
rejected AS (SELECT DISTINCT SourceFile FROM bound WHERE {_CONTRACT_BAD})
SELECT SourceFile, SheetName, RowNumber,
       {_extract_columns()}
FROM bound
WHERE SheetName IN ({_SHEET_LIST}) AND SourceFile NOT IN (SELECT SourceFile FROM rejected)"""


def _required_case() -> str:
    parts = " ".join(
        f"WHEN '{s}' THEN [{', '.join(repr(n) for n in names)}]" for s, names in REQUIRED.items())
    return f"CASE s.SheetName {parts} END"


SHEET_HEADER_CHECK = f"""
WITH files AS (SELECT DISTINCT SourceFile FROM sheet_rows),
sheets AS (SELECT unnest([{_SHEET_LIST}]) AS SheetName),
expected AS (SELECT f.SourceFile, s.SheetName, {_required_case()} AS required
             FROM files f, sheets s),
stats AS (SELECT SourceFile, SheetName,
                 max(CASE WHEN RowNumber = 1 THEN Cells END) AS header,
                 count(*) FILTER (WHERE RowNumber = 1) AS header_rows,
                 count(*) FILTER (WHERE RowNumber >= 2) AS data_rows
          FROM sheet_rows GROUP BY SourceFile, SheetName)
SELECT e.SourceFile, e.SheetName, coalesce(st.header_rows, 0) > 0 AS present,
       list_sort(list_filter(e.required, lambda x: NOT list_contains(coalesce(st.header, []), x)))
         AS missing_columns,
       list_sort(list_distinct(list_filter(coalesce(st.header, []),
         lambda x: x IS NOT NULL AND NOT list_contains(e.required, x) AND x <> 'Assists')))
         AS extra_columns,
       CAST(coalesce(st.data_rows, 0) AS BIGINT) AS data_rows
FROM expected e LEFT JOIN stats st USING (SourceFile, SheetName)"""


def _type_check_rows() -> str:
    rows = []
    for name, kind, spark_type in COLUMNS:
        raw = _raw(name)
        filled = f"({raw} IS NOT NULL AND trim({raw}) <> '')"
        invalid = "0" if kind == TEXT else (
            f"count(*) FILTER (WHERE {filled} AND {_typed(name, kind, spark_type)} IS NULL)")
        rows.append(f"SELECT SheetName, '{name}' AS column_name, '{kind}' AS expected_type, "
                    f"count(*) FILTER (WHERE {filled}) AS non_empty, {invalid} AS invalid "
                    f"FROM bound GROUP BY SheetName")
    return "\nUNION ALL ".join(rows)


WORKBOOK_TYPE_CHECK = _BOUND + f""",
counts AS ({_type_check_rows()}),
kinds AS (SELECT DISTINCT column_name, expected_type FROM counts),
present AS (SELECT SheetName, unnest(list_distinct(header)) AS column_name, SourceFile
            FROM headers),
files AS (SELECT SheetName, column_name, count(DISTINCT SourceFile) AS files
          FROM present WHERE column_name IN (SELECT column_name FROM kinds)
          GROUP BY SheetName, column_name)
SELECT f.SheetName, f.column_name, k.expected_type, CAST(f.files AS BIGINT) AS files,
       CAST(coalesce(c.non_empty, 0) AS BIGINT) AS non_empty,
       CAST(coalesce(c.invalid, 0) AS BIGINT) AS invalid
FROM files f JOIN kinds k USING (column_name)
LEFT JOIN counts c USING (SheetName, column_name)"""
