"""Workbook deliveries: header binding, cell typing, checks and ``.xlsx`` decoding.

A workbook arrives as sheet rows: ``(SourceFile, SheetName, RowNumber,
Cells)`` where row 1 holds the column names and ``Cells`` the cell texts in
sheet order.  Column order differs between files, so every column is bound
by its header name, never by position.  Typing is done with built-in
expressions on the JVM; only the optional ``.xlsx`` decoder runs Python, one
workbook per task, because a zip archive cannot be split.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.session import fresh_location
from linesman.sinks.files import overwrite_parquet
from linesman.sources.tables import SHEET_ROWS, read_table

SHEETS = ("Teams", "Players", "Matches", "PlayerStats", "PlayerTransfers")

INTEGER, DATE, TIMESTAMP, TEXT = "integer", "date", "timestamp", "text"

# Typed columns of the five sheets, in output order, with their cell type
# and Spark type.
COLUMNS = (
    ("TeamID", INTEGER, "bigint"), ("TeamName", TEXT, "string"), ("Country", TEXT, "string"),
    ("PlayerID", INTEGER, "bigint"), ("Name", TEXT, "string"), ("DateOfBirth", DATE, "date"),
    ("ContractUntil", TIMESTAMP, "timestamp_ntz"), ("MatchID", INTEGER, "bigint"),
    ("HomeTeamID", INTEGER, "bigint"), ("AwayTeamID", INTEGER, "bigint"),
    ("Goals", INTEGER, "int"), ("Assists", INTEGER, "int"), ("RedCards", INTEGER, "int"),
    ("MinutesPlayed", INTEGER, "int"), ("TransferID", INTEGER, "bigint"),
    ("FromTeamID", INTEGER, "bigint"), ("ToTeamID", INTEGER, "bigint"),
    ("TransferDate", DATE, "date"),
)

# Required headers per sheet (Assists is optional on PlayerStats).
REQUIRED = {
    "Teams": ("TeamID", "TeamName", "Country"),
    "Players": ("PlayerID", "Name", "TeamID", "DateOfBirth", "ContractUntil"),
    "Matches": ("MatchID", "HomeTeamID", "AwayTeamID"),
    "PlayerStats": ("PlayerID", "MatchID", "Goals", "RedCards", "MinutesPlayed"),
    "PlayerTransfers": ("TransferID", "PlayerID", "FromTeamID", "ToTeamID", "TransferDate"),
}
OPTIONAL = ("Assists",)

# \z, since $ also matches before a line break at the end.
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def non_empty(cell: Column) -> Column:
    """Not null and not blank once spaces are trimmed."""
    return cell.isNotNull() & (F.trim(cell) != F.lit(""))


def typed(cell: Column, kind: str, spark_type: str) -> Column:
    """The cell's value under the workbook typing rules; null if it does not fit.

    Integers are an optional minus sign and digits, optionally followed by
    '.' and zeros (``12`` or ``12.0``).  Dates are ``YYYY-MM-DD``, optionally
    followed by `` 00:00:00``; timestamps take the same forms, at midnight.
    Text is kept unchanged.
    """
    if kind == TEXT:
        return cell
    t = F.trim(cell)
    if kind == INTEGER:
        digits, number = F.regexp_extract(t, r"^(-?[0-9]+)", 1), t.try_cast(spark_type)
        # Most cells hold a number just as it is written here, and need no pattern.
        return F.when(number.cast("string") == t, number).when(t.rlike(INTEGER_TEXT), digits.try_cast(spark_type))
    day = F.when(t.rlike(DATE_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    return day if kind == DATE else day.cast("timestamp_ntz")


def bind_headers(sheet_rows: DataFrame) -> DataFrame:
    """Data rows (RowNumber >= 2) with their sheet's header row attached.

    The header side has one row per sheet; adaptive execution broadcasts it
    when it turns out small.  A sheet holds at most 1,048,576 rows (the
    spreadsheet format's limit), so no join key can gather more rows than
    that, however many workbooks arrive.
    """
    headers = (sheet_rows.filter(F.col("RowNumber") == 1)
               .select("SourceFile", "SheetName", F.col("Cells").alias("header")))
    data = sheet_rows.filter(F.col("RowNumber") >= 2)
    return data.join(headers, ["SourceFile", "SheetName"], "inner")


def raw_cell(name: str) -> Column:
    """The text in the column with this header; null if the sheet lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("Cells"), pos.cast("int")))


def _has_header(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def typed_rows(sheet_rows: DataFrame) -> DataFrame:
    """Every data row of the five sheets typed by header name, plus a rejection flag.

    ``bad_contract`` marks Players rows whose non-empty ContractUntil does
    not parse.
    """
    bound = bind_headers(sheet_rows).filter(F.col("SheetName").isin(*SHEETS))
    cols = [F.col("SourceFile"), F.col("SheetName"), F.col("RowNumber")]
    for name, kind, spark_type in COLUMNS:
        value = typed(raw_cell(name), kind, spark_type)
        if name == "Assists":
            value = F.when((F.col("SheetName") == "PlayerStats") & ~_has_header("Assists"),
                           F.lit(0)).otherwise(value)
        cols.append(value.cast(spark_type).alias(name))
    contract = raw_cell("ContractUntil")
    bad = ((F.col("SheetName") == "Players") & non_empty(contract)
           & typed(contract, TIMESTAMP, "timestamp_ntz").isNull())
    cols.append(bad.alias("bad_contract"))
    return bound.select(*cols)


def extract(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all accepted workbooks, and the rejected workbooks.

    A workbook whose Players sheet has a non-empty ContractUntil that does
    not parse is rejected whole.  Returns ``(rows, rejected)`` where
    ``rejected`` has ``SourceFile`` and ``reason``.
    """
    rows = typed_rows(sheet_rows)
    rejected = (rows.filter("bad_contract").groupBy("SourceFile")
                .agg(F.count(F.lit(1)).alias("bad_rows"))
                .select("SourceFile",
                        F.format_string("%d unparseable ContractUntil cells", "bad_rows")
                        .alias("reason")))
    accepted = (rows.join(rejected.select("SourceFile"), "SourceFile", "left_anti")
                .select("SourceFile", "SheetName", "RowNumber", *[c[0] for c in COLUMNS]))
    return accepted, rejected


def header_check(sheet_rows: DataFrame) -> DataFrame:
    """Per workbook and each of the five sheets: presence, missing and extra headers."""
    files = sheet_rows.select("SourceFile").distinct()
    expected = files.select("SourceFile", F.explode(F.array(*[F.lit(s) for s in SHEETS]))
                            .alias("SheetName"))
    stats = sheet_rows.filter(F.col("SheetName").isin(*SHEETS)).groupBy(
        "SourceFile", "SheetName").agg(
        F.max(F.when(F.col("RowNumber") == 1, F.col("Cells"))).alias("header"),
        F.count_if(F.col("RowNumber") == 1).alias("header_rows"),
        F.count_if(F.col("RowNumber") >= 2).alias("data_rows"))
    joined = expected.join(stats, ["SourceFile", "SheetName"], "left")
    required = F.col("SheetName")
    req_array = F.lit(None).cast("array<string>")
    for sheet, names in REQUIRED.items():
        req_array = F.when(required == sheet, F.array(*[F.lit(n) for n in names])).otherwise(req_array)
    known = F.array_union(req_array, F.array(*[F.lit(n) for n in OPTIONAL]))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    present = F.coalesce(F.col("header_rows"), F.lit(0)) > 0
    extras = F.filter(header, lambda x: x.isNotNull() & ~F.array_contains(known, x))
    return joined.select(
        "SourceFile", "SheetName", present.alias("present"),
        F.array_sort(F.array_except(req_array, header)).alias("missing_columns"),
        F.array_sort(F.array_distinct(extras)).alias("extra_columns"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"))


def type_check(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet and typed column: workbooks with it, non-empty and invalid cells."""
    kinds = {name: kind for name, kind, _ in COLUMNS}
    headers = (sheet_rows.filter(F.col("RowNumber") == 1)
               .select("SourceFile", "SheetName", F.explode(F.array_distinct("Cells")).alias("name"))
               .filter(F.col("name").isin(*kinds)))
    kind_of = F.lit(None).cast("string")
    for name, kind in kinds.items():
        kind_of = F.when(F.col("name") == name, F.lit(kind)).otherwise(kind_of)
    per_column = headers.groupBy("SheetName", F.col("name").alias("column_name")).agg(
        F.count_distinct("SourceFile").alias("files"))
    bound = bind_headers(sheet_rows)
    measures = []
    for i, (name, kind, spark_type) in enumerate(COLUMNS):
        raw = raw_cell(name)
        measures.append(F.count_if(non_empty(raw)).alias(f"n{i}"))
        bad = non_empty(raw) & typed(raw, kind, spark_type).isNull()
        measures.append((F.count_if(bad) if kind != TEXT else F.lit(0).cast("long")).alias(f"b{i}"))
    wide = bound.groupBy("SheetName").agg(*measures)
    stack = ", ".join(f"'{name}', n{i}, b{i}" for i, (name, _, _) in enumerate(COLUMNS))
    counts = wide.selectExpr("SheetName",
                             f"stack({len(COLUMNS)}, {stack}) as (column_name, non_empty, invalid)")
    kind_col = F.lit(None).cast("string")
    for name, kind in kinds.items():
        kind_col = F.when(F.col("column_name") == name, F.lit(kind)).otherwise(kind_col)
    return (per_column.join(counts, ["SheetName", "column_name"], "left")
            .select("SheetName", "column_name", kind_col.alias("expected_type"),
                    F.col("files").cast("long"),
                    F.coalesce("non_empty", F.lit(0)).cast("long").alias("non_empty"),
                    F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid")))


# ---------------------------------------------------------------------------
# .xlsx decoding

#: Sheet rows that an XML parser hands on together.
ROWS_TOGETHER = 10_000

SHEET_ROWS_SCHEMA = "SourceFile string, SheetName string, RowNumber int, Cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


#: Built-in number formats that show a date.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
#: Literal text, colours and escapes of a custom format, which may hold any letter.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.')


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for custom in root.iterfind("m:numFmts/m:numFmt", _NS):
        shown = _FORMAT_TEXT.sub("", custom.get("formatCode", "")).lower()
        change = dates.add if re.search("[ymdhs]", shown) else dates.discard
        change(int(custom.get("numFmtId")))
    return {i for i, style in enumerate(root.iterfind("m:cellXfs/m:xf", _NS))
            if int(style.get("numFmtId", 0)) in dates}


def _date_text(serial: str, from_1904: bool) -> str:
    """A day number as ``YYYY-MM-DD``, with the time of day if it has one."""
    days = float(serial)
    # Day 60 of the 1900 calendar is a 29 February that never was.
    start = (datetime(1904, 1, 1) if from_1904
             else datetime(1899, 12, 30) if days >= 60 else datetime(1899, 12, 31))
    moment = start + timedelta(seconds=round(days * 86400))
    return moment.strftime("%Y-%m-%d" if days == int(days) else "%Y-%m-%d %H:%M:%S")


def _cell_text(attributes: dict[str, str], text: str, shared: list[str], dates: set[int],
               from_1904: bool) -> str | None:
    kind = attributes.get("t", "n")
    if kind == "inlineStr":
        return text
    if not text:
        return None
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    if kind == "n" and dates and int(attributes.get("s", 0)) in dates:
        return _date_text(text, from_1904)
    return text


#: A row's number and, by column, each cell's attributes and text.
Row = tuple[int, dict[int, tuple[dict, str]]]


class _SheetParser:
    """Gathers the rows of a sheet while its XML streams by."""

    ROW, CELL, VALUE, TEXT = (f"{_NS['m']} {name}" for name in ("row", "c", "v", "t"))

    def __init__(self):
        self.rows: list[Row] = []
        self.number, self.column, self.cells = 0, -1, {}
        self.attributes, self.texts, self.reads = {}, [], False
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self.start
        self.parser.EndElementHandler = self.end
        self.parser.CharacterDataHandler = self.data

    def start(self, name: str, attributes: dict[str, str]) -> None:
        if name == self.CELL:
            place = attributes.get("r")  # without one, a cell follows the one before it
            self.column = _column_index(place.rstrip("0123456789")) if place else self.column + 1
            self.attributes, self.texts = attributes, []
        elif name == self.VALUE or name == self.TEXT:
            self.reads = (name == self.TEXT) == (self.attributes.get("t") == "inlineStr")
        elif name == self.ROW:
            self.number = int(attributes.get("r", self.number + 1))
            self.column, self.cells = -1, {}

    def end(self, name: str) -> None:
        self.reads = False
        if name == self.CELL:
            self.cells[self.column] = self.attributes, "".join(self.texts)
        elif name == self.ROW:
            self.rows.append((self.number, self.cells))

    def data(self, text: str) -> None:
        if self.reads:
            self.texts.append(text)


def _sheet_rows(archive: zipfile.ZipFile, path: str) -> Iterator[Row]:
    """The rows of a sheet; only those of one piece of its XML are held at a time."""
    sheet = _SheetParser()
    with archive.open(path) as part:
        while piece := part.read(1 << 16):
            sheet.parser.Parse(piece)
            yield from sheet.rows
            sheet.rows.clear()
        sheet.parser.Parse(b"", True)


def _elements(archive: zipfile.ZipFile, path: str, within: str, name: str) -> Iterator:
    """The ``name`` elements of a part, one at a time; each is forgotten after its use."""
    holder = None
    with archive.open(path) as part:
        for event, element in ElementTree.iterparse(part, events=("start", "end")):
            if event == "start":
                if element.tag == f"{{{_NS['m']}}}{within}":
                    holder = element
            elif element.tag == f"{{{_NS['m']}}}{name}":
                yield element
                if holder is not None:
                    holder.clear()


# Most sheets are written plainly: rows and cells have their places, a cell has one value or
# one text, and there are no entities or comments.  Arrow reads these several times as fast.
_PLAIN_START = re.compile(
    rb'(?:<\?xml version="1.0"(?: encoding="(?i:utf-8)")?(?: standalone="[a-z]+")?\?>\s*)?'
    rb'<worksheet (?:[^>]* )?xmlns="%s"[^>]*>[^!]*?<sheetData>' % re.escape(_NS["m"]).encode())
_PLAIN_ROW = r'^\s*<row r="(?P<number>[0-9]+)"(?:[^>]*[^>/])?>$'
_PLAIN_CELL = (r'^r="(?P<column>[A-Z]+)[0-9]+"(?P<attributes>(?: [a-z]+="[^"<]*")*)(?:/>|>(?:<v>(?P<value>[^<]*)</v>|'
               r'<is><t(?: xml:space="preserve")?>(?P<text>[^<]*)</t></is>)</c>)$')
_NOT_PLAIN = (b"&", b"\r", b"<!", b"<?")

#: Row numbers, and for each row the texts of its cells.
Rows = tuple[pa.Array, pa.Array]
#: The text that a cell shows, by its attributes and what is written in it.
Shown = Callable[[dict[str, str], str], str | None]


def _plain_rows(xml: bytes, shown: Shown) -> Rows | None:
    """Whole rows of a sheet; None if they are not written plainly."""
    if any(odd in xml for odd in _NOT_PLAIN):
        return None
    parts = pc.split_pattern(pa.array(xml.decode().split("</row>")[:-1], "string"), "<c ")
    starts, flat = parts.offsets.to_numpy(), parts.flatten()
    is_cell = np.ones(len(flat), bool)
    is_cell[starts[:-1]] = False
    heads = pc.extract_regex(flat.filter(pa.array(~is_cell)), _PLAIN_ROW)
    cells = pc.extract_regex(flat.filter(pa.array(is_cell)), _PLAIN_CELL)
    if heads.null_count or cells.null_count:
        return None
    column, attributes, value, text = cells.flatten()
    column, attributes = column.dictionary_encode(), attributes.dictionary_encode()
    texts = pc.if_else(pc.equal(value, ""), None, value)
    for i, written in enumerate(attributes.dictionary.to_pylist()):  # a sheet has few kinds of cells
        if not written:
            continue
        kind, chosen = dict(re.findall('([a-z]+)="([^"]*)"', written)), pc.equal(attributes.indices, i)
        if kind.get("t") == "inlineStr":
            texts = pc.if_else(chosen, text, texts)
        else:
            found = value.filter(chosen).dictionary_encode()
            known = pa.array([shown(kind, v) for v in found.dictionary.to_pylist()], "string")
            texts = pc.replace_with_mask(texts, chosen, known.take(found.indices))
    at = np.array([_column_index(c) for c in column.dictionary.to_pylist()], int)[column.indices.to_numpy()]
    row = np.repeat(np.arange(len(parts)), np.diff(starts) - 1)
    widths = np.zeros(len(parts), int)
    np.maximum.at(widths, row, at + 1)
    ends = np.concatenate([[0], np.cumsum(widths)])
    places = np.full(ends[-1], -1)
    places[ends[row] + at] = np.arange(len(row))
    return heads.field("number").cast("int32"), pa.ListArray.from_arrays(
        pa.array(ends, "int32"), texts.take(pa.array(places, "int64", mask=places < 0)))


def _plain_sheet(archive: zipfile.ZipFile, path: str, shown: Shown) -> Iterator[Rows | None]:
    """The rows of a sheet, piece by piece; None where they are no longer written plainly."""
    with archive.open(path) as part:
        left = part.read(1 << 18)
        start = _PLAIN_START.match(left)
        left = left[start.end():] if start else b""
        while start:
            end = left.rfind(b"</row>") + len(b"</row>")
            if end >= len(b"</row>"):
                rows = _plain_rows(left[:end], shown)
                if rows is None:
                    break
                yield rows
                left = left[end:]
            if left.lstrip().startswith(b"</sheetData>"):
                while part.read(1 << 18):  # to the end, where the archive's checksum is compared
                    pass
                return
            piece = part.read(1 << 18)
            if not piece:
                break
            left += piece
    yield None


def _sheet(archive: zipfile.ZipFile, path: str, shown: Shown) -> Iterator[Rows]:
    """The rows of a sheet; an XML parser reads those from the first odd piece on."""
    done = 0
    for rows in _plain_sheet(archive, path, shown):
        if rows is not None:
            done += len(rows[0])
            yield rows
            continue
        others = islice(_sheet_rows(archive, path), done, None)
        while some := list(islice(others, ROWS_TOGETHER)):
            texts = [{at: shown(*cell) for at, cell in cells.items()} for _, cells in some]
            yield pa.array([number for number, _ in some], "int32"), pa.array(
                [[cells.get(i) for i in range(max(cells, default=-1) + 1)] for cells in texts], pa.list_(pa.string()))


def decode_sheets(content: bytes, only: str | None = None) -> Iterator[tuple[str, Rows]]:
    """Sheet names and rows of one ``.xlsx`` archive: strings, numbers, dates, sparse cells.

    ``only`` names the one sheet to read, if not all.

    Sheets are read piece by piece, so memory holds the compressed file and its table of
    shared texts, however long the sheets are.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in _elements(z, "xl/sharedStrings.xml", "sst", "si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        dates = _date_styles(z)
        settings = book.find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}

        def shown(attributes: dict[str, str], text: str) -> str | None:
            return _cell_text(attributes, text, shared, dates, from_1904)
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            if only is not None and sheet.get("name") != only:
                continue
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            for rows in _sheet(z, path, shown):
                yield sheet.get("name"), rows


def decode_workbook(name: str, content: bytes) -> Iterator[tuple[str, str, int, list]]:
    """The sheet rows of one workbook, row by row."""
    for sheet, (numbers, cells) in decode_sheets(content):
        for number, texts in zip(numbers.to_pylist(), cells.to_pylist()):
            yield name, sheet, number, texts


def _below(path: str, folder: str) -> str:
    """The part of a file's path below ``folder``; the file's name if it lies elsewhere."""
    file, top = (re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", p) for p in (path, folder))
    top = top.rstrip("/") + "/"
    return file[len(top):] if file.startswith(top) else file.rsplit("/", 1)[-1]


def decoder(folder: str):
    """Decodes batches of files; each workbook is named by its path below ``folder``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = _below(path, folder)
                for sheet, (numbers, cells) in decode_sheets(bytes(content)):
                    yield pd.DataFrame({"SourceFile": name, "SheetName": sheet, "RowNumber": numbers.to_numpy(),
                                        "Cells": pd.Series(cells, dtype=pd.ArrowDtype(cells.type))})
    return run


def _workbook_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook under ``path``, decoded on the executors.

    Each file is read whole by the ``binaryFile`` source and decoded by one
    Python task; scale comes from the number of files, which Spark spreads
    over the cluster.
    """
    return _workbook_files(spark, path, glob).mapInPandas(decoder(path), SHEET_ROWS_SCHEMA)


def _column_texts(cells: pa.Array, at: int | None) -> pa.Array:
    """The texts in one column of a sheet's rows; null where a row is shorter."""
    starts = cells.offsets.to_numpy().astype("int64")
    if at is None:
        return pa.nulls(len(cells), "string")
    return cells.values.take(pa.array(starts[:-1] + at, mask=starts[:-1] + at >= starts[1:]))


def read_columns(spark: SparkSession, path: str, sheet: str, names: Sequence[str],
                 glob: str = "*.xlsx") -> DataFrame:
    """The texts below the given headers in one sheet of every workbook under ``path``.

    One row for each data row, with its ``SourceFile`` and ``RowNumber``; a column that a
    workbook lacks is null.  For long sheets, since no row is joined with its header.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                header = None
                for _, (numbers, cells) in decode_sheets(bytes(content), sheet):
                    if header is None:
                        if not len(numbers) or numbers[0].as_py() != 1:
                            break  # without a header, nothing tells what the cells are
                        header, numbers, cells = cells[0].as_py(), numbers[1:], cells[1:]
                    texts = {name: _column_texts(cells, header.index(name) if name in header else None)
                             for name in names}
                    yield pd.DataFrame({"SourceFile": _below(file, path), "RowNumber": numbers.to_numpy(), **{
                        name: pd.Series(found, dtype=pd.ArrowDtype(found.type)) for name, found in texts.items()}})
    return _workbook_files(spark, path, glob).mapInPandas(
        run, ", ".join(["SourceFile string", "RowNumber int", *[f"{name} string" for name in names]]))


def workbook_extract(spark: SparkSession, source: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of all accepted workbooks in the source's sheet rows.

    Rejected workbooks are written, with the reason, to ``quarantine``
    (default: a fresh folder below the shared root).
    """
    rows, rejected = extract(read_table(spark, source, SHEET_ROWS))
    overwrite_parquet(rejected, quarantine or fresh_location(spark, "rejected_workbooks"))
    return rows


def sheet_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Per workbook and sheet: presence, missing and extra headers, data rows."""
    return header_check(read_table(spark, source, SHEET_ROWS))


def workbook_type_check(spark: SparkSession, source: str) -> DataFrame:
    """Per sheet and typed column: workbooks with it, filled and invalid cells."""
    return type_check(read_table(spark, source, SHEET_ROWS))
