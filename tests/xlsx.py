"""A minimal ``.xlsx`` writer for tests: one workbook per file, text cells.

Cells that look like plain numbers are written as numeric cells and the rest
as shared or inline strings, so the decoder's three cell kinds are exercised.
Missing cells are left out, as spreadsheet programs do.
"""

from __future__ import annotations

import re
import zipfile
from xml.sax.saxutils import escape

NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="xml" ContentType="application/xml"/>
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
</Types>"""
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: dict[str, list[tuple[int, list]]]) -> None:
    shared: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for n, (name, rows) in enumerate(sheets.items()):
        out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
        for row_number, cells in rows:
            out.append(f'<row r="{row_number}">')
            for i, text in enumerate(cells):
                ref = f"{_col(i)}{row_number}"
                if text is None:
                    continue
                if NUMBER.match(text) and not text.startswith("0") or text == "0":
                    out.append(f'<c r="{ref}"><v>{text}</v></c>')
                elif n % 2 == 0:
                    if text not in index:
                        index[text] = len(shared)
                        shared.append(text)
                    out.append(f'<c r="{ref}" t="s"><v>{index[text]}</v></c>')
                else:
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                               f'{escape(text)}</t></is></c>')
            out.append("</row>")
        out.append("</sheetData></worksheet>")
        sheet_xml.append((name, "".join(out)))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("_rels/.rels", "<Relationships/>")
        book = [f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>']
        rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
        for n, (name, xml) in enumerate(sheet_xml, start=1):
            book.append(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>')
            rels.append(f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml" '
                        f'Type="{REL}/worksheet"/>')
            z.writestr(f"xl/worksheets/sheet{n}.xml", xml)
        z.writestr("xl/workbook.xml", "".join(book) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels) + "</Relationships>")
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
