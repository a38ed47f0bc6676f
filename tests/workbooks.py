"""Build weekly-form workbooks and zip archives in memory for the tests.

Only the parts a spreadsheet program needs to open the file are written.  All
names, places and dates in the tests that use this are made up.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(cells: dict[tuple[int, int], object], date1904: bool = False, inline: bool = False) -> bytes:
    """A one-sheet ``.xlsx``: ``cells`` maps (row, col) to text or a number."""
    shared: list[str] = []
    rows: dict[int, list[str]] = {}
    for (r, c), value in sorted(cells.items()):
        ref = f"{_col(c)}{r}"
        if isinstance(value, (int, float)):
            xml = f'<c r="{ref}"><v>{value}</v></c>'
        elif inline:
            xml = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        else:
            shared.append(value)
            xml = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        rows.setdefault(r, []).append(xml)
    sheet_rows = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "_rels/.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"/>',
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets><sheet name="Week" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId7" Type="worksheet" Target="worksheets/week.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<?xml version="1.0"?><sst xmlns="{MAIN}">{sst}</sst>',
        "xl/worksheets/week.xml": f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def form(venue, date, game_on, winner, roster, **kw) -> bytes:
    """A weekly form: header cells B1, D1, B2, G2 and roster rows from row 4."""
    cells: dict[tuple[int, int], object] = {(1, 1): "Host", (1, 3): "Date", (2, 1): "Game on?", (2, 6): "Big cash"}
    for key, value in {(1, 2): venue, (1, 4): date, (2, 2): game_on, (2, 7): winner}.items():
        if value is not None:
            cells[key] = value
    cells.update({(3, 1): "Player", (3, 2): "Attending", (3, 3): "Eating"})
    for i, line in enumerate(roster):
        for j, value in enumerate(line):
            if value is not None:
                cells[(4 + i, 1 + j)] = value
    return workbook(cells, **kw)


def archive(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()
