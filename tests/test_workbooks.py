"""Reading .xlsx workbooks: shared and inline strings, numbers, blank cells,
row numbers.  The workbook content is made up for the test."""

from __future__ import annotations

import os
import zipfile

from panelframe.plans.observations import SHEET_CELLS, workbook_ingest
from panelframe.sources.workbooks import parse_first_sheet, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, rows: list[list]) -> None:
    """A minimal workbook: text in row 1 as shared strings, other text as
    inline strings, numbers as numbers, None as no cell at all."""
    shared = [str(v) for v in rows[0]]
    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if r == 1:
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(str(v))}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    workbook = f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="Tabelle1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{RELS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_parse_keeps_blanks_and_row_numbers(scratch_dir):
    path = os.path.join(scratch_dir, "a.xlsx")
    write_xlsx(path, [["Pseudo", "Time", "p1"], ["PS01-000001", "postOP", None], [None, "D02", 1], [None, None, "N"]])
    rows = parse_first_sheet(open(path, "rb").read(), max_columns=3)
    assert rows[1] == (2, ["PS01-000001", "postOP", None])
    assert rows[2] == (3, [None, "D02", "1"])
    assert rows[3] == (4, [None, None, "N"])


def test_read_workbooks_as_sheet_rows(spark, scratch_dir):
    header = SHEET_CELLS
    first = ["R1", "PS01-000001", "postOP"] + [0] * 15 + [1, 1, 0, 0, 0, 2, None, 0]
    second = [None, None, "D02"] + [None] * 15 + [0, 0, 0, 0, 0, 0, "N", " 1"]
    write_xlsx(os.path.join(scratch_dir, "PS01-000001_20180102.xlsx"), [header, first, second])
    write_xlsx(os.path.join(scratch_dir, "PS02-000002_20180103.xlsx"), [header, second])
    df = read_workbooks(spark, scratch_dir, SHEET_CELLS)
    assert df.columns == ["source_file", "row_no", "file_modified", *SHEET_CELLS]
    rows = {(r.source_file, r.row_no): r for r in df.collect()}
    assert len(rows) == 3
    r = rows[("PS01-000001_20180102.xlsx", 2)]
    assert (r.Pseudo, r.Time, r.p1, r.kuss, r.faces) == ("PS01-000001", "postOP", "0", "2", None)
    assert rows[("PS02-000002_20180103.xlsx", 2)].interv == " 1"
    assert workbook_ingest(df).count() == 3
