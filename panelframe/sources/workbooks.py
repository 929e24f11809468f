"""Per-surgery workbooks (.xlsx) read as a distributed job.

Each file is one record of Spark's ``binaryFile`` source; ``mapInPandas``
parses it in the executor with ``zipfile`` and ``xml.etree`` (an .xlsx is a
zip of XML parts) and emits one row per spreadsheet row of the first sheet,
every cell as text.  Blank cells stay null and row numbers are kept, because
in these workbooks blank means 0 and row order means time.  The output has
the columns of ``sheet_rows``: source_file, row_no, file_modified, then the
declared sheet columns.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """0-based index of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rel_id = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def parse_first_sheet(content: bytes, max_columns: int = 26) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) for every row of the first sheet, columns
    A.. up to ``max_columns``; missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN_NS}si")]
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{MAIN_NS}row"):
        number = int(row.get("r"))
        cells: list[str | None] = [None] * max_columns
        for pos, cell in enumerate(row.iter(f"{MAIN_NS}c")):
            ref = cell.get("r")
            m = _CELL_REF.match(ref) if ref else None
            idx = column_index(m.group(1)) if m else pos
            if idx >= max_columns:
                continue
            kind = cell.get("t")
            if kind == "inlineStr":
                value = _text(cell)
            else:
                v = cell.find(f"{MAIN_NS}v")
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "b" and value is not None:
                    value = "TRUE" if value == "1" else "FALSE"
            cells[idx] = value
        rows.append((number, cells))
    return rows


def _parser(columns: Sequence[str], max_columns: int):
    names = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
                rows = parse_first_sheet(bytes(content), max_columns)
                if not rows:
                    continue
                header_row, header = rows[0]
                position = {h: i for i, h in enumerate(header) if h is not None}
                name = os.path.basename(path)
                for number, cells in rows[1:]:
                    record = {"source_file": name, "row_no": number, "file_modified": modified}
                    for col in names:
                        i = position.get(col)
                        record[col] = cells[i] if i is not None else None
                    out.append(record)
            yield pd.DataFrame(out, columns=["source_file", "row_no", "file_modified", *names])

    return parse


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.xlsx", max_columns: int = 26) -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder`` matching
    ``glob``; cells are text under the declared ``columns`` (matched to the
    header row), with the file name, row number and modification time."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    schema = "source_file string, row_no int, file_modified timestamp_ntz, " + ", ".join(f"`{c}` string" for c in columns)
    return files.select("path", "modificationTime", "content").mapInPandas(_parser(columns, max_columns), schema)
