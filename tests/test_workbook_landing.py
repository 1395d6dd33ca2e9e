"""Workbooks landed end to end. The sheets, names and numbers are made up for the test."""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from registrar.sources import sheets
from tests.test_sheets import RELS, WORKBOOK

STYLES = """<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/><numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/><numFmt numFmtId="166" formatCode="[Red]0"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>"""
HEADER = ["Matric Number", "Full-Name", "Faculty", "Department", "Date of-Birth"]


def workbook(rows, book=WORKBOOK):
    """A workbook whose cells are texts, or pairs of a number and its style."""

    def cell(place, value):
        if isinstance(value, str):
            return f'<c r="{place}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{place}" s="{value[1]}"><v>{value[0]}</v></c>'

    lines = "".join(f'<row r="{i}">{"".join(cell(f"{chr(65 + k)}{i}", v) for k, v in enumerate(row))}</row>' for i, row in enumerate(rows, 1))
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{lines}</sheetData></worksheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in (("workbook.xml", book), ("_rels/workbook.xml.rels", RELS), ("styles.xml", STYLES), ("worksheets/sheet1.xml", sheet)):
            z.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def test_date_cells_read_as_dates():
    cells = [(37014, 1), (37014.5, 2), (37014, 3), (37014, 4), (59, 1), (7, 0)]
    assert sheets.read_xlsx_rows(workbook([cells])) == [["2001-05-03 00:00:00", "2001-05-03 12:00:00", "37014", "37014", "1900-02-28 00:00:00", "7"]]
    other = WORKBOOK.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
    assert sheets.read_xlsx_rows(workbook([[(35552, 1)]], other)) == [["2001-05-03 00:00:00"]]


@pytest.fixture()
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()

    def save(name, rows, saved):
        (folder / name).write_bytes(workbook([HEADER, *rows]))
        os.utime(folder / name, (saved, saved))

    save("b [1].xlsx", [["N1", "ada bello", "Science", "Mathematics", (37014, 1)], ["N7", "", "", "", ""]], 1_000_000)
    save("a.xlsx", [["N1", "ada obi", "Science", "Mathematics", ""]], 2_000_000)
    return folder, save


def test_an_empty_inbox_is_reported(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(FileNotFoundError):
        sheets.land_workbooks(spark, f"{tmp_path}/inbox", f"{tmp_path}/store", "registration_rows", 16)
