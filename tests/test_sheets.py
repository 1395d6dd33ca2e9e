"""Workbook landing: a tiny made-up .xlsx and CSV decoded by the parallel reader."""

import io
import zipfile

import pytest

from registrar.sources import sheets

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Matric Number</t></si><si><t>Full-Name</t></si><si><t>N1</t></si><si><t> ada  bello </t></si></sst>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Level</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>100.0</v></c></row>
<row r="3"><c r="C3"><v>200</v></c></row>
</sheetData></worksheet>"""


def make_xlsx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
    return buf.getvalue()


def test_read_xlsx_rows_fills_sparse_cells():
    rows = sheets.read_xlsx_rows(make_xlsx())
    assert rows == [["Matric Number", "Full-Name", "Level"], ["N1", " ada  bello ", "100"], ["", "", "200"]]


def test_read_workbooks_in_parallel(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(make_xlsx())
    (tmp_path / "b.csv").write_text("Matric Number,Full-Name,Level\nN9,eve obi,300\n")
    (tmp_path / "c.csv").write_text("Name,Level\nx,100\n")
    df = sheets.read_workbooks(spark, str(tmp_path), ["matric_number", "full_name", "level"], hyphens=True, required="matric_number")
    got = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"], r["matric_number"], r["level"]) for r in df.collect())
    assert got == [("a.xlsx", 1, "N1", "100"), ("a.xlsx", 2, "", "200"), ("b.csv", 1, "N9", "300")]


def test_header_normalisation(spark):
    df = spark.createDataFrame([("x", "y")], "`Matric Number` string, `date-of birth` string")
    assert sheets.normalize_headers(df, hyphens=True).columns == ["matric_number", "date_of_birth"]
    clash = spark.createDataFrame([("x", "y")], "`A B` string, `a_b` string")
    with pytest.raises(ValueError):
        sheets.normalize_headers(clash)


def test_admission_lines_need_matric_number(spark):
    df = spark.createDataFrame([(1, "f", 16, None, "x")], "row_seq long, source_file string, run_session int, landed_ts timestamp_ntz, full_name string")
    with pytest.raises(sheets.MissingColumn):
        sheets.land_admission_lines(df)


def test_landing_twice_adds_nothing(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "f", 16, None, None, "N1", ""), (1, "f", 16, None, None, "N1", ""), (2, "f", 16, None, None, "", "x")],
        "row_seq long, source_file string, run_session int, exported_ts timestamp_ntz, landed_ts timestamp_ntz, "
        "student_number string, full_name string",
    )
    landed = sheets.land_registration_lines(df)
    target = str(tmp_path / "landed")
    sheets.append_new_lines(spark, landed, target)
    sheets.append_new_lines(spark, landed, target)
    out = spark.read.parquet(target).orderBy("row_seq").collect()
    assert [(r["row_seq"], r["student_number"], r["full_name"]) for r in out] == [(1, "N1", None), (2, None, "x")]
