"""Landing registration and admissions workbooks as typed Parquet tables.

Workbooks are read with ``binaryFile`` so each file is a row; a
``mapInPandas`` task decodes its files (an .xlsx file is a zip of XML parts)
into one row per sheet line, so many workbooks decode in parallel and no
file passes through the driver. Every cell is text. Header names are
normalised, empty cells become NULL, and each line keeps its file name and
row number, from which ``row_seq`` is built.

Landing appends only lines whose ``row_seq`` is not stored yet, so landing the
same files again adds nothing.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar import schemas
from registrar.functions.text import empty_to_null
from registrar.operators.ordering import one_row_per

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Distance between the row_seq values of two files' first lines; no file has that many lines.
ROW_SEQ_FILE_STRIDE = 1 << 40


class MissingColumn(ValueError):
    """A workbook lacks a required column."""


def normalize_header(name: str, hyphens: bool = False) -> str:
    """Trim, turn each inner space (and optionally '-') into '_', lower-case."""
    out = name.strip().replace(" ", "_")
    if hyphens:
        out = out.replace("-", "_")
    return out.lower()


def normalize_headers(df: DataFrame, hyphens: bool = False) -> DataFrame:
    """Rename every column with ``normalize_header``; two columns may not collide."""
    names = [normalize_header(c, hyphens) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"header names collide after normalising: {names}")
    return df.toDF(*names)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Numbers of the cell styles that show a date: built-in ones, and own formats with a day, month or year in them."""
    shown = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode")) for f in styles.findall("m:numFmts/m:numFmt", _NS)}
    dates = {*range(14, 18), 22, *range(27, 37), *range(50, 59)} - shown.keys()
    dates |= {number for number, code in shown.items() if re.search("[dy]|mmm", code.lower())}
    formats = [int(xf.get("numFmtId", 0)) for xf in styles.findall("m:cellXfs/m:xf", _NS)]
    return {i for i, number in enumerate(formats) if number in dates}


def _serial_date(days: float, from_1904: bool) -> str:
    """The time that a workbook stores as days since the start of its calendar, to the second."""
    start = datetime.datetime(1904, 1, 1) if from_1904 else datetime.datetime(1899, 12, 30 if days >= 60 else 31)
    return str(start + datetime.timedelta(seconds=round(days * 86400)))


def _cell_text(cell, shared: list[str], dates: set[int], from_1904: bool) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return ""
    if kind == "s":
        return shared[int(value.text)]
    text = value.text
    if kind in (None, "n") and int(cell.get("s", 0)) in dates and 0 <= float(text) < 2958466:  # up to the year 9999
        return _serial_date(float(text), from_1904)
    if kind is None and re.fullmatch(r"-?\d+\.0", text):
        # Whole numbers stored as floats keep their integer spelling.
        text = text[:-2]
    return text


def read_xlsx_rows(content: bytes, sheet: str | None = None) -> list[list[str]]:
    """Rows of one worksheet as lists of cell text: sparse cells are '', dates read ``2001-05-03 00:00:00``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        sheets = book.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[0] if sheet is None else next(s for s in sheets if s.get("name") == sheet)
        target = targets[chosen.get(_REL)].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        data = ElementTree.fromstring(z.read(path))
        dates = _date_styles(ElementTree.fromstring(z.read("xl/styles.xml"))) if "xl/styles.xml" in z.namelist() else set()
        properties = book.find("m:workbookPr", _NS)
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    rows = []
    for row in data.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for cell in row.findall("m:c", _NS):
            cells[_column_index(cell.get("r"))] = _cell_text(cell, shared, dates, from_1904)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def _decode_files(columns: list[str], sheet: str | None, hyphens: bool, required: str | None):
    wanted = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                rows = read_xlsx_rows(bytes(content), sheet) if str(path).endswith(".xlsx") else _csv_rows(bytes(content))
                if not rows:
                    continue
                header = [normalize_header(h, hyphens) for h in rows[0]]
                if required and required not in header:
                    continue
                records = []
                for i, values in enumerate(rows[1:], start=1):
                    cells = dict(zip(header, values))
                    records.append([str(path), i] + [cells.get(c) for c in wanted])
                yield pd.DataFrame(records, columns=["source_file", "line_no"] + wanted)

    return decode


def _csv_rows(content: bytes) -> list[list[str]]:
    import csv

    return list(csv.reader(io.StringIO(content.decode("utf-8-sig"))))


def read_workbooks(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str],
    sheet: str | None = None,
    hyphens: bool = False,
    required: str | None = None,
    pattern: str = "*.{xlsx,csv}",
) -> DataFrame:
    """One text row per sheet line of every workbook under ``path``.

    Columns are ``source_file``, ``line_no`` (1 = first line under the header)
    and ``columns`` (absent ones NULL). A file lacking ``required`` is skipped
    whole.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in columns)
    return files.mapInPandas(_decode_files(columns, sheet, hyphens, required), schema)


def file_row_seq(file_rank: Column | str, line_no: Column | str) -> Column:
    """``row_seq`` from a file's rank in arrival order and the line number within it."""
    rank = F.col(file_rank) if isinstance(file_rank, str) else file_rank
    line = F.col(line_no) if isinstance(line_no, str) else line_no
    return rank.cast("long") * ROW_SEQ_FILE_STRIDE + line.cast("long")


def landed_lines(lines: DataFrame, landing: list[str], sheet_columns: list[str]) -> DataFrame:
    """Landed lines in table form: '' cells to NULL, one line per ``row_seq``."""
    cols = [F.col(c) for c in landing] + [
        (empty_to_null(c) if c in lines.columns else F.lit(None).cast("string")).alias(c) for c in sheet_columns
    ]
    return one_row_per(lines.select(*cols), "row_seq")


def land_registration_lines(lines: DataFrame) -> DataFrame:
    return landed_lines(normalize_headers(lines), schemas.REGISTRATION_LANDING, schemas.REGISTRATION_SHEET)


def land_admission_lines(lines: DataFrame) -> DataFrame:
    """Admission lines; a source without a ``matric_number`` column lands nothing."""
    lines = normalize_headers(lines, hyphens=True)
    if "matric_number" not in lines.columns:
        raise MissingColumn("admissions sheets need a matric_number column")
    return landed_lines(lines, schemas.ADMISSION_LANDING, schemas.ADMISSION_SHEET)


def land_workbooks(
    spark: SparkSession, inbox: str, store: str, table: str, session: int, sheet: str | None = None, landed: datetime.datetime | None = None
) -> DataFrame:
    """Land the workbooks of a folder that are new since the last landing, and return the whole landed table.

    ``table`` is ``registration_rows`` or ``admission_rows``; ``session`` is the one
    the workbooks are for. Files rank by the time they were saved, then by name,
    after all files landed before, so lines of later files count as later. Lines
    and the list of landed files are published together under ``store``: a landing
    that was cut off starts again, and a repeated one adds nothing. A file that was
    saved again lands again. Admissions files without a matric number column land
    no line.
    """
    from registrar.plans.runs import RunFolder, published_tables, read_parts, run_id_for

    admissions = table == "admission_rows"
    columns, landing = (schemas.ADMISSION_SHEET, schemas.ADMISSION_LANDING) if admissions else (schemas.REGISTRATION_SHEET, schemas.REGISTRATION_LANDING)
    parts = published_tables(spark, store)
    known = read_parts(spark, parts[f"{table}_files"]) if f"{table}_files" in parts else None
    # Spark's own listing of a folder is held by its driver, so the new names fit there too.
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.{xlsx,csv}").load(inbox).select("path", F.col("modificationTime").alias("saved"))
    new = found if known is None else found.join(known, ["path", "saved"], "left_anti")
    files = new.orderBy("saved", "path").collect()
    if files:
        last = known.agg(F.max("rank")).first()[0] if known is not None else 0
        ranked = spark.createDataFrame([(f["path"], f["saved"], last + i) for i, f in enumerate(files, 1)], "path string, saved timestamp, rank long")
        names = [re.sub(r"([\\\[\]{}*?,])", r"\\\1", f["path"]) for f in files]
        lines = read_workbooks(spark, names, columns, sheet, admissions, "matric_number" if admissions else None)
        lines = lines.join(ranked, lines["source_file"] == ranked["path"])
        times = {"exported_ts": F.col("saved").cast("timestamp_ntz"), "landed_ts": F.lit(landed or datetime.datetime.now()).cast("timestamp_ntz")}
        lines = lines.withColumns({"row_seq": file_row_seq("rank", "line_no"), "run_session": F.lit(session), **times})
        folder = RunFolder(spark, store, run_id_for(table, session, *[(f["path"], f["saved"]) for f in files]))
        outputs = {table: landed_lines(lines, landing, columns), f"{table}_files": ranked}
        folder.publish(outputs, appended=parts)
        parts = published_tables(spark, store)
    elif known is None:
        raise FileNotFoundError(f"no workbook in {inbox}")
    return read_parts(spark, parts[table])


def append_new_lines(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Append lines whose ``row_seq`` the target lacks, partitioned by ``run_session``."""
    from registrar.plans.runs import _read_or_none

    stored = _read_or_none(spark, target)
    new = lines if stored is None else lines.join(stored.select("row_seq"), "row_seq", "left_anti")
    new.write.mode("append").partitionBy("run_session").parquet(target)


# Cell texts that spreadsheet exports use for "no value".
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS, columns: list[str] | None = None) -> DataFrame:
    """Text cells equal to a null token (after stripping) become NULL; other columns pass through."""
    from registrar.functions.text import strip

    targets = set(columns or [c for c, t in df.dtypes if t == "string"])
    return df.select(*[(F.when(~strip(c).isin(*tokens), F.col(c)).alias(c) if c in targets else F.col(c)) for c in df.columns])


def _landed_sql(table: str, landing: list[str], sheet_columns: list[str]) -> str:
    cells = ", ".join(f"NULLIF({c}, '') AS {c}" for c in sheet_columns)
    return f"""
SELECT {", ".join(landing)}, {cells}
FROM {table}
QUALIFY row_number() OVER (PARTITION BY row_seq) = 1
"""


# Reference SQL (DuckDB): the landed line tables, one row per row_seq, '' cells as NULL.
LAND_REGISTRATION_SHEETS_SQL = _landed_sql("registration_rows", schemas.REGISTRATION_LANDING, schemas.REGISTRATION_SHEET)
LAND_ADMISSION_SHEETS_SQL = _landed_sql("admission_rows", schemas.ADMISSION_LANDING, schemas.ADMISSION_SHEET)
