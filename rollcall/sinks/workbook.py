"""One-sheet XLSX workbooks written on the executors, one file per cohort.

The school's reports are fixed one-sheet layouts: a merged title in row 1, headers
in row 2 and data from row 3.  That needs only the Office Open XML parts below,
written with ``zipfile`` and escaped XML.  Rows are grouped by cohort with
``applyInPandas``, so every workbook is built by one Python worker from its own
cohort's rows (a class holds at most a few hundred students).

The files are written by Spark, so they can go to any store that Spark writes to, and a failed
or repeated task leaves none behind.  When all are complete, they are renamed into place.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from typing import Callable, Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.shipping import ship_package_with_tasks

# the archive's comment, so that a workbook can be written as a line of text
LINE_END = b"\n"

_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def column_letter(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 -> A, 26 -> AA)."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        value = str(value)
    if isinstance(value, (int,)) or (hasattr(value, "dtype") and str(getattr(value, "dtype", "")).startswith("int")):
        return f'<c r="{ref}"><v>{int(value)}</v></c>'
    text = escape(_INVALID_XML.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def workbook_bytes(sheet: str, title: str, headers: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    """An XLSX file with a merged title row, a header row and the data rows."""
    width = max(len(headers), 1)
    last = column_letter(width - 1)
    lines = [f'<row r="1">{_cell("A1", title)}</row>',
             '<row r="2">' + "".join(_cell(f"{column_letter(i)}2", h) for i, h in enumerate(headers)) + "</row>"]
    for r, row in enumerate(rows, start=3):
        lines.append(f'<row r="{r}">' + "".join(_cell(f"{column_letter(i)}{r}", v) for i, v in enumerate(row))
                     + "</row>")
    sheet_xml = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{''.join(lines)}</sheetData>"
        f'<mergeCells count="1"><mergeCell ref="A1:{last}1"/></mergeCells></worksheet>'
    )
    workbook_xml = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.comment = LINE_END
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", workbook_xml)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return buf.getvalue()


def read_sheet(path: str) -> list[list[str]]:
    """Cell texts of a workbook written by ``workbook_bytes``, row by row (for checks and tests)."""
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(path) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    out = []
    for row in root.find("m:sheetData", ns):
        cells = []
        for c in row:
            t = c.find("m:is/m:t", ns)
            v = c.find("m:v", ns)
            cells.append(t.text or "" if t is not None else (v.text if v is not None else ""))
        out.append(cells)
    return out


def safe_part(name) -> str:
    """A cohort name made safe as one path component; other characters are kept."""
    text = "" if name is None else str(name)
    text = text.replace("/", "_").replace("\\", "_").replace("\x00", "")
    return text if text not in ("", ".", "..") else f"_{text}_"


def write_cohort_workbooks(df: DataFrame, cohort_cols: Sequence[str], out_dir: str,
                           layout: Callable[[dict, pd.DataFrame], tuple[str, str, str, list, list, list]],
                           manifest_schema: str) -> DataFrame:
    """Writes one workbook per cohort and returns the manifest rows.

    ``layout(key, rows)`` gets the cohort key and its rows (a pandas frame) and returns
    (folder, file_name, sheet, title, headers, data rows).  The manifest has the cohort
    columns, ``file_name`` and ``students`` (data rows written)."""
    cohort_cols = list(cohort_cols)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {c: pdf[c].iloc[0] for c in cohort_cols}
        folder, file_name, sheet, title, headers, rows = layout(key, pdf)
        content = workbook_bytes(sheet, title, headers, rows).removesuffix(LINE_END)
        return pd.DataFrame([{**key, "file_name": file_name, "students": len(rows), "_path": f"{folder}/{file_name}", "_content": content}])

    ship_package_with_tasks()
    spark, staged = df.sparkSession, f"{out_dir.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    try:
        df.groupBy(*cohort_cols).applyInPandas(build, f"{manifest_schema}, _path string, _content binary").write.parquet(f"{staged}/built")
        built = spark.read.parquet(f"{staged}/built").withColumn("_file", F.sha2("_path", 256))
        (built.select("_file", F.col("_content").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none")
         .option("lineSep", LINE_END.decode()).partitionBy("_file").text(f"{staged}/files"))
        manifest = built.drop("_content").collect()
        _publish(df, f"{staged}/files", {r["_file"]: r["_path"] for r in manifest}, out_dir.rstrip("/"))
    finally:
        _hadoop_path(df, staged)[1].delete(_hadoop_path(df, staged)[0], True)
    return spark.createDataFrame([r[:-2] for r in manifest], manifest_schema)


def _hadoop_path(df: DataFrame, path: str):
    """A path and its file system."""
    spark = df.sparkSession
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _publish(df: DataFrame, staged: str, paths: dict[str, str], out_dir: str) -> None:
    """Gives the written files their names; cohorts whose names differ only in characters that no path
    may have get numbered ones."""
    for file, path in paths.items():
        folder, fs = _hadoop_path(df, f"{staged}/_file={file}")
        parts = sorted(str(p.getPath()) for p in fs.listStatus(folder))
        stem, _, kind = path.rpartition(".")
        fs.mkdirs(_hadoop_path(df, f"{out_dir}/{path}")[0].getParent())
        for number, part in enumerate(parts, 1):
            target = f"{out_dir}/{path}" if number == 1 else f"{out_dir}/{stem} ({number}).{kind}"
            if not fs.rename(_hadoop_path(df, part)[0], _hadoop_path(df, target)[0]):
                raise FileExistsError(target)


def write_cohort_tables(df: DataFrame, cohort_cols: Sequence[str], out_dir: str, fmt: str,
                        order_by: Sequence[str] = ("name",)) -> DataFrame:
    """Writes the rows as one CSV or Parquet folder per cohort (``partitionBy``), each sorted
    within its files, and returns the manifest: cohort columns and ``students`` (rows)."""
    if fmt not in ("csv", "parquet"):
        raise ValueError("fmt must be 'csv' or 'parquet'")
    writer = (df.repartition(*cohort_cols).sortWithinPartitions(*cohort_cols, *order_by)
              .write.mode("errorifexists").partitionBy(*cohort_cols).format(fmt))
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(out_dir)
    return df.groupBy(*cohort_cols).agg(F.count(F.lit(1)).alias("students"))
