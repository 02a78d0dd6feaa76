"""Per-cohort spreadsheet exports of the recaps, the month matrix and the roster.

Each export groups its report rows by cohort and writes one workbook per group on
the executors (``rollcall.sinks.workbook``), returning a manifest DataFrame with one
row per file.  A title part is dropped when its name is empty, as the school's
report titles do.
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame

from rollcall.functions.clock import month_name
from rollcall.operators.grid import MONTHLY_GRID_EXPORT_SQL
from rollcall.operators.merges import MATERIALIZE_STATUSES_SQL
from rollcall.operators.registry import STUDENT_ROSTER_SQL
from rollcall.sinks.workbook import safe_part, write_cohort_tables, write_cohort_workbooks

# header rows of the school's report workbooks
RECAP_HEADERS = ["Nama", "Kelas", "Jurusan", "Hadir", "Telat", "Sakit", "Izin", "Alpa"]
ROSTER_HEADERS = ["NIS", "Nama", "JK", "Tempat Lahir", "Tanggal Lahir", "Alamat", "Wali", "No HP", "Status",
                  "Kelas", "Jurusan"]

# DuckDB statement of the roster export's manifest (December 2024 label)
EXPORT_ROSTER_SQL = "WITH r AS (" + STUDENT_ROSTER_SQL + """)
SELECT class_name, major_name, 'detail_siswa_Desember_2024.xlsx' AS file_name, count(*) AS students
FROM r GROUP BY class_name, major_name
"""

# DuckDB statement of the December 2024 grid export's manifest: one workbook per class
EXPORT_MATRIX_SQL = "WITH g AS (" + MONTHLY_GRID_EXPORT_SQL + """)
SELECT class_name, 'Report_detail_Desember_2024_kelas_' || class_name || '.xlsx' AS file_name,
  count(DISTINCT student_id) AS students
FROM g GROUP BY class_name
"""

# DuckDB statement of the nightly manifest for December 2024: recap workbooks per class and major
# (after storing the tap-derived statuses) and grid workbooks per class
NIGHTLY_REPORTS_SQL = "WITH ms AS (" + MATERIALIZE_STATUSES_SQL + """),
rec AS (
  SELECT s.name, k.class_name, j.major_name
  FROM ms a JOIN students s ON s.student_id = a.student_id
  JOIN classes k ON k.class_id = s.class_id JOIN majors j ON j.major_id = s.major_id
  WHERE a.day >= DATE '2024-12-01' AND a.day < DATE '2025-01-01'
  GROUP BY s.name, k.class_name, j.major_name
), tapped AS (
  SELECT DISTINCT c.student_id, k.class_name
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id JOIN classes k ON k.class_id = s.class_id
  WHERE t.tap_ts >= TIMESTAMP '2024-12-01 00:00:00' AND t.tap_ts < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT 'recap' AS kind, class_name, major_name, count(*) AS students FROM rec GROUP BY class_name, major_name
UNION ALL
SELECT 'grid', class_name, CAST(NULL AS VARCHAR), count(*) FROM tapped GROUP BY class_name
"""

RECAP_MANIFEST = "class_name string, major_name string, file_name string, students long"
CLASS_MANIFEST = "class_name string, file_name string, students long"


def _cohort_suffix(class_name, major_name=None) -> str:
    out = f" Kelas {class_name}" if class_name else ""
    if major_name:
        out += f" - {major_name}"
    return out


def _file_suffix(class_name, major_name=None) -> str:
    out = f"_kelas_{class_name}" if class_name else ""
    if major_name:
        out += f"_{major_name}"
    return out


def _folder(class_name, major_name=None) -> str:
    return safe_part(class_name) if major_name is None else f"{safe_part(class_name)}__{safe_part(major_name)}"


def _by_name(pdf: pd.DataFrame, extra=("student_id",)) -> pd.DataFrame:
    keys = ["name"] + [c for c in extra if c in pdf.columns]
    return pdf.sort_values(keys, kind="stable")


def _recap_rows(pdf: pd.DataFrame) -> list:
    pdf = _by_name(pdf)
    return [[r.name, r.class_name, r.major_name, int(r.present), int(r.late), int(r.sick), int(r.excused),
             int(r.absent)] for r in pdf.itertuples(index=False)]


def export_monthly_recap(recap: DataFrame, year: int, month: int, out_dir: str, fmt: str = "xlsx") -> DataFrame:
    """One 'Report' workbook per class and major of a monthly recap (or, with ``fmt`` 'csv' or
    'parquet', one folder per cohort written by Spark)."""
    if fmt != "xlsx":
        return write_cohort_tables(recap, ["class_name", "major_name"], out_dir, fmt)
    label = f"{month_name(month)} {year}"

    def layout(key, pdf):
        c, j = key["class_name"], key["major_name"]
        name = safe_part(f"report_{month_name(month)}_{year}{_file_suffix(c, j)}.xlsx")
        return (_folder(c, j), name, "Report", f"Report Bulanan{_cohort_suffix(c, j)} ({label})", RECAP_HEADERS,
                _recap_rows(pdf))

    return write_cohort_workbooks(recap, ["class_name", "major_name"], out_dir, layout, RECAP_MANIFEST)


def export_range_recap(recap: DataFrame, start: dt.date, end: dt.date, out_dir: str, fmt: str = "xlsx") -> DataFrame:
    """One 'Report' workbook per class and major of a range recap, each in its cohort's folder."""
    if fmt != "xlsx":
        return write_cohort_tables(recap, ["class_name", "major_name"], out_dir, fmt)

    def layout(key, pdf):
        c, j = key["class_name"], key["major_name"]
        return (_folder(c, j), f"report_harian_{start.isoformat()}_to_{end.isoformat()}.xlsx", "Report",
                f"Report Harian{_cohort_suffix(c, j)} ({start.isoformat()} s/d {end.isoformat()})", RECAP_HEADERS,
                _recap_rows(pdf))

    return write_cohort_workbooks(recap, ["class_name", "major_name"], out_dir, layout, RECAP_MANIFEST)


def export_matrix(wide: DataFrame, year: int, month: int, out_dir: str, fmt: str = "xlsx") -> DataFrame:
    """One 'Rekap' workbook per class of the month matrix (rows from ``grid.matrix_wide``)."""
    if fmt != "xlsx":
        return write_cohort_tables(wide, ["class_name"], out_dir, fmt)
    days = _cal.monthrange(year, month)[1]
    label = f"{month_name(month)} {year}"

    def layout(key, pdf):
        c = key["class_name"]
        pdf = _by_name(pdf)
        rows = [[r["name"]] + ["" if r[f"d{d}"] is None else r[f"d{d}"] for d in range(1, days + 1)]
                for _, r in pdf.iterrows()]
        return (_folder(c), safe_part(f"Report_detail_{month_name(month)}_{year}{_file_suffix(c)}.xlsx"), "Rekap",
                f"Rekap Detail Absensi{_cohort_suffix(c)} ({label})", ["Nama"] + [str(d) for d in range(1, days + 1)],
                rows)

    return write_cohort_workbooks(wide, ["class_name"], out_dir, layout, CLASS_MANIFEST)


def export_roster(roster: DataFrame, year: int, month: int, out_dir: str, fmt: str = "xlsx") -> DataFrame:
    """One 'Detail' workbook per class and major of the roster, each in its cohort's folder;
    the month only labels the report."""
    if fmt != "xlsx":
        return write_cohort_tables(roster, ["class_name", "major_name"], out_dir, fmt)
    label = f"{month_name(month)} {year}"

    def layout(key, pdf):
        c, j = key["class_name"], key["major_name"]
        pdf = _by_name(pdf)
        rows = []
        for r in pdf.itertuples(index=False):
            bd = r.birth_date
            born = "" if bd is None or (isinstance(bd, float) and pd.isna(bd)) else pd.Timestamp(bd).strftime("%d-%m-%Y")
            rows.append([r.nis, r.name, r.gender, r.birth_place, born, r.address, r.guardian, r.phone, r.status,
                         r.class_name, r.major_name])
        return (_folder(c, j), f"detail_siswa_{month_name(month)}_{year}.xlsx", "Detail",
                f"Detail Siswa{_cohort_suffix(c, j)} ({label})", ROSTER_HEADERS, rows)

    return write_cohort_workbooks(roster, ["class_name", "major_name"], out_dir, layout, RECAP_MANIFEST)
