"""The student x day attendance grid of one month and the matrices built from it.

One plan serves four screens that differ only in flags:

* ``report`` - the on-screen report: stored statuses win over tap-derived ones and a
  day up to and including the reference date without anything is 'ALPA';
* ``export`` - the per-class spreadsheet: like ``report`` but 'ALPA' only before the
  reference date, raw status text in the cells and '-' for days nothing covers;
* ``view``   - the default cohort's editable page: a tap-derived OK/LATE replaces a
  stored OK/LATE (what storing the derived statuses would do), short cell codes;
* ``edit``   - like ``view`` for all cohorts, the cell is the status itself.

Rows exist only for students with a tap in the month.  The 28-31 days of a student
are generated with ``explode(sequence(...))`` on the student's row and matched to
the per-day facts with equi-joins on (student_id, day); holidays come from the
school calendar, a small fixed-size table that is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import hm, month_bounds
from rollcall.functions.periods import in_cohort
from rollcall.operators.daily import in_default_cohort
from rollcall.operators.resolve import arrivals, taps_between
from rollcall.policy import DEFAULT_POLICY, Policy

VARIANTS = ("report", "export", "view", "edit")

# calendar status that marks a school-wide holiday; compared exactly
HOLIDAY = "LIBUR"

# one-letter cell codes of the editable page: excused, sick, unexcused absence, holiday
VIEW_CODES = {"IJIN": "I", "SAKIT": "S", "ALPA": "A", "LIBUR": "L"}

# DuckDB statement of the holiday days of December 2024
HOLIDAYS_IN_MONTH_SQL = """
SELECT day FROM school_calendar
WHERE status = 'LIBUR' AND day >= DATE '2024-12-01' AND day < DATE '2025-01-01'
"""

# DuckDB statement of the on-screen report grid of December 2024 as of 2024-12-13 12:00:00
MONTHLY_GRID_REPORT_SQL = """
WITH arr AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS check_in
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  WHERE t.tap_ts >= TIMESTAMP '2024-12-01 00:00:00' AND t.tap_ts < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
), who AS (
  SELECT DISTINCT a.student_id, s.name FROM arr a JOIN students s USING (student_id)
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
), stored AS (
  SELECT student_id, day, arg_max(status, status_id) AS status FROM statuses
  WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01' GROUP BY student_id, day
), hol AS (
  SELECT DISTINCT day FROM school_calendar WHERE status = 'LIBUR'
), g AS (
  SELECT w.student_id, w.name, d.day,
    CASE WHEN h.day IS NOT NULL THEN NULL ELSE a.check_in END AS check_in,
    CASE WHEN h.day IS NOT NULL THEN 'LIBUR'
         WHEN st.status IS NOT NULL THEN st.status
         WHEN a.check_in IS NOT NULL THEN CASE WHEN CAST(a.check_in AS TIME) >= TIME '07:01:00' THEN 'LATE' ELSE 'OK' END
         WHEN d.day <= DATE '2024-12-13' THEN 'ALPA' ELSE '' END AS status
  FROM who w CROSS JOIN days d
  LEFT JOIN arr a ON a.student_id = w.student_id AND a.day = d.day
  LEFT JOIN stored st ON st.student_id = w.student_id AND st.day = d.day
  LEFT JOIN hol h ON h.day = d.day
)
SELECT student_id, name, day, check_in, status,
  CASE WHEN status IN ('OK', 'LATE') THEN coalesce(strftime(check_in, '%H:%M'), '')
       WHEN status IN ('IJIN', 'SAKIT', 'ALPA', 'LIBUR') THEN status ELSE '' END AS cell
FROM g
"""

# DuckDB building blocks of the December 2024 grids as of 2024-12-13: per-day first taps of owned
# cards, the students with a tap in the month, the month's days, the stored status shown per key
# (highest status_id) and the exact 'LIBUR' days
_GRID_BASE_SQL = """
WITH arr AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS check_in
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  WHERE t.tap_ts >= TIMESTAMP '2024-12-01 00:00:00' AND t.tap_ts < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
), who AS (
  SELECT DISTINCT a.student_id, s.name, s.class_id, s.major_id FROM arr a JOIN students s USING (student_id)
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
), stored AS (
  SELECT student_id, day, arg_max(status, status_id) AS status FROM statuses
  WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01' GROUP BY student_id, day
), hol AS (
  SELECT DISTINCT day FROM school_calendar WHERE status = 'LIBUR'
), cells AS (
  SELECT w.student_id, w.name, w.class_id, w.major_id, d.day, h.day IS NOT NULL AS holiday, st.status AS stored,
    a.check_in AS tap_in,
    CASE WHEN CAST(a.check_in AS TIME) >= TIME '07:01:00' THEN 'LATE' ELSE 'OK' END AS derived
  FROM who w CROSS JOIN days d
  LEFT JOIN arr a ON a.student_id = w.student_id AND a.day = d.day
  LEFT JOIN stored st ON st.student_id = w.student_id AND st.day = d.day
  LEFT JOIN hol h ON h.day = d.day
)
"""

# DuckDB statement of the editable grid of all cohorts, December 2024 as of 2024-12-13 12:00:00
MONTHLY_GRID_EDIT_SQL = _GRID_BASE_SQL + """
, g AS (
  SELECT student_id, name, day, CASE WHEN holiday THEN NULL ELSE tap_in END AS check_in,
    CASE WHEN holiday THEN 'LIBUR'
         WHEN tap_in IS NOT NULL AND (stored IS NULL OR stored IN ('OK', 'LATE')) THEN derived
         WHEN stored IS NOT NULL THEN stored
         WHEN day < DATE '2024-12-13' THEN 'ALPA' ELSE '' END AS status
  FROM cells
)
SELECT student_id, name, day, check_in, status, status AS cell FROM g
"""

# DuckDB statement of the per-class export grid, December 2024 as of 2024-12-13 12:00:00
MONTHLY_GRID_EXPORT_SQL = _GRID_BASE_SQL + """
, g AS (
  SELECT class_id, student_id, name, day, CASE WHEN holiday THEN NULL ELSE tap_in END AS check_in,
    CASE WHEN holiday THEN 'LIBUR' WHEN stored IS NOT NULL THEN stored WHEN tap_in IS NOT NULL THEN derived
         WHEN day < DATE '2024-12-13' THEN 'ALPA' ELSE '' END AS status,
    NOT holiday AND stored IS NULL AND tap_in IS NULL AND day >= DATE '2024-12-13' AS blank
  FROM cells
)
SELECT k.class_name, g.student_id, g.name, g.day, g.check_in, g.status,
  CASE WHEN g.status IN ('OK', 'LATE') THEN coalesce(strftime(g.check_in, '%H:%M'), '')
       WHEN g.blank THEN '-' ELSE g.status END AS cell
FROM g JOIN classes k ON k.class_id = g.class_id
"""

# DuckDB statement of the default cohort's grid (lowest class and major id), December 2024
MONTHLY_GRID_VIEW_SQL = _GRID_BASE_SQL + """
, g AS (
  SELECT student_id, name, day, CASE WHEN holiday THEN NULL ELSE tap_in END AS check_in,
    CASE WHEN holiday THEN 'LIBUR'
         WHEN tap_in IS NOT NULL AND (stored IS NULL OR stored IN ('OK', 'LATE')) THEN derived
         WHEN stored IS NOT NULL THEN stored
         WHEN day < DATE '2024-12-13' THEN 'ALPA' ELSE '' END AS status,
    NOT holiday AND stored IS NULL AND tap_in IS NULL AND day >= DATE '2024-12-13' AS blank
  FROM cells
  WHERE class_id = (SELECT min(class_id) FROM classes) AND major_id = (SELECT min(major_id) FROM majors)
)
SELECT student_id, name, day, check_in, status,
  CASE WHEN status IN ('OK', 'LATE') THEN coalesce(strftime(check_in, '%H:%M'), '')
       WHEN status = 'IJIN' THEN 'I' WHEN status = 'SAKIT' THEN 'S' WHEN status = 'ALPA' THEN 'A'
       WHEN status = 'LIBUR' THEN 'L' WHEN blank THEN '-' ELSE '' END AS cell
FROM g
"""

# DuckDB statement of the per-student counts of the December 2024 report grid
GRID_STATUS_COUNTS_SQL = _GRID_BASE_SQL + """
, g AS (
  SELECT student_id, name,
    CASE WHEN holiday THEN 'LIBUR' WHEN stored IS NOT NULL THEN stored WHEN tap_in IS NOT NULL THEN derived
         WHEN day <= DATE '2024-12-13' THEN 'ALPA' ELSE '' END AS status
  FROM cells
)
SELECT student_id, name, count(*) FILTER (WHERE status = 'OK') AS ok, count(*) FILTER (WHERE status = 'LATE') AS late,
  count(*) FILTER (WHERE status = 'SAKIT') AS sick, count(*) FILTER (WHERE status = 'IJIN') AS excused,
  count(*) FILTER (WHERE status = 'ALPA') AS absent, count(*) FILTER (WHERE status = 'LIBUR') AS holiday,
  count(*) FILTER (WHERE status = '') AS blank,
  count(*) FILTER (WHERE status NOT IN ('OK', 'LATE', 'SAKIT', 'IJIN', 'ALPA', 'LIBUR', '')) AS other
FROM g GROUP BY student_id, name
"""

# DuckDB statement of the December 2024 export grid as one row per student with a column per day
ATTENDANCE_MATRIX_WIDE_SQL = "WITH e AS (" + MONTHLY_GRID_EXPORT_SQL + """)
SELECT class_name, student_id, name,
  max(CASE WHEN day(day) = 1 THEN cell END) AS d1,
  max(CASE WHEN day(day) = 2 THEN cell END) AS d2,
  max(CASE WHEN day(day) = 3 THEN cell END) AS d3,
  max(CASE WHEN day(day) = 4 THEN cell END) AS d4,
  max(CASE WHEN day(day) = 5 THEN cell END) AS d5,
  max(CASE WHEN day(day) = 6 THEN cell END) AS d6,
  max(CASE WHEN day(day) = 7 THEN cell END) AS d7,
  max(CASE WHEN day(day) = 8 THEN cell END) AS d8,
  max(CASE WHEN day(day) = 9 THEN cell END) AS d9,
  max(CASE WHEN day(day) = 10 THEN cell END) AS d10,
  max(CASE WHEN day(day) = 11 THEN cell END) AS d11,
  max(CASE WHEN day(day) = 12 THEN cell END) AS d12,
  max(CASE WHEN day(day) = 13 THEN cell END) AS d13,
  max(CASE WHEN day(day) = 14 THEN cell END) AS d14,
  max(CASE WHEN day(day) = 15 THEN cell END) AS d15,
  max(CASE WHEN day(day) = 16 THEN cell END) AS d16,
  max(CASE WHEN day(day) = 17 THEN cell END) AS d17,
  max(CASE WHEN day(day) = 18 THEN cell END) AS d18,
  max(CASE WHEN day(day) = 19 THEN cell END) AS d19,
  max(CASE WHEN day(day) = 20 THEN cell END) AS d20,
  max(CASE WHEN day(day) = 21 THEN cell END) AS d21,
  max(CASE WHEN day(day) = 22 THEN cell END) AS d22,
  max(CASE WHEN day(day) = 23 THEN cell END) AS d23,
  max(CASE WHEN day(day) = 24 THEN cell END) AS d24,
  max(CASE WHEN day(day) = 25 THEN cell END) AS d25,
  max(CASE WHEN day(day) = 26 THEN cell END) AS d26,
  max(CASE WHEN day(day) = 27 THEN cell END) AS d27,
  max(CASE WHEN day(day) = 28 THEN cell END) AS d28,
  max(CASE WHEN day(day) = 29 THEN cell END) AS d29,
  max(CASE WHEN day(day) = 30 THEN cell END) AS d30,
  max(CASE WHEN day(day) = 31 THEN cell END) AS d31
FROM e GROUP BY class_name, student_id, name
"""

# DuckDB statement of the December 2024 report grid as day-to-cell and day-to-status maps per student
ATTENDANCE_MATRIX_MAP_SQL = "WITH r AS (" + MONTHLY_GRID_REPORT_SQL + """)
SELECT student_id, name, map_from_entries(list(struct_pack(k := CAST(day(day) AS INTEGER), v := cell))) AS cells,
  map_from_entries(list(struct_pack(k := CAST(day(day) AS INTEGER), v := status))) AS statuses
FROM r GROUP BY student_id, name
"""


def holidays(calendar: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Days whose calendar status is exactly 'LIBUR', optionally limited to one month."""
    out = calendar.filter(F.col("status") == F.lit(HOLIDAY))
    if year is not None:
        first, nxt = month_bounds(year, month)
        out = out.filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(nxt)))
    return out.select("day").distinct()


def stored_status(statuses: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """The status a grid shows per (student, day): the row with the highest status_id."""
    return (
        statuses.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end_exclusive)))
        .groupBy("student_id", "day")
        .agg(F.max_by("status", "status_id").alias("stored"))
    )


def attendance_grid(taps: DataFrame, cards: DataFrame, students: DataFrame, statuses: DataFrame,
                    calendar: DataFrame, year: int, month: int, as_of: dt.datetime, variant: str = "report",
                    class_id=None, major_id=None, classes: DataFrame | None = None,
                    majors: DataFrame | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per (student, day of the month) for students with a tap in the month:
    student_id, name, day, check_in, status, cell (and class_name for ``export``).

    ``as_of`` replaces the wall clock: it decides which days are already past."""
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}")
    first, nxt = month_bounds(year, month)
    last = nxt - dt.timedelta(days=1)
    today = as_of.date() if isinstance(as_of, dt.datetime) else as_of

    if variant == "view" and (class_id is None or major_id is None):
        if classes is None or majors is None:
            raise ValueError("the view grid needs classes and majors to pick the default cohort")
        cohort = in_default_cohort(students, classes, majors, class_id, major_id)
    else:
        cohort = in_cohort(students, class_id, major_id)

    arr = arrivals(taps_between(taps, first, nxt), cards, cohort, policy=policy, student_cols=("name",)).select(
        "student_id", "name", "day", F.col("first_tap").alias("tap_in"), "late")
    who = arr.groupBy("student_id", "name").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    grid = who.select("student_id", "name",
                      F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    grid = (
        grid.join(arr.drop("name"), ["student_id", "day"], "left")
        .join(stored_status(statuses, first, nxt), ["student_id", "day"], "left")
        .join(F.broadcast(holidays(calendar, year, month).withColumn("holiday", F.lit(True))), "day", "left")
    )
    is_holiday = F.col("holiday").isNotNull()
    has_tap = F.col("tap_in").isNotNull()
    stored = F.col("stored")
    derived = F.when(F.col("late"), "LATE").otherwise("OK")
    past = F.col("day") <= F.lit(today) if variant == "report" else F.col("day") < F.lit(today)

    if variant in ("report", "export"):
        status = (F.when(is_holiday, HOLIDAY).when(stored.isNotNull(), stored).when(has_tap, derived)
                  .when(past, "ALPA").otherwise(""))
        fell_through = ~is_holiday & stored.isNull() & ~has_tap & ~past
    else:
        overridable = stored.isNull() | stored.isin("OK", "LATE")
        status = (F.when(is_holiday, HOLIDAY).when(has_tap & overridable, derived)
                  .when(stored.isNotNull(), stored).when(past, "ALPA").otherwise(""))
        fell_through = ~is_holiday & ~has_tap & stored.isNull() & ~past

    grid = grid.select(
        "student_id", "name", "day",
        F.when(is_holiday, F.lit(None)).otherwise(F.col("tap_in")).alias("check_in"),
        status.alias("status"), fell_through.alias("_blank"),
    )
    out = cell_text(grid, variant).drop("_blank")
    if variant == "export":
        if classes is None:
            raise ValueError("the export grid needs classes for the class name")
        out = (out.join(students.select("student_id", "class_id"), "student_id", "inner")
               .join(classes, "class_id", "inner")
               .select("class_name", "student_id", "name", "day", "check_in", "status", "cell"))
    return out


def cell_text(grid: DataFrame, variant: str) -> DataFrame:
    """Adds the displayed ``cell`` of each grid day for a screen variant.

    ``report``: HH:mm of the check-in for OK/LATE ('' without one), the word for IJIN,
    SAKIT, ALPA and LIBUR, else ''.  ``export``: HH:mm for OK/LATE, '-' for a day nothing
    covers, else the status text verbatim.  ``view``: HH:mm for OK/LATE, one-letter codes
    I, S, A, L, '-' for a day nothing covers, else ''.  ``edit``: the status itself.
    A ``_blank`` column marks the days nothing covers."""
    st = F.col("status")
    time_cell = F.coalesce(hm("check_in"), F.lit(""))
    blank = F.col("_blank") if "_blank" in grid.columns else F.lit(False)
    if variant == "report":
        cell = (F.when(st.isin("OK", "LATE"), time_cell)
                .when(st.isin("IJIN", "SAKIT", "ALPA", "LIBUR"), st).otherwise(""))
    elif variant == "export":
        cell = F.when(st.isin("OK", "LATE"), time_cell).when(blank, "-").otherwise(st)
    elif variant == "view":
        codes = F.when(st == "IJIN", "I").when(st == "SAKIT", "S").when(st == "ALPA", "A").when(st == "LIBUR", "L")
        cell = (F.when(st.isin("OK", "LATE"), time_cell).when(st.isin(*VIEW_CODES), codes)
                .when(blank, "-").otherwise(""))
    elif variant == "edit":
        cell = st
    else:
        raise ValueError(f"variant must be one of {VARIANTS}")
    return grid.withColumn("cell", cell)


def matrix_wide(grid: DataFrame, year: int, month: int, keys=("class_name", "student_id", "name")) -> DataFrame:
    """One row per student with text columns d1 ... d31 (NULL past the month's end).

    The day list is fixed, so the pivot needs no extra pass to discover its values."""
    g = grid.withColumn("dom", F.dayofmonth("day"))
    wide = g.groupBy(*keys).agg(*[F.max(F.when(F.col("dom") == d, F.col("cell"))).alias(f"d{d}")
                                  for d in range(1, 32)])
    order = [k for k in ("class_name", "name", "student_id") if k in keys]
    return wide.orderBy(*order)


def matrix_map(grid: DataFrame) -> DataFrame:
    """One row per student with maps from day of month to cell text and to status."""
    g = grid.withColumn("dom", F.dayofmonth("day"))
    return g.groupBy("student_id", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("dom", "cell"))).alias("cells"),
        F.map_from_entries(F.collect_list(F.struct("dom", "status"))).alias("statuses"),
    )


def grid_status_counts(grid: DataFrame) -> DataFrame:
    """Per student, the month's grid statuses counted, including derived absences."""
    st = F.col("status")
    known = ["OK", "LATE", "SAKIT", "IJIN", "ALPA", "LIBUR", ""]
    return grid.groupBy("student_id", "name").agg(
        F.count_if(st == "OK").alias("ok"), F.count_if(st == "LATE").alias("late"),
        F.count_if(st == "SAKIT").alias("sick"), F.count_if(st == "IJIN").alias("excused"),
        F.count_if(st == "ALPA").alias("absent"), F.count_if(st == "LIBUR").alias("holiday"),
        F.count_if(st == "").alias("blank"), F.count_if(~st.isin(*known)).alias("other"),
    )
