"""Day-level attendance reports: timesheet, presence board, card presence, absentees,
the live monitor's newest taps and the monthly arrival list.

All of them start from the tap history; the day filters are written as ranges on
``tap_ts`` so Parquet can skip row groups, and the per-day aggregate runs before the
joins to the card and student dimensions (see ``rollcall.operators.resolve``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import diff_micros, hm, hms, hms_of_duration, micros_of_day, month_bounds, wall_text
from rollcall.operators.resolve import owners, student_days, taps_between
from rollcall.policy import DEFAULT_POLICY, Policy, clock_seconds

# Placeholder owner name shown for a card that nobody owns yet ("not registered")
UNREGISTERED_NAME = "Belum Terdaftar"

# DuckDB statement of who is in school and who has gone home at each quarter of an hour
PRESENCE_TIMELINE_SQL = """
WITH t AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS came,
    min(t.tap_ts) FILTER (CAST(t.tap_ts AS TIME) >= TIME '14:00:00') AS went
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL JOIN students s ON s.student_id = c.student_id
  GROUP BY 1, 2
), slots AS (SELECT day, day + to_minutes(CAST(360 + 15 * k AS BIGINT)) AS at FROM (SELECT DISTINCT day FROM t), range(49) r(k))
SELECT s.day, strftime(s.at, '%H:%M') AS slot, count(*) FILTER (t.came <= s.at AND (t.went IS NULL OR t.went > s.at)) AS inside,
  count(*) FILTER (t.went <= s.at) AS gone_home
FROM slots s JOIN t ON t.day = s.day GROUP BY s.day, s.at
"""

# DuckDB statement of the name-grouped timesheet over the tap, card and student tables
TIMESHEET_SQL = """
WITH d AS (
  SELECT s.name, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS tin, max(t.tap_ts) AS tout
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY s.name, CAST(t.tap_ts AS DATE)
), m AS (
  SELECT *, epoch_us(tin) - epoch_us(CAST(CAST(tin AS DATE) AS TIMESTAMP)) AS im,
            epoch_us(tout) - epoch_us(CAST(CAST(tout AS DATE) AS TIMESTAMP)) AS om,
            epoch_us(tout) - epoch_us(tin) AS wm
  FROM d
)
SELECT day, name, strftime(tin, '%H:%M:%S') AS check_in, strftime(tout, '%H:%M:%S') AS check_out,
  CASE WHEN im > 27000000000 THEN printf('%02d:%02d:%02d', (im - 27000000000) // 3600000000,
       ((im - 27000000000) // 60000000) % 60, ((im - 27000000000) // 1000000) % 60) ELSE '-' END AS late_by,
  CASE WHEN om < 50400000000 THEN printf('%02d:%02d:%02d', (57600000000 - om) // 3600000000,
       ((57600000000 - om) // 60000000) % 60, ((57600000000 - om) // 1000000) % 60) ELSE '-' END AS early_leave,
  CASE WHEN om > 50400000000 THEN printf('%02d:%02d:%02d', (om - 50400000000) // 3600000000,
       ((om - 50400000000) // 60000000) % 60, ((om - 50400000000) // 1000000) % 60) ELSE '-' END AS overtime,
  printf('%02d:%02d:%02d', wm // 3600000000, (wm // 60000000) % 60, (wm // 1000000) % 60) AS worked
FROM m
"""

# DuckDB statement of the timesheet per student id
TIMESHEET_BY_ID_SQL = """
WITH d AS (
  SELECT s.student_id, s.name, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS tin, max(t.tap_ts) AS tout
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY s.student_id, s.name, CAST(t.tap_ts AS DATE)
), m AS (
  SELECT *, epoch_us(tin) - epoch_us(CAST(CAST(tin AS DATE) AS TIMESTAMP)) AS im,
            epoch_us(tout) - epoch_us(CAST(CAST(tout AS DATE) AS TIMESTAMP)) AS om,
            epoch_us(tout) - epoch_us(tin) AS wm
  FROM d
)
SELECT student_id, day, name, strftime(tin, '%H:%M:%S') AS check_in, strftime(tout, '%H:%M:%S') AS check_out,
  CASE WHEN im > 27000000000 THEN printf('%02d:%02d:%02d', (im - 27000000000) // 3600000000,
       ((im - 27000000000) // 60000000) % 60, ((im - 27000000000) // 1000000) % 60) ELSE '-' END AS late_by,
  CASE WHEN om < 50400000000 THEN printf('%02d:%02d:%02d', (57600000000 - om) // 3600000000,
       ((57600000000 - om) // 60000000) % 60, ((57600000000 - om) // 1000000) % 60) ELSE '-' END AS early_leave,
  CASE WHEN om > 50400000000 THEN printf('%02d:%02d:%02d', (om - 50400000000) // 3600000000,
       ((om - 50400000000) // 60000000) % 60, ((om - 50400000000) // 1000000) % 60) ELSE '-' END AS overtime,
  printf('%02d:%02d:%02d', wm // 3600000000, (wm // 60000000) % 60, (wm // 1000000) % 60) AS worked
FROM m
"""

# DuckDB statement of November 2024's arrivals of the default cohort per name and day of month
MONTHLY_ARRIVALS_SQL = """
SELECT s.name, CAST(day(t.tap_ts) AS INTEGER) AS day_of_month, strftime(min(t.tap_ts), '%H:%M') AS first_time,
  strftime(max(t.tap_ts), '%H:%M') AS last_time,
  CASE WHEN CAST(min(t.tap_ts) AS TIME) >= TIME '07:31:00' THEN 'LATE' ELSE 'OK' END AS status
FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
JOIN students s ON s.student_id = c.student_id
WHERE t.tap_ts >= TIMESTAMP '2024-11-01 00:00:00' AND t.tap_ts < TIMESTAMP '2024-12-01 00:00:00'
  AND s.class_id = (SELECT min(class_id) FROM classes) AND s.major_id = (SELECT min(major_id) FROM majors)
GROUP BY s.name, day(t.tap_ts)
"""

# DuckDB statement of the default class and major
DEFAULT_COHORT_SQL = """
SELECT (SELECT min(class_id) FROM classes) AS class_id, (SELECT arg_min(class_name, class_id) FROM classes) AS class_name,
  (SELECT min(major_id) FROM majors) AS major_id, (SELECT arg_min(major_name, major_id) FROM majors) AS major_name
"""

# DuckDB statement of the presence board on 2024-12-12 (check-out from 14:00:00)
PRESENCE_BOARD_SQL = """
SELECT c.student_id, c.uid, s.name,
  strftime(min(t.tap_ts), '%H:%M:%S') AS check_in,
  strftime(max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END), '%H:%M:%S') AS check_out,
  CASE WHEN max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END) IS NOT NULL
       THEN 'PULANG' ELSE 'MASUK' END AS state
FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
JOIN students s ON s.student_id = c.student_id
WHERE t.tap_ts >= TIMESTAMP '2024-12-12 00:00:00' AND t.tap_ts < TIMESTAMP '2024-12-13 00:00:00'
GROUP BY c.student_id, c.uid, s.name
"""

# DuckDB statement of per-card presence on 2024-12-12, unowned cards under the placeholder name
CARD_PRESENCE_SQL = """
SELECT c.uid, coalesce(s.name, 'Belum Terdaftar') AS name,
  strftime(min(t.tap_ts), '%H:%M:%S') AS check_in,
  strftime(max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END), '%H:%M:%S') AS check_out,
  CASE WHEN max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END) IS NOT NULL
       THEN 'PULANG' ELSE 'MASUK' END AS state
FROM taps t JOIN cards c ON c.uid = t.uid
LEFT JOIN students s ON s.student_id = c.student_id
WHERE t.tap_ts >= TIMESTAMP '2024-12-12 00:00:00' AND t.tap_ts < TIMESTAMP '2024-12-13 00:00:00'
GROUP BY c.uid, s.name
"""

# DuckDB statement of the students without a tap on 2024-12-12
ABSENTEES_SQL = """
SELECT s.student_id, c.uid, s.name
FROM students s LEFT JOIN cards c ON c.student_id = s.student_id
WHERE c.uid IS NULL OR NOT EXISTS (
  SELECT 1 FROM taps t WHERE t.uid = c.uid
    AND t.tap_ts >= TIMESTAMP '2024-12-12 00:00:00' AND t.tap_ts < TIMESTAMP '2024-12-13 00:00:00')
"""

# DuckDB statement of per-card presence on every day, unowned cards under the placeholder name
LIVE_PRESENCE_SQL = """
SELECT CAST(t.tap_ts AS DATE) AS day, c.uid, coalesce(s.name, 'Belum Terdaftar') AS name,
  strftime(min(t.tap_ts), '%H:%M:%S') AS check_in,
  strftime(max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END), '%H:%M:%S') AS check_out,
  CASE WHEN max(CASE WHEN CAST(t.tap_ts AS TIME) >= TIME '14:00:00' THEN t.tap_ts END) IS NOT NULL
       THEN 'PULANG' ELSE 'MASUK' END AS state
FROM taps t JOIN cards c ON c.uid = t.uid LEFT JOIN students s ON s.student_id = c.student_id
GROUP BY CAST(t.tap_ts AS DATE), c.uid, s.name
"""

# DuckDB statement of taps, distinct cards and first and last tap per day and reader
LIVE_DAILY_DEVICE_TAPS_SQL = """
SELECT CAST(tap_ts AS DATE) AS day, device_id, count(*) AS taps, count(DISTINCT uid) AS cards,
  min(tap_ts) AS first_tap, max(tap_ts) AS last_tap
FROM taps GROUP BY CAST(tap_ts AS DATE), device_id
"""

# DuckDB statement of the tap count and id span per tap date
PARTITION_TAP_HISTORY_SQL = """
SELECT CAST(tap_ts AS DATE) AS tap_date, count(*) AS taps, min(tap_id) AS first_tap_id, max(tap_id) AS last_tap_id
FROM taps GROUP BY CAST(tap_ts AS DATE)
"""

# DuckDB statement of the fifty newest taps with the owner's name
LATEST_TAPS_SQL = """
WITH top AS (SELECT * FROM taps ORDER BY tap_ts DESC, tap_id DESC LIMIT 50)
SELECT top.tap_id, top.uid, s.name, top.device_id, strftime(top.tap_ts, '%Y-%m-%d %H:%M:%S') AS tap_time
FROM top LEFT JOIN cards c ON c.uid = top.uid LEFT JOIN students s ON s.student_id = c.student_id
"""


# DuckDB statement of the daily dashboard's section counts for 2024-12-12
DAILY_DASHBOARD_SQL = """
WITH pb AS (""" + PRESENCE_BOARD_SQL + """), cp AS (""" + CARD_PRESENCE_SQL + """),
ab AS (""" + ABSENTEES_SQL + """), lt AS (""" + LATEST_TAPS_SQL + """),
dv AS (SELECT epoch_us(TIMESTAMPTZ '2024-12-13 09:00:00+00') - epoch_us(last_seen) <= 30000000 AS online FROM devices)
SELECT 'present' AS section, (SELECT count(*) FROM pb) AS "rows"
UNION ALL SELECT 'home', (SELECT count(*) FROM pb WHERE state = 'PULANG')
UNION ALL SELECT 'cards', (SELECT count(*) FROM cp)
UNION ALL SELECT 'absent', (SELECT count(*) FROM ab)
UNION ALL SELECT 'latest', (SELECT count(*) FROM lt)
UNION ALL SELECT 'online', (SELECT count(*) FROM dv WHERE online)
"""


def _timesheet_columns(policy: Policy) -> list:
    """Formatted columns from ``tin``/``tout`` and their precomputed ``in_m``/``out_m``/``work_m``
    (microseconds), so each time-of-day value is computed once per row."""
    in_m, out_m = F.col("in_m"), F.col("out_m")
    late_after = policy.micros("timesheet_late_after")
    early_before = policy.micros("early_leave_before")
    early_until = policy.micros("early_leave_until")
    overtime_after = policy.micros("overtime_after")
    return [
        hms("tin").alias("check_in"),
        hms("tout").alias("check_out"),
        F.when(in_m > late_after, hms_of_duration(in_m - late_after)).otherwise("-").alias("late_by"),
        F.when(out_m < early_before, hms_of_duration(F.lit(early_until) - out_m)).otherwise("-").alias("early_leave"),
        F.when(out_m > overtime_after, hms_of_duration(out_m - overtime_after)).otherwise("-").alias("overtime"),
        hms_of_duration(F.col("work_m")).alias("worked"),
    ]


def presence_timeline(taps: DataFrame, cards: DataFrame, students: DataFrame, policy: Policy = DEFAULT_POLICY,
                      start: str = "06:00:00", end: str = "18:00:00", step_minutes: int = 15) -> DataFrame:
    """How many students are in school and how many have gone home at each step of the clock, for every day with taps.

    A student changes the counts at most twice a day: with the first tap, and with the first one from the
    check-out cut-off.  Only these changes are counted per step; a day's steps are running sums of them."""
    step, first, last = step_minutes * 60_000_000, clock_seconds(start) * 1_000_000, clock_seconds(end) * 1_000_000
    steps, at = (last - first) // step, micros_of_day("tap_ts")
    per_card = taps.groupBy("uid", F.to_date("tap_ts").alias("day")).agg(
        F.min(at).alias("came"), F.min(F.when(at >= policy.micros("checkout_from"), at)).alias("went"))
    per_student = per_card.join(owners(cards, students, ()), "uid").groupBy("student_id", "day").agg(F.min("came").alias("came"), F.min("went").alias("went"))

    def change(when: str, inside: int, home: int):
        number = F.when(F.col(when).isNotNull(), F.greatest(F.lit(0), F.ceil((F.col(when) - first) / step)).cast("long"))
        return F.struct(number.alias("step"), F.lit(inside).cast("long").alias("inside"), F.lit(home).cast("long").alias("home"))

    changes = per_student.select("day", F.explode(F.filter(F.array(change("came", 1, 0), change("went", -1, 1)), lambda c: c["step"].isNotNull())).alias("c"))
    changes = changes.filter((F.col("c.step") <= steps) | (F.col("c.inside") == 1)).groupBy("day", F.least("c.step", F.lit(steps + 1)).alias("step")).agg(
        F.sum("c.inside").alias("inside"), F.sum("c.home").alias("home"))
    days = changes.groupBy("day").agg(F.collect_list(F.struct("step", "inside", "home")).alias("changes")).select(
        "day", "changes", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step"))

    def total(name: str):
        return F.aggregate("changes", F.lit(0).cast("long"), lambda t, c: t + F.when(c["step"] <= F.col("step"), c[name]).otherwise(0))

    minute = F.lit(first // 60_000_000) + F.col("step") * step_minutes
    return days.select("day", F.format_string("%02d:%02d", F.floor(minute / 60).cast("long"), (minute % 60).cast("long")).alias("slot"),
                       total("inside").alias("inside"), total("home").alias("gone_home"))


def _with_micros(df: DataFrame) -> DataFrame:
    return df.select("*", micros_of_day("tin").alias("in_m"), micros_of_day("tout").alias("out_m"),
                     diff_micros("tin", "tout").alias("work_m"))


def timesheet(taps: DataFrame, cards: DataFrame, students: DataFrame, policy: Policy = DEFAULT_POLICY,
              by: str = "name") -> DataFrame:
    """Per name (or student id) and day over all history: check-in, check-out, lateness,
    early leave, overtime and time worked as HH:mm:ss text, '-' where a rule does not apply.

    Grouping by name merges namesakes, as the school's timesheet page does; ``by='id'``
    keeps them apart.  Ordered by day descending, then name.
    """
    sd = student_days(taps, cards, students, policy, student_cols=("name",))
    if by == "name":
        g = _with_micros(sd.groupBy("name", "day").agg(F.min("first_tap").alias("tin"), F.max("last_tap").alias("tout")))
        return g.select("day", "name", *_timesheet_columns(policy)).orderBy(F.desc("day"), "name")
    if by == "id":
        g = _with_micros(sd.groupBy("student_id", "day", "name").agg(
            F.min("first_tap").alias("tin"), F.max("last_tap").alias("tout")))
        return g.select("student_id", "day", "name", *_timesheet_columns(policy)).orderBy(
            F.desc("day"), "name", "student_id"
        )
    raise ValueError("by must be 'name' or 'id'")


def _day_card_presence(taps: DataFrame, day: dt.date, policy: Policy) -> DataFrame:
    day_taps = taps_between(taps, day, day + dt.timedelta(days=1))
    cut = policy.micros("checkout_from")
    return day_taps.groupBy("uid").agg(
        F.min("tap_ts").alias("tin"),
        F.max(F.when(micros_of_day("tap_ts") >= cut, F.col("tap_ts"))).alias("tout"),
    )


def _presence_columns() -> list:
    return [
        hms("tin").alias("check_in"),
        hms("tout").alias("check_out"),
        F.when(F.col("tout").isNotNull(), "PULANG").otherwise("MASUK").alias("state"),
    ]


def presence_board(taps: DataFrame, cards: DataFrame, students: DataFrame, day: dt.date,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who came in and who went home on ``day``: one row per student with a tap through
    their own card; check-out is the last tap from the check-out cut-off, and the state
    is 'PULANG' (gone home) once there is one, else 'MASUK' (in).  Ordered by name."""
    per_card = _day_card_presence(taps, day, policy)
    return (
        per_card.join(owners(cards, students, ("name",)), "uid", "inner")
        .select("student_id", "uid", "name", *_presence_columns())
        .orderBy("name", "student_id")
    )


def card_presence(taps: DataFrame, cards: DataFrame, students: DataFrame, day: dt.date,
                  policy: Policy = DEFAULT_POLICY, uids=None) -> DataFrame:
    """Presence per known card on ``day``; cards without an owner appear under a placeholder name.

    ``uids`` limits the result to some cards (the monitor refreshes one card's row after a tap)."""
    if uids is not None:
        taps = taps.filter(F.col("uid").isin(list(uids)))
    per_card = _day_card_presence(taps, day, policy)
    return (
        per_card.join(cards.select("uid", "student_id"), "uid", "inner")
        .join(students.select("student_id", "name"), "student_id", "left")
        .select("uid", F.coalesce("name", F.lit(UNREGISTERED_NAME)).alias("name"), *_presence_columns())
    )


def absentees(students: DataFrame, cards: DataFrame, taps: DataFrame, day: dt.date) -> DataFrame:
    """Students with no tap through their card on ``day``; students without a card are
    always listed, with a NULL uid.  Holidays and stored statuses are not consulted."""
    day_uids = taps_between(taps, day, day + dt.timedelta(days=1)).select("uid").distinct()
    return (
        students.select("student_id", "name")
        .join(cards.filter(F.col("student_id").isNotNull()).select("student_id", "uid"), "student_id", "left")
        .join(day_uids, "uid", "left_anti")
        .select("student_id", "uid", "name")
        .orderBy("name", "student_id")
    )


def latest_taps(taps: DataFrame, cards: DataFrame, students: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest taps by event time (ties: higher tap_id first) with the owner's name.

    The limit runs before the joins (a per-partition top-n and a merge of n rows per
    partition); that is safe because both join keys are unique in the dimensions."""
    top = taps.orderBy(F.desc("tap_ts"), F.desc("tap_id")).limit(n)
    return (
        top.join(cards.select("uid", "student_id"), "uid", "left")
        .join(students.select("student_id", "name"), "student_id", "left")
        .orderBy(F.desc("tap_ts"), F.desc("tap_id"))
        .select("tap_id", "uid", "name", "device_id",
                wall_text("tap_ts").alias("tap_time"))
    )


def default_cohort(classes: DataFrame, majors: DataFrame) -> DataFrame:
    """The class and major a grid shows when none is chosen: the lowest id of each table,
    chosen independently; NULL id and name stand for 'all' when a table is empty."""
    both = classes.select(
        "class_id", "class_name", F.lit(None).cast("long").alias("major_id"), F.lit(None).cast("string").alias("major_name")
    ).unionByName(
        majors.select(F.lit(None).cast("long").alias("class_id"), F.lit(None).cast("string").alias("class_name"),
                      "major_id", "major_name")
    )
    return both.agg(
        F.min("class_id").alias("class_id"), F.min_by("class_name", "class_id").alias("class_name"),
        F.min("major_id").alias("major_id"), F.min_by("major_name", "major_id").alias("major_name"),
    )


def in_default_cohort(students: DataFrame, classes: DataFrame, majors: DataFrame, class_id=None, major_id=None) -> DataFrame:
    """Students of the given class and major; each that is not given is the default one (see
    ``default_cohort``).

    The cohort is a one-row frame joined as a broadcast filter, so its ids are never
    pulled to the driver."""
    d = F.broadcast(default_cohort(classes, majors).select(
        (F.col("class_id") if class_id is None else F.lit(class_id)).alias("_dc"),
        (F.col("major_id") if major_id is None else F.lit(major_id)).alias("_dm")))
    cond = (F.col("_dc").isNull() | (F.col("class_id") == F.col("_dc"))) & (
        F.col("_dm").isNull() | (F.col("major_id") == F.col("_dm")))
    return students.join(d, cond, "inner").drop("_dc", "_dm")


def monthly_arrivals(taps: DataFrame, cards: DataFrame, students: DataFrame, classes: DataFrame,
                     majors: DataFrame, year: int, month: int, class_id=None, major_id=None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per name and day of one month for one cohort: first and last tap as HH:mm and
    'LATE' from the arrival-list cut-off.  A class or major not given defaults to the
    lowest id, as the monthly page does.  Namesakes merge; days without taps have no row."""
    first, nxt = month_bounds(year, month)
    cohort = in_default_cohort(students, classes, majors, class_id, major_id)
    month_taps = taps_between(taps, first, nxt)
    days = student_days(month_taps, cards, cohort, policy, student_cols=("name",))
    late_from = policy.micros("arrivals_late_from")
    g = days.groupBy("name", F.dayofmonth("day").alias("day_of_month")).agg(
        F.min("first_tap").alias("tin"), F.max("last_tap").alias("tout"))
    return g.select(
        "name", "day_of_month", hm("tin").alias("first_time"), hm("tout").alias("last_time"),
        F.when(micros_of_day("tin") >= late_from, "LATE").otherwise("OK").alias("status"),
    )
