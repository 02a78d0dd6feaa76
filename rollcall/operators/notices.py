"""Whom to tell about students who are absent without an explanation, and where taps contradict stored statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import micros_of_day
from rollcall.functions.periods import on_day
from rollcall.operators.daily import absentees
from rollcall.operators.grid import HOLIDAY
from rollcall.operators.resolve import student_days
from rollcall.policy import DEFAULT_POLICY, Policy

EXPLAINED = ("IJIN", "SAKIT")
COUNTRY_CODE = "62"

# DuckDB statement of the guardians to notify about 2024-12-12
GUARDIAN_ABSENCE_NOTICES_SQL = """
WITH a AS (
  SELECT s.*, regexp_replace(regexp_replace(coalesce(s.phone, ''), '[^0-9]', '', 'g'), '^0', '62') AS digits FROM students s
  WHERE s.status = 'aktif' AND NOT EXISTS (
    SELECT 1 FROM cards c JOIN taps t ON t.uid = c.uid WHERE c.student_id = s.student_id AND CAST(t.tap_ts AS DATE) = DATE '2024-12-12')
  AND NOT EXISTS (SELECT 1 FROM statuses x WHERE x.student_id = s.student_id AND x.day = DATE '2024-12-12' AND x.status IN ('IJIN', 'SAKIT'))
  AND NOT EXISTS (SELECT 1 FROM school_calendar k WHERE k.day = DATE '2024-12-12' AND k.status = 'LIBUR')
)
SELECT student_id, name, guardian, nullif(digits, '') AS phone, CASE WHEN digits = '' THEN 'no_phone' ELSE 'notify' END AS outcome FROM a
"""

# DuckDB statement of the stored statuses that taps contradict
STATUS_TAP_CONFLICTS_SQL = """
WITH f AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL GROUP BY 1, 2
), x AS (
  SELECT s.status_id, s.student_id, s.day, s.status, f.first_tap,
    CASE WHEN s.status = 'ALPA' AND first_tap IS NOT NULL THEN 'tapped' WHEN s.status IN ('OK', 'LATE') AND first_tap IS NULL THEN 'no_tap'
         WHEN s.status = 'OK' AND CAST(first_tap AS TIME) >= TIME '07:01:00' THEN 'was_late'
         WHEN s.status = 'LATE' AND CAST(first_tap AS TIME) < TIME '07:01:00' THEN 'was_on_time' END AS conflict
  FROM statuses s LEFT JOIN f ON f.student_id = s.student_id AND f.day = s.day
)
SELECT * FROM x WHERE conflict IS NOT NULL
"""


def guardian_absence_notices(students: DataFrame, cards: DataFrame, taps: DataFrame, statuses: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    """One row per active student without a tap or an explanation on ``day``; none on a holiday.

    The phone is reduced to its digits with the country code; without any, the outcome is 'no_phone'."""
    absent = absentees(students, cards, taps, day).select("student_id").distinct()
    explained = on_day(statuses, day).filter(F.col("status").isin(*EXPLAINED)).select("student_id")
    holiday = on_day(calendar, day).filter(F.col("status") == HOLIDAY).select(F.count(F.lit(1)) > 0).scalar()
    digits = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^0", COUNTRY_CODE)
    return (students.filter((F.col("status") == "aktif") & ~holiday).join(absent, "student_id", "left_semi").join(explained, "student_id", "left_anti")
            .select("student_id", "name", "guardian", F.when(digits != "", digits).alias("phone"))
            .withColumn("outcome", F.when(F.col("phone").isNull(), "no_phone").otherwise("notify")))


def status_tap_conflicts(statuses: DataFrame, taps: DataFrame, cards: DataFrame, students: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored statuses that the day's first tap contradicts: absent but 'tapped', present without a tap
    ('no_tap'), on time but 'was_late', or late but 'was_on_time'."""
    first = student_days(taps, cards, students, policy, student_cols=()).groupBy("student_id", "day").agg(F.min("first_tap").alias("first_tap"))
    judged = statuses.filter(F.col("status").isin("ALPA", "OK", "LATE")).select("status_id", "student_id", "day", "status").join(first, ["student_id", "day"], "left")
    status, tapped, late = F.col("status"), F.col("first_tap").isNotNull(), micros_of_day("first_tap") >= policy.micros("grid_late_from")
    conflict = (F.when((status == "ALPA") & tapped, "tapped").when((status != "ALPA") & ~tapped, "no_tap")
                .when((status == "OK") & late, "was_late").when((status == "LATE") & ~late, "was_on_time"))
    return judged.select("status_id", "student_id", "day", "status", "first_tap", conflict.alias("conflict")).filter(F.col("conflict").isNotNull())
