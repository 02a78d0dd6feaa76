"""Attendance patterns over the term: school days, daily attendance rates, chronic
absence, absence streaks, lateness trends and rankings, arrival anomalies and
quantiles, and reader load, silences and double taps.

School days are generated from the term's first and last date (a bounded calendar,
at most a few hundred rows) and matched to the calendar's exact 'LIBUR' and 'MASUK'
markers; everything that grows with the data is joined to them by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import diff_micros, micros_of_day, month_bounds, seconds_of_day
from rollcall.operators.resolve import arrivals, student_days, taps_between
from rollcall.policy import DEFAULT_POLICY, Policy, clock_seconds

# calendar status of a holiday, and of a day that is a school day even on a weekend (make-up day)
HOLIDAY, MAKE_UP_DAY = "LIBUR", "MASUK"

# DuckDB statement of the school days of the 2024-07-15 .. 2024-12-13 term
SCHOOL_DAYS_SQL = """
SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-15', DATE '2024-12-14', INTERVAL 1 DAY) r(d)
WHERE (isodow(d) <= 5 AND NOT EXISTS (SELECT 1 FROM school_calendar c WHERE c.day = CAST(d AS DATE) AND c.status = 'LIBUR'))
   OR EXISTS (SELECT 1 FROM school_calendar c WHERE c.day = CAST(d AS DATE) AND c.status = 'MASUK')
"""

# DuckDB statement of the share of students present per cohort and school day of the term
DAILY_ATTENDANCE_RATE_SQL = """
WITH sd AS (""" + SCHOOL_DAYS_SQL + """),
cohort AS (
  SELECT k.class_name, j.major_name, s.class_id, s.major_id, count(*) AS enrolled
  FROM students s JOIN classes k ON k.class_id = s.class_id JOIN majors j ON j.major_id = s.major_id
  GROUP BY k.class_name, j.major_name, s.class_id, s.major_id
), pres AS (
  SELECT s.class_id, s.major_id, CAST(t.tap_ts AS DATE) AS day, count(DISTINCT s.student_id) AS present
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY s.class_id, s.major_id, CAST(t.tap_ts AS DATE)
)
SELECT cohort.class_name, cohort.major_name, sd.day, cohort.enrolled, coalesce(pres.present, 0) AS present,
  coalesce(pres.present, 0) * 1.0 / cohort.enrolled AS rate
FROM cohort CROSS JOIN sd
LEFT JOIN pres ON pres.class_id = cohort.class_id AND pres.major_id = cohort.major_id AND pres.day = sd.day
"""

# DuckDB statement of the students absent on at least a tenth of the term's school days
CHRONIC_ABSENCE_SQL = """
WITH sd AS (""" + SCHOOL_DAYS_SQL + """),
n AS (SELECT count(*) AS school_days FROM sd),
pres AS (
  SELECT c.student_id, count(DISTINCT CAST(t.tap_ts AS DATE)) AS present_days
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  WHERE CAST(t.tap_ts AS DATE) IN (SELECT day FROM sd)
  GROUP BY c.student_id
)
SELECT s.student_id, s.name, k.class_name, n.school_days, coalesce(p.present_days, 0) AS present_days,
  (n.school_days - coalesce(p.present_days, 0)) * 1.0 / n.school_days AS absent_share
FROM students s CROSS JOIN n LEFT JOIN pres p ON p.student_id = s.student_id
LEFT JOIN classes k ON k.class_id = s.class_id
WHERE (n.school_days - coalesce(p.present_days, 0)) * 1.0 / n.school_days >= 0.1
"""

# DuckDB statement of the weekly late-arrival share per class
WEEKLY_LATENESS_TREND_SQL = """
WITH arr AS (
  SELECT s.class_id, c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY s.class_id, c.student_id, CAST(t.tap_ts AS DATE)
)
SELECT k.class_name, CAST(arr.day - (isodow(arr.day) - 1) * INTERVAL 1 DAY AS DATE) AS week,
  count(*) AS arrivals, count(*) FILTER (WHERE CAST(first_tap AS TIME) >= TIME '07:01:00') AS late,
  count(*) FILTER (WHERE CAST(first_tap AS TIME) >= TIME '07:01:00') * 1.0 / count(*) AS late_share
FROM arr JOIN classes k ON k.class_id = arr.class_id
GROUP BY k.class_name, CAST(arr.day - (isodow(arr.day) - 1) * INTERVAL 1 DAY AS DATE)
"""

# DuckDB statement of the tap load per reader and hour of day
DEVICE_HOURLY_LOAD_SQL = """
SELECT device_id, CAST(hour(tap_ts) AS INTEGER) AS hour, count(*) AS taps,
  count(DISTINCT CAST(tap_ts AS DATE)) AS days, count(*) * 1.0 / count(DISTINCT CAST(tap_ts AS DATE)) AS per_day
FROM taps GROUP BY device_id, hour(tap_ts)
"""

# DuckDB statement of the silent stretches of two hours or more between 06:00 and 17:00
DEVICE_SILENCE_GAPS_SQL = """
WITH o AS (
  SELECT device_id, tap_ts, CAST(tap_ts AS DATE) AS day,
    lag(tap_ts) OVER (PARTITION BY device_id ORDER BY tap_ts, tap_id) AS prev_ts
  FROM taps
)
SELECT device_id, day, prev_ts AS gap_start, tap_ts AS gap_end,
  (epoch_us(tap_ts) - epoch_us(prev_ts)) // 1000000 AS gap_seconds
FROM o
WHERE prev_ts IS NOT NULL AND CAST(prev_ts AS DATE) = day
  AND CAST(prev_ts AS TIME) >= TIME '06:00:00' AND CAST(tap_ts AS TIME) <= TIME '17:00:00'
  AND epoch_us(tap_ts) - epoch_us(prev_ts) >= 7200000000
"""

# DuckDB statement of the repeated taps of a card on the same reader within a minute
DOUBLE_TAP_BURSTS_SQL = """
WITH o AS (
  SELECT uid, tap_ts, device_id, CAST(tap_ts AS DATE) AS day,
    lag(tap_ts) OVER (PARTITION BY uid ORDER BY tap_ts, tap_id) AS prev_ts,
    lag(device_id) OVER (PARTITION BY uid ORDER BY tap_ts, tap_id) AS prev_dev
  FROM taps
)
SELECT uid, day, count(*) AS taps,
  count(*) FILTER (WHERE prev_dev = device_id AND epoch_us(tap_ts) - epoch_us(prev_ts) <= 60000000) AS repeats
FROM o GROUP BY uid, day
HAVING count(*) FILTER (WHERE prev_dev = device_id AND epoch_us(tap_ts) - epoch_us(prev_ts) <= 60000000) > 0
"""

# DuckDB statement of each student's longest run of absent school days
ABSENCE_STREAKS_SQL = """
WITH sd AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (""" + SCHOOL_DAYS_SQL + """)),
n AS (SELECT count(*) AS total FROM sd),
pres AS (
  SELECT DISTINCT c.student_id, sd.i
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL JOIN sd ON sd.day = CAST(t.tap_ts AS DATE)
),
marks AS (
  SELECT s.student_id, p.i FROM students s LEFT JOIN pres p ON p.student_id = s.student_id
),
gaps AS (
  SELECT student_id, coalesce(lag(i) OVER (PARTITION BY student_id ORDER BY i), 0) + 1 AS gs, i - 1 AS ge
  FROM marks WHERE i IS NOT NULL
  UNION ALL
  SELECT student_id, max(i) + 1, (SELECT total FROM n) FROM marks WHERE i IS NOT NULL GROUP BY student_id
  UNION ALL
  SELECT student_id, 1, (SELECT total FROM n) FROM marks GROUP BY student_id HAVING count(i) = 0
),
best AS (
  SELECT student_id, arg_max(gs, (ge - gs + 1) * 100000 - gs) AS gs, max(ge - gs + 1) AS len
  FROM gaps WHERE ge >= gs GROUP BY student_id
)
SELECT s.student_id, coalesce(b.len, 0) AS longest, a.day AS streak_start, z.day AS streak_end
FROM students s LEFT JOIN best b ON b.student_id = s.student_id
LEFT JOIN sd a ON a.i = b.gs LEFT JOIN sd z ON z.i = b.gs + b.len - 1
"""

# DuckDB statement of arrivals more than an hour away from the student's lower-median arrival
ARRIVAL_ANOMALIES_SQL = """
WITH arr AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
), a AS (
  SELECT *, CAST(hour(first_tap) * 3600 + minute(first_tap) * 60 + floor(second(first_tap)) AS BIGINT) AS secs FROM arr
), u AS (
  SELECT student_id, quantile_disc(secs, 0.5) AS usual FROM a GROUP BY student_id
)
SELECT a.student_id, a.day, a.first_tap, u.usual AS usual_seconds, a.secs - u.usual AS deviation_seconds
FROM a JOIN u USING (student_id) WHERE abs(a.secs - u.usual) > 3600
"""

# DuckDB statement of the three most often late students per class in November 2024
LATE_STUDENTS_RANKING_SQL = """
WITH arr AS (
  SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  WHERE t.tap_ts >= TIMESTAMP '2024-11-01 00:00:00' AND t.tap_ts < TIMESTAMP '2024-12-01 00:00:00'
  GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
), n AS (
  SELECT student_id, count(*) FILTER (WHERE CAST(first_tap AS TIME) >= TIME '07:01:00') AS late_days
  FROM arr GROUP BY student_id
), r AS (
  SELECT k.class_name, CAST(rank() OVER (PARTITION BY k.class_name ORDER BY n.late_days DESC) AS INTEGER) AS rank,
    s.student_id, s.name, n.late_days
  FROM n JOIN students s USING (student_id) JOIN classes k ON k.class_id = s.class_id
  WHERE n.late_days > 0
)
SELECT * FROM r WHERE rank <= 3
"""


# DuckDB statement of each student's early-leave days and time left early per month
EARLY_LEAVE_DAYS_SQL = """
WITH d AS (
  SELECT c.student_id, s.name, CAST(t.tap_ts AS DATE) AS day, max(t.tap_ts) AS tout
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY c.student_id, s.name, CAST(t.tap_ts AS DATE)
), m AS (
  SELECT *, epoch_us(tout) - epoch_us(CAST(day AS TIMESTAMP)) AS om FROM d
)
SELECT student_id, name, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS early_days,
  CAST(sum((57600000000 - om) // 1000000) AS BIGINT) AS early_seconds
FROM m WHERE om < 50400000000
GROUP BY student_id, name, CAST(date_trunc('month', day) AS DATE)
"""

# DuckDB statement of the late-arrival share per class and weekday (1 = Monday)
COHORT_LATENESS_BY_WEEKDAY_SQL = """
WITH arr AS (
  SELECT s.class_id, c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
  JOIN students s ON s.student_id = c.student_id
  GROUP BY s.class_id, c.student_id, CAST(t.tap_ts AS DATE)
)
SELECT k.class_name, CAST(isodow(arr.day) AS INTEGER) AS weekday, count(*) AS arrivals,
  count(*) FILTER (WHERE CAST(first_tap AS TIME) >= TIME '07:01:00') AS late,
  count(*) FILTER (WHERE CAST(first_tap AS TIME) >= TIME '07:01:00') * 1.0 / count(*) AS late_share
FROM arr JOIN classes k ON k.class_id = arr.class_id
GROUP BY k.class_name, isodow(arr.day)
"""

# DuckDB statement of the school days of the term on which a reader recorded no tap
READER_SILENT_DAYS_SQL = """
WITH sd AS (""" + SCHOOL_DAYS_SQL + """),
readers AS (SELECT device_id FROM taps UNION SELECT device_id FROM devices),
busy AS (SELECT DISTINCT device_id, CAST(tap_ts AS DATE) AS day FROM taps)
SELECT r.device_id, count(*) AS school_days,
  count(*) FILTER (WHERE b.day IS NULL) AS silent_days, max(CASE WHEN b.day IS NULL THEN sd.day END) AS last_silent_day
FROM readers r CROSS JOIN sd LEFT JOIN busy b ON b.device_id = r.device_id AND b.day = sd.day
GROUP BY r.device_id
"""


def school_days(spark: SparkSession, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """School days of ``start .. end``: Monday to Friday unless marked exactly 'LIBUR',
    plus any day marked exactly 'MASUK'.  Column ``day``."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    marks = calendar.groupBy("day").agg(
        F.max(F.col("status") == HOLIDAY).alias("is_holiday"), F.max(F.col("status") == MAKE_UP_DAY).alias("is_make_up"))
    weekday = F.dayofweek("day").between(2, 6)
    return (
        days.join(F.broadcast(marks), "day", "left")
        .filter((weekday & ~F.coalesce("is_holiday", F.lit(False))) | F.coalesce("is_make_up", F.lit(False)))
        .select("day")
    )


def present_days(taps: DataFrame, cards: DataFrame, students: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct (student_id, day) with a tap through the student's own card on one of ``days``."""
    sd = student_days(taps, cards, students, student_cols=())
    return sd.join(F.broadcast(days), "day", "left_semi").select("student_id", "day")


def daily_attendance_rate(spark: SparkSession, taps: DataFrame, cards: DataFrame, students: DataFrame,
                          classes: DataFrame, majors: DataFrame, calendar: DataFrame, start: dt.date,
                          end: dt.date) -> DataFrame:
    """Per class, major and school day: enrolled students, those present and their share."""
    days = school_days(spark, calendar, start, end)
    cohort = (
        students.groupBy("class_id", "major_id").agg(F.count(F.lit(1)).alias("enrolled"))
        .join(classes, "class_id", "inner").join(majors, "major_id", "inner")
    )
    # every cohort row carries the term's dates; the school-day filter is an equi-join on day
    grid = cohort.select("class_id", "major_id", "class_name", "major_name", "enrolled",
                         F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    grid = grid.join(F.broadcast(days), "day", "left_semi")
    pres = (
        present_days(taps, cards, students, days)
        .join(students.select("student_id", "class_id", "major_id"), "student_id", "inner")
        .groupBy("class_id", "major_id", "day").agg(F.count(F.lit(1)).alias("present"))
    )
    return (
        grid.join(pres, ["class_id", "major_id", "day"], "left")
        .select("class_name", "major_name", "day", "enrolled",
                F.coalesce("present", F.lit(0)).cast("long").alias("present"))
        .withColumn("rate", F.col("present") / F.col("enrolled"))
    )


def chronic_absence(spark: SparkSession, taps: DataFrame, cards: DataFrame, students: DataFrame,
                    classes: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date,
                    threshold: float = 0.1) -> DataFrame:
    """Students absent on at least ``threshold`` of the term's school days."""
    days = school_days(spark, calendar, start, end)
    # the number of school days is a scalar subquery, evaluated once and shipped as a value
    n = days.select(F.count(F.lit(1))).scalar()
    pres = present_days(taps, cards, students, days).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("present_days"))
    out = (
        students.select("student_id", "name", "class_id")
        .join(pres, "student_id", "left")
        .join(classes, "class_id", "left")
        .select("student_id", "name", "class_name", n.alias("school_days"),
                F.coalesce("present_days", F.lit(0)).cast("long").alias("present_days"))
        .withColumn("absent_share", (F.col("school_days") - F.col("present_days")) / F.col("school_days"))
    )
    return out.filter(F.col("absent_share") >= F.lit(threshold))


def absence_streaks(spark: SparkSession, taps: DataFrame, cards: DataFrame, students: DataFrame,
                    calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each student's longest run of consecutive school days without a tap, with the
    first and last day of the earliest such run (NULL when never absent).

    Present days are numbered by their position among the school days; an absent run
    is the gap between two consecutive present positions (or the term's ends), so the
    work is one window per student over at most one row per school day."""
    days = school_days(spark, calendar, start, end)
    # the school-day list is bounded by the calendar, so numbering it in one task is fine
    numbered = days.withColumn("i", F.row_number().over(Window.orderBy("day")))
    total = days.select(F.count(F.lit(1))).scalar()
    pres = present_days(taps, cards, students, days).join(F.broadcast(numbered), "day", "inner")
    w = Window.partitionBy("student_id").orderBy("i")
    inner_gaps = pres.select(
        "student_id", (F.coalesce(F.lag("i").over(w), F.lit(0)) + 1).alias("gs"), (F.col("i") - 1).alias("ge"))
    tail_gaps = pres.groupBy("student_id").agg((F.max("i") + 1).alias("gs")).select(
        "student_id", "gs", total.alias("ge"))
    never = (students.select("student_id").join(pres.select("student_id"), "student_id", "left_anti")
             .select("student_id", F.lit(1).alias("gs"), total.alias("ge")))
    gaps = inner_gaps.unionByName(tail_gaps).unionByName(never).filter(F.col("ge") >= F.col("gs"))
    best = gaps.groupBy("student_id").agg(
        F.max(F.struct((F.col("ge") - F.col("gs") + 1).alias("len"), (-F.col("gs")).alias("neg_gs"))).alias("b"))
    best = best.select("student_id", F.col("b.len").alias("len"), (-F.col("b.neg_gs")).alias("gs"))
    first_day = numbered.select(F.col("i").alias("gs"), F.col("day").alias("streak_start"))
    last_day = numbered.select(F.col("i").alias("ge"), F.col("day").alias("streak_end"))
    return (
        students.select("student_id").join(best, "student_id", "left")
        .withColumn("ge", F.col("gs") + F.col("len") - 1)
        .join(F.broadcast(first_day), "gs", "left").join(F.broadcast(last_day), "ge", "left")
        .select("student_id", F.coalesce("len", F.lit(0)).cast("long").alias("longest"), "streak_start",
                "streak_end")
    )


def weekly_lateness_trend(taps: DataFrame, cards: DataFrame, students: DataFrame, classes: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per class and week (starting Monday): arrivals, late arrivals and their share."""
    arr = arrivals(taps, cards, students, policy=policy, student_cols=("class_id",))
    week = F.date_sub("day", (F.dayofweek("day") + 5) % 7)
    return (
        arr.join(classes, "class_id", "inner")
        .groupBy("class_name", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_if("late").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("arrivals"))
    )


def late_students_ranking(taps: DataFrame, cards: DataFrame, students: DataFrame, classes: DataFrame,
                          year: int, month: int, top: int = 3, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``top`` most often late students of each class in a month, ties kept."""
    first, nxt = month_bounds(year, month)
    arr = arrivals(taps_between(taps, first, nxt), cards, students, policy=policy,
                   student_cols=("name", "class_id"))
    late = (arr.groupBy("student_id", "name", "class_id").agg(F.count_if("late").alias("late_days"))
            .filter(F.col("late_days") > 0).join(classes, "class_id", "inner"))
    w = Window.partitionBy("class_name").orderBy(F.desc("late_days"))
    return (late.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("class_name", "rank", "student_id", "name", "late_days"))


def arrival_anomalies(taps: DataFrame, cards: DataFrame, students: DataFrame,
                      max_deviation_seconds: int = 3600) -> DataFrame:
    """Days when a student arrived more than ``max_deviation_seconds`` away from their
    usual arrival, the lower median of their first-tap times of day."""
    arr = student_days(taps, cards, students, student_cols=()).select(
        "student_id", "day", "first_tap", seconds_of_day("first_tap").alias("secs"))
    usual = arr.groupBy("student_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY secs)").cast("long").alias("usual_seconds"))
    return (
        arr.join(usual, "student_id", "inner")
        .withColumn("deviation_seconds", F.col("secs") - F.col("usual_seconds"))
        .filter(F.abs("deviation_seconds") > max_deviation_seconds)
        .select("student_id", "day", "first_tap", "usual_seconds", "deviation_seconds")
    )


def approx_arrival_quantiles(taps: DataFrame, cards: DataFrame, students: DataFrame, classes: DataFrame,
                             accuracy: int = 10000) -> DataFrame:
    """Per class: exact arrival count and approximate median and 90th percentile of the
    arrival time in seconds since midnight (rank error about 1 / ``accuracy``)."""
    arr = arrivals(taps, cards, students, student_cols=("class_id",)).withColumn(
        "secs", F.col("arrival_micros") / F.lit(1_000_000.0))
    q = F.percentile_approx("secs", [0.5, 0.9], accuracy)
    return (
        arr.join(classes, "class_id", "inner").groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("arrivals"), q.alias("q"))
        .select("class_name", "arrivals", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_daily_active_cards(taps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: an estimate of the distinct uids tapping (HyperLogLog++) and the exact tap count."""
    return taps.groupBy(F.to_date("tap_ts").alias("day")).agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("cards"), F.count(F.lit(1)).alias("taps"))


def device_hourly_load(taps: DataFrame) -> DataFrame:
    """Per reader and hour of day: taps, distinct days with taps, and taps per such day."""
    return (
        taps.groupBy("device_id", F.hour("tap_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("taps"), F.countDistinct(F.to_date("tap_ts")).alias("days"))
        .withColumn("per_day", F.col("taps") / F.col("days"))
    )


def device_silence_gaps(taps: DataFrame, min_gap_seconds: int = 7200, open_from: str = "06:00:00",
                        open_until: str = "17:00:00") -> DataFrame:
    """Stretches of ``min_gap_seconds`` or more between consecutive taps of a reader on
    the same date, both taps within school hours (inclusive).

    The day is cut into slots of the least gap, so a gap can only lie between slots: the first
    and last tap of each slot are enough, and however busy a reader is, its day is a few rows."""
    lo, hi = clock_seconds(open_from) * 1_000_000, clock_seconds(open_until) * 1_000_000
    least = min_gap_seconds * 1_000_000
    slots = taps.groupBy("device_id", F.to_date("tap_ts").alias("day"), F.floor(micros_of_day("tap_ts") / least).alias("slot")).agg(
        F.min("tap_ts").alias("gap_end"), F.max("tap_ts").alias("last"))
    pairs = slots.withColumn("gap_start", F.lag("last").over(Window.partitionBy("device_id", "day").orderBy("slot")))
    gap = diff_micros("gap_start", "gap_end")
    return (
        pairs.filter((micros_of_day("gap_start") >= lo) & (micros_of_day("gap_end") <= hi) & (gap >= F.lit(least)))
        .select("device_id", "day", "gap_start", "gap_end",
                F.floor(gap / F.lit(1_000_000)).cast("long").alias("gap_seconds"))
    )


def double_tap_bursts(taps: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per card uid and day: all taps and the repeats - taps whose previous tap of the
    same uid (by time, then tap_id) was on the same reader at most ``window_seconds`` (up to an hour) earlier.

    The order is evaluated per uid and hour, so a card with a large share of all taps is split by
    hour.  Taps near the end of an hour are also shown to the next one, as possible predecessors only."""
    if window_seconds > 3600:
        raise ValueError("taps of the hour before the last one are not looked at")
    limit, at = window_seconds * 1_000_000, micros_of_day("tap_ts")
    hour = F.datediff(F.to_date("tap_ts"), F.lit(dt.date(1970, 1, 1))) * 24 + F.hour("tap_ts")
    shown = F.when(at % 3_600_000_000 >= 3_600_000_000 - limit, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    t = taps.select("uid", "device_id", "tap_id", "tap_ts", hour.alias("hour"), F.explode(shown).alias("later")).withColumn("hour", F.col("hour") + F.col("later"))
    w = Window.partitionBy("uid", "hour").orderBy("tap_ts", "tap_id")
    before = F.lag(F.struct("tap_ts", "device_id")).over(w)
    repeat = (F.col("before.device_id") == F.col("device_id")) & (diff_micros("before.tap_ts", "tap_ts") <= limit)
    return (
        t.withColumn("before", before).filter("later = 0").groupBy("uid", F.to_date("tap_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("taps"), F.count_if(repeat).alias("repeats"))
        .filter(F.col("repeats") > 0)
    )


def early_leave_days(taps: DataFrame, cards: DataFrame, students: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per student and month: the days whose last tap is before the early-leave cut-off and
    the time left early on them (up to the end of the school day), in whole seconds."""
    before = policy.micros("early_leave_before")
    until = policy.micros("early_leave_until")
    sd = student_days(taps, cards, students, policy, student_cols=("name",)).withColumn(
        "out_m", micros_of_day("last_tap"))
    early = sd.filter(F.col("out_m") < before)
    return early.groupBy("student_id", "name", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("early_days"),
        F.sum(F.floor((F.lit(until) - F.col("out_m")) / F.lit(1_000_000))).cast("long").alias("early_seconds"))


def cohort_lateness_by_weekday(taps: DataFrame, cards: DataFrame, students: DataFrame, classes: DataFrame,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per class and weekday (1 = Monday ... 7 = Sunday): arrivals, late arrivals and their share."""
    arr = arrivals(taps, cards, students, policy=policy, student_cols=("class_id",))
    weekday = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    return (
        arr.join(classes, "class_id", "inner")
        .groupBy("class_name", weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_if("late").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("arrivals"))
    )


def _reader_days(spark: SparkSession, taps: DataFrame, devices: DataFrame, calendar: DataFrame, start: dt.date,
                 end: dt.date) -> DataFrame:
    """Every registered or tapped reader on every school day of the term, with ``busy`` set where it has a tap."""
    days = school_days(spark, calendar, start, end)
    readers = devices.select("device_id").union(taps.select("device_id")).distinct()
    busy = taps.select("device_id", F.to_date("tap_ts").alias("day")).distinct()
    grid = (readers.select("device_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
            .join(F.broadcast(days), "day", "left_semi"))
    return grid.join(busy.withColumn("busy", F.lit(True)), ["device_id", "day"], "left")


def reader_offline_spells(spark: SparkSession, taps: DataFrame, devices: DataFrame, calendar: DataFrame, start: dt.date,
                          end: dt.date) -> DataFrame:
    """Per reader, the longest runs of successive school days without a tap: first and last day and length."""
    order = Window.partitionBy("device_id").orderBy("day")
    numbered = _reader_days(spark, taps, devices, calendar, start, end).withColumn("_busy_before", F.count("busy").over(order))
    return numbered.filter("busy is null").groupBy("device_id", "_busy_before").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("school_days")).drop("_busy_before")


def reader_silent_days(spark: SparkSession, taps: DataFrame, devices: DataFrame, calendar: DataFrame, start: dt.date,
                       end: dt.date) -> DataFrame:
    """Per registered or tapped reader: the term's school days, those without any tap on
    the reader, and the last such day - a maintenance list for broken or unplugged readers."""
    marked = _reader_days(spark, taps, devices, calendar, start, end)
    silent = F.col("busy").isNull()
    return marked.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("school_days"), F.count_if(silent).alias("silent_days"),
        F.max(F.when(silent, F.col("day"))).alias("last_silent_day"))
