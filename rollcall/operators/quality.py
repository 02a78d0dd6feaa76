"""Data-quality reports over the stored tables: constraint violations, namesakes,
repeated status keys, unknown or free cards that tap, case-twin card UIDs, reader
clock faults and the heaviest-tapping cards.

Text always compares exactly (case and spaces count), as the stored keys do.
Grouping on a tap's uid is safe against a card holding a large share of all taps:
the counts are partial aggregates combined after the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import ntz_literal

# lower and upper ASCII letters; translating between them upper-cases ASCII only
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# DuckDB statement of the names held by two or more students
NAMESAKE_GROUPS_SQL = """
SELECT name, count(*) AS students, list_sort(list(student_id)) AS student_ids,
  count(DISTINCT class_id) AS classes
FROM students GROUP BY name HAVING count(*) >= 2
"""

# DuckDB statement of the repeated (student, day) keys of the stored statuses
STATUS_KEY_CONFLICTS_SQL = """
SELECT student_id, day, count(*) AS "rows", count(DISTINCT status) AS distinct_statuses,
  arg_max(status, status_id) AS shown, arg_min(status, status_id) AS first
FROM statuses GROUP BY student_id, day HAVING count(*) >= 2
"""

# DuckDB statement of the tap activity of uids without an owned card
UNKNOWN_CARD_ACTIVITY_SQL = """
SELECT t.uid, EXISTS (SELECT 1 FROM cards c WHERE c.uid = t.uid) AS registered,
  count(*) AS taps, count(DISTINCT t.device_id) AS devices, min(t.tap_ts) AS first_tap,
  max(t.tap_ts) AS last_tap, count(DISTINCT CAST(t.tap_ts AS DATE)) AS days
FROM taps t
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.uid = t.uid AND c.student_id IS NOT NULL)
GROUP BY t.uid
"""

# DuckDB statement of the cards whose uids differ only in ASCII letter case
CASE_TWIN_CARDS_SQL = """
WITH c AS (
  SELECT card_id, uid, student_id,
    translate(uid, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS norm_uid FROM cards
), g AS (SELECT norm_uid FROM c GROUP BY norm_uid HAVING count(*) >= 2)
SELECT c.norm_uid, c.card_id, c.uid, c.student_id,
  (SELECT count(*) FROM taps t WHERE t.uid = c.uid) AS taps
FROM c JOIN g USING (norm_uid)
"""

# DuckDB statement of the readers whose clocks produced taps outside the school year
CLOCK_FAULT_TAPS_SQL = """
SELECT device_id,
  count(*) FILTER (WHERE tap_ts < TIMESTAMP '2024-07-01 00:00:00' OR tap_ts >= TIMESTAMP '2025-07-01 00:00:00') AS faults,
  count(*) AS taps,
  min(tap_ts) FILTER (WHERE tap_ts < TIMESTAMP '2024-07-01 00:00:00' OR tap_ts >= TIMESTAMP '2025-07-01 00:00:00') AS earliest,
  max(tap_ts) FILTER (WHERE tap_ts < TIMESTAMP '2024-07-01 00:00:00' OR tap_ts >= TIMESTAMP '2025-07-01 00:00:00') AS latest,
  min(tap_id) FILTER (WHERE tap_ts < TIMESTAMP '2024-07-01 00:00:00' OR tap_ts >= TIMESTAMP '2025-07-01 00:00:00') AS first_fault_id
FROM taps GROUP BY device_id
HAVING count(*) FILTER (WHERE tap_ts < TIMESTAMP '2024-07-01 00:00:00' OR tap_ts >= TIMESTAMP '2025-07-01 00:00:00') > 0
"""

# DuckDB statement of the twenty most tapped uids
TOP_TAPPING_CARDS_SQL = """
WITH n AS (SELECT uid, count(*) AS taps FROM taps GROUP BY uid),
top AS (SELECT uid, taps, CAST(row_number() OVER (ORDER BY taps DESC, uid) AS INTEGER) AS rank
        FROM n QUALIFY rank <= 20)
SELECT top.rank, top.uid, top.taps, s.name, c.card_id IS NOT NULL AS registered
FROM top LEFT JOIN cards c ON c.uid = top.uid LEFT JOIN students s ON s.student_id = c.student_id
"""

# DuckDB statement of the stored-table constraint check
TABLE_CONSTRAINT_REPORT_SQL = """
SELECT 'card_uid_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM cards GROUP BY uid HAVING count(*) > 1)
UNION ALL SELECT 'card_owner_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM cards WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1)
UNION ALL SELECT 'card_owner_exists', count(*) FROM cards c WHERE c.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = c.student_id)
UNION ALL SELECT 'nis_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM students GROUP BY nis HAVING count(*) > 1)
UNION ALL SELECT 'name_length', count(*) FROM students WHERE length(name) > 100
UNION ALL SELECT 'class_exists', count(*) FROM students s WHERE NOT EXISTS (SELECT 1 FROM classes k WHERE k.class_id = s.class_id)
UNION ALL SELECT 'major_exists', count(*) FROM students s WHERE NOT EXISTS (SELECT 1 FROM majors j WHERE j.major_id = s.major_id)
UNION ALL SELECT 'class_name_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM classes GROUP BY class_name HAVING count(*) > 1)
UNION ALL SELECT 'major_name_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM majors GROUP BY major_name HAVING count(*) > 1)
UNION ALL SELECT 'status_length', count(*) FROM statuses WHERE length(status) > 10
UNION ALL SELECT 'status_student_exists', count(*) FROM statuses a WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = a.student_id)
UNION ALL SELECT 'status_key_repeated', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM statuses GROUP BY student_id, day HAVING count(*) > 1)
UNION ALL SELECT 'calendar_day_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM school_calendar GROUP BY day HAVING count(*) > 1)
UNION ALL SELECT 'device_id_unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM devices GROUP BY device_id HAVING count(*) > 1)
UNION ALL SELECT 'tap_uid_unknown', count(*) FROM taps t WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.uid = t.uid)
"""


def ascii_upper(c) -> F.Column:
    """Upper-cases ASCII letters only, leaving every other character as it is."""
    return F.translate(F.col(c) if isinstance(c, str) else c, ASCII_LOWER, ASCII_UPPER)


def _repeated_rows(df: DataFrame, keys, rule: str, where=None) -> DataFrame:
    src = df if where is None else df.filter(where)
    per_key = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")


def _count_rows(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def table_constraint_report(cards: DataFrame, students: DataFrame, classes: DataFrame, majors: DataFrame,
                            statuses: DataFrame, calendar: DataFrame, devices: DataFrame,
                            taps: DataFrame) -> DataFrame:
    """One row per stored-table constraint with the number of rows that violate it."""
    sid = students.select("student_id")
    parts = [
        _repeated_rows(cards, ["uid"], "card_uid_unique"),
        _repeated_rows(cards, ["student_id"], "card_owner_unique", F.col("student_id").isNotNull()),
        _count_rows(cards.filter(F.col("student_id").isNotNull()).join(sid, "student_id", "left_anti"),
                    "card_owner_exists"),
        _repeated_rows(students, ["nis"], "nis_unique"),
        _count_rows(students.filter(F.length("name") > 100), "name_length"),
        _count_rows(students.join(classes.select("class_id"), "class_id", "left_anti"), "class_exists"),
        _count_rows(students.join(majors.select("major_id"), "major_id", "left_anti"), "major_exists"),
        _repeated_rows(classes, ["class_name"], "class_name_unique"),
        _repeated_rows(majors, ["major_name"], "major_name_unique"),
        _count_rows(statuses.filter(F.length("status") > 10), "status_length"),
        _count_rows(statuses.join(sid, "student_id", "left_anti"), "status_student_exists"),
        _repeated_rows(statuses, ["student_id", "day"], "status_key_repeated"),
        _repeated_rows(calendar, ["day"], "calendar_day_unique"),
        _repeated_rows(devices, ["device_id"], "device_id_unique"),
        # taps are counted per uid before the anti-join, so the join sees one row per uid
        taps.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).join(cards.select("uid"), "uid", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("tap_uid_unknown").alias("rule"), "violations"),
    ]
    return reduce(DataFrame.unionByName, parts)


def namesake_groups(students: DataFrame) -> DataFrame:
    """Names held by two or more students, with their ids in ascending order."""
    return (
        students.groupBy("name")
        .agg(F.count(F.lit(1)).alias("students"), F.array_sort(F.collect_list("student_id")).alias("student_ids"),
             F.countDistinct("class_id").alias("classes"))
        .filter(F.col("students") >= 2)
    )


def status_key_conflicts(statuses: DataFrame) -> DataFrame:
    """Student-days with several stored status rows, and which one the grid shows."""
    return (
        statuses.groupBy("student_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("status").alias("distinct_statuses"),
             F.max_by("status", "status_id").alias("shown"), F.min_by("status", "status_id").alias("first"))
        .filter(F.col("rows") >= 2)
    )


def unknown_card_activity(taps: DataFrame, cards: DataFrame) -> DataFrame:
    """Tap uids without an owned card: unregistered or free, with their activity span."""
    per_uid = taps.groupBy("uid").agg(
        F.count(F.lit(1)).alias("taps"), F.countDistinct("device_id").alias("devices"),
        F.min("tap_ts").alias("first_tap"), F.max("tap_ts").alias("last_tap"),
        F.countDistinct(F.to_date("tap_ts")).alias("days"),
    )
    owned = cards.filter(F.col("student_id").isNotNull()).select("uid")
    known = cards.select("uid", F.lit(True).alias("registered"))
    return (
        per_uid.join(owned, "uid", "left_anti").join(known, "uid", "left")
        .select("uid", F.coalesce("registered", F.lit(False)).alias("registered"), "taps", "devices",
                "first_tap", "last_tap", "days")
    )


def case_twin_cards(cards: DataFrame, taps: DataFrame) -> DataFrame:
    """Cards whose uids differ only in ASCII letter case, with each card's own tap count."""
    c = cards.select("card_id", "uid", "student_id", ascii_upper("uid").alias("norm_uid"))
    twins = c.groupBy("norm_uid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("norm_uid")
    twin_cards = c.join(twins, "norm_uid", "inner")
    tap_counts = taps.groupBy("uid").agg(F.count(F.lit(1)).alias("taps")).join(
        twin_cards.select("uid"), "uid", "left_semi")
    return twin_cards.join(tap_counts, "uid", "left").select(
        "norm_uid", "card_id", "uid", "student_id", F.coalesce("taps", F.lit(0)).cast("long").alias("taps"))


def clock_fault_taps(taps: DataFrame, valid_from: dt.datetime = dt.datetime(2024, 7, 1),
                     valid_until: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Readers with taps outside ``[valid_from, valid_until)``, a sign of a faulty clock."""
    fault = (F.col("tap_ts") < ntz_literal(valid_from)) | (F.col("tap_ts") >= ntz_literal(valid_until))
    return (
        taps.groupBy("device_id")
        .agg(F.count_if(fault).alias("faults"), F.count(F.lit(1)).alias("taps"),
             F.min(F.when(fault, F.col("tap_ts"))).alias("earliest"),
             F.max(F.when(fault, F.col("tap_ts"))).alias("latest"),
             F.min(F.when(fault, F.col("tap_id"))).alias("first_fault_id"))
        .filter(F.col("faults") > 0)
    )


def top_tapping_cards(taps: DataFrame, cards: DataFrame, students: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` uids with the most taps (ties: uid ascending), with owner and registration."""
    counts = taps.groupBy("uid").agg(F.count(F.lit(1)).alias("taps"))
    top = counts.orderBy(F.desc("taps"), F.asc("uid")).limit(n)
    # the window runs over the n rows the limit already gathered
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("taps"), F.asc("uid"))))
    return (
        ranked.join(cards.select("uid", "card_id", "student_id"), "uid", "left")
        .join(students.select("student_id", "name"), "student_id", "left")
        .select(F.col("rank").cast("int").alias("rank"), "uid", "taps", "name",
                F.col("card_id").isNotNull().alias("registered"))
        .orderBy("rank")
    )
