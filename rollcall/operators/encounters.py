"""Students whose cards are tapped right after each other, day after day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import micros_of_day
from rollcall.operators.resolve import resolve_taps

# DuckDB statement of the pairs of students who tap the same reader within 5 seconds on 3 days or more
PROXY_TAP_PAIRS_SQL = """
WITH t AS (
  SELECT DISTINCT c.student_id, t.device_id, t.tap_ts, CAST(t.tap_ts AS DATE) AS day
  FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL JOIN students s ON s.student_id = c.student_id
)
SELECT a.student_id AS student_a, b.student_id AS student_b, count(DISTINCT a.day) AS days, min(a.day) AS first_day, max(a.day) AS last_day
FROM t a JOIN t b ON a.device_id = b.device_id AND a.day = b.day AND a.student_id < b.student_id
  AND abs(epoch_us(a.tap_ts) - epoch_us(b.tap_ts)) <= 5000000
GROUP BY 1, 2 HAVING count(DISTINCT a.day) >= 3
"""


#: Meetings that one task reduces, about.
MEETINGS_PER_TASK = 1_000_000


def meeting_tasks(present: DataFrame) -> int:
    """Tasks for the meetings of ``present``: a student of a slot meets the others there and some of the next slot."""
    slots = present.groupBy("device_id", "tap_date", "slot").agg(F.count(F.lit(1)).alias("n"))
    return 1 + int(slots.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) // MEETINGS_PER_TASK


def proxy_tap_pairs(taps: DataFrame, cards: DataFrame, students: DataFrame, within_seconds: int = 5, min_days: int = 3) -> DataFrame:
    """Pairs of students with taps on one reader at most ``within_seconds`` apart, on ``min_days`` days or more.

    A reader's day is cut into slots of that length.  Students of one slot meet for certain; those of
    neighbouring slots meet if the later one's first tap is close enough to the earlier one's last.  So a
    student needs one row per slot, and rows only meet rows of the same reader and neighbouring slots, which
    spreads a busy reader over as many keys as it has slots.

    Meetings can far outnumber taps and few repeat within a day, so they are dealt by pair to as many tasks as
    there are meetings for, and only then reduced."""
    within = within_seconds * 1_000_000
    owned = resolve_taps(taps, cards, students, "assigned").withColumn("at", micros_of_day("tap_ts"))
    present = owned.groupBy("device_id", "tap_date", F.expr(f"at div {within}").alias("slot"), "student_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last")).checkpoint()
    tasks = meeting_tasks(present)
    earlier = present.select("device_id", "tap_date", F.col("student_id").alias("one"), "last", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), F.col("slot").alias("own"))
    same = F.col("own") == F.col("slot")
    meet = F.when(same, F.col("one") < F.col("student_id")).otherwise((F.col("one") != F.col("student_id")) & (F.col("first") - F.col("last") <= within))
    met = earlier.join(present.drop("last"), ["device_id", "tap_date", "slot"]).filter(meet).select(
        F.least("one", "student_id").alias("student_a"), F.greatest("one", "student_id").alias("student_b"), "tap_date")
    return met.repartition(tasks, "student_a", "student_b").distinct().groupBy("student_a", "student_b").agg(
        F.count(F.lit(1)).alias("days"), F.min("tap_date").alias("first_day"), F.max("tap_date").alias("last_day")).filter(F.col("days") >= min_days)
