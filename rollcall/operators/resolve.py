"""Matching taps to cards and students, and the per-day tap summaries built on it.

A tap carries the card UID exactly as the reader sent it; it resolves to the card
with exactly the same text (case and spaces count) and, through the card's current
owner, to a student.  Reassigning a card therefore moves its whole history.

For daily reports the taps are first reduced to one row per (uid, day) with the
earliest and latest time, and only then joined to cards and students: minimum and
maximum compose, the reduction runs as a map-side partial aggregate, and the joins
see one row per card and day instead of one per tap.  A card that holds a large
share of all taps (a staff test card) is split by day, so no task receives it whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import in_day_range, micros_of_day
from rollcall.policy import DEFAULT_POLICY, Policy

KEEP_MODES = ("assigned", "registered", "all")

# DuckDB statement of the taps of known cards with the card's current owner
RESOLVED_TAPS_SQL = """
SELECT t.tap_id, t.uid, t.device_id, t.tap_ts, CAST(t.tap_ts AS DATE) AS tap_date, c.card_id, c.student_id,
  s.name, s.class_id, s.major_id
FROM taps t JOIN cards c ON c.uid = t.uid LEFT JOIN students s ON s.student_id = c.student_id
"""

# DuckDB statement of the first and last tap per student and day
DAILY_FIRST_LAST_SQL = """
SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS first_tap, max(t.tap_ts) AS last_tap,
  count(*) AS taps
FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
JOIN students s ON s.student_id = c.student_id
GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
"""

# DuckDB statement of each student's first tap per day, on time or late from 07:01:00
DAILY_ARRIVAL_STATUS_SQL = """
SELECT c.student_id, CAST(t.tap_ts AS DATE) AS day, min(t.tap_ts) AS check_in,
  CASE WHEN CAST(min(t.tap_ts) AS TIME) >= TIME '07:01:00' THEN 'LATE' ELSE 'OK' END AS status
FROM taps t JOIN cards c ON c.uid = t.uid AND c.student_id IS NOT NULL
JOIN students s ON s.student_id = c.student_id
GROUP BY c.student_id, CAST(t.tap_ts AS DATE)
"""


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 7) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a seeded sample.

    At most about ``1 / share`` keys qualify, so the list is small by construction."""
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = sample.select(F.count(F.lit(1))).scalar()
    rows = counts.filter((F.col("n") >= total * F.lit(share)) & (F.col("n") >= 2) & F.col(key).isNotNull()).collect()
    return [r[key] for r in rows]


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str, share: float = 0.01) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` split off.

    Rows of keys holding at least ``share`` of ``big`` join a broadcast of only those keys'
    rows of ``small`` (at most about ``1 / share`` keys, each with its few matching rows),
    so no task receives a hot key whole; the other rows take the ordinary join.  Every row
    is kept: a hot key the sample misses simply takes the ordinary path."""
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    rest = big.filter(~is_hot | F.col(key).isNull()).join(small.filter(~is_hot | F.col(key).isNull()), key, how)
    return hot_part.unionByName(rest)


def resolve_taps(taps: DataFrame, cards: DataFrame, students: DataFrame, keep: str = "registered") -> DataFrame:
    """Attach card and owner to every tap.

    ``keep='assigned'`` keeps taps of owned cards whose owner exists, ``'registered'``
    keeps taps of any known card (owner columns NULL when free) and ``'all'`` keeps
    every tap.  Columns: tap_id, uid, device_id, tap_ts, tap_date, card_id,
    student_id, name, class_id, major_id.

    Cards are joined to their owners first, so taps meet one card table in a single join
    on uid, with hot uids (a staff test card) split off (see ``split_hot_join``)."""
    if keep not in KEEP_MODES:
        raise ValueError(f"keep must be one of {KEEP_MODES}")
    c = cards.select("card_id", "uid", "student_id")
    s = students.select("student_id", "name", "class_id", "major_id")
    if keep == "assigned":
        card_info = c.filter(F.col("student_id").isNotNull()).join(s, "student_id", "inner")
        out = split_hot_join(taps, card_info, "uid", "inner")
    else:
        card_info = c.join(s, "student_id", "left")
        out = split_hot_join(taps, card_info, "uid", "inner" if keep == "registered" else "left")
    return out.select(
        "tap_id", "uid", "device_id", "tap_ts", F.to_date("tap_ts").alias("tap_date"),
        "card_id", "student_id", "name", "class_id", "major_id",
    )


def daily_card_taps(taps: DataFrame, policy: Policy = DEFAULT_POLICY, counts: bool = True,
                    checkout: bool = True) -> DataFrame:
    """One row per (uid, day) with first and last tap, and optionally the tap count and the
    last tap from the check-out cut-off (left out when a report does not need them)."""
    cut = policy.micros("checkout_from")
    aggs = [F.min("tap_ts").alias("first_tap"), F.max("tap_ts").alias("last_tap")]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("taps"))
    if checkout:
        aggs.append(F.max(F.when(micros_of_day("tap_ts") >= cut, F.col("tap_ts"))).alias("last_after_cutoff"))
    return taps.groupBy("uid", F.to_date("tap_ts").alias("day")).agg(*aggs)


def owners(cards: DataFrame, students: DataFrame, student_cols=("name", "class_id", "major_id")) -> DataFrame:
    """Owned cards joined to their existing owner: uid, card_id, student_id plus ``student_cols``."""
    return (
        cards.filter(F.col("student_id").isNotNull())
        .select("uid", "card_id", "student_id")
        .join(students.select("student_id", *student_cols), "student_id", "inner")
    )


def student_days(taps: DataFrame, cards: DataFrame, students: DataFrame, policy: Policy = DEFAULT_POLICY,
                 student_cols=("name", "class_id", "major_id"), counts: bool = False) -> DataFrame:
    """Per (student, day) with a tap through the student's own card: first and last tap (and the
    tap count with ``counts``)."""
    daily = daily_card_taps(taps, policy, counts=counts, checkout=False)
    return daily.join(owners(cards, students, student_cols), "uid", "inner")


def taps_between(taps: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Taps whose wall-clock time falls in ``[start, end_exclusive)``, as a pushed-down range
    filter; on a history partitioned by ``tap_date`` the same range also prunes partitions."""
    out = taps.filter(in_day_range("tap_ts", start, end_exclusive))
    if "tap_date" in taps.columns:
        out = out.filter((F.col("tap_date") >= F.lit(start)) & (F.col("tap_date") < F.lit(end_exclusive)))
    return out


def daily_first_last(taps: DataFrame, cards: DataFrame, students: DataFrame, by: str = "id") -> DataFrame:
    """First and last tap and tap count per student (``by='id'``) or per name (``by='name'``,
    namesakes merged) and day over the whole history."""
    if by == "id":
        # a student with several cards has one row per card so far
        return student_days(taps, cards, students, student_cols=(), counts=True).groupBy("student_id", "day").agg(
            F.min("first_tap").alias("first_tap"), F.max("last_tap").alias("last_tap"),
            F.sum("taps").cast("long").alias("taps"))
    if by == "name":
        return student_days(taps, cards, students, student_cols=("name",), counts=True).groupBy("name", "day").agg(
            F.min("first_tap").alias("first_tap"), F.max("last_tap").alias("last_tap"),
            F.sum("taps").cast("long").alias("taps"))
    raise ValueError("by must be 'id' or 'name'")


def arrivals(taps: DataFrame, cards: DataFrame, students: DataFrame, late_from_micros: int | None = None,
             policy: Policy = DEFAULT_POLICY, student_cols=("name", "class_id", "major_id")) -> DataFrame:
    """One arrival per (student, day): the first tap, its time of day and a lateness flag."""
    late_from = policy.micros("grid_late_from") if late_from_micros is None else late_from_micros
    return (
        student_days(taps, cards, students, policy, student_cols)
        .withColumn("arrival_micros", micros_of_day("first_tap"))
        .withColumn("late", F.col("arrival_micros") >= F.lit(late_from))
    )


def daily_arrival_status(taps: DataFrame, cards: DataFrame, students: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each student's first tap per day, 'LATE' at or after the grid cut-off, else 'OK'."""
    return arrivals(taps, cards, students, policy=policy, student_cols=()).select(
        "student_id", "day", F.col("first_tap").alias("check_in"),
        F.when(F.col("late"), "LATE").otherwise("OK").alias("status"),
    )


def previous_in_group(df: DataFrame, partition_cols, order_cols, value_cols) -> DataFrame:
    """Adds ``prev_<col>`` for each value column: the value of the previous row of the group."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    for c in value_cols:
        df = df.withColumn(f"prev_{c}", F.lag(c).over(w))
    return df
