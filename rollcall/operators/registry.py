"""Card, student and reader registries: free cards, the card inventory, the student
directory and roster, and reader online state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import instant_literal

# card status words: no owner, and in use
CARD_FREE, CARD_IN_USE = "FREE", "TERPAKAI"

# DuckDB statement of reader state at 2024-12-13 09:00:00 UTC with the 30-second limit
DEVICE_STATUS_SQL = """
SELECT device_id, last_seen,
  epoch_us(TIMESTAMPTZ '2024-12-13 09:00:00+00') - epoch_us(last_seen) <= 30000000 AS online
FROM devices
"""

# DuckDB statement of the cards without an owner
FREE_CARDS_SQL = """
SELECT card_id, uid, created_at FROM cards WHERE student_id IS NULL
"""

# DuckDB statement of the card inventory
CARD_INVENTORY_SQL = """
SELECT c.card_id, c.uid, s.name, CASE WHEN c.student_id IS NULL THEN 'FREE' ELSE 'TERPAKAI' END AS status,
  c.created_at, c.updated_at
FROM cards c LEFT JOIN students s ON s.student_id = c.student_id
"""

# DuckDB statement of the student directory
STUDENT_DIRECTORY_SQL = """
SELECT s.student_id, s.nis, s.name, k.class_name, j.major_name, c.card_id, c.uid, s.status,
  CASE WHEN s.status = 'aktif' THEN 'Aktif' ELSE 'Nonaktif' END AS status_label
FROM students s LEFT JOIN classes k ON k.class_id = s.class_id LEFT JOIN majors j ON j.major_id = s.major_id
LEFT JOIN cards c ON c.student_id = s.student_id
"""

# DuckDB statement of the biographical roster of all cohorts
STUDENT_ROSTER_SQL = """
SELECT s.student_id, s.nis, s.name, s.gender, s.birth_place, s.birth_date, s.address, s.guardian, s.phone,
  s.status, k.class_name, j.major_name
FROM students s JOIN classes k ON k.class_id = s.class_id JOIN majors j ON j.major_id = s.major_id
"""


def device_status(devices: DataFrame, as_of: dt.datetime, ttl_seconds: int = 30) -> DataFrame:
    """Online when ``as_of - last_seen`` is at most ``ttl_seconds`` (microseconds counted;
    a last-seen time after ``as_of`` is online).  ``as_of`` is an instant; without a zone it is UTC."""
    as_of_us = F.unix_micros(instant_literal(as_of))
    online = (as_of_us - F.unix_micros("last_seen")) <= F.lit(ttl_seconds * 1_000_000)
    return devices.select("device_id", "last_seen", F.coalesce(online, F.lit(False)).alias("online"))


def free_cards(cards: DataFrame) -> DataFrame:
    """Cards without an owner, which can be handed out."""
    return cards.filter(F.col("student_id").isNull()).select("card_id", "uid", "created_at")


def card_inventory(cards: DataFrame, students: DataFrame) -> DataFrame:
    """All cards with owner name and FREE or TERPAKAI, newest first."""
    return (
        cards.join(students.select("student_id", "name"), "student_id", "left")
        .select("card_id", "uid", "name",
                F.when(F.col("student_id").isNull(), CARD_FREE).otherwise(CARD_IN_USE).alias("status"),
                "created_at", "updated_at")
        .orderBy(F.desc("created_at"), F.desc("card_id"))
    )


def student_directory(students: DataFrame, classes: DataFrame, majors: DataFrame, cards: DataFrame | None = None,
                      student_id=None) -> DataFrame:
    """Students with class name, major name and (when ``cards`` is given) their card, ordered by
    name; ``student_id`` limits it to one student, as the edit form reads it."""
    s = students if student_id is None else students.filter(F.col("student_id") == F.lit(student_id))
    out = (s.join(classes.select("class_id", "class_name"), "class_id", "left")
           .join(majors.select("major_id", "major_name"), "major_id", "left"))
    if cards is not None:
        out = out.join(cards.filter(F.col("student_id").isNotNull()).select("student_id", "card_id", "uid"),
                       "student_id", "left")
    else:
        out = out.withColumn("card_id", F.lit(None).cast("long")).withColumn("uid", F.lit(None).cast("string"))
    return (out.select("student_id", "nis", "name", "class_name", "major_name", "card_id", "uid", "status",
                       F.when(F.col("status") == "aktif", "Aktif").otherwise("Nonaktif").alias("status_label"))
            .orderBy("name", "student_id"))


def student_roster(students: DataFrame, classes: DataFrame, majors: DataFrame, class_id=None,
                   major_id=None) -> DataFrame:
    """Biographical roster of students whose class and major exist, optionally of one cohort."""
    s = students
    if class_id is not None:
        s = s.filter(F.col("class_id") == F.lit(class_id))
    if major_id is not None:
        s = s.filter(F.col("major_id") == F.lit(major_id))
    return (
        s.join(classes.select("class_id", "class_name"), "class_id", "inner")
        .join(majors.select("major_id", "major_name"), "major_id", "inner")
        .select("student_id", "nis", "name", "gender", "birth_place", "birth_date", "address", "guardian",
                "phone", "status", "class_name", "major_name")
        .orderBy("class_name", "major_name", "name", "student_id")
    )


def student_card_offer(students: DataFrame, cards: DataFrame, student_id: int | None = None) -> DataFrame:
    """The cards an edit form offers one student: the student's own card first, then every free card.

    Without ``student_id`` it is the lowest one that owns a card; an unknown student gets no rows."""
    if student_id is None:
        one = students.join(cards, "student_id", "left_semi").agg(F.min("student_id").alias("for_student")).filter("for_student is not null")
    else:
        one = students.filter(F.col("student_id") == student_id).select(F.col("student_id").alias("for_student")).limit(1)
    offered = F.col("student_id").isNull() | (F.col("student_id") == F.col("for_student"))
    return cards.join(F.broadcast(one), offered).select(
        F.col("for_student").alias("student_id"), "card_id", "uid", F.col("student_id").isNotNull().alias("own")).orderBy(F.desc("own"))
