"""Explicit schemas and typed scans of the attendance tables.

Nothing is inferred: each table has one ``StructType``, so a malformed file fails
loudly instead of silently changing a column type.  Tap times are wall-clock
``TIMESTAMP_NTZ``; creation, update, receive and last-seen times are instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, D, TS, NTZ, I, B = (
    T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.TimestampNTZType(),
    T.IntegerType(), T.BinaryType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "taps": _schema(("tap_id", L), ("uid", S), ("device_id", S), ("tap_ts", NTZ)),
    "tap_requests": _schema(("body", B), ("signature", S), ("received_at", TS)),
    "cards": _schema(("card_id", L), ("uid", S), ("student_id", L), ("created_at", TS), ("updated_at", TS)),
    "students": _schema(
        ("student_id", L), ("nis", S), ("name", S), ("gender", S), ("birth_place", S), ("birth_date", D),
        ("address", S), ("guardian", S), ("phone", S), ("status", S), ("class_id", L), ("major_id", L),
        ("created_at", TS), ("updated_at", TS),
    ),
    "classes": _schema(("class_id", L), ("class_name", S)),
    "majors": _schema(("major_id", L), ("major_name", S)),
    "statuses": _schema(
        ("status_id", L), ("student_id", L), ("day", D), ("status", S), ("note", S), ("updated_by", L),
        ("created_at", TS), ("updated_at", TS),
    ),
    "school_calendar": _schema(("id", L), ("day", D), ("status", S), ("created_at", TS), ("updated_at", TS)),
    "devices": _schema(("id", L), ("device_id", S), ("last_seen", TS)),
    "status_edits": _schema(
        ("seq", L), ("student_id", L), ("year", I), ("month", I), ("day_of_month", I), ("status", S),
    ),
    "calendar_changes": _schema(("seq", L), ("day", S), ("status", S)),
    "class_changes": _schema(("seq", L), ("op", S), ("id", L), ("name", S)),
    "major_changes": _schema(("seq", L), ("op", S), ("id", L), ("name", S)),
    "student_forms": _schema(
        ("seq", L), ("action", S), ("student_id", L), ("nis", S), ("name", S), ("gender", S),
        ("birth_place", S), ("birth_date", S), ("address", S), ("guardian", S), ("phone", S), ("status", S),
        ("class_ref", S), ("major_ref", S), ("card_ref", S),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``name.parquet`` (a file or a folder) or ``name``."""
    for candidate in (f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{root.rstrip('/')}/{name}.parquet"


# partition column of a tap history stored one folder per tap date
TAP_DATE = "tap_date"


def _partitioned_by_tap_date(path: str) -> bool:
    return os.path.isdir(path) and any(e.startswith(f"{TAP_DATE}=") for e in os.listdir(path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one attendance table stored as Parquet under ``root``.

    A tap history stored partitioned by tap date keeps its ``tap_date`` column, so that
    day and month filters prune whole partitions (see ``operators.resolve.taps_between``)."""
    path = table_path(root, name)
    if name == "taps" and _partitioned_by_tap_date(path):
        schema = T.StructType(SCHEMAS[name].fields + [T.StructField(TAP_DATE, T.DateType(), True)])
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class TableSource:
    """Reads the attendance tables of one data folder, each with its explicit schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
