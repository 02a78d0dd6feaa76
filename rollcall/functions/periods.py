"""Period, cohort and arrival predicates shared by the reports.

Periods are always written as ranges on the date or timestamp column, never as
``month(col) = m``: a range reaches the Parquet scan as a pushed filter (and prunes
date partitions), an extracted month does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import in_day_range, micros_of_day, month_bounds
from rollcall.policy import DEFAULT_POLICY, Policy


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("timestamp", "timestamp_ntz")


def in_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "day") -> DataFrame:
    """Rows whose date (or wall-clock timestamp) falls in ``start .. end``, both ends included."""
    if _is_timestamp(df, column):
        return df.filter(in_day_range(column, start, end + dt.timedelta(days=1)))
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def on_day(df: DataFrame, day: dt.date, column: str = "day") -> DataFrame:
    """Rows of one day: ``[00:00, next 00:00)`` for timestamps."""
    return in_range(df, day, day, column)


def in_month(df: DataFrame, year: int, month: int, column: str = "day") -> DataFrame:
    """Rows of one calendar month."""
    first, nxt = month_bounds(year, month)
    return in_range(df, first, nxt - dt.timedelta(days=1), column)


def in_cohort(df: DataFrame, class_id=None, major_id=None) -> DataFrame:
    """Optional class and major filter, added only for the values given (``None`` means all)."""
    if class_id is not None:
        df = df.filter(F.col("class_id") == F.lit(class_id))
    if major_id is not None:
        df = df.filter(F.col("major_id") == F.lit(major_id))
    return df


def arrival_status(first_tap, late_from: str | None = None, policy: Policy = DEFAULT_POLICY) -> Column:
    """'LATE' when the first tap's time of day (fraction included) is at or after the
    cut-off (the grid's 07:01:00 by default), else 'OK'."""
    from rollcall.policy import clock_seconds

    cut = policy.micros("grid_late_from") if late_from is None else clock_seconds(late_from) * 1_000_000
    return F.when(micros_of_day(first_tap) >= F.lit(cut), "LATE").otherwise("OK")


def classify_arrival(daily: DataFrame, late_from: str | None = None, column: str = "first_tap",
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``status`` ('OK' / 'LATE') to per-day first taps."""
    return daily.withColumn("status", arrival_status(F.col(column), late_from, policy))
