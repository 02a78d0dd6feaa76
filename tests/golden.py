"""A small hand-checked data set: 16 taps, six students (two namesakes), an unowned
card, a card-less uid, stored statuses and a holiday.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rollcall.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 1, 10, 17, 0, 0)
T0 = dt.datetime(2023, 1, 1)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def frames(spark: SparkSession) -> dict:
    students = [(1, "Ani", 1, 1, "aktif"), (2, "Budi", 1, 1, "aktif"), (3, "Budi", 1, 1, "aktif"),
                (4, "Citra", 1, 1, "aktif"), (5, "Dewi", 1, 2, "aktif"), (6, "eko", 2, 1, "nonaktif")]
    cards = [(1, "A1", 1), (2, "B2", 2), (3, "B3", 3), (4, "C4", 4), (5, "E6", 6), (6, "F0", None)]
    taps = [
        (1, "A1", "d1", "2024-01-08 07:00:59"), (2, "A1", "d1", "2024-01-08 14:00:00"),
        (3, "A1", "d1", "2024-01-09 07:01:00"), (4, "A1", "d1", "2024-01-09 13:59:59"),
        (5, "A1", "d1", "2024-01-10 07:30:00"), (6, "A1", "d2", "2024-01-10 15:10:05"),
        (7, "B2", "d1", "2024-01-08 07:30:01"), (8, "B3", "d1", "2024-01-08 07:31:00"),
        (9, "B3", "d2", "2024-01-08 16:00:00"), (10, "B2", "d1", "2024-01-10 06:45:00"),
        (11, "B2", "d1", "2024-01-10 06:45:00"), (12, "E6", "d2", "2024-01-10 14:30:00"),
        (13, "F0", "d1", "2024-01-10 08:00:00"), (14, "ZZ", "d1", "2024-01-10 09:00:00"),
        (15, "A1", "d1", "2024-01-07 08:00:00"), (16, "A1", "d1", "2023-12-31 23:59:59"),
    ]
    statuses = [(1, 1, "2024-01-09", "OK"), (2, 2, "2024-01-08", "IJIN"), (3, 2, "2024-01-09", "OK"),
                (4, 3, "2024-01-09", "ALPA"), (5, 4, "2024-01-08", "SAKIT"), (6, 1, "2024-01-07", "SAKIT")]
    calendar = [(1, "2024-01-07", "LIBUR"), (2, "2024-01-11", "MASUK")]
    s = [(sid, f"N{sid}", name, "L", None, None, None, None, None, st, c, m, T0, T0)
         for sid, name, c, m, st in students]
    return {
        "students": spark.createDataFrame(s, SCHEMAS["students"]),
        "cards": spark.createDataFrame([(cid, uid, sid, T0, T0) for cid, uid, sid in cards], SCHEMAS["cards"]),
        "taps": spark.createDataFrame([(i, u, d, _ts(t)) for i, u, d, t in taps], SCHEMAS["taps"]),
        "statuses": spark.createDataFrame(
            [(i, sid, dt.date.fromisoformat(d), st, None, None, T0, T0) for i, sid, d, st in statuses],
            SCHEMAS["statuses"]),
        "school_calendar": spark.createDataFrame(
            [(i, dt.date.fromisoformat(d), st, T0, T0) for i, d, st in calendar], SCHEMAS["school_calendar"]),
        "classes": spark.createDataFrame([(1, "X"), (2, "XI"), (3, "XII")], SCHEMAS["classes"]),
        "majors": spark.createDataFrame([(1, "IPA"), (2, "IPS")], SCHEMAS["majors"]),
    }
