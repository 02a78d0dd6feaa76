"""Hand-derived results on the small golden data set, under several session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from rollcall.functions.signing import hmac_sha256_hex
from rollcall.operators import daily, grid, registry

ZONES = ["UTC", "Asia/Jakarta", "America/New_York"]

TIMESHEET = [
    ("2024-01-10", "Ani", "07:30:00", "15:10:05", "-", "-", "01:10:05", "07:40:05"),
    ("2024-01-10", "Budi", "06:45:00", "06:45:00", "-", "09:15:00", "-", "00:00:00"),
    ("2024-01-10", "eko", "14:30:00", "14:30:00", "07:00:00", "-", "00:30:00", "00:00:00"),
    ("2024-01-09", "Ani", "07:01:00", "13:59:59", "-", "02:00:01", "-", "06:58:59"),
    ("2024-01-08", "Ani", "07:00:59", "14:00:00", "-", "-", "-", "06:59:01"),
    ("2024-01-08", "Budi", "07:30:01", "16:00:00", "00:00:01", "-", "02:00:00", "08:29:59"),
    ("2024-01-07", "Ani", "08:00:00", "08:00:00", "00:30:00", "08:00:00", "-", "00:00:00"),
    ("2023-12-31", "Ani", "23:59:59", "23:59:59", "16:29:59", "-", "09:59:59", "00:00:00"),
]

CARD_PRESENCE = [
    ("A1", "Ani", "07:30:00", "15:10:05", "PULANG"),
    ("B2", "Budi", "06:45:00", None, "MASUK"),
    ("E6", "eko", "14:30:00", "14:30:00", "PULANG"),
    ("F0", "Belum Terdaftar", "08:00:00", None, "MASUK"),
]

GRID = {
    "export": {1: ["ALPA", "LIBUR", "OK", "OK", "LATE", ""], 2: ["ALPA", "LIBUR", "IJIN", "OK", "OK", ""],
               3: ["ALPA", "LIBUR", "LATE", "ALPA", "", ""], 6: ["ALPA", "LIBUR", "ALPA", "ALPA", "LATE", ""]},
    "report": {1: ["ALPA", "LIBUR", "OK", "OK", "LATE", ""], 2: ["ALPA", "LIBUR", "IJIN", "OK", "OK", ""],
               3: ["ALPA", "LIBUR", "LATE", "ALPA", "ALPA", ""], 6: ["ALPA", "LIBUR", "ALPA", "ALPA", "LATE", ""]},
    "edit": {1: ["ALPA", "LIBUR", "OK", "LATE", "LATE", ""], 2: ["ALPA", "LIBUR", "IJIN", "OK", "OK", ""],
             3: ["ALPA", "LIBUR", "LATE", "ALPA", "", ""], 6: ["ALPA", "LIBUR", "ALPA", "ALPA", "LATE", ""]},
}


@pytest.fixture(params=ZONES)
def g(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield golden.frames(spark)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_timesheet_merges_namesakes(g):
    out = daily.timesheet(g["taps"], g["cards"], g["students"])
    rows = [(str(r.day), r.name, r.check_in, r.check_out, r.late_by, r.early_leave, r.overtime, r.worked)
            for r in out.collect()]
    assert rows == TIMESHEET


def test_timesheet_by_id_keeps_namesakes_apart(g):
    out = daily.timesheet(g["taps"], g["cards"], g["students"], by="id")
    budi_8 = {r.student_id: r.check_in for r in out.filter("day = '2024-01-08' and name = 'Budi'").collect()}
    assert budi_8 == {2: "07:30:01", 3: "07:31:00"}


def test_card_presence_and_board(g):
    day = dt.date(2024, 1, 10)
    cp = sorted(tuple(r) for r in daily.card_presence(g["taps"], g["cards"], g["students"], day).collect())
    assert cp == CARD_PRESENCE
    board = daily.presence_board(g["taps"], g["cards"], g["students"], day).collect()
    assert [(r.uid, r.name, r.check_in, r.check_out, r.state) for r in board] == [
        c for c in CARD_PRESENCE if c[0] != "F0"]
    absent = daily.absentees(g["students"], g["cards"], g["taps"], day).collect()
    assert sorted(r.student_id for r in absent) == [3, 4, 5]
    # present and absent students partition the roster
    assert sorted([r.student_id for r in board] + [r.student_id for r in absent]) == [1, 2, 3, 4, 5, 6]


def test_latest_taps_names_only_owned_cards(g):
    out = daily.latest_taps(g["taps"], g["cards"], g["students"], n=3).collect()
    assert [r.tap_id for r in out] == [6, 12, 14]
    assert [r.name for r in out] == ["Ani", "eko", None]
    assert out[0].tap_time == "2024-01-10 15:10:05"


@pytest.mark.parametrize("variant", ["export", "report", "edit"])
def test_grid_variants(g, variant):
    out = grid.attendance_grid(g["taps"], g["cards"], g["students"], g["statuses"], g["school_calendar"], 2024, 1,
                               golden.AS_OF, variant, classes=g["classes"], majors=g["majors"])
    assert out.count() == 4 * 31
    got = {}
    for r in out.filter(F.dayofmonth("day").between(6, 11)).orderBy("student_id", "day").collect():
        got.setdefault(r.student_id, []).append(r.status)
    assert got == GRID[variant]


def test_grid_cells(g):
    out = grid.attendance_grid(g["taps"], g["cards"], g["students"], g["statuses"], g["school_calendar"], 2024, 1,
                               golden.AS_OF, "report", classes=g["classes"], majors=g["majors"])
    cells = {(r.student_id, r.day.day): r.cell for r in out.collect()}
    assert cells[(1, 8)] == "07:00" and cells[(1, 7)] == "LIBUR" and cells[(2, 9)] == ""
    view = grid.attendance_grid(g["taps"], g["cards"], g["students"], g["statuses"], g["school_calendar"], 2024, 1,
                                golden.AS_OF, "view", classes=g["classes"], majors=g["majors"])
    vcells = {(r.student_id, r.day.day): r.cell for r in view.collect()}
    assert {sid for sid, _ in vcells} == {1, 2, 3}
    assert vcells[(2, 8)] == "I" and vcells[(3, 9)] == "A" and vcells[(1, 7)] == "L" and vcells[(1, 11)] == "-"
    export = grid.attendance_grid(g["taps"], g["cards"], g["students"], g["statuses"], g["school_calendar"], 2024,
                                  1, golden.AS_OF, "export", classes=g["classes"], majors=g["majors"])
    ecells = {(r.student_id, r.day.day): r.cell for r in export.collect()}
    assert ecells[(3, 10)] == "-" and ecells[(2, 8)] == "IJIN" and ecells[(6, 10)] == "14:30"


def test_device_limit_is_inclusive(spark):
    as_of = dt.datetime(2024, 1, 10, 17, 0, 0)
    devices = spark.createDataFrame(
        [(1, "on", as_of - dt.timedelta(seconds=30)), (2, "off", as_of - dt.timedelta(seconds=31)),
         (3, "late", as_of + dt.timedelta(seconds=5)),
         (4, "micro", as_of - dt.timedelta(seconds=30, microseconds=1))],
        "id long, device_id string, last_seen timestamp")
    out = {r.device_id: r.online for r in registry.device_status(devices, as_of).collect()}
    assert out == {"on": True, "off": False, "late": True, "micro": False}


def test_signature_vector(spark):
    body = b'{"uid":"A1","device_id":"d1","waktu":"2024-01-08 07:00:59"}'
    df = spark.createDataFrame([(bytearray(body),)], "body binary")
    got = df.select(hmac_sha256_hex("body", "secret")).first()[0]
    assert got == "960ef899e0b26349fa1056f36134f8657e451c16424f4616ddb333524c13f4e8"


def test_durations_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        g = golden.frames(spark)
        # made-up taps around the 2024-03-10 clock change of the session zone
        taps = spark.createDataFrame([(1, "A1", "d1", dt.datetime(2024, 3, 10, 1, 30)),
                                      (2, "A1", "d1", dt.datetime(2024, 3, 10, 2, 30)),
                                      (3, "A1", "d1", dt.datetime(2024, 3, 10, 3, 30))], g["taps"].schema)
        out = daily.timesheet(taps, g["cards"], g["students"]).collect()
        assert [(r.check_in, r.check_out, r.worked) for r in out] == [("01:30:00", "03:30:00", "02:00:00")]
        latest = daily.latest_taps(taps, g["cards"], g["students"]).collect()
        assert [r.tap_time for r in latest] == ["2024-03-10 03:30:00", "2024-03-10 02:30:00", "2024-03-10 01:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
