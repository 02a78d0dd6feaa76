"""Laws that hold for any tap history, checked on generated (made-up) taps."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import golden
from rollcall.operators import daily, grid

UIDS = ["A1", "B2", "B3", "C4", "E6", "F0", "ZZ", "a1", ""]
START = dt.datetime(2024, 1, 25)

tap_lists = st.lists(
    st.tuples(st.sampled_from(UIDS), st.sampled_from(["d1", "d2"]),
              st.integers(min_value=0, max_value=20 * 24 * 3600 - 1), st.integers(min_value=0, max_value=999_999)),
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _taps(spark, g, rows):
    data = [(i + 1, uid, dev, START + dt.timedelta(seconds=s, microseconds=us))
            for i, (uid, dev, s, us) in enumerate(rows)]
    return spark.createDataFrame(data, g["taps"].schema)


@SETTINGS
@given(rows=tap_lists)
def test_grid_has_every_day_of_every_tapping_student(spark, rows):
    g = golden.frames(spark)
    taps = _taps(spark, g, rows)
    for year, month in ((2024, 1), (2024, 2)):
        out = grid.attendance_grid(taps, g["cards"], g["students"], g["statuses"], g["school_calendar"],
                                   year, month, dt.datetime(2024, 2, 5, 12), "report",
                                   classes=g["classes"], majors=g["majors"])
        owners = {"A1": 1, "B2": 2, "B3": 3, "C4": 4, "E6": 6}
        tapping = {owners[u] for u, _, s, us in rows if u in owners
                   and (START + dt.timedelta(seconds=s, microseconds=us)).month == month}
        assert out.count() == len(tapping) * calendar.monthrange(year, month)[1]
        assert {r.student_id for r in out.select("student_id").distinct().collect()} == tapping


@SETTINGS
@given(rows=tap_lists, day_offset=st.integers(min_value=0, max_value=19))
def test_present_and_absent_students_partition_the_roster(spark, rows, day_offset):
    g = golden.frames(spark)
    taps = _taps(spark, g, rows)
    day = (START + dt.timedelta(days=day_offset)).date()
    present = [r.student_id for r in daily.presence_board(taps, g["cards"], g["students"], day).collect()]
    absent = [r.student_id for r in daily.absentees(g["students"], g["cards"], taps, day).collect()]
    assert sorted(present + absent) == [1, 2, 3, 4, 5, 6]


NIS_POOL = ["N1", "N2", "N3", "N4", "N5"]
form_lists = st.lists(
    st.tuples(st.sampled_from(["create", "update"]), st.sampled_from([1, 2, 3, 9]), st.sampled_from(NIS_POOL),
              st.sampled_from(["1", "2", " 1", "x", "07"]), st.sampled_from(["", "100", "101", "102", "abc"])),
    min_size=1, max_size=12)


change_lists = st.lists(
    st.tuples(st.sampled_from(["insert", "rename", "delete"]), st.sampled_from([1, 2, 3, 99]),
              st.sampled_from(["A", "B", "C", "D", ""])),
    min_size=1, max_size=10)


@SETTINGS
@given(rows=change_lists)
def test_dimension_rounds_equal_row_by_row(spark, rows):
    # made-up class changes over a tiny pool of names, so renames free names for later inserts;
    # id 99 never exists (changes to rows inserted by the same change table are out of scope)
    from test_models import reference_merge
    from rollcall.operators.dimensions import merge_dimension
    from rollcall.sources.tables import SCHEMAS

    t0 = dt.datetime(2024, 1, 1)
    classes = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], SCHEMAS["classes"])
    students = spark.createDataFrame([(9, "n", "x", "L", None, None, None, None, None, "aktif", 1, 1, t0, t0)],
                                     SCHEMAS["students"])
    changes = [(seq, op, None if op == "insert" else rid, None if op == "delete" else name)
               for seq, (op, rid, name) in enumerate(rows, start=1)]
    ch = spark.createDataFrame(changes, "seq long, op string, id long, name string")
    table, outcomes = merge_dimension(classes, ch, students)
    names, want, _ = reference_merge({1: "A", 2: "B", 3: "C"}, changes, {1})
    assert {r.seq: r.outcome for r in outcomes.collect()} == want
    assert sorted(r.class_name for r in table.collect()) == sorted(names.values())
