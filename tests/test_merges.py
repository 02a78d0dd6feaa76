"""Order-dependent merges against row-by-row references, and their laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import reference_sim
from rollcall.functions.ids import assign_ids
from rollcall.sources.tables import read_table

AT = dt.datetime(2024, 12, 13, 5, 0, 0)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_assign_ids_unique_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("k"))
    out = assign_ids(df, "new_id", ["k"], 100).collect()
    pairs = sorted((r.k, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(101, 5101))


def _form_inputs(spark, root):
    students = read_table(spark, root, "students")
    cards = read_table(spark, root, "cards")
    fs = read_table(spark, root, "student_forms")
    classes, majors = read_table(spark, root, "classes"), read_table(spark, root, "majors")
    py_students = {r.student_id: {k: r[k] for k in reference_sim.FIELDS} | {"class_id": r.class_id,
                                                                           "major_id": r.major_id}
                   for r in students.collect()}
    py_cards = {r.card_id: r.student_id for r in cards.collect()}
    py_forms = [r.asDict() for r in fs.collect()]
    ids = ({r.class_id for r in classes.collect()}, {r.major_id for r in majors.collect()})
    return students, cards, fs, classes, majors, py_students, py_cards, py_forms, ids


def test_few_rows_are_numbered_in_one_range(spark, monkeypatch):
    from rollcall.functions import ids

    df = spark.createDataFrame([(k // 3,) for k in range(90)], "k int")
    assert ids.in_ranges(df, ["k"]).rdd.getNumPartitions() == 1
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 10)
    assert ids.in_ranges(df, ["k"]).rdd.getNumPartitions() == 10
    out = assign_ids(df, "new_id", ["k"], 5).orderBy("new_id").collect()
    assert [(r.new_id, r.k) for r in out] == [(6 + k, k // 3) for k in range(90)]
