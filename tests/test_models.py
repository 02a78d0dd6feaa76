"""Dimension merges against a row-by-row reading, and the absence-risk model's ranking quality."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rollcall.operators.dimensions import merge_dimension
from rollcall.operators.patterns import present_days, school_days
from rollcall.plans import catalog
from rollcall.sources.tables import SCHEMAS


def reference_merge(rows: dict, changes: list, used: set):
    rows, out, next_id, touched = dict(rows), {}, max(rows) + 1, {}
    for seq, op, rid, name in sorted(changes):
        names = {v: k for k, v in rows.items()}
        if op == "insert":
            if not name:
                out[seq] = "empty_name"
            elif name in names:
                out[seq] = "duplicate_name"
            else:
                rows[next_id], touched[next_id], out[seq] = name, "inserted", "inserted"
                next_id += 1
        elif op == "rename":
            if rid not in rows:
                out[seq] = "not_found"
            elif name in names and names[name] != rid:
                out[seq] = "duplicate_name"
            else:
                rows[rid], touched[rid], out[seq] = name, "renamed", "renamed"
        else:
            if rid not in rows:
                out[seq] = "not_found"
            elif rid in used:
                out[seq] = "in_use"
            else:
                del rows[rid]
                out[seq] = "deleted"
    return rows, out, touched


def test_dimension_chain(spark):
    # made-up class changes where each one depends on the one before
    classes = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], SCHEMAS["classes"])
    t0 = dt.datetime(2024, 1, 1)
    students = spark.createDataFrame([(9, "n", "x", "L", None, None, None, None, None, "aktif", 1, 1, t0, t0)],
                                     SCHEMAS["students"])
    changes = [(1, "insert", None, "B"), (2, "rename", 2, "D"), (3, "insert", None, "B"), (4, "rename", 3, "A"),
               (5, "delete", 1, None), (6, "delete", 3, None), (7, "insert", None, "C"), (8, "rename", 2, "Q"),
               (9, "rename", 2, "D")]
    ch = spark.createDataFrame(changes, "seq long, op string, id long, name string")
    table, outcomes = merge_dimension(classes, ch, students)
    rows, want, touched = reference_merge({1: "A", 2: "B", 3: "C"}, changes, {1})
    assert {r.seq: r.outcome for r in outcomes.collect()} == want
    assert sorted(r.class_name for r in table.collect()) == sorted(rows.values())
    assert table.select("class_id").distinct().count() == table.count()


def test_absence_risk_ranks_absences(spark, sf001):
    scores = catalog.absence_risk_scores(spark, sf001).cache()
    t = catalog._t(spark, sf001)
    days = school_days(spark, t.school_calendar, dt.date(2024, 12, 2), dt.date(2024, 12, 13))
    pres = present_days(t.taps, t.cards, t.students, days).distinct().withColumn("p", F.lit(1))
    labelled = scores.join(pres, ["student_id", "day"], "left").select(
        "risk", F.when(F.col("p").isNull(), 1.0).otherwise(0.0).alias("label"))
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert scores.select("student_id", "day").distinct().count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.70
