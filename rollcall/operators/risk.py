"""Absence risk: the chance that a student does not tap in on an upcoming school day.

Training rows are (student, school day) before a cut-off date, labelled 1 when the
student had no tap through their own card that day.  Each training row's features
use only the student's earlier school days - overall absence share, share over the
last ten school days, share on the same weekday, and whether they were absent on the
previous school day - so the model learns from what was known at the time.  Scoring
rows use the features as of the cut-off.  The model is Spark ML logistic regression,
fitted on the executors; per-student windows hold at most one row per school day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.patterns import present_days, school_days
from rollcall.operators.resolve import owners

FEATURES = ["prior_share", "recent_share", "weekday_share", "absent_before", "history"]
RECENT_DAYS = 10


def _labelled(spark: SparkSession, taps, cards, students, calendar, start, end) -> DataFrame:
    days = school_days(spark, calendar, start, end)
    roster = owners(cards, students, ()).select("student_id").distinct()
    grid = roster.select("student_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    grid = grid.join(F.broadcast(days), "day", "left_semi")
    pres = present_days(taps, cards, students, days).distinct().withColumn("present", F.lit(1))
    return grid.join(pres, ["student_id", "day"], "left").select(
        "student_id", "day", F.when(F.col("present").isNull(), 1.0).otherwise(0.0).alias("label"))


def _features_before(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("student_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-RECENT_DAYS, -1)
    wd = Window.partitionBy("student_id", F.dayofweek("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "*",
        F.coalesce(F.avg("label").over(before), F.lit(0.5)).alias("prior_share"),
        F.coalesce(F.avg("label").over(recent), F.lit(0.5)).alias("recent_share"),
        F.coalesce(F.avg("label").over(wd), F.lit(0.5)).alias("weekday_share"),
        F.coalesce(F.lag("label").over(w), F.lit(0.5)).alias("absent_before"),
        F.least(F.count(F.lit(1)).over(before) / F.lit(50.0), F.lit(1.0)).alias("history"),
    )


def absence_risk_scores(spark: SparkSession, taps: DataFrame, cards: DataFrame, students: DataFrame,
                        calendar: DataFrame, term_start: dt.date, cutoff: dt.date, score_end: dt.date) -> DataFrame:
    """Risk in [0, 1] per (student with a card, school day from ``cutoff`` to ``score_end``)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    last_train = cutoff - dt.timedelta(days=1)
    train = _features_before(_labelled(spark, taps, cards, students, calendar, term_start, last_train))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        assembler.transform(train))

    # features as of the cut-off: one row per student, over all training days
    hist = _labelled(spark, taps, cards, students, calendar, term_start, last_train)
    w = Window.partitionBy("student_id").orderBy(F.desc("day"))
    ranked = hist.withColumn("_r", F.row_number().over(w))
    per_student = ranked.groupBy("student_id").agg(
        F.avg("label").alias("prior_share"),
        F.avg(F.when(F.col("_r") <= RECENT_DAYS, F.col("label"))).alias("recent_share"),
        F.max_by("label", "day").alias("absent_before"),
        F.least(F.count(F.lit(1)) / F.lit(50.0), F.lit(1.0)).alias("history"),
    )
    per_weekday = hist.groupBy("student_id", F.dayofweek("day").alias("_dow")).agg(
        F.avg("label").alias("weekday_share"))
    days = school_days(spark, calendar, cutoff, score_end)
    roster = owners(cards, students, ()).select("student_id").distinct()
    score = (roster.select("student_id", F.explode(F.sequence(F.lit(cutoff), F.lit(score_end))).alias("day"))
             .join(F.broadcast(days), "day", "left_semi")
             .join(per_student, "student_id", "left")
             .withColumn("_dow", F.dayofweek("day"))
             .join(per_weekday, ["student_id", "_dow"], "left"))
    for c in FEATURES:
        score = score.withColumn(c, F.coalesce(F.col(c), F.lit(0.5 if c != "history" else 0.0)))
    scored = model.transform(assembler.transform(score))
    return scored.select("student_id", "day", vector_to_array("probability")[1].alias("risk"))
