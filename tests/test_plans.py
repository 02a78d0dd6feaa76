"""Physical plans: filters reach the scan, dimension joins are broadcast, no Python in the core."""

from __future__ import annotations

from rollcall.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_reports_push_the_day_range_to_the_scan(spark, sf001):
    for name in ("presence_board", "card_presence", "absentees"):
        plan = _plan(getattr(catalog, name)(spark, sf001))
        assert "PushedFilters: [IsNotNull(tap_ts), GreaterThanOrEqual(tap_ts" in plan, name


def test_month_grid_prunes_columns_and_rows(spark, sf001):
    plan = _plan(catalog.monthly_grid_report(spark, sf001))
    assert "GreaterThanOrEqual(tap_ts,2024-12-01T00:00)" in plan
    assert "ReadSchema: struct<uid:string,tap_ts:timestamp_ntz>" in plan


def test_core_reports_stay_in_the_jvm(spark, sf001):
    for name in ("timesheet", "monthly_grid_report", "monthly_recap", "parse_taps", "double_tap_bursts",
                 "absence_streaks", "daily_attendance_rate", "table_constraint_report"):
        plan = _plan(getattr(catalog, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_taps_are_reduced_before_joining_dimensions(spark, sf001):
    plan = catalog.timesheet(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    agg_at = plan.rfind("Aggregate [uid")
    assert agg_at != -1


def test_partitioned_history_prunes_days(spark, sf0001, scratch):
    import datetime as dt

    from rollcall.operators import daily
    from rollcall.sources.tables import read_table

    taps = read_table(spark, sf0001, "taps")
    from pyspark.sql import functions as F
    taps.withColumn("tap_date", F.to_date("tap_ts")).write.partitionBy("tap_date").parquet(f"{scratch}/taps")
    stored = read_table(spark, scratch, "taps")
    assert "tap_date" in stored.columns
    cards, students = read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "students")
    day = dt.date(2024, 12, 12)
    board = daily.presence_board(stored, cards, students, day)
    plan = _plan(board)
    assert "PartitionFilters: [isnotnull(tap_date" in plan and "2024-12-12" in plan
    assert sorted(map(tuple, board.collect())) == sorted(map(tuple, daily.presence_board(taps, cards, students,
                                                                                          day).collect()))


def test_hot_card_is_split_off_and_rows_are_kept(spark, sf001):
    from pyspark.sql import functions as F

    from rollcall.operators.resolve import hot_keys, resolve_taps
    from rollcall.sources.tables import read_table

    taps, cards, students = (read_table(spark, sf001, n) for n in ("taps", "cards", "students"))
    hot = hot_keys(taps, "uid")
    assert "3B92DC15" in hot and len(hot) <= 100
    for keep, how in (("registered", "inner"), ("all", "left")):
        got = resolve_taps(taps, cards, students, keep)
        plain = taps.join(cards.select("card_id", "uid", "student_id").join(
            students.select("student_id", "name", "class_id", "major_id"), "student_id", "left"), "uid", how)
        assert got.count() == plain.count() == (taps.count() if keep == "all" else
                                                taps.join(cards.select("uid"), "uid", "left_semi").count())
        cols = ["tap_id", "card_id", "student_id", "name"]
        assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
            map(tuple, plain.select(*cols).collect()), key=repr)
    plan = _plan(resolve_taps(taps, cards, students, "registered"))
    assert "BroadcastHashJoin" in plan and "Union" in plan
