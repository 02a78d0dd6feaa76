"""Reports without a SQL statement, checked against plain-Python readings or exact answers."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from test_ingest import KEY, reference_outcome
from rollcall.plans import catalog
from rollcall.sources.tables import read_table

JAKARTA = dt.timezone(dt.timedelta(hours=7))


def test_reject_report_matches_reference(spark, sf001):
    req = read_table(spark, sf001, "tap_requests").collect()
    per_day = collections.Counter()
    rejects = collections.Counter()
    for r in req:
        outcome, _, dev, _, _ = reference_outcome(bytes(r.body), r.signature, KEY)
        day = r.received_at.replace(tzinfo=dt.timezone.utc).astimezone(JAKARTA).date()
        per_day[day] += 1
        if outcome != "accepted":
            rejects[(day, dev, outcome)] += 1
    got = {(r.day, r.device_id, r.outcome): (r.requests, r.share)
           for r in catalog.request_reject_report(spark, sf001).collect()}
    assert set(got) == set(rejects)
    for k, n in rejects.items():
        assert got[k][0] == n and abs(got[k][1] - n / per_day[k[0]]) < 1e-12


def test_retries_match_reference(spark, sf001):
    req = read_table(spark, sf001, "tap_requests").collect()
    groups = collections.defaultdict(list)
    for r in req:
        if r.signature == hmac.new(KEY.encode(), bytes(r.body), hashlib.sha256).hexdigest():
            groups[(bytes(r.body), r.signature)].append(r.received_at)
    want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(bytes(r.body), r.signature): (r.copies, r.first_received, r.last_received)
           for r in catalog.retry_duplicates(spark, sf001).collect()}
    assert got == want


def test_approximate_reports_stay_within_bounds(spark, sf001):
    taps = read_table(spark, sf001, "taps")
    exact = {r.day: (r.n, r.t) for r in taps.groupBy(F.to_date("tap_ts").alias("day")).agg(
        F.countDistinct("uid").alias("n"), F.count(F.lit(1)).alias("t")).collect()}
    got = {r.day: (r.cards, r.taps) for r in catalog.approx_daily_active_cards(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, (n, t) in exact.items():
        assert got[d][1] == t and abs(got[d][0] - n) <= 0.05 * n

    from rollcall.operators.resolve import arrivals
    t = catalog._t(spark, sf001)
    arr = (arrivals(t.taps, t.cards, t.students, student_cols=("class_id",))
           .join(t.classes, "class_id").select("class_name", (F.col("arrival_micros") / 1e6).alias("s")).collect())
    per_class = collections.defaultdict(list)
    for r in arr:
        per_class[r.class_name].append(r.s)
    for r in catalog.approx_arrival_quantiles(spark, sf001).collect():
        values = sorted(per_class[r.class_name])
        n = len(values)
        assert r.arrivals == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_dashboard_sections_equal_their_reports(spark, sf001):
    got = {r.section: r.rows for r in catalog.daily_dashboard(spark, sf001).collect()}
    board = catalog.presence_board(spark, sf001)
    assert got == {
        "present": board.count(), "home": board.filter(F.col("state") == "PULANG").count(),
        "cards": catalog.card_presence(spark, sf001).count(), "absent": catalog.absentees(spark, sf001).count(),
        "latest": 50, "online": catalog.device_status(spark, sf001).filter("online").count(),
    }


def test_tap_history_partitions(spark, sf001):
    out = {r.tap_date: (r.taps, r.first_tap_id, r.last_tap_id) for r in
           catalog.partition_tap_history(spark, sf001).collect()}
    taps = read_table(spark, sf001, "taps")
    want = {r.d: (r.n, r.lo, r.hi) for r in taps.groupBy(F.to_date("tap_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.min("tap_id").alias("lo"), F.max("tap_id").alias("hi")).collect()}
    assert out == want


def test_meetings_of_pairs_are_spread_by_their_number(spark, monkeypatch):
    from rollcall.operators import encounters

    # made-up taps: students 1 to 6 within a few seconds on three days, student 7 a minute later
    taps = spark.sql("""SELECT 1L AS tap_id, concat('u', s) AS uid, 'd1' AS device_id,
        CAST(concat('2024-01-0', d, ' 07:0', if(s = 7, 1, 0), ':0', s % 4) AS timestamp_ntz) AS tap_ts
        FROM (SELECT explode(sequence(1, 7)) AS s), (SELECT explode(sequence(1, 3)) AS d)""")
    cards = spark.sql("SELECT s AS card_id, concat('u', s) AS uid, s AS student_id FROM (SELECT explode(sequence(1L, 7L)) AS s)")
    students = spark.sql("SELECT s AS student_id, 'n' AS name, 1L AS class_id, 1L AS major_id FROM (SELECT explode(sequence(1L, 7L)) AS s)")
    monkeypatch.setattr(encounters, "MEETINGS_PER_TASK", 5)
    found = encounters.proxy_tap_pairs(taps, cards, students)
    assert found.rdd.getNumPartitions() == 23
    assert sorted((r.student_a, r.student_b, r.days) for r in found.collect()) == [(a, b, 3) for a in range(1, 7) for b in range(a + 1, 7)]
