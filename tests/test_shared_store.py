"""One store for several jobs, unusual request bodies, and the reader and card lists.  All requests are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from rollcall.operators import ingest, patterns, registry
from rollcall.plans import jobs
from rollcall.plans.store import TableStore
from rollcall.sources.tables import read_table

KEY = "made-up-key"


def requests(spark, bodies, at, key=KEY):
    return spark.createDataFrame([(bytearray(b), hmac.new(key.encode(), b, hashlib.sha256).hexdigest(), at) for b in bodies],
                                 "body binary, signature string, received_at timestamp")


def body(uid, time="2024-12-12 07:00:00"):
    return f'{{"uid":"{uid}","device_id":"new-{uid}","waktu":"{time}"}}'.encode()


def test_unusual_bodies(spark):
    at = dt.datetime(2024, 12, 12)
    cases = {body("A"): ("accepted", "A"), body("A", "2024-12-12 07:00:00\\n"): ("time", "A"), b"\xff\xfe{}": ("payload", None),
             b'{"uid":"A","UID":"B","device_id":"d","waktu":"2024-12-12 07:00:00"}': ("accepted", "B"),
             b'{"UID":"B","uid":"A","device_id":"d","waktu":"2024-12-12 07:00:00"}': ("accepted", "A"),
             b'{"uid":"A","uid":"B","device_id":"d","waktu":"2024-12-12 07:00:00"}': ("accepted", "B"),
             b'{"uid":"A","uid":1,"device_id":"d","waktu":"2024-12-12 07:00:00"}': ("payload", None),
             b'{"uid":"A","uid":"B"}{}': ("payload", None), b'{"uid":"A","uid":"B"},{"uid":"C"}': ("payload", None)}
    found = {bytes(r.body): (r.outcome, r.uid) for r in ingest.parse_requests(requests(spark, cases, at), KEY).collect()}
    assert found == cases
    unsigned = ingest.parse_requests(requests(spark, [b"\xff\xfe"], at, "other"), KEY).collect()
    assert [r.outcome for r in unsigned] == ["signature"]


def test_jobs_on_one_store_see_each_other(spark, sf0001, scratch):
    store = TableStore(spark, scratch, sf0001)
    jobs.ingest_batch(store, requests(spark, [body("late")], dt.datetime(2024, 12, 20)), 0, KEY)
    cards = {r.uid: r.card_id for r in store.table("cards").collect()}
    readers = {r.device_id: r.id for r in store.table("devices").collect()}
    state = store.state()
    owned = store.table("cards").withColumn("student_id", F.when(F.col("uid") == "late", 1).otherwise(F.col("student_id")).cast("long"))
    store.commit(store.write_snapshot("cards", owned, state))
    jobs.ingest_batch(store, requests(spark, [body("early"), body("late")], dt.datetime(2024, 12, 19)), 1, KEY)
    after = {r.uid: r for r in store.table("cards").collect()}
    assert {u: after[u].card_id for u in cards} == cards and after["late"].student_id == 1 and after["early"].card_id not in cards.values()
    kept = {r.device_id: r for r in store.table("devices").collect()}
    assert {d: kept[d].id for d in readers} == readers and kept["new-late"].last_seen == dt.datetime(2024, 12, 20)


def test_changes_that_arrive_late_are_applied_once(spark, sf0001, scratch):
    store = TableStore(spark, scratch, sf0001)
    edits = spark.createDataFrame([(5,), (7,)], "seq long")
    state = jobs._mark_applied(store, store.state(), "edits", edits)
    late = edits.union(spark.createDataFrame([(3,)], "seq long"))
    assert [r.seq for r in jobs._unapplied(store, late, state, "edits").collect()] == [3]


def test_offline_spells(spark):
    taps = spark.createDataFrame([("a", dt.datetime(2024, 7, 17, 7)), ("A", dt.datetime(2024, 7, 20, 7))], "device_id string, tap_ts timestamp_ntz")
    devices = spark.createDataFrame([("a",), ("never",)], "device_id string")
    calendar = spark.createDataFrame([(dt.date(2024, 7, 18), "LIBUR")], "day date, status string")
    found = patterns.reader_offline_spells(spark, taps, devices, calendar, dt.date(2024, 7, 15), dt.date(2024, 7, 22)).collect()
    assert sorted((r.device_id, r.start_day.day, r.end_day.day, r.school_days) for r in found) == [
        ("A", 15, 22, 5), ("a", 15, 16, 2), ("a", 19, 22, 2), ("never", 15, 22, 5)]


def test_card_offer(spark):
    students = spark.createDataFrame([(1,), (2,), (3,)], "student_id long")
    cards = spark.createDataFrame([(10, "x", 2), (11, "y", None), (12, "z", 3)], "card_id long, uid string, student_id long")
    assert [tuple(r) for r in registry.student_card_offer(students, cards).collect()] == [(2, 10, "x", True), (2, 11, "y", False)]
    assert [tuple(r) for r in registry.student_card_offer(students, cards, 1).collect()] == [(1, 11, "y", False)]
    assert registry.student_card_offer(students, cards, 9).count() == 0


def test_stored_tables_are_read_from_the_base_folder_first(spark, sf0001, scratch):
    assert TableStore(spark, scratch, sf0001).table("cards").count() == read_table(spark, sf0001, "cards").count()


def test_many_small_loads_are_merged(spark, sf0001, scratch):
    store = TableStore(spark, scratch, sf0001)
    taps, state = store.table("taps").limit(5).select("tap_id", "uid", "device_id", "tap_ts").checkpoint(), store.state()
    before = store.table("taps").count()
    for k in range(18):
        state = store.append_taps(taps.withColumn("tap_id", F.col("tap_id") + 10**15 * (k + 1)), state, f"load-{k}")
    assert len(state["tap_loads"]) == 3
    found = store.table("taps", state)
    assert found.count() == before + 90 and found.select("tap_id").distinct().count() == before + 90
