"""Streaming views equal their batch reports, with files arriving out of order and a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators import daily, ingest
from rollcall.plans.jobs import ingest_requests
from rollcall.plans.store import TableStore
from rollcall.sources.tables import read_table
from rollcall.streaming import live

KEY = "gate-demo-secret-2024"


def _split(spark, df, order_cols, folder, parts=4, order=(2, 0, 3, 1)):
    bucket = F.ntile(parts).over(Window.orderBy(*order_cols)) - 1
    tagged = df.withColumn("_b", bucket).cache()
    paths = []
    for b in order:
        path = f"{folder}/part-{b}"
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, df, order_cols, landing, staging):
    """Writes the rows as four files; returns a function that lands the next n of them."""
    import os
    import shutil
    paths = _split(spark, df, order_cols, staging)
    os.makedirs(landing, exist_ok=True)
    state = {"next": 0}

    def land(n):
        for p in paths[state["next"]:state["next"] + n]:
            shutil.copytree(p, f"{landing}/{os.path.basename(p)}")
        state["next"] += n
    return land


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def stage(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/store", sf0001)
    return store, f"{scratch}/landing", f"{scratch}/staging"


def test_live_presence_equals_batch(spark, sf0001, stage):
    store, landing, staging = stage
    taps = read_table(spark, sf0001, "taps")
    land = _land(spark, taps, ["tap_id"], landing, staging)
    land(2)
    live.live_presence(store, f"{landing}/*", max_files_per_trigger=1)
    land(2)
    got = live.live_presence(store, f"{landing}/*", max_files_per_trigger=1)
    cards, students = read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "students")
    want = live.presence_view(live.presence_state(taps), cards, students)
    cols = ["day", "uid", "name", "check_in", "check_out", "state"]
    assert _sorted(got, cols) == _sorted(want, cols)
    one_day = daily.card_presence(taps, cards, students, dt.date(2024, 12, 12))
    assert _sorted(got.filter("day = '2024-12-12'"), cols[1:]) == _sorted(one_day, cols[1:])
    day = dt.date(2024, 12, 12)
    assert [tuple(r) for r in live.live_presence_board(store, day).collect()] == [
        tuple(r) for r in daily.presence_board(taps, cards, students, day).collect()]
    assert [tuple(r) for r in live.live_absentees(store, day).collect()] == [
        tuple(r) for r in daily.absentees(students, cards, taps, day).collect()]


def test_live_latest_and_device_taps_equal_batch(spark, sf0001, stage):
    store, landing, staging = stage
    taps = read_table(spark, sf0001, "taps")
    land = _land(spark, taps, ["tap_ts", "tap_id"], landing, staging)
    land(3)
    live.live_latest_taps(store, f"{landing}/*", max_files_per_trigger=1)
    live.live_daily_device_taps(store, f"{landing}/*", max_files_per_trigger=1)
    land(1)
    latest = live.live_latest_taps(store, f"{landing}/*", max_files_per_trigger=1)
    per_device = live.live_daily_device_taps(store, f"{landing}/*", max_files_per_trigger=1)
    cards, students = read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "students")
    assert [tuple(r) for r in latest.collect()] == [tuple(r) for r in daily.latest_taps(taps, cards, students).collect()]
    want = taps.groupBy(F.to_date("tap_ts").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("taps"), F.countDistinct("uid").alias("cards"), F.min("tap_ts").alias("first_tap"),
        F.max("tap_ts").alias("last_tap"))
    cols = ["day", "device_id", "taps", "cards", "first_tap", "last_tap"]
    assert _sorted(per_device, cols) == _sorted(want, cols)


def test_request_streams_equal_batch(spark, sf0001, stage, scratch):
    store, landing, staging = stage
    req = read_table(spark, sf0001, "tap_requests")
    land = _land(spark, req, ["received_at", "body", "signature"], landing, staging)
    land(1)
    ingest_requests(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    live.live_feed(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    live.live_reject_counts(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    land(3)
    counts = ingest_requests(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    feed = live.live_feed(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    hourly = live.live_reject_counts(store, f"{landing}/*", KEY, max_files_per_trigger=1)

    batch = TableStore(spark, f"{scratch}/batch", sf0001)
    batch_counts = ingest_requests(batch, f"{sf0001}/tap_requests.parquet", KEY)
    assert _sorted(counts, ["outcome", "requests"]) == _sorted(batch_counts, ["outcome", "requests"])
    cols = ["card_id", "uid", "student_id", "created_at", "updated_at"]
    assert _sorted(store.table("cards"), cols) == _sorted(batch.table("cards"), cols)
    cols = ["id", "device_id", "last_seen"]
    assert _sorted(store.table("devices"), cols) == _sorted(batch.table("devices"), cols)
    cols = ["uid", "device_id", "tap_ts"]
    assert _sorted(store.table("taps"), cols) == _sorted(batch.table("taps"), cols)
    assert store.table("taps").select("tap_id").distinct().count() == store.table("taps").count()
    cols = ["body", "signature", "received_at", "reason"]
    assert _sorted(store.appended("quarantine"), cols) == _sorted(batch.appended("quarantine"), cols)

    parsed = ingest.parse_requests(req, KEY)
    want_feed = live.feed_messages(parsed, read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "students"))
    cols = ["received_at", "uid", "nama", "device_id", "waktu", "message"]
    assert _sorted(feed, cols) == _sorted(want_feed, cols)
    assert all(m.message.startswith('{"uid":') for m in feed.limit(5).collect())
    from rollcall.functions.clock import utc_hour
    want_hourly = parsed.groupBy(utc_hour("received_at").alias("hour"), "outcome").agg(F.count(F.lit(1)).alias("requests"))
    assert _sorted(hourly, ["hour", "outcome", "requests"]) == _sorted(want_hourly, ["hour", "outcome", "requests"])

    as_of = dt.datetime(2024, 12, 20, 9, 0, 0)
    live_dev = live.live_device_last_seen(store, f"{landing}/*", KEY, as_of, max_files_per_trigger=1)
    from rollcall.operators.registry import device_status
    want_dev = device_status(ingest.touch_devices(read_table(spark, sf0001, "devices"), parsed), as_of)
    assert _sorted(live_dev, ["device_id", "last_seen", "online"]) == _sorted(want_dev, ["device_id", "last_seen",
                                                                                          "online"])

    # a rerun over the same files changes nothing
    again = ingest_requests(store, f"{landing}/*", KEY, max_files_per_trigger=1)
    assert _sorted(again, ["outcome", "requests"]) == _sorted(counts, ["outcome", "requests"])


def test_stored_registries_equal_the_operators(spark, sf001):
    from rollcall.plans import catalog
    pairs = [(catalog.register_cards, catalog.register_cards_snapshot),
             (catalog.touch_devices, catalog.touch_devices_snapshot),
             (catalog.append_taps, catalog.append_taps_history)]
    for stored, pure in pairs:
        a, b = stored(spark, sf001), pure(spark, sf001)
        assert _sorted(a, b.columns) == _sorted(b, b.columns), stored.__name__
