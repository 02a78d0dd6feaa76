"""The live views of the school's monitor as streaming jobs over tap and request files.

Each view's final content equals the batch report over everything that has arrived,
whatever the order of the files and however often the job was stopped:

* ``live_feed`` - one JSON message per accepted request, with the owner's name;
* ``live_presence`` - per card and day: first tap and check-out, late taps correcting
  their day (min and max compose, so each batch merges into the kept rows of its days);
* ``live_latest_taps`` - the newest taps (previous top n plus the batch, cut to n);
* ``live_statuses`` - stored OK/LATE statuses, re-derived for the keys a batch touches;
* ``live_device_last_seen`` - reader last-seen times from accepted requests;
* ``live_reject_counts`` - request outcomes per UTC hour;
* ``live_daily_device_taps`` - taps and distinct cards per reader and day;
* ``live_presence_watermarked`` - presence with a lateness bound, finalised per day.

Names are attached when the view is read, from the current card and student tables,
so a card registered or reassigned later shows up correctly.  The views keep no
streaming state of their own: the committed tables are the state, each batch merges
into the days it touches, and only the watermarked view uses Spark's state store (which
its lateness bound keeps small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.clock import hms, micros_of_day, utc_hour
from rollcall.operators import daily, ingest, merges
from rollcall.operators.registry import device_status
from rollcall.operators.resolve import split_hot_join
from rollcall.plans.store import TableStore
from rollcall.policy import DEFAULT_POLICY, Policy
from rollcall.sources.tables import SCHEMAS, read_table
from rollcall.streaming.runner import already_done, file_stream, mark_done, run_to_completion

PRESENCE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("uid", T.StringType()),
    T.StructField("tin", T.TimestampNTZType()), T.StructField("tout", T.TimestampNTZType()),
])
DEVICE_DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("device_id", T.StringType()),
    T.StructField("uid", T.StringType()), T.StructField("taps", T.LongType()),
    T.StructField("first_tap", T.TimestampNTZType()), T.StructField("last_tap", T.TimestampNTZType()),
])


def _touched_days(updates: DataFrame) -> list[str]:
    """The days a micro-batch changes (a short list: one entry per day present in the batch)."""
    return [r[0] for r in updates.select(F.date_format("day", "yyyy-MM-dd")).distinct().collect()]


def _commit_batch(store: TableStore, stream: str, batch_id: int, write) -> None:
    state = store.state()
    if already_done(state, stream, batch_id):
        return
    state = write(state)
    store.commit(mark_done(state, stream, batch_id))


# --- feed -----------------------------------------------------------------------------

def feed_messages(parsed: DataFrame, cards: DataFrame, students: DataFrame) -> DataFrame:
    """One message row per accepted request: the owner's name (or NULL) and the JSON text."""
    owners = (cards.filter(F.col("student_id").isNotNull()).select("uid", "student_id")
              .join(students.select("student_id", F.col("name").alias("nama")), "student_id", "inner")
              .select("uid", "nama"))
    acc = parsed.filter(F.col("outcome") == "accepted").select("received_at", "uid", "device_id", "waktu")
    out = split_hot_join(acc, owners, "uid", "left")
    message = F.to_json(F.struct("uid", "nama", "device_id", "waktu"), {"ignoreNullFields": "false"})
    return out.select("received_at", "uid", "nama", "device_id", "waktu", message.alias("message"))


def live_feed(store: TableStore, source: str, secret: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends one message per accepted request to the feed; returns the whole feed."""
    spark = store.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            parsed = ingest.parse_requests(batch, secret)
            msgs = feed_messages(parsed, read_table(spark, store.base_root, "cards"),
                                 read_table(spark, store.base_root, "students"))
            return store.append_rows("feed", msgs, state, f"b{batch_id}")
        _commit_batch(store, "feed", batch_id, write)

    run_to_completion(store, file_stream(spark, source, SCHEMAS["tap_requests"], max_files_per_trigger), "feed",
                      handle)
    out = store.appended("feed")
    if out is None:
        return spark.createDataFrame([], "received_at timestamp, uid string, nama string, device_id string, "
                                         "waktu string, message string")
    return out


# --- presence -------------------------------------------------------------------------

def presence_state(taps: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Streaming aggregate per (day, uid): first tap and last tap from the check-out cut-off."""
    cut = policy.micros("checkout_from")
    return taps.groupBy(F.to_date("tap_ts").alias("day"), "uid").agg(
        F.min("tap_ts").alias("tin"), F.max(F.when(micros_of_day("tap_ts") >= cut, F.col("tap_ts"))).alias("tout"))


def presence_view(presence: DataFrame, cards: DataFrame, students: DataFrame) -> DataFrame:
    """Card presence rows of every day from the kept (day, uid, tin, tout) rows."""
    return (
        presence.join(cards.select("uid", "student_id"), "uid", "inner")
        .join(students.select("student_id", "name"), "student_id", "left")
        .select("day", "uid", F.coalesce("name", F.lit(daily.UNREGISTERED_NAME)).alias("name"),
                hms("tin").alias("check_in"), hms("tout").alias("check_out"),
                F.when(F.col("tout").isNotNull(), "PULANG").otherwise("MASUK").alias("state"))
    )


def live_presence(store: TableStore, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per-card daily presence current.  Each batch aggregates its own taps per
    (day, uid) and merges them into the kept rows of the days it touches (first and last
    times compose by min and max), so the kept table is the only state and a batch
    rewrites only its days."""
    spark = store.spark
    taps = file_stream(spark, source, SCHEMAS["taps"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            updates = presence_state(batch).cache()
            current = store.day_table("presence", PRESENCE_SCHEMA, state, _touched_days(updates))
            merged = current.unionByName(updates).groupBy("day", "uid").agg(
                F.min("tin").alias("tin"), F.max("tout").alias("tout"))
            state = store.replace_days("presence", merged, state)
            updates.unpersist()
            return state
        _commit_batch(store, "presence", batch_id, write)

    run_to_completion(store, taps, "presence", handle)
    return presence_view(store.day_table("presence", PRESENCE_SCHEMA), read_table(spark, store.base_root, "cards"),
                         read_table(spark, store.base_root, "students"))


def live_presence_board(store: TableStore, day: dt.date) -> DataFrame:
    """The presence board of one day from the kept live presence (students with a tap)."""
    spark = store.spark
    kept = store.day_table("presence", PRESENCE_SCHEMA, days=[day.isoformat()])
    owners = (read_table(spark, store.base_root, "cards").filter(F.col("student_id").isNotNull())
              .select("uid", "student_id")
              .join(read_table(spark, store.base_root, "students").select("student_id", "name"), "student_id"))
    return (kept.join(owners, "uid", "inner")
            .select("student_id", "uid", "name", hms("tin").alias("check_in"), hms("tout").alias("check_out"),
                    F.when(F.col("tout").isNotNull(), "PULANG").otherwise("MASUK").alias("state"))
            .orderBy("name", "student_id"))


def live_absentees(store: TableStore, day: dt.date) -> DataFrame:
    """The absentees of one day from the kept live presence: students whose card has no tap."""
    spark = store.spark
    kept = store.day_table("presence", PRESENCE_SCHEMA, days=[day.isoformat()]).select("uid")
    cards = read_table(spark, store.base_root, "cards").filter(F.col("student_id").isNotNull())
    return (read_table(spark, store.base_root, "students").select("student_id", "name")
            .join(cards.select("student_id", "uid"), "student_id", "left")
            .join(kept, "uid", "left_anti").select("student_id", "uid", "name").orderBy("name", "student_id"))


def live_presence_watermarked(store: TableStore, source: str, lateness: str = "2 days",
                              max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY, *,
                              latest: dt.datetime) -> DataFrame:
    """Daily presence with a lateness bound: a day's rows are final once the event-time
    watermark passes the day's end, and taps arriving later than ``lateness`` are dropped.
    State stays bounded to the open days.

    Taps dated after ``latest`` come from faulty reader clocks.
    They do not move the watermark; their days are read from the files at the end."""
    spark = store.spark
    taps = file_stream(spark, source, SCHEMAS["taps"], max_files_per_trigger)
    # the wall clock read as UTC: one-day windows then align with the school's midnight
    event_time = F.make_timestamp(F.year("tap_ts"), F.month("tap_ts"), F.dayofmonth("tap_ts"), F.hour("tap_ts"),
                                  F.minute("tap_ts"), F.extract(F.lit("SECOND"), "tap_ts"), F.lit("UTC"))
    cut = policy.micros("checkout_from")
    plausible = F.col("tap_ts") <= F.lit(latest).cast("timestamp_ntz")
    agg = (taps.filter(plausible).withColumn("event_time", event_time).withWatermark("event_time", lateness)
           .groupBy(F.window("event_time", "1 day"), "uid")
           .agg(F.min("tap_ts").alias("tin"),
                F.max(F.when(micros_of_day("tap_ts") >= cut, F.col("tap_ts"))).alias("tout"))
           .select(F.to_date("tin").alias("day"), "uid", "tin", "tout"))

    def handle(rows: DataFrame, batch_id: int) -> None:
        _commit_batch(store, "presence_watermarked", batch_id,
                      lambda state: store.append_rows("presence_final", rows, state, f"b{batch_id}"))

    run_to_completion(store, agg, "presence_watermarked", handle, output_mode="append")
    final = store.appended("presence_final")
    if final is None:
        final = spark.createDataFrame([], PRESENCE_SCHEMA)
    ahead = (spark.read.schema(SCHEMAS["taps"]).parquet(source).filter(~plausible).groupBy(F.to_date("tap_ts").alias("day"), "uid")
             .agg(F.min("tap_ts").alias("tin"), F.max(F.when(micros_of_day("tap_ts") >= cut, F.col("tap_ts"))).alias("tout")))
    final = final.select("day", "uid", "tin", "tout").unionByName(ahead)
    return presence_view(final, read_table(spark, store.base_root, "cards"),
                         read_table(spark, store.base_root, "students"))


# --- newest taps ----------------------------------------------------------------------

def live_latest_taps(store: TableStore, source: str, n: int = 50, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the ``n`` newest taps: the previous top ``n`` plus the batch, cut to ``n``."""
    spark = store.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            cols = ["tap_id", "uid", "device_id", "tap_ts"]
            top = batch.select(*cols)
            if "latest" in state["tables"]:
                top = top.unionByName(store.table("latest", state).select(*cols))
            top = top.orderBy(F.desc("tap_ts"), F.desc("tap_id")).limit(n)
            return store.write_snapshot("latest", top, state)
        _commit_batch(store, "latest", batch_id, write)

    run_to_completion(store, file_stream(spark, source, SCHEMAS["taps"], max_files_per_trigger), "latest", handle)
    latest = store.table("latest") if "latest" in store.state()["tables"] else spark.createDataFrame(
        [], SCHEMAS["taps"])
    return daily.latest_taps(latest, read_table(spark, store.base_root, "cards"),
                             read_table(spark, store.base_root, "students"), n)


# --- statuses -------------------------------------------------------------------------

FIRSTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("uid", T.StringType()),
    T.StructField("first_tap", T.TimestampNTZType()),
])


def live_statuses(store: TableStore, source: str, changed_at: dt.datetime,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the stored OK/LATE statuses current.  The first tap per card and day is kept
    per day; a batch merges its own first taps into the days it touches, re-derives the
    status of the keys whose first tap changed and rewrites only those days' statuses
    (kept as one folder per day for that reason)."""
    spark = store.spark
    from rollcall.functions.clock import instant_literal
    from rollcall.operators.grid import holidays
    schema = SCHEMAS["statuses"]
    taps = file_stream(spark, source, schema=SCHEMAS["taps"], max_files_per_trigger=max_files_per_trigger)
    late_from = DEFAULT_POLICY.micros("grid_late_from")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            if not store.has_days("statuses", state):
                base = read_table(spark, store.base_root, "statuses")
                state = store.replace_days("statuses", base, state)
                state["max_status_id"] = int(base.select(F.coalesce(F.max("status_id"), F.lit(0))).first()[0])
            fresh = batch.groupBy(F.to_date("tap_ts").alias("day"), "uid").agg(F.min("tap_ts").alias("first_tap"))
            fresh = fresh.cache()
            days = _touched_days(fresh)
            kept = store.day_table("firsts", FIRSTS_SCHEMA, state, days)
            merged = kept.unionByName(fresh).groupBy("day", "uid").agg(F.min("first_tap").alias("first_tap")).cache()
            changed = merged.join(kept, ["day", "uid", "first_tap"], "left_anti")
            cards, students = store.table("cards", state), store.table("students", state)
            owned = (cards.filter(F.col("student_id").isNotNull()).select("uid", "student_id")
                     .join(students.select("student_id"), "student_id", "left_semi"))
            computed = (changed.join(owned, "uid", "inner")
                        .join(F.broadcast(holidays(store.table("school_calendar", state))), "day", "left_anti")
                        .select("student_id", "day",
                                F.when(micros_of_day("first_tap") >= late_from, "LATE").otherwise("OK")
                                .alias("computed"))).cache()
            status_days = _touched_days(computed)
            current = store.day_table("statuses", schema, state, status_days)
            new = merges.materialize_statuses(current, computed, instant_literal(changed_at),
                                              base_id=state["max_status_id"]).cache()
            top = new.select(F.max("status_id")).first()[0]
            state = store.replace_days("firsts", merged, state)
            if status_days:
                state = store.replace_days("statuses", new, state)
            state["max_status_id"] = max(state["max_status_id"], int(top or 0))
            for df in (fresh, merged, computed, new):
                df.unpersist()
            return state
        _commit_batch(store, "statuses", batch_id, write)

    run_to_completion(store, taps, "statuses", handle)
    return store.day_table("statuses", schema)


# --- readers and requests ---------------------------------------------------------------

def live_device_last_seen(store: TableStore, source: str, secret: str, as_of: dt.datetime, ttl_seconds: int = 30,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps each reader's last-seen time from accepted requests; returns it with online state.
    A time that a batch wrote only moves forward, and a new reader keeps the id that it gets first."""
    spark = store.spark
    requests = file_stream(spark, source, SCHEMAS["tap_requests"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            devices = ingest.touch_devices(store.table("devices", state), ingest.parse_requests(batch, secret),
                                           given=read_table(spark, store.base_root, "devices"))
            return store.write_snapshot("devices", devices, state)
        _commit_batch(store, "device_last_seen", batch_id, write)

    run_to_completion(store, requests, "device_last_seen", handle)
    devices = store.table("devices")
    status = device_status(devices, as_of, ttl_seconds)
    return devices.select("id", "device_id").join(status, "device_id", "inner").select(
        "id", "device_id", "last_seen", "online")


def live_reject_counts(store: TableStore, source: str, secret: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request outcomes per UTC hour, kept current as requests stream in (no lateness bound).
    Each batch's counts are added to the kept counts."""
    spark = store.spark
    requests = file_stream(spark, source, SCHEMAS["tap_requests"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            counts = (ingest.parse_requests(batch, secret)
                      .groupBy(utc_hour("received_at").alias("hour"), "outcome")
                      .agg(F.count(F.lit(1)).alias("requests")))
            if "reject_counts" in state["tables"]:
                counts = counts.unionByName(store.table("reject_counts", state)).groupBy("hour", "outcome").agg(
                    F.sum("requests").cast("long").alias("requests"))
            return store.write_snapshot("reject_counts", counts, state)
        _commit_batch(store, "reject_counts", batch_id, write)

    run_to_completion(store, requests, "reject_counts", handle)
    if "reject_counts" not in store.state()["tables"]:
        return spark.createDataFrame([], "hour timestamp, outcome string, requests long")
    return store.table("reject_counts")


def live_daily_device_taps(store: TableStore, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Taps and distinct cards per reader and day.  Distinct counts cannot be added across
    batches, so (day, reader, uid) rows are kept per day and the view counts them; a batch
    merges its own rows into the days it touches (counts add, times take min and max)."""
    spark = store.spark
    taps = file_stream(spark, source, SCHEMAS["taps"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(state):
            fresh = batch.groupBy(F.to_date("tap_ts").alias("day"), "device_id", "uid").agg(
                F.count(F.lit(1)).alias("taps"), F.min("tap_ts").alias("first_tap"),
                F.max("tap_ts").alias("last_tap")).cache()
            current = store.day_table("device_day", DEVICE_DAY_SCHEMA, state, _touched_days(fresh))
            merged = current.unionByName(fresh).groupBy("day", "device_id", "uid").agg(
                F.sum("taps").cast("long").alias("taps"), F.min("first_tap").alias("first_tap"),
                F.max("last_tap").alias("last_tap"))
            state = store.replace_days("device_day", merged, state)
            fresh.unpersist()
            return state
        _commit_batch(store, "device_day", batch_id, write)

    run_to_completion(store, taps, "device_day", handle)
    return store.day_table("device_day", DEVICE_DAY_SCHEMA).groupBy("day", "device_id").agg(
        F.sum("taps").cast("long").alias("taps"), F.count(F.lit(1)).alias("cards"),
        F.min("first_tap").alias("first_tap"), F.max("last_tap").alias("last_tap"))
