"""Entry-point jobs: they read tables, run operators and publish their outputs to a
``TableStore`` in one commit each, so a failure leaves nothing half-written and a
rerun on the same input changes nothing.

* ingest: raw request files -> quarantine, card registry, tap history, readers;
* statuses: store tap-derived OK/LATE, apply manual grid edits and holiday declarations;
* calendar: typed calendar changes;
* tap history: rewrite partitioned by tap date;
* daily dashboard and nightly reports with per-cohort workbooks.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.clock import SCHOOL_ZONE, instant_literal, month_bounds
from rollcall.operators.resolve import taps_between
from rollcall.operators import daily, exports, forms, grid, ingest, merges, notices, recap, registry
from rollcall.plans import changes
from rollcall.plans.changes import Draft
from rollcall.plans.store import TableStore
from rollcall.sources.tables import SCHEMAS

INGEST_STEPS = frozenset({"cards", "taps", "devices", "quarantine"})
EXPORT_CONF = "rollcall.export.dir"


def school_instant(local: dt.datetime) -> dt.datetime:
    """The UTC instant of a school wall-clock time."""
    return local.replace(tzinfo=ZoneInfo(SCHOOL_ZONE)).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _counts_frame(spark: SparkSession, counters: dict, key: str, value: str) -> DataFrame:
    rows = [(k, int(v)) for k, v in sorted(counters.items())]
    return spark.createDataFrame(rows, f"{key} string, {value} long")


# --- ingest -----------------------------------------------------------------------

def request_source(path: str) -> tuple[str, str | None]:
    """Folder and file filter of a request source: a folder of Parquet files or one file."""
    if path.endswith(".parquet") and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def ingest_batch(store: TableStore, requests: DataFrame, batch_id: int, secret: str,
                 steps=INGEST_STEPS, stream: str = "ingest") -> None:
    """Ingests one batch of raw requests and commits every output together.

    New cards and readers are added to the newest registries and keep the ids that they get
    here; taps are appended as a new load; rejects go to the quarantine."""
    draft = Draft(store)
    done = draft.state.setdefault("batches", {}).setdefault(stream, [])
    if batch_id in done:
        return
    parsed = ingest.parse_requests(requests, secret).persist()
    try:
        counts = {r["outcome"]: r["requests"] for r in ingest.outcome_counts(parsed).collect()}
        changes.ingest(draft, parsed, counts, f"{stream}-{batch_id}", steps, batch_id)
        counters = draft.state.setdefault("counters", {}).setdefault(stream, {})
        for k, v in counts.items():
            counters[k] = counters.get(k, 0) + int(v)
        draft.note("batches", draft.state["batches"] | {stream: done + [batch_id]})
        draft.publish()
    finally:
        parsed.unpersist()


def ingest_requests(store: TableStore, source: str, secret: str, steps=INGEST_STEPS,
                    max_files_per_trigger: int | None = None, stream: str = "ingest") -> DataFrame:
    """Ingests every request file of ``source`` not ingested before, and returns the
    outcome counts over everything this store has ingested.

    The folder is read as a file stream run to completion (``availableNow``): the
    stream's checkpoint remembers which files were processed, and each micro-batch
    commits once, so reruns and restarts never store a request twice or lose one."""
    spark = store.spark
    folder, pattern = request_source(source)
    reader = spark.readStream.schema(SCHEMAS["tap_requests"])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(folder)
    query = (requests.writeStream
             .foreachBatch(lambda df, batch_id: ingest_batch(store, df, batch_id, secret, steps, stream))
             .option("checkpointLocation", f"{store.root}/_streams/{stream}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    counters = store.state().get("counters", {}).get(stream, {})
    return _counts_frame(spark, counters, "outcome", "requests")


# --- statuses and calendar ----------------------------------------------------------

def _unapplied(store: TableStore, edits: DataFrame, state: dict, ledger: str) -> DataFrame:
    """The changes that the ledger does not hold yet, however late they arrive."""
    applied = store.appended(f"applied_{ledger}", state)
    return edits if applied is None else edits.join(applied.select("seq"), "seq", "left_anti")


def _mark_applied(store: TableStore, state: dict, ledger: str, edits: DataFrame) -> dict:
    seqs = edits.select("seq")
    return state if seqs.isEmpty() else store.append_rows(f"applied_{ledger}", seqs, state, f"v{state.get('version', 0) + 1}")


def materialize_statuses_job(store: TableStore, changed_at: dt.datetime, month: tuple[int, int] | None = None) -> DataFrame:
    """Stores every tapped non-holiday day's OK/LATE (see ``merges.materialize_statuses``),
    optionally only for the days of one month."""
    state = store.state()

    def t(name):
        return store.table(name, state)

    taps = t("taps")
    if month is not None:
        first, nxt = month_bounds(*month)
        taps = taps_between(taps, first, nxt)
    computed = merges.tap_statuses(taps, t("cards"), t("students"), t("school_calendar"))
    new = merges.materialize_statuses(t("statuses"), computed, instant_literal(changed_at))
    state = store.write_snapshot("statuses", new, state)
    store.commit(state)
    return store.table("statuses")


def _edit_statuses(store: TableStore, changed_at: dt.datetime) -> None:
    draft = Draft(store)
    changes.edit_statuses(draft, draft.table("status_edits"), instant_literal(changed_at))
    draft.publish()


def apply_status_edits_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Applies the grid edits not applied before (see ``changes.edit_statuses``); returns the statuses."""
    _edit_statuses(store, changed_at)
    return store.table("statuses")


def declare_holidays_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """The same as ``apply_status_edits_job``, but returns the calendar with the declared holidays."""
    _edit_statuses(store, changed_at)
    return store.table("school_calendar")


def apply_grid_edits_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """The same as ``apply_status_edits_job``, but returns what became of every edit."""
    _edit_statuses(store, changed_at)
    return store.table("grid_edit_outcomes")


def upsert_calendar_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Applies new typed calendar changes, quarantining unreadable days with their seq."""
    draft = Draft(store)
    changes.change_calendar(draft, draft.table("calendar_changes"), instant_literal(changed_at))
    draft.publish()
    return store.table("school_calendar")


def apply_class_major_changes_job(store: TableStore) -> DataFrame:
    """Applies new changes to the lists of classes and majors; returns what became of every change."""
    draft = Draft(store)
    for kind, source in (("class", "class_changes"), ("major", "major_changes")):
        changes.change_list(draft, kind, draft.table(source))
    draft.publish()
    return store.table("class_change_outcomes").withColumn("list", F.lit("class")).unionByName(
        store.table("major_change_outcomes").withColumn("list", F.lit("major"))).select("list", "seq", "op", "outcome")


def close_school_week_job(store: TableStore, changed_at: dt.datetime, secret: str, year: int, month: int) -> DataFrame:
    """Brings the store up to date with everything that came in: calendar changes, grid edits, student
    forms and tap requests, in this order, then the statuses that all taps give.

    Each step sees what the ones before wrote, and all of it is published at once.  Returns the month's
    status counts per student.  A second run on the same input finds nothing to do."""
    draft, now = Draft(store), instant_literal(changed_at)
    changes.change_calendar(draft, draft.table("calendar_changes"), now)
    changes.edit_statuses(draft, draft.table("status_edits"), now)
    changes.apply_student_forms(draft, draft.table("student_forms"), now)
    changes.ingest_new_files(draft, store.source_path("tap_requests"), secret, INGEST_STEPS)
    changes.store_tap_statuses(draft, now)
    draft.publish()
    return recap.student_month_counts(store.table("students"), store.table("classes"), store.table("statuses"), year, month)


def apply_changes_job(store: TableStore, changed_at: dt.datetime, calendar_changes: DataFrame, status_edits: DataFrame, student_forms: DataFrame) -> None:
    """Applies one delivery of changes, however late some of them are, and publishes once."""
    draft, now = Draft(store), instant_literal(changed_at)
    changes.change_calendar(draft, calendar_changes, now)
    changes.edit_statuses(draft, status_edits, now)
    changes.apply_student_forms(draft, student_forms, now)
    draft.publish()


def promote_school_year_job(store: TableStore, school_year: str, changed_at: dt.datetime) -> DataFrame:
    """Promotes the students at the end of ``school_year``; a second run for the same year moves nobody."""
    draft = Draft(store)
    changes.promote(draft, school_year, instant_literal(changed_at))
    draft.publish()
    return store.table(f"promotion_{school_year}")


def guardian_notices_job(store: TableStore, day: dt.date) -> DataFrame:
    """Adds the day's absence notices to the outbox, none twice however often the day is run; returns the
    day's notices.  Those without a phone are kept in it with that outcome."""
    draft = Draft(store)
    tables = (draft.table(n) for n in ("students", "cards", "taps", "statuses", "school_calendar"))
    found, sent = notices.guardian_absence_notices(*tables, day).withColumn("day", F.lit(day)).checkpoint(), draft.appended("guardian_notices")
    new = found if sent is None else found.join(sent.select("day", "student_id"), ["day", "student_id"], "left_anti").select(*found.columns)
    if sent is None or not new.isEmpty():
        draft.append("guardian_notices", new)
    draft.publish()
    return store.appended("guardian_notices").filter(F.col("day") == F.lit(day)).drop("day")


def stored_rows(store: TableStore) -> DataFrame:
    """Every calendar day, status, student and card of a store in one list, with student numbers
    instead of ids, so that stores can be compared."""
    nis = store.table("students").select("student_id", "nis")
    none, no_day = F.lit(None).cast("string"), F.lit(None).cast("date")

    def rows(table: DataFrame, kind: str, item, day, value) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), item.alias("item"), day.alias("day"), value.alias("value"))

    return (rows(store.table("school_calendar"), "calendar", none, F.col("day"), F.col("status"))
            .unionByName(rows(store.table("statuses").join(nis, "student_id", "left"), "status", F.col("nis"), F.col("day"), F.col("status")))
            .unionByName(rows(store.table("students"), "student", F.col("nis"), no_day, F.col("name")))
            .unionByName(rows(store.table("cards").join(nis, "student_id", "left"), "card", F.col("uid"), no_day, F.col("nis"))))


# --- tap history ----------------------------------------------------------------------

def partition_tap_history(spark: SparkSession, taps: DataFrame, store: TableStore) -> DataFrame:
    """Rewrites the tap history partitioned by tap date with its explicit schema, reads
    it back and checks the row count; returns per tap date the count and id span."""
    state = store.state()
    out = taps.select("tap_id", "uid", "device_id", "tap_ts").withColumn("tap_date", F.to_date("tap_ts"))
    path = f"{store.root}/taps_by_date/v-{state.get('version', 0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    out.write.mode("errorifexists").partitionBy("tap_date").parquet(path)
    written = spark.read.schema(T.StructType(SCHEMAS["taps"].fields + [T.StructField("tap_date", T.DateType())])).parquet(path)
    expected, got = taps.count(), written.count()
    if expected != got:
        raise RuntimeError(f"tap history rewrite lost rows: wrote {got} of {expected}")
    state["tables"]["taps_by_date"] = path
    store.commit(state)
    return written.groupBy("tap_date").agg(
        F.count(F.lit(1)).alias("taps"), F.min("tap_id").alias("first_tap_id"), F.max("tap_id").alias("last_tap_id"))


# --- reports ----------------------------------------------------------------------------

def export_dir(store: TableStore) -> str:
    """A fresh folder for one run's workbooks: under ``rollcall.export.dir`` if set, else in the store."""
    base = store.spark.conf.get(EXPORT_CONF, None) or f"{store.root}/exports"
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def _publish_manifest(store: TableStore, name: str, manifest: DataFrame) -> DataFrame:
    state = store.state()
    state = store.write_snapshot(name, manifest, state)
    store.commit(state)
    return store.table(name)


def daily_dashboard_job(store: TableStore, day: dt.date, devices_as_of: dt.datetime,
                        ttl_seconds: int = 30, latest_n: int = 50) -> DataFrame:
    """Presence board, card presence, absentees, newest taps and reader states of one day,
    each written as its own output; a rerun replaces the day's outputs in one commit."""
    state = store.state()

    def t(name):
        return store.table(name, state)

    taps, cards, students = t("taps"), t("cards"), t("students")
    sections = {
        "present": daily.presence_board(taps, cards, students, day),
        "cards": daily.card_presence(taps, cards, students, day),
        "absent": daily.absentees(students, cards, taps, day),
        "latest": daily.latest_taps(taps, cards, students, latest_n),
        "devices": registry.device_status(t("devices"), devices_as_of, ttl_seconds),
    }
    for name, df in sections.items():
        state = store.write_snapshot(f"dashboard_{day.isoformat()}_{name}", df, state)
    state = store.commit(state)

    def read(name):
        return store.table(f"dashboard_{day.isoformat()}_{name}", state)

    present = read("present")
    counts = [
        ("present", present.count()), ("home", present.filter(F.col("state") == "PULANG").count()),
        ("cards", read("cards").count()), ("absent", read("absent").count()),
        ("latest", read("latest").count()), ("online", read("devices").filter("online").count()),
    ]
    return store.spark.createDataFrame(counts, "section string, rows long")


def nightly_reports_job(store: TableStore, year: int, month: int, as_of: dt.datetime) -> DataFrame:
    """Stores tap-derived statuses, then exports the month's recap per class and major and
    the month grid per class from the new statuses; returns the manifest of written files."""
    statuses = materialize_statuses_job(store, school_instant(as_of))
    state = store.state()

    def t(name):
        return store.table(name, state)

    out = export_dir(store)
    rec = recap.monthly_recap(statuses, t("students"), t("classes"), t("majors"), year, month)
    recap_files = exports.export_monthly_recap(rec, year, month, f"{out}/recap").select(
        F.lit("recap").alias("kind"), "class_name", "major_name", "students")
    g = grid.attendance_grid(t("taps"), t("cards"), t("students"), statuses, t("school_calendar"), year, month,
                             as_of, "export", classes=t("classes"), majors=t("majors"))
    grid_files = exports.export_matrix(grid.matrix_wide(g, year, month), year, month, f"{out}/grid").select(
        F.lit("grid").alias("kind"), "class_name", F.lit(None).cast("string").alias("major_name"), "students")
    return _publish_manifest(store, "nightly_manifest", recap_files.unionByName(grid_files))


def export_job(store: TableStore, name: str, build) -> DataFrame:
    """Runs one export into a fresh folder and publishes its manifest."""
    return _publish_manifest(store, name, build(export_dir(store)))


# --- student forms ----------------------------------------------------------------------

def _apply_forms(store: TableStore, changed_at: dt.datetime, action: str | None = None) -> None:
    draft = Draft(store)
    submitted = draft.table("student_forms")
    changes.apply_student_forms(draft, submitted if action is None else submitted.filter(F.col("action") == action), instant_literal(changed_at))
    draft.publish()


def apply_student_forms_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Applies the forms not applied before to students and cards; returns every form's outcome."""
    _apply_forms(store, changed_at)
    return store.table("form_outcomes")


def enroll_students_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Applies new create forms only; returns every form's outcome."""
    _apply_forms(store, changed_at, "create")
    return store.table("form_outcomes")


def update_students_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Applies new update forms only; returns the students table."""
    _apply_forms(store, changed_at, "update")
    return store.table("students")


def assign_cards_job(store: TableStore, changed_at: dt.datetime) -> DataFrame:
    """Moves card ownership as the forms direct; creates link only when enrolled.

    On a store that keeps its students current with the forms, the cards have moved with them.  Elsewhere
    only the cards change: students stay as given."""
    draft = Draft(store)
    if draft.appended("applied_student_forms") is not None:
        _apply_forms(store, changed_at)
        owners = store.table("students")
    else:
        submitted = draft.table("student_forms")
        if not _unapplied(store, submitted, draft.state, "card_moves").isEmpty():
            ts = instant_literal(changed_at)
            students, classes, majors = (draft.table(n) for n in ("students", "classes", "majors"))
            creates = forms.resolve_forms(submitted.filter(F.col("action") == "create"), students, classes, majors)
            new = forms.enrolled_students(creates, students, ts)
            updates = forms.resolve_forms(submitted.filter(F.col("action") == "update"), students, classes, majors)
            # all forms so far move the cards as they were before the first one, so late forms fall into place
            draft.write("cards", forms.card_moves(draft.before_forms("cards"), updates, new, ts))
            draft.write("card_owners_nis", new.select("student_id", "nis").unionByName(students.select("student_id", "nis")))
            draft.state = _mark_applied(store, draft.state, "card_moves", _unapplied(store, submitted, draft.state, "card_moves"))
            draft.publish()
        owners = store.table("card_owners_nis")
    return store.table("cards").join(owners.select("student_id", "nis"), "student_id", "left").select(
        "card_id", "uid", "student_id", F.col("nis").alias("owner_nis"))
