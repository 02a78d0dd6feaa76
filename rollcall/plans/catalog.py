"""The school's standard reports as functions of ``(spark, root)``.

Each function reads the tables it needs from the data folder ``root`` with their
explicit schemas and applies one operator with the school's standing parameters
(report day, month, reference time, term).  The parameters are keyword arguments,
so the same report runs for another day or month by passing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollcall.operators import daily, encounters, exports, grid, ingest, notices, patterns, quality, recap, registry, resolve, risk
from rollcall.plans import jobs
from rollcall.plans.store import store_for
from rollcall.sources.tables import TableSource
from rollcall.streaming import live

# standing parameters of the school's reports
REPORT_DAY = dt.date(2024, 12, 12)
REPORT_MONTH = (2024, 12)
RECAP_MONTH = (2024, 11)
GRID_AS_OF = dt.datetime(2024, 12, 13, 12, 0, 0)
DEVICE_AS_OF_UTC = dt.datetime(2024, 12, 13, 9, 0, 0)
TERM = (dt.date(2024, 7, 15), dt.date(2024, 12, 13))
RANGE = (dt.date(2024, 10, 1), dt.date(2024, 12, 13))
SIGNING_KEY = "gate-demo-secret-2024"


def _t(spark: SparkSession, root: str) -> TableSource:
    return TableSource(spark, root)


# --- taps, day-level ----------------------------------------------------------

def resolved_taps(spark, root, keep="registered"):
    """Every tap of a known card with the card and its current owner (``keep`` selects assigned, registered or all taps)."""
    t = _t(spark, root)
    return resolve.resolve_taps(t.taps, t.cards, t.students, keep)


def daily_first_last(spark, root):
    """First and last tap and tap count per student and day over the whole history."""
    t = _t(spark, root)
    return resolve.daily_first_last(t.taps, t.cards, t.students)


def timesheet(spark, root):
    """Check-in, check-out, lateness, early leave, overtime and time worked per name and day; namesakes merge."""
    t = _t(spark, root)
    return daily.timesheet(t.taps, t.cards, t.students, by="name")


def timesheet_by_id(spark, root):
    """The timesheet per student id, so namesakes stay apart."""
    t = _t(spark, root)
    return daily.timesheet(t.taps, t.cards, t.students, by="id")


def presence_board(spark, root, day=REPORT_DAY):
    """Who came in and who went home on the report day, per student with a tap."""
    t = _t(spark, root)
    return daily.presence_board(t.taps, t.cards, t.students, day)


def card_presence(spark, root, day=REPORT_DAY):
    """Presence per known card on the report day; unowned cards under the placeholder name."""
    t = _t(spark, root)
    return daily.card_presence(t.taps, t.cards, t.students, day)


def absentees(spark, root, day=REPORT_DAY):
    """Students without a tap through their card on the report day, students without a card included."""
    t = _t(spark, root)
    return daily.absentees(t.students, t.cards, t.taps, day)


def latest_taps(spark, root, n=50):
    """The newest taps by event time with the owner's name, as the live monitor lists them."""
    t = _t(spark, root)
    return daily.latest_taps(t.taps, t.cards, t.students, n)


def daily_arrival_status(spark, root):
    """Each student's first tap per day, on time or late from the grid cut-off."""
    t = _t(spark, root)
    return resolve.daily_arrival_status(t.taps, t.cards, t.students)


def monthly_arrivals(spark, root, month=RECAP_MONTH):
    """Per name and day of the recap month for the default cohort: first and last tap and lateness."""
    t = _t(spark, root)
    return daily.monthly_arrivals(t.taps, t.cards, t.students, t.classes, t.majors, *month)


def default_cohort(spark, root):
    """The class and major a grid shows when none is chosen."""
    t = _t(spark, root)
    return daily.default_cohort(t.classes, t.majors)


# --- month grid ---------------------------------------------------------------

def _grid(spark, root, variant, month=REPORT_MONTH, as_of=GRID_AS_OF):
    t = _t(spark, root)
    return grid.attendance_grid(t.taps, t.cards, t.students, t.statuses, t.school_calendar, month[0], month[1],
                                as_of, variant, classes=t.classes, majors=t.majors)


def monthly_grid_report(spark, root):
    """The on-screen month grid of all cohorts: stored statuses win, past days without anything are absent."""
    return _grid(spark, root, "report")


def monthly_grid_edit(spark, root):
    """The editable month grid of all cohorts: tap-derived OK/LATE replace stored ones; statuses only."""
    return _grid(spark, root, "edit")


def monthly_grid_export(spark, root):
    """The month grid as exported per class: stored statuses kept, raw status text in the cells."""
    return _grid(spark, root, "export")


def monthly_grid_view_rows(spark, root):
    """The default cohort's month grid without storing anything (see ``monthly_grid_view``)."""
    return _grid(spark, root, "view")


def attendance_matrix_wide(spark, root):
    """The export grid as one row per student with a text column per day of the month."""
    return grid.matrix_wide(monthly_grid_export(spark, root), *REPORT_MONTH)


def attendance_matrix_map(spark, root):
    """The report grid as one row per student with day-to-cell and day-to-status maps."""
    return grid.matrix_map(monthly_grid_report(spark, root))


def grid_status_counts(spark, root):
    """Per student, the month's grid statuses counted, derived absences included."""
    return grid.grid_status_counts(monthly_grid_report(spark, root))


def holidays_in_month(spark, root, month=REPORT_MONTH):
    """The report month's holidays from the school calendar (status exactly 'LIBUR')."""
    t = _t(spark, root)
    return grid.holidays(t.school_calendar, *month)


# --- recaps -------------------------------------------------------------------

def monthly_recap(spark, root, month=RECAP_MONTH):
    """Present, late, sick, excused and absent counts per name and cohort for the recap month."""
    t = _t(spark, root)
    return recap.monthly_recap(t.statuses, t.students, t.classes, t.majors, *month)


def monthly_recap_by_id(spark, root, month=RECAP_MONTH):
    """The monthly recap per student id, keeping namesakes apart."""
    t = _t(spark, root)
    return recap.monthly_recap(t.statuses, t.students, t.classes, t.majors, *month, by="id")


def range_recap(spark, root, start=RANGE[0], end=RANGE[1]):
    """The recap counts over an inclusive date range."""
    t = _t(spark, root)
    return recap.range_recap(t.statuses, t.students, t.classes, t.majors, start, end)


def numbered_recap(spark, root, month=RECAP_MONTH):
    """The monthly recap with the report's running number per cohort."""
    r = monthly_recap(spark, root, month)
    return recap.number_rows(r, F.col("name")).select(
        "class_name", "major_name", F.col("no").cast("int").alias("no"), "name", "present", "late", "sick",
        "excused", "absent")


def cohort_month_rates(spark, root):
    """Per cohort and month: stored status counts and the share of present-or-late days."""
    t = _t(spark, root)
    return recap.cohort_month_rates(t.statuses, t.students, t.classes, t.majors)


# --- registries ---------------------------------------------------------------

def device_status(spark, root, as_of=DEVICE_AS_OF_UTC, ttl_seconds=30):
    """Online or offline state of every registered reader at the reference instant."""
    return registry.device_status(_t(spark, root).devices, as_of, ttl_seconds)


def free_cards(spark, root):
    """Cards without an owner, which can be handed out."""
    return registry.free_cards(_t(spark, root).cards)


def card_inventory(spark, root):
    """All cards with owner name and FREE/TERPAKAI status, newest first."""
    t = _t(spark, root)
    return registry.card_inventory(t.cards, t.students)


def student_directory(spark, root):
    """Students with class, major and card, ordered by name."""
    t = _t(spark, root)
    return registry.student_directory(t.students, t.classes, t.majors, t.cards)


def student_roster(spark, root):
    """Biographical roster of all cohorts."""
    t = _t(spark, root)
    return registry.student_roster(t.students, t.classes, t.majors)


# --- data quality -------------------------------------------------------------

def table_constraint_report(spark, root):
    """Violations of the stored tables' constraints, one row per rule."""
    t = _t(spark, root)
    return quality.table_constraint_report(t.cards, t.students, t.classes, t.majors, t.statuses,
                                           t.school_calendar, t.devices, t.taps)


def namesake_groups(spark, root):
    """Names held by several students, which the name-grouped reports merge."""
    return quality.namesake_groups(_t(spark, root).students)


def status_key_conflicts(spark, root):
    """Student-days with several stored status rows, and which one the grid shows."""
    return quality.status_key_conflicts(_t(spark, root).statuses)


def status_tap_conflicts(spark, root):
    """Stored statuses that the taps contradict, for staff to correct."""
    t = _t(spark, root)
    return notices.status_tap_conflicts(t.statuses, t.taps, t.cards, t.students)


def unknown_card_activity(spark, root):
    """Tap uids without an owned card, with their activity span."""
    t = _t(spark, root)
    return quality.unknown_card_activity(t.taps, t.cards)


def case_twin_cards(spark, root):
    """Cards whose uids differ only in letter case."""
    t = _t(spark, root)
    return quality.case_twin_cards(t.cards, t.taps)


def clock_fault_taps(spark, root):
    """Readers whose clocks produced tap times outside the school year."""
    return quality.clock_fault_taps(_t(spark, root).taps)


def top_tapping_cards(spark, root, n=20):
    """The cards with the most taps, exposing test cards and stuck readers."""
    t = _t(spark, root)
    return quality.top_tapping_cards(t.taps, t.cards, t.students, n)


# --- patterns -----------------------------------------------------------------

def daily_attendance_rate(spark, root, term=TERM):
    """Share of enrolled students present per cohort and school day of the term."""
    t = _t(spark, root)
    return patterns.daily_attendance_rate(spark, t.taps, t.cards, t.students, t.classes, t.majors,
                                          t.school_calendar, *term)


def chronic_absence(spark, root, term=TERM):
    """Students absent on at least a tenth of the term's school days."""
    t = _t(spark, root)
    return patterns.chronic_absence(spark, t.taps, t.cards, t.students, t.classes, t.school_calendar, *term)


def absence_streaks(spark, root, term=TERM):
    """Each student's longest run of consecutive school days without a tap."""
    t = _t(spark, root)
    return patterns.absence_streaks(spark, t.taps, t.cards, t.students, t.school_calendar, *term)


def weekly_lateness_trend(spark, root):
    """Per class and week, the share of late arrivals."""
    t = _t(spark, root)
    return patterns.weekly_lateness_trend(t.taps, t.cards, t.students, t.classes)


def late_students_ranking(spark, root, month=RECAP_MONTH):
    """The three most often late students of each class in the recap month, ties kept."""
    t = _t(spark, root)
    return patterns.late_students_ranking(t.taps, t.cards, t.students, t.classes, *month)


def arrival_anomalies(spark, root):
    """Days when a student arrived over an hour away from their usual time."""
    t = _t(spark, root)
    return patterns.arrival_anomalies(t.taps, t.cards, t.students)


def approx_arrival_quantiles(spark, root):
    """Approximate median and 90th percentile arrival time per class."""
    t = _t(spark, root)
    return patterns.approx_arrival_quantiles(t.taps, t.cards, t.students, t.classes)


def approx_daily_active_cards(spark, root):
    """Approximate distinct cards tapping per day (HyperLogLog), cheap at any scale."""
    return patterns.approx_daily_active_cards(_t(spark, root).taps)


def device_hourly_load(spark, root):
    """Tap load per reader and hour of day."""
    return patterns.device_hourly_load(_t(spark, root).taps)


def device_silence_gaps(spark, root):
    """Stretches of two hours or more in school hours without a tap on a reader."""
    return patterns.device_silence_gaps(_t(spark, root).taps)


def double_tap_bursts(spark, root):
    """Repeated taps of a card on the same reader within a minute, per card and day."""
    return patterns.double_tap_bursts(_t(spark, root).taps)


RISK_CUTOFF = dt.date(2024, 12, 2)


def absence_risk_scores(spark, root, term=TERM, cutoff=RISK_CUTOFF):
    """Risk of not tapping in per student and upcoming school day, from a model trained on earlier presence."""
    t = _t(spark, root)
    return risk.absence_risk_scores(spark, t.taps, t.cards, t.students, t.school_calendar, term[0], cutoff, term[1])


def proxy_tap_pairs(spark, root):
    """Pairs of students whose cards are tapped within seconds of each other on several days."""
    t = _t(spark, root)
    return encounters.proxy_tap_pairs(t.taps, t.cards, t.students)


def presence_timeline(spark, root):
    """Students in school and gone home at each quarter of an hour, for every day with taps."""
    t = _t(spark, root)
    return daily.presence_timeline(t.taps, t.cards, t.students)


def early_leave_days(spark, root):
    """Per student and month, the days left before the early-leave cut-off and the time left early."""
    t = _t(spark, root)
    return patterns.early_leave_days(t.taps, t.cards, t.students)


def cohort_lateness_by_weekday(spark, root):
    """Per class and weekday, arrivals, late arrivals and their share."""
    t = _t(spark, root)
    return patterns.cohort_lateness_by_weekday(t.taps, t.cards, t.students, t.classes)


def reader_silent_days(spark, root, term=TERM):
    """Per reader, the term's school days without any tap, for maintenance."""
    t = _t(spark, root)
    return patterns.reader_silent_days(spark, t.taps, t.devices, t.school_calendar, *term)


def reader_offline_spells(spark, root, term=TERM):
    """Per reader, runs of successive school days without a tap."""
    t = _t(spark, root)
    return patterns.reader_offline_spells(spark, t.taps, t.devices, t.school_calendar, *term)


def student_card_offer(spark, root, student_id=None):
    """The cards that one student's edit form offers; by default for the first student with a card."""
    t = _t(spark, root)
    return registry.student_card_offer(t.students, t.cards, student_id)


# --- requests -----------------------------------------------------------------

def verify_signatures(spark, root, secret=SIGNING_KEY):
    """Each raw request marked authentic or not by its body signature."""
    return ingest.verify_signatures(_t(spark, root).tap_requests, secret)


def parsed_requests(spark, root, secret=SIGNING_KEY):
    """Every raw request with its outcome and decoded fields (internal columns included)."""
    return ingest.parse_requests(_t(spark, root).tap_requests, secret)


def parse_taps(spark, root, secret=SIGNING_KEY):
    """Each raw request's outcome (first failing check) and decoded tap."""
    return parsed_requests(spark, root, secret).select(
        "received_at", "outcome", "uid", "device_id", "waktu", "tap_ts")


def register_cards_snapshot(spark, root, secret=SIGNING_KEY):
    """The card registry with every newly seen uid added, computed without writing."""
    t = _t(spark, root)
    return ingest.register_cards(t.cards, parsed_requests(spark, root, secret))


def append_taps_history(spark, root, secret=SIGNING_KEY):
    """The tap history with the accepted requests appended, computed without writing."""
    t = _t(spark, root)
    return ingest.append_taps(t.taps, parsed_requests(spark, root, secret))


def touch_devices_snapshot(spark, root, secret=SIGNING_KEY):
    """Reader last-seen times upserted from accepted requests, computed without writing."""
    t = _t(spark, root)
    return ingest.touch_devices(t.devices, parsed_requests(spark, root, secret))


def reader_delivery_delay(spark, root, secret=SIGNING_KEY):
    """How long accepted taps took to reach the server, per reader and day."""
    return ingest.reader_delivery_delay(parsed_requests(spark, root, secret))


def request_reject_report(spark, root, secret=SIGNING_KEY):
    """Rejected requests per school day, reader and reason, with their share of the day."""
    return ingest.request_reject_report(parsed_requests(spark, root, secret))


def retry_duplicates(spark, root, secret=SIGNING_KEY):
    """Authentic requests received more than once with identical body and signature."""
    return ingest.retry_duplicates(_t(spark, root).tap_requests, secret)



# --- jobs that write to a store -------------------------------------------------------
# Each job keeps its own store for the data folder (see ``store_for``), so its result
# depends only on the folder's tables and a rerun returns the same rows.

GRID_AS_OF_INSTANT = jobs.school_instant(GRID_AS_OF)


def ingest_tap_requests(spark, root, secret=SIGNING_KEY):
    """Batch ingest of the request folder: quarantine, cards, taps and readers; returns outcome counts."""
    store = store_for(spark, root, "ingest_tap_requests")
    return jobs.ingest_requests(store, store.source_path("tap_requests"), secret)


def register_cards(spark, root, secret=SIGNING_KEY):
    """Stores the card registry with every uid of an authentic, decodable request added."""
    store = store_for(spark, root, "register_cards")
    jobs.ingest_requests(store, store.source_path("tap_requests"), secret, steps={"cards"})
    return store.table("cards").select("card_id", "uid", "student_id", "created_at", "updated_at")


def append_taps(spark, root, secret=SIGNING_KEY):
    """Appends every accepted request to the stored tap history, partitioned by tap date."""
    store = store_for(spark, root, "append_taps")
    jobs.ingest_requests(store, store.source_path("tap_requests"), secret, steps={"taps"})
    return store.table("taps").select("tap_id", "uid", "device_id", "tap_ts")


def touch_devices(spark, root, secret=SIGNING_KEY):
    """Stores reader last-seen times upserted from accepted requests."""
    store = store_for(spark, root, "touch_devices")
    jobs.ingest_requests(store, store.source_path("tap_requests"), secret, steps={"devices"})
    return store.table("devices").select("id", "device_id", "last_seen")


def materialize_statuses(spark, root):
    """Stores each tapped non-holiday day's OK/LATE without touching manual statuses."""
    store = store_for(spark, root, "materialize_statuses")
    return jobs.materialize_statuses_job(store, GRID_AS_OF_INSTANT).select(
        "status_id", "student_id", "day", "status", "note", "updated_by")


def monthly_grid_view(spark, root, month=REPORT_MONTH, as_of=GRID_AS_OF):
    """The default cohort's month grid.  Like the school's page, showing it also stores the
    month's tap-derived statuses; the grid itself reads the statuses as they were."""
    store = store_for(spark, root, "monthly_grid_view")
    jobs.materialize_statuses_job(store, jobs.school_instant(as_of), month)
    t = store.table
    return grid.attendance_grid(t("taps"), t("cards"), t("students"), _t(spark, root).statuses,
                                t("school_calendar"), month[0], month[1], as_of, "view",
                                classes=t("classes"), majors=t("majors"))


def apply_status_edits(spark, root):
    """Applies the manual grid edits in order to the stored statuses."""
    store = store_for(spark, root, "apply_status_edits")
    return jobs.apply_status_edits_job(store, GRID_AS_OF_INSTANT).select("status_id", "student_id", "day", "status")


def declare_holidays(spark, root):
    """Adds the holidays declared through grid edits to the calendar and clears their statuses."""
    store = store_for(spark, root, "declare_holidays")
    return jobs.declare_holidays_job(store, GRID_AS_OF_INSTANT).select("id", "day", "status")


def apply_grid_edits(spark, root):
    """Applies grid edits to statuses and calendar in one commit; returns each edit's outcome."""
    store = store_for(spark, root, "apply_grid_edits")
    return jobs.apply_grid_edits_job(store, GRID_AS_OF_INSTANT).select("seq", "date", "outcome")


def upsert_calendar(spark, root):
    """Applies typed calendar changes, quarantining unreadable days."""
    store = store_for(spark, root, "upsert_calendar")
    return jobs.upsert_calendar_job(store, GRID_AS_OF_INSTANT).select("id", "day", "status")


def apply_student_forms(spark, root):
    """Applies all student forms in order to students and cards; returns each form's outcome."""
    store = store_for(spark, root, "apply_student_forms")
    return jobs.apply_student_forms_job(store, GRID_AS_OF_INSTANT).select("seq", "action", "outcome")


def enroll_students(spark, root):
    """Inserts students from create forms under the enrolment rules; returns each form's outcome."""
    store = store_for(spark, root, "enroll_students")
    return jobs.enroll_students_job(store, GRID_AS_OF_INSTANT).select("seq", "nis", "outcome")


def update_students(spark, root):
    """Applies update forms to the students table under the enrolment rules."""
    store = store_for(spark, root, "update_students")
    return jobs.update_students_job(store, GRID_AS_OF_INSTANT).select(
        "student_id", "nis", "name", "gender", "address", "guardian", "phone", "status", "class_id", "major_id",
        "birth_place", "birth_date")


def assign_cards(spark, root):
    """Moves card ownership as the forms direct; returns the cards with their owner's number."""
    store = store_for(spark, root, "assign_cards")
    return jobs.assign_cards_job(store, GRID_AS_OF_INSTANT)


def apply_class_major_changes(spark, root):
    """Applies inserts, renames and deletes of classes and majors in order; returns what became of each."""
    return jobs.apply_class_major_changes_job(store_for(spark, root, "apply_class_major_changes"))


def close_school_week(spark, root, month=REPORT_MONTH, secret=SIGNING_KEY):
    """Brings one store up to date with all changes and tap requests; returns the month's counts per student."""
    return jobs.close_school_week_job(store_for(spark, root, "close_school_week"), GRID_AS_OF_INSTANT, secret, *month)


def promote_school_year(spark, root, school_year="2024-2025"):
    """Moves active students up one grade and marks the last grade as graduated, once per school year."""
    return jobs.promote_school_year_job(store_for(spark, root, "promote_school_year"), school_year, GRID_AS_OF_INSTANT)


def guardian_absence_notices(spark, root, day=REPORT_DAY):
    """Writes the notices about students absent without an explanation on the report day, none twice."""
    return jobs.guardian_notices_job(store_for(spark, root, "guardian_absence_notices"), day)


def partition_tap_history(spark, root):
    """Rewrites the tap history partitioned by tap date and checks the row count."""
    store = store_for(spark, root, "partition_tap_history")
    return jobs.partition_tap_history(spark, _t(spark, root).taps, store)


def daily_dashboard(spark, root, day=REPORT_DAY, devices_as_of=DEVICE_AS_OF_UTC):
    """Writes the report day's board, card presence, absentees, newest taps and reader states; returns section counts."""
    store = store_for(spark, root, "daily_dashboard")
    return jobs.daily_dashboard_job(store, day, devices_as_of)


def nightly_reports(spark, root, month=REPORT_MONTH, as_of=GRID_AS_OF):
    """Stores tap-derived statuses, then writes the recap and grid workbooks of every cohort; returns the manifest."""
    store = store_for(spark, root, "nightly_reports")
    return jobs.nightly_reports_job(store, month[0], month[1], as_of)


def export_monthly_recap(spark, root, month=RECAP_MONTH):
    """Writes one recap workbook per class and major; returns the manifest."""
    store = store_for(spark, root, "export_monthly_recap")
    return jobs.export_job(store, "manifest", lambda out: exports.export_monthly_recap(
        monthly_recap(spark, root, month), month[0], month[1], out))


def export_range_recap(spark, root, start=RANGE[0], end=RANGE[1]):
    """Writes one range-recap workbook per class and major; returns the manifest."""
    store = store_for(spark, root, "export_range_recap")
    return jobs.export_job(store, "manifest", lambda out: exports.export_range_recap(
        range_recap(spark, root, start, end), start, end, out))


def export_roster(spark, root, month=REPORT_MONTH):
    """Writes one roster workbook per class and major; returns the manifest."""
    store = store_for(spark, root, "export_roster")
    return jobs.export_job(store, "manifest", lambda out: exports.export_roster(
        student_roster(spark, root), month[0], month[1], out))


def export_matrix(spark, root, month=REPORT_MONTH):
    """Writes one month-grid workbook per class; returns the manifest."""
    store = store_for(spark, root, "export_matrix")
    return jobs.export_job(store, "manifest", lambda out: exports.export_matrix(
        attendance_matrix_wide(spark, root), month[0], month[1], out))


# --- streaming views ------------------------------------------------------------------
# Each view reads its table as a file stream and runs until everything available is
# processed; rerunning continues from the stream's checkpoint.

LIVE_DEVICE_AS_OF_UTC = dt.datetime(2024, 12, 20, 9, 0, 0)


def live_feed(spark, root, secret=SIGNING_KEY):
    """Streams one JSON message per accepted request with the owner's name."""
    store = store_for(spark, root, "live_feed")
    return live.live_feed(store, store.source_path("tap_requests"), secret)


def live_presence(spark, root):
    """Keeps per-card daily presence current from the tap stream; late taps correct their day."""
    store = store_for(spark, root, "live_presence")
    return live.live_presence(store, store.source_path("taps"))


def live_presence_watermarked(spark, root):
    """Daily presence from the tap stream with a two-day lateness bound."""
    store = store_for(spark, root, "live_presence_watermarked")
    return live.live_presence_watermarked(store, store.source_path("taps"), latest=GRID_AS_OF + dt.timedelta(days=1))


def live_latest_taps(spark, root, n=50):
    """Keeps the newest taps current from the tap stream."""
    store = store_for(spark, root, "live_latest_taps")
    return live.live_latest_taps(store, store.source_path("taps"), n)


def live_statuses(spark, root):
    """Keeps stored OK/LATE statuses current from the tap stream, rewriting only touched days."""
    store = store_for(spark, root, "live_statuses")
    return live.live_statuses(store, store.source_path("taps"), GRID_AS_OF_INSTANT).select(
        "status_id", "student_id", "day", "status")


def live_device_last_seen(spark, root, secret=SIGNING_KEY, as_of=LIVE_DEVICE_AS_OF_UTC):
    """Keeps reader last-seen times current from the request stream, with online state."""
    store = store_for(spark, root, "live_device_last_seen")
    return live.live_device_last_seen(store, store.source_path("tap_requests"), secret, as_of)


def live_reject_counts(spark, root, secret=SIGNING_KEY):
    """Request outcomes per UTC hour from the request stream."""
    store = store_for(spark, root, "live_reject_counts")
    return live.live_reject_counts(store, store.source_path("tap_requests"), secret)


def live_daily_device_taps(spark, root):
    """Taps and distinct cards per reader and day from the tap stream."""
    store = store_for(spark, root, "live_daily_device_taps")
    return live.live_daily_device_taps(store, store.source_path("taps"))
