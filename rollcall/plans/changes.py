"""The steps by which changes reach a store, each reading what the earlier ones wrote.

A job opens a ``Draft`` of the newest state, runs one or more steps on it and publishes once, so nobody sees
half of the steps and a failed job leaves nothing behind.

Changes carry a ``seq`` that orders them, but may arrive late.  However they are spread over runs, the
stored tables end as if one run had applied all of them in order.  For that each step keeps the changes
that it has applied, skips them when they come again, and decides what a late one still alters:

* a calendar change counts unless a later one of its day was applied;
* a grid edit likewise; a late holiday declaration clears its day and brings back the later edits;
* whether a student form succeeds can depend on all earlier forms, so late forms are applied together with
  the known ones to the tables as they were before the first form.  Students keep the ids they once got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ids import max_id
from rollcall.operators import dimensions, forms, merges, promotion
from rollcall.operators import ingest as ingest_ops
from rollcall.operators.grid import HOLIDAY
from rollcall.plans.store import TableStore
from rollcall.sources.tables import SCHEMAS, read_table

# columns of the given tables that mention ids of a table; no new row gets such an id
ID_MENTIONS = {
    "students": [("students", "student_id"), ("cards", "student_id"), ("statuses", "student_id"),
                 ("status_edits", "student_id"), ("student_forms", "student_id")],
    "cards": [("cards", "card_id"), ("student_forms", "card_ref")],
    "statuses": [("statuses", "status_id")],
    "classes": [("classes", "class_id"), ("students", "class_id"), ("class_changes", "id"), ("student_forms", "class_ref")],
    "majors": [("majors", "major_id"), ("students", "major_id"), ("major_changes", "id"), ("student_forms", "major_ref")],
}
# typed ids beyond this are taken for slips; new ids never get near it
MAX_MENTIONED = 1 << 62


class Draft:
    """The newest state of a store plus what this job has written, unseen by others until ``publish``."""

    def __init__(self, store: TableStore):
        self.store, self.state, self.changed = store, store.state(), False

    def table(self, name: str) -> DataFrame:
        return self.store.table(name, self.state)

    def appended(self, name: str) -> DataFrame | None:
        return self.store.appended(name, self.state)

    def write(self, name: str, df: DataFrame) -> None:
        self.state, self.changed = self.store.write_snapshot(name, df, self.state), True

    def append(self, name: str, df: DataFrame) -> None:
        self.state = self.store.append_rows(name, df, self.state, f"v{self.state.get('version', 0) + 1}")
        self.changed = True

    def note(self, name: str, value) -> None:
        self.state[name], self.changed = value, True

    def publish(self) -> None:
        if self.changed:
            self.store.commit(self.state)

    def before_forms(self, name: str) -> DataFrame:
        """A table as it was before the first student form."""
        origins = self.state.setdefault("origins", {})
        origins.setdefault(name, self.state["tables"].get(name))
        return self.store.table(name, {"tables": {name: origins[name]}})

    def close_forms(self) -> None:
        """From now on the student forms so far are settled: the tables they led to are the new start, and
        forms that still arrive from before are set apart."""
        applied = self.appended("applied_student_forms")
        if applied is not None:
            self.state["forms_closed_at"] = applied.agg(F.max("seq")).first()[0]
            appends = self.state["appends"]
            appends.setdefault("closed_student_forms", []).extend(appends.pop("applied_student_forms"))
            self.append("closed_form_outcomes", self.table("form_outcomes"))
        for name in ("students", "cards"):
            self.state.get("origins", {}).pop(name, None)

    def last_id(self, name: str) -> Column:
        """The highest id of a table that is in use now or mentioned anywhere in the given tables."""
        known = self.state.setdefault("mentioned_ids", {})
        if name not in known:
            highest = 0
            for table, column in ID_MENTIONS[name]:
                number = F.trim(F.col(column).cast("string")).try_cast("long")
                found = read_table(self.store.spark, self.store.base_root, table).agg(F.max(F.when(number < MAX_MENTIONED, number))).first()[0]
                highest = max(highest, found or 0)
            known[name] = highest
        return F.greatest(max_id(self.table(name), ID_MENTIONS[name][0][1]), F.lit(known[name]))


def _pending(draft: Draft, name: str, changes: DataFrame) -> DataFrame | None:
    """The changes that were not applied before, each ``seq`` once; None if there are none."""
    applied = draft.appended(f"applied_{name}")
    new = changes if applied is None else changes.join(applied.select("seq"), "seq", "left_anti")
    return None if new.isEmpty() else new.select(*SCHEMAS[name].fieldNames()).dropDuplicates(["seq"]).checkpoint()


def _with_applied(draft: Draft, name: str, new: DataFrame) -> DataFrame:
    applied = draft.appended(f"applied_{name}")
    marked = new.withColumn("is_new", F.lit(True))
    return marked if applied is None else marked.unionByName(applied.withColumn("is_new", F.lit(False)))


def change_calendar(draft: Draft, changes: DataFrame, changed_at) -> None:
    """Sets the typed statuses of calendar days; unreadable days go to ``calendar_rejects``."""
    new = _pending(draft, "calendar_changes", changes)
    if new is None:
        return
    every = merges.calendar_change_check(_with_applied(draft, "calendar_changes", new))
    last = every.filter("valid").groupBy("day_date").agg(F.max_by(F.struct("seq", "day", "status", "is_new"), "seq").alias("c")).select("c.*")
    draft.write("school_calendar", merges.upsert_calendar(draft.table("school_calendar"), last.filter("is_new"), changed_at))
    draft.append("calendar_rejects", every.filter("is_new and not valid").select("seq", "day", "status", F.lit("day").alias("reason")))
    draft.append("applied_calendar_changes", new)


def edit_statuses(draft: Draft, edits: DataFrame, changed_at) -> None:
    """Applies manual grid edits to the statuses and adds the holidays they declare to the calendar.
    ``grid_edit_outcomes`` says what became of every edit."""
    new = _pending(draft, "status_edits", edits)
    if new is None:
        return
    students, every = draft.table("students"), _with_applied(draft, "status_edits", new)
    draft.write("statuses", merges.apply_status_edits(draft.table("statuses"), merges.edits_due(every), students, changed_at, draft.last_id("statuses")))
    if not new.filter(F.col("status") == HOLIDAY).isEmpty():
        draft.write("school_calendar", merges.declare_holidays(draft.table("school_calendar"), new, changed_at))
    draft.write("grid_edit_outcomes", merges.grid_edit_outcomes(every, students))
    draft.append("applied_status_edits", new)


def _times_kept(table: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """``table`` with the stored creation times, and the stored update times of rows that did not change."""
    values = [c for c in table.columns if c not in (key, "created_at", "updated_at")]
    old = current.select(F.col(key), F.struct("*").alias("old"))
    same = F.col("old").isNotNull()
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"old.{c}"))
    return table.join(old, key, "left").withColumns({
        "created_at": F.coalesce("old.created_at", "created_at"),
        "updated_at": F.when(same, F.col("old.updated_at")).otherwise(F.col("updated_at"))}).drop("old")


def apply_student_forms(draft: Draft, submitted: DataFrame, changed_at) -> None:
    """Applies enrolment and update forms to students and cards.  ``form_outcomes`` says what became of
    every form so far, ``form_rejects`` holds the failed ones with their reason."""
    closed = draft.appended("closed_student_forms")
    if closed is not None:
        submitted = submitted.join(closed.select("seq"), "seq", "left_anti")
    new = _pending(draft, "student_forms", submitted)
    if new is None:
        return
    if closed is not None:
        in_time = F.col("seq") > draft.state["forms_closed_at"]
        draft.append("closed_form_outcomes", new.filter(~in_time).select("seq", "action", "nis", F.lit("late").alias("outcome")))
        draft.append("closed_student_forms", new.filter(~in_time))
        new = new.filter(in_time)
        if new.isEmpty():
            return
    every, ids = _with_applied(draft, "student_forms", new).drop("is_new"), draft.appended("enrolled_ids")
    every = every.withColumn("new_id", F.lit(None).cast("long")) if ids is None else every.join(ids, "seq", "left")
    students, cards, now = draft.before_forms("students"), draft.before_forms("cards"), draft.table("cards")
    registered = now.join(cards.select("card_id"), "card_id", "left_anti").withColumn("student_id", F.lit(None).cast("long"))
    cards = cards.unionByName(registered)
    resolved = forms.resolve_forms(every, students, draft.table("classes"), draft.table("majors")).checkpoint()
    base = draft.last_id("students") if ids is None else F.greatest(draft.last_id("students"), max_id(ids, "new_id"))
    enrolled = forms.enrolled_students(resolved, students, changed_at, base).checkpoint()
    tables = forms.changed_tables(students, cards, resolved, enrolled, changed_at)
    for name, table, key in zip(("students", "cards"), tables, ("student_id", "card_id"), strict=True):
        draft.write(name, _times_kept(table, draft.table(name), key))
    fresh = enrolled.select("seq", F.col("student_id").alias("new_id"))
    draft.append("enrolled_ids", fresh if ids is None else fresh.join(ids.select("seq"), "seq", "left_anti"))
    draft.write("form_outcomes", resolved.select("seq", "action", "nis", "outcome"))
    draft.write("form_rejects", resolved.filter(~F.col("outcome").isin("inserted", "updated")).select(
        *SCHEMAS["student_forms"].fieldNames(), F.col("outcome").alias("reason")))
    draft.append("applied_student_forms", new)


def promote(draft: Draft, school_year: str, changed_at) -> None:
    """Moves every active student up one grade, once per ``school_year``; ``promotion_<year>`` says who moved where."""
    if school_year in draft.state.get("promoted_years", []):
        return
    draft.close_forms()
    students, report = promotion.promote_students(draft.table("students"), draft.table("classes"), changed_at)
    draft.write(f"promotion_{school_year}", report)
    draft.write("students", students)
    draft.note("promoted_years", [*draft.state.get("promoted_years", []), school_year])


def change_list(draft: Draft, kind: str, changes: DataFrame) -> None:
    """Applies inserts, renames and deletes to the list of classes or majors (``kind``: 'class' or 'major').

    Like student forms, they are applied together with the known ones to the list as it was before the
    first change.  ``class_change_outcomes`` (or major) says what became of each, ``..._rejects`` keeps the failed ones."""
    table, source = ("classes", "class_changes") if kind == "class" else ("majors", "major_changes")
    new = _pending(draft, source, changes)
    if new is None:
        return
    id_col, name_col = f"{kind}_id", f"{kind}_name"
    every, ids = _with_applied(draft, source, new).drop("is_new"), draft.appended(f"{kind}_ids")
    if ids is not None:
        every = every.join(ids.select("seq", F.col("id").alias("new_id")), "seq", "left")
    names = draft.before_forms(table).select(F.col(id_col).alias("id"), F.col(name_col).alias("name"))
    outcomes = dimensions.list_change_outcomes(names, every, draft.table("students").select(F.col(id_col).alias("id"))).checkpoint()
    base = draft.last_id(table) if ids is None else F.greatest(draft.last_id(table), max_id(ids, "id"))
    changed, inserted = dimensions.changed_list(names, outcomes, base)
    draft.write(table, changed.select(F.col("id").alias(id_col), F.col("name").alias(name_col)))
    draft.append(f"{kind}_ids", inserted if ids is None else inserted.join(ids.select("seq"), "seq", "left_anti"))
    draft.write(f"{kind}_change_outcomes", outcomes.select("seq", "op", "outcome"))
    draft.write(f"{kind}_change_rejects", outcomes.filter(~F.col("outcome").isin(*dimensions.DONE.values())).select("seq", "op", "id", "name", F.col("outcome").alias("reason")))
    draft.append(f"applied_{source}", new)


def ingest(draft: Draft, parsed: DataFrame, counts: dict[str, int], load: str, steps: frozenset[str], batch_id: int = 0, last_card_id=None) -> None:
    """Stores parsed requests: new cards and readers, taps as a new load, rejects in the quarantine."""
    if "cards" in steps:
        cards = draft.table("cards")
        if not ingest_ops.unregistered(ingest_ops.first_sightings(parsed), cards).isEmpty():
            draft.write("cards", ingest_ops.register_cards(cards, parsed, base_id=last_card_id))
    if "devices" in steps and counts.get("accepted"):
        given = read_table(draft.store.spark, draft.store.base_root, "devices")
        draft.write("devices", ingest_ops.touch_devices(draft.table("devices"), parsed, given=given))
    if "taps" in steps:
        if "max_tap_id" not in draft.state:
            draft.state["max_tap_id"] = int(draft.table("taps").select(F.coalesce(F.max("tap_id"), F.lit(0))).first()[0])
        new = ingest_ops.new_taps(None, parsed, base_id=draft.state["max_tap_id"])
        draft.state = draft.store.append_taps(new, draft.state, load)
        draft.note("max_tap_id", draft.state["max_tap_id"] + int(counts.get("accepted", 0)))
    if "quarantine" in steps:
        draft.append("quarantine", parsed.filter(F.col("outcome") != "accepted").select(
            "body", "signature", "received_at", F.col("outcome").alias("reason"), F.lit(batch_id).cast("long").alias("batch_id")))


def ingest_new_files(draft: Draft, source: str, secret: str, steps: frozenset[str]) -> None:
    """Ingests the request files of ``source`` that this step has not read before."""
    spark, known = draft.store.spark, draft.appended("ingested_files")
    reader = spark.read.schema(SCHEMAS["tap_requests"])
    seen = set() if known is None else {r.file for r in known.collect()}
    files = [f for f in reader.parquet(source).inputFiles() if f not in seen]
    if not files:
        return
    parsed = ingest_ops.parse_requests(reader.parquet(*files), secret).checkpoint()
    counts = {r["outcome"]: r["requests"] for r in ingest_ops.outcome_counts(parsed).collect()}
    ingest(draft, parsed, counts, "files", steps, last_card_id=draft.last_id("cards"))
    draft.append("ingested_files", spark.createDataFrame([(f,) for f in files], "file string"))


def store_tap_statuses(draft: Draft, changed_at) -> None:
    """Stores OK or LATE for every tapped school day; does nothing while its inputs are as it left them."""
    inputs = ("taps", "cards", "students", "school_calendar", "statuses")

    def versions() -> list:
        return [*(draft.state["tables"].get(n) for n in inputs[1:]), draft.state.get("max_tap_id")]

    if draft.state.get("tap_statuses_of") == versions():
        return
    taps, cards, students, calendar, statuses = map(draft.table, inputs)
    computed = merges.tap_statuses(taps, cards, students, calendar).checkpoint()
    draft.write("statuses", merges.materialize_statuses(statuses, computed, changed_at, draft.last_id("statuses")))
    draft.note("tap_statuses_of", versions())
