"""Changes applied in one run, late, or in several runs.  All changes and requests that are not read from the tables are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference_sim
from rollcall.operators import ingest
from rollcall.plans import changes, jobs
from rollcall.plans.changes import Draft
from rollcall.plans.store import TableStore
from rollcall.sources.tables import SCHEMAS, read_table

AT = dt.datetime(2024, 12, 20)


def replay(names, rows, used):
    """Outcome per change and the final names, one change after the other."""
    names, out = dict(names), {}
    for r in sorted(rows, key=lambda r: r.seq):
        held = {n for i, n in names.items() if i != r.id or r.op == "insert"}
        out[r.seq] = ("not_found" if r.op != "insert" and r.id not in names else "empty" if r.op == "insert" and r.name == ""
                      else "too_long" if r.op != "delete" and len(r.name) > 50 else "duplicate" if r.op != "delete" and r.name in held
                      else "in_use" if r.op == "delete" and r.id in used else {"insert": "inserted", "rename": "renamed", "delete": "deleted"}[r.op])
        if out[r.seq] == "inserted":
            names[("new", r.seq)] = r.name
        elif out[r.seq] == "renamed":
            names[r.id] = r.name
        elif out[r.seq] == "deleted":
            del names[r.id]
    return out, sorted(names.values())


@pytest.mark.parametrize("made_up", [False, True])
def test_list_changes_equal_a_replay_however_they_arrive(spark, data_dir, scratch, made_up):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.01")
    rng = random.Random(3)
    for kind, table, source in (("class", "classes", "class_changes"), ("major", "majors", "major_changes")):
        rows = store.table(source).collect()
        if made_up:
            ids, names = [*range(44, 55), None], ["A", "B", "C", "D", "", "X-1", "E" * 50, "E" * 51]
            rows = [(seq, op, None if op == "insert" else rng.choice(ids), "" if op == "delete" else rng.choice(names))
                    for seq in range(150) for op in rng.choices(["insert", "rename", "delete"], [2, 6, 1])]
            rows = spark.createDataFrame(rows, SCHEMAS[source]).collect()
        used = {r[0] for r in store.table("students").select(f"{kind}_id").distinct().collect()}
        outcomes, names = replay(dict(map(tuple, store.table(table).collect())), rows, used)
        rng.shuffle(rows)
        for part in (rows[:len(rows) // 2], rows[len(rows) // 3:]):
            draft = Draft(store)
            changes.change_list(draft, kind, spark.createDataFrame(part, SCHEMAS[source]))
            draft.publish()
        assert {r.seq: r.outcome for r in store.table(f"{kind}_change_outcomes").collect()} == outcomes
        assert sorted(r[1] for r in store.table(table).collect()) == names
        version = store.state()["version"]
        draft = Draft(store)
        changes.change_list(draft, kind, spark.createDataFrame(rows, SCHEMAS[source]))
        draft.publish()
        assert store.state()["version"] == version


def test_inserted_rows_can_be_changed_later(spark, data_dir, scratch):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.001")

    def run(*rows):
        draft = Draft(store)
        changes.change_list(draft, "class", spark.createDataFrame(rows, SCHEMAS["class_changes"]))
        draft.publish()
        return {r.seq: r.outcome for r in store.table("class_change_outcomes").collect()}

    run((10, "insert", None, "new"))
    new = store.table("classes").filter("class_name = 'new'").first().class_id
    assert run((20, "rename", new, "newer"), (5, "rename", new, "too early"), (30, "delete", new, "")) == {10: "inserted", 20: "renamed", 5: "not_found", 30: "deleted"}


def stored(store):
    return Counter(map(tuple, jobs.stored_rows(store).collect()))


def test_any_order_of_deliveries_gives_the_same_store(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    names = ("calendar_changes", "status_edits", "student_forms")
    tables = {n: read_table(spark, root, n) for n in names}
    nis = [r.nis for r in read_table(spark, root, "students").limit(6).collect()]
    ids = [r.student_id for r in read_table(spark, root, "students").limit(6).collect()]
    rng = random.Random(6)
    # student numbers handed on in chains, and days edited before and after they are declared holidays
    made_up = [(seq, rng.choice(["create", "update"]), rng.choice(ids), rng.choice([*nis, "N1", "N2"]), "n", "L", "", "", "", "", "", "", "1", "1", rng.choice(["", "1", "2", "3"])) for seq in range(60)]
    tables["student_forms"] = tables["student_forms"].unionByName(spark.createDataFrame(made_up, SCHEMAS["student_forms"]))
    edits = [(seq, rng.choice(ids), 2024, 12, rng.randint(9, 11), rng.choice(["LIBUR", "SAKIT", "IJIN", "OK", "ALPA"])) for seq in range(80)]
    tables["status_edits"] = tables["status_edits"].unionByName(spark.createDataFrame(edits, SCHEMAS["status_edits"]))
    whole = TableStore(spark, f"{tmp_path}/whole", root)
    jobs.apply_changes_job(whole, AT, *(tables[n] for n in names))
    parts = TableStore(spark, f"{tmp_path}/parts", root)
    for part in (1, 0, 2):
        jobs.apply_changes_job(parts, AT, *(tables[n].filter(F.pmod(F.hash("seq"), F.lit(3)) == part) for n in names))
    assert stored(parts) == stored(whole)

    students, statuses = ({r[0]: r.asDict() for r in read_table(spark, root, t).collect()} for t in ("students", "statuses"))
    expected = reference_sim.apply_status_edits(list(statuses.values()), [r.asDict() for r in tables["status_edits"].collect()], set(students))
    assert Counter((r.student_id, r.day, r.status) for r in parts.table("statuses").collect()) == Counter((r["student_id"], r["day"], r["status"]) for r in expected)
    cards = {r.card_id: r.student_id for r in read_table(spark, root, "cards").collect()}
    ids = [{r[0] for r in read_table(spark, root, t).collect()} for t in ("classes", "majors")]
    outcomes, expected, _ = reference_sim.apply_forms(students, cards, [r.asDict() for r in tables["student_forms"].collect()], *ids)
    assert {r.seq: r.outcome for r in parts.table("form_outcomes").collect()} == outcomes
    assert sorted(r.nis for r in parts.table("students").collect()) == sorted(s["nis"] for s in expected.values())


def test_late_changes_do_not_undo_newer_ones(spark, data_dir, scratch):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.001")
    student, day = store.table("students").first().student_id, dt.date(2024, 12, 9)

    def edit(*edits):
        draft = Draft(store)
        changes.edit_statuses(draft, spark.createDataFrame([(s, student, 2024, 12, 9, status) for s, status in edits], SCHEMAS["status_edits"]), AT)
        draft.publish()
        return [r.status for r in store.table("statuses").filter((F.col("student_id") == student) & (F.col("day") == day)).collect()]

    assert edit((5, "SAKIT"))[0] == "SAKIT"
    assert edit((3, "IJIN"))[0] == "SAKIT"
    assert edit((4, "LIBUR")) == ["SAKIT"]
    assert store.table("statuses").filter(F.col("day") == day).count() == 1
    assert edit((9, "LIBUR"), (8, "OK")) == []


def test_a_name_in_the_log_is_taken_once(spark, data_dir, scratch):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.001")
    state = store.state()
    store.commit(state)
    with pytest.raises(Exception, match="(?i)exist"):
        store.commit(state)
    assert store.state()["version"] == 1


def test_promotion_happens_once_and_closes_the_forms(spark, data_dir, scratch):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.01")
    forms_ = store.table("student_forms")
    late = forms_.orderBy("seq").first().seq
    jobs.apply_changes_job(store, AT, *(store.table(n).limit(0) for n in ("calendar_changes", "status_edits")), forms_.filter(F.col("seq") != late))
    before = {r.student_id: r for r in store.table("students").collect()}
    report = jobs.promote_school_year_job(store, "2024-2025", AT).collect()
    assert len(report) == len(before) and {r.outcome for r in report} == {"promoted", "graduated", "unchanged"}
    promoted = {r.student_id: (r.class_id, r.status) for r in store.table("students").collect()}
    moved = {r.student_id for r in report if r.outcome != "unchanged"}
    assert {i for i, v in promoted.items() if v != (before[i].class_id, before[i].status)} == moved
    version = store.state()["version"]
    assert jobs.promote_school_year_job(store, "2024-2025", AT).collect() == report and store.state()["version"] == version
    jobs.apply_student_forms_job(store, AT)
    assert [(r.seq, r.outcome) for r in store.appended("closed_form_outcomes").collect() if r.outcome == "late"] == [(late, "late")]
    assert {r.student_id: (r.class_id, r.status) for r in store.table("students").collect()} == promoted


def test_no_notice_is_written_twice(spark, data_dir, scratch):
    store = TableStore(spark, scratch, f"{data_dir}/sf0.01")
    day = dt.date(2024, 12, 12)
    first = jobs.guardian_notices_job(store, day).collect()
    assert first and sorted(jobs.guardian_notices_job(store, day).collect()) == sorted(first)
    assert store.appended("guardian_notices").count() == len(first)
