"""Plain-Python, row-by-row readings of the order-dependent merges, used as references."""

from __future__ import annotations

import datetime as dt
import re


def rolled(year: int, month: int, dom: int) -> dt.date:
    y, m = year + (month - 1) // 12, (month - 1) % 12 + 1
    return dt.date(y, m, 1) + dt.timedelta(days=dom - 1)


def apply_status_edits(statuses: list[dict], edits: list[dict], student_ids: set) -> list[dict]:
    rows = {r["status_id"]: dict(r) for r in statuses}
    next_id = max(rows, default=0) + 1
    for e in sorted(edits, key=lambda e: e["seq"]):
        day = rolled(e["year"], e["month"], e["day_of_month"])
        if e["status"] == "LIBUR":
            for k in [k for k, r in rows.items() if r["day"] == day]:
                del rows[k]
        elif e["student_id"] in student_ids:
            same = sorted(k for k, r in rows.items() if r["student_id"] == e["student_id"] and r["day"] == day)
            if same:
                rows[same[0]]["status"] = e["status"]
            else:
                rows[next_id] = {"status_id": next_id, "student_id": e["student_id"], "day": day,
                                 "status": e["status"]}
                next_id += 1
    return list(rows.values())


UNSIGNED = re.compile(r"^[0-9]+$")
SIGNED = re.compile(r"^\s*[+-]?[0-9]+\s*$")
FIELDS = ["nis", "name", "gender", "address", "guardian", "phone", "status"]


def apply_forms(students: dict, cards: dict, forms: list[dict], class_ids: set, major_ids: set,
                creates=True, updates=True, create_links=True):
    """students: id -> dict; cards: card_id -> owner.  Returns (outcomes, students, cards)."""
    students = {k: dict(v) for k, v in students.items()}
    cards = dict(cards)
    next_id = max(students, default=0) + 1
    outcomes = {}
    for f in sorted(forms, key=lambda f: f["seq"]):
        if f["action"] == "create" and creates:
            ok_c, ok_m = bool(UNSIGNED.match(f["class_ref"] or "")), bool(UNSIGNED.match(f["major_ref"] or ""))
            if not ok_c:
                outcomes[f["seq"]] = "class_ref"
                continue
            if not ok_m:
                outcomes[f["seq"]] = "major_ref"
                continue
            c, m = int(f["class_ref"]), int(f["major_ref"])
            held = any(s["nis"] == f["nis"] for s in students.values())
            if (c not in class_ids or m not in major_ids or held or len(f["name"] or "") > 100
                    or len(f["gender"] or "") > 1):
                outcomes[f["seq"]] = "insert_failed"
                continue
            sid = next_id
            next_id += 1
            students[sid] = {k: f[k] for k in FIELDS}
            students[sid].update(class_id=c, major_id=m, status=f["status"] or "aktif")
            outcomes[f["seq"]] = "inserted"
            if create_links and UNSIGNED.match(f["card_ref"] or "") and int(f["card_ref"]) in cards:
                cards[int(f["card_ref"])] = sid
        elif f["action"] == "update" and updates:
            sid = f["student_id"]
            if sid not in students or sid is None:
                outcomes[f["seq"]] = "not_found"
                continue
            for cid, owner in list(cards.items()):
                if owner == sid:
                    cards[cid] = None
            if UNSIGNED.match(f["card_ref"] or "") and int(f["card_ref"]) in cards:
                cards[int(f["card_ref"])] = sid
            ok_c, ok_m = bool(SIGNED.match(f["class_ref"] or "")), bool(SIGNED.match(f["major_ref"] or ""))
            if not ok_c:
                outcomes[f["seq"]] = "class_ref"
                continue
            if not ok_m:
                outcomes[f["seq"]] = "major_ref"
                continue
            c, m = int(f["class_ref"].strip()), int(f["major_ref"].strip())
            held = any(s["nis"] == f["nis"] for k, s in students.items() if k != sid)
            if (c not in class_ids or m not in major_ids or held or len(f["name"] or "") > 100
                    or len(f["gender"] or "") > 1):
                outcomes[f["seq"]] = "update_failed"
                continue
            students[sid].update({k: f[k] for k in FIELDS}, class_id=c, major_id=m)
            outcomes[f["seq"]] = "updated"
    return outcomes, students, cards
