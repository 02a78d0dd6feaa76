"""Conversation repair against all edit scripts.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, pairwise

from pyspark.sql import functions as F

from rollcall.llm import conversation_repair
from rollcall.llm.conversation_repair import Turn, repair, repair_conversations, repair_report

SCHEMA = "text string, conv_id long, id string, role string, turn long, place string, key int"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, limit):
    """The best of all scripts that cost no more than ``limit``, tried one by one."""
    marks, best = faults(rows), None

    def go(k, cost, audit, out):
        nonlocal best
        roles = "".join(r[:1] or "?" for r, _ in out)
        if cost > limit or not re.fullmatch(r"(s?(ua)*u?)?", roles) or (best and cost > best[0]):
            return
        if k == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles) and (not best or (cost, audit) < best[:2]):
            best = (cost, audit, out)
        if k < len(rows):
            _, role, text = rows[k]
            go(k + 1, cost + 3, audit + "D", out)
            if marks[k] not in ("blank", "duplicate"):
                extra = int(marks[k] == "truncated")
                go(k + 1, cost + extra, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(k + 1, cost + 2 + extra, audit + "R", [*out, (other, text)])
        for other in ("user", "assistant"):
            go(k, cost + 2, audit + "I", [*out, (other, "")])

    go(0, 0, "", [])
    return best


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit, out = cheapest(rows, 3 * len(rows) + 1)
    numbers, marks = {t for t, _, _ in rows if t is not None}, faults(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def test_repairs_equal_the_best_of_all_scripts(spark):
    rng, rows = random.Random(2), []
    for conv in [None, *range(60)]:
        for k in range(rng.randint(1, 6)):
            rows.append((rng.choice(["Yes.", "No!", "Well", " \n", "", "Ah? ", None, "ß漢."]), conv, "x",
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice([k, k, k + 3, None]), "y", 1))
    rows += rows[5:9]
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    by_conv = groupby(sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)), key=lambda r: r[1])
    assert found == {c: expected([(r[4], r[3], r[0]) for r in own]) for c, own in by_conv}


def test_early_output_changes_nothing(monkeypatch):
    rng = random.Random(8)
    for _ in range(50):
        turns = [Turn(k, rng.choice(["user", "assistant", "system", "tool"]), "x", rng.choice([None, None, "blank", "truncated"]), False, 0) for k in range(rng.randint(0, 90))]
        monkeypatch.setattr(conversation_repair, "SETTLE_AFTER", 256)
        whole = list(repair(iter(turns)))
        for settle in (1, 7):
            monkeypatch.setattr(conversation_repair, "SETTLE_AFTER", settle)
            assert list(repair(iter(turns))) == whole


def test_long_conversations_stream(spark):
    one = spark.range(20_000).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                     F.concat_ws(" ", F.lit("No"), "id", F.lit(".")).alias("text"))
    found = repair_report(repair_conversations(one.filter("turn != 9001"))).first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 2) and found.audit == "K" * 9001 + "I" + "K" * 10_998
    assert repair_conversations(one.limit(0)).count() == 0
