"""Conversations brought into the form that chat training expects: at most one system turn, then pairs of
a user's and an assistant's turn, at the least cost of edits.

The repair parses each conversation left to right with a graph-structured stack.  After its reductions the
stack of the role grammar has one of four tops; every turn may be kept, given another role or deleted, and
missing turns may be inserted.  Scripts that reach the same top are merged: the one with the lowest
(cost, audit) stays.  As soon as all tops share the beginning of their scripts, it is written out, so a
conversation streams through its task however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each top of the stack accepts next, by the first letter of the role, and the top that follows.
ROLE_GRAMMAR = {"empty": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"}, "pairs": {"u": "user"}}
#: The tops on which a conversation may end.
COMPLETE = ("empty", "pairs")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a cut-off turn costs unless it is deleted.
TRUNCATED_COST = 1
#: Turns after which the scripts of all tops are compared for a common beginning.
SETTLE_AFTER = 256
_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    illegal: bool
    gap: int


class Node(NamedTuple):
    """A node of the stack: the cheapest script that leads to it, linked to the node before."""

    cost: int
    audit: str
    before: Node | None
    edit: tuple[str, str, Turn | None] | None  # letter, role, turn

    def then(self, cost: int, letter: str, role: str, turn: Turn | None) -> Node:
        return Node(self.cost + cost, self.audit + letter, self, (letter, role, turn))


def _merge(tops: dict[str, Node], top: str, node: Node) -> bool:
    better = top not in tops or node[:2] < tops[top][:2]
    if better:
        tops[top] = node
    return better


def _with_inserts(tops: dict[str, Node]) -> dict[str, Node]:
    changed = True
    while changed:
        changed = False
        for top, node in list(tops.items()):
            for letter, role in ROLES.items():
                if following := ROLE_GRAMMAR[top].get(letter):
                    changed |= _merge(tops, following, node.then(COSTS[INSERT], INSERT, role, None))
    return tops


def _advance(tops: dict[str, Node], turn: Turn) -> dict[str, Node]:
    found: dict[str, Node] = {}
    for top, node in tops.items():
        _merge(found, top, node.then(COSTS[DELETE], DELETE, turn.role, turn))
        if turn.fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        if following := ROLE_GRAMMAR[top].get(turn.role[:1]):
            _merge(found, following, node.then(COSTS[KEEP] + extra, KEEP, turn.role, turn))
        for letter, role in ROLES.items():
            if following := ROLE_GRAMMAR[top].get(letter):
                _merge(found, following, node.then(COSTS[REROLE] + extra, REROLE, role, turn))
    return _with_inserts(found)


def _script(node: Node, start: Node | None = None) -> list[Node]:
    steps = []
    while node is not start and node.edit:
        steps.append(node)
        node = node.before
    return steps[::-1]


def _settled(tops: dict[str, Node]) -> tuple[list[Node], dict[str, Node]]:
    """The steps that all tops share, and the tops without them."""
    scripts = {top: _script(node) for top, node in tops.items()}
    common = 0
    for steps in zip(*scripts.values(), strict=False):
        if any(s is not steps[0] for s in steps):
            break
        common += 1
    if not common:
        return [], tops
    shared, rebuilt, rest = next(iter(scripts.values()))[:common], {}, {}
    start = Node(shared[-1].cost, "", None, None)
    for top, steps in scripts.items():
        node = start
        for step in steps[common:]:
            node = rebuilt.setdefault(id(step), Node(step.cost, step.audit[common:], node, step.edit))
        rest[top] = node
    return shared, rest


def repair(turns: Iterator[Turn]) -> Iterator[tuple[str, str, Turn | None, int]]:
    """The cheapest edits of one conversation in order: letter, role, turn (none if inserted) and cost.
    Of several equally cheap scripts, the one whose letters come first in ASCII order."""
    tops, waiting, limit, cost = _with_inserts({"empty": Node(0, "", None, None)}), 0, SETTLE_AFTER, 0

    def costed(steps: list[Node]) -> Iterator[tuple[str, str, Turn | None, int]]:
        nonlocal cost
        for step in steps:
            yield *step.edit, step.cost - cost
            cost = step.cost

    for turn in turns:
        tops, waiting = _advance(tops, turn), waiting + 1
        if waiting >= limit:
            shared, tops = _settled(tops)
            yield from costed(shared)
            waiting, limit = 0, SETTLE_AFTER if shared else 2 * limit
    yield from costed(_script(min((tops[top] for top in COMPLETE if top in tops), key=lambda n: n[:2])))


def _turns(rows: Iterator[dict]) -> Iterator[Turn]:
    before = None
    for r in rows:
        last, again = _LAST_CHARACTER.search(r["text"]), before and (before["turn"], before["role"], before["text"]) == (r["turn"], r["role"], r["text"])
        fault = "blank" if not last else "duplicate" if r["repeats"] or again else None if last[0] in ".!?" else "truncated"
        illegal = before is not None and before["role"][:1] + r["role"][:1] not in ("su", "ua", "au")
        skipped = r["turn"] - before["turn"] - 1 if before and before["turn"] not in (None, r["turn"]) else 0
        yield Turn(r["turn"], r["role"], r["text"], fault, illegal, skipped)
        before = r


def _conversations(rows: Iterator[dict]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Neighbouring rows of one conversation; each is read before the next one is asked for."""
    row = next(rows, None)

    def own(key: object) -> Iterator[dict]:
        nonlocal row
        while row is not None and row["id"] == key:
            yield row
            row = next(rows, None)

    while row is not None:
        yield row["id"], own(row["id"])


def _repaired(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for key, rows in _conversations(r for batch in batches for r in batch.to_pylist()):
            for place, (letter, role, turn, cost) in enumerate(repair(_turns(rows))):
                out.append((key, place, letter, cost, role, *((turn.turn, turn.text, turn.fault, turn.illegal, turn.gap) if turn else (None, "", None, False, 0))))
                if len(out) >= 5000:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edit script of every conversation, one row per edit in the order of ``place``.

    ``edit`` is K (kept), R (other role), D (deleted) or I (an empty turn inserted); the rows other than D
    are the repaired conversation.  ``fault`` is the turn's first fault: 'blank', 'duplicate' (role and
    text occur earlier in the conversation) or 'truncated' (no full stop, ! or ? at the end).  ``illegal``
    marks a turn whose role cannot follow the one before, ``gap`` counts the turn numbers missing before it.

    Turns are taken by number, nulls first, then by role and text.  Null roles and texts count as empty,
    so such texts are deleted; rows with a null id form one conversation.  An empty table gives no rows.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    rows = rows.withColumn("key", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # Copies within one turn are neighbours after the sort below; only copies of an earlier turn are looked up.
    rank = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = rows.groupBy("id", "key").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).filter("first != last").select(
        F.col("id").alias("_id"), F.col("key").alias("_key"), "first")
    rows = rows.join(first, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left").select(
        "id", "turn", "role", "text", F.coalesce(rank > F.col("first"), F.lit(False)).alias("repeats"))
    ordered = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")
    kind = turns.schema[id_col].dataType
    fields = f"id {kind.simpleString()}, place long, edit string, cost long, role string, turn long, text string, fault string, illegal boolean, gap long"
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("id", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("turn", pa.int64()),
                        ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()), ("gap", pa.int64())])
    return ordered.mapInArrow(_repaired(schema), fields).withColumnRenamed("id", id_col)


def repair_report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation: missing turn numbers, faults, illegal neighbours, the cost, the edits' letters in
    order and a digest of the repaired turns."""
    count = lambda condition, name: F.count_if(condition).alias(name)
    script = F.array_sort(F.collect_list(F.struct("place", "edit", F.when(F.col("edit") != DELETE, F.concat_ws(":", "role", "text")).alias("line"))))
    found = edits.groupBy(id_col).agg(
        F.sum("gap").alias("gaps"), *(count(F.coalesce(F.col("fault") == f, F.lit(False)), f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal"), "illegal"), F.sum("cost").alias("cost"), script.alias("script"))
    return found.select(id_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join(F.col("script.edit"), "").alias("audit"),
                        F.sha2(F.array_join(F.col("script.line"), "\n"), 256).alias("repaired_sha256"))
