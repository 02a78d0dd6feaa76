"""Insert, rename and delete changes to a named list (classes or majors).

Rules: an insert needs a non-empty name that no other row holds; a rename keeps the id
and needs a name that no other row holds; a delete fails while any student refers to the
row.  Failed changes leave the list as it was.  A rename or delete frees a name that a
later change may take, so all changes are settled together (``rollcall.operators.claims``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.ids import assign_ids, max_id
from rollcall.operators.claims import CHANGE, settle_claims

MAX_NAME = 50
DONE = {"insert": "inserted", "rename": "renamed", "delete": "deleted"}


def list_change_outcomes(names: DataFrame, changes: DataFrame, used: DataFrame, max_length: int | None = MAX_NAME) -> DataFrame:
    """``changes`` (seq, op, id, name, and new_id if an insert got its id before) with their outcome.

    ``names``: id and name of each row before the first change; ``used``: the ids that
    students refer to.  Outcomes: 'inserted', 'renamed' or 'deleted', else the first that
    applies of 'not_found', 'empty', 'too_long', 'duplicate' and 'in_use'."""
    if "new_id" not in changes.columns:
        changes = changes.withColumn("new_id", F.lit(None).cast("long"))
    op, name = F.col("op"), F.col("name")
    c = changes.filter(op.isin(*DONE)).join(used.select("id").distinct().withColumn("_used", F.lit(True)), "id", "left")
    c = c.withColumns({"_empty": (op == "insert") & (F.coalesce(name, F.lit("")) == ""),
                       "_long": F.lit(False) if max_length is None else (op != "delete") & (F.coalesce(F.length(name), F.lit(0)) > max_length),
                       "_used": (op == "delete") & F.col("_used").isNotNull()})
    events = c.select("seq", F.when(op == "rename", CHANGE).otherwise(op).alias("kind"), F.when(op == "insert", F.col("new_id")).otherwise(F.col("id")).alias("row"),
                      F.when(op != "delete", name).alias("value"), (~F.col("_empty") & ~F.col("_long") & ~F.col("_used")).alias("allowed"))
    settled = settle_claims(events, names.select(F.col("id").alias("row"), F.col("name").alias("value")))
    outcome = (F.when(~F.col("existed"), "not_found").when(F.col("_empty"), "empty").when(F.col("_long"), "too_long")
               .when(F.col("_used"), "in_use").when(~F.col("success"), "duplicate"))
    for kind, done in DONE.items():
        outcome = outcome.when(op == kind, done)
    return c.join(settled, "seq").select("seq", "op", "id", "name", "new_id", outcome.alias("outcome"))


def changed_list(names: DataFrame, outcomes: DataFrame, base_id=None) -> tuple[DataFrame, DataFrame]:
    """(list, inserted): the list after the changes as id, name and last_change, and the
    seq and id of every inserted row.  New rows are numbered in seq order after ``base_id``,
    by default the highest id, unless they had an id before."""
    good = outcomes.filter(F.col("outcome").isin(*DONE.values()))
    ins = good.filter(F.col("op") == "insert").select("seq", "name", "new_id")
    fresh = assign_ids(ins.filter(F.col("new_id").isNull()).drop("new_id"), "id", ["seq"], max_id(names, "id") if base_id is None else base_id)
    inserted = fresh.select("seq", "id", "name").unionByName(ins.filter(F.col("new_id").isNotNull()).select("seq", F.col("new_id").alias("id"), "name"))
    rows = names.select("id", "name", F.lit(None).cast("string").alias("last_change")).unionByName(
        inserted.select("id", "name", F.lit("inserted").alias("last_change")))
    renamed = good.filter(F.col("op") == "rename").groupBy("id").agg(F.max_by("name", "seq").alias("new_name"))
    kept = rows.join(good.filter(F.col("op") == "delete").select("id"), "id", "left_anti").join(renamed, "id", "left")
    changed = F.col("new_name").isNotNull()
    return kept.select("id", F.when(changed, F.col("new_name")).otherwise(F.col("name")).alias("name"),
                       F.when(changed, "renamed").otherwise(F.col("last_change")).alias("last_change")), inserted.select("seq", "id")


def merge_dimension(dim: DataFrame, changes: DataFrame, students: DataFrame, id_col: str = "class_id",
                    name_col: str = "class_name"):
    """Applies ``changes`` (seq, op, id, name) in seq order, without a limit to the length of names.

    Returns (new table with ``last_change``, per-change outcomes).  Outcomes: 'inserted',
    'renamed', 'deleted', or the reason a change failed: 'empty_name', 'duplicate_name',
    'not_found', 'in_use'."""
    names = dim.select(F.col(id_col).alias("id"), F.col(name_col).alias("name"))
    outcomes = list_change_outcomes(names, changes, students.select(F.col(id_col).alias("id")), max_length=None)
    table, _ = changed_list(names, outcomes)
    reason = F.when(F.col("outcome").isin("empty", "duplicate"), F.concat("outcome", F.lit("_name"))).otherwise(F.col("outcome"))
    return (table.select(F.col("id").alias(id_col), F.col("name").alias(name_col), "last_change"),
            outcomes.select("seq", "op", "id", "name", reason.alias("outcome")))
