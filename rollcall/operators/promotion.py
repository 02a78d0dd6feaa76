"""The end of a school year: every active student moves up one grade, the last grade graduates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE, GRADUATED = "aktif", "lulus"
# grades in order; a class is named by its grade, a hyphen and its section
GRADES = ["X", "XI", "XII"]
CLASS_NAME = rf"(?s)\A({'|'.join(GRADES)})-(.*)\z"

# DuckDB statement of where every student stands after the promotion
PROMOTE_SCHOOL_YEAR_SQL = """
WITH c AS (
  SELECT class_id, class_name, split_part(class_name, '-', 1) AS grade, substr(class_name, strpos(class_name, '-')) AS section FROM classes
), n AS (
  SELECT c.*, d.class_name AS next_name FROM c
  LEFT JOIN classes d ON strpos(c.class_name, '-') > 0 AND d.class_name = CASE c.grade WHEN 'X' THEN 'XI' WHEN 'XI' THEN 'XII' END || c.section
)
SELECT s.student_id, n.class_name AS old_class, CASE WHEN s.status = 'aktif' AND next_name IS NOT NULL THEN next_name ELSE n.class_name END AS new_class,
  CASE WHEN s.status = 'aktif' AND grade = 'XII' AND strpos(n.class_name, '-') > 0 THEN 'lulus' ELSE s.status END AS status,
  CASE WHEN s.status = 'aktif' AND next_name IS NOT NULL THEN 'promoted'
       WHEN s.status = 'aktif' AND grade = 'XII' AND strpos(n.class_name, '-') > 0 THEN 'graduated' ELSE 'unchanged' END AS outcome
FROM students s LEFT JOIN n ON n.class_id = s.class_id
"""


def promote_students(students: DataFrame, classes: DataFrame, changed_at) -> tuple[DataFrame, DataFrame]:
    """(students after the promotion, report with the old and new class, status and outcome of each).

    Active students of a class whose section exists in the next grade are 'promoted' to it, those of the last
    grade 'graduated'; all others are 'unchanged'."""
    following = F.when(F.col("grade") != GRADES[-1], F.concat(F.element_at(F.create_map(*(F.lit(g) for pair in zip(GRADES, GRADES[1:]) for g in pair)), F.col("grade")), F.lit("-"), F.col("section")))
    parts = classes.select("class_id", "class_name", F.regexp_extract("class_name", CLASS_NAME, 1).alias("grade"), F.regexp_extract("class_name", CLASS_NAME, 2).alias("section"))
    steps = parts.withColumn("next_name", F.when(F.col("grade") != "", following)).join(
        classes.select(F.col("class_id").alias("next_id"), F.col("class_name").alias("next_name")), "next_name", "left").select(
        "class_id", F.col("class_name").alias("old_class"), "grade", "next_id", F.when(F.col("next_id").isNotNull(), F.col("next_name")).alias("next_name"))
    active = F.col("status") == ACTIVE
    outcome = F.when(active & F.col("next_id").isNotNull(), "promoted").when(active & (F.col("grade") == GRADES[-1]), "graduated").otherwise("unchanged")
    placed = students.join(steps, "class_id", "left").withColumn("outcome", outcome)
    moved, done = F.col("outcome") == "promoted", F.col("outcome") == "graduated"
    after = placed.withColumns({
        "class_id": F.when(moved, F.col("next_id")).otherwise(F.col("class_id")), "status": F.when(done, GRADUATED).otherwise(F.col("status")),
        "updated_at": F.when(moved | done, changed_at).otherwise(F.col("updated_at")),
        "new_class": F.when(moved, F.col("next_name")).otherwise(F.col("old_class"))})
    return after.select(*students.columns), after.select("student_id", "old_class", "new_class", "status", "outcome")
