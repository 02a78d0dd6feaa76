"""Allocating new surrogate ids without a single-task window.

Spark has no sequences.  New rows get ``base + position`` where the position follows
a global sort; the sort is range-partitioned, so it spreads over all tasks.  Each
partition's offset is the row count of the partitions before it, computed from a
one-row-per-partition aggregate.  Ids are unique and increase with the sort order;
rows that compare equal on every sort column are interchangeable, so any order
among them gives the same table.

The numbered rows are read twice (for the partition sizes and for the ids), and two
evaluations of a plan may split it into partitions differently (adaptive execution
coalesces shuffle partitions at run time).  So the numbered rows are checkpointed to
the session's reliable checkpoint folder first, which pins one partitioning and also
survives the loss of an executor.

Sorting by ranges sends a sample of the sort columns, a few hundred rows per range, to the driver.  So
there are only as many ranges as the rows need; few rows are one range and send nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers, about.
ROWS_PER_RANGE = 200_000
_PART_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def in_ranges(df: DataFrame, order_cols: list) -> DataFrame:
    """``df`` sorted by ``order_cols``, over as many partitions as its number of rows asks for."""
    # the seeded random last key only orders rows equal on every sort column (exact copies),
    # spreading a large group of copies over several range partitions
    keys = [*order_cols, "_tie"]
    ranges = 1 + df.count() // ROWS_PER_RANGE
    return df.withColumn("_tie", F.rand(17)).repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).drop("_tie")


def assign_ids(df: DataFrame, id_col: str, order_cols: list, base: Column | int) -> DataFrame:
    """Adds ``id_col`` = ``base`` + 1, 2, ... in the order of ``order_cols``.

    ``base`` may be a literal or a scalar column (for example the current maximum id of
    the target table, as a scalar subquery)."""
    base_col = base if isinstance(base, Column) else F.lit(base)
    ordered = in_ranges(df, order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _PART_SHIFT)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT))
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("assigning ids needs a checkpoint folder (spark.checkpoint.dir)")
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a running sum over a tiny frame
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(id_col, (base_col + F.coalesce("_off", F.lit(0)) + F.col("_pos") + 1).cast("long"))
        .drop("_mid", "_part", "_pos", "_off")
    )


def max_id(df: DataFrame, col: str) -> Column:
    """The current maximum of ``col`` (0 for an empty table) as a scalar subquery."""
    return df.select(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()
