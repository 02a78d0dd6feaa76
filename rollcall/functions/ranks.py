"""Exact order statistics of large groups without sorting any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BARS = 1024


def value_at_rank(rows: DataFrame, keys: list[str], value: str, rank: Column) -> DataFrame:
    """Per group of ``keys`` (never NULL) the ``rank``-th smallest ``value`` (long, never NULL), 1 being the least.

    ``rank`` may use ``n``, the group's row count.  Each round counts the values of the bar that holds the
    wanted one in up to 1,024 narrower bars, so a task meets at most that many rows per group, and a group of
    any size takes as many rounds as its range has steps of 1,024."""
    state = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("_low"), F.max(value).alias("_high")).withColumn(
        "_rank", rank.cast("long")).drop("n").checkpoint()
    by_bar = Window.partitionBy(*keys).orderBy("_bar")
    found = state.filter("_low = _high")
    state = state.filter("_low < _high")
    while not state.isEmpty():
        width = F.expr(f"(_high - _low) div {BARS} + 1")
        bars = (rows.join(state, keys).filter(F.col(value).between(F.col("_low"), F.col("_high")))
                .withColumn("_bar", F.floor((F.col(value) - F.col("_low")) / width).cast("long"))
                .groupBy(*keys, "_rank", "_bar").agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_low"), F.max(value).alias("_high"))
                .withColumn("_through", F.sum("_n").over(by_bar)))
        state = bars.filter((F.col("_through") >= F.col("_rank")) & (F.col("_through") - F.col("_n") < F.col("_rank"))).select(
            *keys, "_low", "_high", (F.col("_rank") - F.col("_through") + F.col("_n")).alias("_rank")).checkpoint()
        found = found.unionByName(state.filter("_low = _high"))
        state = state.filter("_low < _high")
    return found.select(*keys, F.col("_low").alias(value))
