"""Intermediate tables on shared storage, and plans that depend on a measured size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedTables:
    """Tables written below ``spark.checkpoint.dir``, which the whole cluster can read, so that later
    steps neither recompute them nor depend on one executor.  ``drop`` removes one that this object wrote."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        self._root = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def path(self, name: str) -> str:
        """A folder of this object's own for files in another format."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._written)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        kept = self._spark.read.schema(df.schema).parquet(path)
        self._written[id(kept)] = path
        kept._shared_path = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(table._shared_path)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def semi_join(df: DataFrame, keys: DataFrame, column: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys``.  Up to ``broadcast_rows`` keys are sent to every
    executor, so the large side is not shuffled; more keys take an ordinary join."""
    keys = keys.select(column).distinct()
    few = keys.limit(broadcast_rows + 1).count() <= broadcast_rows
    return df.join(F.broadcast(keys) if few else keys, column, "left_semi")


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both long); the component is its
    smallest node.  Each round ties every node's larger neighbours to its smallest one, then its
    smaller neighbours, until only stars around the smallest nodes are left."""

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not larger:
            both = both.filter("b < a")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = both.join(least, "a").filter("b > a" if larger else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.filter("a != b").distinct()

    edges = tables.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    sign = None
    while True:
        following = tables.keep(tied(tied(edges, larger=True), larger=False))
        state = following.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        tables.drop(edges)
        edges = following
        if state == sign:
            break
        sign = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
