"""Batches of documents of similar length with little padding.

Dynamic programming over the histogram of all lengths chooses the bucket boundaries that waste the
fewest tokens when every document is padded to its bucket's boundary; batches of one bucket then
hold as many documents as a token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import SharedTables
from .token_counts import count_tokens

#: Lengths are rounded up to 1/64 of their size, so the histogram has at most 64 bars per doubling.
FINENESS = 64


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper boundaries, at most ``buckets``, that minimise the sum of boundary minus length.
    ``lengths`` ascend; the last boundary is the largest length."""
    n = len(lengths)
    held = np.r_[0, np.cumsum(counts)].astype(np.float64)
    cost = np.r_[0.0, np.full(n, np.inf)]
    cuts = []
    for _ in range(min(buckets, n)):
        # total[i, j]: the first i lengths in earlier buckets, lengths i..j in one that ends at lengths[j]
        total = cost[:n, None] + np.where(np.arange(n)[:, None] <= np.arange(n), (held[1:] - held[:n, None]) * lengths, np.inf)
        cuts.append(np.argmin(total, axis=0))
        cost = np.r_[0.0, np.min(total, axis=0)]
    at, found = n - 1, []
    for cut in reversed(cuts):
        if at < 0:
            break
        found.append(int(lengths[at]))
        at = int(cut[at]) - 1
    return found[::-1]


def _rounded(length: Column) -> Column:
    step = F.greatest(F.lit(1), F.expr("cast(power(2, floor(log2(greatest(_length, 1)))) as bigint)") / FINENESS).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16, budget: int = 262_144, rows_per_share: int = 100_000) -> DataFrame:
    """One row per row of ``docs``: id, ``length``, ``boundary`` (its padded length), ``batch`` and ``slot``.

    A batch holds ``budget // boundary`` documents of one bucket, or one if the boundary exceeds the
    budget; no document is cut.  Buckets are numbered in shares of about ``rows_per_share`` documents,
    each of which may leave its last batch part full.  Null and empty texts have length 0 and share the
    shortest bucket; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(length, F.lit(0)).cast("long").alias("_length"))
    bars = rows.groupBy(_rounded(F.col("_length")).alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect()
    bounds = bucket_boundaries(np.array([r.length for r in bars], np.int64), np.array([r.n for r in bars], np.int64), buckets) if bars else [0]
    shares = 1 + sum(r.n for r in bars) // rows_per_share
    boundary = F.array_min(F.filter(F.array(*(F.lit(b).cast("long") for b in bounds)), lambda b: b >= F.col("_length")))
    placed = rows.select("_id", "_length", boundary.alias("_boundary"), F.pmod(F.xxhash64("_id", "_length"), F.lit(shares)).alias("_share"))
    number = F.row_number().over(Window.partitionBy("_boundary", "_share").orderBy("_length", "_id")) - 1
    held = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("_boundary", F.lit(1)))).cast("long")
    return placed.withColumn("_number", number).select(
        F.col("_id").alias(id_col), F.col("_length").alias("length"), F.col("_boundary").alias("boundary"),
        F.concat_ws("-", "_boundary", "_share", F.floor(F.col("_number") / held)).alias("batch"), (F.col("_number") % held).cast("int").alias("slot"))


def pack_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``pack`` by the tokens of the vocabulary file ``tokenizer``, with one more for each document's end.  The
    texts are tokenized once; null and empty ones are only an end."""
    counted = SharedTables(docs.sparkSession).keep(count_tokens(docs, tokenizer, id_col=id_col, text_col=text_col).select(id_col, "n_tokens"))
    return pack(counted, F.col("n_tokens") + 1, id_col)
