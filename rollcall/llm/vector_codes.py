"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned in rounds over the distinct parts of all vectors.  Sorted parts are the leaves
of a trie whose edges are dimensions, so parts with a common beginning share the distances summed up so
far.  The trie is walked depth first, one run of leaves after the other; only a run's distances are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SharedTables

#: Components are compared as whole numbers of this fraction, so results do not depend on the order of sums.
SCALE = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, which ascend lexicographically: its nearest entry (the first of several)
    and the squared distance to it."""
    opens = np.zeros(len(parts), bool)  # whether a row opens a new node at this depth
    opens[:1] = True
    node, distances = np.zeros(len(parts), np.int64), np.zeros((1, len(entries)), np.int64)
    for depth in range(parts.shape[1]):
        opens[1:] |= parts[1:, depth] != parts[:-1, depth]
        first = np.flatnonzero(opens)
        distances = distances[node[first]] + (parts[first, depth, None] - entries[:, depth]) ** 2
        node = np.cumsum(opens) - 1
    return distances.argmin(axis=1)[node], distances.min(axis=1)[node]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(codebooks: list[np.ndarray]):
    """Per part position and entry: how many parts are nearest to it, and their sum."""
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, weight, values = batch.column("part").to_numpy(), batch.column("n").to_numpy(), _matrix(batch.column("values"), width)
            found = []
            for part in np.unique(place):
                own = place == part
                entry, _ = nearest_entries(values[own], codebooks[part])
                for e in np.unique(entry):
                    n = weight[own][entry == e]
                    found.append((int(part), int(e), int(n.sum()), (n @ values[own][entry == e]).tolist()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _SUMS.types, strict=True)], schema=_SUMS)

    return run


_SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])


def _encoded(codebooks: list[np.ndarray]):
    width = codebooks[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("values"), width * len(codebooks))
            codes, error = np.empty((len(values), len(codebooks)), np.int64), np.zeros(len(values), np.int64)
            for part, entries in enumerate(codebooks):
                own = values[:, part * width:(part + 1) * width]
                order = np.lexsort(own.T[::-1])
                codes[order, part], distance = nearest_entries(own[order], entries)
                error[order] += distance
            text = ["".join(f"{c:02x}" for c in row) for row in codes.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(text, pa.string()), pa.array(error)], ["id", "label", "code", "error"])

    return run


def learn_codebooks(vectors: DataFrame, tables: SharedTables, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """One array of entries per part position, from ``vectors`` (``id``, ``values``: whole numbers, all of
    one length).  The vectors with the smallest ids are the first entries; each round moves an entry to
    the mean, rounded down, of the parts nearest to it."""
    start = np.array([r["values"] for r in vectors.select("id", "values").orderBy(F.col("id").asc_nulls_last(), "values").limit(entries).collect()], np.int64)
    codebooks, width = np.split(start, parts, axis=1), start.shape[1] // parts
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("values", p * width + 1, width))
    distinct = vectors.select(F.posexplode(cut).alias("part", "values")).groupBy("part", "values").agg(F.count("*").alias("n"))
    distinct = tables.keep(distinct.repartitionByRange("part", "values").sortWithinPartitions("part", "values"))
    for _ in range(rounds):
        sums = distinct.mapInArrow(_summed(codebooks), "part int, entry int, n long, total array<long>")
        moved = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[d]) for d in range(width))).alias("total")).collect()
        codebooks = [c.copy() for c in codebooks]
        for r in moved:  # at most parts x entries rows
            codebooks[r.part][r.entry] = [t // r.n for t in r.total]
    tables.drop(distinct)
    return codebooks


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """``(codes, codebooks)``; codes has the id, label, ``code`` (two hex digits per part) and ``error``
    (squared distance to the decoded vector, in units of ``SCALE``) of every vector that can be encoded.

    Left out are null vectors, vectors with a null, infinite or NaN component, and vectors that cannot be
    cut into ``parts`` equal parts or are not as long as the one with the smallest id.  Repeated rows all
    count and get equal codes; rows with a null id come last.  With fewer than ``entries`` vectors the
    codebooks are shorter; without any, codes is empty and there are no codebooks.  Squared distances must
    fit into 64 bits, which they do for components up to 10,000.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits per part: at most 256 entries")
    spark, tables = vectors.sparkSession, SharedTables(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    rows = rows.filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = tables.keep(rows.select("id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("values")))
    first = whole.orderBy(F.col("id").asc_nulls_last(), "values").select(F.size("values")).first()
    named = [F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"]
    if first is None:
        return whole.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).select(*named), []
    whole = whole.filter(F.size("values") == first[0])
    codebooks = learn_codebooks(whole, tables, parts, entries, rounds)
    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    codes = whole.mapInArrow(_encoded(codebooks), f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return tables.keep(codes).select(*named), codebooks


def compression_report(codes: DataFrame, codebooks: list[np.ndarray], label_col: str = "label") -> DataFrame:
    """The codes with the error summed over equal labels (nulls are equal) and a digest of the codebooks."""
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    totals = codes.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes[label_col].eqNullSafe(totals["_label"])).select(
        *(codes[c] for c in codes.columns if c != label_col), "label_error", F.lit(digest).alias("codebooks_sha256"))
