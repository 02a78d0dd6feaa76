"""Benchmark passages in documents, by Wu-Manber search over words.

All windows of the benchmark are searched for at once.  The last two words under a cursor say how
far the next window end can be at least; the cursor skips that many words.  Where it cannot skip,
the windows that end in the same two words are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, hashed_words, mix, text_slices

WINDOW = 13
#: Benchmark text sent to the executors at once; a larger benchmark is searched for in several blocks.
BLOCK_CHARS = 16_000_000
_SHIFT_BITS, _STRETCH = 20, 512


class WindowSearch:
    """Windows of one length, ready for searching: ``windows`` holds one row of word hashes each."""

    def __init__(self, windows: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.shifts = np.full(1 << _SHIFT_BITS, self.length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shifts, self._slots(self._block(windows[:, :end + 1].T)), self.length - 1 - end)
        suffix = self._block(windows.T)
        self.order = np.argsort(suffix, kind="stable")
        self.windows, self.suffix = windows[self.order], suffix[self.order]

    def _block(self, words: np.ndarray) -> np.ndarray:
        """Hash of the last words of a stretch whose first axis is the word's place."""
        return mix(words[-1] + (words[-2] * np.uint64(3) if self.block == 2 else np.uint64(0)))

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and window numbers of all occurrences in one stream of words."""
        starts = np.arange(0, len(words), _STRETCH)
        at, stop = np.maximum(starts, self.length - 1), np.minimum(starts + _STRETCH, len(words))
        ends = [np.empty(0, np.int64)]
        while len(at := at[going := at < stop]):
            stop = stop[going]
            shift = self.shifts[self._slots(self._block(np.stack([words[at - 1], words[at]])))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        end = np.concatenate(ends)
        block = self._block(np.stack([words[end - 1], words[end]]))
        low, high = np.searchsorted(self.suffix, block, "left"), np.searchsorted(self.suffix, block, "right")
        first = np.repeat(end, high - low) - self.length + 1
        number = np.arange(len(first)) + np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low)
        for k in range(self.length):
            same = words[first + k] == self.windows[number, k]
            first, number = first[same], number[same]
        return first, self.order[number]


class Benchmark:
    """A block of benchmark items as searches, one for each window length, and the items of each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        words, offsets = hashed_words([text for _, text in items], ALPHANUMERIC)
        by_length: dict[int, dict[bytes, set[str]]] = {}
        for (name, _), start, end in zip(items, offsets[:-1], offsets[1:], strict=True):
            length = min(window, end - start)
            for at in range(start, end - length + 1) if length else ():
                by_length.setdefault(int(length), {}).setdefault(words[at:at + length].tobytes(), set()).add(name)
        self.searches = [(WindowSearch(np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)), list(found.values()))
                         for length, found in by_length.items()]

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Whether each word lies in an occurrence, and the items found in each text."""
        change, found = np.zeros(len(words) + 1, dtype=np.int64), {}
        for search, items in self.searches:
            first, number = search.find(words)
            text = np.searchsorted(offsets, first, side="right") - 1
            whole = first + search.length <= offsets[text + 1]
            np.add.at(change, first[whole], 1)
            np.add.at(change, first[whole] + search.length, -1)
            for t, n in set(zip(text[whole].tolist(), number[whole].tolist(), strict=True)):
                found.setdefault(t, set()).update(items[n])
        return np.cumsum(change)[:-1] > 0, found


def benchmark_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size.  Items without an id are named by the empty string."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    blocks = 1 + int(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for k in range(blocks):
        yield [(r.id, r.text.encode()) for r in rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toLocalIterator()]


def _joined(hit: np.ndarray, before: bytes | None) -> np.ndarray:
    """The words hit now or before."""
    return hit | np.unpackbits(np.frombuffer(before, np.uint8), count=len(hit)).astype(bool) if before else hit


def _marked(rows: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``rows`` (id, text, hit, items) with the hits of one more block: a bit for each word, and item ids."""
    columns = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            words, offsets = hashed_words(texts, ALPHANUMERIC)
            hit, found = benchmark.hits(words, offsets)
            bits, n_hit, names = [], [], []
            for i, (before, known) in enumerate(zip(batch.column(3).to_pylist(), batch.column(5).to_pylist(), strict=True)):
                own = _joined(hit[offsets[i]:offsets[i + 1]], before)
                n_hit.append(int(own.sum()))
                bits.append(np.packbits(own).tobytes() if n_hit[-1] else None)
                names.append(sorted({*(known or ()), *found.get(i, ())}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets)), pa.array(bits, pa.binary()), pa.array(n_hit, pa.int64()),
                 pa.array(names, pa.list_(pa.string()))], columns)

    return rows.mapInArrow(run, rows.schema)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.  A hit is a
    document word inside any occurrence of 13 successive words of an item, or of a whole shorter item.
    A document is contaminated when at least one in twenty of its words is hit.  Null and empty texts
    have no words; an empty benchmark hits nothing; repeated item ids count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast("binary").alias("hit"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    for block in benchmark_blocks(benchmark):
        rows = _marked(rows, Benchmark(block))
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                       ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, all columns as they are, without the contaminated documents.  The words hit by one block of
    the benchmark are kept for the next, because all blocks together decide."""
    hit = "hit"
    while hit in (c.lower() for c in docs.columns):
        hit += "_"
    rows = docs.withColumn(hit, F.lit(None).cast("binary"))
    for block in benchmark_blocks(benchmark):
        rows = rows.mapInArrow(_clean_rows(Benchmark(block), text_col), rows.schema)
    return rows.drop(hit)


def _clean_rows(benchmark: Benchmark, text_col: str):
    """Rows that are not contaminated so far, with a bit for each word hit in the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text_col):
            words, offsets = hashed_words(texts, ALPHANUMERIC)
            hit, _ = benchmark.hits(words, offsets)
            bits, clean = [], []
            for i, before in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                own = _joined(hit[offsets[i]:offsets[i + 1]], before)
                n_hit = int(own.sum())
                bits.append(np.packbits(own).tobytes() if n_hit else None)
                clean.append(n_hit == 0 or 20 * n_hit < len(own))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.binary())], batch.schema.names).filter(pa.array(clean, pa.bool_()))

    return run
