"""Words of many texts at once, as 64-bit hashes, and other array helpers of this package.

The word rules used here separate words by ASCII characters only, so they can be applied to
UTF-8 bytes.  A word's hash is a polynomial over its bytes modulo 2**64, read off prefix sums
of a whole block of text and then mixed; two different words share one with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

#: Bytes of words that white space separates: all but space, tab, line breaks and form feeds.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, lower-case letters and characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def hashed_words(texts: list[bytes | None], word_bytes: np.ndarray, beginning: int | None = None,
                 letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` with A-Z lower-cased, unless ``letters`` is ``AS_WRITTEN``, and offsets: the words of text i are
    ``hashes[offsets[i]:offsets[i + 1]]``.  A null text has no words.  With ``beginning``, only that many
    bytes of each word count."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", dtype=np.uint8)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    found, ends, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        while True:  # a block ends behind a separator; the last byte of all is one
            gaps = np.flatnonzero(~word_bytes[letters[data[max(at, stop - BLOCK_BYTES):stop]]])
            if len(gaps):
                stop = max(at, stop - BLOCK_BYTES) + int(gaps[-1]) + 1
                break
            stop = min(stop + BLOCK_BYTES, len(data))
        block = letters[data[at:stop]]
        inside = np.zeros(len(block) + 1, dtype=bool)
        inside[1:] = word_bytes[block]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, behind = edges[0::2], edges[1::2]
        upto = behind if beginning is None else np.minimum(behind, first + beginning)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _power_table(_BASE, len(block))[:len(block)], out=sums[1:])
        found.append(mix((sums[upto] - sums[first]) * _power_table(_INVERSE, len(block))[first]))
        ends.append(behind + at)
        at = stop
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    offsets[1:] = np.searchsorted(np.concatenate(ends), np.cumsum(lengths), side="left")
    return np.concatenate(found), offsets


def hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; run i starts at word i."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out += words[k:k + count] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(out)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """The batches cut so that each holds about ``slice_bytes`` of text, or one longer text, each
    with the UTF-8 bytes of its texts.  Behind the last one, memory that the batches took goes back to the
    system, because the worker lives on."""
    for batch in batches:
        at, start = batch.schema.get_field_index(column), 0
        behind = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while start < batch.num_rows:
            before = behind[start - 1] if start else 0
            part = batch.slice(start, int(np.searchsorted(behind, before + slice_bytes)) + 1 - start)
            yield part, part.column(at).cast(pa.large_binary()).to_pylist()
            start += part.num_rows
    pa.default_memory_pool().release_unused()


class Tally:
    """Sums of counts per key over many slices, with memory for the distinct keys only."""

    def __init__(self, columns: int = 1):
        self.keys, self.counts = np.empty(0, np.int64), np.empty((columns, 0), np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """``counts`` has one row per column and one entry per key; keys may repeat."""
        self._waiting.append((keys, counts))
        if sum(len(k) for k, _ in self._waiting) > max(1 << 20, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self._waiting)], axis=1)
        self._waiting = []
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.stack([np.bincount(place, c, len(self.keys)) for c in counts]).astype(np.int64)


def looked_up(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place, -1)
