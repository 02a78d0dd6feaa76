"""Log-probabilities of texts from a weighted backoff automaton.

The automaton's states are the words and word pairs of the training texts, with an arc for each word
that follows one there and a failure arc to the next shorter state.  All weights follow from how often
words, pairs and triples occur, and every one that occurs counts.  Nothing holds the whole automaton:
the texts are dealt into blocks, each block asks for the counts of its own words and sequences, and
the counts are summed in as many parts of the hash space, so both grow in number and not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SPACED, hashed_runs, hashed_words, text_slices

#: Bytes of text in a block, about.
BLOCK_TEXT = 8 << 20
#: Taken off each word's count for unknown words.
DISCOUNT = 0.75
#: Weight of the shorter state against a word and against a pair, in occurrences.
AFTER_WORD, AFTER_PAIR = 3000.0, 50.0
#: Stands for the end of a text, which is a token.
END = 1


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte planes, compressed: most of their high bytes are zero."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) if len(numbers) else b""


def _unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    if not count:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data, count * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, taught, block, text`` with each text compressed, and its ``bytes``: texts are sent whole to their block."""
    for batch, texts in text_slices(batches, "text"):
        small = pa.array([pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], small, pa.array([len(t) for t in texts], pa.int64())], ["id", "taught", "block", "text", "bytes"])


def restored(table: pa.Table) -> list[bytes]:
    """The texts of ``compressed`` rows."""
    return [pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(table["text"].to_pylist(), table["bytes"].to_pylist(), strict=True)]


def _keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words with an end after each text, of the pairs and of the triples that start at each
    word (0 where the text ends before), and offsets.  Only the keys of words are odd."""
    words, offsets = hashed_words(texts, SPACED)
    words, offsets = np.insert(words | np.uint64(1), offsets[1:], END), offsets + np.arange(len(offsets))
    pairs, triples = (np.r_[hashed_runs(words, k) & ~np.uint64(1), np.zeros(min(k - 1, len(words)), np.uint64)] for k in (2, 3))
    last = offsets[1:] - 1
    pairs[last] = triples[last] = 0
    triples[np.maximum(last - 1, offsets[:-1])] = 0
    return words, pairs, triples, offsets


def _asked(table: pa.Table, parts: int) -> pa.Table:
    """What a block asks each part of the hash space: its keys there, and how often its training texts hold them."""
    texts, taught = restored(table), table["taught"].to_pylist()
    own, others = (np.concatenate(_keys([t for t, x in zip(texts, taught, strict=True) if x == kind])[:3]) for kind in (True, False))
    own, times = np.unique(own, return_counts=True)
    keys = np.unique(np.r_[own, others])
    counts = np.zeros(len(keys), np.int64)
    counts[np.searchsorted(keys, own)] = times
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(part, np.arange(parts + 1))
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    return pa.table({
        "block": pa.array(np.full(parts, table["block"][0].as_py())), "part": pa.array(np.arange(parts)), "size": pa.array(np.diff(bounds)),
        "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary())})


def _answered(table: pa.Table) -> pa.Table:
    """The counts of all blocks for the keys of each, in the order asked; and the part's words and their occurrences."""
    sizes = table["size"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(x, n, np.uint64), dtype=np.uint64) for x, n in zip(table["keys"].to_pylist(), sizes, strict=True)])
    counts = np.concatenate([_unpacked(x, n, np.int64) for x, n in zip(table["counts"].to_pylist(), sizes, strict=True)])
    keys, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, counts, len(keys)).astype(np.int64)
    words = total[(keys & np.uint64(1)) == 1]
    ends = np.cumsum(sizes)
    return pa.table({
        "block": table["block"], "part": table["part"], "size": table["size"],
        "counts": pa.array([_packed(total[place[b - n:b]]) for b, n in zip(ends.tolist(), sizes, strict=True)], pa.binary()),
        "words": pa.array(np.full(len(sizes), np.count_nonzero(words))), "tokens": pa.array(np.full(len(sizes), words.sum()))})


def _scored(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The scores of a block's texts from the counts that it asked for."""
    answers = answers.sort_by("part")
    counts = np.concatenate([_unpacked(x, n, np.int64) for x, n in zip(answers["counts"].to_pylist(), answers["size"].to_pylist(), strict=True)])
    distinct, total = (int(np.sum(answers[c].to_numpy())) for c in ("words", "tokens"))
    *keys, offsets = _keys(restored(table))
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    word, pair, triple = counts[place].reshape(3, -1)

    chance = np.maximum(word - DISCOUNT, 0) / max(1, total) + (DISCOUNT * distinct / total if total else 1.0) / (distinct + 1)
    at = np.arange(len(word)) - np.repeat(offsets[:-1], np.diff(offsets))
    second, third = np.flatnonzero(at >= 1), np.flatnonzero(at >= 2)
    chance[second] = (pair[second - 1] + AFTER_WORD * chance[second]) / (word[second - 1] + AFTER_WORD)
    chance[third] = (triple[third - 2] + AFTER_PAIR * chance[third]) / (pair[third - 2] + AFTER_PAIR)
    base = np.log10((word + 0.5) / (total + 0.5 * (distinct + 1)))
    known, base, score = (np.add.reduceat(x, offsets[:-1]) for x in ((word > 0).astype(np.int64), base, np.log10(chance)))
    return pa.table({"id": table["id"], "n_tokens": pa.array(np.diff(offsets)), "n_known": pa.array(known),
                     "train_tokens": pa.array(np.full(len(known), total)), "base_score": pa.array(base), "score": pa.array(score)})


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are words between white space, with A-Z lower-cased, and an end.  The models count the rows
    where ``training`` holds.  ``base_score`` adds half a count to every word and to one unknown word;
    ``score`` is the automaton's log10-probability.  Null texts are only an end; with no training row
    every token is unknown.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = 1 + int(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_TEXT
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("taught"),
                       F.pmod(F.xxhash64(id_col, text), F.lit(parts)).cast("long").alias("block"), text.alias("text")).mapInArrow(
        compressed, f"id {kind}, taught boolean, block long, text binary, bytes long")
    asked = rows.groupBy("block").applyInArrow(lambda table: _asked(table, parts), "block long, part long, size long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answered, "block long, part long, size long, counts binary, words long, tokens long")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)
