"""Language of a text by rank-order profiles: its most frequent letter sequences against those of each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import text_slices

#: Ranks in a profile.
RANKS = 400
UNKNOWN = "und"
#: Characters that are looked at together; longer texts are cut at a blank.
PIECE = 1 << 20
#: ASCII letters and all bytes beyond ASCII stay; anything else parts words.
_SPELLED = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


def merged(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and counts of two texts together."""
    sequences, place = np.unique(np.concatenate([one[0], two[0]]), return_inverse=True)
    return sequences, np.bincount(place, np.concatenate([one[1], two[1]])).astype(np.int64)


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of one to three bytes of lower-cased words, with a blank before and after each
    word, as numbers, and how often each occurs."""
    cut = text.find(" ", PIECE)
    if cut < 0:
        return _sequences(text)
    found = _sequences(text[:cut])
    while cut >= 0:
        at, cut = cut, text.find(" ", cut + PIECE)
        found = merged(found, _sequences(text[at:cut if cut >= 0 else None]))
    return found


def _sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    spelled = _SPELLED[np.frombuffer(f" {text} ".lower().encode(), np.uint8)].astype(np.uint32)
    spelled = spelled[np.r_[True, (spelled[1:] != 32) | (spelled[:-1] != 32)]]
    two = spelled[:-1] << 8 | spelled[1:]
    return np.unique(np.concatenate([spelled[spelled != 32], two | 1 << 24, two[:-1] << 8 & 0xFFFFFF | spelled[2:] | 2 << 24]), return_counts=True)


def _ranked(text: str) -> np.ndarray:
    sequences, counts = letter_sequences(text)
    return sequences[np.lexsort((sequences, -counts))[:RANKS]]


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's most frequent letter sequences over all of ``docs``, most frequent first.
    Rows without text or language teach nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch, texts in text_slices(batches, "text"):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                by_lang.setdefault(lang, []).append(text.decode())
            for lang, own in by_lang.items():
                found = letter_sequences(" ".join(own))
                seen[lang] = merged(seen[lang], found) if lang in seen else found
        for lang, (sequences, counts) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(sequences.astype(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["lang", "sequence", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = known.mapInArrow(run, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).filter(F.col("rank") <= RANKS).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.sequence)
    return profiles


class LanguageGuess:
    """Finds the profile with the smallest sum of rank differences; a sequence that a profile lacks
    counts as ``RANKS`` places off."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.known = np.unique(np.array([s for p in profiles.values() for s in p], dtype=np.uint32))
        self.ranks = np.full((len(profiles), len(self.known) + 1), -1, dtype=np.int64)
        for row, language in zip(self.ranks, self.languages, strict=True):
            row[np.searchsorted(self.known, np.array(profiles[language], dtype=np.uint32))] = np.arange(len(profiles[language]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and a score: 0.5 for a tie with the second language, up to 1."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = _ranked(text)
        place = np.searchsorted(self.known, own)
        place[self.known[np.minimum(place, len(self.known) - 1)] != own] = len(self.known)
        ranks = self.ranks[:, place]
        off = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(off))
        second = min(np.delete(off, best), default=None)
        return self.languages[best], 1.0 if second is None else float(second / max(1, off[best] + second)) if second else 0.5


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``.  Texts that are null or have no
    letter get ``und`` and 0, as do all texts when there are no profiles."""
    kind, guess = docs.schema[id_col].dataType.simpleString(), LanguageGuess(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             [id_col, "lang_pred", "score"])

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """``docs``, all columns as they are, without texts whose language cannot be told."""
    guess = LanguageGuess(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text_col):
            yield batch.filter(pa.array([guess(text and text.decode())[0] != UNKNOWN for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
