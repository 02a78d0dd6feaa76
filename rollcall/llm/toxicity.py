"""Toxicity by two class-conditional language models with Kneser-Ney smoothing.

A text's score is its log-likelihood under the model of toxic texts less that of ordinary texts, per
word.  Both models discount their counts and give the rest to one shared distribution that counts in
how many documents an expression occurs.  An expression whose document counts do not tell the classes
apart backs off in both: a word to its first bytes, these to the shared counts, where the models agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SharedTables
from .words import ALPHANUMERIC, Tally, hashed_words, looked_up, text_slices

#: Labelled documents of each class that the models learn from at most.
SAMPLE = 20_000
#: Bytes of a word's beginning, discount, and standard deviations from which counts tell classes apart.
BEGINNING, DISCOUNT, DISTINCT = 5, 0.75, 6.0


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios of words and of word beginnings, and the logistic curve of the score."""

    words: np.ndarray
    word_ratios: np.ndarray
    beginnings: np.ndarray
    beginning_ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratios(self, texts: list[bytes | None]) -> np.ndarray:
        """Mean log-likelihood ratio per word of each text; 0 without words."""
        words, offsets = hashed_words(texts, ALPHANUMERIC)
        beginnings, _ = hashed_words(texts, ALPHANUMERIC, BEGINNING)
        word, beginning = looked_up(words.view(np.int64), self.words), looked_up(beginnings.view(np.int64), self.beginnings)
        ratio = np.where(word >= 0, np.r_[self.word_ratios, 0.0][word], np.r_[self.beginning_ratios, 0.0][beginning])
        sums = np.r_[0.0, np.cumsum(ratio)]
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets))

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratios(texts) + self.offset, -30, 30)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies = Tally(4), Tally(4)
    for batch, texts in text_slices(batches, "text"):
        toxic = batch.column(0).to_numpy().astype(bool)
        for tally, beginning in zip(tallies, (None, BEGINNING), strict=True):
            words, offsets = hashed_words(texts, ALPHANUMERIC, beginning)
            text = np.repeat(np.arange(len(texts)), np.diff(offsets))
            order = np.lexsort((words, text))
            words, text = words[order].view(np.int64), text[order]
            first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][:len(words)])
            times, bad = np.diff(np.r_[first, len(words)]), toxic[text[first]]
            tally.add(words[first], np.stack([times * bad, times * ~bad, bad, ~bad]).astype(np.int64))
    for level, tally in enumerate(tallies):
        tally.merge()
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(tally.keys), level, np.int32)), pa.array(tally.keys), *map(pa.array, tally.counts)],
                                         ["level", "unit", "toxic", "ordinary", "toxic_docs", "ordinary_docs"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample: int = SAMPLE) -> ToxicityModel:
    """Learns from up to ``sample`` labelled documents of each class, chosen by a hash of their ids; each stands
    for as many labels as its class has per chosen one, so the scores follow the classes' real shares.
    Without labels of both classes every text scores alike."""
    labels = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates([id_col])
    stands_for = {r.toxic: max(1.0, r["count"] / sample) for r in labels.filter("toxic in (0, 1)").groupBy("toxic").count().collect()}
    chosen = labels.filter("toxic = 1").orderBy(F.xxhash64(id_col), id_col).limit(sample).union(
        labels.filter("toxic = 0").orderBy(F.xxhash64(id_col), id_col).limit(sample))
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).dropna().join(F.broadcast(chosen), id_col).select("toxic", "text")
    units = SharedTables(docs.sparkSession).keep(
        rows.mapInArrow(_counted, "level int, unit long, toxic long, ordinary long, toxic_docs long, ordinary_docs long").groupBy("level", "unit").agg(
            *(F.sum(c).alias(c) for c in ("toxic", "ordinary", "toxic_docs", "ordinary_docs"))))
    totals = {r.level: r for r in units.groupBy("level").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "ordinary", "toxic_docs", "ordinary_docs")),
        F.count_if(F.col("toxic") > 0).alias("toxic_units"), F.count_if(F.col("ordinary") > 0).alias("ordinary_units")).collect()}
    found = []
    for level in (0, 1):
        t = totals.get(level)
        if not t or not t.toxic or not t.ordinary:
            return ToxicityModel(*(np.empty(0, k) for k in (np.int64, float, np.int64, float)), offset=-1.0)
        expected = (F.col("toxic_docs") + F.col("ordinary_docs")) * (t.toxic_docs / (t.toxic_docs + t.ordinary_docs))
        apart = units.filter((F.col("level") == level) & (F.abs(F.col("toxic_docs") - expected) >= DISTINCT * F.sqrt(expected + 1))).toPandas().sort_values("unit")
        shared = (apart.toxic_docs + apart.ordinary_docs) / (t.toxic_docs + t.ordinary_docs)
        toxic, ordinary = (np.log(np.maximum(apart[c] - DISCOUNT, 0) / t[c] + DISCOUNT * t[f"{c}_units"] / t[c] * shared) for c in ("toxic", "ordinary"))
        found += [apart.unit.to_numpy(np.int64), (toxic - ordinary).to_numpy(float)]
    model = ToxicityModel(*found)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.ratios(texts))], ["toxic", "ratio"])

    return model._replace(**_logistic(rows.mapInArrow(measured, "toxic int, ratio double").toPandas(), stands_for))


def _logistic(rows, stands_for: dict[int, float]) -> dict[str, float]:
    """Slope and offset of the most likely logistic curve, with a weak pull to small slopes.  A row counts
    as many times as its class ``stands_for``."""
    scale = max(1e-9, float(rows.ratio.abs().mean()))
    x, y, w = np.stack([rows.ratio / scale, np.ones(len(rows))]), rows.toxic.to_numpy(float), np.zeros(2)
    times = np.where(y == 1, stands_for[1], stands_for[0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))) @ x.T + np.diag([1e-2, 1e-2]), x @ (times * (y - p)) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
    return {"slope": float(w[0] / scale), "offset": float(w[1])}


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` and ``predicted`` (1 from 0.5).  Null and empty texts
    get the score of a text without any telling expression."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], [id_col, "score"])

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(run, f"`{id_col}` {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
