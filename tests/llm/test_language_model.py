"""Log-probabilities of texts against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import language_model
from rollcall.llm.language_model import AFTER_PAIR, AFTER_WORD, DISCOUNT, score_texts


def test_sequences_of_rare_words_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TEXT", 20_000)
    rng = random.Random(11)
    words = [f"w{k}" for k in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(800)] + ["rare pair here"] * 2
    texts += ["rare pair here", "pair rare here", "never seen", None, ""]
    taught = 802
    tokens = [[*(t or "").split(), ""] for t in texts]
    seen = Counter(tuple(t[k:k + n]) for t in tokens[:taught] for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total, distinct = sum(c for s, c in seen.items() if len(s) == 1), sum(len(s) == 1 for s in seen)

    def chance(history, word):
        if not history:
            return max(seen[word,] - DISCOUNT, 0) / total + DISCOUNT * distinct / total / (distinct + 1)
        shorter = AFTER_WORD if len(history) == 1 else AFTER_PAIR
        return (seen[*history, word] + shorter * chance(history[1:], word)) / (seen[history] + shorter)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < taught).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(seen[w,] > 0 for w in t), total)
        assert found[i].score == pytest.approx(sum(math.log10(chance(tuple(t[max(0, k - 2):k]), w)) for k, w in enumerate(t)))
        assert found[i].base_score == pytest.approx(sum(math.log10((seen[w,] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t))
    assert found[taught].score > found[taught + 1].score + 1


def test_texts_are_sent_compressed():
    texts = ["the same few words again and again " * 40, "", "zwölf Boxkämpfer"]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "taught": [True] * 3, "block": [0] * 3, "text": texts})
    sent = pa.Table.from_batches(language_model.compressed(iter([batch])))
    assert language_model.restored(sent) == [t.encode() for t in texts]
    assert len(sent["text"][0].as_py()) < len(texts[0]) / 10
