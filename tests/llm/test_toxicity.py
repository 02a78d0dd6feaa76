"""Toxicity scores of tables of different size.  All texts are made up for the tests."""

from __future__ import annotations

import random

from rollcall.llm.toxicity import learn_toxicity, score_toxicity


def test_predictions_do_not_depend_on_the_sample(spark):
    rng, rows = random.Random(9), []
    for k in range(2000):  # one in ten is toxic, but most texts with the telling word are not
        toxic = k % 10 == 0
        telling = rng.random() < (0.9 if toxic else 0.15)
        rows.append((k, " ".join(rng.choices([f"w{i}" for i in range(20)], k=10) + ["vile" if telling else "mild"]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(0, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 vile")], "doc_id long, text string")
    whole, sampled = (score_toxicity(asked, learn_toxicity(docs, docs, sample=n)).first() for n in (20_000, 200))
    assert whole.predicted == sampled.predicted == 0
    assert abs(whole.score - sampled.score) < 0.1
