"""Vector codes against a plain reading of the rule.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from rollcall.llm.vector_codes import compress_vectors, compression_report, nearest_entries

SCHEMA = "label string, embedding array<double>, vec_id long, code int, id string, values string"


def frame(spark, rows):
    return spark.createDataFrame([(label, v, i, 1, "x", "y") for i, v, label in rows], SCHEMA)


def by_hand(rows, parts, entries, rounds):
    """Every part against every entry, in plain integers."""
    kept = sorted(((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                   if v is not None and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[:2])
    width = 16 // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(c[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, f in zip(cut, found, strict=True) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    errors = [sum(d for d, _ in f) for f in found]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, sum(x for x, (_, _, other) in zip(errors, kept, strict=True) if other == label), digest)
                  for (i, _, label), f, e in zip(kept, found, errors, strict=True))


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(5)
    rows = [(i * 3, [rng.choice([rng.gauss(0, 0.3), 0.25, -0.25]) for _ in range(16)], rng.choice(["a", "b", None])) for i in range(150)]
    rows += [rows[20], rows[20], (7, rows[30][1], "a"), (1, None, "a"), (2, [None] + [0.1] * 15, "a"), (4, [math.nan] * 16, "b"), (5, [math.inf] * 16, None), (8, [0.5] * 15, "a"), (10, [], "a")]
    rng.shuffle(rows)
    found = compression_report(*compress_vectors(frame(spark, rows), parts=4, entries=6, rounds=3))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 4, 6, 3)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(2, [0.5] * 16, None), (1, [-0.5] * 16, None)]
    assert sorted(tuple(r) for r in compression_report(*compress_vectors(frame(spark, rows))).collect()) == by_hand(rows, 8, 16, 6)
    codes, books = compress_vectors(frame(spark, [(1, None, "a")]))
    assert compression_report(codes, books).count() == 0 and books == []


def test_shared_beginnings_keep_distances_apart():
    rng = np.random.default_rng(3)
    parts, entries = np.unique(rng.integers(-3, 3, (500, 4)), axis=0), rng.integers(-3, 3, (9, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = nearest_entries(parts, entries)
    assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
