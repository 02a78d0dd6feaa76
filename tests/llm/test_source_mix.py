"""Source mixes against plain arithmetic.  All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.llm.source_mix import deal_blocks, hypergeometric, mix_sources, write_mix

SCHEMA = "source string, text string, size string, doc_id long, key int, shards string, target string, number int, shard string"
WEIGHT = "(number - 1) % 3 + 1"


def frame(spark, rows):
    return spark.createDataFrame([(s, t, "x", i, 1, "y", "z", 2, "w") for i, s, t in rows], SCHEMA)


def targets(sizes):
    """Shares by weight, what is above three times the size shared again, one round after the other."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, full, total = {s: k % 3 + 1 for k, s in enumerate(names)}, set(), sum(sizes.values())
    while True:
        open_ = sum(w for s, w in weights.items() if s not in full)
        rest = total - sum(3 * sizes[s] for s in full)
        found = {s: 3 * sizes[s] if s in full else rest * weights[s] / open_ for s in names}
        above = {s for s in names if found[s] > 3 * sizes[s]}
        if not above:
            return found
        full |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["big"] * 40 + ["b", "Z", "é", "\U0001f600", "￮", "", "tiny", None]
    rows = [(i, rng.choice(sources), " \n".join(["wörd"] * rng.randint(0, 60))) for i in range(3000)]
    return rows + [(3000, "none", None), (3001, "none", " \t"), (3002, "b", "x " * 3000), (3002, "b", "x " * 3000), (None, None, "a b"), rows[0], rows[0]]


def test_mix_meets_its_targets(spark, rows, tmp_path):
    size = lambda t: len((t or "").split())
    sizes, longest, taken = Counter(), Counter(), Counter()
    for _, s, t in rows:
        sizes[s] += size(t)
        longest[s] = max(longest[s], size(t))
    expected, source = targets(sizes), {i: s for i, s, _ in rows}
    docs = frame(spark, rows)
    mix = mix_sources(docs, WEIGHT, shard_words=9_000, block_words=500)
    found = mix.collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((i, size(t)) for i, _, t in rows)
    shards = defaultdict(Counter)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(expected[s]) and r.taken == r["size"] * len(r.shards) <= 3 * r["size"]
        taken[s] += r.taken
        for shard in r.shards:
            shards[shard][s] += r["size"]
    assert all(abs(taken[s] - expected[s]) <= 2 * longest[s] for s in sizes)
    assert len(shards) == -(-sum(sizes.values()) // 9_000)
    assert all(0.5 < sum(c.values()) / 9_000 < 1.7 for c in shards.values())
    again = mix_sources(frame(spark, rows[::-1]).repartition(7), WEIGHT, shard_words=9_000, block_words=500)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found))

    write_mix(docs, mix, f"{tmp_path}/mix")
    written = spark.read.parquet(f"{tmp_path}/mix")
    assert Counter((r.doc_id, int(r._shard)) for r in written.select("doc_id", "_shard").collect()) == Counter((r.doc_id, s) for r in found for s in r.shards)
    assert written.columns[:-1] == docs.columns


def test_no_documents_and_no_words(spark):
    assert mix_sources(frame(spark, []), WEIGHT).count() == 0
    assert [(r.taken, r.target) for r in mix_sources(frame(spark, [(1, "a", None), (2, "b", "")]), WEIGHT).collect()] == [(0, 0.0)] * 2


def test_shards_get_equal_numbers_of_disjoint_blocks(spark):
    sources = spark.createDataFrame([(1, 40, 95), (2, 7, 7), (3, 1, 0), (4, 1000, 1000)], "number long, blocks long, drawn long")
    found = deal_blocks(sources, 13, 5).collect()
    per_shard, draws = Counter(), defaultdict(list)
    for r in found:
        per_shard[r.shard] += r.n
        draws[r.number] += range(r.first, r.first + r.n)
    assert set(per_shard) == set(range(13)) and max(per_shard.values()) - min(per_shard.values()) <= 2
    assert {n: sorted(d) for n, d in draws.items()} == {1: [*range(95)], 2: [*range(7)], 4: [*range(1000)]}


def test_hypergeometric_counts_follow_their_distribution(spark):
    from math import comb
    for population, marked, drawn in [(50, 20, 13), (9, 8, 5), (3, 3, 2)]:
        u = (F.col("id") + 0.5) / 20_000
        found = Counter(r[0] for r in spark.range(20_000).select(hypergeometric(F.lit(population), F.lit(marked), F.lit(drawn), u)).collect())
        for k in range(drawn + 1):
            assert abs(found[k] / 20_000 - comb(marked, k) * comb(population - marked, drawn - k) / comb(population, drawn)) < 2e-4
    large = spark.range(1).select(hypergeometric(F.lit(60_000_000), F.lit(20_000_000), F.lit(30_000_000), F.lit(0.5))).first()[0]
    assert abs(large - 10_000_000) <= 2
