"""Links and components within large groups of near copies.  All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from rollcall.llm import similarity_join
from rollcall.llm.similarity_join import link_similar


def test_all_links_of_a_large_group_count(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "COMPARED", 20, raising=False)
    rng = random.Random(12)
    base, texts = [f"w{k}" for k in range(70)], []
    for k in range(90):
        own = list(base)
        for _ in range(k % 3):
            own[rng.randrange(len(own))] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(own))
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(links, 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            links[a] += 1
            links[b] += 1
    found = {r.doc_id: r.n_links for r in link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: links[s] for i, s in enumerate(sets)}


def test_components_of_crowded_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    common, texts = [f"c{k}" for k in range(80)], []
    for k in range(240):  # chains of edits, and texts that only share most of one passage
        own = list(texts[rng.randrange(len(texts))].split()) if texts and k % 3 else common[:60 + k % 20] + [f"t{k}-{j}" for j in range(k % 30)]
        own[rng.randrange(len(own))] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(own))
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if component[a] != component[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(set(component)) > 3
    for parts in (1, 12):
        found = {r.doc_id: r.component_id for r in link_similar(docs.repartition(parts), count_links=False).collect()}
        assert found == dict(enumerate(component))
