"""Benchmarks of several blocks.  All texts are made up for the tests."""

from __future__ import annotations

from rollcall.llm import decontamination
from rollcall.llm.decontamination import benchmark_blocks, contamination, drop_contaminated


def test_hits_of_all_blocks_count_together(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    items = [" ".join(f"i{k}x{n}" for n in range(30)) for k in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    blocks = [[text.decode() for _, text in block] for block in benchmark_blocks(benchmark)]
    one, other = [block[0] for block in blocks if block][:2]
    rest = " ".join(f"w{n}" for n in range(940))
    docs = spark.createDataFrame([(0, f"{one} {rest} {other}", None), (1, f"{one} {rest}", b"x"), (2, rest, None), (3, None, None)],
                                 "doc_id long, text string, Hit binary")
    assert [r.contaminated for r in contamination(docs, benchmark).orderBy("doc_id").collect()] == [True, False, False, False]
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and sorted(kept.collect()) == sorted(docs.filter("doc_id > 0").collect())
