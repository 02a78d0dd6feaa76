"""Packing by token counts.  All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

from tokenizers import Tokenizer

from rollcall.llm.packing import pack_tokens


def test_batches_keep_to_the_token_budget(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "one", "antidisestablishmentarianism now", *("a few plain words " * k for k in range(1, 12))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, length string")
    library, batches = Tokenizer.from_file(path), defaultdict(list)
    found = pack_tokens(docs, path).collect()
    assert {r.doc_id: r.length for r in found} == {i: 1 + len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    for r in found:
        batches[r.batch].append(r.boundary)
    assert all(sum(b) <= 262_144 for b in batches.values())
