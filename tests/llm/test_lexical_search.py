"""Ranked search against scores worked out for every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from tests.llm.samples import SCHEMA, odd_documents
from worklens.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(docs, items, k):
    words = lambda text: Counter(WORD.findall((text or "").translate(UPPER)))
    held = [(i, words(t)) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(c.total() for _, c in held)
    holders = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items.items():
        asked = words(text)
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) for w in asked}
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n // length
            score = sum(q * weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, q in asked.items() if w in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, item_bytes", [(8_192, 1 << 24), (7, 200)])
def test_ranks_equal_brute_force(spark, monkeypatch, block, item_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 100)
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    r = random.Random(8)
    many = " ".join(f"w{i}" for i in range(90)) + " river stone"  # more words than one mask has bits
    items = {1: "The river, the STONE and the wind; née house", 2: "nothing that any of them holds?", 3: "", 4: None,
             5: many, 6: "more own words", 7: " ".join(r.choice(["light", "of", "42", "strasse"]) for _ in range(40))}
    asked = spark.createDataFrame([*items.items(), (1, "zzz later"), (None, "river")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, asked, k=4, item_bytes=item_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected([row[:2] for row in rows], items, 4)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    asked = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), asked).isEmpty()
    assert lexical_search.rank_documents(docs, asked.limit(0)).isEmpty()
