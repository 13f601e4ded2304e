"""The citation graph against a direct solution and plain counting, with a work that
everything cites, one very long list, and lists with repeats, nulls and unknown ids."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import numpy as np
import pytest

from worklens.operators import citations

SCHEMA = "id string, updated_date timestamp, referenced_works array<string>, display_name string"


def corpus(spark):
    r = random.Random(9)
    old, new = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 2, 1)
    lists = {f"W{i}": [f"W{r.randrange(220)}" for _ in range(r.randrange(6))] + ["W7"] for i in range(200)}
    lists["W3"] = [f"W{i}" for i in range(200)]
    lists["W4"] = None
    lists["W5"] = []
    lists["W6"] = [None, "W6", "W1", "W1", "nowhere"]
    rows = [(i, new, refs, f"title of {i}" if i != "W9" else None) for i, refs in lists.items()]
    rows += [("W8", old, ["W10", "W11"], "old version"), rows[0]]
    return lists, spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_influence_solves_the_equations(spark):
    lists, works = corpus(spark)
    ids = list(lists)
    cites = np.array([[float(b != a and b in (lists[a] or ())) for b in ids] for a in ids])
    degree, n = cites.sum(axis=1, keepdims=True), len(ids)
    passed = np.where(degree > 0, cites / np.maximum(degree, 1), 1 / n)  # without links: to all alike
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15))
    found = {row["id"]: row for row in citations.influence(works).collect()}
    assert set(found) == set(ids)
    for i, name in enumerate(ids):
        assert found[name]["influence"] == pytest.approx(exact[i], rel=0.001)
        assert found[name]["cited_by"] == cites[:, i].sum()


@pytest.mark.parametrize("run_length", [64, 3])
def test_related_works_equal_plain_counting(spark, monkeypatch, run_length):
    monkeypatch.setattr(citations, "RUN_LENGTH", run_length)
    lists, works = corpus(spark)
    together = {i: Counter() for i in lists}
    for refs in lists.values():
        held = {x for x in refs or () if x in lists}
        for a in held:
            together[a].update(held - {a})
    want = [(a, rank, b, f"title of {b}" if b != "W9" else None, n) for a, counts in together.items()
            for rank, (b, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5], 1)]
    assert sorted(map(tuple, citations.related_works(works).collect())) == sorted(want)


@pytest.mark.parametrize("share", [1, 20])
def test_related_works_with_no_or_few_hot_works(spark, monkeypatch, share):
    monkeypatch.setattr(citations, "HOT_SHARE", share)
    test_related_works_equal_plain_counting(spark, monkeypatch, 3)


def test_pairs_of_works_are_not_stored(spark, monkeypatch):
    """There are far more of them than links."""
    kept, keep = [], citations.keep
    monkeypatch.setattr(citations, "keep", lambda df: kept.append(keep(df)) or kept[-1])
    lists, works = corpus(spark)
    citations.related_works(works).collect()
    assert max(df.count() for df in kept) <= sum(len(refs or ()) for refs in lists.values())


def test_without_works_or_citations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert citations.influence(none).isEmpty() and citations.related_works(none).isEmpty()
    alone = spark.createDataFrame([("W1", None, None, "a"), ("W2", None, ["W2"], "b")], SCHEMA)
    assert [(r["influence"], r["cited_by"]) for r in citations.influence(alone).collect()] == [(1.0, 0)] * 2


def test_rounds_do_not_grow_with_the_number_of_works(spark, monkeypatch):
    """Pairs of works that cite each other pass influence on for ever."""
    kept, keep, needed = [], citations.keep, []
    monkeypatch.setattr(citations, "keep", lambda df: kept.append(1) or keep(df))
    for n in (2, 400):
        rows = [(f"W{i}", None, [f"W{i ^ 1}"], None) for i in range(n)]
        found = citations.influence(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [(round(r["influence"], 3), r["cited_by"]) for r in found] == [(1.0, 1)] * n
        needed.append(len(kept))
        kept.clear()
    assert needed[0] == needed[1] < 12
