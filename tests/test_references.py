"""Citation counts: exact in-degrees, and the one-pass heavy hitters against brute force,
with one id cited by a third of all works."""

from __future__ import annotations

import random
from collections import Counter

from worklens.operators import references


def corpus(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        refs = [f"X{rng.randint(0, 4000)}" for _ in range(rng.randint(0, 12))]
        if i % 3 == 0:
            refs += ["HOT", "HOT"]           # a classic cited by a third of all works, twice each
        if i % 50 == 0:
            refs.append("WARM")
        rows.append((f"W{i}", None if i % 97 == 0 else refs + ([None] if i % 41 == 0 else [])))
    return rows, spark.createDataFrame(rows, "id string, referenced_works array<string>")


def test_exact_counts(spark):
    rows, df = corpus(spark)
    want = Counter(r for _, refs in rows if refs for r in refs if r is not None)
    got = {r.cited_id: r.refs for r in references.exact_counts(df).collect()}
    assert got == dict(want)


def test_heavy_hitters_bounds(spark):
    rows, df = corpus(spark)
    exact = Counter(r for _, refs in rows if refs for r in refs if r is not None)
    total = sum(exact.values())
    got = {r.cited_id: r.est_refs for r in references.heavy_hitters(df, 0.001).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[k] >= 0.0005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.0001 * total for k in got)
    assert got["HOT"] == exact["HOT"]


def test_citing_works_are_counted_without_pairs(spark):
    rows, df = corpus(spark)
    counts = references.citing_counts(df)
    refs = Counter(r for _, ids in rows if ids for r in ids if r is not None)
    works = Counter(r for _, ids in rows if ids for r in set(ids) if r is not None)
    assert {r.cited_id: (r.refs, r.citing_works) for r in counts.collect()} == {i: (n, works[i]) for i, n in refs.items()}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "keys=[cited_id" in plan and ", id#" not in "".join(line for line in plan.splitlines() if "keys=" in line)
