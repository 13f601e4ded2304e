"""The tree of shared beginnings against one built from all prefixes. All turns are made up
for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from worklens.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, part string"


def made_up_turns():
    r = random.Random(4)
    rows = []
    for c in range(120):
        turns = [r.choice("ab") for _ in range(r.randrange(7))]
        if c % 3 == 0:
            turns = ["same", "start"] + turns  # a beginning that many share
        rows += [(c, n, "user" if n % 2 else None, t) for n, t in enumerate(turns)]
    rows += [(c, n, "user", "copy é") for c in range(200, 240) for n in range(3)]  # equal conversations
    rows += [(300, n, "user", f"long {n}") for n in range(150)] + [(301, n, "user", f"long {n}") for n in range(90)]
    rows += [(302, None, "user", "before the others"), (302, -1, "user", "next"), (302, 0, None, None)]
    rows += [(None, 0, "user", "of no conversation")]
    return [(*row, 1, "x") for row in rows]


def expected(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted({*turns, *ids}):
        said = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
        ends[said].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    digest = lambda p: hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(p))
                  for p, m in members.items())


@pytest.mark.parametrize("task_turns", [100_000, 40])  # at 40, large parts are split with joins first
def test_tree_equals_brute_force(spark, task_turns):
    rows = made_up_turns()
    more = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), more, task_turns=task_turns).fillna(-1)
    assert sorted(map(tuple, found.collect())) == expected(rows, [900, 901])


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).isEmpty()
    only = prefix_tree(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(2, 0, None, 2, 0, 1, 0)]
