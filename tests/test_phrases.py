"""TF-IDF phrase scoring on six titles worked out by hand."""

from __future__ import annotations

import pytest

from worklens.operators import phrases as ph
from worklens.operators.ranking import pick_by_count, seeded_ranks

STOP = ["a", "and", "for", "of", "the", "with"]
TITLES = [
    "Graph Neural Networks for Drug Discovery",
    "Drug discovery with graph neural networks!",
    "Deep Learning of Climate Change",
    "Climate-change and deep learning",
    "Climate change: a 3 D view",
    "The",
    None,
]


@pytest.fixture
def scores(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    return {r.phrase: (r.df, r.score) for r in ph.phrase_scores(titles, "title", STOP).collect()}


def test_scores_by_hand(scores):
    assert scores["climate change"][0] == 3
    assert scores["climate change"][1] == pytest.approx(2.290205, abs=1e-6)
    assert scores["deep learning"][1] == pytest.approx(1.528192, abs=1e-6)
    for p in ["drug discovery", "graph neural", "graph neural networks", "neural networks"]:
        assert scores[p] == (2, pytest.approx(1.0, abs=1e-9))
    assert "change view" not in scores  # df 1 is pruned


def test_blocked_phrases_and_pick(spark):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    best = ph.top_phrases(ph.drop_blocked(ph.phrase_scores(titles, "title", STOP)), 5)
    ranked = [r.phrase for r in best.orderBy("rank").collect()]
    assert ranked == ["climate change", "drug discovery", "graph neural", "graph neural networks",
                      "neural networks"]
    pick = pick_by_count(best, seeded_ranks(1, 5)).first()
    assert pick.phrase == "drug discovery"


def test_default_stop_words_are_sparks():
    words = ph.english_stop_words()
    assert len(words) == 181 and "the" in words and "with" in words
