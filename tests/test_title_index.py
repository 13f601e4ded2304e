"""Searches through the title index: what they find, what they read, and unfinished builds."""

from __future__ import annotations

import datetime as dt

import pytest

from worklens.operators import title_index

SCHEMA = ("id string, updated_date timestamp, display_name string, fwci double, doi string, "
          "publication_date date, primary_topic struct<id string>")


@pytest.fixture
def works(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    titles = {"W1": ("Host-Pathogen studies", 1.0), "W2": ("PATHOGEN of a host: host", 3.0), "W3": ("Pathogens, hosts", 9.0),
              "W4": ("pathogen host", None), "W5": ("host pathogen", 1.0), "W6": (None, 5.0), "W7": ("", 5.0), "W8": ("host", 8.0)}
    rows = [(i, new, t, f, None, None, None) for i, (t, f) in titles.items()]
    return spark.createDataFrame(rows + [("W8", old, "pathogen host", 99.0, None, None, None), rows[0]], SCHEMA)


def test_hits_and_their_order(spark, scratch, works):
    folder = title_index.find_or_build(works, f"{scratch}/index")
    find = lambda phrase, k=10: [(r["rank"], r["id"]) for r in title_index.search(spark, folder, phrase, k).orderBy("rank").collect()]
    assert find("Pathogen, host!") == [(1, "W2"), (2, "W1"), (3, "W5"), (4, "W4")]
    assert find("host host", 2) == [(1, "W8"), (2, "W2")]
    assert find("host unknown") == find("?!") == find("") == find(None) == []


def test_an_unfinished_index_is_not_used(spark, scratch, works, monkeypatch):
    works.limit(1).write.parquet(f"{scratch}/index/stopped/works")
    folder = title_index.find_or_build(works, f"{scratch}/index")
    assert not folder.endswith("stopped")
    monkeypatch.setattr(title_index, "build", None)  # the finished one is found again
    assert title_index.find_or_build(works, f"{scratch}/index") == folder


def test_a_search_filters_in_the_scan(spark, scratch, works):
    folder = title_index.find_or_build(works, f"{scratch}/index")
    plan = title_index.search(spark, folder, "host", 3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(id, [W1,W2,W8])]" in plan or "In(id, [W" in plan
    assert "Exchange hashpartitioning(id" not in plan
