"""Vector search against brute force, and the toxicity model on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from worklens.llm import gru, toxicity, vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    r = random.Random(2)
    rows = [(i, [r.choice([0.0, -0.4, 0.25, r.uniform(-1, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # ties
    rows += [(400, [1.0]), (401, []), (402, [0.5] * 9)]
    good = dict(rows)
    odd = [(500, None), (501, [1.0, None]), (502, [math.nan] * 6), (503, [math.inf] * 6), (None, [1.0] * 6), rows[5], (600, None)]
    table = spark.createDataFrame([(*x, "s") for x in rows + odd], "vec_id long, embedding array<float>, score string")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=10).collect()
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in good.items()}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_search.top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def made_up_texts(n, seed):
    """Random words; toxic texts hold one of a few harsh ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeionrst") for _ in range(r.randrange(2, 6))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        text = [r.choice(words) for _ in range(r.randrange(1, 200))]
        labels.append(int(i % 4 == 0))
        if labels[-1]:
            text.insert(r.randrange(len(text) + 1), r.choice(["Idiot", "scum,", "moron"]))
        texts.append(" ".join(text))
    return texts, np.array(labels)


def test_windows_overlap_and_cover_all_words():
    words = gru.read_words(pa.array(["", " ".join(map(str, range(100))), "one", None]))
    windows, texts = words.windows()
    assert texts.tolist() == [0, 1, 1, 1, 1, 1, 1, 2, 3]
    assert set(words.numbers) == set(windows[windows >= 0])
    assert windows[1][gru.STRIDE] == windows[2][0]
    whole = {tuple(w[i:i + 17]) for w in windows for i in range(gru.WINDOW - 16)}
    assert all(tuple(words.numbers[i:i + 17]) in whole for i in range(1, 84))


def test_toxicity_on_texts_the_model_has_not_seen(spark):
    texts, labels = made_up_texts(900, 3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1), (5000, None, 1)],
                                 "doc_id long, text string, label int")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels[:600])] + [(None, 1), (7, None), (9999, 1)],
                                  "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, marks)).collect()
    assert len(scored) == 902 and all(0 <= r["score"] <= 1 for r in scored)
    unseen = [(r["score"] >= 0.3, bool(labels[r["doc_id"]])) for r in scored if r["doc_id"] in range(600, 900)]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    assert toxicity.fit(docs, marks.where("toxic = 0")) is None
    assert toxicity.score(docs, None).where("score = 0").count() == 902
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, marks)).isEmpty()


def test_toxicity_learns_from_long_texts_and_few_of_the_labelled(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_DOCS", 100)
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 20)  # nearly all texts are longer
    texts, labels = made_up_texts(400, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)], "doc_id long, toxic int")
    others = spark.range(1000, 21_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit(docs, marks.unionByName(others))
    assert model is not None
    scores = model.score(pa.array(texts))
    assert scores[labels == 1].mean() > 2 * scores[labels == 0].mean()
