"""Toxicity scores for documents, from a recurrent network over overlapping windows.

A document is as toxic as its most toxic window. The network is trained on a bounded sample
of labelled documents, of which only the label is known, not the place: in each pass it
learns from the window of each document that it finds most toxic so far.

Defined cases: null and empty texts have one window and get a score like any other.
Whole texts are scored, of any length. Labels without a document, null labels and labels
of repeated ids other than the highest are left out. If the sample lacks toxic or clean
documents, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.common import keep
from worklens.llm.gru import Adam, Network, Words, read_words, sigmoid

# The training sample: at most so many documents of each label, with their whole texts. Those
# longer than SAMPLE_CHARS come last, and only while they have at most LONG_CHARS characters
# together.
SAMPLE_DOCS = 3_000
SAMPLE_CHARS = 20_000
LONG_CHARS = 10_000_000
# The vocabulary: the words that tell toxic from clean documents best. The others are
# known by their characters only.
VOCABULARY = 4_096
MIN_DOCS = 3
PASSES = 12
STEPS = 50  # in each pass
BATCH = 64
SLICE_BYTES = 2_000_000
SHARE_HELD = 5  # one sampled document in so many sets the scale of the scores


class Model:
    """The network with the scale that turns its highest logit into a probability."""

    def __init__(self, network: Network, slope: float, offset: float):
        self.network, self.slope, self.offset = network, slope, offset

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * highest(self.network, read_words(texts))[0] + self.offset)


def highest(network: Network, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(logits, places, windows): each text's highest logit and where it is."""
    windows, texts = words.windows()
    logits = network.logits(network.features(words.distinct), windows) if len(words.distinct) else \
        np.repeat(network.p["bias"], len(windows))
    order = np.lexsort([logits, texts])
    last = order[np.append(np.flatnonzero(np.diff(texts)), len(texts) - 1)] if len(texts) else order
    return logits[last], last, windows


def _document_counts(words: Words, labels: np.ndarray) -> np.ndarray:
    """In how many clean and toxic texts each distinct word occurs."""
    texts = np.repeat(np.arange(len(labels)), np.diff(words.ends))
    pairs = np.unique(texts * len(words.distinct) + words.numbers)
    label, word = labels[pairs // len(words.distinct)], pairs % len(words.distinct)
    return np.array([np.bincount(word[label == x], minlength=len(words.distinct)) for x in (0, 1)])


def train(texts: list[str], labels: np.ndarray, toxic_share: float, seed: int = 1) -> Model:
    """Fit a model. ``toxic_share`` is that of all labelled documents, of which the sample
    may hold relatively more."""
    held = np.arange(len(texts)) % SHARE_HELD == SHARE_HELD - 1
    words = read_words(pa.array([t for t, h in zip(texts, held) if not h], pa.string()))
    known = labels[~held]
    counts = _document_counts(words, known)
    totals = np.maximum(np.bincount(known, minlength=2), 1)[:, None]
    # The first number of a word's embedding starts as its weight of evidence.
    rates, seen = (counts + 0.5) / (totals + 1), counts.sum(0)
    evidence = np.log(rates[1] / rates[0]) * (seen >= MIN_DOCS)
    known_words = np.sort(np.argsort(-np.abs(evidence) * np.sqrt(seen), kind="stable")[:VOCABULARY])
    network = Network(words.distinct.take(pa.array(known_words)), seed)
    network.p["word"][1:, 0] = np.clip(evidence[known_words], -3, 3)

    random, adam = np.random.default_rng(seed), Adam(network.p, 0.01)
    windows, owners = words.windows()
    strength = np.append(evidence * np.sqrt(seen), 0)[windows].max(1)
    order = np.lexsort([strength, owners])
    chosen = order[np.append(np.flatnonzero(np.diff(owners)), len(owners) - 1)]
    for turn in range(PASSES):
        if turn > 1:
            chosen = highest(network, words)[1]
        others = random.choice(np.flatnonzero(known[owners] == 0), len(chosen) // 2)
        pool = np.append(chosen, others)
        for _ in range(STEPS):
            part = random.choice(pool, BATCH)
            adam.update(network.gradients(words.distinct, windows[part], known[owners[part]]))

    # Fit the scale on documents that the network has not seen, weighed to the true shares.
    logits = highest(network, read_words(pa.array([t for t, h in zip(texts, held) if h], pa.string())))[0]
    truth = labels[held].astype(float)
    shares = np.array([1 - toxic_share, toxic_share]) / np.maximum(np.bincount(labels[held], minlength=2), 1)
    weights = shares[labels[held]]
    slope, offset = 1.0, 0.0
    for _ in range(500):
        error = weights * (sigmoid(slope * logits + offset) - truth)
        slope = max(0.2, slope - 0.5 * float(error @ logits) - 0.0005 * (slope - 1))
        offset -= 0.5 * float(error.sum())
    return Model(network, slope, offset)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> Model | None:
    """Train on the documents that ``labels`` marks, at most ``SAMPLE_DOCS`` of each label.
    ``usable`` selects the rows of ``labels`` that may be learnt from."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = (known if usable is None else known.where(usable)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("label"))
    totals = dict(known.groupBy("label").count().collect())
    if not totals.get(0) or not totals.get(1):
        return None
    sizes = docs.groupBy(F.col(id_col).alias("id")).agg(F.max(F.char_length(text_col)).alias("size"))
    present = keep(sizes.where("size is not null").join(known, "id").withColumn("order", F.xxhash64("id")))
    picked = []
    for label in (0, 1):
        room = LONG_CHARS
        for r in present.where(F.col("label") == label).orderBy(F.col("size") > SAMPLE_CHARS, "order").limit(
                SAMPLE_DOCS).collect():
            is_long = r["size"] > SAMPLE_CHARS
            if is_long and r["size"] > room:
                continue
            room -= r["size"] if is_long else 0
            picked.append((r["id"], label, r["order"]))
    id_type = present.schema["id"].dataType.simpleString()
    sample = docs.sparkSession.createDataFrame(picked, f"id {id_type}, label int, order long")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
            .groupBy("id", "label", "order").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (r["order"], r["text"]))
    found = np.array([r["label"] for r in rows], int)
    if len(set(found.tolist())) < 2:
        return None
    return train([r["text"] for r in rows], found, totals[1] / (totals[0] + totals[1]))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``SLICE_BYTES``."""
    ends = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    at = 0
    while at < len(texts):
        start = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, start + SLICE_BYTES)))
        yield texts.slice(at, end - at)
        at = end


def score(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col``."""
    docs = docs.drop(score_col)
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))
    at = docs.columns.index(text_col)
    schema = docs.withColumn(score_col, F.lit(0.0)).schema

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(s) for s in slices(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())], schema.names)

    return docs.mapInArrow(mark, schema)
