"""Ranked search of documents by the words of given items.

A document's score for an item adds up a weight for each word they share: rare words weigh
more, and repeats in a document count for less the longer it is. Documents are read in
blocks. In a block, each word has the list of documents that hold it; these lists set one bit
per word of the item in the documents' masks, so that documents which hold the same words
form a group. No document can score more than its mask with the block's best gain for each
word. Groups are scored in descending order of that bound, until it falls below the lowest
of the item's best documents so far.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. All
scores are whole numbers, so results do not depend on the order of additions.

Defined cases: null text has no words, and documents without words are not counted. Rows
without an id take no part. If an item's id repeats, its smallest text counts; documents that
repeat are ranked each. Equal scores go to the smaller document id. An item that shares no
word with any document has no rows. Any other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What each byte of a text becomes: ASCII other than letters and digits separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Long texts are split into words piece by piece.
SLICE_BYTES = 1 << 20
# Documents whose masks are grouped at once.
BLOCK_DOCS = 8_192
# Items are searched for in groups of about this much text, which every task holds in memory.
ITEM_BYTES = 16 << 20
# Weights, gains and the influence of a document's length, in thousandths and hundredths.
UNIT, GAIN, LENGTH_SHARE = 1_000, 1_000_000_000, 75


def count_words(text: bytes) -> Counter[bytes]:
    """How often each word occurs in a UTF-8 text."""
    text = text.translate(WORD_BYTES)
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


class Items:
    """The words of a group of items. ``words`` numbers them; each item has the numbers of
    its words and how often it holds each."""

    def __init__(self, texts: dict[int, bytes]):
        self.words: dict[bytes, int] = {}
        self.terms: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for item, text in texts.items():
            counts = count_words(text)
            numbers = [self.words.setdefault(w, len(self.words)) for w in counts]
            self.terms[item] = np.array(numbers, np.int64), np.array(list(counts.values()), np.int64)


class Corpus:
    """What scores need to know of all documents: how many have words, the number of their
    words, and for each word of the items the number of documents that hold it."""

    def __init__(self, docs: int, length: int, holders: list[int]):
        self.docs, self.length = docs, length
        self.weights = np.array([math.floor(UNIT * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders], np.int64)


def measure(texts: DataFrame, items: Broadcast) -> Corpus:
    """One pass over the ``text`` of all documents. Every task adds up its own counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = items.value.words, Counter()
        docs = length = 0
        for batch in batches:
            for text in batch.column(0):
                if counts := count_words(text.as_py() or b""):
                    docs += 1
                    length += counts.total()
                    found.update(known.keys() & counts.keys())
        totals = {-2: docs, -1: length} | {known[word]: n for word, n in found.items()}
        yield pa.RecordBatch.from_pydict({"word": [*totals], "n": [*totals.values()]},
                                         schema=pa.schema({"word": pa.int64(), "n": pa.int64()}))

    totals = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row["word"]: row["n"] for row in totals.collect()}
    return Corpus(found.get(-2, 0), found.get(-1, 0), [found.get(i, 0) for i in range(len(items.value.words))])


class Block:
    """Documents of one task, with a posting list for each word: the documents that hold it
    in ascending order, and what it gains in each."""

    def __init__(self, corpus: Corpus):
        self.corpus = corpus
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.postings: dict[int, tuple[list[int], list[int]]] = {}

    def add(self, doc_id: int, counts: Counter[bytes], known: dict[bytes, int]) -> None:
        for word in known.keys() & counts.keys():
            holders, times = self.postings.setdefault(known[word], ([], []))
            holders.append(len(self.ids))
            times.append(counts[word])
        self.ids.append(doc_id)
        self.lengths.append(counts.total())

    def seal(self) -> None:
        """Turn what was added into arrays and work out the gains."""
        docs, length = self.corpus.docs, self.corpus.length
        norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * docs // length for n in self.lengths], np.int64)
        self.names = np.array(self.ids, np.int64)
        self.gains: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for word, (holders, times) in self.postings.items():
            at, n = np.array(holders, np.int64), np.array(times, np.int64)
            self.gains[word] = at, GAIN * n // (UNIT * n + 8 * norm[at])

    def groups(self, terms: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents ordered by group, where each group begins, and the most that its
        documents can score. ``terms`` has the holders of each word and its weighted gains."""
        masks = np.zeros((-(-len(terms) // 64), len(self.names)), np.uint64)
        for i, (holders, _) in enumerate(terms):
            masks[i // 64, holders] |= np.uint64(1 << i % 64)
        order = np.lexsort(masks)
        masks = masks[:, order]
        begins = np.flatnonzero(np.append(True, (masks[:, 1:] != masks[:, :-1]).any(axis=0)))
        masks = masks[:, begins]
        bounds = np.zeros(len(begins), np.int64)
        for i, (_, gains) in enumerate(terms):
            bounds += (masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64) * gains.max()
        return order, begins, bounds

    def best(self, words: np.ndarray, times: np.ndarray, so_far: np.ndarray, k: int) -> np.ndarray:
        """The k best (score, doc_id) of ``so_far`` and this block."""
        weights = self.corpus.weights[words] * times
        terms = [(self.gains[word][0], self.gains[word][1] * weight)
                 for word, weight in zip(words.tolist(), weights.tolist()) if weight and word in self.gains]
        if not terms:
            return so_far
        docs, begins, bounds = self.groups(terms)
        ends = np.append(begins[1:], len(docs))
        ranked = np.argsort(-bounds, kind="stable")
        at, step = 0, k
        while at < len(ranked):
            least = so_far[-1, 0] if len(so_far) == k else 1
            chosen = ranked[at:at + step]
            chosen = chosen[bounds[chosen] >= least]
            if not len(chosen):
                break
            members = np.concatenate([docs[begins[g]:ends[g]] for g in chosen.tolist()])
            scores = np.zeros(len(members), np.int64)
            for holders, gains in terms:
                place = np.searchsorted(holders, members)
                place[place == len(holders)] = 0
                scores += np.where(holders[place] == members, gains[place], 0)
            found = np.stack([scores, self.names[members]], axis=1)
            so_far = np.concatenate([so_far, found[scores >= least]])
            so_far = so_far[np.lexsort([so_far[:, 1], -so_far[:, 0]])[:k]]
            at, step = at + step, 2 * step
        return so_far


def best_documents(docs: DataFrame, items: Broadcast, corpus: Corpus, k: int) -> DataFrame:
    """(item_id, doc_id, score): of each task, the k best documents for every item."""
    shared = docs.sparkSession.sparkContext.broadcast(corpus)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, terms = items.value.words, items.value.terms
        best = {item: np.empty((0, 2), np.int64) for item in terms}

        def finish(block: Block) -> None:
            block.seal()
            for item, (words, times) in terms.items():
                best[item] = block.best(words, times, best[item], k)

        block = Block(shared.value)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if counts := count_words(text.as_py() or b""):
                    block.add(doc_id, counts, known)
                if len(block.ids) == BLOCK_DOCS:
                    finish(block)
                    block = Block(shared.value)
        if block.ids:
            finish(block)
        for item, found in best.items():
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), item)), pa.array(found[:, 1]), pa.array(found[:, 0])],
                    ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text",
                   item_bytes: int = ITEM_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): for every item, the ``k`` documents that score
    highest, of those that score at all. Ids are whole numbers.

    All documents are read twice for each group of items, once to count and once to rank.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = (items.where(F.col(item_id_col).isNotNull() & F.col(item_text_col).isNotNull())
             .groupBy(F.col(item_id_col).cast("long").alias("item_id"))
             .agg(F.min(F.col(item_text_col)).cast("binary").alias("text")))
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(1, -(-total // item_bytes))
    found = []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        words = spark.sparkContext.broadcast(Items({row["item_id"]: bytes(row["text"]) for row in rows}))
        found.append(best_documents(texts, words, measure(texts.select("text"), words), k))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
