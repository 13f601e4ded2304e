"""Exact search for the highest inner products, one term at a time.

Vectors become whole numbers, and a component of a vector is a term with a weight. In a
block of vectors, each term has a posting list: the vectors that have it, and their
weights. A query adds its own weight times those of each of its terms into one array of
scores, and the highest scores are selected without sorting the rest. Blocks of queries
meet blocks of vectors in tasks of bounded size, and the best of each block are merged.

Defined cases: vectors that are null, hold a null or are not finite take no part, nor do
rows without an id. Vectors of different lengths share the terms that both have. If an id
repeats, its smallest vector counts. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK = 65_536
QUERY_BLOCK = 2_048
SCHEMA = "query_id long, vec_id long, score long"


def _block(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and whole-number weights by (term, vector)."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    weights = np.zeros((int(lengths.max(initial=0)), len(ids)), np.int64)
    row = np.repeat(np.arange(len(ids)), lengths)
    weights[np.arange(len(row)) - np.repeat(lengths.cumsum() - lengths, lengths), row] = values
    order = np.lexsort([*weights[::-1], ids])
    ids, weights = ids[order], weights[:, order]
    first = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    return ids[first], weights[:, first]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; of equal ones those that come first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[: k - len(above)])


def search_block(queries: pa.Table, rows: pa.Table, k: int, scale: int) -> pa.Table:
    """The k best rows of one block for each query."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        query_ids, query_weights = _block(queries, scale)
        ids, weights = _block(rows, scale)
        postings = []
        for term in weights:
            holders = np.flatnonzero(term)
            postings.append((slice(None), term) if len(holders) == len(term) else (holders, term[holders]))
        for query_id, terms in zip(query_ids, query_weights.T):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(terms[: len(postings)]):
                holders, posted = postings[term]
                scores[holders] += terms[term] * posted
            others = ids != query_id
            names, scores = (ids, scores) if others.all() else (ids[others], scores[others])
            best = _best(scores, names, k)
            found.append((np.full(len(best), query_id), names[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], np.int64)] * 3
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``is_query`` selects, the ``k``
    other rows with the highest inner product of components times ``scale``, rounded
    down."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    shape = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows, queries = usable.select(*shape), usable.where(is_query).select(*shape)

    spark = vectors.sparkSession
    row_blocks = max(-(-rows.count() // ROW_BLOCK), spark.sparkContext.defaultParallelism)
    query_blocks = max(-(-queries.count() // QUERY_BLOCK), 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", own(query_blocks)).withColumn("r", every(row_blocks))
    right = rows.withColumn("r", own(row_blocks)).withColumn("q", every(query_blocks))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return search_block(queries, rows, k, scale)

    best = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(search, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
