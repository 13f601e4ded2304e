"""Mixing sources to target weights by repeating documents.

Every source gets a repetition rate: the share of the mixture it should have over the
share it has. A document's number of copies is drawn from a Poisson distribution with that
mean, by inverting the distribution at a hash of the document, so a re-run or a retried
task draws the same. The copies are then shuffled over the whole mixture.

Defined cases: a null source is the source "". Null text has no bytes, and every document
counts one byte more than its text. Rows that are equal draw equally. Sources without a
given weight, or with weight 0, are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.common import keep, lookup

# Up to so many sources, their rates are sent to every task; beyond, they are joined.
BROADCAST_SOURCES = 10_000
# Columns that mix_sources adds, in place of any that ``docs`` has by these names.
OWN_COLUMNS = ["_copy", "_copies", "_rate", "_source", "_u", "_steps", "_order"]


def poisson_steps(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... copies, until they reach 1."""
    steps, total, k = [], 0.0, 0
    while total < 1 - 1e-15 and k <= rate + 40 * math.sqrt(rate) + 40:
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else 1.0
        steps.append(min(total, 1.0))
        k += 1
    return steps


def source_rates(docs: DataFrame, weights: dict[str, float] | None, smoothing: float,
                 epochs: float, source_col: str, text_col: str) -> DataFrame:
    """(source, n_docs, rate) from the sizes of all documents. Without ``weights``, a
    source weighs its size to the power ``smoothing``, which lifts small sources."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double") + 1
    sizes = keep(docs.groupBy(F.coalesce(F.col(source_col), F.lit("")).alias("source"))
                 .agg(F.sum(size).alias("size"), F.count("*").alias("n_docs")))
    if weights is None:
        weight = F.pow("size", F.lit(float(smoothing)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(given[F.col("source")], F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    total, weights_sum = weighed.agg(F.sum("size"), F.sum("weight")).first()
    goal = F.lit(epochs * (total or 0.0) / (weights_sum or 1.0))
    return weighed.select("source", "n_docs", (F.col("weight") * goal / F.col("size")).alias("rate"))


def uniform(*columns: str | Column) -> Column:
    """A number from 0 to 1, without 0, from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / F.lit(float(2**53))



def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7,
                epochs: float = 1.0, seed: int = 42, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` repeated to the target weights, in random order, with the columns
    ``_copy`` (from 0), ``_copies`` and ``_rate``. The mixture is about ``epochs`` times
    as large as ``docs``."""
    docs = docs.drop(*OWN_COLUMNS)
    rates = source_rates(docs, weights, smoothing, epochs, source_col, text_col)
    rates = keep(rates.withColumn("_steps", F.udf(poisson_steps, "array<double>")("rate"))
                 .withColumnsRenamed({"source": "_source", "rate": "_rate", "n_docs": "_n_docs"}))
    rows = (docs.withColumn("_source", F.coalesce(F.col(source_col), F.lit("")))
            .withColumn("_u", uniform(F.lit(seed), F.col(id_col), F.xxhash64(text_col))))
    if rates.count() <= BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates.drop("_n_docs")), "_source")
    else:
        rated = lookup(rows, rates, "_source", "_n_docs", ["_u"])
    drawn = rated.withColumn("_copies", F.expr("size(filter(_steps, p -> p < _u))"))
    repeated = (drawn.where("_copies > 0")
                .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
                .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col("_u"), F.col("_copy"))))
    return (repeated.repartition("_order").sortWithinPartitions("_order")
            .drop("_source", "_u", "_steps", "_order"))
