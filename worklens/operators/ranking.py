"""Ranking: best row per group, top-k with deterministic ties, and seeded picks."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order`` (which must end in a unique key).

    The ``== 1`` filter sits directly on the window so Spark limits each group before
    the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank column.

    The limit is applied first (a distributed top-k), and the rank is numbered over the
    at most ``k`` remaining rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def seeded_ranks(seed, max_n: int, draws_before: int = 0, first_pool: int = 1) -> list[int]:
    """1-based positions a seeded ``random.choice`` picks from pools of 1..max_n items.

    ``draws_before`` choices from a pool of ``first_pool`` are made first with the same
    generator, as when one seeded generator picks a phrase and then a work.
    """
    ranks = []
    for n in range(1, max_n + 1):
        rng = random.Random(seed)
        for _ in range(draws_before):
            rng.choice(range(first_pool))
        ranks.append(rng.choice(range(n)) + 1)
    return ranks


def pick_by_count(ranked: DataFrame, ranks: list[int], rank_col: str = "rank") -> DataFrame:
    """Keep the row whose rank equals ``ranks[n - 1]`` where ``n`` is the number of rows.

    Meant for short ranked lists (a top-k result), so the global count window is tiny.
    """
    n = F.count("*").over(Window.partitionBy(F.lit(1)))
    table = F.array(*[F.lit(r) for r in ranks])
    # ``get`` is null past the end of the table, so a longer list picks nothing.
    return (ranked.withColumn("_n", n)
            .where(F.col(rank_col) == F.get(table, F.col("_n").cast("int") - 1))
            .drop("_n"))
