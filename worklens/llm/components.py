"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.common import keep

# A graph contracted to no more links than this is finished by one task.
LAST_LINKS = 20_000


def _join_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"node": nodes, "up": [root(n) for n in nodes]}, dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) ``links`` between numbers; nodes have the
    same root exactly if links connect them.

    In each round every node joins the neighbour that a hash puts first, and the graph
    shrinks by a constant share. Neighbours are compared with partial minima, so a node
    with very many links is no burden. Lineage is cut after each round.
    """
    links = keep(links.select("a", "b"))
    merges: list[DataFrame] = []
    turn = 0
    while links.count() > LAST_LINKS:
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select("b", "a"))
        merge = keep(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("up")))
        merges.append(merge)
        ends = [merge.withColumnsRenamed({"node": c, "up": f"{c}_up"}) for c in "ab"]
        links = keep(links.join(ends[0], "a").join(ends[1], "b").where("a_up <> b_up")
                     .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b"))
                     .distinct())
        turn += 1
    found = keep(links.coalesce(1).mapInPandas(_join_trees, "node long, up long"))
    for merge in reversed(merges):
        # What a node joined has its root by now; what never moved on is its own.
        above = found.select(F.col("node").alias("up"), F.col("up").alias("root"))
        found = keep(merge.join(above, "up", "left").select("node", F.coalesce("root", "up").alias("up")))
    return found.withColumnRenamed("up", "root")
