"""Citation counts over ``referenced_works`` lists (in-degree only; no graph library).

Null lists and null elements add nothing; an id repeated within a list counts each time.
Counting is an ``explode`` followed by a map-side combined aggregation, so an id cited by
a large share of all works is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cited_ids(works: DataFrame, *keep: str) -> DataFrame:
    """One row per reference element: ``cited_id`` with ``keep`` columns."""
    return (works.select(*keep, F.explode("referenced_works").alias("cited_id"))
            .where(F.col("cited_id").isNotNull()))


def reference_counts(works: DataFrame, *keys: str) -> DataFrame:
    """``refs`` per ``(keys..., cited_id)``."""
    return cited_ids(works, *keys).groupBy(*keys, "cited_id").agg(F.count("*").alias("refs"))


def citing_counts(current: DataFrame) -> DataFrame:
    """``refs`` and ``citing_works`` per cited id, from one row per citing work.

    Each list is read twice, as it is for the references and without its repeats for the
    citing works. So tasks only keep counts of cited ids, not the pairs behind them.
    """
    one, none = F.lit(1), F.lit(0)
    known = F.col("id").isNotNull().cast("int")
    lists = F.array(F.struct(F.col("referenced_works").alias("ids"), one.alias("refs"), none.alias("citing")),
                    F.struct(F.array_distinct("referenced_works").alias("ids"), none.alias("refs"), known.alias("citing")))
    return (current.select(F.inline(lists)).select(F.explode("ids").alias("cited_id"), "refs", "citing")
            .where(F.col("cited_id").isNotNull()).groupBy("cited_id")
            .agg(F.sum("refs").alias("refs"), F.sum("citing").alias("citing_works")))


def resolves_flag(ids: DataFrame, works: DataFrame, id_col: str = "cited_id") -> DataFrame:
    """Add ``resolves``: whether the id occurs as an id in ``works``.

    The existence test is an exists-join (left semi semantics) against the distinct work
    ids; neither side is forced into a broadcast.
    """
    known = works.select(F.col("id").alias("_known")).distinct()
    return (ids.join(known, F.col(id_col) == F.col("_known"), "left")
            .withColumn("resolves", F.col("_known").isNotNull()).drop("_known"))


# Frequent-items sketch size: its counts are within 3.5 / size of all references
# (5.3e-5 for 65536), and at most 1 / support ids can reach the support.
SKETCH_ITEMS = 65536
MERGE_GROUPS = 256


def heavy_hitters(works: DataFrame, support: float = 0.001, sketch_items: int = SKETCH_ITEMS) -> DataFrame:
    """Ids cited at least ``support`` of all references, with estimated counts, in one pass.

    Tasks build partial counts and frequent-items sketches of the cited ids. These merge in
    ``MERGE_GROUPS`` groups first and then in one step, so the data is read once, no per-id
    shuffle happens and no task merges the sketches of all others. With error
    ``e = 3.5 / sketch_items``, every id with ``c >= support * R``, of ``R`` references, has an
    estimate of at least ``(support - e) * R`` and is kept; a kept id has
    ``c >= (support - 2e) * R``.
    """
    slack = 3.5 / sketch_items
    top = max(1, int(1.0 / support))
    groups = (cited_ids(works).groupBy(F.spark_partition_id() % MERGE_GROUPS)
              .agg(F.count("*").alias("total"),
                   F.expr(f"approx_top_k_accumulate(cited_id, {sketch_items})").alias("sketch")))
    # By a constant, so that there are no groups to merge without references.
    summary = groups.groupBy(F.lit(0).alias("_all")).agg(
        F.sum("total").alias("_total"), F.expr(f"approx_top_k_combine(sketch, {sketch_items})").alias("_sketch"))
    items = summary.select("_total", F.inline(F.expr(f"approx_top_k_estimate(_sketch, {top})")))
    return items.where(F.col("count") >= F.lit(support - slack) * F.col("_total")).select(
        F.col("item").alias("cited_id"), F.col("count").cast("long").alias("est_refs"))


def exact_counts(works: DataFrame) -> DataFrame:
    """Exact ``refs`` per cited id (map-side combined before the shuffle)."""
    return cited_ids(works).groupBy("cited_id").agg(F.count("*").alias("refs"))
