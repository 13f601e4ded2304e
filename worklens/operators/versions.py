"""Record versions of the corpus export.

The export repeats a record when it is updated (a later ``updated_date``) and holds exact
copies of some rows. "Current works" keeps the newest version of every id; "the corpus
on DS" keeps the newest version updated on or before DS (UTC) and then only works created
by DS. Histories over many run dates use version validity intervals instead of one pass
per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, end_of_day_utc, utc_date


def latest_per_id(df: DataFrame, key: str = "id", order: str = "updated_date") -> DataFrame:
    """The row with the greatest ``order`` per ``key``; rows tied on both are copies.

    ``row_number() == 1`` is planned with a partial group limit before the shuffle, so a
    key with very many copies or versions sends one row per input partition.
    """
    newest = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).drop("_v")


def current_works(works: DataFrame) -> DataFrame:
    """One current row per distinct id, all columns unchanged."""
    return latest_per_id(works)


def corpus_as_of(works: DataFrame, ds) -> DataFrame:
    """Works as the corpus stood on ``ds``: the newest version updated on or before ``ds``
    (UTC), kept only if it was created by ``ds``. The update cut-off reaches the scan as a
    pushed filter."""
    visible = works.where(F.col("updated_date") < end_of_day_utc(ds))
    return latest_per_id(visible).where(F.col("created_date") <= date_literal(ds))


def version_intervals(works: DataFrame, *cols: str) -> DataFrame:
    """For each distinct version, the run dates on which it is the counted one.

    A version updated on day ``u`` and followed by one updated on day ``n`` is the newest
    visible one for run dates ``[u, n)``; it counts from ``max(u, created_date)``. Copies
    are removed first by a map-side ``distinct`` on the narrow projection, so the window per
    id only sees distinct versions. Returns ``valid_from`` and ``valid_to`` (exclusive,
    null when open) with ``cols``.
    """
    narrow = works.select("id", "updated_date", "created_date", *cols).distinct()
    by_id = Window.partitionBy("id").orderBy("updated_date")
    nxt = F.lead("updated_date").over(by_id)
    return (narrow.withColumn("_next", nxt)
            .select(*cols,
                    F.greatest(utc_date("updated_date"), F.col("created_date")).alias("valid_from"),
                    utc_date("_next").alias("valid_to"))
            .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))


def snapshot_series(intervals: DataFrame, date_from, date_to, measures: dict[str, Column],
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of each measure over the versions counted on every date ``date_from..date_to``,
    per group ``keys`` (a group gets rows from its first event on).

    Each version adds its measures on ``valid_from`` and removes them on ``valid_to``;
    the per-date deltas are aggregated (one row per date and group) and then accumulated.
    Work is linear in the number of versions, whatever the length of the date range.
    """
    lo, hi = date_literal(date_from), date_literal(date_to)
    # Events before the range are moved to its first date, where they net out or open
    # the versions counted on that date.
    events = F.array(
        F.struct(F.greatest(F.col("valid_from"), lo).alias("d"), F.lit(1).alias("sign")),
        F.struct(F.when(F.col("valid_to").isNotNull(), F.greatest(F.col("valid_to"), lo)).alias("d"),
                 F.lit(-1).alias("sign")))
    exploded = (intervals.where(F.col("valid_from") <= hi)
                .select(*keys, F.explode(events).alias("e"),
                        *[m.alias(name) for name, m in measures.items()])
                .where(F.col("e.d").isNotNull() & (F.col("e.d") <= hi)))
    deltas = exploded.groupBy(*keys, F.col("e.d").alias("execution_date")).agg(
        *[F.sum(F.col(name).cast("long") * F.col("e.sign")).alias(name) for name in measures])
    spine = intervals.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("execution_date"))
    if keys:
        # Each group gets every date from its first event to the end of the range; the
        # grid is as large as the output (groups x dates), never versions x dates.
        firsts = deltas.groupBy(*keys).agg(F.min("execution_date").alias("_first"))
        grid = firsts.select(*keys, F.explode(F.sequence(F.col("_first"), hi,
                                                         F.expr("INTERVAL 1 DAY"))).alias("execution_date"))
        running = (Window.partitionBy(*keys).orderBy("execution_date")
                   .rowsBetween(Window.unboundedPreceding, 0))
        filled = grid.join(deltas, [*keys, "execution_date"], "left")
        return filled.select(*keys, "execution_date", *[
            F.sum(F.coalesce(F.col(name), F.lit(0))).over(running).cast("long").alias(name)
            for name in measures])
    # One row per date: a single-partition running sum over at most (to - from + 1) rows.
    running = Window.orderBy("execution_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(deltas, "execution_date", "left")
    return filled.select("execution_date", *[
        F.sum(F.coalesce(F.col(name), F.lit(0))).over(running).cast("long").alias(name)
        for name in measures])
