"""Keyed upserts into Parquet tables without a transactional table format.

A table keeps versions of its rows. Merging a batch appends the newest row of each of the
batch's keys, and reading keeps the newest row of each key. Nothing stored is rewritten, so
a crash during a merge loses no rows, a merge costs as much as its batch however large the
table is, and applying a batch twice or out of order gives the same table. ``compact``
writes the current rows to a new folder once old versions outweigh them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators import sinks
from worklens.operators.versions import latest_per_id
from worklens.session import keep


def merge_latest(batch: DataFrame, path: str, key: str, order: str,
                 partition_cols: tuple[str, ...] = ()) -> None:
    """Merge ``batch`` into the table at ``path``, of which the newest row per ``key`` by
    ``order`` counts. ``partition_cols`` are columns fixed for a key, such as a landing
    file's run date; readers that filter on them skip the other folders."""
    latest_per_id(batch, key, order).write.mode("append").partitionBy(*partition_cols).parquet(path)


def read_merged(spark: SparkSession, path: str, key: str, order: str, where: Column | None = None) -> DataFrame:
    """The current row of each key. ``where`` may use the key and the partition columns."""
    stored = spark.read.parquet(path)
    return latest_per_id(stored if where is None else stored.where(where), key, order)


def compact(spark: SparkSession, path: str, target: str, key: str, order: str,
            partition_cols: tuple[str, ...] = ()) -> None:
    """Write the current rows of the table at ``path`` to the new folder ``target``."""
    (read_merged(spark, path, key, order).write.mode("errorifexists").partitionBy(*partition_cols)
     .parquet(target))


def _merge_late(versions: DataFrame, path: str, key: str, order: str) -> None:
    """Merge those of ``versions`` that are newer than what the table has of their key. Only
    keys and times are compared."""
    stored = (versions.sparkSession.read.parquet(path).groupBy(key).agg(F.max(order).alias("_stored")))
    newest = versions.groupBy(key).agg(F.max(order).alias(order)).join(stored, key, "left")
    late = keep(newest.where(F.col("_stored").isNull() | (F.col(order) > F.col("_stored"))).select(key, order))
    if not late.isEmpty():
        merge_latest(versions.join(late, [key, order], "left_semi").select(versions.columns), path, key, order)


def merge_increments(spark: SparkSession, versions: DataFrame, path: str, progress_path: str,
                     cutoff_us: int, step_us: int | None = None, key: str = "id",
                     order: str = "updated_date") -> int:
    """Merge the versions whose ``order`` timestamp is at most ``cutoff_us`` (microseconds
    since 1970, UTC) in successive ranges of ``step_us`` (one range when ``None``).

    After each range, the newest timestamp merged is recorded, and the next run goes on
    from there. Versions that arrived since then but are older are merged first, if the table
    has no newer one of their key. Returns the number of ranges merged."""
    at = lambda us: F.timestamp_micros(F.lit(us))  # a constant, so the filter reaches the scan
    high = None
    if sinks.path_exists(spark, progress_path):
        high = spark.read.schema("high_us bigint").parquet(progress_path).agg(F.max("high_us")).first()[0]
    if high is None:
        first = versions.agg(F.min(F.unix_micros(order))).first()[0]
        if first is None:
            return 0
        high = first - 1
    else:
        _merge_late(versions.where(F.col(order) <= at(min(high, cutoff_us))), path, key, order)
    merged = 0
    while high < cutoff_us:
        upper = cutoff_us if step_us is None else min(cutoff_us, high + step_us)
        part = versions.where((F.col(order) > at(high)) & (F.col(order) <= at(upper)))
        newest = part.agg(F.max(F.unix_micros(order))).first()[0]
        if newest is not None:
            merge_latest(part, path, key, order)
            spark.createDataFrame([(newest,)], "high_us bigint").write.mode("append").parquet(progress_path)
        high = upper
        merged += 1
    return merged
