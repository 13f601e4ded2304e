"""Shared steps of the corpus operators: cutting lineage and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.session import shared_dir

# White space as the text rules define it: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]+"

# Keys that hold more than one row in HOT_SHARE are hot; so there are fewer than HOT_SHARE.
# Keys with fewer than HOT_ROWS rows are no burden in any table.
HOT_SHARE = 1000
HOT_ROWS = 500


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and go on from
    there, so that a lost executor costs a read and not the steps before."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str, spread_by: list[str],
           spread: int = 64) -> DataFrame:
    """Left join ``rows`` to ``table``, which has one row per ``key`` and in ``count`` the
    number of ``rows`` with it.

    Hot keys are split: their rows are spread over ``spread`` parts by a hash of
    ``spread_by`` and their table row is repeated once for each part. Only the hot keys
    are broadcast, and by their definition there are fewer than ``HOT_SHARE`` of them.
    ``table`` is read more than once and should be stored. Null keys match nothing.
    """
    total = table.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    is_hot = (F.col(count) * HOT_SHARE > total) & (F.col(count) >= HOT_ROWS)
    hot = F.broadcast(table.where(is_hot)
                      .select(F.col(key).alias("_hot")))
    part = F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int")
    left = (rows.join(hot, rows[key] == hot["_hot"], "left")
            .withColumn("_part", F.when(F.col("_hot").isNotNull() | F.col(key).isNull(), part)
                        .otherwise(F.lit(0)))
            .drop("_hot"))
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(spread - 1)))
    right = table.withColumn("_part", F.explode(F.coalesce(parts, F.array(F.lit(0)))))
    return left.join(right.drop(count), [key, "_part"], "left").drop("_part")
