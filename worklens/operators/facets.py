"""Facet counts: works per domain, type, field and open-access flag.

The listed domain and type columns are fixed; values outside the lists count nowhere
(only in totals), and ``other`` is a real type rather than a remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import safe_name

# Domain columns and the domain display names (spaces and hyphens as '_') they count.
DOMAIN_COLUMNS = [
    ("physical_sciences", "Physical_Sciences"),
    ("life_sciences", "Life_Sciences"),
    ("health_sciences", "Health_Sciences"),
    ("social_sciences", "Social_Sciences"),
]
DOMAIN_OUTPUT = [c for c, _ in DOMAIN_COLUMNS] + ["unknown"]

# The 24 listed publication types, in column order (spaces and hyphens as '_').
TYPE_COLUMNS = [
    "article", "book_chapter", "dataset", "preprint", "dissertation", "book", "review",
    "paratext", "other", "libguides", "letter", "reference_entry", "report", "peer_review",
    "editorial", "erratum", "standard", "grant", "supplementary_materials", "retraction",
    "book_section", "database", "software", "report_component",
]
# The eight types the type mart keeps; the other sixteen are summed into ``others``.
MAIN_TYPES = TYPE_COLUMNS[:8]
TAIL_TYPES = TYPE_COLUMNS[8:]


def domain_key(works: DataFrame) -> Column:
    """Domain display name with spaces and hyphens as '_'; null when topic, domain or name is null."""
    return safe_name(F.col("primary_topic.domain.display_name"))


def domain_flags(key: Column) -> dict[str, Column]:
    """0/1 indicator per domain column, plus ``unknown`` for a null key."""
    flags = {col: (key == F.lit(name)) for col, name in DOMAIN_COLUMNS}
    flags["unknown"] = key.isNull()
    return {k: F.coalesce(v, F.lit(False)).cast("int") for k, v in flags.items()}


def type_flags(type_key: Column) -> dict[str, Column]:
    """0/1 indicator per listed type column, matched exactly on the '_' form."""
    return {c: F.coalesce(type_key == F.lit(c), F.lit(False)).cast("int") for c in TYPE_COLUMNS}


def oa_flag(is_oa: Column) -> Column:
    """1 when the open-access flag is true; a null struct or flag is not true."""
    return F.coalesce(is_oa, F.lit(False)).cast("int")


def sum_flags(names: list[str]) -> list[Column]:
    """``sum`` of indicator columns as bigint, 0 on empty input."""
    return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]


def label_fields(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the domain of each field from the resolved lookup by exact raw name.

    ``counts`` carries ``raw_field``; a miss gives a null domain. The lookup side is the
    resolved dictionary, one row per field, and adaptive execution broadcasts it once it
    has measured its size.
    """
    return counts.join(lookup.withColumnRenamed("field", "raw_field"), "raw_field", "left")


def count_fields(works: DataFrame, *keys: str) -> DataFrame:
    """Works per field key (raw name with spaces and hyphens as '_'), null names left out.

    When several raw names share a key, the smallest raw name is the one looked up.
    """
    raw = F.col("primary_topic.field.display_name")
    return (works.where(raw.isNotNull())
            .groupBy(*keys, safe_name(raw).alias("field"))
            .agg(F.count("*").alias("count"), F.min(raw).alias("raw_field")))


def facet_count(df: DataFrame, key: Column, include_unknown: bool) -> DataFrame:
    """Works per value of ``key``. With ``include_unknown`` a null key counts as
    'unknown'; without it null keys are left out."""
    if include_unknown:
        return df.groupBy(F.coalesce(key, F.lit("unknown")).alias("key")).agg(F.count("*").alias("count"))
    return df.where(key.isNotNull()).groupBy(key.alias("key")).agg(F.count("*").alias("count"))


def total_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (0 for empty input)."""
    return df.agg(F.count("*").alias("total"))
