"""Serving tables the chat bot reads, and the digests it answers with.

The marts hold one row per run date; each digest reads the latest row of its mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, link_text, percent_text, thousands
from worklens.operators import facets

SUMMARY_COLUMNS = ["execution_date", "total", "total_diff", *facets.DOMAIN_OUTPUT,
                   "top_field_domain", "top_field", "top_field_count"]
TYPE_MART_COLUMNS = ["execution_date", *facets.MAIN_TYPES, "others"]


def top_field_per_run(recent_fields: DataFrame) -> DataFrame:
    """The recent field with the greatest count per run date, ties to the smallest field."""
    best = Window.partitionBy("execution_date").orderBy(F.col("count").desc(), F.col("field").asc())
    return (recent_fields.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("execution_date", F.col("domain").alias("top_field_domain"),
                    F.col("field").alias("top_field"), F.col("count").alias("top_field_count")))


def summary_mart(history: DataFrame, recent_fields: DataFrame) -> DataFrame:
    """Per run date: corpus totals, the change since the previous stored row (0 for the
    first; it may span a gap or be negative) and the top recent field (nulls when none).

    The history has one row per run date, so the unpartitioned ``lag`` runs over a few
    hundred rows at most.
    """
    by_date = Window.orderBy("execution_date")
    diff = F.coalesce(F.col("total") - F.lag("total").over(by_date), F.lit(0)).cast("long")
    return (history.join(top_field_per_run(recent_fields), "execution_date", "left")
            .select("execution_date", "total", diff.alias("total_diff"), *facets.DOMAIN_OUTPUT,
                    "top_field_domain", "top_field",
                    F.col("top_field_count").cast("long").alias("top_field_count")))


def type_mart(type_rows: DataFrame) -> DataFrame:
    """Per run date: the eight main types and the other sixteen summed into ``others``."""
    others = sum((F.coalesce(F.col(c), F.lit(0)) for c in facets.TAIL_TYPES), F.lit(0))
    return type_rows.select("execution_date", *facets.MAIN_TYPES, others.cast("long").alias("others"))


def latest_row(mart: DataFrame) -> DataFrame:
    """The row with the greatest execution date (a one-row top-k)."""
    return mart.orderBy(F.col("execution_date").desc()).limit(1)


def summary_digest(mart: DataFrame) -> DataFrame:
    """Latest total, its change and the top recent field, with the total formatted."""
    return latest_row(mart).select(
        F.col("execution_date").alias("latest_date"), "total", "total_diff", "top_field_domain",
        "top_field", "top_field_count", thousands("total").alias("total_text"))


def _unpivot(row: DataFrame, names: list[str], name_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("long").alias("v")) for n in names])
    return row.select(F.col("execution_date").alias("latest_date"), F.inline(pairs)).select(
        "latest_date", F.col("k").alias(name_col), F.col("v").alias("count"))


def domain_digest(mart: DataFrame) -> DataFrame:
    """The five domain counts of the latest snapshot, with formatted numbers."""
    rows = _unpivot(latest_row(mart), facets.DOMAIN_OUTPUT, "domain")
    return rows.select("latest_date", "domain", "count", thousands("count").alias("count_text"))


def type_digest(mart: DataFrame) -> DataFrame:
    """The nine type counts of the latest snapshot and each one's percentage of their sum."""
    rows = _unpivot(latest_row(mart), facets.MAIN_TYPES + ["others"], "type")
    total = F.sum("count").over(Window.partitionBy("latest_date"))
    pct = F.try_divide(F.col("count") * F.lit(100.0), F.when(total != 0, total).cast("double"))
    return (rows.withColumn("percent", pct)
            .select("latest_date", "type", "count", thousands("count").alias("count_text"),
                    "percent", percent_text("percent").alias("percent_text")))


def recommendation_digest(feed: DataFrame, period_days: int = 7) -> DataFrame:
    """The latest stored feed in sections (cited, keyword, highlight), with links and the
    collection period ``L - (period_days - 1) .. L``."""
    latest = feed.agg(F.max("execution_date").alias("_l"))
    rows = feed.join(latest, F.col("execution_date") == F.col("_l"), "left_semi")
    order = Window.partitionBy("type").orderBy(F.col("title").asc_nulls_last(),
                                              F.col("url").asc_nulls_last())
    return rows.select(
        F.date_sub("execution_date", period_days - 1).alias("period_start"),
        F.col("execution_date").alias("period_end"),
        F.col("type").alias("section"),
        F.row_number().over(order).alias("position"),
        "keyword", "title", "url", link_text("url", "title").alias("link"))


def field_trends(field_rows: DataFrame, date_from, date_to) -> DataFrame:
    """Per run date and field: the count and its change since the day before, from the
    field's first works on. A field's first works are all new, except on ``date_from``,
    before which nothing is known; a day without works of the field counts zero."""
    spine = field_rows.groupBy("domain", "field").agg(F.min("execution_date").alias("_first")).select(
        "domain", "field", F.explode(F.sequence("_first", date_literal(date_to))).alias("execution_date"))
    counted = field_rows.select(F.col("field").alias("_field"), F.col("execution_date").alias("_date"), "count")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    full = spine.join(counted, F.col("field").eqNullSafe(F.col("_field"))
                      & (F.col("execution_date") == F.col("_date")), "left").withColumn("count", count)
    before = F.coalesce(F.lag("count").over(Window.partitionBy("field").orderBy("execution_date")),
                        F.when(F.col("execution_date") == date_literal(date_from), F.col("count")), F.lit(0))
    return full.select("execution_date", "domain", "field", "count", (F.col("count") - before).alias("change"))
