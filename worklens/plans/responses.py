"""Statistics built from saved facet responses, as the service has always stored them.

Counts in the responses describe the remote corpus; these jobs only reshape them into
the five history tables: main, daily, type, field and recent field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import safe_name
from worklens.operators import facets
from worklens.sources.facets import (DOMAIN_FACET, FIELD_FACET, OA_FACET, TYPE_FACET)

_RANGE_FILTER = r"^from_publication_date:(\d{4}-\d{2}-\d{2}),to_publication_date:(\d{4}-\d{2}-\d{2})$"
_DAY_FILTER = r"^publication_date:(\d{4}-\d{2}-\d{2})$"


def _named_counts(names: list[tuple[str, str]]) -> list:
    key = safe_name("key_display_name")
    return [F.coalesce(F.sum(F.when(key == F.lit(value), F.col("count"))), F.lit(0)).cast("long")
            .alias(col) for col, value in names]


_DOMAIN_NAMES = facets.DOMAIN_COLUMNS + [("unknown", "unknown")]


def meta_main(parsed: DataFrame) -> DataFrame:
    """One row per run date with a whole-corpus domain response; ``oa_true`` from the
    open-access response of the same date (null when absent)."""
    main = (parsed.where((F.col("group_by") == DOMAIN_FACET) & F.col("filter").isNull())
            .groupBy("run_date").agg(F.max("total").cast("long").alias("total"),
                                     *_named_counts(_DOMAIN_NAMES)))
    oa = (parsed.where((F.col("group_by") == OA_FACET) & F.col("filter").isNull()
                       & (F.col("key_display_name") == "true"))
          .groupBy("run_date").agg(F.sum("count").cast("long").alias("oa_true")))
    return main.join(oa, "run_date", "left").select(
        F.col("run_date").alias("execution_date"), "total", *facets.DOMAIN_OUTPUT, "oa_true")


def meta_daily(parsed: DataFrame) -> DataFrame:
    """One row per (run date, publication day) response filtered by one publication date."""
    day = F.regexp_extract("filter", _DAY_FILTER, 1)
    rows = parsed.where((F.col("group_by") == DOMAIN_FACET) & F.col("filter").rlike(_DAY_FILTER))
    return (rows.groupBy(F.col("run_date").alias("execution_date"),
                         F.try_to_date(day).alias("publication_date"))
            .agg(F.max("total").cast("long").alias("total"), *_named_counts(_DOMAIN_NAMES)))


def meta_type(parsed: DataFrame) -> DataFrame:
    """The 24 listed type counts per run date from the whole-corpus type response."""
    rows = parsed.where((F.col("group_by") == TYPE_FACET) & F.col("filter").isNull())
    return (rows.groupBy(F.col("run_date").alias("execution_date"))
            .agg(*_named_counts([(c, c) for c in facets.TYPE_COLUMNS])))


def meta_field(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Field counts per run date from the whole-corpus field response, with domains."""
    rows = parsed.where((F.col("group_by") == FIELD_FACET) & F.col("filter").isNull()
                        & F.col("count").isNotNull())
    counts = rows.select(F.col("run_date").alias("execution_date"),
                         F.col("key_display_name").alias("raw_field"),
                         safe_name("key_display_name").alias("field"), "count")
    return facets.label_fields(counts, lookup).select(
        "execution_date", "domain", "field", F.col("count").cast("long"))


def meta_recent_field(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Field counts per run date from field responses filtered to a publication range."""
    rows = parsed.where((F.col("group_by") == FIELD_FACET) & F.col("filter").rlike(_RANGE_FILTER)
                        & F.col("count").isNotNull())
    counts = rows.select(
        F.col("run_date").alias("execution_date"),
        F.try_to_date(F.regexp_extract("filter", _RANGE_FILTER, 1)).alias("start_date"),
        F.try_to_date(F.regexp_extract("filter", _RANGE_FILTER, 2)).alias("end_date"),
        F.col("key_display_name").alias("raw_field"),
        safe_name("key_display_name").alias("field"), "count")
    return facets.label_fields(counts, lookup).select(
        "execution_date", "start_date", "end_date", "domain", "field", F.col("count").cast("long"))


def store_from_responses(wh, parsed: DataFrame, raw: DataFrame, lookup: DataFrame,
                         run_dates=None) -> DataFrame:
    """Insert the new keys of the five history tables built from saved responses.

    All requested run dates are handled in one batch: keys hold the run date, so this
    equals running the dates one by one in order. A run date without a usable response for a
    table adds nothing to it; the ``reports/responses_missing`` table lists both.
    """
    from worklens.functions.columns import to_date_value
    from worklens.plans.runs import mark_statistics, store_histories
    if run_dates is not None:
        wanted = [to_date_value(d) for d in run_dates]
        parsed = parsed.where(F.col("run_date").isin(wanted))
        raw = raw.where(F.col("run_date").isin(wanted))
    lookup = lookup.cache()
    rows = {
        "meta_main": meta_main(parsed),
        "meta_daily": meta_daily(parsed),
        "meta_type": meta_type(parsed),
        "meta_field": meta_field(parsed, lookup),
        "meta_3days_field": meta_recent_field(parsed, lookup),
    }
    store_histories(wh, rows)
    mark_statistics(wh, rows["meta_main"])
    have = [df.select(F.col("execution_date").alias("run_date"), F.lit(name).alias("table_name"))
            for name, df in rows.items()]
    wanted = raw.select("run_date").distinct().withColumn("table_name", F.explode(F.array(*map(F.lit, rows))))
    lacking = wanted.join(reduce(DataFrame.union, have), ["run_date", "table_name"], "left_anti")
    lacking.write.mode("overwrite").parquet(wh.path("reports/responses_missing"))
    lookup.unpersist()
    return wh.read("meta_main")
