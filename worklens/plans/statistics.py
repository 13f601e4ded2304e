"""Corpus statistics: dated snapshots by domain, type, field and publication day,
and their histories over ranges of run dates.

Every product starts from one narrow projection of the export. A run computes "the corpus
on DS" (or, for a range of run dates, the version intervals) once and derives all of its
tables from that frame; the single-table functions build it themselves, and column
pruning drops what they do not use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, safe_name, to_date_value
from worklens.operators import facets, filters
from worklens.operators.versions import corpus_as_of, snapshot_series, version_intervals

# Attributes the statistics read from a version, besides id, update, creation and
# publication dates.
MEASURE_COLUMNS = ["_domain", "_is_oa", "_type", "_field_raw"]


def _days_before(ds, n: int) -> _dt.date:
    return to_date_value(ds) - _dt.timedelta(days=n)


def stats_projection(works: DataFrame) -> DataFrame:
    """The columns every statistic needs: domain name (spaces and hyphens as '_'),
    open-access flag, type ('_' form) and raw field name."""
    return works.select(
        "id", "updated_date", "created_date", "publication_date",
        facets.domain_key(works).alias("_domain"), F.col("open_access.is_oa").alias("_is_oa"),
        safe_name("type").alias("_type"), F.col("primary_topic.field.display_name").alias("_field_raw"))


def corpus_on(works: DataFrame, ds) -> DataFrame:
    """The narrow corpus on ``ds``: one row per work counted that day. Rows have a number of
    ``works``, here 1, so that equal ones can also come as one row."""
    return corpus_as_of(stats_projection(works), ds).withColumn("works", F.lit(1))


def _per_work(flags: dict) -> list:
    return [(flag * F.col("works")).alias(name) for name, flag in flags.items()]


def intervals_of(works: DataFrame) -> DataFrame:
    """Validity intervals of the distinct versions, with every measured attribute."""
    return version_intervals(stats_projection(works), "publication_date", *MEASURE_COLUMNS)


# ---- one run date --------------------------------------------------------------------

def snapshot_from(corpus: DataFrame, ds) -> DataFrame:
    flags = facets.domain_flags(F.col("_domain"))
    flags |= {"total": F.lit(1), "oa_true": facets.oa_flag(F.col("_is_oa"))}
    return corpus.select(*_per_work(flags)).agg(*facets.sum_flags(list(flags))).select(date_literal(ds).alias("execution_date"), "total", *facets.DOMAIN_OUTPUT, "oa_true")


def daily_from(corpus: DataFrame, ds, days: int = 7) -> DataFrame:
    first = _days_before(ds, days - 1)
    recent = filters.published_between(corpus, first, ds)
    flags = facets.domain_flags(F.col("_domain"))
    flags["total"] = F.lit(1)
    per_day = (recent.select("publication_date", *_per_work(flags))
               .groupBy("publication_date").agg(*facets.sum_flags(list(flags))))
    spine = corpus.sparkSession.range(1).select(
        F.explode(F.sequence(date_literal(first), date_literal(ds),
                             F.expr("INTERVAL 1 DAY"))).alias("publication_date"))
    cols = ["total"] + facets.DOMAIN_OUTPUT
    return spine.join(per_day, "publication_date", "left").select(
        date_literal(ds).alias("execution_date"), "publication_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def types_from(corpus: DataFrame, ds) -> DataFrame:
    flags = facets.type_flags(F.col("_type"))
    return (corpus.select(*_per_work(flags))
            .agg(*facets.sum_flags(facets.TYPE_COLUMNS))
            .select(date_literal(ds).alias("execution_date"), *facets.TYPE_COLUMNS))


def _count_raw_fields(df: DataFrame, *keys) -> DataFrame:
    return (df.where(F.col("_field_raw").isNotNull())
            .groupBy(*keys, safe_name("_field_raw").alias("field"))
            .agg(F.sum("works").alias("count"), F.min("_field_raw").alias("raw_field")))


def fields_from(corpus: DataFrame, lookup: DataFrame, ds) -> DataFrame:
    counts = _count_raw_fields(corpus)
    return facets.label_fields(counts, lookup).select(
        date_literal(ds).alias("execution_date"), "domain", "field",
        F.col("count").cast("long").alias("count"))


def recent_fields_from(corpus: DataFrame, lookup: DataFrame, ds, back_days: int = 3) -> DataFrame:
    start = _days_before(ds, back_days)
    recent = filters.published_between(corpus, start, ds)
    counts = _count_raw_fields(recent)
    return facets.label_fields(counts, lookup).select(
        date_literal(ds).alias("execution_date"), date_literal(start).alias("start_date"),
        date_literal(ds).alias("end_date"), "domain", "field",
        F.col("count").cast("long").alias("count"))


def corpus_snapshot(works: DataFrame, ds) -> DataFrame:
    """One dated row: all works, works per domain, works without a domain and open-access
    works, as the corpus stood on ``ds``."""
    return snapshot_from(corpus_on(works, ds), ds)


def daily_domain_counts(works: DataFrame, ds, days: int = 7) -> DataFrame:
    """Works per publication day for the ``days`` days ending ``ds``, with domain counts,
    zero-filled for days without works (always ``days`` rows)."""
    return daily_from(corpus_on(works, ds), ds, days)


def type_snapshot(works: DataFrame, ds) -> DataFrame:
    """One dated row counting works of each of the 24 listed types."""
    return types_from(corpus_on(works, ds), ds)


def field_snapshot(works: DataFrame, lookup: DataFrame, ds) -> DataFrame:
    """Works per field on ``ds``, each field labelled with its domain from the lookup."""
    return fields_from(corpus_on(works, ds), lookup, ds)


def recent_field_counts(works: DataFrame, lookup: DataFrame, ds, back_days: int = 3) -> DataFrame:
    """Works per field published from ``ds - back_days`` to ``ds`` (both included)."""
    return recent_fields_from(corpus_on(works, ds), lookup, ds, back_days)


def field_shares(field_counts: DataFrame) -> DataFrame:
    """Each field's share of its domain's works (a null domain is one group)."""
    per_domain = Window.partitionBy("execution_date", "domain")
    return field_counts.select(
        "execution_date", "domain", "field", "count",
        (F.col("count") / F.sum("count").over(per_domain)).alias("share"))


# ---- ranges of run dates -------------------------------------------------------------

def history_from(intervals: DataFrame, date_from, date_to) -> DataFrame:
    measures = {"total": F.lit(1)}
    measures.update(facets.domain_flags(F.col("_domain")))
    measures["oa_true"] = facets.oa_flag(F.col("_is_oa"))
    series = snapshot_series(intervals, date_from, date_to, measures)
    return series.select("execution_date", "total", *facets.DOMAIN_OUTPUT, "oa_true")


def type_history_from(intervals: DataFrame, date_from, date_to) -> DataFrame:
    series = snapshot_series(intervals, date_from, date_to, facets.type_flags(F.col("_type")))
    return series.select("execution_date", *facets.TYPE_COLUMNS)


def field_history_from(intervals: DataFrame, lookup: DataFrame, date_from, date_to) -> DataFrame:
    named = intervals.where(F.col("_field_raw").isNotNull()).withColumn("field", safe_name("_field_raw"))
    series = snapshot_series(named, date_from, date_to, {"count": F.lit(1)}, keys=("field", "_field_raw"))
    live = series.where(F.col("count") > 0)
    counts = live.groupBy("execution_date", "field").agg(
        F.sum("count").alias("count"), F.min("_field_raw").alias("raw_field"))
    return facets.label_fields(counts, lookup).select(
        "execution_date", "domain", "field", F.col("count").cast("long").alias("count"))


def _published_runs(intervals: DataFrame, date_from, date_to, span_days: int) -> DataFrame:
    """Each version once per run date on which it is counted and was published at most
    ``span_days - 1`` days before (at most ``span_days`` rows per version)."""
    lo = F.greatest(F.col("valid_from"), F.col("publication_date"), date_literal(date_from))
    hi = F.least(F.coalesce(F.date_sub(F.col("valid_to"), 1), date_literal(date_to)),
                 F.date_add(F.col("publication_date"), span_days - 1), date_literal(date_to))
    return (intervals.where(lo <= hi)
            .withColumn("execution_date", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))))


def recent_field_history_from(intervals: DataFrame, lookup: DataFrame, date_from, date_to,
                              back_days: int = 3) -> DataFrame:
    runs = _published_runs(intervals, date_from, date_to, back_days + 1)
    counts = _count_raw_fields(runs.withColumn("works", F.lit(1)), "execution_date")
    return facets.label_fields(counts, lookup).select(
        "execution_date", F.date_sub("execution_date", back_days).alias("start_date"),
        F.col("execution_date").alias("end_date"), "domain", "field",
        F.col("count").cast("long").alias("count"))


def daily_history_from(intervals: DataFrame, date_from, date_to, days: int = 7) -> DataFrame:
    flags = facets.domain_flags(F.col("_domain"))
    runs = _published_runs(intervals, date_from, date_to, days)
    counts = (runs.select("execution_date", "publication_date", *[v.alias(k) for k, v in flags.items()])
              .groupBy("execution_date", "publication_date")
              .agg(F.count("*").alias("total"), *facets.sum_flags(facets.DOMAIN_OUTPUT)))
    grid = (intervals.sparkSession.range(1)
            .select(F.explode(F.sequence(date_literal(date_from), date_literal(date_to),
                                         F.expr("INTERVAL 1 DAY"))).alias("execution_date"))
            .select("execution_date", F.explode(F.sequence(F.date_sub("execution_date", days - 1),
                                                           F.col("execution_date"),
                                                           F.expr("INTERVAL 1 DAY"))).alias("publication_date")))
    cols = ["total"] + facets.DOMAIN_OUTPUT
    return grid.join(counts, ["execution_date", "publication_date"], "left").select(
        "execution_date", "publication_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def corpus_history(works: DataFrame, date_from, date_to) -> DataFrame:
    """The corpus snapshot row of every run date ``date_from..date_to``, computed in one
    pass over the record versions."""
    return history_from(intervals_of(works), date_from, date_to)


def type_history(works: DataFrame, date_from, date_to) -> DataFrame:
    """The type snapshot row of every run date ``date_from..date_to``."""
    return type_history_from(intervals_of(works), date_from, date_to)


def field_history(works: DataFrame, lookup: DataFrame, date_from, date_to) -> DataFrame:
    """``field_snapshot`` for every run date ``date_from..date_to`` in one pass."""
    return field_history_from(intervals_of(works), lookup, date_from, date_to)


def recent_field_history(works: DataFrame, lookup: DataFrame, date_from, date_to,
                         back_days: int = 3) -> DataFrame:
    """``recent_field_counts`` for every run date ``date_from..date_to`` in one pass."""
    return recent_field_history_from(intervals_of(works), lookup, date_from, date_to, back_days)


def daily_history(works: DataFrame, date_from, date_to, days: int = 7) -> DataFrame:
    """``daily_domain_counts`` for every run date ``date_from..date_to`` in one pass."""
    return daily_history_from(intervals_of(works), date_from, date_to, days)
