"""Scalar column functions: ids, names, dates, safe casts and display formats.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = _dt.date(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_value(ds: str | _dt.date) -> _dt.date:
    """Parse an ISO date string (or pass a date through)."""
    if isinstance(ds, _dt.datetime):
        return ds.date()
    if isinstance(ds, _dt.date):
        return ds
    return _dt.date.fromisoformat(str(ds))


def date_literal(ds: str | _dt.date) -> Column:
    """A ``DATE`` literal for an ISO date."""
    return F.lit(to_date_value(ds))


def end_of_day_utc(ds: str | _dt.date) -> Column:
    """The instant at which day ``ds`` ends in UTC, independent of the session time zone.

    ``updated_date < end_of_day_utc(ds)`` means "updated on or before ds (UTC)" and
    is pushed down to the Parquet scan as a plain timestamp comparison.
    """
    day = to_date_value(ds) + _dt.timedelta(days=1)
    micros = (day - _EPOCH).days * _MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_spine(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end`` inclusive, ascending, as an exploded column."""
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def short_id(c: Column | str) -> Column:
    """Last '/'-separated segment of a URL id (``https://x/W12`` -> ``W12``)."""
    return F.substring_index(_col(c), "/", -1)


def safe_name(c: Column | str) -> Column:
    """Spaces and hyphens become underscores; case and commas stay."""
    return F.translate(_col(c), " -", "__")


def safe_int(c: Column | str) -> Column:
    """Integer or null: numeric text and numbers cast, anything else null."""
    return _col(c).try_cast("long")


_FLOAT_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$"


def safe_float(c: Column | str) -> Column:
    """Double or null. Text must look like a decimal number, so Java-only forms like '1d' fail."""
    c = _col(c)
    as_text = c.cast("string")
    return F.when(as_text.rlike(_FLOAT_TEXT), as_text.try_cast("double"))


_TRUE_WORDS = ["true", "1", "yes"]
_FALSE_WORDS = ["false", "0", "no"]


def safe_bool(c: Column | str) -> Column:
    """true/1/yes and false/0/no in any case (not trimmed); anything else is null."""
    text = F.lower(_col(c).cast("string"))
    return F.when(text.isin(_TRUE_WORDS), F.lit(True)).when(text.isin(_FALSE_WORDS), F.lit(False))


def safe_str(c: Column | str, data_type: DataType) -> Column:
    """Null stays null; structs, arrays and maps become JSON text; the rest becomes text."""
    c = _col(c)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def sum_citations(counts_by_year: Column | str) -> Column:
    """Sum of ``cited_by_count`` over entries with a non-null year; a null count adds 0.

    An empty or null list gives 0. There is no year cut-off.
    """
    c = _col(counts_by_year)
    dated = F.filter(c, lambda e: e["year"].isNotNull())
    total = F.aggregate(dated, F.lit(0).cast("long"),
                        lambda acc, e: acc + F.coalesce(e["cited_by_count"], F.lit(0).cast("long")))
    return F.coalesce(total, F.lit(0).cast("long"))


def join_keywords(keywords: Column | str) -> Column:
    """Keyword names that are neither null nor empty, joined by ', ' in list order; '' when none."""
    names = F.transform(_col(keywords), lambda k: k["display_name"])
    kept = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.coalesce(F.array_join(kept, ", "), F.lit(""))


def first_author(authorships: Column | str) -> Column:
    """Display name of the first listed author; null for an empty or null list."""
    return F.get(_col(authorships), 0)["author"]["display_name"]


def truncate_title(c: Column | str, width: int = 50) -> Column:
    """Titles shorter than ``width`` code points stay; longer ones keep ``width`` and get '...'."""
    c = _col(c)
    return F.when(F.length(c) < width, c).otherwise(
        F.concat(F.substring(c, 1, width), F.lit("...")))


def thousands(c: Column | str) -> Column:
    """Whole number with ',' between groups of three digits; the sign is kept."""
    return F.format_number(_col(c), 0)


def percent_text(c: Column | str) -> Column:
    """One decimal place, rounding the stored double half-to-even on its exact value."""
    return F.format_number(_col(c), 1)


def link_text(url: Column | str, title: Column | str) -> Column:
    """Chat link markup ``<url|title>`` when both exist, else the title, else the URL."""
    url, title = _col(url), _col(title)
    return F.when(url.isNotNull() & title.isNotNull(),
                  F.concat(F.lit("<"), url, F.lit("|"), title, F.lit(">"))
                  ).otherwise(F.coalesce(title, url))
