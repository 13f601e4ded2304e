"""Row filters and tags shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal


def published_on(df: DataFrame, day, col: str = "publication_date") -> DataFrame:
    """Works published on ``day``."""
    return df.where(F.col(col) == date_literal(day))


def published_between(df: DataFrame, start, end, col: str = "publication_date") -> DataFrame:
    """Works published from ``start`` to ``end``, both included."""
    return df.where(F.col(col).between(date_literal(start), date_literal(end)))


def for_run(df: DataFrame, ds, col: str = "execution_date") -> DataFrame:
    """Rows of run date ``ds``."""
    return df.where(F.col(col) == date_literal(ds))


def of_kind(df: DataFrame, kind: str, col: str = "type") -> DataFrame:
    """Rows of one kind (for example one section of the feed)."""
    return df.where(F.col(col) == F.lit(kind))


def positive_score(df: DataFrame, col: str = "fwci") -> DataFrame:
    """Rows with a score above zero (a null score is not positive)."""
    return df.where(F.col(col) > 0)


def tag(df: DataFrame, ds, kind: str | None = None, keyword: str | None = "keyword") -> DataFrame:
    """Add the run date, a constant kind label and a typed null column."""
    out = df.withColumn("execution_date", date_literal(ds))
    if kind is not None:
        out = out.withColumn("type", F.lit(kind))
    if keyword is not None and keyword not in df.columns:
        out = out.withColumn(keyword, F.lit(None).cast("string"))
    return out
