"""Reading the stored input tables (one Parquet file set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table. Filters and column selections applied later are pushed
    into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "works")


def read_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_files")


def read_bot_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bot_actions")


def read_facet_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facet_responses")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Scan a table of an external relational store."""
    return spark.read.jdbc(url, table, properties=properties or {})
