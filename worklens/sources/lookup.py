"""The field-to-domain lookup, typed by hand and therefore dirty.

A field may appear twice with different domains. The service resolves such a field
the way a dictionary built row by row does: the last row in the table's stored order
wins. Field text is compared exactly (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from worklens.operators.sinks import read_csv
from worklens.sources.tables import table_path

LOOKUP_SCHEMA = StructType([
    StructField("field", StringType()),
    StructField("domain", StringType()),
])


def read_lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lookup rows with their stored position (file path, row index in the file)."""
    return (spark.read.schema(LOOKUP_SCHEMA).parquet(table_path(tables_dir, "field_domains"))
            .select("field", "domain",
                    F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.row_index").alias("_row")))


def read_lookup_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup rows from a CSV file with a ``field,domain`` header.

    The lookup is a small hand-typed file read as one split, so the generated id follows
    the file's row order.
    """
    return (read_csv(spark, path, LOOKUP_SCHEMA)
            .select("field", "domain",
                    F.col("_metadata.file_path").alias("_file"),
                    F.monotonically_increasing_id().alias("_row")))


def resolve_lookup(rows: DataFrame) -> DataFrame:
    """One row per non-null field: the domain of its last stored row."""
    return (rows.where(F.col("field").isNotNull())
            .groupBy("field")
            .agg(F.max_by("domain", F.struct("_file", "_row")).alias("domain")))


def read_field_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved lookup ``(field, domain)`` from the stored ``field_domains`` table."""
    return resolve_lookup(read_lookup_rows(spark, tables_dir))
