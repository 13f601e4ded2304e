"""The warehouse before its first run: every table declared, and the field lookup loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.operators import sinks
from worklens.plans.runs import Warehouse
from worklens.sources import lookup

_DOMAINS = "physical_sciences bigint, life_sciences bigint, health_sciences bigint, social_sciences bigint, unknown bigint"
_MAIN_TYPES = ("article bigint, book_chapter bigint, dataset bigint, preprint bigint, dissertation bigint, book bigint, "
               "review bigint, paratext bigint")

# Table: its columns after execution_date, which all but the last have.
DAILY_TABLES = {
    "meta_main": f"total bigint, {_DOMAINS}, oa_true bigint",
    "meta_daily": f"publication_date date, total bigint, {_DOMAINS}",
    "meta_type": f"{_MAIN_TYPES}, other bigint, libguides bigint, letter bigint, reference_entry bigint, report bigint, "
                 "peer_review bigint, editorial bigint, erratum bigint, standard bigint, grant bigint, "
                 "supplementary_materials bigint, retraction bigint, book_section bigint, database bigint, "
                 "software bigint, report_component bigint",
    "meta_field": "domain string, field string, count bigint",
    "meta_3days_field": "start_date date, end_date date, domain string, field string, count bigint",
    "highlight": "openalex_url string, doi string, title string, publication_date date, fwci double, domain_id string, "
                 "domain_name string, work_id string",
    "title_keyword": "keyword string, work_id string, domain_id string, domain_name string, title string, "
                     "openalex_url string, doi string, publication_date date",
    "ref_work": "id string, title string, doi string, publication_date date, type string, is_oa boolean, domain string, "
                "field string, subfield string, citations_past_decade bigint, keywords string, fwci double, "
                "ref_cnt_in_source bigint",
    "main": f"total bigint, total_diff bigint, {_DOMAINS}, top_field_domain string, top_field string, top_field_count bigint",
    "type": f"{_MAIN_TYPES}, others bigint",
    "recommendations": "title string, url string, type string, keyword string",
}
# These are replaced, whole or by run date; rows are added to the others.
REPLACED_TABLES = ("highlight", "title_keyword", "ref_work", "recommendations", "main", "type")
SELECTIONS = "delivery_id string, received_at timestamp, user_id string, answer string"


def declared_tables() -> dict[str, StructType]:
    """Every table of the warehouse with its columns."""
    tables = {name: StructType.fromDDL(f"execution_date date, {columns}") for name, columns in DAILY_TABLES.items()}
    return tables | {"selections": StructType.fromDDL(SELECTIONS), "field_lookup": lookup.LOOKUP_SCHEMA}


def set_up_warehouse(wh: Warehouse, lookup_csv: str) -> DataFrame:
    """Create the missing tables and fill a missing field lookup from its CSV file. Tables
    that exist stay as they are. Returns (table_name, column_name, data_type, n_rows)."""
    spark, tables = wh.spark, declared_tables()
    if not wh.has("field_lookup"):
        sinks.write_parquet(lookup.resolve_lookup(lookup.read_lookup_csv_rows(spark, lookup_csv)), wh.path("field_lookup"))
    for name, schema in tables.items():
        sinks.ensure_table(spark, wh.path(name), schema, replaced=name in REPLACED_TABLES)
    counts = reduce(DataFrame.unionByName, [
        sinks.read_current(spark, wh.path(name), schema=schema).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows") for name, schema in tables.items()])
    columns = spark.createDataFrame([(name, f.name, f.dataType.simpleString()) for name, schema in tables.items()
                                     for f in schema], "table_name string, column_name string, data_type string")
    return columns.join(counts, "table_name").select("table_name", "column_name", "data_type", "n_rows")
