"""Saved responses of the remote counting service.

Each row is one HTTP response for a run date, a facet (``group_by``) and an optional
filter. Only successful responses count, and of several for the same request the latest
one wins. The body is ``{meta: {count}, group_by: [{key, key_display_name, count}]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BODY_SCHEMA = StructType([
    StructField("meta", StructType([StructField("count", LongType())])),
    StructField("group_by", ArrayType(StructType([
        StructField("key", StringType()),
        StructField("key_display_name", StringType()),
        StructField("count", LongType()),
    ]))),
])

DOMAIN_FACET = "primary_topic.domain.id:include_unknown"
OA_FACET = "is_oa:include_unknown"
TYPE_FACET = "type:include_unknown"
FIELD_FACET = "primary_topic.field.id"


def kept_responses(responses: DataFrame) -> DataFrame:
    """Successful responses, the latest per (run_date, group_by, filter); a null filter is
    a value of its own; ties on fetch time go to the greatest request id."""
    latest = Window.partitionBy("run_date", "group_by", "filter").orderBy(
        F.col("fetched_at").desc(), F.col("request_id").desc())
    ok = responses.where(F.col("status") == 200)
    return ok.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1).drop("_v")


def parse_facet_responses(responses: DataFrame) -> DataFrame:
    """Long rows ``(run_date, group_by, filter, total, key, key_display_name, count)``.

    A kept body with an empty group list gives one row with null key, name and count.
    """
    body = F.from_json("body", BODY_SCHEMA)
    parsed = kept_responses(responses).select("run_date", "group_by", "filter", body.alias("b"))
    return parsed.select(
        "run_date", "group_by", "filter", F.col("b.meta.count").alias("total"),
        F.explode_outer("b.group_by").alias("g")).select(
        "run_date", "group_by", "filter", "total",
        F.col("g.key").alias("key"), F.col("g.key_display_name").alias("key_display_name"),
        F.col("g.count").alias("count"))
