"""What the landed files of all runs say about a work over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import safe_float
from worklens.sources import landing

# The fields that a version consists of, read leniently: a score may be given as text.
_RECORD = ("id variant, display_name string, doi string, fwci string, "
           "primary_topic struct<domain struct<display_name string>>, referenced_works array<string>")
VERSION_FIELDS = ["title", "doi", "fwci", "domain_name", "reference_count"]


def landed_records(listing: DataFrame) -> DataFrame:
    """(id, run_date, ``VERSION_FIELDS``): each work as each run landed it. If a run holds
    an id repeatedly, the last object of the file written last counts."""
    files = landing.with_file_dates(landing.live_files(listing))
    elements = (files.where(F.col("run_date").isNotNull())
                .select("run_date", "modified_at", "path",
                        F.posexplode(landing.objects_of(F.col("content"))).alias("position", "text")))
    work = F.col("work")
    score = safe_float(work["fwci"])
    records = elements.withColumn("work", F.from_json("text", _RECORD)).where(
        F.schema_of_variant(work["id"]) == "STRING").select(
        F.try_variant_get(work["id"], "$", "string").alias("id"), "run_date", "modified_at", "path", "position",
        work["display_name"].alias("title"), work["doi"].alias("doi"),
        F.when(F.abs(score) < float("inf"), score).alias("fwci"),
        work["primary_topic"]["domain"]["display_name"].alias("domain_name"),
        F.when(work["referenced_works"].isNull(), 0).otherwise(F.size(work["referenced_works"]))
        .cast("long").alias("reference_count"))
    last = Window.partitionBy("id", "run_date").orderBy(*[F.desc(c) for c in ("modified_at", "path", "position")])
    return (records.withColumn("_n", F.row_number().over(last)).where("_n = 1")
            .select("id", "run_date", *VERSION_FIELDS))


def record_history(records: DataFrame) -> DataFrame:
    """Runs in a row that landed a work unchanged, as one dated version."""
    by_run = Window.partitionBy("id").orderBy("run_date")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_run)) for c in VERSION_FIELDS])
    begins = F.when(F.lag("run_date").over(by_run).isNotNull() & same, 0).otherwise(1)
    numbered = records.withColumn("_begins", begins).withColumn("version", F.sum("_begins").over(by_run).cast("int"))
    return (numbered.groupBy("id", "version")
            .agg(F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.min_by(F.struct(*VERSION_FIELDS), "run_date").alias("_fields"))
            .select("id", "version", "first_run", "last_run", "_fields.*"))
