"""Data checks: unreadable landing files and gaps in the field lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal
from worklens.operators import sinks
from worklens.sources import landing


BAD_FILE = ("run_date date, publication_date date, path string, modified_at timestamp, length long, "
            "reason string, content string")


def quarantine(wh, listing: DataFrame, ds=None) -> DataFrame:
    """Copy the content of the unreadable live files of ``listing`` aside, by path, for
    inspection (older versions of a path are not copied), and return the copies.

    They go to the warehouse's quarantine table. A check of all runs replaces the table; with
    ``ds``, ``listing`` holds this run's files and only its rows are replaced, also if no file is
    bad any more.
    """
    files = landing.with_file_check(landing.with_file_dates(landing.live_files(listing)))
    rows = files.where(F.col("reason").isNotNull())
    path = wh.path("quarantine")
    columns = ["run_date", "publication_date", "path", "modified_at", "length", "reason", "content"]
    if ds is None:
        sinks.replace_runs(wh.spark, rows.select(columns), path, date_col="run_date")
        return sinks.read_current(wh.spark, path, schema=BAD_FILE)
    sinks.replace_run(wh.spark, rows.withColumn("run_date", date_literal(ds)).select(columns), path, ds, "run_date")
    return sinks.read_current(wh.spark, path, [ds], BAD_FILE).where(F.col("run_date") == date_literal(ds))


def field_lookup_gaps(current: DataFrame, lookup_rows: DataFrame) -> DataFrame:
    """Names that are a problem for field labelling.

    'missing': a work field absent from the lookup; 'ambiguous': a lookup name with more
    than one domain; 'unused': a lookup name no work field equals. Names are exact text.
    """
    raw = F.col("primary_topic.field.display_name")
    work_fields = (current.where(raw.isNotNull()).groupBy(raw.alias("field"))
                   .agg(F.count("*").alias("n_works")))
    names = (lookup_rows.where(F.col("field").isNotNull()).groupBy("field")
             .agg(F.countDistinct("domain").alias("n_domains")))
    missing = (work_fields.join(names, "field", "left_anti")
               .select("field", F.lit("missing").alias("issue"), "n_works",
                       F.lit(0).cast("long").alias("n_domains")))
    ambiguous = (names.where(F.col("n_domains") > 1).join(work_fields, "field", "left")
                 .select("field", F.lit("ambiguous").alias("issue"),
                         F.coalesce("n_works", F.lit(0)).cast("long").alias("n_works"), "n_domains"))
    unused = (names.join(work_fields, "field", "left_anti")
              .select("field", F.lit("unused").alias("issue"), F.lit(0).cast("long").alias("n_works"),
                      "n_domains"))
    return missing.unionByName(ambiguous).unionByName(unused).select(
        "field", "issue", F.col("n_works").cast("long"), F.col("n_domains").cast("long"))


def landing_lateness(listing: DataFrame) -> DataFrame:
    """Per run date: works landed for the first time in that run, and how many of them
    were indexed late (first landed one or more days after their publication day). The
    first run is left out: what earlier runs had landed before it is not known.

    Every live readable file of every run is parsed; each work's first landing is the
    smallest (run date, publication date) it appears with, found by a map-side combined
    aggregation per id.
    """
    files = landing.live_files(listing).withColumn("_run", landing.run_folder_date("path"))
    objects = landing.parse_works(files, "_run").where(F.col("id").isNotNull())
    first = objects.groupBy("id").agg(F.min(F.struct("_run", "publication_date")).alias("f"))
    lag = F.datediff(F.col("f._run"), F.col("f.publication_date"))
    runs = (first.groupBy(F.col("f._run").alias("run_date"))
            .agg(F.count("*").alias("new_works"), F.count_if(lag >= 1).alias("late_works"),
                 F.max(lag).cast("int").alias("max_lag_days")))
    # One row per run date by now.
    number = F.row_number().over(Window.orderBy("run_date"))
    return runs.withColumn("_number", number).where("_number > 1").drop("_number")
