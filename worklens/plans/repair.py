"""Repair of a run's landing: unreadable files are set aside, and the works that they held are
landed again from the corpus.

Nothing is deleted. The copies go to the quarantine table, the works to new files in the run's
folder, and last of all the ``set_aside`` table says which file versions no longer count. A
repair that stops in between leaves the bad files counting, so the next one finds them again;
what the first has landed is then no longer missing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, to_date_value
from worklens.operators import filters, sinks, versions
from worklens.plans import checks
from worklens.session import keep
from worklens.sources import landing

SET_ASIDE = "path string, modified_at timestamp"


def run_listing(wh, listing: DataFrame, ds) -> DataFrame:
    """The files of run ``ds`` that count: those of ``listing`` and those landed in the
    warehouse, but for versions set aside."""
    day = to_date_value(ds).isoformat()
    files = listing.where(F.col("path").contains(f"/works/{day}/"))
    folder = f"{wh.landing()}/{day}"
    if sinks.path_exists(wh.spark, folder):
        files = files.unionByName(landing.list_landed_files(wh.spark, folder).select(files.columns)).dropDuplicates(
            ["path", "modified_at"])
    if wh.has("set_aside"):
        aside = (wh.spark.read.schema(SET_ASIDE).parquet(wh.path("set_aside"))
                 .groupBy("path").agg(F.max("modified_at").alias("_aside")))
        files = (files.join(aside, "path", "left").where(F.col("_aside").isNull() | (F.col("modified_at") > F.col("_aside")))
                 .select(files.columns))
    return files


def repair_landing(wh, works: DataFrame, listing: DataFrame, ds, days: int = 7) -> DataFrame:
    """Repair the publication days ``ds-(days-1)..ds`` that have a bad live file or none.

    Returns one row per day: its ``bad_files``, ``works_kept`` (works in readable files
    before the repair) and ``works_added``. Days without fault stay as they are.
    """
    last = to_date_value(ds)
    first = last - dt.timedelta(days=days - 1)
    found = run_listing(wh, listing, ds)
    bad = checks.quarantine(wh, found, ds)
    files = landing.with_file_dates(landing.live_files(found)).withColumnRenamed("publication_date", "day")
    held = keep(landing.parse_works(files, "day").where(F.col("id").isNotNull()).select("day", "id").distinct())

    count = lambda df, day, name: df.groupBy(F.col(day).alias("day")).agg(F.count("*").alias(name))
    expected = wh.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    state = expected
    for counts in (count(files, "day", "files"), count(bad, "publication_date", "bad_files"), count(held, "day", "works_kept")):
        state = state.join(counts, "day", "left")
    state = keep(state.fillna(0))

    # One row per day at most, and a day without a file or with a bad one is faulty.
    faulty = F.broadcast(state.where((F.col("files") == 0) | (F.col("bad_files") > 0)).select("day"))
    corpus = filters.published_between(versions.corpus_as_of(works, ds), first, last)
    missing = keep(landing.select_work_fields(corpus)
                   .join(faulty.withColumnRenamed("day", "publication_date"), "publication_date", "left_semi")
                   .join(held.withColumnRenamed("day", "publication_date"), ["publication_date", "id"], "left_anti"))
    # A name of its own for each repair: it replaces no file.
    name = F.concat(F.lit(f"work_{last.isoformat()}_"), F.date_format("publication_date", "yyyy-MM-dd"),
                    F.lit(f"_repair-{uuid.uuid4().hex[:12]}.json"))
    sinks.write_json_arrays(missing.withColumn("_file", name), f"{wh.landing()}/{last.isoformat()}", "_file", "id")
    sinks.append_rows(bad.select("path", "modified_at"), wh.path("set_aside"))
    return (state.join(count(missing, "publication_date", "works_added"), "day", "left").fillna(0)
            .select(date_literal(ds).alias("run_date"), F.col("day").alias("publication_date"), "bad_files",
                    "works_kept", "works_added"))
