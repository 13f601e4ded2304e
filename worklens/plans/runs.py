"""The service's scheduled jobs as chains of stored-table writes.

- statistics run: five snapshots of a run date added to their history tables (first
  write of a key wins, so a re-run changes nothing);
- recommendation run: land the week's works, check the files, and replace the run's rows
  of the highlight, keyword and cited-work tables;
- serving run: once both have stored the run date, fully rebuild the summary and type
  tables and replace the day's feed.

Tables live under one warehouse folder (a folder shared by all executors).
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, to_date_value
from worklens.operators import filters, language, sinks, title_index, versions
from worklens.operators import phrases as ph
from worklens.plans import corpus_state, recommend, repair, serving, statistics
from worklens.session import fresh_dir, keep, shared_dir
from worklens.sources import landing

# History tables: name -> key columns.
HISTORY_KEYS = {
    "meta_main": ["execution_date"],
    "meta_daily": ["execution_date", "publication_date"],
    "meta_type": ["execution_date"],
    "meta_field": ["execution_date", "field"],
    "meta_3days_field": ["execution_date", "field"],
}


class Warehouse:
    """Folder layout of the stored tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or fresh_dir(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def landing(self) -> str:
        return f"{self.root}/landing/works"

    def has(self, name: str) -> bool:
        return bool(sinks.current_folders(self.spark, self.path(name)))

    def read(self, name: str, runs: list | None = None) -> DataFrame:
        return sinks.read_current(self.spark, self.path(name), runs)


# ---- statistics ----------------------------------------------------------------------

def store_histories(wh: Warehouse, rows: dict[str, DataFrame]) -> None:
    """Insert the new keys of each history table's rows."""
    for name, df in rows.items():
        sinks.insert_if_absent(wh.spark, df, wh.path(name), HISTORY_KEYS[name])


def mark_statistics(wh: Warehouse, run_dates: DataFrame) -> None:
    """Record run dates whose five tables are stored, of which some may have no rows."""
    sinks.insert_if_absent(wh.spark, run_dates.select("execution_date"), wh.path("progress/statistics"),
                           ["execution_date"])


def statistics_rows(corpus: DataFrame, lookup: DataFrame, ds) -> dict[str, DataFrame]:
    """The five tables' rows of ``ds`` from the narrow corpus on ``ds``."""
    return {
        "meta_main": statistics.snapshot_from(corpus, ds),
        "meta_daily": statistics.daily_from(corpus, ds),
        "meta_type": statistics.types_from(corpus, ds),
        "meta_field": statistics.fields_from(corpus, lookup, ds),
        "meta_3days_field": statistics.recent_fields_from(corpus, lookup, ds),
    }


def statistics_backfill_rows(intervals: DataFrame, lookup: DataFrame, date_from, date_to) -> dict[str, DataFrame]:
    """The five tables' rows for a range of run dates from the shared version intervals."""
    return {
        "meta_main": statistics.history_from(intervals, date_from, date_to),
        "meta_daily": statistics.daily_history_from(intervals, date_from, date_to),
        "meta_type": statistics.type_history_from(intervals, date_from, date_to),
        "meta_field": statistics.field_history_from(intervals, lookup, date_from, date_to),
        "meta_3days_field": statistics.recent_field_history_from(intervals, lookup, date_from, date_to),
    }


def _persisted(df: DataFrame) -> DataFrame:
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def daily_statistics_run(wh: Warehouse, works: DataFrame, lookup: DataFrame, ds) -> DataFrame:
    """Add the five snapshots of ``ds`` to their history tables; returns the main history.

    The corpus on ``ds`` comes from the counts of the last run and the versions updated since;
    it and the lookup are kept for the five aggregations.
    """
    corpus, lookup = _persisted(corpus_state.corpus_on(wh, works, ds)), _persisted(lookup)
    try:
        store_histories(wh, statistics_rows(corpus, lookup, ds))
        mark_statistics(wh, wh.spark.createDataFrame([(to_date_value(ds),)], "execution_date date"))
    finally:
        corpus.unpersist()
        lookup.unpersist()
    return wh.read("meta_main")


def statistics_backfill(wh: Warehouse, works: DataFrame, lookup: DataFrame, date_from, date_to) -> DataFrame:
    """Fill the five history tables for every run date of a range; dates already stored
    keep their rows, so a stopped backfill resumes with the missing ones. The version
    intervals are computed once for the five tables."""
    intervals, lookup = _persisted(statistics.intervals_of(works)), _persisted(lookup)
    try:
        store_histories(wh, statistics_backfill_rows(intervals, lookup, date_from, date_to))
        days = F.sequence(date_literal(date_from), date_literal(date_to))
        mark_statistics(wh, wh.spark.range(1).select(F.explode(days).alias("execution_date")))
    finally:
        intervals.unpersist()
        lookup.unpersist()
    return wh.read("meta_main")


def corpus_history_run(wh: Warehouse, works: DataFrame, date_from, date_to) -> DataFrame:
    """Backfill the main history for ``date_from..date_to``; stored dates are kept."""
    store_histories(wh, {"meta_main": statistics.corpus_history(works, date_from, date_to)})
    return wh.read("meta_main").where(
        F.col("execution_date").between(date_literal(date_from), date_literal(date_to)))


# ---- recommendations -----------------------------------------------------------------

def extract_recent_works(wh: Warehouse, works: DataFrame, ds, days: int = 7) -> DataFrame:
    """Land the seven extracted fields of every work published ``ds-6..ds`` in the corpus
    on ``ds``: one JSON array file per non-empty publication day in the run's folder.
    Returns the extracted rows."""
    first = to_date_value(ds) - _dt.timedelta(days=days - 1)
    corpus = versions.corpus_as_of(works, ds)
    rows = landing.select_work_fields(filters.published_between(corpus, first, ds))
    day = to_date_value(ds).isoformat()
    named = rows.withColumn("_file", F.concat(
        F.lit(f"work_{day}_"), F.date_format("publication_date", "yyyy-MM-dd"), F.lit("_000-0000.json")))
    sinks.write_json_arrays(named, f"{wh.landing()}/{day}", "_file", "id")
    return rows.select(date_literal(ds).alias("run_date"), *rows.columns)


def input_fingerprint(table: DataFrame) -> str:
    """Digest of the files of a stored table (path, size and modification time of each).
    Spark compares them where it reads them, without the table's columns."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = table.select(F.xxhash64(*file).alias("file")).distinct()
    return files.agg(F.concat_ws("-", F.count("*"), F.lower(F.hex(F.bit_xor("file"))))).first()[0]


def title_model_path(spark: SparkSession, works: DataFrame) -> str:
    """Where the title model fitted on this corpus export is stored (shared folder)."""
    return f"{shared_dir(spark)}/models/title_language-{input_fingerprint(works)}"


def title_counts(wh: Warehouse, works: DataFrame, afresh: bool = False) -> DataFrame:
    """What the labelled titles of all record versions add to the language model.

    The warehouse keeps the counts and the update time up to which versions are in them, so an
    export adds only the versions updated since; ``afresh`` counts all again, for instance
    after older versions have come in late.
    """
    table, time = wh.path("title_counts"), F.unix_micros("updated_date")
    stored = wh.read("title_counts") if wh.has("title_counts") and not afresh else None
    seen = stored.agg(F.max("until")).first()[0] if stored is not None else None
    until = works.agg(F.max(time)).first()[0]
    if until is None or (seen is not None and until <= seen):
        return language.add_up(stored) if stored is not None else language.language_counts(
            works.select(F.col("display_name").alias("text"), "language"))
    new = works.where(F.col("updated_date") <= F.timestamp_micros(F.lit(until)))
    if seen is not None:
        new = new.where(F.col("updated_date") > F.timestamp_micros(F.lit(seen)))
    titles = new.select("id", "updated_date", F.col("display_name").alias("text"), "language")
    counts = language.language_counts(titles.dropDuplicates(["id", "updated_date"]))
    if seen is not None:
        counts = language.add_up(stored.select(counts.columns).union(counts))
    sinks.full_refresh(counts.withColumn("until", F.lit(until)), table)
    return wh.read("title_counts").drop("until")


def title_model(wh: Warehouse, works: DataFrame, refit: bool = False):
    """The title language model for this corpus export; None without labelled titles.

    A model fitted on the same export (same files, sizes and times) is stored once in the
    shared folder and reused by later runs. For a new export, new titles are added to the
    warehouse's counts; ``refit`` counts and fits afresh.
    """
    spark = wh.spark
    path = title_model_path(spark, works)
    if not refit and sinks.path_exists(spark, path):
        return language.load_model(path)
    model = language.fit_from_counts(title_counts(wh, works, afresh=refit))
    if model is not None:
        language.save_model(model, path)
    return model


def title_search(works: DataFrame) -> Callable[[str | None, int], DataFrame]:
    """Search the titles of this corpus export for (phrase, number of hits). Their index is
    built once per export, in the shared folder."""
    spark = works.sparkSession
    folder = title_index.find_or_build(works, f"{shared_dir(spark)}/indexes/titles-{input_fingerprint(works)}")
    return lambda phrase, k=10: title_index.search(spark, folder, phrase, k)


def repair_bad_days(wh: Warehouse, works: DataFrame, listing: DataFrame, ds) -> None:
    """Repair the landing of run ``ds`` if it has unreadable files, with which the strict check
    of the recommendation run would stop. Days that only lack files do not call for it."""
    report = landing.check_run_files(repair.run_listing(wh, listing, ds), ds).collect()
    if any(row["status"] in ("empty", "malformed") for row in report):
        repair.repair_landing(wh, works, listing, ds)


def recommend_works_run(wh: Warehouse, works: DataFrame, listing: DataFrame | None, ds,
                        allow_missing: bool = True, stop_words=None) -> DataFrame:
    """The daily recommendation job.

    With ``listing=None`` the week's works are landed from ``works`` and the landed folder is
    listed; otherwise ``listing`` (path, modified_at, length, content) is used as landed.
    The run's files are checked strictly (missing days allowed by default), then the
    highlight, keyword and cited-work rows of ``ds`` are computed from the run's works and
    replace that run's stored rows. Returns the day's recommendation feed.
    """
    spark = wh.spark
    if listing is None:
        extract_recent_works(wh, works, ds)
        listing = landing.list_landed_files(spark, f"{wh.landing()}/{to_date_value(ds).isoformat()}")
    listing = repair.run_listing(wh, listing, ds)
    report = landing.check_run_files(listing, ds).collect()
    landing.require_usable(report, allow_missing=allow_missing)
    objects = landing.run_works(listing, ds).checkpoint()
    flat = landing.flatten_run_works(objects, ds)
    stop = ph.english_stop_words(spark) if stop_words is None else stop_words
    hl = recommend.highlights(flat)
    sinks.replace_run(spark, hl, wh.path("highlight"), ds)
    model = title_model(wh, works)
    titles = recommend.english_titles(objects, model)
    # At most five rows, read by the phrase pick and the search: materialise them once.
    ranked = recommend.trending_phrases(titles, ds, stop).checkpoint()
    kw = recommend.keyword_recommendation(ranked, title_search(works), ds)
    sinks.replace_run(spark, kw, wh.path("title_keyword"), ds)
    cited = recommend.most_referenced(objects, works, ds)
    sinks.replace_run(spark, cited, wh.path("ref_work"), ds)
    # Completion mark: the run's tables may legitimately hold no rows of ds.
    marks = spark.createDataFrame([(to_date_value(ds),)], "execution_date date")
    sinks.insert_if_absent(spark, marks, wh.path("progress/recommend"), ["execution_date"])
    return stored_feed(wh, ds)


def stored_run(wh: Warehouse, name: str, ds) -> DataFrame:
    """The stored rows of run date ``ds`` of a run table."""
    return filters.for_run(wh.read(name, [ds]), ds)


def stored_feed(wh: Warehouse, ds) -> DataFrame:
    """The day's feed built from the stored highlight, keyword and cited-work rows."""
    return recommend.recommendation_feed(stored_run(wh, "highlight", ds),
                                         stored_run(wh, "title_keyword", ds),
                                         stored_run(wh, "ref_work", ds), ds)


# ---- serving -------------------------------------------------------------------------

class UpstreamNotReady(TimeoutError):
    """Raised when the statistics or recommendation rows of a run date never appear."""


def _has_run(wh: Warehouse, name: str, ds) -> bool:
    if not wh.has(name):
        return False
    return not wh.read(name, [ds]).where(F.col("execution_date") == date_literal(ds)).isEmpty()


def wait_for_upstream(wh: Warehouse, ds, timeout_s: float = 7200.0, poll_s: float = 60.0) -> None:
    """Wait until the statistics and the recommendations of ``ds`` are stored.

    The statistics are once their run has left its completion mark, or the last of their
    tables has rows; that table may have none for a run date without recent works. The recommendations are once
    their run has left its completion mark, or when jobs for single branches have stored
    rows in all three tables."""
    deadline = time.monotonic() + timeout_s
    while True:
        missing = [] if _has_run(wh, "meta_main", ds) else ["meta_main"]
        if not _has_run(wh, "progress/statistics", ds) and not _has_run(wh, list(HISTORY_KEYS)[-1], ds):
            missing.append(list(HISTORY_KEYS)[-1])
        if not _has_run(wh, "progress/recommend", ds):
            missing += [n for n in ("highlight", "title_keyword", "ref_work") if not _has_run(wh, n, ds)]
        if not missing:
            return
        if time.monotonic() >= deadline:
            raise UpstreamNotReady(f"no rows of {ds} in {', '.join(missing)}")
        time.sleep(poll_s)


def serving_refresh_run(wh: Warehouse, ds, timeout_s: float = 7200.0, poll_s: float = 60.0) -> DataFrame:
    """Rebuild the summary and type tables from the histories and replace the day's feed."""
    wait_for_upstream(wh, ds, timeout_s, poll_s)
    spark = wh.spark
    summary = serving.summary_mart(wh.read("meta_main"), wh.read("meta_3days_field"))
    sinks.full_refresh(summary, wh.path("main"))
    types = serving.type_mart(wh.read("meta_type"))
    sinks.full_refresh(types, wh.path("type"))
    sinks.replace_run(spark, stored_feed(wh, ds), wh.path("recommendations"), ds)
    return wh.read("main")


def daily_run_all(wh: Warehouse, works: DataFrame, lookup: DataFrame, listing: DataFrame | None, ds,
                  timeout_s: float = 7200.0) -> DataFrame:
    """Statistics, recommendation and serving runs of ``ds`` in order; each step is
    idempotent, so the chain can be re-run or resumed after a stop."""
    daily_statistics_run(wh, works, lookup, ds)
    if listing is not None:
        repair_bad_days(wh, works, listing, ds)
    recommend_works_run(wh, works, listing, ds)
    return serving_refresh_run(wh, ds, timeout_s=timeout_s, poll_s=1.0)


# ---- highlight backfill --------------------------------------------------------------

# Run dates that a backfill writes and records at a time.
BACKFILL_RUNS = 7


def highlights_backfill(wh: Warehouse, listing: DataFrame, date_from, date_to,
                        recompute: bool = False) -> DataFrame:
    """Compute the highlights of every run date ``date_from..date_to`` and replace each
    run's stored rows. Runs are recorded as they are written, a few at a time, so a stopped
    backfill resumes with the others; ``recompute`` does recorded runs again, for instance
    after their files were repaired. Returns the stored rows of the range."""
    spark = wh.spark
    lo, hi = to_date_value(date_from), to_date_value(date_to)
    done_path = wh.path("progress/highlight")
    done = set()
    if wh.has("progress/highlight") and not recompute:
        done = {r[0] for r in spark.read.parquet(done_path).collect()}
    todo = [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    todo = [d for d in todo if d not in done]
    if todo:  # one read of the listing; what is kept has a few rows for each run
        run_date = landing.run_folder_date("path")
        files = landing.live_files(listing.where(run_date.isin(todo))).withColumn("_run", run_date)
        flat = landing.flatten_run_works(landing.parse_works(files, "_run"), run_col="_run")
        found = keep(recommend.highlights_by_run(flat))
    for some in [todo[i:i + BACKFILL_RUNS] for i in range(0, len(todo), BACKFILL_RUNS)]:
        sinks.replace_runs(spark, found, wh.path("highlight"), some)
        marks = spark.createDataFrame([(d,) for d in some], "execution_date date")
        sinks.append_rows(marks, done_path)
    return (wh.read("highlight").where(F.col("execution_date").between(date_literal(lo), date_literal(hi)))
            .select(*recommend.HIGHLIGHT_COLUMNS))


def paged_extraction(wh: Warehouse, ds, days: int = 7, **transport_options) -> DataFrame:
    """Pull the works of publication days ``ds-(days-1)..ds`` from the paged service and
    land one JSON array file per non-empty day in the run's folder. Returns the landed rows
    read back from the files."""
    from worklens.sources.paged import read_paged_works
    day = to_date_value(ds)
    wanted = [day - _dt.timedelta(days=i) for i in range(days - 1, -1, -1)]
    rows = read_paged_works(wh.spark, [d.isoformat() for d in wanted], **transport_options)
    stamp = day.isoformat()
    named = rows.withColumn("_file", F.concat(
        F.lit(f"work_{stamp}_"), F.date_format("publication_date", "yyyy-MM-dd"), F.lit("_000-0000.json")))
    folder = f"{wh.landing()}/{stamp}"
    sinks.write_json_arrays(named, folder, "_file", "id")
    landed = landing.read_landed_works(wh.spark, folder)
    return landed.select(date_literal(ds).alias("run_date"), *landed.columns)
