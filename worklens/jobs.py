"""Job entry points: each takes a session and the folder holding the input tables
(``works``, ``batch_files``, ``field_domains``, ``facet_responses``, ``bot_actions``) and
returns the job's result as a DataFrame. Parameters default to the last run date of the
service's current run window; pass others as keyword arguments.

Jobs that store tables write them under a fresh folder inside the session's shared
checkpoint folder and return what reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.columns import date_literal, to_date_value
from worklens.operators import citations, domains, language, references, sinks, versions
from worklens.operators import phrases as ph
from worklens.plans import checks, insights, landed, recommend, repair, responses, runs, serving, statistics
from worklens.plans.cards import CARD_COLUMNS, random_work, work_card, work_details
from worklens.session import fresh_dir
from worklens.sources import facets as facet_source
from worklens.sources import landing, lookup, tables

# Defaults: the last run date of the current window and the window's first run date.
RUN_DATE = "2026-12-28"
FIRST_RUN_DATE = "2026-12-01"
RANDOM_SEED = "1"
SEARCH_PHRASE = "pathogen host"

CURRENT_COLUMNS = ["id", "doi", "display_name", "publication_date", "type", "language", "fwci",
                   "cited_by_count", "created_date", "updated_date"]


def _works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_works(spark, tables_dir)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup.read_field_lookup(spark, tables_dir)


def _run_objects(spark: SparkSession, tables_dir: str, ds) -> DataFrame:
    return landing.run_works(tables.read_batch_files(spark, tables_dir), ds)


# ---- corpus statistics -------------------------------------------------------------

def corpus_snapshot(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Totals of the corpus as it stood on ``ds``: all, per domain, unknown, open access."""
    return statistics.corpus_snapshot(_works(spark, tables_dir), ds)


def daily_domain_counts(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Works per publication day of the seven days ending ``ds``, zero-filled."""
    return statistics.daily_domain_counts(_works(spark, tables_dir), ds)


def type_snapshot(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Works of each of the 24 listed types on ``ds``."""
    return statistics.type_snapshot(_works(spark, tables_dir), ds)


def field_snapshot(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Works per field on ``ds`` with the field's domain from the lookup."""
    return statistics.field_snapshot(_works(spark, tables_dir), _lookup(spark, tables_dir), ds)


def recent_field_counts(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Works per field published in the four days ``ds-3..ds``."""
    return statistics.recent_field_counts(_works(spark, tables_dir), _lookup(spark, tables_dir), ds)


def field_shares(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """Each field's count on ``ds`` and its share of its domain's works."""
    return statistics.field_shares(field_snapshot(spark, tables_dir, ds))


def summary_mart_rows(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                      date_to=RUN_DATE) -> DataFrame:
    intervals = statistics.intervals_of(_works(spark, tables_dir))
    history = statistics.history_from(intervals, date_from, date_to)
    recent = statistics.recent_field_history_from(intervals, _lookup(spark, tables_dir), date_from, date_to)
    return serving.summary_mart(history, recent)


def type_mart_rows(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                   date_to=RUN_DATE) -> DataFrame:
    return serving.type_mart(statistics.type_history(_works(spark, tables_dir), date_from, date_to))


def summary_digest(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                   date_to=RUN_DATE) -> DataFrame:
    """The bot's summary answer: latest total, change and top recent field."""
    return serving.summary_digest(summary_mart_rows(spark, tables_dir, date_from, date_to))


def domain_digest(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                  date_to=RUN_DATE) -> DataFrame:
    """The bot's domain answer: the five latest domain counts, formatted."""
    return serving.domain_digest(summary_mart_rows(spark, tables_dir, date_from, date_to))


def type_digest(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                date_to=RUN_DATE) -> DataFrame:
    """The bot's type answer: nine latest type counts and their percentages."""
    return serving.type_digest(type_mart_rows(spark, tables_dir, date_from, date_to))


# ---- landing files and recommendations ---------------------------------------------

def recent_works_flat(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The narrow frame of run ``ds``'s landed works shared by the three branches."""
    flat = landing.flatten_run_works(_run_objects(spark, tables_dir, ds), ds)
    return flat.drop("referenced_works")


def highlights_rows(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    flat = landing.flatten_run_works(_run_objects(spark, tables_dir, ds), ds)
    return recommend.highlights(flat)


def title_phrase_scores(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                        stop_words=None) -> DataFrame:
    """TF-IDF score of every 2- and 3-word phrase of run ``ds``'s landed titles."""
    stop = ph.english_stop_words(spark) if stop_words is None else stop_words
    titles = _run_objects(spark, tables_dir, ds).select("path", "_pos", F.col("display_name").alias("title"))
    return ph.phrase_scores(titles, "title", stop)


def title_phrases(spark: SparkSession, tables_dir: str, stop_words=None) -> DataFrame:
    """Normalised title and phrases of every current work with a title."""
    stop = ph.english_stop_words(spark) if stop_words is None else stop_words
    current = versions.current_works(_works(spark, tables_dir).select("id", "updated_date",
                                                                      "display_name"))
    titled = current.where(F.col("display_name").isNotNull())
    return ph.with_phrases(titled, "display_name", stop).select("id", "norm_title", "phrases")


def title_search(spark: SparkSession, tables_dir: str, phrase=SEARCH_PHRASE) -> DataFrame:
    """Ten best-scored current works whose title holds every word of ``phrase``."""
    hits = runs.title_search(_works(spark, tables_dir))(phrase, 10)
    return hits.select(F.col("rank").cast("int"), "id", F.col("display_name").alias("title"),
                       "fwci", "doi", "publication_date")


def top_referenced_ids(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    """The ten ids run ``ds``'s works reference most, and whether each is a known work."""
    return recommend.top_referenced_ids(_run_objects(spark, tables_dir, ds), _works(spark, tables_dir))


def most_referenced_rows(spark: SparkSession, tables_dir: str, ds=RUN_DATE) -> DataFrame:
    return recommend.most_referenced(_run_objects(spark, tables_dir, ds), _works(spark, tables_dir), ds)


# ---- per-work records ---------------------------------------------------------------

def work_details_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cited-work detail record for every current work."""
    return work_details(versions.current_works(_works(spark, tables_dir)))


def work_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot's work card for every current work."""
    return work_card(versions.current_works(_works(spark, tables_dir)))


def random_work_card(spark: SparkSession, tables_dir: str, seed=RANDOM_SEED) -> DataFrame:
    """The card of a reproducible random current work chosen by ``seed``."""
    return work_card(random_work(_works(spark, tables_dir), seed)).select(*CARD_COLUMNS)


def read_field_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved field-to-domain lookup (last stored row wins)."""
    return _lookup(spark, tables_dir)




# ---- stored tables and scheduled runs ----------------------------------------------

def _warehouse(spark: SparkSession, warehouse: str | None) -> runs.Warehouse:
    return runs.Warehouse(spark, warehouse)


def current_works(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Collapse versions and copies into one current row per id and store the result as
    the current-works table (all columns); returns the stored rows."""
    wh = _warehouse(spark, warehouse)
    sinks.full_refresh(versions.current_works(_works(spark, tables_dir)), wh.path("current_works"))
    return wh.read("current_works").select(*CURRENT_COLUMNS)


def daily_statistics_run(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                         warehouse: str | None = None) -> DataFrame:
    """Add the five snapshots of ``ds`` to their history tables (new keys only)."""
    wh = _warehouse(spark, warehouse)
    return runs.daily_statistics_run(wh, _works(spark, tables_dir), _lookup(spark, tables_dir), ds)


def corpus_history(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE, date_to=RUN_DATE,
                   warehouse: str | None = None) -> DataFrame:
    """Backfill the corpus snapshot of every run date in a range into the main history."""
    wh = _warehouse(spark, warehouse)
    return runs.corpus_history_run(wh, _works(spark, tables_dir), date_from, date_to)


def summary_mart(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE, date_to=RUN_DATE,
                 warehouse: str | None = None) -> DataFrame:
    """Rebuild the bot's summary table for a range of run dates (full replacement)."""
    wh = _warehouse(spark, warehouse)
    sinks.full_refresh(summary_mart_rows(spark, tables_dir, date_from, date_to), wh.path("main"))
    return wh.read("main").select(*serving.SUMMARY_COLUMNS)


def type_mart(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE, date_to=RUN_DATE,
              warehouse: str | None = None) -> DataFrame:
    """Rebuild the bot's type table for a range of run dates (full replacement)."""
    wh = _warehouse(spark, warehouse)
    sinks.full_refresh(type_mart_rows(spark, tables_dir, date_from, date_to), wh.path("type"))
    return wh.read("type").select(*serving.TYPE_MART_COLUMNS)


def highlights(spark: SparkSession, tables_dir: str, ds=RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """Best-scored landed work per domain of run ``ds``, replacing the run's stored rows."""
    wh = _warehouse(spark, warehouse)
    sinks.replace_run(spark, highlights_rows(spark, tables_dir, ds), wh.path("highlight"), ds)
    return runs.stored_run(wh, "highlight", ds).select(*recommend.HIGHLIGHT_COLUMNS)


def highlights_backfill(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                        date_to=RUN_DATE, warehouse: str | None = None,
                        recompute: bool = False) -> DataFrame:
    """Compute and store the highlights of every run date in a range (resumable);
    ``recompute`` does finished runs again."""
    wh = _warehouse(spark, warehouse)
    return runs.highlights_backfill(wh, tables.read_batch_files(spark, tables_dir), date_from, date_to,
                                    recompute)


def _title_model(spark, tables_dir, wh):
    return runs.title_model(wh, _works(spark, tables_dir))


def fit_title_language_model(spark: SparkSession, tables_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Fit and store the title language model; returns the training titles per language
    and where the model is stored."""
    wh = _warehouse(spark, warehouse)
    runs.title_model(wh, _works(spark, tables_dir), refit=True)
    return (runs.title_counts(wh, _works(spark, tables_dir)).select("language", "titles")
            .withColumn("model_path", F.lit(runs.title_model_path(spark, _works(spark, tables_dir)))))


def title_language_confidence(spark: SparkSession, tables_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Predicted language and English confidence of every current work title."""
    wh = _warehouse(spark, warehouse)
    model = _title_model(spark, tables_dir, wh)
    current = versions.current_works(_works(spark, tables_dir).select("id", "updated_date", "display_name"))
    scored = language.language_confidence(model, current.select("id", "display_name"), "display_name")
    return scored.select("id", "language", "en_confidence")


def english_titles(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                   warehouse: str | None = None) -> DataFrame:
    """Landed works of run ``ds`` whose title is English with confidence >= 0.65."""
    wh = _warehouse(spark, warehouse)
    model = _title_model(spark, tables_dir, wh)
    return recommend.english_titles(_run_objects(spark, tables_dir, ds), model).select(
        "id", "title", "en_confidence")




def trending_phrases(spark: SparkSession, tables_dir: str, ds=RUN_DATE, stop_words=None,
                     warehouse: str | None = None) -> DataFrame:
    """The five best-scored unblocked phrases of run ``ds``'s English titles."""
    stop = ph.english_stop_words(spark) if stop_words is None else stop_words
    wh = _warehouse(spark, warehouse)
    titles = recommend.english_titles(_run_objects(spark, tables_dir, ds), _title_model(spark, tables_dir, wh))
    return recommend.trending_phrases(titles, ds, stop)


def keyword_recommendation(spark: SparkSession, tables_dir: str, ds=RUN_DATE, stop_words=None,
                           warehouse: str | None = None) -> DataFrame:
    """One trending phrase of run ``ds`` and one matching corpus work (seed-1 picks),
    replacing the run's stored keyword row."""
    wh = _warehouse(spark, warehouse)
    ranked = trending_phrases(spark, tables_dir, ds, stop_words, wh.root).checkpoint()
    row = recommend.keyword_recommendation(ranked, runs.title_search(_works(spark, tables_dir)), ds)
    sinks.replace_run(spark, row, wh.path("title_keyword"), ds)
    return runs.stored_run(wh, "title_keyword", ds).select(*recommend.KEYWORD_COLUMNS)


def most_referenced(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                    warehouse: str | None = None) -> DataFrame:
    """Up to three works most referenced by run ``ds``, with details; replaces the run's
    stored cited-work rows."""
    wh = _warehouse(spark, warehouse)
    sinks.replace_run(spark, most_referenced_rows(spark, tables_dir, ds), wh.path("ref_work"), ds)
    return runs.stored_run(wh, "ref_work", ds).select(*recommend.CITED_COLUMNS)


def recommendation_feed(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                        warehouse: str | None = None) -> DataFrame:
    """The day's feed from the highlight, keyword and cited-work branches, replacing the
    run's stored feed rows."""
    wh = _warehouse(spark, warehouse)
    highlights(spark, tables_dir, ds, wh.root)
    keyword_recommendation(spark, tables_dir, ds, warehouse=wh.root)
    most_referenced(spark, tables_dir, ds, wh.root)
    sinks.replace_run(spark, runs.stored_feed(wh, ds), wh.path("recommendations"), ds)
    return runs.stored_run(wh, "recommendations", ds).select(*recommend.FEED_COLUMNS)


def recommendation_digest(spark: SparkSession, tables_dir: str, run_dates=(RUN_DATE,),
                          warehouse: str | None = None) -> DataFrame:
    """The bot's recommendation answer from the latest stored feed."""
    wh = _warehouse(spark, warehouse)
    for ds in run_dates:
        recommendation_feed(spark, tables_dir, ds, wh.root)
    return serving.recommendation_digest(wh.read("recommendations").select(*recommend.FEED_COLUMNS))


def recommend_works_run(spark: SparkSession, tables_dir: str, ds=RUN_DATE, land: bool = True,
                        warehouse: str | None = None) -> DataFrame:
    """The daily recommendation job; ``land=True`` extracts the week's works from the corpus
    into the landing folder first, otherwise the stored landing listing is used."""
    wh = _warehouse(spark, warehouse)
    listing = None if land else tables.read_batch_files(spark, tables_dir)
    return runs.recommend_works_run(wh, _works(spark, tables_dir), listing, ds)


def serving_refresh_run(spark: SparkSession, tables_dir: str, ds=RUN_DATE, history_from=FIRST_RUN_DATE,
                        warehouse: str | None = None, timeout_s: float = 7200.0) -> DataFrame:
    """The serving job of ``ds`` after statistics runs for ``history_from..ds`` and the
    recommendation run of ``ds``, whose unreadable landing files are repaired first."""
    wh = _warehouse(spark, warehouse)
    works, lk = _works(spark, tables_dir), _lookup(spark, tables_dir)
    runs.statistics_backfill(wh, works, lk, history_from, ds)
    listing = tables.read_batch_files(spark, tables_dir)
    runs.repair_bad_days(wh, works, listing, ds)
    runs.recommend_works_run(wh, works, listing, ds)
    return runs.serving_refresh_run(wh, ds, timeout_s=timeout_s, poll_s=1.0).select(*serving.SUMMARY_COLUMNS)


def daily_run_all(spark: SparkSession, tables_dir: str, ds=RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """Statistics, recommendation and serving runs of ``ds``; returns the summary table."""
    wh = _warehouse(spark, warehouse)
    return runs.daily_run_all(wh, _works(spark, tables_dir), _lookup(spark, tables_dir),
                              tables.read_batch_files(spark, tables_dir), ds).select(*serving.SUMMARY_COLUMNS)


def extract_recent_works(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                         warehouse: str | None = None) -> DataFrame:
    """Land the week's works of run ``ds`` as JSON array files; returns the landed rows
    read back from the files."""
    wh = _warehouse(spark, warehouse)
    runs.extract_recent_works(wh, _works(spark, tables_dir), ds)
    day = to_date_value(ds).isoformat()
    landed = landing.read_landed_works(spark, f"{wh.landing()}/{day}")
    return landed.select(date_literal(ds).alias("run_date"), "id", "display_name", "doi",
                         "publication_date", "primary_topic", "referenced_works", "fwci")


def load_batch_works(spark: SparkSession, tables_dir: str, ds=RUN_DATE,
                     warehouse: str | None = None) -> DataFrame:
    """Typed rows of run ``ds``'s landed works, stored partitioned by run and publication
    date (the run's partition is replaced on a re-run)."""
    wh = _warehouse(spark, warehouse)
    rows = landing.typed_run_works(_run_objects(spark, tables_dir, ds), ds)
    day = to_date_value(ds).isoformat()
    (rows.drop("run_date").write.mode("overwrite").partitionBy("publication_date")
     .parquet(f"{wh.path('batch_works')}/run_date={day}"))
    # With the declared types, since a run without readable works has no files to read them from.
    stored = spark.read.schema(rows.schema).option("basePath", wh.path("batch_works")).parquet(
        f"{wh.path('batch_works')}/run_date={day}")
    return stored.select(*landing.TYPED_COLUMNS)


def check_batch_files(spark: SparkSession, tables_dir: str, ds=RUN_DATE, strict: bool = False,
                      allow_missing: bool = False, warehouse: str | None = None) -> DataFrame:
    """Status of every expected publication day of run ``ds``. Bad files are copied aside
    for inspection and the report is stored; then, with ``strict``, unusable days fail the job."""
    wh = _warehouse(spark, warehouse)
    listing = repair.run_listing(wh, tables.read_batch_files(spark, tables_dir), ds)
    report = landing.check_run_files(listing, ds)
    checks.quarantine(wh, listing, ds)
    sinks.replace_run(spark, report, wh.path("batch_checks"), ds, date_col="run_date")
    if strict:
        landing.require_usable(report.collect(), allow_missing=allow_missing)
    return report


def quarantine_bad_files(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Live landing files that cannot be read, with the reason; copies them aside."""
    bad = checks.quarantine(_warehouse(spark, warehouse), tables.read_batch_files(spark, tables_dir))
    return bad.select("path", "run_date", "publication_date", "length", "reason")


def repair_landing_run(spark: SparkSession, tables_dir: str, ds=RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """Set the unreadable files of run ``ds`` aside and land the works they held again from
    the corpus; per publication day, the bad files and the works kept and added."""
    return repair.repair_landing(_warehouse(spark, warehouse), _works(spark, tables_dir),
                                 tables.read_batch_files(spark, tables_dir), ds)


def corpus_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations of every id referenced by the current corpus, flagging unknown ids."""
    works = _works(spark, tables_dir)
    current = versions.current_works(works.select("id", "updated_date", "referenced_works"))
    return references.resolves_flag(references.citing_counts(current), works).select("cited_id", "refs", "citing_works", "resolves")


def approx_top_referenced(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Ids cited at least ``support`` of all references of the current corpus."""
    current = versions.current_works(_works(spark, tables_dir).select("id", "updated_date",
                                                                      "referenced_works"))
    return references.heavy_hitters(current, support)


def citation_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential every current work is: a citation from an influential work counts for
    more. The average is 1."""
    return citations.influence(_works(spark, tables_dir))


def related_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further reading: for every current work, the five works most often cited with it."""
    return citations.related_works(_works(spark, tables_dir))


def author_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who stands behind a recommended work: every author's works, citations, h-index, active
    years, main field and best-cited work."""
    return insights.author_profiles(_works(spark, tables_dir))


def field_citation_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which research fields build on which: citations between fields over the whole corpus."""
    return insights.field_citation_flows(_works(spark, tables_dir))


def highlight_outcomes(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE, date_to=RUN_DATE) -> DataFrame:
    """How well cited the highlights of past run dates are today, against the other works landed
    in their domain for the same run."""
    return insights.highlight_outcomes(_works(spark, tables_dir), tables.read_batch_files(spark, tables_dir),
                                       date_from, date_to)


def predicted_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely domain of every current work, so that works without a topic need not stay
    unknown."""
    return domains.predicted_domains(_works(spark, tables_dir))


def field_lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of current works the lookup misses or maps twice, and unused lookup names."""
    current = versions.current_works(_works(spark, tables_dir).select(
        "id", "updated_date", "primary_topic"))
    return checks.field_lookup_gaps(current, lookup.read_lookup_rows(spark, tables_dir))


def export_parquet(spark: SparkSession, tables_dir: str, replace: bool = False,
                   target: str | None = None) -> DataFrame:
    """Export the current works; an existing target fails unless ``replace``."""
    path = target or f"{fresh_dir(spark, 'export')}/current_works"
    sinks.write_parquet(versions.current_works(_works(spark, tables_dir)), path, replace)
    return spark.read.parquet(path).select("id", "updated_date", "publication_date")


def export_csv(spark: SparkSession, tables_dir: str, ds=RUN_DATE, replace: bool = False,
               target: str | None = None) -> DataFrame:
    """Export the field snapshot of ``ds`` as one CSV file with a header."""
    path = target or f"{fresh_dir(spark, 'export')}/field_snapshot"
    rows = field_snapshot(spark, tables_dir, ds)
    sinks.write_csv(rows, path, replace)
    return sinks.read_csv(spark, path, rows.schema)


# ---- saved facet responses -----------------------------------------------------------

def _parsed_responses(spark, tables_dir):
    return facet_source.parse_facet_responses(tables.read_facet_responses(spark, tables_dir))


def parse_facet_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of the kept successful facet responses."""
    return _parsed_responses(spark, tables_dir)


def meta_main_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated corpus row of each run date from its saved domain and open-access responses."""
    return responses.meta_main(_parsed_responses(spark, tables_dir))


def meta_daily_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and publication day domain counts from day-filtered responses."""
    return responses.meta_daily(_parsed_responses(spark, tables_dir))


def meta_type_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date type counts from the whole-corpus type response."""
    return responses.meta_type(_parsed_responses(spark, tables_dir))


def meta_field_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date field counts from the whole-corpus field response, with domains."""
    return responses.meta_field(_parsed_responses(spark, tables_dir), _lookup(spark, tables_dir))


def meta_3days_field_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date field counts from range-filtered field responses, with domains."""
    return responses.meta_recent_field(_parsed_responses(spark, tables_dir), _lookup(spark, tables_dir))


def statistics_from_responses_run(spark: SparkSession, tables_dir: str, run_dates=None,
                                  warehouse: str | None = None) -> DataFrame:
    """Store the five history tables from the saved responses of each run date (all run
    dates present by default), first write winning; returns the main history."""
    wh = _warehouse(spark, warehouse)
    return responses.store_from_responses(wh, _parsed_responses(spark, tables_dir),
                                          tables.read_facet_responses(spark, tables_dir),
                                          _lookup(spark, tables_dir), run_dates)


# ---- streams and incremental upserts -----------------------------------------------

CUTOFF = "2026-12-28T00:00:00+00:00"


def _stream_paths(wh: runs.Warehouse, name: str) -> tuple[str, str]:
    return wh.path(name), wh.path(f"checkpoints/{name}")


def log_button_selections(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream click payloads into the selections log (and the rest into quarantine)."""
    from worklens.streaming import jobs as streams
    wh = _warehouse(spark, warehouse)
    table, checkpoint = _stream_paths(wh, "selections")
    source = streams.file_stream(spark, tables.table_path(tables_dir, "bot_actions"),
                                 tables.read_bot_actions(spark, tables_dir).schema)
    streams.log_button_selections(source, table, wh.path("user_select_quarantine"), checkpoint)
    return spark.read.parquet(table).select("delivery_id", "received_at", "user_id", "answer")


def selection_counts_by_day(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream click payloads into per-day, per-answer selection counts."""
    from worklens.streaming import jobs as streams
    wh = _warehouse(spark, warehouse)
    table, checkpoint = _stream_paths(wh, "selection_counts")
    source = streams.file_stream(spark, tables.table_path(tables_dir, "bot_actions"),
                                 tables.read_bot_actions(spark, tables_dir).schema)
    streams.selection_counts_by_day(source, table, checkpoint)
    return streams.read_selection_counts(spark, table)


def stream_current_works(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream record versions into the current-works table with upserts by id."""
    from worklens.operators import upsert
    from worklens.streaming import jobs as streams
    wh = _warehouse(spark, warehouse)
    table, checkpoint = _stream_paths(wh, "current_works_stream")
    source = streams.file_stream(spark, tables.table_path(tables_dir, "works"), _works(spark, tables_dir).schema)
    streams.stream_current_works(source, table, checkpoint)
    return upsert.read_merged(spark, table, "id", "updated_date").select("id", "updated_date", "fwci", "cited_by_count")


def stream_batch_reference_counts(spark: SparkSession, tables_dir: str,
                                  warehouse: str | None = None) -> DataFrame:
    """Stream landing file versions into per-run reference counts over live files."""
    from worklens.streaming import jobs as streams
    wh = _warehouse(spark, warehouse)
    counts, checkpoint = _stream_paths(wh, "run_reference_counts")
    source = streams.file_stream(spark, tables.table_path(tables_dir, "batch_files"),
                                 tables.read_batch_files(spark, tables_dir).schema)
    streams.stream_batch_reference_counts(source, wh.path("landing_file_refs"), counts, checkpoint)
    return sinks.read_runs(spark, counts, "cited_id string, refs long, run_date date", "run_date").select(
        "run_date", "cited_id", "refs")


def cutoff_micros(cutoff=CUTOFF) -> int:
    """Microseconds since 1970 (UTC) of an ISO timestamp; a naive one is read as UTC."""
    import datetime as dt
    limit = dt.datetime.fromisoformat(str(cutoff))
    if limit.tzinfo is None:
        limit = limit.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (limit - epoch) // dt.timedelta(microseconds=1)


def upsert_work_versions(spark: SparkSession, tables_dir: str, cutoff=CUTOFF, step_days: float | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Merge work versions updated up to ``cutoff`` into the id-keyed table, in ranges of
    ``step_days`` (one range by default), resuming after the last recorded range."""
    from worklens.operators import upsert
    wh = _warehouse(spark, warehouse)
    cutoff_us = cutoff_micros(cutoff)
    step_us = None if step_days is None else int(step_days * 86_400_000_000)
    works = _works(spark, tables_dir)
    upsert.merge_increments(spark, works, wh.path("work_versions"), wh.path("progress/work_versions"),
                            cutoff_us, step_us)
    merged = (upsert.read_merged(spark, wh.path("work_versions"), "id", "updated_date")
              if wh.has("work_versions") else works.where("false"))
    return merged.select("id", "updated_date", "fwci", "cited_by_count", "display_name")


# ---- service health and trends --------------------------------------------------------

def landing_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works first landed per run date and how many were indexed late."""
    return checks.landing_lateness(tables.read_batch_files(spark, tables_dir))


def landed_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every landed work: how its score and record changed between runs."""
    return landed.record_history(landed.landed_records(tables.read_batch_files(spark, tables_dir)))


def field_trends(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE,
                 date_to=RUN_DATE) -> DataFrame:
    """Works per field on every run date of a range, with the change since the previous one."""
    rows = statistics.field_history(_works(spark, tables_dir), _lookup(spark, tables_dir), date_from, date_to)
    return serving.field_trends(rows, date_from, date_to)


def paged_extraction(spark: SparkSession, ds=RUN_DATE, warehouse: str | None = None,
                     **transport_options) -> DataFrame:
    """Pull the week's works of run ``ds`` from the paged works service into the landing
    folder (``transport="http", base_url=...`` or ``transport="recorded", pages_dir=...``)."""
    return runs.paged_extraction(_warehouse(spark, warehouse), ds, **transport_options)


def statistics_backfill(spark: SparkSession, tables_dir: str, date_from=FIRST_RUN_DATE, date_to=RUN_DATE,
                        warehouse: str | None = None) -> DataFrame:
    """Fill the five history tables for every run date of a range from one pass over the
    record versions (dates already stored keep their rows); returns the main history."""
    wh = _warehouse(spark, warehouse)
    return runs.statistics_backfill(wh, _works(spark, tables_dir), _lookup(spark, tables_dir),
                                    date_from, date_to).select(
        "execution_date", "total", "physical_sciences", "life_sciences", "health_sciences",
        "social_sciences", "unknown", "oa_true")
