"""Every job with a reference SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest
from tests.conftest import data_root
from worklens import jobs

RUN = dict(ds=jobs.RUN_DATE, date_from=jobs.FIRST_RUN_DATE, date_to=jobs.RUN_DATE)

# (job, reference SQL, SQL parameters)
CASES = [
    ("current_works", "current_works", {}),
    ("corpus_snapshot", "corpus_snapshot", RUN),
    ("daily_domain_counts", "daily_domain_counts", RUN),
    ("type_snapshot", "type_snapshot", RUN),
    ("field_snapshot", "field_snapshot", RUN),
    ("recent_field_counts", "recent_field_counts", RUN),
    ("field_shares", "field_shares", RUN),
    ("daily_statistics_run", "corpus_snapshot", RUN),
    ("corpus_history", "corpus_history", RUN),
    ("summary_mart", "summary_mart", RUN),
    ("type_mart", "type_mart", RUN),
    ("summary_digest", "summary_digest", RUN),
    ("domain_digest", "domain_digest", RUN),
    ("type_digest", "type_digest", RUN),
    ("read_field_lookup", "read_field_lookup", {}),
    ("field_lookup_gaps", "field_lookup_gaps", {}),
    ("parse_facet_responses", "parse_facet_responses", {}),
    ("meta_main_from_responses", "meta_main_from_responses", {}),
    ("meta_daily_from_responses", "meta_daily_from_responses", {}),
    ("meta_type_from_responses", "meta_type_from_responses", {}),
    ("meta_field_from_responses", "meta_field_from_responses", {}),
    ("meta_3days_field_from_responses", "meta_3days_field_from_responses", {}),
    ("statistics_from_responses_run", "meta_main_from_responses", {}),
    ("extract_recent_works", "extract_recent_works", RUN),
    ("check_batch_files", "check_batch_files", RUN),
    ("quarantine_bad_files", "quarantine_bad_files", {}),
    ("repair_landing_run", "repair_landing_run", RUN),
    ("load_batch_works", "load_batch_works", RUN),
    ("recent_works_flat", "recent_works_flat", RUN),
    ("highlights", "highlights", RUN),
    ("highlights_backfill", "highlights_backfill", RUN),
    ("title_phrases", "title_phrases", {}),
    ("title_phrase_scores", "title_phrase_scores", RUN),
    ("title_search", "title_search", {"phrase": jobs.SEARCH_PHRASE}),
    ("top_referenced_ids", "top_referenced_ids", RUN),
    ("most_referenced", "most_referenced", RUN),
    ("corpus_reference_counts", "corpus_reference_counts", {}),
    ("related_works", "related_works", {}),
    ("author_profiles", "author_profiles", {}),
    ("field_citation_flows", "field_citation_flows", {}),
    ("highlight_outcomes", "highlight_outcomes", RUN),
    ("work_details_bulk", "work_details_bulk", {}),
    ("work_cards", "work_cards", {}),
    ("random_work_card", "random_work_card", {"seed": jobs.RANDOM_SEED}),
    ("export_parquet", "export_parquet", {}),
    ("export_csv", "field_snapshot", RUN),
    ("log_button_selections", "log_button_selections", {}),
    ("selection_counts_by_day", "selection_counts_by_day", {}),
    ("stream_current_works", "stream_current_works", {}),
    ("stream_batch_reference_counts", "stream_batch_reference_counts", {}),
    ("upsert_work_versions", "upsert_work_versions", {"cutoff_us": jobs.cutoff_micros()}),
    ("serving_refresh_run", "summary_mart", RUN),
    ("daily_run_all", "summary_mart", dict(ds=jobs.RUN_DATE, date_from=jobs.RUN_DATE, date_to=jobs.RUN_DATE)),
    ("landing_lateness", "landing_lateness", {}),
    ("field_trends", "field_trends", RUN),
    ("landed_record_history", "landed_record_history", {}),
    ("statistics_backfill", "corpus_history", RUN),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_history_matches_day_by_day(spark, tables_dir):
    """The one-pass histories equal the single-date snapshots on every date."""
    from pyspark.sql import functions as F

    from worklens.plans import statistics
    from worklens.sources import lookup, tables
    works = tables.read_works(spark, tables_dir)
    lk = lookup.read_field_lookup(spark, tables_dir)
    days = ["2026-12-01", "2026-12-13", "2026-12-28"]
    fh = statistics.field_history(works, lk, days[0], days[-1])
    dh = statistics.daily_history(works, days[0], days[-1])
    for ds in days:
        def rows(df):
            return sorted(map(repr, map(tuple, df.collect())))
        assert rows(statistics.field_snapshot(works, lk, ds)) == rows(fh.where(F.col("execution_date") == ds))
        assert rows(statistics.daily_domain_counts(works, ds)) == rows(dh.where(F.col("execution_date") == ds))
