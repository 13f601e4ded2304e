"""Plan shape of the main jobs: no Python evaluation in the hot path, no cartesian or
nested-loop joins, filters and column pruning reaching the scans."""

from __future__ import annotations

import pytest

from worklens import jobs

PURE_JOBS = [
    "corpus_snapshot", "daily_domain_counts", "type_snapshot", "field_snapshot", "recent_field_counts",
    "field_shares", "summary_mart_rows", "type_mart_rows", "summary_digest", "domain_digest",
    "type_digest", "read_field_lookup", "field_lookup_gaps", "parse_facet_responses",
    "meta_main_from_responses", "meta_type_from_responses", "recent_works_flat", "highlights_rows",
    "title_phrases", "title_phrase_scores", "title_search", "top_referenced_ids", "most_referenced_rows",
    "corpus_reference_counts", "approx_top_referenced", "work_details_bulk", "work_cards",
    "random_work_card", "landing_lateness", "field_trends",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS)
def test_no_python_or_cartesian_operators(spark, tables_dir, job):
    text = plan_text(getattr(jobs, job)(spark, tables_dir))
    assert not [op for op in FORBIDDEN if op in text]


def test_corpus_scan_is_pruned_and_filtered(spark, tables_dir):
    text = plan_text(jobs.corpus_snapshot(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(updated_date), LessThan(updated_date," in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "referenced_works" not in scan and "authorships" not in scan and "domain:struct<display_name" in scan
    assert "WindowGroupLimit" in text


def test_run_file_filter_reaches_the_scan(spark, tables_dir):
    text = plan_text(jobs.highlights_rows(spark, tables_dir))
    assert "StringContains(path,/works/2026-12-28/)" in text
