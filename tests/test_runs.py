"""Scheduled runs: a second run changes nothing, and stopped backfills resume."""

from __future__ import annotations

import datetime as dt

import os

import pytest
from pyspark.sql import functions as F

from worklens import jobs
from worklens.plans import repair, runs
from worklens.plans.runs import Warehouse
from worklens.sources import landing


def table_rows(spark, root, name):
    return sorted(map(repr, (tuple(r) for r in Warehouse(spark, root).read(name).collect())))


def test_daily_run_twice_changes_nothing(spark, tables_dir, scratch):
    first = sorted(map(repr, map(tuple, jobs.daily_run_all(spark, tables_dir, warehouse=scratch).collect())))
    tables = ["meta_main", "meta_daily", "meta_type", "meta_field", "meta_3days_field", "highlight",
              "title_keyword", "ref_work", "recommendations", "main", "type"]
    before = {t: table_rows(spark, scratch, t) for t in tables}
    second = sorted(map(repr, map(tuple, jobs.daily_run_all(spark, tables_dir, warehouse=scratch).collect())))
    assert first == second
    assert {t: table_rows(spark, scratch, t) for t in tables} == before


@pytest.mark.parametrize("job", [jobs.daily_run_all, jobs.serving_refresh_run])
def test_runs_repair_unreadable_landing_files(spark, tables_dir, scratch, job):
    """Cuts the files of one publication day short, for this test only."""
    day = "2026-12-28"
    files = spark.read.parquet(f"{tables_dir}/batch_files.parquet")
    cut = F.col("path").contains(f"work_{day}_2026-12-24")
    assert not files.where(cut).isEmpty()
    files.withColumn("content", F.when(cut, F.lit('[{"id": "W')).otherwise(F.col("content"))).write.parquet(
        f"{scratch}/batch_files.parquet")
    for name in ("works", "field_domains"):
        os.symlink(f"{tables_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert dt.date(2026, 12, 28) in {r.execution_date for r in job(spark, scratch, warehouse=f"{scratch}/wh").collect()}
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.read("quarantine").count() > 0 and not wh.read("recommendations").isEmpty()
    listing = repair.run_listing(wh, spark.read.parquet(f"{scratch}/batch_files.parquet"), day)
    assert {r.status for r in landing.check_run_files(listing, day).collect()} <= {"ok", "missing"}


def test_highlight_backfill_resumes(spark, tables_dir, scratch):
    whole = os.path.join(scratch, "whole")
    parts = os.path.join(scratch, "parts")
    want = sorted(map(repr, map(tuple, jobs.highlights_backfill(
        spark, tables_dir, "2026-12-01", "2026-12-10", warehouse=whole).collect())))
    jobs.highlights_backfill(spark, tables_dir, "2026-12-01", "2026-12-04", warehouse=parts)
    done = {r[0] for r in spark.read.parquet(Warehouse(spark, parts).path("progress/highlight")).collect()}
    assert len(done) == 4
    got = sorted(map(repr, map(tuple, jobs.highlights_backfill(
        spark, tables_dir, "2026-12-01", "2026-12-10", warehouse=parts).collect())))
    assert got == want
    marks = spark.read.parquet(Warehouse(spark, parts).path("progress/highlight")).count()
    assert marks == 10


def test_history_backfill_resumes(spark, tables_dir, scratch):
    jobs.corpus_history(spark, tables_dir, "2026-12-01", "2026-12-05", warehouse=scratch)
    rows = jobs.corpus_history(spark, tables_dir, "2026-12-01", "2026-12-10", warehouse=scratch).collect()
    assert len(rows) == 10 and len({r.execution_date for r in rows}) == 10


def test_serving_waits_then_fails(spark, scratch):
    import pytest

    from worklens.plans import runs
    with pytest.raises(runs.UpstreamNotReady):
        runs.wait_for_upstream(Warehouse(spark, scratch), "2026-12-28", timeout_s=0.2, poll_s=0.1)


def test_strict_check_fails_on_unusable_files(spark, tables_dir, scratch):
    import pytest

    from worklens.sources.landing import BatchCheckError
    bad_run = sorted({r.run_date for r in jobs.quarantine_bad_files(spark, tables_dir, warehouse=scratch).collect()})[0]
    report = jobs.check_batch_files(spark, tables_dir, ds=bad_run, warehouse=scratch).collect()
    assert any(r.status in ("empty", "malformed") for r in report) and len(report) == 7
    with pytest.raises(BatchCheckError):
        jobs.check_batch_files(spark, tables_dir, ds=bad_run, strict=True, allow_missing=True, warehouse=scratch)
    quarantined = Warehouse(spark, scratch).read("quarantine")
    assert quarantined.where(quarantined.run_date == bad_run).count() >= 1


def test_warehouse_setup_creates_only_what_is_missing(spark, scratch):
    from worklens.operators import sinks
    from worklens.plans import setup
    typed = spark.createDataFrame([("a", "X"), (" b, c ", 'Y "z"'), ("a", "Z"), (None, "Q")], "field string, domain string")
    sinks.write_csv(typed.coalesce(1), f"{scratch}/typed.csv")
    wh = Warehouse(spark, f"{scratch}/wh")
    first = setup.set_up_warehouse(wh, f"{scratch}/typed.csv").collect()
    counts = {r["table_name"]: r["n_rows"] for r in first}
    assert len(counts) == 13 and {n for n, c in counts.items() if c} == {"field_lookup"}
    assert sorted(map(tuple, wh.read("field_lookup").collect())) == [(" b, c ", 'Y "z"'), ("a", "Z")]
    assert sorted(setup.set_up_warehouse(wh, f"{scratch}/typed.csv").collect()) == sorted(first)


def test_serving_needs_no_recent_fields(spark, tables_dir, scratch):
    """A run date without works of the last days has no rows in the table of recent fields."""
    from worklens.sources import lookup, tables
    wh = runs.Warehouse(spark, scratch)
    old = tables.read_works(spark, tables_dir).where("publication_date < DATE'2026-01-01'")
    runs.daily_statistics_run(wh, old, lookup.read_field_lookup(spark, tables_dir), "2026-12-28")
    assert wh.read("meta_3days_field").isEmpty()
    marks = spark.createDataFrame([(dt.date(2026, 12, 28),)], "execution_date date")
    marks.write.parquet(wh.path("progress/recommend"))
    runs.wait_for_upstream(wh, "2026-12-28", timeout_s=0)


def test_empty_tables_give_no_rows(spark, tables_dir, scratch):
    from worklens import jobs
    for name in ("works", "batch_files"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.upsert_work_versions, jobs.stream_batch_reference_counts, jobs.approx_top_referenced,
                jobs.citation_influence, jobs.related_works, jobs.title_search, jobs.fit_title_language_model,
                jobs.author_profiles, jobs.field_citation_flows, jobs.highlight_outcomes, jobs.predicted_domains):
        assert job(spark, scratch).isEmpty(), job.__name__
