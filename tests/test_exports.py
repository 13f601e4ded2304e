"""Exports and landing writes through the jobs: refusal to overwrite, full replacement,
identical files on a re-run, and partition replacement."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest

from worklens import jobs


def digest(folder: str) -> dict[str, str]:
    out = {}
    for path in sorted(glob.glob(os.path.join(folder, "*.json"))):
        with open(path, "rb") as fh:
            out[os.path.basename(path)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_export_parquet_refuses_then_replaces(spark, tables_dir, scratch):
    target = os.path.join(scratch, "export")
    first = jobs.export_parquet(spark, tables_dir, target=target).count()
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        jobs.export_parquet(spark, tables_dir, target=target)
    assert sorted(os.listdir(target)) == before
    assert jobs.export_parquet(spark, tables_dir, replace=True, target=target).count() == first


def test_export_csv_round_trip(spark, tables_dir, scratch):
    target = os.path.join(scratch, "csv")
    got = sorted(map(repr, map(tuple, jobs.export_csv(spark, tables_dir, target=target).collect())))
    want = sorted(map(repr, map(tuple, jobs.field_snapshot(spark, tables_dir).collect())))
    assert got == want
    with pytest.raises(Exception):
        jobs.export_csv(spark, tables_dir, target=target)


def test_extraction_rerun_gives_same_files(spark, tables_dir, scratch):
    jobs.extract_recent_works(spark, tables_dir, warehouse=scratch)
    folder = os.path.join(scratch, "landing", "works", jobs.RUN_DATE)
    first = digest(folder)
    assert first and all(name.startswith(f"work_{jobs.RUN_DATE}_") for name in first)
    jobs.extract_recent_works(spark, tables_dir, warehouse=scratch)
    assert digest(folder) == first


def test_load_batch_works_replaces_its_run(spark, tables_dir, scratch):
    n = jobs.load_batch_works(spark, tables_dir, warehouse=scratch).count()
    assert jobs.load_batch_works(spark, tables_dir, warehouse=scratch).count() == n
    stored = spark.read.parquet(os.path.join(scratch, "batch_works"))
    assert stored.count() == n and set(stored.columns) >= {"run_date", "publication_date"}
