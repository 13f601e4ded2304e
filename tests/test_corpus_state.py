"""Counts carried from run to run give the same statistics as the whole export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from worklens.functions.columns import end_of_day_utc
from worklens.plans import corpus_state, runs, statistics
from worklens.sources import lookup, tables


def results(corpus, names, ds):
    found = runs.statistics_rows(corpus, names, ds)
    return {name: sorted(map(repr, map(tuple, df.collect()))) for name, df in found.items()}


def test_runs_read_new_versions_only(spark, tables_dir, scratch):
    works, names = tables.read_works(spark, tables_dir), lookup.read_field_lookup(spark, tables_dir).cache()
    wh = runs.Warehouse(spark, scratch)
    whole = {ds: results(statistics.corpus_on(works, ds), names, ds) for ds in ("2026-12-10", "2026-12-20", "2026-12-28")}
    last = None
    for ds, want in whole.items():
        export = works
        if last:  # reading the type of an older version would stop the run
            seen = F.col("updated_date") < end_of_day_utc(last)
            export = works.withColumn("type", F.when(seen, F.raise_error(F.lit("read again"))).otherwise(F.col("type")))
        assert results(corpus_state.corpus_on(wh, export, ds), names, ds) == want
        last = ds
    again, earlier = "2026-12-28", "2026-12-20"
    assert results(corpus_state.corpus_on(wh, works, again), names, again) == whole[again]
    assert results(corpus_state.corpus_on(wh, works, earlier), names, earlier) == whole[earlier]


def test_late_versions_and_late_works(spark, scratch):
    topic = "struct<domain: struct<display_name: string>, field: struct<display_name: string>>"
    schema = ("id string, updated_date timestamp, created_date date, publication_date date, type string, "
              f"open_access struct<is_oa: boolean>, primary_topic {topic}")
    day = lambda d: dt.date(2026, 12, d)
    row = lambda i, d, created, kind: (i, dt.datetime(2026, 12, d, 12), day(created), day(d), kind, None, None)
    export = lambda *rows: spark.createDataFrame(rows, schema)
    total = lambda wh, rows, d: corpus_state.corpus_on(wh, export(*rows), day(d)).agg(
        F.coalesce(F.sum("works"), F.lit(0)), F.sort_array(F.collect_set("_type"))).first()
    rows = [row("W1", 1, 1, "book"), row("W2", 2, 6, "article")]  # W2 enters the corpus later
    wh = runs.Warehouse(spark, scratch)
    assert tuple(total(wh, rows, 3)) == (1, ["book"])
    assert tuple(total(wh, rows, 7)) == (2, ["article", "book"])
    rows += [row("W1", 8, 1, "review"), row("W3", 2, 2, "dataset")]  # W3 is older than the last run
    assert tuple(total(wh, rows, 9)) == (3, ["article", "dataset", "review"])
    assert tuple(total(runs.Warehouse(spark, f"{scratch}/empty"), [], 9)) == (0, [])
