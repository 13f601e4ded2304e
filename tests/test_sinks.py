"""Write semantics of the stored tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from worklens.operators import sinks

D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)


def test_first_write_wins(spark, scratch):
    path = os.path.join(scratch, "hist")
    first = spark.createDataFrame([(D1, 1), (D1, 5)], "execution_date date, total bigint")
    sinks.insert_if_absent(spark, first, path, ["execution_date"])
    again = spark.createDataFrame([(D1, 2), (D2, 3)], "execution_date date, total bigint")
    sinks.insert_if_absent(spark, again, path, ["execution_date"])
    sinks.insert_if_absent(spark, again, path, ["execution_date"])
    got = [(r.execution_date, r.total) for r in spark.read.parquet(path).collect()]
    assert sorted(got) == [(D1, 1), (D2, 3)]


def test_replace_run_with_empty_input(spark, scratch):
    path = os.path.join(scratch, "runs")
    schema = "execution_date date, title string"
    sinks.replace_run(spark, spark.createDataFrame([(D1, "a"), (D1, "b")], schema), path, D1)
    sinks.replace_run(spark, spark.createDataFrame([(D2, "c")], schema), path, D2)
    sinks.replace_run(spark, spark.createDataFrame([(D1, "z")], schema), path, D1)
    rows = sorted((r.execution_date, r.title) for r in sinks.read_current(spark, path).collect())
    assert rows == [(D1, "z"), (D2, "c")]
    sinks.replace_run(spark, spark.createDataFrame([], schema), path, D1)
    rows = sorted((r.execution_date, r.title) for r in sinks.read_current(spark, path).collect())
    assert rows == [(D2, "c")]


def test_readers_see_the_old_rows_or_the_new_ones(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = lambda *names: spark.createDataFrame([(D1, n) for n in names], "execution_date date, title string")
    titles = lambda df: sorted(r.title for r in df.collect())
    sinks.full_refresh(rows("old", "older"), path)
    open_reader = sinks.read_current(spark, path)
    stops = rows("new").withColumn("title", F.when(F.col("title") != "new", "x").otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        sinks.full_refresh(stops, path)  # a writer that stops half-way
    assert titles(sinks.read_current(spark, path)) == ["old", "older"]
    # The table may be replaced by rows that are read from it.
    sinks.full_refresh(sinks.read_current(spark, path).where("title = 'old'"), path)
    assert titles(sinks.read_current(spark, path)) == ["old"] and titles(open_reader) == ["old", "older"]


def test_replace_several_runs(spark, scratch):
    path, days = os.path.join(scratch, "table"), [dt.date(2026, 12, d) for d in range(1, 14)]
    rows = lambda found: spark.createDataFrame(found, "execution_date date, title string")
    stored = lambda *of: sorted(map(tuple, sinks.read_current(spark, path, *of).collect()))
    sinks.replace_runs(spark, rows([]), path)
    assert stored() == []
    for n, day in enumerate(days):  # more than nine versions, whose order is that of their numbers
        sinks.replace_run(spark, rows([(D1, f"v{n}")]), path, D1)
    assert stored() == [(D1, "v12")]
    sinks.replace_runs(spark, rows([(D2, "b"), (days[5], "not asked for")]), path, [D1, D2])
    assert stored() == [(D2, "b")] == stored([D2]) and stored([D1]) == []
    sinks.replace_runs(spark, rows([(D1, "a"), (None, "without a date")]), path)
    assert {title for _, title in sinks.read_current(spark, path).collect()} == {"a", "without a date"}


def test_exports_refuse_existing_targets(spark, scratch):
    df = spark.createDataFrame([("a,b", 'say "hi"', None, 1)], "x string, y string, z string, n bigint")
    target = os.path.join(scratch, "csv")
    sinks.write_csv(df, target)
    with pytest.raises(Exception):
        sinks.write_csv(df, target)
    sinks.write_csv(df, target, replace=True)
    back = sinks.read_csv(spark, target, df.schema).first()
    assert (back.x, back.y, back.z, back.n) == ("a,b", 'say "hi"', None, 1)
    text = open([os.path.join(target, f) for f in os.listdir(target) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "x,y,z,n" and '"a,b","say ""hi"""' in text
    pq = os.path.join(scratch, "pq")
    sinks.write_parquet(df, pq)
    with pytest.raises(Exception):
        sinks.write_parquet(df.withColumn("n", F.lit(2)), pq)
    assert spark.read.parquet(pq).first().n == 1


def test_null_keys_are_written_once(spark, scratch):
    path = os.path.join(scratch, "nullkeys")
    rows = spark.createDataFrame([(D1, None, 1), (D1, "f", 2)], "execution_date date, field string, count bigint")
    sinks.insert_if_absent(spark, rows, path, ["execution_date", "field"])
    sinks.insert_if_absent(spark, rows, path, ["execution_date", "field"])
    assert spark.read.parquet(path).count() == 2


def test_csv_keeps_spaces_and_empty_text(spark, scratch):
    rows = [(" padded ", 1), ("", 2), (None, 3), ('a "b", c\nd', 4)]
    df = spark.createDataFrame(rows, "text string, n int")
    sinks.write_csv(df, f"{scratch}/out.csv")
    assert sorted(map(tuple, sinks.read_csv(spark, f"{scratch}/out.csv", df.schema).collect()), key=lambda r: r[1]) == rows
