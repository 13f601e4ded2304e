"""Streaming jobs: restarts from checkpoints, duplicates across micro-batches, late and
out-of-order versions, and retraction of replaced landing files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from worklens.operators import upsert
from worklens.streaming import jobs as streams

BOT_SCHEMA = "delivery_id string, received_at timestamp, retry_num int, payload string"


def at(day, hour=12):
    return dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)


def payload(user, value, ts="1796084688.024095"):
    # Made-up click payloads for the test.
    body = {"type": "block_actions", "channel": {"id": "C1", "name": "bot"}}
    if user is not None:
        body["user"] = {"id": "U1", "username": user, "team_id": "T1"}
    body["actions"] = [] if value == "<none>" else [{"action_id": "b", "value": value, "action_ts": ts}]
    return json.dumps(body, ensure_ascii=False)


def write_file(spark, rows, schema, folder, name):
    staged = os.path.join(folder, "_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, name))


BATCH_1 = [
    ("d1", at(1), None, payload("ana", "type")),
    ("d1", at(1), None, payload("ana", "type")),          # the same delivery logged twice
    ("d2", at(1), None, payload("Bö Ü", "")),             # empty answer kept, accents kept
    ("d3", at(1), None, payload("ana", "field")[:30]),    # truncated JSON
]
BATCH_2 = [
    ("d1", at(1), None, payload("ana", "type")),          # the copy again, in a later file
    ("d4", at(2), 1, payload("ana", "type")),             # a platform retry: its own delivery
    ("d5", at(2), None, payload(None, "random")),         # no user
    ("d6", at(2), None, payload("cy", "<none>")),         # no action
    ("d7", at(3, 1), None, payload("cy", "RANDOM", ts="bad")),  # late, unparseable click time
]


def test_click_log_restarts_without_loss_or_duplicates(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_file(spark, BATCH_1, BOT_SCHEMA, src, "a.parquet")
    table, bad, ck = (os.path.join(scratch, n) for n in ("sel", "bad", "ck"))

    def run():
        stream = streams.file_stream(spark, src, spark.createDataFrame([], BOT_SCHEMA).schema,
                                     max_files=1)
        streams.log_button_selections(stream, table, bad, ck)

    run()
    write_file(spark, BATCH_2, BOT_SCHEMA, src, "b.parquet")
    run()
    run()
    got = sorted((r.delivery_id, r.user_id, r.answer) for r in spark.read.parquet(table).collect())
    assert got == [("d1", "ana", "type"), ("d2", "Bö Ü", ""), ("d4", "ana", "type"), ("d7", "cy", "RANDOM")]
    problems = sorted((r.delivery_id, r.problem) for r in spark.read.parquet(bad).collect())
    assert problems == [("d3", "unparseable"), ("d5", "no user"), ("d6", "no action")]


def test_selection_counts_include_late_deliveries(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_file(spark, BATCH_1, BOT_SCHEMA, src, "a.parquet")
    table, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")

    def run():
        stream = streams.file_stream(spark, src, spark.createDataFrame([], BOT_SCHEMA).schema,
                                     max_files=1)
        streams.selection_counts_by_day(stream, table, ck)

    run()
    write_file(spark, BATCH_2, BOT_SCHEMA, src, "b.parquet")
    run()
    got = sorted((r.click_date.isoformat(), r.answer, r.selections, r.users)
                 for r in streams.read_selection_counts(spark, table).collect())
    click_day = dt.datetime.fromtimestamp(1796084688, dt.timezone.utc).date().isoformat()
    assert got == sorted([(click_day, "type", 2, 1), (click_day, "", 1, 1), ("2026-12-03", "RANDOM", 1, 1)])


WORK_SCHEMA = "id string, updated_date timestamp, fwci double"


def test_current_works_ignores_older_late_versions(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write_file(spark, [("W1", at(5), 2.0), ("W2", at(1), 1.0), ("W2", at(1), 1.0)], WORK_SCHEMA, src, "a.parquet")
    write_file(spark, [("W1", at(3), 9.0), ("W2", at(2), 3.0), ("W3", at(1), None)], WORK_SCHEMA, src, "b.parquet")
    table, ck = os.path.join(scratch, "cur"), os.path.join(scratch, "ck")
    stream = streams.file_stream(spark, src, spark.createDataFrame([], WORK_SCHEMA).schema, max_files=1)
    streams.stream_current_works(stream, table, ck)
    got = sorted((r.id, r.fwci) for r in upsert.read_merged(spark, table, "id", "updated_date").collect())
    assert got == [("W1", 2.0), ("W2", 3.0), ("W3", None)]


LISTING = "path string, modified_at timestamp, length bigint, content string"


def landing_row(run, pub, hour, refs):
    path = f"s3://landing.example/works/{run}/work_{run}_{pub}_000-0000.json"
    content = "" if refs is None else json.dumps([{"id": "https://w/W9", "referenced_works": r} for r in refs])
    return (path, at(int(run[-2:]), hour), len(content.encode()), content)


def test_reference_counts_retract_replaced_files(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    run = "2026-12-10"
    write_file(spark, [landing_row(run, "2026-12-09", 5, [["A", "A", "B"], None]),
                       landing_row(run, "2026-12-08", 5, [["C"]])], LISTING, src, "a.parquet")
    # The newer version of the first file replaces its counts; an older version of the
    # second file arrives late and must not replace it; a zero-length file adds nothing.
    write_file(spark, [landing_row(run, "2026-12-09", 9, [["B"], ["B", "C"]]),
                       landing_row(run, "2026-12-08", 1, [["Z"]]),
                       landing_row(run, "2026-12-07", 5, None)], LISTING, src, "b.parquet")
    files, counts, ck = (os.path.join(scratch, n) for n in ("files", "counts", "ck"))
    stream = streams.file_stream(spark, src, spark.createDataFrame([], LISTING).schema, max_files=1)
    streams.stream_batch_reference_counts(stream, files, counts, ck)
    got = sorted((r.run_date.isoformat(), r.cited_id, r.refs) for r in spark.read.parquet(counts).collect())
    assert got == [(run, "B", 2), (run, "C", 2)]


def test_increments_converge(spark, scratch):
    rows = [("W1", at(1), 1.0), ("W1", at(3), 2.0), ("W1", at(9), 5.0), ("W2", at(2), 1.0), ("W2", at(2), 1.0),
            ("W3", at(8), 4.0)]
    versions = spark.createDataFrame(rows, WORK_SCHEMA)
    cutoff = int(at(8).timestamp() * 1_000_000)
    day = 86_400_000_000
    table, progress = os.path.join(scratch, "t"), os.path.join(scratch, "p")
    assert upsert.merge_increments(spark, versions, table, progress, cutoff - 3 * day, day) >= 1
    upsert.merge_increments(spark, versions, table, progress, cutoff, day)
    upsert.merge_increments(spark, versions, table, progress, cutoff, day)
    upsert.merge_latest(versions.where(F.col("id") == "W1").where(F.col("updated_date") <= at(3)),
                        table, "id", "updated_date")
    got = sorted((r.id, r.fwci) for r in upsert.read_merged(spark, table, "id", "updated_date").collect())
    assert got == [("W1", 2.0), ("W2", 1.0), ("W3", 4.0)]


def test_versions_that_arrive_after_a_later_cutoff_are_merged(spark, scratch):
    table, progress = os.path.join(scratch, "t"), os.path.join(scratch, "p")
    cutoff = int(at(20).timestamp() * 1_000_000)
    early = [("W1", at(1), 1.0)]
    upsert.merge_increments(spark, spark.createDataFrame(early, WORK_SCHEMA), table, progress, cutoff)
    upsert.merge_increments(spark, spark.createDataFrame(early + [("W2", at(5), 2.0)], WORK_SCHEMA), table, progress, cutoff)
    upsert.compact(spark, table, f"{table}-compact", "id", "updated_date")
    for path in (table, f"{table}-compact"):
        assert {r.id for r in upsert.read_merged(spark, path, "id", "updated_date").collect()} == {"W1", "W2"}


def test_late_versions_older_than_the_newest_merged(spark, scratch):
    table, progress = f"{scratch}/t", f"{scratch}/p"
    cutoff = int(at(20).timestamp() * 1_000_000)
    rows = [("W1", at(10), 1.0), ("W2", at(12), 2.0)]
    late = rows + [("W1", at(5), 9.0), ("W1", at(11), 3.0), ("W3", at(4), 4.0)]
    for versions in (rows, late, late):
        upsert.merge_increments(spark, spark.createDataFrame(versions, WORK_SCHEMA), table, progress, cutoff)
    got = sorted((r.id, r.fwci) for r in upsert.read_merged(spark, table, "id", "updated_date").collect())
    assert got == [("W1", 3.0), ("W2", 2.0), ("W3", 4.0)]
    assert spark.read.parquet(table).count() == 4  # the third merge had nothing to add


def test_streams_read_tables_of_one_file_and_of_many(spark, tables_dir, scratch):
    from worklens import jobs
    for table in ("bot_actions", "batch_files"):
        spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.selection_counts_by_day, jobs.stream_batch_reference_counts):
        one, many = (sorted(map(tuple, job(spark, folder).collect()), key=str) for folder in (tables_dir, scratch))
        assert one and one == many


def test_click_times_in_other_units_fall_back_to_the_receipt(spark):
    from worklens.streaming import clicks
    rows = spark.createDataFrame([("1796083200.5", at(3)), ("1796083200500000", at(3)), ("x", at(3))], "ts string, at timestamp")
    days = [str(r[0]) for r in rows.select(clicks.click_date("ts", "at")).collect()]
    assert days[0] == "2026-12-01" and days[1] == days[2] == str(at(3).date())
