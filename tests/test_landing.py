"""Landing files: validation of live versions, typed reading and the JSON array writer."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F
from worklens.operators import sinks
from worklens.sources import landing

RUN = "2026-12-10"


def path(pub, page="0000"):
    return f"s3://landing.example/works/{RUN}/work_{RUN}_{pub}_000-{page}.json"


def work(i, refs=None, topic=True):
    pt = {"id": "https://t/T1", "display_name": "T", "subfield": {"id": "s", "display_name": "S"},
          "field": {"id": "f", "display_name": "F"},
          "domain": {"id": "https://works.example/domains/2", "display_name": "Social Sciences"}}
    return {"id": f"https://works.example/W{i}", "display_name": f"Title {i}", "doi": None,
            "publication_date": "2026-12-08", "primary_topic": pt if topic else None,
            "referenced_works": refs, "fwci": 1.5, "unknown_key": 7}


def listing(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2026, 12, 11, h, tzinfo=dt.timezone.utc), len(c.encode()), c) for p, h, c in rows],
        "path string, modified_at timestamp, length bigint, content string")


def test_day_status_and_counts(spark):
    good = json.dumps([work(1, ["A", "A", "B"]), work(1, ["A", "A", "B"])])
    rows = [
        (path("2026-12-04"), 1, good),                   # ok, holds a repeated object
        (path("2026-12-05"), 1, ""),                     # zero bytes
        (path("2026-12-06"), 1, good[:40]),              # truncated
        (path("2026-12-07"), 1, "[]"),                   # valid and empty
        (path("2026-12-08"), 1, good[:40]),              # an older version, cut short
        (path("2026-12-08"), 2, good),                   # the live version
        (path("2026-12-09"), 1, json.dumps({"a": 1})),   # an object, not an array
    ]
    report = {r.publication_date.isoformat(): (r.files, r.status, r.n_works)
              for r in landing.check_run_files(listing(spark, rows), RUN).collect()}
    assert report == {
        "2026-12-04": (1, "ok", 2), "2026-12-05": (1, "empty", 0), "2026-12-06": (1, "malformed", 0),
        "2026-12-07": (1, "ok", 0), "2026-12-08": (1, "ok", 2), "2026-12-09": (1, "malformed", 0),
        "2026-12-10": (0, "missing", 0)}
    with pytest.raises(landing.BatchCheckError):
        landing.require_usable(list(landing.check_run_files(listing(spark, rows), RUN).collect()))


def test_run_works_keep_repeats_and_skip_bad(spark):
    good = json.dumps([work(1, ["A", "A", "B"]), work(1, ["A", "A", "B"]), work(2, None, topic=False)])
    rows = [(path("2026-12-04"), 1, good), (path("2026-12-05"), 1, ""), (path("2026-12-06"), 1, good[:50])]
    objects = landing.run_works(listing(spark, rows), RUN)
    flat = landing.flatten_run_works(objects, RUN).collect()
    assert len(flat) == 3
    no_topic = [r for r in flat if r.work_id == "W2"][0]
    assert (no_topic.domain_id, no_topic.domain_name, no_topic.n_refs) == ("None", "", None)
    assert {r.domain_id for r in flat if r.work_id == "W1"} == {"2"}


def test_json_array_writer_round_trip(spark, scratch):
    rows = [(f"work_{RUN}_2026-12-0{d}_000-0000.json", f"W{d}{i}", "naïve ✓ text" if i else None, i * 0.5)
            for d in (4, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "_file string, id string, display_name string, fwci double")
    folder = os.path.join(scratch, "works", RUN)
    written = sinks.write_json_arrays(df, folder, "_file", "id")
    assert written == [f"work_{RUN}_2026-12-04_000-0000.json", f"work_{RUN}_2026-12-05_000-0000.json"]
    for name in written:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            data = json.load(fh)
        assert [o["id"] for o in data] == sorted(o["id"] for o in data)
        assert data[0]["display_name"] is None and data[1]["display_name"] == "naïve ✓ text"
    sinks.write_json_arrays(df.where("id like 'W4%'"), folder, "_file", "id")
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == written
    listed = landing.list_landed_files(spark, folder)
    report = landing.check_run_files(listed.withColumn("path", listed.path), RUN).collect()
    assert {r.status for r in report if r.files} == {"ok"}


def test_quarantine_copies_live_versions_only(spark, scratch):
    from worklens.plans import checks
    from worklens.plans.runs import Warehouse
    good = json.dumps([work(1)])
    rows = [(path("2026-12-08"), 1, good), (path("2026-12-08"), 2, good[:20]),   # live version cut short
            (path("2026-12-09"), 1, ""), (path("2026-12-09"), 3, good)]           # repaired later
    wh = Warehouse(spark, scratch)
    checks.quarantine(wh, listing(spark, rows))
    got = [(r.path, r.length, r.reason) for r in wh.read("quarantine").collect()]
    assert got == [(path("2026-12-08"), 20, "malformed")]


def test_a_file_is_one_array_and_its_objects_are_works(spark):
    run = "s3://landing.example/works/2026-12-28/work_2026-12-28_2026-12-28_000-"
    work = '{"id": "W%d", "fwci": 1.5, "publication_date": "2026-12-28"}'
    contents = [f"[{work % 1}, 5, null, [1], {work % 2}]", f"[{work % 3}][{work % 4}]", f"[{work % 5}", "[]", " [ ]\n", "5", "{}",
                f'[{work % 6}],"x":[{work % 7}]', f'[{work % 6}],"elements":[{work % 7}]', f'[{work % 8}],"end":1,"x":[]',
                f"[{work % 9}]}} and [more]", "[{'id': 'W10'}]", '[{"id": "W11", "fwci": NaN}]',
                '["{x", "{}", {"id": "W12", "display_name": "{a} \\"{b"}]', '[{"id": "W13", "id": "W14"}]']
    files = spark.createDataFrame([(f"{run}{i:04}.json", c, len(c)) for i, c in enumerate(contents)],
                                  "path string, content string, length long").withColumn("modified_at", F.lit("2026-12-28").cast("timestamp"))
    checked = landing.with_file_check(files).orderBy("path").collect()
    assert [(r["reason"], r["n_works"]) for r in checked] == [
        (None, 2), ("malformed", None), ("malformed", None), (None, 0), (None, 0), *[("malformed", None)] * 8, (None, 1), (None, 1)]
    assert sorted((r["id"], r["fwci"]) for r in landing.run_works(files, "2026-12-28").collect()) == [
        ("W1", 1.5), ("W12", None), ("W14", None), ("W2", 1.5)]


def test_runs_without_readable_works_have_no_rows(spark, tables_dir):
    from worklens import jobs
    assert jobs.load_batch_works(spark, tables_dir, ds="2020-01-01").isEmpty()
    assert jobs.highlights_backfill(spark, tables_dir, "2020-01-01", "2020-01-02").isEmpty()


def test_versions_of_a_landed_record(spark):
    from worklens.plans import landed
    run = lambda day, page, *works: (f"s3://landing.example/works/2026-12-{day}/work_2026-12-{day}_2026-12-01_000-{page:04}.json",
                                     "[" + ",".join(works) + "]")
    work = lambda fwci, refs="null": f'{{"id": "W1", "fwci": {fwci}, "referenced_works": {refs}}}'
    rows = [run("02", 0, work("1.5")), run("03", 0, work('"1.5"', "[]"), '{"id": 5}'), run("05", 0, work("9")),
            run("05", 1, work("8"), work("2")), run("06", 0, work('"high"'))]
    files = spark.createDataFrame([(*r, len(r[1])) for r in rows], "path string, content string, length long").withColumn(
        "modified_at", F.lit("2026-12-28").cast("timestamp"))
    got = landed.record_history(landed.landed_records(files)).orderBy("version").collect()
    assert [(r["id"], r["version"], r["first_run"].day, r["last_run"].day, r["fwci"]) for r in got] == [
        ("W1", 1, 2, 3, 1.5), ("W1", 2, 5, 5, 2.0), ("W1", 3, 6, 6, None)]


def test_content_is_read_for_live_files_only(spark, scratch):
    rows = [(path(f"2026-12-0{d}"), h, json.dumps([work(d)])) for d in (4, 5) for h in (1, 2)]
    listing(spark, rows + rows[-1:]).write.parquet(f"{scratch}/files")  # a copy of a live version counts once
    files = landing.files_of_run(spark.read.parquet(f"{scratch}/files"), RUN)
    assert sorted((r.path, r.modified_at.hour) for r in files.collect()) == [(rows[1][0], 2), (rows[3][0], 2)]
    listing(spark, rows).write.parquet(f"{scratch}/without-copies")
    once = landing.files_of_run(spark.read.parquet(f"{scratch}/without-copies"), RUN)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(path" not in plan


def corpus(spark, ids):
    topic = "struct<id string, display_name string, subfield struct<id string, display_name string>, " \
            "field struct<id string, display_name string>, domain struct<id string, display_name string>>"
    rows = [(f"https://works.example/W{i}", f"Title {i}", None, dt.date(2026, 12, day), None, [], 1.0,
             dt.date(2026, 12, 1), dt.datetime(2026, 12, 2)) for i, day in ids]
    return spark.createDataFrame(rows, f"id string, display_name string, doi string, publication_date date, primary_topic {topic}, "
                                       "referenced_works array<string>, fwci double, created_date date, updated_date timestamp")


@pytest.mark.parametrize("stop_at", [None, "write_json_arrays", "append_rows"])
def test_repair_lands_what_is_missing_and_can_stop_anywhere(spark, scratch, monkeypatch, stop_at):
    from worklens.plans import repair
    from worklens.plans.runs import Warehouse
    works = corpus(spark, [(1, 4), (2, 4), (3, 5), (4, 5), (5, 6), (6, 8)])
    rows = [(path("2026-12-04"), 1, json.dumps([work(1)])),                      # without fault, though W2 is not in it
            (path("2026-12-05"), 1, json.dumps([work(3), work(9)])),
            (path("2026-12-05", "0001"), 1, json.dumps([work(3)])), (path("2026-12-05", "0001"), 2, "[{"),
            (path("2026-12-06"), 1, ""), (path("2026-12-06", "0001"), 1, "[")]   # nothing readable
    files, wh = listing(spark, rows), Warehouse(spark, scratch)
    run = lambda: {r.publication_date.day: tuple(r)[2:] for r in repair.repair_landing(wh, works, files, RUN).collect()}
    want = {4: (0, 1, 0), 5: (1, 2, 1), 6: (2, 0, 1), 7: (0, 0, 0), 8: (0, 0, 1), 9: (0, 0, 0), 10: (0, 0, 0)}
    if stop_at:
        with monkeypatch.context() as stopped:
            def stop(*_):
                raise RuntimeError("stopped")
            stopped.setattr(sinks, stop_at, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                run()
        run()
    else:
        assert run() == want
    again = run()
    assert all(bad == added == 0 for bad, _, added in again.values())
    now = repair.run_listing(wh, files, RUN)
    assert {r.publication_date.day: r.status for r in landing.check_run_files(now, RUN).collect()} == {
        4: "ok", 5: "ok", 6: "ok", 7: "missing", 8: "ok", 9: "missing", 10: "missing"}
    held = sorted(r.id.rpartition("/")[2] for r in landing.run_works(now, RUN).collect())
    assert held == ["W1", "W3", "W4", "W5", "W6", "W9"]
