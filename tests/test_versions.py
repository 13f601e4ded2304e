"""Record versions: current rows, the corpus on a date and one-pass histories,
checked against a brute-force loop over dates on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from worklens.operators import versions
from worklens.plans import statistics

SCHEMA = ("id string, updated_date timestamp, created_date date, publication_date date, "
          "primary_topic struct<domain:struct<id:string,display_name:string>,"
          "field:struct<id:string,display_name:string>>, open_access struct<is_oa:boolean>, type string")


def ts(day, hour=12):
    return dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)


def topic(name):
    return None if name is None else ((f"https://d/{name}", name), ("https://f/1", "Energy"))


# Odd rows: a copy, two versions on one day, a work created after it was updated,
# a version after the range and a work whose topic disappears in a later version.
ROWS = [
    ("W1", ts(1), dt.date(2026, 12, 1), dt.date(2026, 12, 1), topic("Life Sciences"), (True,), "article"),
    ("W1", ts(1), dt.date(2026, 12, 1), dt.date(2026, 12, 1), topic("Life Sciences"), (True,), "article"),
    ("W1", ts(4), dt.date(2026, 12, 1), dt.date(2026, 12, 1), None, (None,), "book-chapter"),
    ("W2", ts(2, 1), dt.date(2026, 12, 2), dt.date(2026, 12, 2), topic("Social Sciences"), None, "made-up"),
    ("W2", ts(2, 23), dt.date(2026, 12, 2), dt.date(2026, 12, 2), topic("Health Sciences"), (False,), None),
    ("W3", ts(2), dt.date(2026, 12, 5), dt.date(2026, 11, 30), topic("Physical Sciences"), (True,), "other"),
    ("W4", ts(9), dt.date(2026, 12, 9), dt.date(2026, 12, 9), topic("Life Sciences"), (True,), "article"),
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_current_works_collapses_copies(spark):
    got = {r.id: r.type for r in versions.current_works(frame(spark)).collect()}
    assert got == {"W1": "book-chapter", "W2": None, "W3": "other", "W4": "article"}


def test_history_equals_snapshots(spark):
    works = frame(spark)
    history = {r.execution_date: tuple(r) for r in statistics.corpus_history(works, "2026-12-01", "2026-12-08").collect()}
    assert len(history) == 8
    for i in range(8):
        day = dt.date(2026, 12, 1) + dt.timedelta(days=i)
        snap = tuple(statistics.corpus_snapshot(works, day).first())
        assert history[day] == snap, day
    assert history[dt.date(2026, 12, 1)][1] == 1
    assert history[dt.date(2026, 12, 5)][1] == 3


def test_history_before_any_version(spark):
    rows = statistics.corpus_history(frame(spark), "2026-11-20", "2026-11-21").collect()
    assert [r.total for r in rows] == [0, 0]


def test_type_history_counts_listed_types_only(spark):
    row = statistics.type_history(frame(spark), "2026-12-03", "2026-12-03").first()
    assert (row.article, row.book_chapter, row.other) == (1, 0, 0)
    snap = statistics.type_snapshot(frame(spark), "2026-12-03").first()
    assert (snap.article, snap.book_chapter) == (1, 0)
    assert sum(snap[c] for c in snap.asDict() if c != "execution_date") == 1


def test_daily_counts_zero_fill(spark):
    rows = statistics.daily_domain_counts(frame(spark), "2026-12-05").orderBy("publication_date").collect()
    assert len(rows) == 7
    assert sum(r.total for r in rows) == 3
    assert rows[0].publication_date == dt.date(2026, 11, 29)


def test_window_bounds_four_days(spark):
    lookup = spark.createDataFrame([("Energy", "Physical Sciences")], "field string, domain string")
    works = frame(spark).where(F.col("id") != "W4")
    row = statistics.recent_field_counts(works, lookup, "2026-12-05").first()
    assert (row.start_date, row.end_date, row["count"]) == (dt.date(2026, 12, 2), dt.date(2026, 12, 5), 1)


def test_field_history_follows_lost_topics(spark):
    """W1 loses its topic in its 12-04 version: it stops counting under its old field."""
    lookup = spark.createDataFrame([("Energy", "Physical Sciences")], "field string, domain string")
    works = frame(spark)
    history = statistics.field_history(works, lookup, "2026-12-01", "2026-12-09")
    recent = statistics.recent_field_history(works, lookup, "2026-12-01", "2026-12-09")
    for i in range(9):
        day = dt.date(2026, 12, 1) + dt.timedelta(days=i)
        want = sorted(map(tuple, statistics.field_snapshot(works, lookup, day).collect()))
        assert sorted(map(tuple, history.where(F.col("execution_date") == day).collect())) == want, day
        want_recent = sorted(map(tuple, statistics.recent_field_counts(works, lookup, day).collect()))
        assert sorted(map(tuple, recent.where(F.col("execution_date") == day).collect())) == want_recent, day
