"""Hot groups stay whole: one id whose copies are a third of all rows, one domain holding
most works, one phrase in a third of all titles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from worklens.operators import phrases as ph
from worklens.plans import recommend, statistics


def ts(day):
    return dt.datetime(2026, 12, day, 12, tzinfo=dt.timezone.utc)


SCHEMA = ("id string, updated_date timestamp, created_date date, publication_date date, "
          "primary_topic struct<domain:struct<id:string,display_name:string>,"
          "field:struct<id:string,display_name:string>>, open_access struct<is_oa:boolean>, type string")


def test_copies_of_one_id(spark):
    hot = [("W0", ts(2), dt.date(2026, 12, 1), dt.date(2026, 12, 1),
            (("https://d/1", "Life Sciences"), ("f", "Energy")), (True,), "article")] * 600
    cold = [(f"W{i}", ts(1 + i % 5), dt.date(2026, 12, 1), dt.date(2026, 12, 1),
             (("https://d/2", "Social Sciences"), ("f", "Energy")), (False,), "review") for i in range(1, 1201)]
    works = spark.createDataFrame(hot + cold, SCHEMA).repartition(16)
    row = statistics.corpus_snapshot(works, "2026-12-10").first()
    assert (row.total, row.life_sciences, row.social_sciences, row.oa_true) == (1201, 1, 1200, 1)
    hist = {r.execution_date: r.total for r in statistics.corpus_history(works, "2026-12-01", "2026-12-03").collect()}
    assert hist == {dt.date(2026, 12, 1): 240, dt.date(2026, 12, 2): 481, dt.date(2026, 12, 3): 721}


def test_one_domain_holds_most_works(spark):
    rows = [(f"W{i:05d}", "d1" if i % 10 else "d2", float(i % 97), dt.date(2026, 12, 1 + i % 7)) for i in range(5000)]
    flat = spark.createDataFrame(rows, "work_id string, domain_id string, fwci double, publication_date date")
    flat = flat.selectExpr("date'2026-12-28' AS execution_date", "concat('https://w/', work_id) AS openalex_url",
                           "CAST(NULL AS STRING) AS doi", "work_id AS title", "publication_date", "fwci",
                           "domain_id", "domain_id AS domain_name", "work_id").repartition(16)
    got = {r.domain_id: r.work_id for r in recommend.highlights(flat).collect()}
    best = {}
    for w, d, f, p in rows:
        key = (-f, p, w)
        if d not in best or key < best[d][0]:
            best[d] = (key, w)
    assert got == {d: v[1] for d, v in best.items()}


def test_phrase_in_a_third_of_titles(spark):
    titles = [("graph neural networks " + f"topic{i % 40} item{i}",) if i % 3 == 0 else (f"topic{i % 40} item{i}",)
              for i in range(3000)]
    df = spark.createDataFrame(titles, "title string").repartition(16)
    scores = {r.phrase: r.df for r in ph.phrase_scores(df, "title", []).collect()}
    assert scores["graph neural"] == 1000 and scores["graph neural networks"] == 1000


def test_rows_of_a_hot_phrase_stay_in_many_tasks(spark):
    rows = [(i, "neural networks") for i in range(4000)] + [(i, f"phrase {i % 900}") for i in range(4000)]
    pairs = spark.createDataFrame(rows, "tid long, phrase string").repartition(8, "tid")
    counted = ph.with_document_counts(pairs, pairs.groupBy("phrase").agg(F.count("*").alias("df")))
    counted = counted.withColumn("task", F.spark_partition_id())
    got = counted.groupBy("phrase").agg(F.count("*").alias("n"), F.min("df").alias("low"), F.max("df").alias("high"),
                                        F.countDistinct("task").alias("tasks")).collect()
    assert len(got) == 901 and all(r.n == r.low == r.high for r in got)
    assert {r.phrase: r.tasks for r in got}["neural networks"] == 8
