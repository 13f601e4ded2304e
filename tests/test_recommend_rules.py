"""Recommendation jobs without a single exact answer, checked by their stated rules:
the keyword pick is exact given the phrases, trending phrases agree with a recount over
titles labelled English, the feed's highlight and cited rows are exact, and the English
filter agrees with the corpus labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views
from worklens import jobs
from worklens.operators.ranking import seeded_ranks
from worklens.plans.sqltext import render

RUN = dict(ds=jobs.RUN_DATE, date_from=jobs.FIRST_RUN_DATE, date_to=jobs.RUN_DATE)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck_views(tables_dir)


def test_keyword_pick_is_exact_given_phrases(spark, tables_dir, con, scratch):
    phrases = [r.phrase for r in jobs.trending_phrases(spark, tables_dir, warehouse=scratch).orderBy("rank").collect()]
    got = jobs.keyword_recommendation(spark, tables_dir, warehouse=scratch).collect()
    if not phrases:
        assert got == []
        return
    phrase = phrases[seeded_ranks(1, 5)[len(phrases) - 1] - 1]
    hits = con.sql(render("title_search", phrase=phrase.replace("'", "''"))).fetchall()
    if not hits:
        assert got == []
        return
    hit = sorted(hits)[seeded_ranks(1, 10, 1, 5)[len(hits) - 1] - 1]
    assert [(r.keyword, r.openalex_url) for r in got] == [(phrase, hit[1])]


def test_feed_highlight_and_cited_rows_are_exact(spark, tables_dir, con, scratch):
    feed = jobs.recommendation_feed(spark, tables_dir, warehouse=scratch)
    rows = {(r.type, r.title, r.url) for r in feed.collect()}
    hl = con.sql(f"SELECT title, openalex_url FROM ({render('highlights', **RUN)}) WHERE fwci > 0").fetchall()
    ct = con.sql(f"SELECT title, doi FROM ({render('most_referenced', **RUN)})").fetchall()
    assert {(t, u) for k, t, u in rows if k == "highlight"} == set(hl)
    assert {(t, u) for k, t, u in rows if k == "cited"} == set(ct)
    assert len([k for k, _, _ in rows if k == "keyword"]) <= 1


def test_english_filter_agrees_with_labels(spark, tables_dir, con, scratch):
    kept = {r.id for r in jobs.english_titles(spark, tables_dir, warehouse=scratch).collect()}
    labelled = con.sql(f"""
        SELECT o.id, cur.language = 'en' FROM ({render('run_objects', **RUN)}) o
        JOIN ({render('current')}) cur ON cur.id = o.id
        WHERE cur.language IS NOT NULL AND o.display_name IS NOT NULL""").fetchall()
    agree = sum((i in kept) == bool(en) for i, en in labelled)
    assert labelled and agree >= 0.95 * len(labelled)


def test_language_confidence_covers_titled_works(spark, tables_dir, scratch):
    scored = jobs.title_language_confidence(spark, tables_dir, warehouse=scratch)
    r = scored.agg(F.count("*").alias("n"), F.min("en_confidence").alias("lo"),
                   F.max("en_confidence").alias("hi"), F.countDistinct("id").alias("ids")).first()
    titled = jobs.current_works(spark, tables_dir, warehouse=scratch).where("display_name IS NOT NULL").count()
    assert r.n == r.ids == titled and 0.0 <= r.lo <= r.hi <= 1.0


def test_digest_is_exact_given_stored_feed(spark, tables_dir, scratch):
    import duckdb

    from tests.compare import assert_same
    from worklens.operators import sinks
    digest = jobs.recommendation_digest(spark, tables_dir, run_dates=(jobs.FIRST_RUN_DATE, jobs.RUN_DATE),
                                        warehouse=scratch)
    con = duckdb.connect()
    files = [f"{folder}/*.parquet" for folder in sinks.current_folders(spark, f"{scratch}/recommendations")]
    con.sql(f"CREATE VIEW feed AS SELECT * FROM read_parquet({files})")
    assert_same(digest, con.sql(render("recommendation_digest")))


def test_recommend_run_from_landed_works(spark, tables_dir, con, scratch):
    """The run lands the week's works from the corpus; its highlight and cited rows equal
    those computed over the extracted rows."""
    feed = jobs.recommend_works_run(spark, tables_dir, warehouse=scratch)
    rows = {(r.type, r.title, r.url) for r in feed.collect()}
    extracted = render("extract_recent_works", **RUN)
    hl = con.sql(f"""
        SELECT display_name, id FROM (
          SELECT *, CASE WHEN primary_topic IS NULL THEN 'None'
                         ELSE regexp_extract(primary_topic.domain.id, '[^/]*$', 0) END AS d_id,
                    CASE WHEN primary_topic IS NULL THEN '' ELSE primary_topic.domain.display_name END AS d_name,
                    regexp_extract(id, '[^/]*$', 0) AS w_id
          FROM ({extracted}))
        QUALIFY row_number() OVER (PARTITION BY d_id, d_name
                                   ORDER BY fwci DESC NULLS LAST, publication_date ASC NULLS LAST, w_id) = 1
          AND fwci > 0""").fetchall()
    ct = con.sql(f"""
        WITH r AS (SELECT unnest(referenced_works) AS id FROM ({extracted})),
        t AS (SELECT id, count(*) AS n FROM r WHERE id IS NOT NULL GROUP BY id ORDER BY n DESC, id LIMIT 10),
        c AS ({render('current')})
        SELECT c.display_name, c.doi FROM t JOIN c ON c.id = t.id ORDER BY t.n DESC, t.id LIMIT 3""").fetchall()
    assert {(t, u) for k, t, u in rows if k == "highlight"} == set(hl)
    assert {(t, u) for k, t, u in rows if k == "cited"} == set(ct)
