"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from worklens.functions import columns as C
from worklens.functions import text as T
from worklens.operators.ranking import seeded_ranks


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_title_splits_accents(spark):
    assert one(spark, T.normalize_title("t"), "Café-Based  COVID-19!", "t string") == "caf based covid 19"
    assert one(spark, T.normalize_title("t"), "  ", "t string") == ""
    assert one(spark, T.normalize_title("t"), None, "t string") is None


def test_word_ngrams_short_lists(spark):
    df = spark.createDataFrame([("a b",), ("graph neural networks",), ("",)], "t string")
    got = df.select(T.word_ngrams(T.title_tokens(T.normalize_title("t"), ["the"])).alias("p")).collect()
    assert [r.p for r in got] == [[], ["graph neural", "neural networks", "graph neural networks"], []]


def test_safe_bool_is_strict(spark):
    df = spark.createDataFrame([("YES",), ("0",), ("t",), (None,), (" yes",)], "b string")
    assert [r.r for r in df.select(C.safe_bool("b").alias("r")).collect()] == [True, False, None, None, None]


def test_safe_float_rejects_java_suffix(spark):
    df = spark.createDataFrame([("1.5",), ("1d",), ("abc",), (" 2e3 ",)], "v string")
    assert [r.r for r in df.select(C.safe_float("v").alias("r")).collect()] == [1.5, None, None, 2000.0]


def test_sum_citations_skips_null_years(spark):
    schema = "c array<struct<year:int, cited_by_count:bigint>>"
    rows = [([(2024, 3), (None, 9), (2001, 4)],), ([],), (None,), ([(2020, None)],)]
    df = spark.createDataFrame(rows, schema)
    assert [r.r for r in df.select(C.sum_citations("c").alias("r")).collect()] == [7, 0, 0, 0]


def test_join_keywords_and_first_author(spark):
    kw = spark.createDataFrame([([("a",), ("",), (None,), ("b",)],), ([],)], "k array<struct<display_name:string>>")
    assert [r.r for r in kw.select(C.join_keywords("k").alias("r")).collect()] == ["a, b", ""]
    au = spark.createDataFrame([([(("Ann",),)],), ([],), (None,)],
                               "a array<struct<author:struct<display_name:string>>>")
    assert [r.r for r in au.select(C.first_author("a").alias("r")).collect()] == ["Ann", None, None]


def test_truncate_title_at_fifty(spark):
    df = spark.createDataFrame([("x" * 49,), ("y" * 50,), (None,), ("é" * 60,)], "t string")
    got = [r.r for r in df.select(C.truncate_title("t").alias("r")).collect()]
    assert got == ["x" * 49, "y" * 50 + "...", None, "é" * 50 + "..."]


def test_number_formats(spark):
    # Rounding follows the exact stored double, as Python's '%.1f' does.
    values = [(271000123, 6.25), (-1234, 100.0), (0, 0.05), (7, 0.15), (8, 12.45)]
    df = spark.createDataFrame(values, "n bigint, p double")
    got = df.select(C.thousands("n").alias("n"), C.percent_text("p").alias("p")).collect()
    assert [r.n for r in got] == ["271,000,123", "-1,234", "0", "7", "8"]
    assert [r.p for r in got] == ["%.1f" % p for _, p in values]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-12-02 03:00:00 UTC' AS ts")
        assert df.select(C.utc_date("ts").alias("d")).first().d.isoformat() == "2026-12-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_link_text(spark):
    df = spark.createDataFrame([("u", "t"), (None, "t"), ("u", None), (None, None)], "u string, t string")
    got = [r.r for r in df.select(C.link_text("u", "t").alias("r")).collect()]
    assert got == ["<u|t>", "t", "u", None]


def test_seeded_ranks_follow_standard_library():
    assert seeded_ranks(1, 5) == [1, 1, 1, 2, 2]
    assert seeded_ranks(1, 10, draws_before=1, first_pool=5) == [1, 1, 3, 1, 5, 5, 5, 2, 2, 10]


def test_filters_and_facet_counts(spark):
    import datetime as dt

    from worklens.operators import facets, filters
    df = spark.createDataFrame([(dt.date(2026, 12, d), k, s) for d, k, s in
                                [(1, "a", 1.0), (2, None, 0.0), (4, "a", None), (5, "b", 2.0)]],
                               "publication_date date, k string, fwci double")
    assert filters.published_between(df, "2026-12-02", "2026-12-04").count() == 2
    assert filters.published_on(df, "2026-12-05").count() == 1
    assert filters.positive_score(df).count() == 2
    with_unknown = {r.key: r["count"] for r in facets.facet_count(df, F.col("k"), True).collect()}
    without = {r.key: r["count"] for r in facets.facet_count(df, F.col("k"), False).collect()}
    assert with_unknown == {"a": 2, "b": 1, "unknown": 1} and without == {"a": 2, "b": 1}
    assert facets.total_count(df.limit(0)).first().total == 0
    tagged = filters.tag(df, "2026-12-28", "highlight").first()
    assert (tagged.execution_date, tagged.type, tagged.keyword) == (dt.date(2026, 12, 28), "highlight", None)
