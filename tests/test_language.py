"""Title language model: accuracy on a held-out fifth of the labelled corpus titles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from worklens.operators import language, versions
from worklens.sources import tables


def test_held_out_accuracy(spark, tables_dir):
    works = tables.read_works(spark, tables_dir)
    current = versions.current_works(works.select("id", "updated_date", "display_name", "language"))
    labelled = current.where(F.col("display_name").isNotNull() & F.col("language").isNotNull())
    held = F.abs(F.xxhash64("id")) % 5 == 0
    model = language.fit_language_model(labelled.where(~held).select(F.col("display_name").alias("text"), "language"))
    test = labelled.where(held).select("id", "display_name", F.col("language").alias("label"))
    scored = language.language_confidence(model, test, "display_name")
    r = scored.agg(
        F.avg((F.col("language") == F.col("label")).cast("int")).alias("acc"),
        F.avg(F.when(F.col("label") == "en", (F.col("en_confidence") >= 0.65).cast("int"))).alias("en_ok"),
        F.avg(F.when(F.col("label") != "en", (F.col("en_confidence") >= 0.65).cast("int"))).alias("fp"),
    ).first()
    assert r.acc >= 0.95 and r.en_ok >= 0.95 and r.fp <= 0.05


def test_case_and_padding_do_not_matter(spark, tables_dir):
    labelled = spark.createDataFrame(
        [("the study of rivers", "en"), ("une analyse des rivières", "fr"), ("growth of cities", "en"),
         ("la croissance des villes", "fr")] * 5, "text string, language string")
    model = language.fit_language_model(labelled)
    df = spark.createDataFrame([(1, "The Study of Cities"), (2, "   the study of cities  ")], "id int, t string")
    got = [r.en_confidence for r in language.language_confidence(model, df, "t").orderBy("id").collect()]
    assert abs(got[0] - got[1]) < 1e-12


def test_null_titles_never_pass(spark):
    from worklens.plans import recommend
    labelled = spark.createDataFrame(
        [("the study of rivers", "en"), ("une analyse des rivières", "fr")] * 5, "text string, language string")
    model = language.fit_language_model(labelled)
    objects = spark.createDataFrame(
        [("p", 0, "W1", None), ("p", 1, "W2", "the rivers of cities"), ("p", 2, "W3", None),
         ("p", 3, "W4", "une analyse des villes")],
        "path string, _pos int, id string, display_name string")
    kept = recommend.english_titles(objects, model)
    assert [r.id for r in kept.collect()] == ["W2"]


def test_stored_model_is_reused(spark, tables_dir, scratch):
    from worklens.plans import runs
    works = tables.read_works(spark, tables_dir)
    first = runs.title_model(runs.Warehouse(spark, scratch), works)
    path = runs.title_model_path(spark, works)
    stamp = sorted(os.listdir(path.replace("file:", "")))
    second = runs.title_model(runs.Warehouse(spark, scratch + "-2"), works)
    assert sorted(os.listdir(path.replace("file:", ""))) == stamp
    probe = spark.createDataFrame([(1, "Une analyse des villes"), (2, "Growth of river cities")], "id int, t string")
    a = [r.language for r in language.language_confidence(first, probe, "t").orderBy("id").collect()]
    b = [r.language for r in language.language_confidence(second, probe, "t").orderBy("id").collect()]
    assert a == b


def test_new_titles_are_added_to_the_counts(spark, tables_dir, scratch):
    """Counting an export in two steps gives the model of all its titles; the second step reads
    only the versions updated since the first."""
    from worklens.plans import runs
    works = tables.read_works(spark, tables_dir)
    cut = works.select(F.percentile_approx("updated_date", 0.5)).first()[0]
    rows = lambda df: {r["language"]: (r["titles"], r["grams"].toArray()) for r in df.collect()}
    steps, once = runs.Warehouse(spark, f"{scratch}/steps"), runs.Warehouse(spark, f"{scratch}/once")
    first = rows(runs.title_counts(steps, works.where(F.col("updated_date") <= F.lit(cut))))
    # A stand-in for old titles: reading them again would stop the job.
    fails = F.when(F.col("updated_date") <= F.lit(cut), F.raise_error(F.lit("read again"))).otherwise(F.col("display_name"))
    added = rows(runs.title_counts(steps, works.withColumn("display_name", fails)))
    whole = rows(runs.title_counts(once, works))
    assert added.keys() == whole.keys() and sum(n for n, _ in first.values()) < sum(n for n, _ in whole.values())
    for code, (titles, grams) in whole.items():
        assert added[code][0] == titles and abs(added[code][1] - grams).max() < 1e-9
    assert rows(runs.title_counts(steps, works)).keys() == whole.keys()


def test_without_labelled_titles(spark, scratch):
    from worklens.plans import runs
    schema = "id string, updated_date timestamp, display_name string, language string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none")
    assert runs.title_model(runs.Warehouse(spark, f"{scratch}/wh"), spark.read.parquet(f"{scratch}/none")) is None
    titles = spark.createDataFrame([("W1", "a title"), ("W2", None)], "id string, t string")
    assert [tuple(r) for r in language.language_confidence(None, titles, "t").collect()] == [("W1", "a title", None, 0.0)]


def test_repeated_grams_are_hashed_once(spark, monkeypatch):
    hashed, transform = [], language.HashingTF.transform
    titles = [("On  cells", "en"), ("", "en"), ("é 🙂", "fr"), ("x", "fr"), (None, "fr"), ("y", None)]
    for copies in (1, 50):
        rows = spark.createDataFrame(titles * copies, "text string, language string")
        with monkeypatch.context() as m:
            m.setattr(language.HashingTF, "transform", lambda tf, df: hashed.append(df.count()) or transform(tf, df))
            found = {r["language"]: (r["titles"], r["grams"].toArray()) for r in language.language_counts(rows).collect()}
        assert set(found) == {"en", "fr"}
        for code, (n, mean) in found.items():
            known = language._gram_counts().transform(rows.where((rows.language == code) & rows.text.isNotNull()))
            each = [r["_features"].toArray() for r in known.select("_features").collect()]
            assert n == len(each) and abs(mean - sum(each) / n).max() < 1e-9
    assert hashed[0] == hashed[1]
