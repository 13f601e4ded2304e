"""A stored index from the words of titles to works, for searches that read a few rows.

``words`` has a row per work and distinct word of its title, sorted by word, with the work's
score; ``works`` has what a hit shows, sorted by id. Both are cut into files by these orders, so
a search skips all but the files and row groups with its words and hits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.text import normalize_title
from worklens.operators import sinks
from worklens.operators.ranking import top_k
from worklens.operators.versions import current_works

HIT_COLUMNS = ["id", "display_name", "fwci", "doi", "publication_date", "primary_topic"]


def _words(title: Column | str) -> Column:
    return F.filter(F.array_distinct(F.split(normalize_title(title), " ")), lambda w: w != "")


def build(works: DataFrame, folder: str) -> None:
    """Index the current works' titles in the new ``folder``. ``words`` is written last."""
    current = current_works(works.select("updated_date", *HIT_COLUMNS)).where(F.col("display_name").isNotNull())
    current = current.select(HIT_COLUMNS)
    current.repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{folder}/works")
    stored = works.sparkSession.read.schema(current.schema).parquet(f"{folder}/works")
    postings = stored.select(F.explode(_words("display_name")).alias("word"), "id", "fwci")
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{folder}/words")


def find_or_build(works: DataFrame, base: str) -> str:
    """The folder of a complete index below ``base``, which stands for the content of
    ``works``. One that a stopped build left incomplete is not used."""
    spark = works.sparkSession
    for folder in sinks.folders_in(spark, base):
        if sinks.path_exists(spark, f"{folder}/words/_SUCCESS"):
            return folder
    folder = f"{base.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    build(works, folder)
    return folder


def search(spark: SparkSession, folder: str, phrase: str | None, k: int = 10) -> DataFrame:
    """The ``k`` works with the highest score whose title holds every word of ``phrase``, in any
    order, with ``rank``; those without a score come last and equal ones go by id."""
    asked = spark.range(1).select(_words(F.lit(phrase).cast("string"))).first()[0] or []
    order = [F.col("fwci").desc_nulls_last(), F.col("id").asc()]
    postings = spark.read.schema("word string, id string, fwci double").parquet(f"{folder}/words")
    hits = (postings.where(F.col("word").isin(asked)).groupBy("id")
            .agg(F.count("*").alias("held"), F.first("fwci").alias("fwci")).where(F.col("held") == len(asked)))
    ids = [row["id"] for row in top_k(hits, order, k).select("id").collect()]
    return top_k(spark.read.parquet(f"{folder}/works").where(F.col("id").isin(ids)), order, k)
