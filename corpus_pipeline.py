"""From stored documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what is left of ``docs``. ``run``
writes every stage's result as Parquet into the session's shared folder and reads it back,
so a stage that is repeated after a failure starts from the stored result before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from worklens.session import fresh_dir
from worklens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, docs, tables_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out lines that a document with a smaller id has."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences, copies apart."""
    return packing.pack_documents(docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS, with_ids=True, stored=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
