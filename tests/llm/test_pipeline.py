"""The corpus pipeline over a small table with odd rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, odd_documents
from tests.llm.test_models import made_up_texts


def test_stages_take_effect_on_odd_documents(spark, scratch):
    texts, toxic = made_up_texts(600, 9)
    rows = odd_documents() + [(1000 + i, t, "en", "a", len(t), 1, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1000 + i, int(x)) for i, x in enumerate(toxic)] + [(None, None)], "doc_id long, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert number == 4 or docs.columns == columns
        if number == 2:  # equal texts belong to one document now
            assert docs.groupBy("text").agg(F.count_distinct("doc_id").alias("n")).where("n > 1").isEmpty()
        ids.append({r[0] for r in docs.select("doc_id").collect()})

    bad = {1000 + i for i, x in enumerate(toxic) if x}
    assert len(ids[0] & bad) <= 0.1 * len(bad)
    assert len(ids[0] - bad) >= 0.95 * (600 - len(bad))
    assert ids[1] == ids[0]
    assert ids[2] < ids[1]
    assert ids[3] <= ids[2] and ids[4] == ids[3]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_stages_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), scratch).isEmpty()
