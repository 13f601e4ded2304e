"""Prediction of a work's domain from its title and keywords, learned from works that have one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.versions import latest_per_id
from worklens.session import keep

# Hash buckets for words and keywords; bounds the model to domains x buckets doubles.
NUM_BUCKETS = 1 << 18


def predicted_domains(works: DataFrame) -> DataFrame:
    """(id, domain, predicted_domain, confidence) of every current work; no rows if none has a
    domain.

    Works are split in two halves by their id, and each half is predicted by a naive Bayes model
    of the other, so no prediction has learned from its own work. Where the other half has no
    domain at all, the most frequent one stands in, with its share as confidence.
    """
    current = latest_per_id(works.select("id", "updated_date", "display_name", "keywords", "primary_topic"))
    words = F.split(F.lower(F.coalesce("display_name", F.lit(""))), r"[^\p{L}\p{N}]+")
    named = F.transform(F.filter("keywords.display_name", lambda k: k.isNotNull()), lambda k: F.concat(F.lit("keyword "), F.lower(k)))
    rows = keep(current.select(
        "id", F.col("primary_topic.domain.display_name").alias("domain"),
        F.filter(F.concat(words, F.coalesce(named, F.array())), lambda w: w != "").alias("_words"),
        (F.pmod(F.xxhash64("id"), F.lit(2)) == 0).alias("_half")))
    labelled = rows.where(F.col("domain").isNotNull())
    counts = labelled.groupBy("domain").agg(F.count("*").alias("n"))
    usual = counts.agg(F.max_by("domain", F.struct("n", "domain")).alias("domain"), (F.max("n") / F.sum("n")).alias("share")).first()
    predicted = []
    for half in (True, False):
        mine, learned = rows.where(F.col("_half") == half), labelled.where(F.col("_half") != half)
        if learned.isEmpty():
            predicted.append(mine.select("id", "domain", F.lit(usual["domain"]).cast("string").alias("predicted_domain"),
                                         F.lit(usual["share"]).cast("double").alias("confidence")))
            continue
        index = StringIndexer(inputCol="domain", outputCol="_label", stringOrderType="alphabetAsc").fit(learned)
        model = Pipeline(stages=[
            HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_BUCKETS),
            NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.1, predictionCol="_prediction",
                       probabilityCol="_probability", rawPredictionCol="_raw")]).fit(index.transform(learned))
        named_again = IndexToString(inputCol="_prediction", outputCol="predicted_domain", labels=index.labels)
        predicted.append(named_again.transform(model.transform(mine)).select(
            "id", "domain", "predicted_domain", F.array_max(vector_to_array("_probability")).alias("confidence")))
    both = predicted[0].union(predicted[1])
    return both if usual["domain"] is not None else both.limit(0)
