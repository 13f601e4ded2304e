"""Title language identification: a character n-gram naive Bayes model in Spark ML.

Titles are lower-cased and trimmed (so case and surrounding whitespace do not matter),
padded with one space and cut into character 1-, 2- and 3-grams. The grams are hashed
into a fixed number of buckets (2^16 by default), which bounds the model's size whatever the
vocabulary.
Counts of titles and grams for each language are all that a multinomial naive Bayes model needs.
They can be stored and added up, so new titles are counted without reading the old ones again.
The fitted pipeline is saved so scoring runs reuse it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.session import keep

# Hash buckets for the character grams; bounds the model to languages x buckets doubles.
NUM_BUCKETS = 1 << 16
ENGLISH = "en"

# Characters of " " + lower(trim(title)) + " "; 2- and 3-grams come from Spark ML's NGram.
# The text is coalesced so the model never sees a null, whatever order the optimizer gives
# a null-title filter and a filter on the model's output.
_CHARS_SQL = (r"SELECT *, split(concat(' ', lower(regexp_replace(coalesce(text, ''), r'^[\s\p{Z}]+|[\s\p{Z}]+$', '')), ' '), '')"
              " AS _chars FROM __THIS__")
_GRAMS_SQL = "SELECT *, concat(_chars, _bigrams, _trigrams) AS _grams FROM __THIS__"


def _gram_counts() -> PipelineModel:
    """From ``text`` to ``_features``, the counts of its hashed grams. Learns nothing."""
    return PipelineModel([
        SQLTransformer(statement=_CHARS_SQL),
        NGram(n=2, inputCol="_chars", outputCol="_bigrams"),
        NGram(n=3, inputCol="_chars", outputCol="_trigrams"),
        SQLTransformer(statement=_GRAMS_SQL),
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=NUM_BUCKETS)])


def language_counts(labelled: DataFrame) -> DataFrame:
    """All that the model learns from rows with ``text`` and ``language`` (both non-null): for
    each language, the number of ``titles`` and their mean gram counts, ``grams``.

    Titles hold the same few grams again and again. So places in titles are counted by the up
    to three characters that begin there, and only different ones are hashed.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("language").isNotNull()).select("text", "language")
    chars = SQLTransformer(statement=_CHARS_SQL).transform(rows)
    following = [F.slice("_chars", at, F.size("_chars")).alias(f"c{at}") for at in (1, 2, 3)]
    places = chars.select("language", F.posexplode(F.arrays_zip(*following)).alias("place", "c")).select(
        "language", "place", "c.*")
    counts = places.groupBy("language", "c1", "c2", "c3").agg(
        F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("begun"))
    two = F.concat("c1", F.lit(" "), "c2")  # as NGram writes them
    grams = F.array_compact(F.array("c1", two, F.concat(two, F.lit(" "), "c3")))  # fewer at the end of a title
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=NUM_BUCKETS).transform(
        counts.withColumn("_grams", grams))
    sums = hashed.groupBy("language").agg(
        F.sum("begun").alias("titles"), Summarizer.sum(F.col("_features"), F.col("n").cast("double")).alias("sums"))
    mean = F.transform(vector_to_array("sums"), lambda x: x / F.col("titles"))
    return sums.select("language", "titles", array_to_vector(mean).alias("grams"))


def add_up(counts: DataFrame) -> DataFrame:
    """One row per language from the counts of several sets of titles."""
    return counts.groupBy("language").agg(
        F.sum("titles").alias("titles"), Summarizer.mean(F.col("grams"), F.col("titles").cast("double")).alias("grams"))


def fit_from_counts(counts: DataFrame, smoothing: float = 0.01) -> PipelineModel | None:
    """The model of the counted titles, the same as from the titles themselves; None if there
    are none. Naive Bayes adds up its rows by label, so their weighted mean does as well."""
    if counts.isEmpty():
        return None
    rows = counts.select("language", "titles", F.col("grams").alias("_features"))
    index = StringIndexer(inputCol="language", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", weightCol="titles", smoothing=smoothing,
                       predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw")
    return PipelineModel([*_gram_counts().stages, index, bayes.fit(index.transform(rows))])


def fit_language_model(labelled: DataFrame, smoothing: float = 0.01) -> PipelineModel | None:
    """Fit on rows with ``text`` and ``language``; rows where one is null are left out."""
    return fit_from_counts(keep(language_counts(labelled)), smoothing)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_languages(model: PipelineModel) -> list[str]:
    indexer = [st for st in model.stages if hasattr(st, "labels")][0]
    return list(indexer.labels)


def language_confidence(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``language`` (predicted code) and ``en_confidence`` (probability of English)
    for rows with non-null text; other columns are kept. Without a model (None) no language
    is known, and nothing counts as English."""
    if model is None:
        return (df.where(F.col(text_col).isNotNull()).drop("language", "en_confidence")
                .withColumns({"language": F.lit(None).cast("string"), "en_confidence": F.lit(0.0)}))
    labels = model_languages(model)
    scored = model.transform(df.where(F.col(text_col).isNotNull())
                             .withColumnRenamed(text_col, "text"))
    to_code = IndexToString(inputCol="_prediction", outputCol="_language", labels=labels)
    scored = to_code.transform(scored)
    probs = vector_to_array("_probability")
    en = (probs[labels.index(ENGLISH)] if ENGLISH in labels else F.lit(0.0))
    keep = [c for c in df.columns if c not in (text_col, "language", "en_confidence")]
    return scored.select(*keep, F.col("text").alias(text_col),
                         F.col("_language").alias("language"),
                         en.cast("double").alias("en_confidence"))
