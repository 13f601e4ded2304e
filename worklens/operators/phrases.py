"""Title phrases and their corpus-weighted TF-IDF scores.

Scoring follows the classic smoothed formula. Over ``N`` titles (repeats and titles
without phrases included), phrases are runs of 2 and 3 tokens after stop-word removal,
``tf`` is the count in a title and ``df`` the number of titles holding it. Phrases with
``min_df <= df <= max_df * N`` are kept; per title ``w = tf * (ln((1+N)/(1+df)) + 1)``,
divided by the title's L2 norm over the kept phrases; the score is the sum over titles.
Everything is relational: no vocabulary is built on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.functions.text import normalize_title, title_tokens, word_ngrams

# Generic academic words; a phrase holding any of them is not reported as trending.
ACADEMIC_WORDS = [
    "base", "study", "analysis", "model", "models", "method", "approach", "framework", "review",
    "investigation", "evaluation", "experiment", "result", "effect", "impact",
    "application", "research", "performance", "system", "systems", "based", "data", "algorithm",
    "novel", "paper", "case", "theory", "optimization",
    "learning", "using", "management", "effects", "education", "role", "high",
    "development", "time", "sub", "sectional", "cross",
]


_STOP_WORDS_RESOURCE = "org/apache/spark/ml/feature/stopwords/english.txt"


def english_stop_words_from_jar() -> list[str]:
    """Spark ML's default English stop words, read from the installed Spark ML jar
    (the list ``StopWordsRemover.loadDefaultStopWords('english')`` returns)."""
    import glob
    import os
    import zipfile

    import pyspark
    homes = [os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", "")]
    jars = sorted(j for home in homes if home for j in glob.glob(os.path.join(home, "jars", "spark-mllib_*.jar")))
    if not jars:
        raise FileNotFoundError("Spark ML jar found neither next to the pyspark package nor in SPARK_HOME")
    with zipfile.ZipFile(jars[0]) as jar:
        text = jar.read(_STOP_WORDS_RESOURCE).decode("utf-8")
    return [w.strip().lower() for w in text.splitlines() if w.strip()]


def english_stop_words(spark: SparkSession | None = None) -> list[str]:
    """The default stop-word set of the phrase jobs: Spark ML's English list."""
    try:
        return english_stop_words_from_jar()
    except (FileNotFoundError, KeyError):
        from pyspark.ml.feature import StopWordsRemover
        return [w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")]


def with_phrases(titles: DataFrame, title_col: str, stop_words: Iterable[str]) -> DataFrame:
    """Add ``norm_title`` and ``phrases`` (bigrams in order, then trigrams; repeats kept)."""
    norm = normalize_title(title_col)
    return (titles.withColumn("norm_title", norm)
            .withColumn("_tokens", title_tokens("norm_title", stop_words))
            .withColumn("phrases", word_ngrams("_tokens")).drop("_tokens"))


# Phrases that hold more than one (title, phrase) row in HOT_SHARE are hot; so there are fewer
# than HOT_SHARE of them. Phrases in fewer than HOT_TITLES titles never are.
HOT_SHARE = 1000
HOT_TITLES = 500


def with_document_counts(title_phrases: DataFrame, doc_freq: DataFrame) -> DataFrame:
    """Add ``df`` from ``doc_freq`` to the (title, phrase) rows that it counts.

    The rows of hot phrases stay where they are: their counts, fewer than ``HOT_SHARE``,
    are sent to every task. The others are joined by phrase, so no task gets more than a
    small share of all rows for one phrase.
    """
    total = doc_freq.select(F.coalesce(F.sum("df"), F.lit(0))).scalar()
    is_hot = (F.col("df") * HOT_SHARE > total) & (F.col("df") >= HOT_TITLES)
    hot = F.broadcast(doc_freq.where(is_hot))
    rest = title_phrases.join(hot, "phrase", "left_anti").join(doc_freq.where(~is_hot), "phrase")
    return title_phrases.join(hot, "phrase").unionByName(rest)


def phrase_scores(titles: DataFrame, title_col: str, stop_words: Iterable[str],
                  min_df: int = 2, max_df: float = 0.5,
                  key_cols: tuple[str, ...] = ("path", "_pos")) -> DataFrame:
    """``(phrase, df, score)`` for every kept phrase of the non-null titles.

    Each title is one row; repeated titles count separately. Rows are identified by
    ``key_cols`` when ``titles`` has them (a deterministic key lets Spark reuse the shared
    part of the plan), else by a generated id. The plan is
    explode -> per-title counts -> per-phrase document counts (map-side combined) -> document
    counts back to the titles -> per-title norm -> per-phrase sum.
    """
    texts = titles.where(F.col(title_col).isNotNull())
    n_titles = texts.select(F.count("*").cast("double")).scalar()
    if all(c in titles.columns for c in key_cols):
        keyed = texts.select(F.struct(*key_cols).alias("tid"), title_col)
    else:
        keyed = texts.select(F.monotonically_increasing_id().alias("tid"), title_col)
    tagged = with_phrases(keyed, title_col, stop_words)
    tf = (tagged.select("tid", F.explode("phrases").alias("phrase"))
          .groupBy("tid", "phrase").agg(F.count("*").alias("tf")))
    counted = with_document_counts(tf, tf.groupBy("phrase").agg(F.count("*").alias("df")))
    kept = counted.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_titles))
    idf = F.log((F.lit(1.0) + n_titles) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    weighted = kept.withColumn("w", F.col("tf") * idf)
    # A title's phrases are bounded by its length, so the per-title window stays small.
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("tid")))
    return (weighted.withColumn("unit", F.col("w") / norm)
            .groupBy("phrase").agg(F.first("df").cast("long").alias("df"),
                                   F.sum("unit").alias("score")))


def drop_blocked(scores: DataFrame, words: Iterable[str] = ACADEMIC_WORDS) -> DataFrame:
    """Drop phrases with any token in ``words`` (applied after scoring, so blocked phrases
    still weigh in the norms)."""
    blocked = F.array(*[F.lit(w) for w in sorted(set(words))])
    return scores.where(~F.arrays_overlap(F.split("phrase", " "), blocked))


def top_phrases(scores: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` phrases by score rounded to 6 places, ties by phrase; with ``rank``."""
    from worklens.operators.ranking import top_k
    return top_k(scores, [F.round("score", 6).desc(), F.col("phrase").asc()], k)
