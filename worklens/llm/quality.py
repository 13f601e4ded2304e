"""Quality rules for documents, as one projection over a table of thresholds.

A document has to pass two base rules, on its number of words and on the share of words in
passages that it repeats, and then every row of ``RULES``: a measure with the least and the
greatest value that good prose has. The share of stop words counts only in languages with
a list of them, and where the language is not known. The rules compile to plain
column expressions, without user functions.

Defined cases: null text has no words and fails. Texts of any length are measured whole.
Rows that repeat give equal rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.common import SPACE_CLASS

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.30

# Frequent function words of these languages: English, German, French, Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = """
the of and to in a is that for it was on are as with be by this from at or an
der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es an in
de la le les et des en un une du est que qui dans pour par sur au avec il ne se pas
el los las del y se por con para una su al lo como es no más
""".split()

# measure: (least, greatest) of a good document; None where that side is open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 15.0),
    "symbols_per_word": (None, 0.10),
    "stop_words_per_word": (0.04, None),
    "shouted_words_per_word": (None, 0.30),
    "repeated_lines_per_line": (None, 0.50),
    "bullet_lines_per_line": (None, 0.90),
    "cut_lines_per_line": (None, 0.30),
}


def _shifted(hashes: Column, by: int) -> Column:
    """Hashes of windows twice as long, from those of two windows ``by`` apart."""
    rest = F.slice(hashes, F.lit(by + 1), F.greatest(F.size(hashes) - by, F.lit(0)))
    pairs = F.zip_with(hashes, rest, lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(hashes) - by, F.lit(0)))


def _with_repeated_words(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words that lie in a window which occurs twice or more.
    Windows are sorted by hash, so that equal ones are neighbours; each then covers the
    words up to the next one. Most texts repeat nothing and skip all this. Every step is a
    column of its own, since a lambda would compute it again for each element."""
    none = F.lit(None).cast("struct<h:bigint,i:int>")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    return (frame
            .withColumn("placed", F.when(repeats, F.sort_array(
                F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("next", F.concat(F.slice("placed", F.lit(2), F.size("placed")), F.array(none)))
            .withColumn("as_next", F.zip_with("placed", "next", same))
            .withColumn("as_last", F.concat(F.array(F.lit(False)), "as_next"))
            .withColumn("either", F.zip_with("as_next", "as_last", lambda a, b: a | b))
            .withColumn("starts", F.sort_array(F.filter(F.zip_with(
                "placed", "either", lambda x, again: F.when(again, x["i"])), lambda i: i.isNotNull())))
            .withColumn("ends", F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.lit(2**31 - 1))))
            .withColumn("covered", F.zip_with("starts", "ends", lambda a, b: F.least(b - a, F.lit(WINDOW))))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate("covered", F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0).cast("long"))))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The counts behind the rules, one row per document. ``docs`` may lack ``lang_col``,
    which has codes such as "en" or "en-GB"."""
    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")
    has_stop_words = F.coalesce(F.lower(F.substring_index(F.translate(lang, "_", "-"), "-", 1))
                                .isin(*STOP_WORD_LANGUAGES), F.lit(True))
    filled = lambda xs: F.filter(xs, lambda x: x != "")
    count = lambda xs, test: F.size(F.filter(xs, test)).cast("long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    stops = sorted(set(STOP_WORDS))
    words = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), has_stop_words.alias("has_stop_words"),
                        filled(F.split(text, SPACE_CLASS)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = words.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    for by in (1, 2, 4):
        hashed = hashed.withColumn("windows", _shifted(F.col("windows"), by))
    return _with_repeated_words(hashed).select(
        "doc_id", "has_stop_words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        count(F.col("words"), lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?")).isin(stops)).alias("n_stop_words"),
        F.regexp_count("text", F.lit(r"!!")).cast("long").alias("n_shouted"),
        count(F.col("lines"), lambda x: x.rlike(r"^\s*[-*•]")).alias("n_bullet_lines"),
        count(F.col("lines"), lambda x: x.rlike(r"(?:\.\.\.|…)\s*$")).alias("n_cut_lines"))


def apply_rules(measured: DataFrame, rules: dict[str, tuple[float | None, float | None]] = RULES) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_words_per_word": F.when(F.col("has_stop_words"), F.col("n_stop_words") / words),
        "shouted_words_per_word": F.col("n_shouted") / words,
        "repeated_lines_per_line": F.col("n_dup_lines") / lines,
        "bullet_lines_per_line": F.col("n_bullet_lines") / lines,
        "cut_lines_per_line": F.col("n_cut_lines") / lines,
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    passed = [F.coalesce(c, F.lit(True)) for name, (least, most) in rules.items()
              for c in ([measures[name] >= least] if least is not None else [])
              + ([measures[name] <= most] if most is not None else [])]
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & reduce(lambda a, b: a & b, passed, F.lit(True))))
