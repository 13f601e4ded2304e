"""Removing lines that repeat across documents, as keep bitmaps or as text.

A line's key is the line without white space at its ends and with A-Z lower-cased. Keys
of at least ``min_chars`` code points that occur in two or more documents stay only in
the document with the smallest id. Everything here is DataFrame functions.

Defined cases: null text is one empty line. Documents without an id count as one
document that comes after all others. Rows that repeat an id count as one document; each
keeps its own lines. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.common import HOT_SHARE, SPACES, ascii_lower, keep

LAST_ID = 2**63 - 1
SAMPLE_ROWS = 1_000_000
WORD = 64
# Columns that drop_repeated_lines adds, in place of any that ``docs`` has by these names.
OWN_COLUMNS = ["_n_lines", "_n_dropped", "_doc", "_version", "_kept"]


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(doc, version, position, h1, h2) of every line long enough to be compared. Two
    hashes of 64 bits stand for the line's key."""
    lines = (_identified(docs, id_col, text_col)
             .select("doc", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .withColumn("key", F.btrim("line", F.lit(SPACES)))
             .where(F.char_length("key") >= min_chars)
             .withColumn("key", ascii_lower(F.col("key"))))
    return lines.select("doc", "version", "position", F.xxhash64("key").alias("h1"),
                        F.xxhash64(F.lit(1), F.col("key")).alias("h2"))


def _hot_hashes(hashes: DataFrame) -> DataFrame:
    """Hashes that hold about one row in ``HOT_SHARE`` or more. A sample finds them: it
    decides only which of two exact ways a line takes."""
    total = hashes.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = hashes if share == 1.0 else hashes.sample(share, seed=11)
    return (sample.groupBy("h1").count().where(F.col("count") * HOT_SHARE > total * share)
            .where(F.col("count") > 1).select("h1"))


def later_lines(hashes: DataFrame) -> DataFrame:
    """The (doc, version, position) rows whose line occurs in a document with a smaller id.

    Hashes are range-partitioned and sorted by document and position, so the first
    document of a line comes first and the rest stream past it. Lines that fill whole
    partitions by themselves are not moved at all: their first documents are found with
    partial minima and sent to every task.
    """
    hot = keep(_hot_hashes(hashes))
    common = hashes.join(F.broadcast(hot), "h1")
    first = common.groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    common = common.join(F.broadcast(first), ["h1", "h2"])

    order = Window.partitionBy("h1", "h2").orderBy("doc", "position")
    rest = (hashes.join(F.broadcast(hot), "h1", "left_anti")
            .repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", "doc", "position")
            .withColumn("first", F.first("doc").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    columns = ["doc", "version", "position", "first"]
    return (common.select(columns).unionByName(rest.select(columns))
            .where(F.col("doc") > F.col("first")).drop("first"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10) -> DataFrame:
    """Which lines each document keeps: one row (doc, version, n_dropped, kept) for every
    document that loses lines.

    ``kept`` maps a word number to 64 bits, one per line, set where the line stays. Words
    whose bits are all set are left out. ``version`` is the text's hash.
    """
    hashes = keep(line_hashes(docs, id_col, text_col, min_chars))
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    words = (later_lines(hashes)
             .groupBy("doc", "version", F.expr(f"position div {WORD}").alias("word"))
             .agg(F.bit_or(bit).alias("dropped")))
    return words.groupBy("doc", "version").agg(
        F.sum(F.bit_count("dropped")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("dropped")))).alias("kept"))


def dense_bitmap(kept: Column) -> Column:
    """A bitmap's words in a row, up to the last one it holds: an array is read in one step
    at any place, a map is searched from its start."""
    words = F.array_sort(F.map_entries(kept))
    before = F.concat(F.array(F.lit(-1).cast("long")), F.transform(words, lambda w: w["key"]))
    full = lambda n: F.array_repeat(F.lit(-1).cast("long"), n.cast("int"))
    filled = F.zip_with(words, F.slice(before, F.lit(1), F.size(words)), lambda w, last: F.concat(
        full(w["key"] - last - 1), F.array(w["value"])))
    return F.flatten(filled)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines that ``keep_bitmaps`` marks removed from the text, and the
    columns ``_n_lines`` (before) and ``_n_dropped``. Null text becomes empty."""
    docs = docs.drop(*OWN_COLUMNS)
    marks = keep_bitmaps(docs, id_col, text_col, min_chars).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"),
        F.col("n_dropped").alias("_n_dropped"), F.col("kept").alias("_kept"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.withColumn(text_col, text)
            .withColumn("_doc", F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)))
            .withColumn("_version", F.xxhash64(text_col)))
    # The bitmaps are a few bytes a document: they make the hash table, the texts stream.
    joined = (rows.join(marks.hint("shuffle_hash"), ["_doc", "_version"], "left")
              .withColumn("_kept", dense_bitmap(F.col("_kept"))))
    lines = F.split(text_col, "\n")
    bits = lambda i: F.coalesce(F.get("_kept", F.floor(i / WORD).cast("int")), F.lit(-1).cast("long"))
    kept = F.filter(lines, lambda line, i: F.getbit(bits(i), i % WORD) == 1)
    return (joined
            .withColumn("_n_lines", F.size(lines).cast("long"))
            .withColumn("_n_dropped", F.coalesce("_n_dropped", F.lit(0).cast("long")))
            .withColumn(text_col, F.when(F.col("_kept").isNull(), F.col(text_col))
                        .otherwise(F.array_join(kept, "\n")))
            .drop("_doc", "_version", "_kept"))
