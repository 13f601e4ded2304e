"""Corpus jobs over stored tables: each takes a session and the folder that holds
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``, and returns a row
for every document, page or query that it handled, with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import (archive, html_text, lexical_search, line_dedup, mixing, packing, quality,
                          sentencepiece_text, sharding, simhash, toxicity, vector_search)
from worklens.session import fresh_dir
from worklens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.3
SHARDS = 8
SHARD_DIMENSIONS = ["source", "lang", "n_chars"]
FETCHED = "2026-12-28T00:00:00Z"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path or default_tokenizer(), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and report what reads back."""
    path = fresh_dir(spark, "archives")
    archive.write_archives(read_table(spark, tables_dir, "pages"), path, FETCHED)
    found = archive.read_archives(spark, path)
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules and whether each document passes them."""
    found = quality.apply_rules(quality.measure(read_table(spark, tables_dir, "documents")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed in a random order, small ones repeated more than large ones."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.withColumnsRenamed({"_copy": "copy", "_copies": "copies", "_rate": "rate"})


def _held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model | None:
    """Train on the labelled documents, but for the quarter that is held out."""
    return toxicity.fit(docs, read_table(spark, tables_dir, "labels"), usable=~_held_out())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, and whether its label was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, and its place there, along a curve through its
    metadata. The shards' row counts differ by one at most."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.assign_shards(docs, SHARD_DIMENSIONS, SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_like_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that share its words the most."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"), k=10)


def subword_round_trips(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's subword ids and of the text that they decode to."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = sentencepiece_text.encode(docs, model_path)
    digests = ids.withColumns({"n_tokens": F.size("ids").cast("long"),
                               "ids_sha256": F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)})
    return (sentencepiece_text.decode(digests, model_path)
            .select("doc_id", "n_tokens", "ids_sha256",
                    F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256")))
