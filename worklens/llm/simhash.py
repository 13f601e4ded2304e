"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set where more than half of the document's word
shingles have it set in their hash. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups. Close fingerprints are found by the pigeonhole
principle: cut into more parts than there are bits to differ in, they must agree on whole
parts, so a join on those finds every close pair and a bit count confirms it.

Defined cases: null text is empty; texts without words have fingerprint zero, which is
linked like any other. Documents without an id join a group but never name it. Rows that
repeat are in the same group. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.common import keep, lookup
from worklens.llm.components import components

BITS = 64
SEED = 42
# Blocks with more fingerprints than this are linked through the points between them.
CROWDED = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number. A-Z count as a-z."""
    words = text.encode().lower().split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, SEED) for s in shingles])
    if not hashes:
        return 0
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(octets)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document, over its whole text."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return source.mapInArrow(sketch, f"doc_id {id_type}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def blocks(value: Column, max_distance: int) -> Column:
    """The blocks of a fingerprint. It is cut into ``max_distance`` + 2 parts; two close
    fingerprints agree on two of them at least, so each pair of parts is a block."""
    parts = max_distance + 2
    ends = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return F.array(*[F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(masks, 2))])


def nearby(value: Column, radius: int) -> Column:
    """Every number within ``radius`` bits of a fingerprint, itself included."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return F.transform(F.lit([_signed(f) for f in flips]), lambda f: value.bitwiseXOR(f))


def close_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links between different fingerprints that connect all those within
    ``max_distance`` bits of each other.

    In a block of usual size, all pairs are compared. In a crowded one, such as many near
    copies of one page make, pairs would grow with its square. There, two fingerprints are
    close exactly if some number lies halfway between them. Each fingerprint names all
    numbers around it, and those that name the same number, at most 65 for a distance of
    2, are linked to the smallest of them.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    placed = distinct.select("fingerprint", F.explode(blocks(F.col("fingerprint"), max_distance)).alias("block"))
    shared = keep(placed.groupBy("block").agg(F.count("*").alias("members")).where("members > 1"))
    members = keep(lookup(placed, shared.withColumn("crowded", F.col("members") > CROWDED), "block",
                          "members", ["fingerprint"]).where("crowded is not null"))

    usual = members.where("not crowded").drop("crowded")
    other = usual.withColumnRenamed("fingerprint", "other")
    pairs = (usual.join(other, "block")
             .where((F.col("fingerprint") < F.col("other"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance))
             .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))

    around = (members.where("crowded").select("fingerprint").distinct()
              .select("fingerprint", F.explode(nearby(F.col("fingerprint"), max_distance // 2)).alias("point")))
    stars = (around.groupBy("point").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
             .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b"))
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; ``component_id`` is the
    smallest id that links reach from it."""
    marked = keep(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"),
                                                      F.count("*").alias("copies")))
    grouped = components(close_links(distinct, max_distance))
    roots = distinct.join(grouped, distinct["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "first", "copies", F.coalesce("root", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = keep(roots.join(smallest, "root").select("fingerprint", "copies", "component_id"))
    return (lookup(marked, named, "fingerprint", "copies", ["doc_id"])
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id, or any if none has an
    id. Of rows that repeat it, one stays."""
    row = F.struct(F.col(id_col).isNull().alias("lacks_id"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text"))
    rows = docs.withColumn("_row", row)
    groups = keep(near_duplicate_groups(rows, shingle_words, max_distance, "_row", text_col)
                  .select(F.col("doc_id").alias("_row"), (F.col("doc_id") == F.col("component_id")).alias("first")))
    gone = groups.where("not first").select("_row").distinct()
    repeated = keep(groups.where("first").groupBy("_row").count().where("count > 1").select("_row"))
    once = rows.join(gone.unionByName(repeated).hint("shuffle_hash"), "_row", "left_anti")
    if not repeated.isEmpty():
        once = once.unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return once.drop("_row")
