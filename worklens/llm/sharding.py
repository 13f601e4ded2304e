"""Dealing documents to shards along a Hilbert curve through their metadata.

Each dimension is quantised at its quantiles into 16 steps, the steps are one point of a
Hilbert curve, and the documents, sorted by their place on the curve, are cut into runs
whose lengths differ by one at most. Documents that are near in every dimension share a
shard, so a reader that filters on any of them skips most files. Everything here is
DataFrame functions.

Defined cases: null values count as the smallest of their dimension. Null text has no
bytes. Rows that repeat get places of their own. An empty table has no places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.common import keep

BITS = 4
STEPS = 2**BITS


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a point on the Hilbert curve through a cube with sides of 2**bits."""
    x, n = list(point), len(point)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, q = 0, 1 << (bits - 1)
    while q > 1:
        if x[n - 1] & q:
            flip ^= q - 1
        q >>= 1
    place = 0
    for b in reversed(range(bits)):
        for v in x:
            place = place << 1 | ((v ^ flip) >> b & 1)
    return place


def curve_table(dimensions: int) -> list[int]:
    """Curve place of every cell, by the cell's row-major number."""
    cells = range(STEPS**dimensions)
    return [hilbert_index(tuple(c // STEPS**d % STEPS for d in reversed(range(dimensions))), BITS)
            for c in cells]


def sortable(value: Column, kind: str) -> Column:
    """A number that sorts as the value does; of text, the first seven bytes."""
    if kind == "string":
        padded = F.rpad(F.hex(F.substring(F.encode(value, "utf-8"), 1, 7)), 14, "0")
        value = F.conv(padded, 16, 10).cast("long")
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def curve_order(docs: DataFrame, dimensions: list[str], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, place): every document's place, from 0, along the curve.
    ``size`` is the text's UTF-8 bytes plus one. Equal texts with equal metadata are
    neighbours."""
    kinds = dict(docs.dtypes)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = keep(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        *[sortable(F.col(c), kinds[c]).alias(f"d{i}") for i, c in enumerate(dimensions)]))

    cuts = [i / STEPS for i in range(1, STEPS)]
    bounds = rows.agg(*[F.percentile_approx(f"d{i}", cuts, 10_000).alias(f"d{i}")
                        for i in range(len(dimensions))]).first()
    cell = F.lit(0)
    for i in range(len(dimensions)):
        step = sum(((F.col(f"d{i}") > b).cast("int") for b in bounds[i] or []), F.lit(0))
        cell = cell * STEPS + step
    places = F.lit(curve_table(len(dimensions)))

    # Sorted by range over many tasks; a task's number and a row's number in it give the
    # row's place, once the tasks' counts are known.
    keys = ["curve", "text_crc32", "id"]
    order = keep(rows.select("id", "size", "text_crc32", F.get(places, cell).alias("curve"))
                 .repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .select("id", "size", "text_crc32", F.spark_partition_id().alias("task"),
                         F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("row")))
    tasks = order.groupBy("task").agg(F.count("*").alias("rows"))
    before = tasks.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows"))
                          .alias("before"))
    return (order.join(F.broadcast(before), "task")  # a row for each task
            .select("id", "size", "text_crc32", (F.col("before") + F.col("row")).alias("place")))


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): the curve cut into ``shards`` runs; ``slot``
    counts from 0 in each."""
    total = docs.count()
    placed = curve_order(docs, dimensions, id_col, text_col)
    return (placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("place"))


def write_shards(docs: DataFrame, path: str, dimensions: list[str], shards: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs``, which need unique ids, as one folder of Parquet files per shard,
    each in curve order, so that file and row-group statistics are narrow."""
    places = assign_shards(docs, dimensions, shards, id_col, text_col).select(
        F.col("id").alias(id_col), "shard", "slot")
    (docs.join(places, id_col).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))
