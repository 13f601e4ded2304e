"""The tree of prefixes that conversations share.

Conversations that begin with the same turns share work: what a model has read for one, it
need not read again for the next. Every distinct beginning is a node, from the empty root on;
a node's parent is the beginning that is one turn shorter. For each node, the tree says how
many conversations begin like this, and for its whole subtree how many branches it has and
how much text is shared.

Sums over subtrees come from a centroid decomposition, so that neither long conversations nor
very common beginnings make long chains of steps. In every part of the tree, the centroid is
the deepest node that holds at least half of the part's turns. The total of what lies below it
in the part is added to it and to all nodes between it and the part's top; then the part is
split there, and each piece has at most half the turns. Large parts are split with joins, all
in the same round; parts that fit one task are finished there in the same way.

Defined cases: turns are read in their order, null first, and turns of equal order by a hash of
their content. Null roles and texts are empty. Turns without a conversation are left out.
Repeated rows are turns of their own. Without conversations there is no root, either.
Any other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.common import keep, lookup

# The most turns that a part of the tree may have to be finished by one task.
TASK_TURNS = 100_000
# Conversations whose ids are this close are joined to one text before they are digested.
ID_RUN = 1_024
NODE = ["conv", "depth"]


def turns_with_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's beginnings, the empty one included: (conv, depth, length, bytes,
    node), where ``node`` is the same for equal beginnings. ``turns`` has conv, turn, role
    and text. Texts are hashed before they would be shuffled."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    said = turns.select("conv", F.lit(1).alias("part"), "turn", F.xxhash64(F.lit(1), *content).alias("a"),
                        F.xxhash64(F.lit(2), *content).alias("b"),
                        F.octet_length(content[1]).cast("long").alias("bytes"))
    start = conversations.select("conv").distinct().withColumns(
        {"part": F.lit(0), "turn": F.lit(None).cast(turns.schema["turn"].dataType), "a": F.lit(0).cast("long"),
         "b": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})
    order = Window.partitionBy("conv").orderBy("part", F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = lambda c: F.bit_xor(F.xxhash64("depth", c)).over(so_far)
    return (start.union(said)
            .withColumn("depth", F.row_number().over(order).cast("long") - 1)
            .withColumn("length", F.count("*").over(Window.partitionBy("conv")) - 1)
            .select("conv", "depth", "length", "bytes",
                    F.struct(prefix("a").alias("a"), prefix("b").alias("b")).alias("node")))


def with_representatives(rows: DataFrame) -> DataFrame:
    """Each beginning with its node's smallest conversation, which names the node together with
    the depth, those of the nodes before and after it in the conversation, and the node's
    counts. ``weight`` is the number of turns in the node's subtree, with repeats."""
    rows = keep(rows)
    nodes = keep(rows.groupBy("node").agg(
        F.min("conv").alias("name"), F.count("*").alias("n_convs"), F.count("*").alias("_rows"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        F.count_if(F.col("length") == F.col("depth")).alias("n_ends")))
    order = Window.partitionBy("conv").orderBy("depth")
    return keep(lookup(rows, nodes, "node", "_rows", ["conv"]).drop("node")
                .withColumns({"before": F.lag("name").over(order), "after": F.lead("name").over(order)}))


def split_large_parts(nodes: DataFrame, rows: DataFrame, task_turns: int) -> tuple[DataFrame, DataFrame]:
    """Centroids of parts with more than ``task_turns`` turns, with their sums, and the nodes
    of the parts that are left, with what they have of their sums so far."""
    ended, small = nodes.where("false"), nodes.where("false")
    large = nodes
    while True:
        large = keep(large)
        sizes = keep(large.groupBy("part").agg(F.max("weight").alias("size"), F.count("*").alias("_rows")))
        is_large = F.col("size") > task_turns
        if sizes.where(is_large).isEmpty():
            return ended, small.unionByName(large)
        sized = keep(lookup(large, sizes, "part", "_rows", NODE))
        small = small.union(sized.where(~is_large).select(nodes.columns))
        large = sized.where(is_large)
        centre = F.struct(*NODE, "weight")
        centres = (large.where(2 * F.col("weight") >= F.col("size")).groupBy("part")
                   .agg(F.min_by(centre, "weight").alias("centre")).join(sizes.select("part", "_rows"), "part"))
        # What a node's own conversation passes at the centroid's depth tells if it is below.
        passed = rows.select("conv", F.col("depth").alias("_depth"), "name", "after")
        placed = keep(lookup(large, keep(centres), "part", "_rows", NODE)
                  .withColumn("_depth", F.when(F.col("depth") >= F.col("centre.depth"), F.col("centre.depth")))
                  .join(passed, ["conv", "_depth"], "left")
                  .withColumn("below", F.coalesce(F.col("name") == F.col("centre.conv"), F.lit(False)))
                  .drop("_depth", "name"))
        totals = placed.where("below").groupBy("part").agg(
            F.first("centre").alias("centre"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        # From each centroid up to the top of its part, which ends where no node of it matches.
        path = (totals.join(rows.select("conv", "depth", "name"), F.col("centre.conv") == F.col("conv"))
                .where(F.col("depth") <= F.col("centre.depth"))
                .select("part", F.col("name").alias("conv"), "depth", "more_leaves", "more_saved",
                        F.col("centre.weight").alias("less")))
        is_centre = (F.col("conv") == F.col("centre.conv")) & (F.col("depth") == F.col("centre.depth"))
        more = lambda c: F.col(c) + F.coalesce(f"more_{c.removeprefix('all_')}", F.lit(0))
        split = keep(placed.join(path, ["part", *NODE], "left").withColumns({
            "all_leaves": more("all_leaves"), "all_saved": more("all_saved"), "is_centre": is_centre,
            "weight": F.col("weight") - F.when(is_centre, 0).otherwise(F.coalesce("less", F.lit(0))),
            "part": F.when(F.col("below") & ~is_centre, F.struct(
                F.col("after").alias("conv"), (F.col("centre.depth") + 1).alias("depth"))).otherwise(F.col("part"))}))
        ended = ended.union(split.where("is_centre").select(nodes.columns))
        large = split.where(~F.col("is_centre")).select(nodes.columns)


class Forest:
    """Parts of the tree in one task, by the position of their nodes."""

    def __init__(self, parents: list[int], weights: list[int], leaves: list[int], saved: list[int]):
        self.parents, self.weights, self.values = parents, weights, list(zip(leaves, saved))
        self.children: list[list[int]] = [[] for _ in parents]
        for node, parent in enumerate(parents):
            if parent >= 0:
                self.children[parent].append(node)
        self.gone = bytearray(len(parents))
        self.sums = [(0, 0)] * len(parents)

    def centroid(self, top: int) -> int:
        """The deepest node with at least half the weight of the part below ``top``."""
        half, node = self.weights[top], top
        while True:
            heavy = (c for c in self.children[node] if 2 * self.weights[c] >= half and not self.gone[c])
            if (child := next(heavy, -1)) < 0:
                return node
            node = child

    def total(self, top: int) -> tuple[int, int]:
        """What the nodes from ``top`` down have together, as far as they are in its part."""
        leaves = saved = 0
        ahead = [top]
        while ahead:
            node = ahead.pop()
            leaves, saved = leaves + self.values[node][0], saved + self.values[node][1]
            ahead += [c for c in self.children[node] if not self.gone[c]]
        return leaves, saved

    def roll_up(self) -> list[tuple[int, int]]:
        """For each node, the totals of its subtree."""
        parts = [node for node, parent in enumerate(self.parents) if parent < 0]
        while parts:
            top = parts.pop()
            centre = node = self.centroid(top)
            leaves, saved = self.total(centre)
            weight = self.weights[centre]
            while True:
                self.sums[node] = self.sums[node][0] + leaves, self.sums[node][1] + saved
                if node == top:
                    break
                node = self.parents[node]
                self.weights[node] -= weight
            self.gone[centre] = 1
            parts += [c for c in self.children[centre] if not self.gone[c]]
            if centre != top:
                parts.append(top)
        return self.sums


def _finish(rows: pa.Table) -> pa.RecordBatch:
    """Sums of all nodes of whole parts."""
    part = rows.column("part").combine_chunks().flatten()
    names = list(zip(*(c.to_pylist() for c in part), *(rows.column(c).to_pylist() for c in NODE)))
    places = {name: at for at, name in enumerate(names)}
    parents = [places.get((a, b, conv, depth - 1), -1)
               for (a, b, _, depth), conv in zip(names, rows.column("parent").to_pylist())]
    sums = Forest(parents, *(rows.column(c).to_pylist() for c in ("weight", "leaves", "saved"))).roll_up()
    so_far = zip(rows.column("all_leaves").to_pylist(), rows.column("all_saved").to_pylist())
    found = [(a + c, b + d) for (a, b), (c, d) in zip(sums, so_far)]
    return pa.RecordBatch.from_pydict(
        {"conv": [n[2] for n in names], "depth": [n[3] for n in names], "n_leaves": [f[0] for f in found],
         "saved_bytes": [f[1] for f in found]},
        schema=pa.schema(dict.fromkeys(("conv", "depth", "n_leaves", "saved_bytes"), pa.int64())))


def finish_small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts arrive whole, one after the other; the last of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last = batch.column("part")[-1] if batch.num_rows else None
        begin = batch.num_rows
        parts = batch.column("part").to_pylist()
        while begin and parts[begin - 1] == parts[-1]:
            begin -= 1
        if begin or held and held[-1].column("part")[-1] != last:
            held.append(batch.slice(0, begin))
            yield _finish(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(begin))
    if sum(b.num_rows for b in held):
        yield _finish(pa.Table.from_batches(held))


def digest_ends(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order,
    separated by commas."""
    run = F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",")
    runs = (rows.where("depth = length").groupBy("name", "depth", F.floor(F.col("conv") / ID_RUN).alias("run"))
            .agg(run.alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, hashlib.sha256()
        for batch in batches:
            ended: list[tuple[int, int, str]] = []
            for name, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (name, depth):
                    found.update(b",")
                else:
                    if node:
                        ended.append((*node, found.hexdigest()))
                    node, found = (name, depth), hashlib.sha256()
                found.update(ids.encode())
            if ended:
                yield pa.RecordBatch.from_pydict(dict(zip(("conv", "depth", "ends_sha256"), map(list, zip(*ended)))))
        if node:
            yield pa.RecordBatch.from_pydict({"conv": [node[0]], "depth": [node[1]],
                                              "ends_sha256": [found.hexdigest()]})

    return (runs.repartition("name", "depth").sortWithinPartitions("name", "depth", "run")
            .select("name", "depth", "ids").mapInArrow(digest, "conv long, depth long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct beginning: its smallest conversation ``conv_id`` and its ``depth``
    in turns, which name it together, ``parent_conv_id`` (the parent's), ``n_convs`` that
    begin like this, ``n_children``, and for its subtree ``n_leaves`` (nodes where all end)
    and ``saved_bytes`` (text that need not be read again); ``ends_sha256`` is a digest of the
    conversations that end there. ``conversations`` can name more, which have no turns."""
    named = [F.col(c).alias(n) for c, n in ((conv_col, "conv"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))]
    turns = turns.where(F.col(conv_col).isNotNull()).select(*named).withColumn("conv", F.col("conv").cast("long"))
    every = turns if conversations is None else conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv")).union(turns.select("conv"))
    rows = with_representatives(turns_with_nodes(turns, every))
    own = rows.where(F.col("conv") == F.col("name"))
    zero: Column = F.lit(0).cast("long")
    nodes = own.select(
        *NODE, F.col("before").alias("parent"), "weight", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), zero.alias("all_leaves"), zero.alias("all_saved"),
        F.struct(zero.alias("conv"), zero.alias("depth")).alias("part"))
    ended, small = split_large_parts(nodes, rows, task_turns)
    sums = (small.repartition("part").sortWithinPartitions("part")
            .mapInArrow(finish_small_parts, "conv long, depth long, n_leaves long, saved_bytes long")
            .union(ended.select(*NODE, "all_leaves", "all_saved")))
    children = (own.where("depth > 0").groupBy(F.col("before").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    return (own.select(*NODE, "before", "n_convs").join(sums, NODE).join(children, NODE, "left")
            .join(digest_ends(rows), NODE, "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("before").alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
