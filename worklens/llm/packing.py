"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest. Pieces are then
placed one by one, each where it leaves the least space: bounded-space online best fit. A
fixed number of sequences is open at a time; when a new one is needed beyond that, the
fullest open one is closed. Copies of a document go to different sequences, as long as
there are others.

Defined cases: null text is empty. Every document ends with one separator token, so an
empty one has length 1. Rows that repeat are packed each time. An empty table gives no
sequences.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = b"\0\0\0\0"
CACHED_WORDS = 1_000_000
# Information separators: white space to Python, but not to the tokenizer.
ODD_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordIds(dict):
    """Token ids of each white-space separated word, as little-endian 32-bit integers.

    The tokenizer never joins text across white space, so a text's ids are its words' ids
    in a row. Plain words go to the model directly, without the steps that leave them as
    they are.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        # The model reads bytes as characters: printable ones as themselves, the others
        # as the characters from U+0100 on.
        shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        low = word.lower()
        if low.isalpha() and word.isalpha() and max(low) < "ƀ":
            if low != word:
                ids = self[low]
            else:
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(self.shown)
                ids = pack_ids([t.id for t in self.model.tokenize(word)])
                self[low] = ids
                return ids
        elif len(word) > 1 and word[-1] in ".,;:!?" and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of(self, text: str) -> bytes:
        if any(c in text for c in ODD_SPACES):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 64 else struct.pack(f"<{len(ids)}I", *ids)


class OpenSequences:
    """The open sequences of one task, found by their free space.

    Bit f of ``sizes`` is set while a sequence with f free tokens is open.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes, self.open, self.made = 0, 0, 0
        self.held: dict[int, set[int]] = {}  # what each open sequence holds

    def _take(self, free: int, at: int = -1) -> int:
        found = self.by_free[free]
        number = found.pop(at)
        if not found:
            self.sizes ^= 1 << free
        self.open -= 1
        return number

    def _find(self, length: int, key: int | None) -> tuple[int, int] | None:
        """The free space of the tightest sequence with room that holds no copy of the
        piece, and where it is among those with that space. If all hold one and no more
        can be open, the tightest."""
        fitting = tightest = self.sizes >> length
        while fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self.by_free[free]
            for at in range(len(found) - 1, -1, -1):
                if key not in self.held[found[at]]:
                    return free, at
            fitting &= fitting - 1
        if tightest and self.open == self.limit:
            return length + (tightest & -tightest).bit_length() - 1, -1
        return None

    def place(self, length: int, key: int | None = None) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens. Copies of a piece have the
        same ``key``."""
        found = self._find(length, key)
        if found:
            free, number = found[0], self._take(*found)
        else:
            free, number = self.capacity, self.made
            self.made += 1
            if self.open == self.limit and length < free:
                del self.held[self._take((self.sizes & -self.sizes).bit_length() - 1)]  # closes the fullest
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.sizes |= 1 << left
            self.open += 1
            held = self.held.setdefault(number, set())
            if key is not None:
                held.add(key)
        else:
            self.held.pop(number, None)
        return number, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's pieces. The
    tokenizer file is read here and sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, step = WordIds(shared.value), 4 * capacity
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens = words.of(text.as_py() or "") + SEPARATOR
                for p, at in enumerate(range(0, len(tokens), step)):
                    part = tokens[at:at + step]
                    row.append(i)
                    piece.append(p)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                       pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                ends = pa.array([0, *accumulate(length)], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), sum(length), [None, pa.py_buffer(b"".join(ids))])
                columns.append(pa.ListArray.from_arrays(ends, values))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(cut, schema)


def best_fit(pieces: DataFrame, capacity: int, open_sequences: int = 4096, stored: bool = False) -> DataFrame:
    """``pieces``, which have ``doc_id``, ``piece``, ``length`` and ``ids_crc32``, with
    ``sequence_id`` and ``offset``.

    Pieces are dealt to tasks by a hash, and every task packs its own, in an order that
    depends on the pieces alone, so that a task that runs again packs them the same way.
    Where the documents are ``stored``, their place counts in the hash, too, so that copies
    of a document go to different tasks. Of the pieces that arrive together in one batch,
    the longest go first: this leaves almost no space unused, where a random order leaves
    about 1 %.
    """
    keyed = pieces.withColumn("_key", F.xxhash64("doc_id", "piece", "ids_crc32"))
    order = F.xxhash64("_key", F.monotonically_increasing_id()) if stored else F.col("_key")
    dealt = (keyed.withColumn("_order", order).repartition("_order")
             .sortWithinPartitions("_order").drop("_order"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("length"), sort_keys=[("", "descending")]))
            placed = [sequences.place(n, key) for n, key in zip(batch.column("length").to_pylist(),
                                                                batch.column("_key").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([task + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False, stored: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences; ``with_ids`` adds
    its token ids. ``stored`` says that ``docs`` is read from files as it is, in an order
    that stays the same; copies of a document are then dealt to different tasks."""
    pieces = token_pieces(docs, tokenizer_path, capacity, id_col, text_col, with_ids)
    return best_fit(pieces, capacity, stored=stored)
