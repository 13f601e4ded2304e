"""Text to the token ids of a SentencePiece model, and back.

The model merges neighbouring pieces, best score first, until nothing merges. Each prefix of
a text has exactly one last token, and a token can follow another exactly if merging the text
of just these two gives back both. So one pass over the places where pieces of the vocabulary
occur finds the last token of every prefix, and going back from the end of the text through
this table gives its ids, in time that grows with the length of the text only. Where no piece
of the vocabulary joins two words, words are handled one by one and remembered.

For models of the merge type ("bpe") without symbols defined by the user.

Defined cases: null text is empty, and an empty text has the end id only. Characters that no
piece covers become their UTF-8 bytes' ids, or the unknown id in models without those. Null
ids decode to empty text. Rows that repeat give equal rows, and an empty table stays empty.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
# Letters with what stands before them; line ends stand apart.
NUMBERS = r"\d_²³¹¼-¾"
WORDS = rf"{SPACE}*(?:[^\W{NUMBERS}]+|(?:[^\w\n{SPACE}]|[{NUMBERS}])+[^\W{NUMBERS}]*)|{SPACE}+|\n+"
# What a Python worker remembers: ids of words and of their parts, and which pieces can follow.
CACHED = 200_000
# So many texts are encoded before their ids are handed on.
TEXTS = 1_000
# Long texts are cut between words and encoded piece by piece.
SLICE_CHARS = 1 << 20
NEVER = float("-inf")
pack = struct.Struct("<i").pack


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    It is sent to the tasks as its model alone, and tasks that share a Python worker share
    what it remembers.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        number = range(self.processor.vocab_size())
        is_special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte,
                      self.processor.is_unused)
        ids = {self.processor.id_to_piece(i): i for i in number if not any(test(i) for test in is_special)}
        self.codes = {piece: pack(i) for piece, i in ids.items()}
        self.scores = {piece: self.processor.get_score(i) for piece, i in ids.items()}
        self.pieces = ahocorasick.Automaton()
        for piece in ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.parts = re.compile(WORDS)
        self.by_word = all(self.parts.fullmatch(piece) for piece in ids)
        self.ids_of_word = lru_cache(CACHED)(self._ids_of_word)
        self.ids_of_part = lru_cache(CACHED)(self._ids_of_part)
        self.merges = lru_cache(None)(self._merges)
        self.can_follow = lru_cache(CACHED)(self._can_follow)

    def __reduce__(self) -> tuple:
        return Encoder, (self.model,)

    def _merges(self, piece: str) -> list[tuple[str, str, float]]:
        """How a piece comes about: its first and last part before each merge, with the
        merge's score, and in the end."""
        parts, steps = [*piece], []
        while True:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NEVER)
            steps.append((parts[0], parts[-1], best))
            if best == NEVER:
                return steps
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _can_follow(self, before: str, piece: str) -> bool:
        """Whether merging the text of both gives back both: their own merges take place,
        best score first and of equal ones the first, before any across the border would."""
        after = self.merges(piece)
        if after[-1][0] != piece or not before:
            return after[-1][0] == piece
        steps, i, j = self.merges(before), 0, 0
        while True:
            across = self.scores.get(steps[i][1] + after[j][0], NEVER)
            left, right = steps[i][2], after[j][2]
            if across > left and across >= right:
                return False
            if left == right == NEVER:
                return True
            if left >= right:
                i += 1
            else:
                j += 1

    def _spelled(self, char: str) -> bytes:
        """Ids of a character without a piece."""
        unknown = self.processor.unk_id()
        found = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in char.encode()]
        return pack(unknown) if unknown in found else b"".join(map(pack, found))

    def _ids_of_part(self, part: str) -> bytes:
        last = [*part, ""]  # the last token of each prefix, by its last character; in the end that of the empty one
        done = -1
        for at, piece in self.pieces.iter(part):
            if at != done and self.can_follow(last[at - len(piece)], piece):
                last[at] = piece
                done = at
        found, at = [], len(part) - 1
        while at >= 0:
            piece = last[at]
            found.append(self.codes.get(piece) or self._spelled(piece))
            at -= len(piece)
        return b"".join(reversed(found))

    def _ids_of_word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        if word.isalpha():
            return self.ids_of_part(SPACE + word)
        return b"".join(map(self.ids_of_part, self.parts.findall(SPACE + word)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text and the end id."""
        text = self.processor.normalize(text)
        end = pack(self.processor.eos_id())
        if not self.by_word:
            return self._ids_of_part(text) + end
        if not text.startswith(SPACE) or 2 * SPACE in text:
            return b"".join(map(self.ids_of_part, map(itemgetter(0), self.parts.finditer(text)))) + end
        found, at = [], 0
        while at < len(text):
            begin, at = at + 1, text.find(SPACE, at + SLICE_CHARS)
            at = len(text) if at < 0 else at
            found.append(b"".join(map(self.ids_of_word, text[begin:at].split(SPACE))))
        return b"".join(found) + end


def read_model(model_path: str) -> bytes:
    """The model file is read here and sent to the tasks."""
    with open(model_path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of their text in ``ids_col``, in place of the text. A
    column that has that name already is replaced."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_model(model_path)))
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*others, F.col(text_col).alias(ids_col))
    schema = rows.withColumn(ids_col, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            found = [encoder.value.encode(text.as_py() or "") for text in batch.columns[-1]]
            ends = pa.array([0, *accumulate(len(ids) // 4 for ids in found)], pa.int32())
            values = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(found))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, values)],
                                             schema.names)

    return rows.mapInArrow(run, schema)


def id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each row as a list, taken over as a whole and not id by id."""
    for row in ids:
        yield row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []


def decode(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of their token ids in ``text_col``. A column that has that name
    already is replaced."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(*others, F.col(ids_col).alias(text_col))
    schema = rows.withColumn(rows.columns[-1], F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        decoded = SentencePieceProcessor(model_proto=model.value).decode
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            texts = pa.array(map(decoded, id_lists(batch.columns[-1])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return rows.mapInArrow(run, schema)
