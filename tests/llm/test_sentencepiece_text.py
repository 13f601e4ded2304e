"""Subword ids against those of the library, and back to the text."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tests.llm.samples import SCHEMA, odd_documents
from worklens.llm import sentencepiece_text


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_on_random_texts(model_path):
    with open(model_path, "rb") as f:
        encoder = sentencepiece_text.Encoder(f.read())
    r = random.Random(11)
    signs = [" "] * 6 + [*"aabceeinothrs.,:!?'12\n\t\r\x00"] + ["▁", "é", "é", "字", "²", "🙂", " the", "ing", ");\r\n", "<s>"]
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(40))) for _ in range(3000)]
    texts += ["", " ", " " * 1000, "a" * 3000, "字" * 50, "　\xa0 x"]
    for text in texts:
        ids = memoryview(encoder.encode(text)).cast("i").tolist()
        assert ids == encoder.processor.encode(text, add_eos=True), repr(text)


def test_odd_rows_there_and_back(spark, model_path):
    rows = odd_documents()
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", ids string").repartition(3)
    encoded = sentencepiece_text.encode(docs, model_path)
    assert "text" not in encoded.columns and {"key", "count", "source"} <= set(encoded.columns)
    processor = SentencePieceProcessor(model_file=model_path)
    want = sorted((str(row[0]), processor.encode(row[1] or "", add_eos=True)) for row in rows)
    assert sorted((str(row["doc_id"]), row["ids"]) for row in encoded.collect()) == want
    decoded = sentencepiece_text.decode(encoded, model_path, text_col="source")
    assert sorted((str(row["doc_id"]), row["source"]) for row in decoded.collect()) == sorted(
        (name, processor.decode(ids)) for name, ids in want)
    assert sentencepiece_text.decode(encoded.limit(0), model_path).isEmpty()
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert sentencepiece_text.decode(nothing, model_path).first()["text"] == ""


def test_ids_are_not_read_one_by_one():
    ids = pa.array([[*range(2000)]] * 200 + [None, []], pa.list_(pa.int32()))
    start = time.process_time()
    found = list(sentencepiece_text.id_lists(ids))
    taken = time.process_time() - start
    assert found == [row.as_py() or [] for row in ids]
    assert taken < (time.process_time() - start - taken) / 2
