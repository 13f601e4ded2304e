"""Document operators against plain Python over small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tests.llm.samples import SCHEMA, odd_documents
from worklens.llm import line_dedup, mixing, packing, quality, sharding, simhash

SPACES = " \t\n\x0b\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


# ---- line dedup --------------------------------------------------------------------

def expected_lines(rows):
    last = line_dedup.LAST_ID
    key = lambda line: line.strip(SPACES).translate(UPPER)
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (last if doc_id is None else doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


@pytest.mark.parametrize("hot_share", [line_dedup.HOT_SHARE, 20])
def test_lines_stay_in_their_first_document(docs, rows, monkeypatch, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)  # at 20, common lines take the other way
    got = line_dedup.drop_repeated_lines(docs)
    assert {"count", "key", "first", "line", "source"} <= set(got.columns)
    assert Counter(map(tuple, got.select("doc_id", "_n_lines", "_n_dropped", "text").collect())) == expected_lines(rows)


def test_keep_bitmaps_hold_only_words_with_dropped_lines(spark):
    own = [f"only here {i} {i}" for i in range(200)]
    shared = "the line that both documents have"
    docs = spark.createDataFrame([(1, shared), (2, "\n".join([*own[:70], shared, *own[70:]]))], "doc_id long, text string")
    row, = line_dedup.keep_bitmaps(docs).collect()
    assert (row["doc"], row["n_dropped"]) == (2, 1)
    assert row["kept"] == {1: ~(1 << 6)}


# ---- SimHash -----------------------------------------------------------------------

def expected_groups(fingerprints, distance):
    """Smallest id of each group, by comparing all pairs."""
    group = {f: f for f in fingerprints}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    values = sorted(fingerprints)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                group[root(a)] = root(b)
    smallest = defaultdict(list)
    for f, ids in fingerprints.items():
        smallest[root(f)] += [i for i in ids if i is not None]
    return {f: min(smallest[root(f)], default=None) for f in values}


def test_fingerprints_follow_the_majority_of_shingle_hashes(docs, rows):
    import xxhash
    for row in simhash.fingerprints(docs.where("doc_id is not null"), 3).distinct().collect():
        text = rows[row["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] & (2**64 - 1) == want


@pytest.mark.parametrize("crowded,last_links", [(64, 20_000), (1, 3)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowded, last_links):
    from worklens.llm import components
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(components, "LAST_LINKS", last_links)
    chain = [sum(3 << 2 * j for j in range(i)) for i in range(20)]  # each two bits from the next
    lone = [0x5555555555555555 ^ (7 << 3 * i) for i in range(12)]
    values = [v - 2**64 if v >> 63 else v for v in chain + lone]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["root"] for r in components.components(simhash.close_links(distinct, 2)).collect()}
    want = expected_groups({v: [i] for i, v in enumerate(values)}, 2)
    same = lambda group: {frozenset(v for v in values if group(v) == g) for g in map(group, values)}
    assert same(lambda v: found.get(v, v)) == same(want.get)


def test_near_duplicates(docs, rows, spark):
    found = simhash.near_duplicate_groups(docs).collect()
    ids = defaultdict(list)
    for r in found:
        ids[r["fingerprint"]].append(r["doc_id"])
    want = expected_groups(ids, 2)
    assert len(found) == len(rows)
    assert all(r["component_id"] == want[r["fingerprint"]] for r in found)
    left = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in left) == sorted(set(want.values()))
    # Without words, the fingerprint is zero and links like any other.
    assert {r["component_id"] for r in found if rows[r["doc_id"] or 0][1] in ("", " \t\n ")} == {60}


def test_one_row_of_each_group_stays(spark):
    texts = ["the river was high", "a house of stone", "light in the wind"]
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[0])]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    left = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


# ---- quality -----------------------------------------------------------------------

def test_quality_counts(docs, rows):
    got = {r["doc_id"]: r for r in quality.apply_rules(quality.measure(docs)).collect()}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"], row["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again),
            sum(text.count(c) for c in quality.SYMBOLS))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_keeps_prose_and_drops_noise(spark):
    prose = "The river was high in the spring, and the people of the town went to see it. " * 1 + \
        "They had not expected that the old bridge would hold, but it did, and nobody was hurt on that day."
    noise = " ".join(f"{w}###" for w in prose.split())
    rows = quality.apply_rules(quality.measure(spark.createDataFrame([(1, prose), (2, noise)], "doc_id long, text string")))
    assert {r["doc_id"]: r["kept"] for r in rows.collect()} == {1: True, 2: False}


def test_stop_words_count_only_in_languages_with_a_list(spark):
    prose = ("Весной река поднялась высоко, и жители города пришли посмотреть на неё. Они не ждали, что старый "
             "мост выдержит, но он устоял, и никто в тот день не пострадал.")
    rows = [(1, prose, "ru"), (2, prose, "en"), (3, prose, "de-AT"), (4, prose + " ###" * 9, "ru"), (5, prose, None)]
    found = quality.apply_rules(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


# ---- packing -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_sequences_hold_every_token_once(docs, rows, tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack_documents(docs, tokenizer_path, 128, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"])
        assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p["ids"]))
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text, *_ in rows:
        if doc_id is None or doc_id == rows[10][0]:
            continue
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted(by_doc[doc_id], key=lambda p: p["piece"])
        assert [i for p in mine for i in p["ids"]] == want
        assert [p["start"] for p in mine] == list(range(0, len(want), 128))
    assert len(by_doc[rows[10][0]]) == 3 * len({p["piece"] for p in by_doc[rows[10][0]]})
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    tokens = sum(p["length"] for p in pieces)
    assert len(by_sequence) <= tokens / 128 * 1.05 + 8


def test_the_fullest_open_sequence_closes_first():
    bins = packing.OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(8) == (2, 0)  # sequence 1, with 3 left, closes
    assert bins.place(3) == (0, 6)
    assert bins.place(2) == (2, 8)


def test_copies_go_to_different_sequences(spark, scratch, tokenizer_path):
    rows = [(i, "river stone " * (i + 1)) for i in range(20)] * 4
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/copies")
    docs = spark.read.parquet(f"{scratch}/copies")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for stored in (False, True):
            packed = packing.pack_documents(docs, tokenizer_path, 2048, stored=stored).collect()
            assert len(packed) == len({(p["sequence_id"], p["doc_id"]) for p in packed}) == 80
        assert len({(p["sequence_id"] >> 40, p["doc_id"]) for p in packed}) > 40  # in one task each, 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copies_share_sequences_when_no_others_can_open():
    bins = packing.OpenSequences(10, limit=2)
    assert [bins.place(2, key=7)[0] for _ in range(4)] == [0, 1, 1, 1]


def test_words_are_tokenised_as_in_their_text(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    for text in ["I'M here, don't o'clock's", "ΣΑΣ. Å é é! naïve ªº µm İstanbul ŉ ſ ß's", "x\x1cy\x1f z",
                 "<|startoftext|> hi <|ENDOFTEXT|>x", "　x y z ́a", "... !!! a?! 4a5 ½ ² .,; a.b,c."]:
        assert words.of(text) == words.whole(text)


# ---- sharding ----------------------------------------------------------------------

def test_hilbert_curve_visits_every_cell_in_single_steps():
    import itertools
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda p: sharding.hilbert_index(p, 3))
    assert len({sharding.hilbert_index(p, 3) for p in cells}) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.assign_shards(docs, ["source", "lang", "n_chars"], 8).collect()
    assert Counter(r["id"] for r in got) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["id"]]) + 1, zlib.crc32(texts[r["id"]]))
               for r in got if r["id"] is not None)


def test_written_shards_prune_by_each_dimension(spark, scratch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 16).alias("source"),
                                    F.floor(F.col("id") / 16).alias("n_chars"))
    sharding.write_shards(docs, f"{scratch}/shards", ["source", "n_chars"], 16)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 4000
    for narrow in ("source = 's3'", "n_chars < 10"):
        assert back.where(narrow).select("shard").distinct().count() <= 6


# ---- mixing ------------------------------------------------------------------------

def test_mixture_has_the_target_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("four").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    mixed = mixing.mix_sources(docs, {"rare": 1.0, "common": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["rare"] - 15_000) < 600 and abs(counts["common"] - 15_000) < 600
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(5), {"rare": 1.0, "common": 1.0}).collect())
    assert mixed.groupBy("doc_id").count().join(mixed, "doc_id").where("count <> _copies").isEmpty()


@pytest.mark.parametrize("limit", [10_000, 0])
def test_mixing_odd_rows(docs, monkeypatch, limit):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", limit)  # at 0, rates are joined instead
    mixed = mixing.mix_sources(docs, epochs=3.0)
    assert set(docs.columns) < set(mixed.columns)
    assert mixed.where("source is null").count() > 0
    assert mixed.select("doc_id").distinct().count() > 50


def test_poisson_steps():
    import math
    assert mixing.poisson_steps(0.0) == [1.0]
    steps = mixing.poisson_steps(2.0)
    assert steps[:2] == pytest.approx([math.exp(-2), 3 * math.exp(-2)])
    assert mixing.poisson_steps(2000.0)[2000] == pytest.approx(0.5, abs=0.02)


# ---- empty tables ------------------------------------------------------------------

def test_empty_tables(no_docs, tokenizer_path):
    assert line_dedup.drop_repeated_lines(no_docs).isEmpty()
    assert simhash.near_duplicate_groups(no_docs).isEmpty()
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
    assert quality.apply_rules(quality.measure(no_docs)).isEmpty()
    assert packing.pack_documents(no_docs, tokenizer_path).isEmpty()
    assert sharding.assign_shards(no_docs, ["source", "n_chars"], 8).isEmpty()
    assert mixing.mix_sources(no_docs).isEmpty()
