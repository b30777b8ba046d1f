"""The corpus operators against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm import (
    chat, decontamination, embeddings, licenses, minhash, packing, repeated_passages, sharding, texts, toxicity, wavelet,
    word_join)

# columns with names that the operators use themselves
SCHEMA = "doc_id long, text string, start string, kept string, component string"
RANDOM = random.Random(5)
WORDS = [f"w{k}" for k in range(400)] + ["été", "straße", "don't", "a1b2"]
PASSAGE = " ".join(RANDOM.choices(WORDS, k=60))


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


BASE = prose(80)
TEXTS = [None, "", "   ", "one two", "One TWO", BASE, BASE, BASE + " more", BASE.replace("w1", "x1", 1), prose(50),
         f"{prose(9)} {PASSAGE}, {prose(4)}", f"{PASSAGE} {prose(9)} {PASSAGE}", "é" * 150, "é" * 160, prose(3000),
         "Released under the MIT License. Apache License, Version 2.0", "<|endoftext|> ... 2024", "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext", "|> plain <|endoftext|>"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, text, "x", "y", "z") for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect()}


def test_scans_of_many_texts_stay_small():
    """A worker process holds the numbers of a small part of a batch at a time, not of the whole batch."""
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": [prose(400)] * 1000, "turn": range(1000), "toxic": [0] * 1000})
    for scan in (minhash._signatures, minhash._full_sets, toxicity._distinct_features):
        tracemalloc.start()
        try:
            assert sum(len(found) for found in scan(iter([batch]))) == len(batch)
            assert tracemalloc.get_traced_memory()[1] < 10 * batch.nbytes
        finally:
            tracemalloc.stop()


@pytest.mark.parametrize("matrix_bits", [minhash.MATRIX_BITS, 0], ids=["matrix", "long texts"])
def test_near_duplicates(documents, monkeypatch, matrix_bits):
    monkeypatch.setattr(minhash, "MATRIX_BITS", matrix_bits)
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(minhash.near_duplicates(documents))
    assert [(found[k].n_shingles, found[k].component_id, found[k].kept) for k in range(len(TEXTS))] == [
        (len(x), c, c == k) for k, (x, c) in enumerate(zip(sets, component))]


def test_words_hold_every_letter_digit_and_non_ascii_character(spark):
    characters = "".join(map(chr, [*range(0x3000), 0xD7FF, 0xE000, 0xFFFD, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]))
    rows = [(characters,), (" ".join(characters),), (None,), ("",), (" .\n",)]
    found = spark.createDataFrame(rows, "text string").select(texts.alphanumeric_words(F.col("text"))).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert [r[0] for r in found] == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower)) for text, in rows]


def test_counting_words_splits_each_text_once(spark, documents):
    vocabulary = spark.createDataFrame([("one",), ("ONE",), ("absent",), ("",), (None,)], "word string")
    counted = word_join.rarity(documents, vocabulary)
    assert {(r.word, r.frequency) for r in counted.collect()} == {("one", 2), ("ONE", 0), ("absent", 0), ("", 0), (None, 0)}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_contamination(spark, documents):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE), (3, "one two"), (4, None), (5, "")],
                                      "item_id long, text string")
    found = by_id(decontamination.contamination(documents, benchmark))
    assert [found[k].n_hit for k in (0, 3, 4, 9)] == [0, 2, 2, 0]
    n = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", PASSAGE))
    assert found[10].n_hit == n and found[11].n_hit == 2 * n and found[11]["items"] == ["1", "2"]
    assert found[10].contaminated and not found[9].contaminated and found[0].n_words == 0


def test_packing_round_trip(documents, definition):
    pieces = packing.pack(packing.token_pieces(documents, definition, end_id=1)).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    for k, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.CAPACITY


def test_repeated_passages(documents):
    seen, expected = set(), []
    for text in TEXTS:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = True
            seen.add(window)
        expected.append((len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = by_id(repeated_passages.remove_repeated_passages(documents))
    assert [(found[k].n_bytes, found[k].n_removed, bytes(found[k].kept)) for k in range(len(TEXTS))] == expected
    for row in repeated_passages.remove_repeated_passages(documents, whole_characters=True).collect():
        bytes(row.kept).decode("utf-8")


def test_many_segments_of_one_anchor(documents, monkeypatch):
    expected = by_id(repeated_passages.remove_repeated_passages(documents))
    monkeypatch.setattr(repeated_passages, "BLOCK_SEGMENTS", 1)
    assert by_id(repeated_passages.remove_repeated_passages(documents)) == expected


def test_window_ranks():
    data = np.frombuffer(("abcab" * 50 + prose(30) + "abcab" * 50).encode(), np.uint8)
    ranks = repeated_passages.window_ranks(data)
    places = range(len(data) - 99)
    windows = [data[k:k + 100].tobytes() for k in places]
    order = {w: k for k, w in enumerate(sorted(set(windows)))}
    known = {}
    assert all(known.setdefault(ranks[k], order[windows[k]]) == order[windows[k]] for k in places)
    assert sorted(known, key=known.get) == sorted(known) and len(known) == len(order)


def test_shards(documents):
    rows = sharding.shard_documents(documents, shards=3).collect()
    assert len(rows) == len(TEXTS)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert {r.doc_id: r.text_crc32 for r in rows}[12] == zlib.crc32(TEXTS[12].encode())


def test_best_fit_takes_the_tightest_shard():
    placed = sharding.best_fit_decreasing({"a": 70, "b": 50, "c": 29, "d": 48}, 100)
    assert placed == {"a": 0, "b": 1, "d": 1, "c": 0}


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 24))
    rows[30:40] = rows[:10] + rng.normal(size=(10, 24)) * 0.3
    rows[40:44] = rows[0]
    data = [(k, [float(x) for x in v], "x") for k, v in enumerate(rows)]
    data += [(90, None, "x"), (91, [0.0] * 24, "x"), (92, [float("nan")] * 24, "x"), (93, [None] * 24, "x")]
    found = by_id(embeddings.near_vectors(spark.createDataFrame(
        data, "vec_id long, embedding array<double>, links string")), "vec_id")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert [found[k].n_links for k in range(60)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert found[40].component_id == 0 and not found[40].kept
    # so many blocks that some are empty
    monkeypatch.setattr(embeddings, "BLOCK_BYTES", 1 << 10)
    again = embeddings.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, links string"))
    assert by_id(again, "vec_id") == found
    assert all(found[k].n_links == 0 and found[k].kept for k in (90, 91, 92, 93))


def test_toxicity_learns_invented_words(spark):
    rows = [(k, f"{prose(30)} {'grumblesnort' if k % 4 == 0 else ''} {prose(20)}", k % 4 == 0) for k in range(600)]
    frame = spark.createDataFrame([(k, t, int(y)) for k, t, y in rows] + [(900, None, None)],
                                  "doc_id long, text string, toxic int")
    weights = toxicity.fit(frame, frame.where("doc_id < 400"))
    found = by_id(toxicity.score(frame, weights))
    right = sum((found[k].score >= 0.3) == y for k, _, y in rows[400:])
    assert right >= 190
    # a quarter of the examples is toxic, and an empty text says nothing beyond that
    assert abs(found[900].score - 0.25) < 0.1
    assert np.count_nonzero(weights) < 2000


def test_licenses(documents):
    found = by_id(licenses.license_blocks(documents))
    exact = {(b.label, b.start) for b in found[15].blocks if b.exact}
    assert exact == {("mit", 1), ("apache-2", 5)} and found[0].blocks == [] and found[15].n_words == 10


def test_chat_texts_come_back(spark):
    # invented texts that look like the template's own markup
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <s>", "", "a[/ROLE]b", "plain\n"]
    turns = [(role, text) for role in ("user", "assistant", "system", "tool [/ROLE]") for text in texts]
    records = spark.createDataFrame([(1, turns)], "conv_id long, turns array<struct<role:string,text:string>>")
    formatted = chat.format_chats(records).select(F.array_join(F.transform("segments", lambda x: x["text"]), "").alias("f"))
    assert [tuple(x) for x in formatted.select(chat.read_turns(F.col("f"))).first()[0]] == turns


def test_chat_layouts(spark):
    def turns(rows, schema):
        return [tuple(x) for x in chat.canonical_turns(spark.createDataFrame(rows, schema)).first().turns]
    assert turns([(1, "q", "a")], "conv_id long, prompt string, response string") == [("user", "q"), ("assistant", "a")]
    assert turns([(1, "do", None, "done")], "conv_id long, instruction string, input string, output string") == [
        ("user", "do"), ("assistant", "done")]
    assert turns([(1, [("human", "q"), ("gpt", None)])],
                 "conv_id long, conversations array<struct<from:string,value:string>>") == [("user", "q"), ("assistant", "")]
    with pytest.raises(ValueError, match="no mapping"):
        turns([(1, "q")], "conv_id long, unknown string")


def test_token_files_round_trip(documents, definition):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    found, start = by_id(wavelet.written_tokens(documents, definition, end_id=2)), 0
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all() and all(matrix.access(k) == ids[k] for k in (0, 511, 512, 2999))
    places = np.flatnonzero(ids == 7)
    assert matrix.count(7) == len(places) and matrix.count(7, 1000) == (places < 1000).sum() and matrix.count(60) == 0
    assert [matrix.find(7, k) for k in range(len(places))] == places.tolist()


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (minhash.near_duplicates(none), decontamination.contamination(none, items),
                  packing.pack(packing.token_pieces(none, definition, end_id=1)),
                  repeated_passages.remove_repeated_passages(none), sharding.shard_documents(none),
                  embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                  toxicity.score(none, toxicity.fit(none, labels)), licenses.license_blocks(none),
                  wavelet.written_tokens(none, definition, end_id=2)):
        assert found.count() == 0


def test_rows_without_or_with_shared_ids(spark, definition):
    rows = spark.createDataFrame([(None, BASE), (7, BASE), (7, BASE), (7, prose(60))], "doc_id long, text string")
    items = spark.createDataFrame([(None, BASE)], "item_id long, text string")
    assert minhash.near_duplicates(rows).where("doc_id is null").first().kept
    assert decontamination.contamination(rows, items).count() == 3
    assert repeated_passages.remove_repeated_passages(rows).agg(F.sum("n_removed")).first()[0] == 0
    assert sharding.shard_documents(rows).count() == 4
    assert wavelet.written_tokens(rows, definition, end_id=2).agg(F.countDistinct("start")).first()[0] == 4
