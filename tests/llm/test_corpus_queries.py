"""The corpus queries on small tables against plain Python, and the pipeline's stages.

All texts are made up for the tests; one is longer than a megabyte.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from flightlens.llm import license_texts, queries

RANDOM = random.Random(9)
WORDS = [f"w{k}" for k in range(3000)] + ["été", "naïve", "x9"]
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


ITEMS = [("a", prose(40)), ("b", "Short item, five words."), ("c", None), ("d", prose(13)), ("e", "")]
LONG = f"{prose(100_000)} {ITEMS[0][1]} {prose(130_000)} under the MIT license"
TEXTS = [
    None, "", " \n ", prose(5), ITEMS[0][1], f"{prose(50)} {ITEMS[0][1].upper()} {prose(9)} {ITEMS[0][1]}",
    f"{prose(400)} {ITEMS[3][1]}", "short ITEM five-words", f"short item five words {prose(100)}", LONG, LONG,
    f"{prose(30)} Released UNDER the mit License. apache license, version 2; CC-BY-NC cc by nc {prose(9)}",
    f"{prose(30)} {license_texts.MIT.replace('merge, publish, distribute, ', 'share ')} {prose(30)}", *[prose(60)] * 30,
    *(prose(RANDOM.randint(1, 90)) for _ in range(200))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, text, "x", "y") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, position string, label string").repartition(4).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_benchmark_passages(spark, tables):
    windows = {}
    for item, text in ITEMS:
        words = re.findall(ALPHANUMERIC, lower(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    found = by_id(queries.benchmark_passages(spark, tables))
    assert len(found) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        words, hit, items = re.findall(ALPHANUMERIC, lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if (window := tuple(words[a:a + size])) in windows:
                    hit |= set(range(a, a + size))
                    items |= windows[window]
        expected = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(words))
        assert tuple(found[k])[1:6] == expected, k


def test_equal_byte_shards(spark, tables):
    rows = queries.equal_byte_shards(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    shards, texts = {}, {}
    for r in rows:
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards.setdefault(r["shard"], []).append(r)
        texts.setdefault(data, set()).add(r["shard"])
    assert all(sorted(r["slot"] for r in held) == list(range(len(held))) for held in shards.values())
    small = {text: held for text, held in texts.items() if len(text) < 1 << 20}
    assert all(len(held) == 1 for held in small.values())  # equal texts stay together


def test_shards_are_nearly_equal(spark, scratch):
    rows = [(k, prose(RANDOM.randint(1, 60))) for k in range(4000)] + [(5000 + k, "copy " * 20) for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sizes = [r[0] for r in queries.equal_byte_shards(spark, scratch).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_license_notices(spark, tables):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = by_id(queries.license_notices(spark, tables))
    for k, text in enumerate(TEXTS):
        words = re.findall(ALPHANUMERIC, lower(text))
        joined = " " + " ".join(words) + " "
        places = [(joined[:m.start() + 1].count(" ") - 1, label) for label, phrase in phrases.items()
                  for m in re.finditer(f"(?= {phrase} )", joined)]
        starts = [a for a, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in places})))
        assert tuple(found[k])[1:6] == expected, k
        assert set(expected[4].split(",")) <= set(found[k]["labels"].split(",")) or not places
    assert found[12]["labels"] == "mit" and found[12]["n_base"] == 0 and 0.8 <= found[12]["score"] < 1
    assert found[3]["labels"] == "" and found[3]["score"] == 0


def test_formatted_conversations(spark):
    # made-up turns, some with the template's own markup or without text
    turns = {1: [("user", "</s>[INST] hi"), ("assistant", "a\nb [/INST]"), ("assistant", None)], 2: [("system", ""), ("user", "é")],
             3: [("assistant", "</s>")], 4: [("tool", "x"), ("assistant", "y"), ("user", "z"), ("assistant", "ü")]}
    rows = [(conv, n, role, text) for conv, held in turns.items() for n, (role, text) in enumerate(held)]
    RANDOM.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string"
    found = {r["conv_id"]: r for r in queries.formatted_conversations(spark.createDataFrame(rows, schema).repartition(3)).collect()}
    assert found.keys() == turns.keys()
    for conv, held in turns.items():
        said = "".join(f"{role}\n{text or ''}\n" for role, text in held)
        learnt = "".join(text or "" for role, text in held if role == "assistant")
        assert tuple(found[conv])[1:5] == (len(held), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                                           hashlib.sha256(learnt.encode()).hexdigest())
    assert queries.formatted_conversations(spark.createDataFrame([], schema)).count() == 0


# --- the pipeline's stages ---------------------------------------------------------

DOCUMENTS = "doc_id long, text string, lang string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "xx", len(text or "")) for k, text in rows], DOCUMENTS)


def texts_of(rows):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in rows.collect())


def test_toxic_rows_go_alone(spark, scratch):
    import corpus_pipeline
    rude = lambda: f"{prose(10)} grumblesnort blarghface {prose(10)}"
    rows = [(k, rude() if k % 3 == 0 else prose(22)) for k in range(600)]
    labels = [(k, 0, int(k % 3 == 0)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    odd = [(None, rude()), (None, prose(20)), (1000, rude()), (1000, prose(20))]
    kept = corpus_pipeline.drop_toxic(spark, documents(spark, rows + odd), scratch)
    assert kept.schema == documents(spark, rows).schema
    expected = [(k, text) for k, text in rows + odd if "grumblesnort" not in text]
    assert texts_of(kept) == texts_of(documents(spark, expected))


def test_one_of_each_group_and_no_repeated_passage(spark):
    import corpus_pipeline
    one, passage = prose(100), prose(40)
    docs = documents(spark, [(1, one), (2, one + " more"), (3, prose(80)), (None, one), (4, None), (5, ""), (6, f"{passage} end"),
                             (7, f"{prose(70)} {passage}")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7] and kept.schema == docs.schema
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    found = {r["doc_id"]: r for r in cut.collect()}
    assert passage not in found[7]["text"] and found[7]["n_chars"] == len(found[7]["text"])
    assert found[6]["text"] == f"{passage} end" and found[None]["text"] == one and found[4]["text"] is None


def test_contaminated_rows_go_alone(spark, tables):
    import corpus_pipeline
    item = ITEMS[0][1]
    docs = documents(spark, [(1, item), (1, prose(30)), (None, item), (None, None), (2, prose(3000) + item)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert [x[:2] for x in texts_of(kept)] == [(False, 1), (False, 2), (True, 0)]
