"""Hard negatives and vector codes against plain Python, languages by held-out accuracy; odd rows included."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import language, negatives, queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, position string, codes string, wish string"


def invented_vectors(seed: int, rows: int, size: int = 12):
    """Clustered vectors with repeats and ties, and some that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    found = []
    for k in range(rows):
        vector = (centres[k % 4] + 0.3 * rng.normal(size=size)).round(1 if k % 3 else 3)
        found.append((k, vector.tolist(), int(k % 4 + k % 5 == 0)))
    found[7] = (7, found[6][1], found[6][2])
    odd = [None, [], [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.0] * size, [1.0]]
    return found + [(rows + k, x, 1) for k, x in enumerate(odd)] + [(rows + 50, found[3][1], None)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3)


def scaled(rows, scale, size=12):
    return {k: [int(np.floor(float(np.float32(x)) * scale)) for x in [*vector, *[0.0] * (size - len(vector))]]
            for k, vector, _ in rows if vector is not None and all(x is not None and np.isfinite(x) for x in vector)}


def hard_negatives(rows):
    numbers = scaled(rows, 256)
    label = {k: x for k, _, x in rows if k in numbers and x is not None}
    found = set()
    for anchor in (x for x in label if x % 50 == 0):
        score = {k: sum(a * b for a, b in zip(numbers[anchor], numbers[k])) for k in label if k != anchor}
        order = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in order if label[k] == label[anchor]][:5]:
            fit = [k for k in order if label[k] != label[anchor]
                   and 50 * score[positive] <= 100 * score[k] <= 95 * score[positive]]
            found |= {(anchor, positive, n, k, score[positive], score[k]) for n, k in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("anchors", [8192, 2], ids=["one block", "several blocks"])
def test_hard_negatives(spark, monkeypatch, anchors):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    rows = invented_vectors(1, 320)
    found = [tuple(r) for r in queries.hard_negatives(frame(spark, rows)).collect()]
    expected = hard_negatives(rows)
    assert len(expected) > 50 and len(found) == len(expected) and set(found) == expected


def test_intervals_hold_every_score():
    rng = np.random.default_rng(3)
    values = np.rint(rng.normal(size=(200, 70)) * 256)
    values[5], values[6] = values[4], 0
    turn = negatives.rotation(70)
    low, high = negatives.Query(values, turn).intervals(slice(0, 200), negatives.Codes.of(values, turn), slice(0, 200))
    score = values @ values.T
    assert (low <= score).all() and (score <= high).all()
    # signs leave out 0.6 of a vector's length, so most vectors are known to score below 0.8 of the best
    assert (high[:6] < 0.8 * score.diagonal()[:6, None]).mean() > 0.8


def codes(rows):
    numbers = scaled(rows, 1024)
    parts = {k: [x[3 * p:3 * p + 3] for p in range(4)] for k, x in numbers.items()}
    books = [[parts[k][p] for k in sorted(parts)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            held = {}
            for part in parts.values():
                held.setdefault(nearest(part[p], book)[1], []).append(part[p])
            for n, members in held.items():
                book[n] = [sum(x) // len(members) for x in zip(*members)]
    found = {k: [nearest(part[p], books[p]) for p in range(4)] for k, part in parts.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {k: ("".join(f"{n:02x}" for _, n in x), sum(e for e, _ in x)) for k, x in found.items()}, digest


def test_vector_codes(spark, scratch):
    rows = invented_vectors(2, 330)
    frame(spark, rows).write.parquet(f"{scratch}/embeddings.parquet")
    found = {r["vec_id"]: r for r in queries.compressed_vectors(spark, scratch).collect()}
    expected, digest = codes(rows)
    assert {k: (r["code"], r["error"]) for k, r in found.items()} == expected
    assert {r["codebooks_sha256"] for r in found.values()} == {digest}
    label = {k: x for k, _, x in rows}
    for k, r in found.items():
        assert r["label_error"] == sum(error for n, (_, error) in expected.items() if label[n] == label[k])


def test_tables_without_vectors(spark):
    empty = frame(spark, [(1, None, 1), (50, [None], 2)])
    for rows in (empty, empty.limit(0)):
        assert queries.hard_negatives(rows).count() == 0
        assert vector_codes.compress(rows)[0].count() == 0


def test_nearest_entry_for_any_shape():
    rng = np.random.default_rng(5)
    for rows, size, entries in ((0, 3, 4), (1, 1, 1), (1500, 2, 7), (1100, 5, 30)):
        parts, book = rng.integers(-3, 4, (rows, size)), rng.integers(-3, 4, (entries, size))
        every = ((parts[:, None] - book) ** 2).sum(2)
        code, error = vector_codes.nearest(parts, book)
        assert (code == every.argmin(1)).all() and (error == every.min(1)).all()


# invented words of three invented languages
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["schta", "grö", "lund", "fex"], "cc": ["ий", "ов", "да", "ки"]}


def invented_text(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages(spark):
    rng = random.Random(4)
    known = [(k, invented_text(lang, rng, rng.randint(1, 60)), lang) for k, lang in enumerate(rng.choices("aa bb cc".split(), [8, 1, 1], k=300))]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "123 ... 4!", "cc"), (None, "kato miru", None), (3, known[3][1], known[3][2])]
    schema = "doc_id long, text string, lang string"
    model = language.fit(spark.createDataFrame(known + odd, schema).withColumn("place", F.lit("x")))
    assert model.languages == ["aa", "bb", "cc"]
    long = (2000, invented_text("bb", rng, 300_000), "bb")  # over a megabyte
    fresh = [long] + [(3000 + k, invented_text(lang, rng, 12), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 30)]
    found = language.predict(spark.createDataFrame(fresh + odd, schema), model).collect()
    assert len(found) == len(fresh) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    told = {r["doc_id"]: r["lang_pred"] for r in found}
    assert sum(told[k] == lang for k, _, lang in fresh) >= 90 and told[2000] == "bb"
    assert told[1000] == told[1001] == told[1002] == "und" and told[None] == "aa"


def test_languages_without_labels(spark):
    nothing = spark.createDataFrame([(1, "kato", None), (2, None, "aa")], "doc_id long, text string, lang string")
    for rows in (nothing, nothing.limit(0)):
        model = language.fit(rows)
        assert {(r["lang_pred"], r["score"]) for r in language.predict(nothing, model).collect()} == {("und", 0.0)}


def test_presence_equals_the_distinct_sequences():
    texts = [b"", b"abcab", b"Zz", b"", b"q" * 9]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    whole = language.presence(data, offsets)
    assert whole.sum(1).tolist() == [len({t.lower()[a:a + n] for n in range(1, 5) for a in range(len(t) - n + 1)}) for t in texts]
    piecewise, language._BYTES = None, 3
    try:
        piecewise = language.presence(data, offsets)
    finally:
        language._BYTES = 1 << 20
    assert (whole == piecewise).all()
