"""A toxicity score from words, word pairs and skip-grams.

The model is a logistic regression over hashed features, trained online by the
FTRL-proximal rule: each weight has a learning rate of its own, and the L1 term
keeps weights without clear evidence at exactly zero. The weights that remain
are few and travel to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts

BUCKETS = 1 << 18
#: About this many labelled documents train the model, chosen by a hash of their ids.
TRAINING_ROWS = 30_000
ALPHA, BETA, L1, L2 = 0.3, 1.0, 2.0, 1.0

_PAIR, _SKIP = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
_SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, pairs of neighbours and pairs with one word between, and the text of each."""
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, texts.ALPHANUMERIC)
    words = texts.Fingerprints(data).of(starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found = [words], [owner]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = np.flatnonzero(owner[gap:] == owner[:-gap])
        found[0].append(texts.mix(words[same] * factor + words[same + gap]))
        found[1].append(owner[same])
    return (np.concatenate(found[0]) >> _SHIFT).astype(np.int64), np.concatenate(found[1])


def train(examples: Iterator[tuple[np.ndarray, int]]) -> np.ndarray:
    """The weights after one pass over examples of distinct buckets and a label; the last one is the bias."""
    sums, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        z, n = sums[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == BUCKETS, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for buckets, label in examples:
        at = np.append(buckets, BUCKETS)
        w = weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        rate = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / ALPHA
        sums[at] += slope - rate * w
        squares[at] += slope * slope
    return weights(np.arange(BUCKETS + 1))


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in texts.slices(batches, limit=texts.SMALL_SLICE_BYTES):
        buckets, owner = features(data, offsets)
        keys = np.unique(owner * BUCKETS + buckets)
        cuts = np.searchsorted(keys, np.arange(len(batch) + 1) * BUCKETS)
        rows = [(keys[a:b] % BUCKETS).astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("toxic"), pa.array(rows, pa.binary())],
                                         ["turn", "toxic", "buckets"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = train((np.frombuffer(x.as_buffer(), np.int32), y) for batch in batches
                    for x, y in zip(batch.column("buckets"), batch.column("toxic").to_pylist()))
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["bucket", "weight"])


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from about ``rows`` of the ``labels`` (``doc_id, toxic``).

    Labels that are null, and those without a document, are left out; of labels
    that share a ``doc_id`` the largest counts. Without any label all weights
    are zero.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).withColumn("turn", F.xxhash64("doc_id", F.lit(1)))
    count = known.count()
    if count > rows:
        known = known.where(F.pmod("turn", F.lit(1_000_000)) < int(1_000_000 * rows / count))
    # bounded by the number of training rows
    examples = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("turn", "toxic", "text")
    examples = examples.mapInArrow(_distinct_features, "turn long, toxic int, buckets binary")
    found = examples.repartition(1).sortWithinPartitions("turn").mapInArrow(_fitted, "bucket long, weight double")
    weights = np.zeros(BUCKETS + 1)
    for bucket, weight in found.collect():  # at most one row for each bucket
        weights[bucket] = weight
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row: the chance that its text is toxic. A null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch, data, offsets in texts.slices(batches, limit=texts.SMALL_SLICE_BYTES):
            buckets, owner = features(data, offsets)
            told = np.flatnonzero(weights[buckets])
            keys = np.unique(owner[told] * BUCKETS + buckets[told])
            total = np.bincount(keys // BUCKETS, weights[keys % BUCKETS], len(batch)) + weights[BUCKETS]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))],
                                             ["doc_id", "score"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scores, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
