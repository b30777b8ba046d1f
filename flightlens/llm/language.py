"""The language of a text by a string kernel.

Two texts are alike as far as they hold the same short byte sequences. The kernel
counts the distinct sequences of one to four bytes that both hold (the blended
spectrum, by presence) and divides by the root of the product of their own counts.

A ridge regression for each language, one against the rest, works on each text's
kernel values with a few landmark texts (the Nyström approximation). The weights
of the landmarks add up to one weight for each sequence and language, so a batch
of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.tables import WorkTables

LONGEST = 4
BUCKETS = 1 << 15
#: Labelled texts of each language that are learnt from, chosen by a hash of their ids, and landmarks among them.
ROWS_PER_LANGUAGE = 1000
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
UNKNOWN = "und"
#: Texts whose presence matrix is held at once, and bytes scanned at once.
_TEXTS, _BYTES = 256, 1 << 20

_FACTORS = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917, 668265263)]  # odd


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which buckets of byte sequences each text holds, as a matrix of zeros and ones."""
    found = np.zeros((len(offsets) - 1, BUCKETS), np.uint8)
    flat = found.reshape(-1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for first in range(0, len(data), _BYTES):
        piece = texts.LOWER[data[first:first + _BYTES + LONGEST - 1]].astype(np.uint32)
        owner = np.searchsorted(offsets, np.arange(first, first + len(piece)), "right") - 1
        code = np.zeros_like(piece)
        for length, factor in enumerate(_FACTORS):
            if length >= len(piece):
                break
            starts = len(piece) - length
            code = (code[:starts] << np.uint32(8)) | piece[length:]
            bucket = (code + np.uint32(length)) * factor >> shift
            inside = owner[:starts] == owner[length:]
            flat[(owner[:starts] * BUCKETS + bucket)[inside]] = 1
    return found


def _presences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch, data, offsets in texts.slices(batches):
        for k in range(0, len(batch), _TEXTS):
            cut = offsets[k:k + _TEXTS + 1]
            yield batch.slice(k, _TEXTS), presence(data[cut[0]:cut[-1]], cut - cut[0])


def _scaled(found: np.ndarray) -> np.ndarray:
    """Presence rows of length 1, so that their products are kernel values."""
    found = found.astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass
class Model:
    """The learnt languages and the weight of each bucket for each of them."""

    languages: list[str]
    weights: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(documents: DataFrame) -> Model:
    """A model of all languages in ``documents`` (``doc_id, text, lang``).

    It learns from at most :data:`ROWS_PER_LANGUAGE` texts of each language, so that
    rare ones weigh as much as common ones. Rows without a language, an id or a
    letter are left out. Without any other row the model has no language.
    """
    work = WorkTables(documents.sparkSession, "language")
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & has_letter(F.col("text")))
    # one row for each language
    counts = F.broadcast(documents.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("rows")))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(1 << 40))
    # about twice the rows needed of a common language are numbered, and all rows of a rare one
    few = known.join(counts, F.col("lang") == F.col("_lang")).where(
        turn * F.col("rows").cast("double") < 2.0 * ROWS_PER_LANGUAGE * (1 << 40))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(turn, "doc_id"))
    chosen = few.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= ROWS_PER_LANGUAGE)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _presences(batches):
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(
                [x.tobytes() for x in np.packbits(found, axis=1)], pa.binary())], ["lang", "place", "held"])

    # bounded by the number of languages times the rows of each
    examples = work.keep("examples", known.select("doc_id", "lang", "text").join(
        F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "place", "text").mapInArrow(
            packed, "lang string, place int, held binary"))

    def held(column: pa.Array) -> np.ndarray:
        bits = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
        return _scaled(np.unpackbits(bits, axis=1))

    landmarks = examples.where(F.col("place") <= LANDMARKS_PER_LANGUAGE).orderBy("lang", "place", "held").toArrow()
    if not len(landmarks):
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    marks = held(landmarks.column("held").combine_chunks())

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), _TEXTS):
                part = batch.slice(k, _TEXTS)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(
                    [x.tobytes() for x in held(part.column("held")) @ marks.T], pa.binary())], ["lang", "kernel"])

    learnt = examples.mapInArrow(kernels, "lang string, kernel binary").orderBy("lang", "kernel").toArrow()
    kernel = np.frombuffer(b"".join(learnt.column("kernel").to_pylist()), np.float32).reshape(len(learnt), -1).astype(float)
    languages, lang = np.unique(np.array(learnt.column("lang").to_pylist(), object).astype(str), return_inverse=True)
    weight = 1 / np.bincount(lang)[lang][:, None]  # each language counts alike
    wanted = np.eye(len(languages))[lang]
    among = (marks @ marks.T).astype(float)
    solved = np.linalg.solve(kernel.T @ (kernel * weight) + RIDGE * among + 1e-8 * np.eye(len(among)),
                             kernel.T @ (wanted * weight))
    return Model(languages.tolist(), (marks.T @ solved).astype(np.float32))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents`` (``doc_id, text``).

    Texts that are null or have no letter, and all texts when the model knows no
    language, get :data:`UNKNOWN` and score 0. The score is the regression's value
    for the predicted language, kept between 0 and 1.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)
    languages = np.array([*model.languages, UNKNOWN], object)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _presences(batches):
            values = np.column_stack([_scaled(found) @ shared.value, np.full(len(batch), -np.inf)])
            best = np.where(batch.column("lettered").to_numpy(zero_copy_only=False) & (len(languages) > 1),
                            values.argmax(1), len(languages) - 1)
            score = np.clip(values[np.arange(len(batch)), best], 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages[best], pa.string()),
                                              pa.array(score)], ["doc_id", "lang_pred", "score"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter(F.col("text")).alias(
        "lettered")).mapInArrow(scores, "doc_id long, lang_pred string, score double")
