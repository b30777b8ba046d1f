"""Packing token sequences of one length, as a cutting-stock problem.

Documents are cut into full sequences, one piece of a multiple of ``STEP``
tokens, and a short rest. Pieces then have few different lengths. A linear
program over patterns, each a way to fill one sequence, covers the histogram of
lengths; a knapsack finds the pattern that improves it most until none does.
The patterns are used as often as the program says, rounded down, and the few
pieces left are packed largest first. The n-th piece of a length takes the
n-th place that the patterns have for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.ordering import numbered
from flightlens.llm.tables import WorkTables
from flightlens.llm.tokens import encoder

CAPACITY = 2048
STEP = 64


def knapsack(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``lengths`` within ``capacity``: its value and counts."""
    # 1, 2, 4, ... copies of a length, each taken or not, give every number of them
    steps = [(k, 1 << p) for k, length in enumerate(lengths) if values[k] > 0
             for p in range(int(capacity // length).bit_length())]
    best = np.zeros((len(steps) + 1, capacity + 1))
    for row, (k, copies) in enumerate(steps):
        size = int(lengths[k]) * copies
        best[row + 1] = best[row]
        np.maximum(best[row, size:], best[row, :-size] + values[k] * copies, out=best[row + 1, size:])
    counts, room = np.zeros(len(lengths)), capacity
    for row in reversed(range(len(steps))):
        if best[row + 1, room] > best[row, room]:
            k, copies = steps[row]
            counts[k] += copies
            room -= int(lengths[k]) * copies
    return best[-1, capacity], counts


def fill_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often to use them, from the linear program by column generation."""
    patterns = np.diag(capacity // lengths).astype(float)
    least = counts @ lengths / capacity
    while True:
        times = np.linalg.solve(patterns, counts)
        if times.sum() <= least * 1.0002 + 0.01:
            break
        prices = np.linalg.solve(patterns.T, np.ones(len(lengths)))
        value, better = knapsack(lengths, prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(patterns, better)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        patterns[:, ratio.argmin()] = better
    return patterns, np.maximum(times, 0)


def first_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns that hold the given pieces, filled largest first."""
    patterns, rooms = [], []
    for k in np.argsort(-lengths):
        for _ in range(int(counts[k])):
            at = next((j for j, room in enumerate(rooms) if room >= lengths[k]), None)
            if at is None:
                at = len(rooms)
                rooms.append(capacity)
                patterns.append(np.zeros(len(lengths)))
            rooms[at] -= lengths[k]
            patterns[at][k] += 1
    return patterns


def places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """``length, from_rank, to_rank, sequence, each, offset`` for all pieces of a histogram.

    Pieces ``from_rank`` to ``to_rank`` (exclusive) of a length go ``each`` to a
    sequence, side by side from ``offset``, in sequences counted from ``sequence``.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[x] for x in lengths], float)
    patterns, times = fill_patterns(lengths, counts, capacity)
    used = [(column.astype(np.int64), int(n)) for column, n in zip(patterns.T, np.floor(times + 1e-6)) if n >= 1]
    left = (counts - sum((column * n for column, n in used), np.zeros(len(lengths)))).astype(np.int64)
    used += [(column.astype(np.int64), 1) for column in first_fit(lengths, np.maximum(left, 0), capacity)]
    found, rank, sequence = [], np.zeros(len(lengths), np.int64), 0
    for column, n in used:
        offset = 0
        for k in np.flatnonzero(column):
            each = int(column[k])
            found.append((int(lengths[k]), int(rank[k]), int(rank[k]) + each * n, sequence, each, offset))
            rank[k] += each * n
            offset += each * int(lengths[k])
        sequence += n
    return found


def token_pieces(documents: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY,
                 step: int = STEP) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids`` for the pieces of every document.

    A document's tokens are those of its whole text and ``end_id``; a null text
    counts as empty. ``ids`` holds them as little-endian 32-bit numbers. Rows
    with a null or repeated ``doc_id`` are cut like others.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch, data, offsets in texts.slices(batches):
            ids, begin = encode(data, offsets)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), begin[:-1], begin[1:]):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                total, at = len(whole), 0
                while at < total:
                    left = total - at
                    size = capacity if left >= capacity else left // step * step or left
                    rows.append((doc, at, size, total, whole[at:at + size].tobytes()))
                    at += size
            columns = zip(*rows)
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id, offset`` to pieces with ``doc_id, start, length``; other columns stay.

    Sequences hold at most ``capacity`` tokens, without gaps between pieces.
    Lengths must be few (they are, from ``token_pieces``) and within ``capacity``.
    """
    work = WorkTables(pieces.sparkSession, "packing")
    pieces = work.keep("pieces", pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row a length
    table = pieces.sparkSession.createDataFrame(
        places(histogram, capacity),
        "piece_length long, from_rank long, to_rank long, first long, each long, first_offset long")
    ranked = numbered(pieces.withColumn("_piece", F.struct("doc_id", "start")), "length", "_piece",
                      sum(histogram.values()), "_rank")
    inside = F.col("_rank") - F.col("from_rank")
    # bounded by the number of lengths
    return ranked.join(F.broadcast(table), (F.col("length") == F.col("piece_length")) & (
        F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank"))).select(
            *pieces.columns, (F.col("first") + F.floor(inside / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + inside % F.col("each") * F.col("length")).alias("offset"))
