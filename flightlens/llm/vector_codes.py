"""Vectors compressed to four small codes, one for each quarter of their dimensions.

A codebook of up to 256 entries is learnt for each quarter by rounds of assigning
every part to its nearest entry and moving the entries to the means. All numbers
are whole, so results are exact and the same on any cluster.

Equal parts count once. They are kept in lexicographic order, in which they form
a trie: parts with the same first dimensions lie side by side. The distances to
all entries, summed over those dimensions, are computed once for each branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tables import WorkTables
from flightlens.llm.vectors import whole_numbers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components are kept within this distance of zero, so that squared distances fit into 64 bits.
LIMIT = 1 << 25
#: Leaves of the trie that are visited together.
LEAVES = 512


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one of equals, and its squared distance."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    # the first dimension in which a part leaves the branch of the one before it; equal parts stay on it
    differs = np.column_stack([ordered[1:] != ordered[:-1], np.ones(max(len(parts) - 1, 0), bool)])
    leaves_at = np.concatenate([[0], differs.argmax(1)])[:len(parts)]
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), LEAVES):
        block, depth = ordered[first:first + LEAVES], leaves_at[first:first + LEAVES].copy()
        depth[0] = 0
        branch = np.zeros(len(block), np.int64)  # each part's branch one dimension above
        distances = np.zeros((1, len(codebook)), np.int64)
        for dimension in range(parts.shape[1]):
            begins = depth <= dimension
            starts = np.flatnonzero(begins)
            step = block[starts, dimension, None] - codebook[:, dimension]
            distances = distances[branch[starts]] + step * step
            branch = np.cumsum(begins) - 1
        code = distances.argmin(1)
        codes[order[first:first + LEAVES]] = code[branch]
        errors[order[first:first + LEAVES]] = distances[np.arange(len(code)), code][branch]
    return codes, errors


def _sortable(parts: np.ndarray) -> np.ndarray:
    """Whole numbers as bytes whose order is that of the numbers."""
    return (parts + (1 << 31)).astype(">u4")


def _numbers(column: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(len(column), -1)
    return data.astype(np.int64) - (1 << 31)


def _moved(codebooks: np.ndarray, parts: DataFrame) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            position, copies = (batch.column(x).to_numpy() for x in ("position", "copies"))
            values = _numbers(batch.column("part"))
            for k in np.unique(position):
                rows = np.flatnonzero(position == k)
                code = nearest(values[rows], codebooks[k])[0]
                order = np.argsort(code, kind="stable")
                used, starts = np.unique(code[order], return_index=True)
                weight = copies[rows][order]
                total[k, used] += np.add.reduceat(values[rows][order] * weight[:, None], starts)
                count[k, used] += np.add.reduceat(weight, starts)
        position, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[position, entry]),
            pa.array(list(total[position, entry]), pa.list_(pa.int64()))], ["position", "entry", "copies", "total"])

    found = parts.mapInArrow(sums, "position int, entry int, copies long, total array<long>")
    found = found.groupBy("position", "entry").agg(F.sum("copies"), *(F.sum(F.col("total")[k]) for k in range(width)))
    codebooks = codebooks.copy()
    for position, entry, copies, *total in found.collect():  # one row for each entry
        codebooks[position, entry] = np.array(total) // copies
    return codebooks


def compress(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, error`` for every usable row of ``embeddings`` (``vec_id, embedding, label``).

    ``codes`` holds the index of the nearest entry for each quarter and ``error`` the
    sum of the squared distances. The second value holds the codebooks: quarter,
    entry, dimension. Rows without a vector, or with null or non-finite components,
    are left out. Shorter vectors are filled up with zeros. The first entries are the
    parts of the smallest ``vec_id`` values; rows that share an id go by their parts.
    Repeated rows are all returned, and an empty table gives an empty one.
    """
    work = WorkTables(embeddings.sparkSession, "vector-codes")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("embedding"))
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-size // PARTS))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, usable = whole_numbers(batch.column("embedding"), SCALE, PARTS * width, LIMIT)
            batch = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(
                [x.tobytes() for x in _sortable(values[usable])], pa.binary())], ["vec_id", "label", "vector"])

    label = rows.schema["label"].dataType.simpleString()
    vectors = work.keep("vectors", rows.mapInArrow(scaled, f"vec_id long, label {label}, vector binary"))
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("position")
    parts = vectors.select("vector", every).select("position", F.substring(
        "vector", F.col("position") * 4 * width + 1, F.lit(4 * width)).alias("part"))
    parts = parts.groupBy("position", "part").agg(F.count("*").alias("copies"))
    parts = work.keep("parts", parts.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))

    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).toArrow()
    codebooks = _numbers(first.column("vector").combine_chunks()) if len(first) else np.zeros((1, PARTS * width), np.int64)
    codebooks = codebooks.reshape(-1, PARTS, width).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        codebooks = _moved(codebooks, parts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _numbers(batch.column("vector")).reshape(-1, PARTS, width)
                codes, errors = zip(*(nearest(values[:, k], codebooks[k]) for k in range(PARTS)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), batch.column("label"), pa.array(list(np.column_stack(codes)), pa.list_(pa.int64())),
                    pa.array(np.sum(errors, axis=0))], ["vec_id", "label", "codes", "error"])

    return vectors.mapInArrow(coded, f"vec_id long, label {label}, codes array<long>, error long"), codebooks
