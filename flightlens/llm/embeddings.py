"""Near-duplicate vectors by cosine, comparing leading dimensions first.

Vectors are scaled to length 1 and turned so that the first dimensions vary
most. The products of the first ``LEADING`` dimensions, plus the product of what
the rest could add at most (the norms of the remaining dimensions), bound the
cosine from above. Only pairs whose bound reaches the threshold are computed in
full. Equal vectors count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.components import components
from flightlens.llm.tables import WorkTables

LEADING = 16
#: Vectors that fix the rotation; any rotation leaves the cosines as they are.
SAMPLE = 4096
#: Bytes of vectors in a block; a task compares two blocks.
BLOCK_BYTES = 4 << 20
TILE = 1024


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1 in double precision; vectors that can't be compared are all zero."""
    found = np.zeros((len(column), size))
    for k, x in enumerate(column):
        if x.is_valid and len(x) and not x.values.null_count:
            found[k, :len(x)] = x.values.to_numpy()
    found[~np.isfinite(found).all(1)] = 0
    largest = np.abs(found).max(1, initial=0, keepdims=True)
    found = np.divide(found, largest, out=found, where=largest > 0)
    norm = np.linalg.norm(found, axis=1, keepdims=True)
    return np.divide(found, norm, out=found, where=norm > 0)


def _unit(size: int):
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _vectors(batch.column("embedding"), size)
            keys = [texts.digest(x) if x.any() else None for x in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(keys, pa.binary()), pa.array([x.tobytes() for x in rows], pa.binary())],
                ["vec_id", "vector_key", "vector"])
    return scaled


def _forest(one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest one it is connected with."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[one], root[other])
        lower = root.copy()
        np.minimum.at(lower, one, least)
        np.minimum.at(lower, other, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(size: int, rotation: np.ndarray, threshold: float):
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        ids, copies, block = (cell.column(x).to_numpy() for x in ("vec_id", "copies", "block"))
        vectors = np.frombuffer(b"".join(cell.column("vector").to_pylist()), np.float64).reshape(-1, size)
        turned = vectors @ rotation
        rest = np.linalg.norm(turned[:, LEADING:], axis=1)
        bound = np.column_stack([turned[:, :LEADING], rest]).astype(np.float32)
        one, other = [], []
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        for a in range(0, len(left), TILE):
            for b in range(a if low == high else 0, len(right), TILE):
                rows, columns = left[a:a + TILE], right[b:b + TILE]
                i, j = np.nonzero(bound[rows] @ bound[columns].T >= threshold - 1e-5)
                i, j = rows[i], columns[j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                for k in range(0, len(i), 1 << 16):
                    p, q = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
                    near = np.einsum("ij,ij->i", vectors[p], vectors[q]) >= threshold
                    one.append(p[near]), other.append(q[near])
        one, other = (np.concatenate([np.empty(0, np.int64), *x]) for x in (one, other))
        links = np.bincount(one, copies[other], len(ids)) + np.bincount(other, copies[one], len(ids))
        linked = np.flatnonzero(links)
        root = _forest(one, other, len(ids))
        return pa.table({"vec": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return compare


def near_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    Two vectors are linked when their cosine is at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` reachable over links, and the
    vector of that id is kept. Vectors that are null, empty, zero, or have null
    or non-finite components are linked with nothing. A shorter vector counts as
    filled up with zeros. Rows without a ``vec_id`` are linked with nothing and
    kept; other columns are ignored.
    """
    work = WorkTables(embeddings.sparkSession, "near-vectors")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    size = max(LEADING + 1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    units = work.keep("units", rows.mapInArrow(_unit(size), "vec_id long, vector_key binary, vector binary"))
    valid = units.where("vector_key is not null and vec_id is not null")
    classes = work.keep("classes", valid.groupBy("vector_key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))

    count = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(count // SAMPLE + 1)) == 0).limit(2 * SAMPLE)
    sample = np.frombuffer(b"".join(x[0] for x in sample.select("vector").collect()), np.float64).reshape(-1, size)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    blocks = count * size * 8 // BLOCK_BYTES + 1
    facing = classes.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = facing.select("vec_id", "copies", "vector", "block", F.least("block", "facing").alias("low"),
                          F.greatest("block", "facing").alias("high"))
    found = work.keep("found", cells.groupBy("low", "high").applyInArrow(
        _compare(size, rotation, threshold), "vec long, links long, root long"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    named = classes.join(links, F.col("vec_id") == F.col("vec"), "left").join(
        components(found.select("vec", "root"), work), F.col("vec_id") == F.col("node"), "left").select(
            "vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"))
    linked = units.join(named, "vector_key", "left").withColumn("component_id", F.when(
        F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")))
    return linked.select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast(
        "long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
