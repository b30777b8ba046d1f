"""Hard negatives: vectors that are nearly as close to an anchor as its positives, but labelled otherwise.

Every vector is turned by a fixed rotation and stored as the signs of its
coordinates, one bit each, with its length and its alignment: the cosine between
the vector and its signs. Counting common bits gives an anchor's product with the
signs. With the alignment it estimates the score, and by the Cauchy-Schwarz
inequality what the signs leave out is at most the product of both remainders. The
score therefore lies in a known interval. Only vectors whose interval reaches the
wanted scores are scored, in whole numbers, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.tables import WorkTables
from flightlens.llm.vectors import whole_numbers

SCALE = 256
#: Scaled components are kept within this distance of zero, so that scores are exact.
LIMIT = 1 << 20
#: Anchors that are sent to all tasks at once.
ANCHORS = 8192
#: One in so many vectors gives a first bound of the wanted scores.
SAMPLE = 32
#: Bits of a rotated anchor's coordinates; the rounding widens the intervals.
PLANES = 6
_ANCHORS_AT_ONCE, _VECTORS_AT_ONCE = 64, 1024
_LEAST, _MOST = -(1 << 62), 1 << 62


def rotation(size: int) -> np.ndarray:
    """A rotation that is the same in every run."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


@dataclass
class Codes:
    """Vectors as packed signs, with their length and alignment."""

    signs: np.ndarray
    length: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, turn: np.ndarray) -> Codes:
        turned = values @ turn
        length = np.linalg.norm(turned, axis=1)
        alignment = np.abs(turned).sum(1) / np.maximum(length, 1e-300) / np.sqrt(len(turn))
        return cls(_packed(turned > 0), length, np.minimum(alignment, 1))


def _packed(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class Query:
    """Rotated anchors as bit planes, for their products with signs."""

    def __init__(self, values: np.ndarray, turn: np.ndarray):
        turned = values @ turn
        self.root = np.sqrt(len(turn))
        self.low = turned.min(1, initial=0)
        self.step = np.maximum((turned.max(1, initial=0) - self.low) / ((1 << PLANES) - 1), 1e-300)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_packed(level >> k & 1 > 0) for k in range(PLANES)]
        rounded = level * self.step[:, None] + self.low[:, None]
        self.total = rounded.sum(1)
        self.slack = np.abs(turned - rounded).sum(1)
        self.square = (turned * turned).sum(1)

    def intervals(self, part: slice, codes: Codes, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible score of each anchor in ``part`` with each of the ``rows``."""
        signs = codes.signs[rows]
        common = np.zeros((len(self.low[part]), len(signs)), np.float32)
        for k, plane in enumerate(self.planes):
            for word in range(signs.shape[1]):
                common += np.bitwise_count(plane[part, None, word] & signs[None, :, word]) * np.float32(1 << k)
        ones = np.bitwise_count(signs).sum(1)
        # the signs are +1 and -1, so their product is twice that with the ones, less the sum of all coordinates
        along = (2 * (common * self.step[part, None] + self.low[part, None] * ones) - self.total[part, None]) / self.root
        slack = self.slack[part, None] / self.root
        rest = np.sqrt(np.maximum(self.square[part, None] - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
        alignment, length = codes.alignment[rows], codes.length[rows]
        middle, width = along * alignment, slack * alignment + rest * np.sqrt(np.maximum(1 - alignment ** 2, 0))
        width += 1e-6 * np.sqrt(self.square[part, None]) + 1e-6  # rounding of the arithmetic itself
        return (middle - width) * length - 1, (middle + width) * length + 1


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of each wish by falling score, then rising id; columns: wish, score, id."""
    found = found[np.lexsort([found[:, 2], -found[:, 1], found[:, 0]])]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < k]


def _search(ids, labels, values, turn, same: bool, low, high, least, k: int):
    """A task's search for the best ``k`` vectors of every wish.

    ``ids``, ``labels`` and ``values`` describe the anchors. ``low`` and ``high`` hold
    the wishes: for each anchor some ranges of a hundred times the score. ``least``
    holds scores that the k-th best of a wish is known to reach.
    """
    wishes = low.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, reach = Query(values, turn), least.copy()
        best = np.empty((0, 3), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vec, label, length, alignment = (batch.column(x).to_numpy() for x in ("vec_id", "label", "length", "alignment"))
            numbers = np.frombuffer(b"".join(batch.column("numbers").to_pylist()), np.int32).reshape(len(batch), -1)
            signs = np.frombuffer(b"".join(batch.column("signs").to_pylist()), np.uint64).reshape(len(batch), -1)
            codes, found = Codes(signs, length, alignment), [best]
            for a in range(0, len(ids), _ANCHORS_AT_ONCE):
                part = slice(a, a + _ANCHORS_AT_ONCE)
                # scores under `floor` or over `ceiling` serve no wish of the anchor
                floor = np.maximum(reach[part], -(-low[part] // 100)).min(1)
                ceiling = (high[part] // 100).max(1)
                for b in range(0, len(batch), _VECTORS_AT_ONCE):
                    rows = slice(b, b + _VECTORS_AT_ONCE)
                    lowest, highest = query.intervals(part, codes, rows)
                    open_ = (highest >= floor[:, None]) & (lowest <= ceiling[:, None])
                    open_ &= (labels[part, None] == label[rows]) == same
                    open_ &= ids[part, None] != vec[rows]
                    i, j = np.nonzero(open_)
                    if not len(i):
                        continue
                    if 16 * len(i) > open_.size:  # one product for all is cheaper; it is exact in double precision
                        score = (values[part] @ numbers[rows].T.astype(float))[i, j].astype(np.int64)
                    else:
                        score = np.einsum("ij,ij->i", values[part][i], numbers[rows][j].astype(float)).astype(np.int64)
                    i, j = i + a, j + b
                    for wish in range(wishes):
                        fits = (score >= reach[i, wish]) & (100 * score >= low[i, wish]) & (100 * score <= high[i, wish])
                        found.append(np.column_stack([i[fits] * wishes + wish, score[fits], vec[j[fits]]]))
            best = _best(np.concatenate(found), k)
            wish, count = np.unique(best[:, 0], return_counts=True)
            full = np.cumsum(count)[count == k] - 1
            flat = reach.reshape(-1)
            flat[wish[count == k]] = np.maximum(flat[wish[count == k]], best[full, 1])
        yield pa.RecordBatch.from_arrays([pa.array(best[:, x]) for x in range(3)], ["wish", "score", "vec_id"])

    return search


def _found(vectors: DataFrame, search, k: int) -> DataFrame:
    """The best ``k`` of all tasks for each wish, with their ``rank``."""
    order = Window.partitionBy("wish").orderBy(F.desc("score"), "vec_id")
    return vectors.mapInArrow(search, "wish long, score long, vec_id long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all ``anchors``.

    ``embeddings`` has ``vec_id, embedding, label``, and ``anchors`` is a condition on
    ``vec_id``. A score is the product of two vectors in whole numbers, with each
    component multiplied by 256 and rounded down. Higher scores come first, then
    smaller ids. An anchor's positives are its best ``positives`` vectors of the same
    label. For each of them, the negatives are the best ``negatives`` vectors of other
    labels whose score is between ``least_percent`` and ``most_percent`` of the
    positive's.

    Rows with a null id or label, or a vector that is null or has null or non-finite
    components, take no part. Of rows that share an id, the one with the smallest
    label and vector counts. Shorter vectors are filled up with zeros. An empty table
    gives an empty one.
    """
    spark = embeddings.sparkSession
    work = WorkTables(spark, "hard-negatives")
    rows = embeddings.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"))
    size = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    turn = rotation(size)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, usable = whole_numbers(batch.column("embedding"), SCALE, size, LIMIT)
            values, batch = values[usable], batch.filter(pa.array(usable))
            codes = Codes.of(values.astype(float), turn)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([x.tobytes() for x in values.astype(np.int32)], pa.binary()),
                 pa.array([x.tobytes() for x in codes.signs], pa.binary()), pa.array(codes.length), pa.array(codes.alignment)],
                ["vec_id", "label", "numbers", "signs", "length", "alignment"])

    fields = ["label", "numbers", "signs", "length", "alignment"]
    vectors = rows.mapInArrow(coded, "vec_id long, label long, numbers binary, signs binary, length double, alignment double")
    vectors = work.keep("vectors", vectors.groupBy("vec_id").agg(F.min(F.struct(*fields)).alias("row")).select("vec_id", "row.*"))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(SAMPLE)) == 0)
    asked = vectors.where(anchors).select("vec_id", "label", "numbers")
    blocks = asked.count() // ANCHORS + 1
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    columns = [x.split()[0] for x in schema.split(", ")]

    for block in range(blocks):
        # about ANCHORS rows
        held = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(12)), F.lit(blocks)) == block).toArrow()
        ids, labels = (held.column(x).to_numpy() for x in ("vec_id", "label"))
        values = np.frombuffer(b"".join(held.column("numbers").to_pylist()), np.int32).reshape(len(held), size).astype(float)

        def best(same: bool, low: np.ndarray, high: np.ndarray, k: int) -> DataFrame:
            least = np.full(low.shape, _LEAST)
            for chosen in (sample, vectors):
                found = _found(chosen, _search(ids, labels, values, turn, same, low, high, least, k), k)
                if chosen is sample:
                    last = found.where(F.col("rank") == k).select("wish", "score").toArrow()
                    least.reshape(-1)[last.column("wish").to_numpy()] = last.column("score").to_numpy()
            return found

        near = best(True, np.full((len(ids), 1), _LEAST), np.full((len(ids), 1), _MOST), positives).toArrow()
        anchor, place, score, near_id = (near.column(x).to_numpy() for x in ("wish", "rank", "score", "vec_id"))
        low, high = np.full((len(ids), positives), _MOST), np.full((len(ids), positives), _LEAST)  # wishes for nothing
        low[anchor, place - 1], high[anchor, place - 1] = least_percent * score, most_percent * score
        pairs = spark.createDataFrame(pa.table({
            "wish": anchor * positives + place - 1, "anchor_id": ids[anchor], "positive_id": near_id, "positive_score": score}))
        # at most ANCHORS * positives pairs
        best(False, low, high, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
            F.broadcast(pairs), "wish").select(*columns).write.parquet(f"{work.folder}/found/block={block}")
    return spark.read.schema(schema).parquet(f"{work.folder}/found").select(*columns)
