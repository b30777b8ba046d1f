"""Token ids in wavelet matrices: one compressed file per shard of documents.

A wavelet matrix stores the ids' bits plane by plane, each plane ordered by the
bits before. With the number of ones before every block of a plane, it answers
which id stands at a place, how often an id occurs before a place, and where
its n-th occurrence is, all without unpacking the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.tables import WorkTables
from flightlens.llm.tokens import encoder

#: Documents are added to a shard until it has this many ids.
SHARD_IDS = 1 << 20
#: Rows hold megabytes, so files are written, and later read, in pieces of a few rows.
PIECES = {"parquet.block.size": 4 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
_BLOCK = 512

#: ``shard`` names a shard by its first document and its number in its task.
SHARD_SCHEMA = ("shard string, part int, n_ids long, bits int, doc_ids array<long>, doc_ends array<long>, "
                "planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """Ids with their bit planes packed (``planes``) and the ones before each block (``ones``)."""

    def __init__(self, size: int, planes: list, ones: list):
        self.size = size
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ones = [np.frombuffer(x, np.uint32) for x in ones]
        self.zeros = [size - int(x[-1]) for x in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for level in reversed(range(bits)):
            plane = (ids >> ids.dtype.type(level) & ids.dtype.type(1)).astype(bool)
            packed = np.packbits(plane)
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK // 8), dtype=np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[~plane], ids[plane]])
        return cls(len(ids), planes, ones)

    def _rank(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block = place // _BLOCK
        held = self.planes[level][block * _BLOCK // 8:-(-place // 8)]
        inside = np.unpackbits(held, count=place - block * _BLOCK) if len(held) else held
        return int(self.ones[level][block]) + int(inside.sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[place // 8]) >> (7 - place % 8) & 1
            before = self._rank(level, place)
            place = self.zeros[level] + before if one else place - before
            found = 2 * found + one
        return found

    def _range(self, value: int, place: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``place`` lie below the last plane."""
        first, last = 0, place
        for level in range(len(self.planes)):
            one = value >> (len(self.planes) - 1 - level) & 1
            a, b = self._rank(level, first), self._rank(level, last)
            first, last = (self.zeros[level] + a, self.zeros[level] + b) if one else (first - a, last - b)
        return first, last

    def count(self, value: int, place: int | None = None) -> int:
        """Occurrences of ``value`` before ``place``, or in all."""
        first, last = self._range(value, self.size if place is None else place)
        return last - first

    def find(self, value: int, n: int) -> int:
        """The place of the n-th occurrence of ``value``, counted from 0."""
        first, last = self._range(value, self.size)
        if not 0 <= n < last - first:
            raise IndexError(f"{value} occurs {last - first} times")
        place = first + n
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            place = self._select(level, one, place - self.zeros[level] if one else place)
        return place

    def _select(self, level: int, one: int, n: int) -> int:
        """The place of a plane's n-th one or zero: by blocks first, then inside the block."""
        before = self.ones[level].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * _BLOCK, self.size) - before
        block = int(np.searchsorted(before, n, "right")) - 1
        first = block * _BLOCK
        held = np.unpackbits(self.planes[level][first // 8:(first + _BLOCK) // 8], count=min(_BLOCK, self.size - first))
        return first + int(np.flatnonzero(held == one)[n - before[block]])

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            plane = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(found)
            above[~plane], above[plane] = found[:self.zeros[level]], found[self.zeros[level]:]
            found = above
            found |= plane.astype(found.dtype) << found.dtype.type(len(self.planes) - 1 - level)
        return found


def write_tokens(documents: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text, add ``end_id``, and write the ids by ascending ``doc_id`` to ``path``.

    Each row of the written Parquet files is one shard with its documents' ids,
    the ends of their tokens and the planes of its wavelet matrix. A null text
    counts as empty; rows without a ``doc_id`` come first, and rows that share
    one go by their texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    bits = max(end_id, encoder(definition).tokenizer.get_vocab_size() - 1).bit_length()
    kind = np.uint16 if bits <= 16 else np.uint32

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder(shared.value).encode
        part, docs, ends, held = 0, [], [], []

        def shard():
            matrix = WaveletMatrix.build(np.concatenate(held), bits)
            row = {"shard": f"{docs[0]}-{part}", "part": part, "n_ids": ends[-1], "bits": bits, "doc_ids": docs,
                   "doc_ends": ends, "planes": [x.tobytes() for x in matrix.planes],
                   "ones": [x.tobytes() for x in matrix.ones]}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.string()), ("part", pa.int32()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]))

        for batch, data, offsets in texts.slices(batches):
            ids, begin = encoded(data, offsets)
            lengths = np.diff(begin) + 1
            held.append(np.insert(ids, begin[1:], end_id).astype(kind))
            ends.extend(((ends[-1] if ends else 0) + np.cumsum(lengths)).tolist())
            docs.extend(batch.column("doc_id").to_pylist())
            if ends[-1] >= SHARD_IDS:
                yield shard()
                part, docs, ends, held = part + 1, [], [], []
        if docs:
            yield shard()

    # a range holds all rows of a doc_id; adaptive execution joins small ranges
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.options(**PIECES).parquet(path)


def read_tokens(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` for every document of written shards.

    ``start`` counts the ids of all documents before it, and the checksum is over
    its ids as little-endian 32-bit numbers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                # one shard at a time, its planes read where they lie
                size, planes, ones, ends = (batch.column(x)[k] for x in ("n_ids", "planes", "ones", "doc_ends"))
                ids = WaveletMatrix(size.as_py(), *([x.as_buffer() for x in held] for held in (planes, ones))).ids()
                ends = ends.values.to_numpy()
                begin = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begin, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("shard")[k].as_py()] * len(ends)), batch.column("doc_ids")[k].values,
                    pa.array(begin), pa.array(ends - begin), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    # one narrow row for each shard
    before = Window.orderBy(F.col("doc_ids")[0].asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    # only the digests are joined, never the planes
    found = shards.select("shard", "n_ids", "doc_ids", "doc_ends", "planes", "ones").mapInArrow(
        documents, "shard string, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def written_tokens(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Write ``documents`` to a new folder of the shared storage and read the files back."""
    folder = f"{WorkTables(documents.sparkSession, 'tokens').folder}/shards"
    write_tokens(documents, folder, definition, end_id)
    return read_tokens(documents.sparkSession.read.parquet(folder))
