"""Near-duplicate documents by MinHash, banding and verified links.

Each document's set of word shingles gets ``BANDS * ROWS`` minima under
universal hash functions. Documents that agree in all minima of a band share a
bucket and may be near copies. Such candidates are first compared by a
one-bit-per-minimum sketch and then by their full sets.

Documents with equal sets count once. A bucket of many near copies isn't
compared pair by pair: its members are first linked through one central
member, then components are formed. Only buckets that still hold several
components are compared further, as bit matrices over their shared shingles.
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

SHINGLE_WORDS = 5
#: At a similarity of 0.75, 32 bands of 4 miss a pair with a chance of 5 in a million.
BANDS, ROWS = 32, 4
#: Of the 128 sketch bits, pairs at 0.75 agree in 112 on average; 90 is six standard deviations below.
LEAST_EQUAL_BITS = 90
#: Larger buckets are compared in blocks of about this many members.
BLOCK_MEMBERS = 2048
#: Shingles of a block are laid out as a matrix up to this size, which takes a byte for each bit while it is made.
MATRIX_BITS = 1 << 27

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BAND_PLACES = _random.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

_SIGNATURES = "doc_id long, n_shingles long, set_key binary, sketch_a long, sketch_b long, bands array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; with fewer words, of all words as one."""
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, texts.SPACED)
    words = texts.Fingerprints(data).of(starts, ends)
    padded = np.append(words, np.zeros(SHINGLE_WORDS - 1, np.uint64))
    shingles = texts.mix(sum((padded[k:k + len(words)] * _PLACES[k] for k in range(SHINGLE_WORDS)),
                             np.zeros(len(words), np.uint64)))
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
        else:
            short = (words[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield texts.mix(np.full(min(1, b - a), short, np.uint64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    found = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 1024):
        np.minimum(found, (_FACTORS[:, None] * values[k:k + 1024] + _SHIFTS[:, None]).min(1), out=found)
    return found


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in texts.slices(batches, limit=texts.SMALL_SLICE_BYTES):
        sizes, keys, signatures = [], [], np.zeros((len(batch), BANDS * ROWS), np.uint32)
        for k, shingles in enumerate(shingle_sets(data, offsets)):
            sizes.append(len(shingles))
            keys.append(texts.digest(shingles))
            if len(shingles):
                signatures[k] = minima(shingles)
        bands = (signatures.reshape(-1, BANDS, ROWS) * _BAND_PLACES).sum(2, dtype=np.uint64)
        bands = texts.mix(bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        # the top bit of a mixed minimum is an even one-bit sketch of it
        bits = np.packbits((texts.mix(signatures.astype(np.uint64)) >> np.uint64(63)).astype(np.uint8), axis=1)
        sketch = bits.view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
            pa.array(sketch[:, 0]), pa.array(sketch[:, 1]),
            pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                     pa.array(bands.view(np.int64).ravel())),
        ], ["doc_id", "n_shingles", "set_key", "sketch_a", "sketch_b", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in texts.slices(batches, limit=texts.SMALL_SLICE_BYTES):
        sets = list(shingle_sets(data, offsets))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([len(x) for x in sets]),
            pa.array([np.unique((x >> np.uint64(32)).astype(np.uint32)).tobytes() for x in sets], pa.binary()),
        ], ["doc", "shingles", "size", "short"])


def _similar(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("one_set"), batch.column("other_set")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["one", "other"]).filter(pa.array(kept, pa.bool_()))
    return check


def _close_members(percent: int):
    """Pairs within each cell that lie in different components and look similar by their short hashes.

    A cell holds one block of a bucket, or two blocks of which only members of different ones are compared.
    """
    def pairs_of(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        doc, component, block = (cell.column(x).to_numpy() for x in ("doc", "component", "block"))
        inner = cell.column("inner")[0].as_py()
        size = cell.column("size").to_numpy()
        data, offsets = texts.utf8(cell.column("short").combine_chunks())
        held = np.diff(offsets) // 4
        lost = size - held  # shingles of a document that share a short hash
        owner = np.repeat(np.arange(len(doc)), held)
        _, shingle, count = np.unique(data.view(np.uint32), return_inverse=True, return_counts=True)
        several = count[shingle] > 1
        owner, column = owner[several], (np.cumsum(count > 1) - 1)[shingle[several]]
        width = -(-int((count > 1).sum()) // 64) * 64
        if len(doc) * width <= MATRIX_BITS:
            bits = np.zeros((len(doc), width), bool)
            bits[owner, column] = True
            bits = np.packbits(bits, axis=1).view(np.uint64)
            common = lambda k: np.bitwise_count(bits & bits[k]).sum(1, dtype=np.int64)
        else:  # long texts
            marked = np.zeros(width, bool)

            def common(k):
                marked[:] = False
                marked[column[owner == k]] = True
                return np.bincount(owner[marked[column]], minlength=len(doc))
        names, members = np.unique(component, return_counts=True)
        found = []
        # every pair across components has a member outside of the largest one
        for k in np.flatnonzero(component != names[members.argmax()]):
            both = common(k) + np.minimum(lost, lost[k])
            near = 100 * both >= percent * (size + size[k] - both)
            near &= (component != component[k]) & (inner | (block != block[k]))
            found += [(k, other) for other in np.flatnonzero(near)]
        one, other = np.array(found, np.int64).reshape(-1, 2).T
        return doc[one], doc[other]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            cell = table.column("cell").to_numpy()
            edges = np.append(0, np.flatnonzero(cell[1:] != cell[:-1]) + 1)
            for first, last in zip(edges[:-1], edges[1:]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs_of(table.slice(first, last - first))],
                                                 ["one", "other"])
            held = table.slice(edges[-1])
        if held is not None and len(held):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs_of(held)], ["one", "other"])
    return find


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Documents are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and the document of that id is kept. A
    document without words, or with a null text, has an empty set and is linked
    with nothing. Rows that share a ``doc_id`` count as one document for links.
    A row without a ``doc_id`` has no component and is kept. Other columns are
    ignored, and an empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = work.keep("signatures", documents.mapInArrow(_signatures, _SIGNATURES))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = work.keep("classes", filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.first("sketch_a").alias("sketch_a"), F.first("sketch_b").alias("sketch_b"),
        F.first("bands").alias("bands")))

    banded = classes.select("doc", "sketch_a", "sketch_b", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = work.keep("members", banded.join(shared, "bucket"))
    sets = work.keep("sets", documents.join(
        members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id").mapInArrow(
            _full_sets, "doc long, shingles binary, size long, short binary"))
    component = components(_links(members, sets, percent, work), work)

    named = classes.select("set_key", "doc").join(component, F.col("doc") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "doc").alias("class_component"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    work.drop("sets")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"))


def _links(members: DataFrame, sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Verified links that connect all documents which similar pairs within buckets connect."""
    weight = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    # the member that shares most with others is the likeliest source of the copies
    central = members.join(weight, "doc").groupBy("bucket").agg(
        F.max_by(F.struct("doc", "sketch_a", "sketch_b"), F.struct("weight", "doc")).alias("hub"))
    differ = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("hub.sketch_a"))) + F.bit_count(
        F.col("sketch_b").bitwiseXOR(F.col("hub.sketch_b")))
    pairs = members.join(central, "bucket").where((F.col("doc") != F.col("hub.doc")) & (
        differ <= BANDS * ROWS - LEAST_EQUAL_BITS)).select("doc", F.col("hub.doc").alias("hub"))
    links = _verified(pairs, sets, percent, work)

    found = components(links, work).withColumnRenamed("node", "doc")
    labelled = members.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS).cast("int")
    cells = (labelled.join(mixed.where("low < high"), "bucket")
             .withColumn("block", F.pmod(F.xxhash64("doc"), blocks).cast("int"))
             .withColumn("facing", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("doc", "component", "block", F.xxhash64(
                 "bucket", F.least("block", "facing"), F.greatest("block", "facing")).alias("cell"),
                 (F.col("block") == F.col("facing")).alias("inner")))
    cells = cells.join(sets.select("doc", "size", "short"), "doc").repartition("cell").sortWithinPartitions("cell")
    across = cells.mapInArrow(_close_members(percent), "one long, other long")
    return links.union(_verified(across, sets, percent, work))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """The pairs whose full sets are similar enough, once each."""
    one, other = (F.col(x) for x in pairs.columns)
    pairs = work.keep("pairs", pairs.select(F.least(one, other).alias("one"), F.greatest(one, other).alias("other"))
                      .distinct())
    checked = (pairs.join(sets.select(F.col("doc").alias("one"), F.col("shingles").alias("one_set")), "one")
               .join(sets.select(F.col("doc").alias("other"), F.col("shingles").alias("other_set")), "other"))
    return work.keep("similar", checked.mapInArrow(_similar(percent), "one long, other long"))
