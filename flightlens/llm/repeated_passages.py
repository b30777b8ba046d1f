"""Removing passages that already stand earlier in the corpus, byte for byte.

A passage counts from ``PASSAGE`` bytes on. Of all short spans inside a
passage-long window, the one with the smallest hash is the window's anchor, so
equal windows have equal anchors wherever they stand. Neighbouring windows with
one anchor form a segment. Only anchors that occur more than once matter, and
only their different segments need a closer look: shard by shard, a suffix
array of the segments is refined until equal ranks mean a common prefix of a
whole passage. Segments of one anchor that span several shards are looked up in the
earlier ones by binary search. An anchor's segments are dealt over blocks of
bounded size, and what is new in each block is then compared between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.tables import WorkTables

PASSAGE = 100
ANCHOR = 32
#: Bytes of segments in one suffix array.
SHARD_BYTES = 2 << 20
#: About this many different segments of an anchor make a block, which one task compares.
BLOCK_SEGMENTS = 8192

_PLACE_BITS = 30


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first window start, number of windows, anchor hash and content hash of all segments."""
    prints = texts.Fingerprints(data)
    grams = prints.grams(ANCHOR)
    windows = len(data) - PASSAGE + 1
    if windows <= 0:
        return tuple(np.empty(0, x) for x in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    # ordered by hash, then place: the leftmost of equal spans counts
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    reach = PASSAGE - ANCHOR + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:windows], least[reach - width:reach - width + windows])
    anchor = (least & low).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.flatnonzero(np.arange(windows) + PASSAGE <= offsets[1:][owner])
    if not len(inside):
        return segments(data[:0], offsets[:1])
    anchor, owner = anchor[inside], owner[inside]
    first = np.append(0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])) + 1)
    count = np.diff(np.append(first, len(inside)))
    start = inside[first]
    return (owner[first], start - offsets[owner[first]], count, grams[anchor[first]],
            prints.of(start, start + count + PASSAGE - 1))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in texts.slices(batches):
        owner, start, count, anchor, content = segments(data, offsets)
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
            pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
            ["anchor", "content", "doc", "start", "windows"])


def window_ranks(data: np.ndarray, size: int = PASSAGE) -> np.ndarray:
    """For every place the rank of the ``size`` bytes from there on; equal bytes have equal ranks.

    Suffixes are sorted by their first 8 bytes, then groups of equal ones by the
    rank of what follows, which doubles the length compared each time. Bytes
    past the end count as zero.
    """
    padded = np.append(data, np.zeros(size + 8, np.uint8))
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(data)]
    order = np.argsort(key)
    fresh = np.append(True, key[order][1:] != key[order][:-1])
    # a group's rank is the place of its first suffix, so ranks stay right when another group is split
    places = np.arange(len(data))
    rank = np.zeros(len(data) + size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, places, 0)) + 1
    length = 8
    while length < size:
        step = min(length, size - length)
        at = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(at):
            break
        open_ = order[at]
        key = rank[open_] * (len(data) + 1) + rank[open_ + step]
        inner = np.argsort(key)
        order[at], key = open_[inner], key[inner]
        fresh[at] |= np.append(True, key[1:] != key[:-1])
        rank[order[at]] = np.maximum.accumulate(np.where(fresh, places, 0))[at] + 1
        length += step
    return rank[:len(data)]


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that stand in an earlier segment of the same block; segments come by anchor, block and place.

    Where an anchor has several blocks, the other windows follow with their bytes.
    """
    seen_block, seen = None, np.empty(0, f"S{PASSAGE}")
    for shard, data, offsets in texts.slices(batches, "bytes", SHARD_BYTES):
        anchor, block, blocks = (shard.column(x).to_numpy() for x in ("anchor", "block", "blocks"))
        of = np.append(0, np.cumsum((anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])))
        length = np.diff(offsets)
        count = length - PASSAGE + 1
        segment = np.repeat(np.arange(len(shard)), count)
        inner = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
        place = offsets[:-1][segment] + inner
        # equal windows have equal anchors, and among those of one block the first of each rank stands earliest
        rank = window_ranks(data)[place] * len(shard) + of[segment]
        first = np.unique(rank, return_index=True)[1]
        again = np.ones(len(place), bool)
        again[first] = False
        views = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
        words = lambda at: np.ascontiguousarray(views[place[at]]).view(f"S{PASSAGE}").ravel()
        if (anchor[0], block[0]) == seen_block:
            same = np.flatnonzero((of[segment] == 0) & ~again)
            found = np.searchsorted(seen, words(same))
            again[same] = seen[np.minimum(found, len(seen) - 1)] == words(same)
        new = words(np.flatnonzero((of[segment] == of[-1]) & ~again))
        last = anchor[-1], block[-1]
        seen = np.sort(np.concatenate([seen, new]) if last == seen_block else new)
        seen_block = last

        told = np.flatnonzero(again | (blocks[segment] > 1))
        window = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(PASSAGE), len(told), [None, pa.py_buffer(np.ascontiguousarray(views[place[told]]))])
        yield pa.RecordBatch.from_arrays([
            shard.column("doc").take(pa.array(segment[told])),
            pa.array((shard.column("start").to_numpy()[segment[told]] + inner[told]).astype(np.int32)),
            pc.if_else(pa.array(again[told]), None, window.cast(pa.binary()))], ["doc", "start", "window"])


def _later(rows: DataFrame, *keys: str) -> DataFrame:
    """Marks rows as ``later`` if another row with equal ``keys`` stands earlier in the corpus."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc", "start")).alias("earliest"))
    return rows.join(first, list(keys)).withColumn("later", F.struct("doc", "start") != F.col("earliest")).drop("earliest")


def repeated_spans(documents: DataFrame, work: WorkTables) -> DataFrame:
    """``doc, spans``: the byte ranges (``start, end``, sorted) of documents that earlier text covers."""
    found = documents.mapInArrow(_segments, "anchor long, content long, doc long, start int, windows int")
    # dealt out once, for both the groups and their members
    found = found.repartition("anchor")
    groups = found.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min(F.struct("doc", "start", "windows")).alias("earliest"),
        (F.min("content") == F.max("content")).alias("equal")).where("places > 1").drop("places")
    shared = work.keep("shared", found.join(groups.hint("shuffle_hash"), "anchor").withColumn(
        "later", F.struct("doc", "start", "windows") != F.col("earliest")).drop("earliest"))
    marked = work.keep("marked", _later(shared.where("not equal").drop("later"), "anchor", "content"))
    spans = shared.where("equal").select("doc", "start", "windows", "later").union(
        marked.select("doc", "start", "windows", "later")).where("later").select(
            "doc", "start", (F.col("start") + F.col("windows") + PASSAGE - 1).alias("end"))

    different = marked.where("not later")
    sizes = different.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1").select(
        "anchor", F.expr(f"segments div {BLOCK_SEGMENTS} + 1").alias("blocks"))
    cut = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + PASSAGE - 1)
    different = different.join(sizes, "anchor").join(documents.withColumnRenamed("doc_id", "doc"), "doc").select(
        "anchor", F.pmod(F.xxhash64("doc", "start"), F.col("blocks")).alias("block"), "blocks", "doc", "start",
        cut.alias("bytes"))
    windows = work.keep("windows", different.repartition("anchor", "block").sortWithinPartitions(
        "anchor", "block", "doc", "start").mapInArrow(_repeated_windows, "doc long, start int, window binary"))
    between = _later(windows.where("window is not null"), "window").where("later")
    windows = windows.where("window is null").select("doc", "start").union(between.select("doc", "start"))
    spans = spans.union(windows.select("doc", "start", (F.col("start") + PASSAGE).alias("end")))
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _kept(whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in texts.slices(batches):
            spans = batch.column("spans")
            removed, runs, kept = [], [], []
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                text = data[a:b]
                if not spans[k].is_valid:
                    removed.append(0), runs.append(0), kept.append(text.tobytes())
                    continue
                values = spans[k].values
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, values.field("start").to_numpy(), 1)
                np.add.at(change, values.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                if whole_characters:  # a character of which a part goes, goes as a whole
                    lead = np.flatnonzero((text & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(text))))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def remove_repeated_passages(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents``.

    A byte goes if it lies in a string of ``PASSAGE`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or before it in the same
    one. ``kept`` has the bytes that stay; with ``whole_characters`` no part of
    a character stays alone, so they are valid UTF-8. A null text is empty.
    Rows without a ``doc_id``, and rows that share one, have no defined order:
    they stay as they are and count as earlier text for no other.
    """
    work = WorkTables(documents.sparkSession, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    unclear = documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    placed = documents.where("doc_id is not null")
    if not unclear.isEmpty():
        placed = placed.join(unclear, "doc_id", "left_anti")
    spans = work.keep("spans", repeated_spans(placed, work))
    return documents.join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "spans").mapInArrow(
        _kept(whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
