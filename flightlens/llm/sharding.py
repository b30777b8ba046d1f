"""Dealing documents into shards of nearly equal size, equal texts together.

Groups of equal texts go whole into a shard by best-fit decreasing: the largest
first, each into the fullest shard that still has room for it. Only large
groups are placed one by one. The many small ones travel in parcels chosen by
hash, so what is placed on the driver has a fixed bound however many documents
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.ordering import numbered
from flightlens.llm.tables import WorkTables

PARCELS = 4096
#: Groups above this share of a shard are placed by themselves; there are at most 64 for each shard.
LARGE_SHARE = 1 / 64
_LEVELS = 1 << 16


class RoomTree:
    """Shards by free room in a balanced binary tree, for the tightest one that fits."""

    def __init__(self):
        self.counts = [0] * (2 * _LEVELS)
        self.shards: dict[int, list[int]] = {}

    def add(self, room: int, shard: int) -> None:
        self.shards.setdefault(room, []).append(shard)
        node = room + _LEVELS
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the room and number of a shard with the least room of at least ``least``."""
        node = least + _LEVELS
        while not self.counts[node]:
            while node & 1:  # a right child: nothing more to its right here
                node >>= 1
            if not node:
                return None
            node += 1
        while node < _LEVELS:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - _LEVELS
        while node:
            self.counts[node] -= 1
            node >>= 1
        return room, self.shards[room].pop()


def best_fit_decreasing(sizes: dict, capacity: float) -> dict:
    """The shard of each item so that none exceeds ``capacity``; uses few shards."""
    unit, tree, placed, opened = capacity / (_LEVELS - 1), RoomTree(), {}, 0
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        need = -int(-size // unit)
        if need >= _LEVELS:
            raise ValueError(f"an item of {size} does not fit a shard of {capacity}")
        found = tree.take(need)
        if found is None:
            found, opened = (_LEVELS - 1, opened), opened + 1
        placed[item] = found[1]
        tree.add(found[0] - need, found[1])
    return placed


def equal_shards(sizes: dict, shards: int) -> dict:
    """Best-fit decreasing with the smallest capacity that needs at most ``shards`` shards."""
    low = max(sum(sizes.values()) / shards, max(sizes.values(), default=0))
    low, high = low * 1.0001 + 1, 2 * low + 2
    for _ in range(14):
        middle = (low + high) / 2
        fits = max(best_fit_decreasing(sizes, middle).values(), default=0) < shards
        low, high = (low, middle) if fits else (middle, high)
    return best_fit_decreasing(sizes, high)


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    A row's size is the UTF-8 bytes of its text plus 1; a null text has none.
    Equal texts share a shard, unless together they are larger than a shard's
    fair part; such a group is split by ``doc_id``. ``slot`` numbers the rows of
    a shard from 0. Null ids and repeated rows are placed like others.
    """
    work = WorkTables(documents.sparkSession, "sharding")
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    rows = work.keep("rows", documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    fair = max(1, total / shards)
    large = rows.groupBy("text_key").agg(F.sum("size").alias("group_size")).where(
        F.col("group_size") > fair * LARGE_SHARE)
    large = work.keep("large", large.select("text_key", F.ceil(
        F.when(F.col("group_size") > fair, 64 * F.col("group_size") / fair).otherwise(1)).alias("slices")))
    parcel = F.when(F.col("slices").isNull(), F.concat(F.lit("p"), F.pmod(F.xxhash64("text_key"), F.lit(PARCELS))))
    parcel = parcel.otherwise(F.concat_ws("-", "text_key", F.pmod(F.xxhash64("doc_id"), "slices")))
    rows = work.keep("parcels", rows.join(F.broadcast(large), "text_key", "left").withColumn("parcel", parcel))

    sizes = {r["parcel"]: r["size"] for r in rows.groupBy("parcel").agg(F.sum("size").alias("size")).collect()}
    placed = documents.sparkSession.createDataFrame(list(equal_shards(sizes, shards).items()), "parcel string, shard int")
    rows = rows.join(F.broadcast(placed), "parcel").select("doc_id", "size", "text_crc32", "shard")
    return numbered(rows, "shard", "doc_id", count, "slot")
