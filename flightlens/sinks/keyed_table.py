"""Keyed Parquet tables with idempotent, all-or-nothing upserts.

Plain Parquet has no ``MERGE``. A keyed table is therefore kept as numbered
versions under its root::

    <root>/seed/            the table it started as (optional)
    <root>/version=<n>/     the table after batch n, complete once _SUCCESS exists

An upsert reads the newest complete version, replaces the rows whose key is
among the new rows, adds the rest, and writes the result as a new version.
Readers always open a complete version, so they see the whole old table or
the whole new one; the job never overwrites files it is reading; and the
version of a batch id that is already complete stays as it is, so replaying a
batch changes nothing. A streaming job claims its table for its checkpoint,
since batch ids only identify batches of one checkpoint. A table object removes
versions that it wrote itself once they are ``keep_seconds`` old, so readers
have that long to finish; versions written by earlier runs are left to the
table's operator.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sinks import storage

SEED = "seed"
_PREFIX = "version="


class KeyedTable:
    """A table keyed by ``keys`` stored as versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys, keep_seconds: float = 3600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.keep_seconds = keep_seconds
        self._written: list[tuple[float, str]] = []

    def versions(self) -> list[int]:
        """Batch ids with a complete version, ascending."""
        found = []
        for name in storage.subfolders(self.spark, self.root):
            if name.startswith(_PREFIX) and storage.is_complete(self.spark, f"{self.root}/{name}"):
                found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def version_path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id}"

    def current_path(self) -> str | None:
        done = self.versions()
        if done:
            return self.version_path(done[-1])
        seed = f"{self.root}/{SEED}"
        return seed if storage.is_complete(self.spark, seed) else None

    # -- table operations --------------------------------------------------------
    def seed(self, rows: DataFrame) -> None:
        """Start the table from ``rows`` unless it already has content."""
        if self.current_path() is None:
            rows.write.mode("overwrite").parquet(f"{self.root}/{SEED}")

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"keyed table {self.root} has no complete version")
        return self.spark.read.parquet(path)

    def claim(self, checkpoint_id: str) -> None:
        """Bind the table to the stream of one checkpoint; raise if it belongs to another."""
        marker = f"{self.root}/_checkpoint"
        owner = storage.read_small_text(self.spark, marker)
        if owner is None:
            storage.write_small_text(self.spark, marker, checkpoint_id)
        elif owner != checkpoint_id:
            raise RuntimeError(f"table {self.root} belongs to checkpoint {owner}, not {checkpoint_id}")

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Replace or add ``rows`` by key as version ``batch_id``; False when already done.

        The rows are computed even then: a stream that replays a batch must
        run it in full for its state to be committed.
        """
        if storage.is_complete(self.spark, self.version_path(batch_id)):
            rows.write.format("noop").mode("overwrite").save()
            return False
        current = self.current_path()
        if current is None:
            merged = rows
        else:
            old = self.spark.read.parquet(current)
            both = old.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))
            merged = both.groupBy(*(F.col(k).alias(f"_{k}") for k in self.keys)).agg(
                F.max_by(F.struct(*rows.columns), "_new").alias("row")).select("row.*")
        merged.write.mode("overwrite").parquet(self.version_path(batch_id))
        self._written.append((time.time(), self.version_path(batch_id)))
        while len(self._written) > 2 and self._written[1][0] < time.time() - self.keep_seconds:
            storage.remove_own_folder(self.spark, self._written.pop(0)[1])
        return True
