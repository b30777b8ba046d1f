"""Parquet tables whose parts, such as dates or months, are replaced as wholes.

Each write puts its rows into a new folder, ``<root>/write=<id>/``, as few large
files in the order of the parts. It then publishes a small list that names the
parts for which every write is current. That one step makes the whole change
visible:

- readers open the newest list, so they see all of a write or nothing of it;
- a crash before that step leaves the table as it was, and no file that anyone
  reads is overwritten;
- parts that a write does not touch stay where they are.

Replaced rows stay for readers that began earlier. :meth:`PartedTable.upkeep`
merges small writes and removes replaced folders by age. It removes only folders
that the same table object wrote; those of earlier runs are reported, for the
table's operator to remove. One writer at a time: of two that publish at once,
the later one fails.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.sinks import storage


@dataclass
class Upkeep:
    """What one upkeep did.

    ``merged_files`` became ``new_files``, and ``removed`` replaced folders and
    lists are gone. ``left_by_others`` names folders that are not current and
    were not written by this table object.
    """

    merged_files: int = 0
    new_files: int = 0
    removed: int = 0
    left_by_others: list[str] = field(default_factory=list)


class PartedTable:
    """A table of ``schema`` under ``root``, replaced by values of the string column ``part``.

    Parts are few (days, months): their names are held by the driver and stand in
    the lists. ``file_bytes`` is the size from which a file needs no merging. A merge sorts
    the rows of one file in one task, and in memory they take many times that size.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str, file_bytes: int = 32 << 20):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part
        self.file_bytes = file_bytes
        self._made: set[str] = set()  # paths that this object wrote and that are current
        self._replaced: list[tuple[float, str]] = []  # those that no longer are, with the time of it

    def _folder(self, write: str) -> str:
        return f"{self.root}/write={write}"

    def _list(self, number: int) -> str:
        return f"{self.root}/_lists/{number}.json"

    def _current(self) -> tuple[int, dict[str, dict]]:
        """The newest list: its number, and for each write its current ``parts`` and how many it ``held``."""
        number = max((int(x.partition(".")[0]) for x in storage.files(self.spark, f"{self.root}/_lists")), default=-1)
        return number, json.loads(storage.read_small_text(self.spark, self._list(number))) if number >= 0 else {}

    def _rows(self, writes: dict[str, dict]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("write", T.StringType())])
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*map(self._folder, writes))
        wanted = F.lit(False)
        for name, write in writes.items():
            whole = len(write["parts"]) == write["held"]
            wanted |= (F.col("write") == name) & (F.lit(True) if whole else F.col(self.part).isin(write["parts"]))
        return rows.where(wanted).select(*self.schema.names)

    def read(self, parts=None) -> DataFrame:
        """The table as last published, or only the given ``parts``; empty before the first write."""
        current = self._current()[1]
        if parts is not None:
            asked = set(parts)
            current = {name: write for name, write in current.items() if not asked.isdisjoint(write["parts"])}
        if not current:
            return self.spark.createDataFrame([], self.schema)
        rows = self._rows(current)
        return rows if parts is None else rows.where(F.col(self.part).isin(sorted(asked)))

    def replace(self, rows: DataFrame, parts=None) -> None:
        """Replace the given ``parts`` by ``rows``, or the whole table; parts without new rows become empty."""
        number, current = self._current()
        # adaptive execution gives the files a good size and splits a part that is too large for one
        name = self._write(rows.select(*self.schema.names).hint("rebalance", self.part))
        if parts is None:
            current, parts = {}, [row[0] for row in self.spark.read.schema(self.schema).parquet(
                self._folder(name)).select(self.part).distinct().collect()]
        self._publish(number, current, name, parts)

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        try:
            rows.sortWithinPartitions(self.part).write.parquet(self._folder(name))
        except BaseException:
            self._replaced.append((0, self._folder(name)))  # nobody reads it
            raise
        return name

    def _publish(self, number: int, current: dict[str, dict], name: str, parts, **about) -> None:
        """Make ``name`` the current write of ``parts``."""
        parts = set(parts)
        kept = {write: entry | {"parts": left} for write, entry in current.items()
                if (left := [x for x in entry["parts"] if x not in parts])}
        if parts:
            kept[name] = {"parts": sorted(parts), "held": len(parts), **about}
        self._made.add(self._folder(name))
        storage.publish_text(self.spark, self._list(number + 1), json.dumps(kept))
        needed = {self._list(number + 1), *map(self._folder, kept)}
        self._replaced += [(time.time(), path) for path in self._made - needed]
        self._made = self._made & needed | {self._list(number + 1)}

    def upkeep(self, keep_seconds: float = 3600) -> Upkeep:
        """Merge small writes, and remove what was replaced more than ``keep_seconds`` ago.

        Writes whose current rows fill less than one file are merged. A write is
        also rewritten when most of its parts have been replaced, or when it has
        more files than it needs. So the number of files follows the rows held,
        and a table that was just merged has nothing to merge. No row changes.
        """
        done = Upkeep()
        number, current = self._current()
        merge, bytes_held, needed = {}, 0, False
        for name, write in current.items():
            count, length = storage.size(self.spark, self._folder(name), ".parquet")
            share = len(write["parts"]) / write["held"]
            worn = share < 0.5 or count > length // self.file_bytes + 1 and "merged" not in write
            if worn or length * share < self.file_bytes:
                merge[name] = write
                needed |= worn
                bytes_held += length * share
                done.merged_files += count
        if needed or len(merge) > 1:
            name = self._write(self._rows(merge).repartitionByRange(int(bytes_held // self.file_bytes) + 1, self.part))
            self._publish(number, current, name, [x for write in merge.values() for x in write["parts"]], merged=True)
            done.new_files = storage.size(self.spark, self._folder(name), ".parquet")[0]
        else:
            done.merged_files = 0

        due = [path for since, path in self._replaced if since <= time.time() - keep_seconds]
        self._replaced = [x for x in self._replaced if x[1] not in due]
        for path in due:
            storage.remove_own_folder(self.spark, path)
        done.removed = len(due)
        known = {*self._made, *map(self._folder, self._current()[1]), *(path for _, path in self._replaced)}
        done.left_by_others = sorted({f"{self.root}/{x}" for x in storage.subfolders(self.spark, self.root)
                                      if x.startswith("write=")} - known)
        return done
