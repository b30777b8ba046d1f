"""A folder of items that takes the place of a key-value store.

:class:`ItemFolder` is a store client for :func:`flightlens.sinks.console.write_to_store`.
It serves dry runs of a job, and places where files are the store. Each call adds
one file of JSON lines, so tasks never wait for each other. Items are told apart
when they are read: of those with equal keys, the one that covers most counts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ItemFolder:
    """Adds items to ``folder``, on any storage that pyarrow opens by its address."""

    def __init__(self, folder: str):
        from pyarrow import fs

        self.files, self.folder = fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1)
                                                         if folder.startswith("file:/") and folder[6:7] != "/" else folder)
        self.files.create_dir(self.folder)

    def put_many(self, items: list[dict]) -> None:
        name = uuid.uuid4().hex
        with self.files.open_output_stream(f"{self.folder}/_{name}") as out:  # readers skip names with an underscore
            out.write("".join(json.dumps(item) + "\n" for item in items).encode())
        self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}.json")


def read_items(spark: SparkSession, folder: str, schema: str, keys, growing: str) -> DataFrame:
    """The items of ``folder``, one for each key: the one with the largest ``growing`` value."""
    items = spark.read.schema(schema).json(folder)
    newest = items.groupBy(*keys).agg(F.max_by(F.struct(*(x for x in items.columns if x not in keys)), growing).alias("item"))
    return newest.select(*keys, "item.*")
