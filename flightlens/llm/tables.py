"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.session import new_work_dir
from flightlens.sinks.storage import remove_own_folder


class WorkTables:
    """Parquet tables that one run of a job writes and reads again.

    A written table cuts the lineage, survives lost executors and is computed
    once however often it is read. The folder is new for each run.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_work_dir(spark, job)
        self._written: dict[str, int] = {}

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a table of its own and return it as read from storage."""
        self._written[name] = self._written.get(name, 0) + 1
        path = f"{self.folder}/{name}-{self._written[name]}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the tables that this run has kept under ``name``."""
        for k in range(self._written.get(name, 0)):
            remove_own_folder(self.spark, f"{self.folder}/{name}-{k + 1}")
