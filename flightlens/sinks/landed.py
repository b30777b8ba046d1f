"""The landed flight table and its quarantine, written in one pass.

Lines are classified once; one write lays out both tables under a common
root, partitioned by ``table``:

    <root>/table=flights/year=2005/...     typed flights, partitioned by year
    <root>/table=quarantine/...            invalid lines with a reason

so the text is parsed a single time however large the landing folder is.
A rerun of the batch job replaces the root; streaming jobs add a
``batch_id`` partition that a replayed batch overwrites instead of
duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.operators.ingest import INVALID, VALID, _fail_message, select_by_status
from flightlens.schema import FLIGHT_NAMES, FLIGHT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA
from flightlens.sinks import storage

FLIGHTS, QUARANTINE = "flights", "quarantine"
#: Columns of both tables and of either origin: lines of files, or records of messages.
_STORED = T.StructType([
    *FLIGHT_SCHEMA.fields, *(LINE_SCHEMA[x] for x in ("file_name", "line_no")),
    *(MESSAGE_SCHEMA[x] for x in ("partition", "offset")), T.StructField("record_no", T.IntegerType()),
    *(T.StructField(x, T.StringType()) for x in ("text", "reason", "table"))])


def landed_rows(classified: DataFrame, keep, text_col: str = "value", on_error: str = "drop") -> DataFrame:
    """Valid and invalid lines in one frame with a ``table`` column; blank lines are dropped."""
    status = F.col("line_status")
    shaped = classified.select(
        "line_status",
        F.when(status == VALID, F.lit(FLIGHTS)).otherwise(F.lit(QUARANTINE)).alias("table"),
        *keep, *FLIGHT_NAMES,
        F.when(status == INVALID, F.col(text_col)).alias("text"),
        F.col("reason"))
    fail = _fail_message(keep) if on_error == "fail" else None
    columns = ["table", *keep, *FLIGHT_NAMES, "text", "reason"]
    return select_by_status(shaped, [VALID, INVALID], columns, fail)


def write_landed(rows: DataFrame, root: str, partition_cols=("table", "year")) -> None:
    """Replace ``root`` with the flights and quarantine of ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(root))


def append_landed_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch under its own ``batch_id``; a replay overwrites the same partitions."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table", "batch_id").parquet(root))


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the two tables with its fixed types, which also hold when no line was landed."""
    if not storage.exists(spark, root):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(root).where(F.col("table") == table)


def read_flights(spark: SparkSession, root: str, keep) -> DataFrame:
    """The landed flights under ``root`` with their provenance columns."""
    return _read(spark, root, FLIGHTS).select(*FLIGHT_NAMES, *keep)


def read_quarantine(spark: SparkSession, root: str, keep, text_name: str = "value") -> DataFrame:
    """The quarantined lines under ``root``: provenance, text as stored, and reason."""
    return _read(spark, root, QUARANTINE).select(*keep, F.col("text").alias(text_name), "reason")
