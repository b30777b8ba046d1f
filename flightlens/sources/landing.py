"""Landing folders of CSV files, read as numbered text lines.

Spark's text source splits large files into blocks read by different tasks
and does not number lines. Numbering runs in two passes over the files: the
first counts lines per (file, block), a small table with one row per block;
the second numbers each line as the lines of the file's earlier blocks plus
its position in its own block. Both passes are distributed; no file is read
whole by one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified_uri(spark: SparkSession, folder: str) -> str:
    """The folder as the fully qualified URI Spark reports for its files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toString().rstrip("/") + "/"


def relative_name(path_col, prefix: str):
    """The path of a file relative to the landing folder, URI escapes undone."""
    stripped = F.when(path_col.startswith(prefix), path_col.substr(len(prefix) + 1, 1 << 30)).otherwise(path_col)
    return F.url_decode(stripped)


# A file stream forgets, and skips, files older than this against the newest one
# it has seen. Files may be copied with their old times, so no file is that old.
EVERY_AGE = "36500d"

# Largest block table sent whole to every task, in bytes of paths and counts.
BROADCAST_BYTES = 64 << 20


def _tagged(raw: DataFrame) -> DataFrame:
    return raw.select(F.input_file_name().alias("_path"), F.input_file_block_start().alias("_block"),
                      F.monotonically_increasing_id().alias("_id"), "value")


def count_blocks(raw: DataFrame) -> DataFrame:
    """The cached table of file blocks with the lines before each; the caller may unpersist it after use."""
    blocks = _tagged(raw).groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return offsets.persist(StorageLevel.MEMORY_AND_DISK)


def number_lines(raw: DataFrame, prefix: str, blocks: DataFrame | None = None,
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Number the lines of a text scan within each file: ``file_name, line_no, value``.

    ``raw`` must come straight from a file scan (batch, or one micro-batch of
    a file stream), so each row still knows its file and block. The block
    table (``count_blocks``, unless given) comes first; up to ``broadcast_bytes``
    it is broadcast, so the lines are numbered where they are read without a
    shuffle of the text; beyond that the lines are joined to it by a shuffle.
    """
    offsets = count_blocks(raw) if blocks is None else blocks
    if (offsets.agg(F.sum(F.octet_length("_path") + 32)).first()[0] or 0) <= broadcast_bytes:
        offsets = F.broadcast(offsets)
    numbered = _tagged(raw).join(offsets, ["_path", "_block"])
    return numbered.select(
        relative_name(F.col("_path"), prefix).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "value")


def read_landing_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of the folder's files matching ``pattern``, searched recursively.

    Lines end at line feeds only; a carriage return before one stays in the
    text, as it is in the file.
    """
    raw = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true").text(folder))
    return number_lines(raw, qualified_uri(spark, folder))


def landing_stream(spark: SparkSession, folder: str, pattern: str = "*.csv",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's files as a text stream, each new file taken once.

    Number the lines of each micro-batch with :func:`number_lines` inside
    ``foreachBatch``.
    """
    reader = (spark.readStream.option("lineSep", "\n").option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").option("maxFileAge", EVERY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
