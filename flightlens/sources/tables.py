"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``.

Reads name no columns up front: callers select what they need and Catalyst
prunes the scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.sinks import storage

#: Setting with the number of tasks over which lines and messages are dealt before they are parsed.
PARSE_TASKS = "spark.flightlens.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over :data:`PARSE_TASKS` tasks, or leave them in their splits where it is unset.

    Only an input in fewer splits than there are cores, such as one small file,
    gains from the shuffle. So it is the caller's choice.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, "")
    return df.repartition(int(tasks)) if tasks else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream one table of ``data_dir`` from, and the pattern of its files' names.

    A table is one file among those of ``data_dir``, or a folder of files. A file
    stream reads folders only, and its pattern applies to files, not to folders.
    """
    file = f"{name}.parquet"
    return (table_path(data_dir, name), "*") if file in storage.subfolders(spark, data_dir) else (data_dir, file)


def ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records as landed, one row per reported flight (15 columns)."""
    return read_table(spark, data_dir, "ontime")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landing folder's CSV files: ``file_name, line_no, value``."""
    return spread(read_table(spark, data_dir, "ontime_lines"))


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the flight topic, in the shape a Kafka source yields."""
    return spread(read_table(spark, data_dir, "ontime_messages"))
