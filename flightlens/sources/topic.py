"""Reading the flight topic.

:func:`read_topic` subscribes to a Kafka topic (Spark's Kafka connector must
be on the classpath). :func:`read_topic_archive` reads folders of Parquet
files that hold messages in the same shape (topic, partition, offset,
timestamp, key, value), such as a dump of the topic; streamed, each file is
taken once and ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.schema import MESSAGE_SCHEMA
from flightlens.sources.landing import EVERY_AGE

# Largest fetch per partition the jobs allow: 15 MiB.
FETCH_LIMIT_BYTES = 15728640


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               options: dict | None = None, streaming: bool = True) -> DataFrame:
    """Messages of one Kafka topic from the earliest or latest offset.

    ``options`` pass through, e.g. ``{"kafka.security.protocol": "SSL"}``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("kafka.max.partition.fetch.bytes", str(FETCH_LIMIT_BYTES)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_archive(spark: SparkSession, path: str, pattern: str = "*.parquet",
                       streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files in the Kafka shape under ``path``."""
    if not streaming:
        return spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern).parquet(path)
    reader = (spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern)
              .option("maxFileAge", EVERY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
