"""Publishing to a Kafka topic.

The payload builders are plain DataFrame expressions and are tested here;
the writes need Spark's Kafka connector on the classpath and a reachable
broker. Connection and security settings pass through as ``kafka.*``
options (for example ``kafka.security.protocol``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_as_messages(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One message per line: null key, the line's text as UTF-8 bytes, unchanged."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col(text_col).cast("binary").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Write ``key``/``value`` rows to ``topic`` as a batch job."""
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                   options: dict | None = None, output_mode: str = "update"):
    """Start a streaming write of ``key``/``value`` rows to ``topic``."""
    writer = (messages.writeStream.format("kafka").outputMode(output_mode)
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def publish_files(spark, folder: str, servers: str, topic: str, pattern: str = "*.csv",
                  options: dict | None = None) -> None:
    """Load every line of the folder's matching files into ``topic``, one message per line.

    The load is distributed over the files' blocks, so order across files
    is not kept; a trailing carriage return stays in the message.
    """
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").text(folder))
    publish(lines_as_messages(lines), servers, topic, options)
