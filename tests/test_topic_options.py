"""The topic reader and writer set the options Kafka needs and pass the caller's through.

A recording stand-in replaces Spark's reader and writer, since no broker or
Kafka connector is needed to check what the jobs ask for.
"""

from __future__ import annotations

from flightlens.sinks import topic as topic_sink
from flightlens.sources.topic import FETCH_LIMIT_BYTES, read_topic


class Recorder:
    """Records format, options and the final call of a reader or writer chain."""

    def __init__(self):
        self.kind, self.options, self.finished = None, {}, None

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def outputMode(self, mode):
        self.options["outputMode"] = mode
        return self

    def load(self):
        self.finished = "load"
        return self

    def save(self):
        self.finished = "save"

    def start(self):
        self.finished = "start"
        return self


class FakeSession:
    def __init__(self):
        self.readStream, self.read = Recorder(), Recorder()


class FakeFrame:
    def __init__(self):
        self.write, self.writeStream = Recorder(), Recorder()


def test_read_topic_options():
    spark = FakeSession()
    # made-up broker address and security settings
    read_topic(spark, "broker-1:9093", "flights", starting="earliest",
               options={"kafka.security.protocol": "SSL", "kafka.ssl.truststore.location": "/etc/ts.jks"})
    got = spark.readStream
    assert got.kind == "kafka" and got.finished == "load"
    assert got.options == {
        "kafka.bootstrap.servers": "broker-1:9093", "subscribe": "flights", "startingOffsets": "earliest",
        "kafka.max.partition.fetch.bytes": str(FETCH_LIMIT_BYTES),
        "kafka.security.protocol": "SSL", "kafka.ssl.truststore.location": "/etc/ts.jks"}
    assert FETCH_LIMIT_BYTES == 15 * 1024 * 1024


def test_read_topic_latest_in_batch():
    spark = FakeSession()
    read_topic(spark, "b:9092", "flights", starting="latest", streaming=False)
    assert spark.read.options["startingOffsets"] == "latest" and spark.read.finished == "load"


def test_publish_options():
    frame = FakeFrame()
    topic_sink.publish(frame, "b:9092", "statuses", {"kafka.acks": "all"})
    assert frame.write.kind == "kafka" and frame.write.finished == "save"
    assert frame.write.options == {"kafka.bootstrap.servers": "b:9092", "topic": "statuses", "kafka.acks": "all"}
    stream = FakeFrame()
    topic_sink.publish_stream(stream, "b:9092", "statuses", "/chk")
    assert stream.writeStream.options["checkpointLocation"] == "/chk"
    assert stream.writeStream.finished == "start"


def test_lines_become_unchanged_utf8_messages(spark):
    # made-up lines, one with a trailing carriage return and one non-ASCII
    lines = spark.createDataFrame([("a,b\r",), ("Zürich",), ("",)], "value string")
    got = sorted(bytes(r["value"]) for r in topic_sink.lines_as_messages(lines).collect())
    assert got == sorted([b"a,b\r", "Zürich".encode("utf-8"), b""])
    assert topic_sink.lines_as_messages(lines).where("key IS NOT NULL").count() == 0
