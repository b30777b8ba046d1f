"""Running jobs equal the batch answers however the input is split and restarted."""

from __future__ import annotations

import datetime
import os
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics
from flightlens.schema import MESSAGE_SCHEMA
from flightlens.sinks import landed
from flightlens.sinks.item_folder import ItemFolder, read_items
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sources.topic import read_topic_archive
from flightlens.streaming import jobs, live
from flightlens.streaming.runner import claim_checkpoint, run_stream
from flights_fixture import EDGE_ROWS, flights_from_rows

TRIP_COLS = ("route", "depdate", "flight_xy", "xy_delay", "flight_yz", "yz_delay", "total_delay")


class Topic:
    """A folder that receives one Parquet file of messages per call, like a topic in waves."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.offset = spark, folder, 0

    def send(self, *records):
        ts = datetime.datetime(2009, 1, 5)
        rows = []
        for record in records:
            rows.append(("flights", 0, self.offset, ts, None, record.encode("utf-8")))
            self.offset += 1
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return read_topic_archive(self.spark, self.folder, streaming=True, max_files_per_trigger=1)


def table_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_restart_resumes_from_checkpoint(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    target, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    topic.send(*EDGE_ROWS[:2])
    topic.send(*EDGE_ROWS[2:4])
    jobs.airport_traffic_table(spark, topic.stream(), target, checkpoint)
    topic.send(*EDGE_ROWS[4:])
    table = jobs.airport_traffic_table(spark, topic.stream(), target, checkpoint)
    expected = table_rows(metrics.airport_traffic(flights_from_rows(spark)), "airport", "flights")
    assert table_rows(table.read(), "airport", "flights") == expected
    assert len(table.versions()) == 3


def test_duplicate_input_counts_twice(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    topic.send(EDGE_ROWS[0])
    topic.send(EDGE_ROWS[0], "", "not a flight")
    table = jobs.airport_traffic_table(spark, topic.stream(), os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert table_rows(table.read(), "airport", "flights") == [("AAA", 2), ("HUB", 2)]


def test_running_means_are_upserted(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    for row in EDGE_ROWS:
        topic.send(row)
    seed = spark.createDataFrame([("OLD", "XX", 7), ("AAA", "PA", 99)], "airport string, carrier string, average_delay long")
    table = jobs.mean_delay_table(spark, topic.stream(), os.path.join(scratch, "t"), os.path.join(scratch, "c"),
                                  ["origin", "carrier"], "dep_delay", ["airport", "carrier"], seed=seed)
    assert table_rows(table.read(), "airport", "carrier", "average_delay") == [
        ("AAA", "PA", 1), ("BBB", "QB", -1), ("HUB", "PA", -8), ("HUB", "QB", 0), ("OLD", "XX", 7)]


def test_better_second_leg_replaces_the_route(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    target, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    topic.send(*EDGE_ROWS[:6])
    first = jobs.best_trip_table(spark, topic.stream(), target, checkpoint)
    assert {r["route"] for r in first.collect()} == {"AAA-HUB-YYY", "BBB-HUB-YYY"}
    topic.send(EDGE_ROWS[6])
    second = jobs.best_trip_table(spark, topic.stream(), target, checkpoint)
    assert {r["route"] for r in second.collect()} == {"AAA-HUB-ZZZ", "BBB-HUB-ZZZ"}


def test_weekday_ranking_and_busiest_airports(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    topic.send(*EDGE_ROWS[:5])
    topic.send(*EDGE_ROWS[5:])
    ranking = jobs.weekday_delay_ranking(spark, topic.stream(), os.path.join(scratch, "w"), os.path.join(scratch, "wc"))
    assert [(r["day_of_week"], r["mean_delay"]) for r in ranking.collect()] == [(5, -20.0), (6, -0.5), (4, 1.0)]
    busiest = jobs.busiest_airports(spark, topic.stream(), os.path.join(scratch, "b"), os.path.join(scratch, "bc"))
    assert [r["airport"] for r in busiest.collect()] == ["HUB", "ZZZ", "AAA", "BBB", "YYY"]


def test_per_batch_partials_sum_to_totals(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    for i in range(0, len(EDGE_ROWS), 3):
        topic.send(*EDGE_ROWS[i:i + 3])
    saved = jobs.airline_delay_partials(spark, topic.stream(), os.path.join(scratch, "p"), os.path.join(scratch, "c"))
    assert saved.select("batch_id").distinct().count() == 3
    assert table_rows(metrics.merge_delay_totals(saved.withColumn("airline_key", F.col("airline_id").cast("string"))),
                      "airline_id", "delay_sum", "delay_count") == [(1, -18.0, 5), (2, 0.0, 4)]


def test_replayed_batch_leaves_table_unchanged(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "board"), ["airport"])
    first = spark.createDataFrame([("AAA", 1), ("BBB", 2)], "airport string, flights long")
    assert table.upsert(first, 0)
    again = spark.createDataFrame([("AAA", 100)], "airport string, flights long")
    assert not table.upsert(again, 0)
    assert table_rows(table.read(), "airport", "flights") == [("AAA", 1), ("BBB", 2)]
    assert table.upsert(again, 1)
    assert table_rows(table.read(), "airport", "flights") == [("AAA", 100), ("BBB", 2)]


def test_checkpoint_of_another_job_is_refused(spark, scratch):
    checkpoint = os.path.join(scratch, "c")
    claim_checkpoint(spark, checkpoint, "one")
    claim_checkpoint(spark, checkpoint, "one")
    try:
        claim_checkpoint(spark, checkpoint, "two")
    except RuntimeError as err:
        assert "belongs to job" in str(err)
    else:
        raise AssertionError("a foreign checkpoint was accepted")


def test_files_with_old_times_are_loaded(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    root, checkpoint = os.path.join(scratch, "landed"), os.path.join(scratch, "c")

    def land(name, row, days_old):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(row + "\n")
        os.utime(path, (time.time() - days_old * 86400,) * 2)

    land("a.csv", EDGE_ROWS[0], 0)
    jobs.ingest_landing_stream(spark, folder, root, checkpoint)
    land("b.csv", EDGE_ROWS[1], 400)
    land("c.csv", EDGE_ROWS[2], 0)
    jobs.ingest_landing_stream(spark, folder, root, checkpoint)
    assert landed.read_flights(spark, root, ("file_name", "line_no")).count() == 3

    topic = Topic(spark, os.path.join(scratch, "topic"))
    topic.send(EDGE_ROWS[0])
    target, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "tc")
    jobs.airport_traffic_table(spark, topic.stream(), target, checkpoint)
    before = set(os.listdir(topic.folder))
    topic.send(EDGE_ROWS[1])
    for name in set(os.listdir(topic.folder)) - before:
        os.utime(os.path.join(topic.folder, name), (time.time() - 400 * 86400,) * 2)
    table = jobs.airport_traffic_table(spark, topic.stream(), target, checkpoint)
    assert table.read().agg(F.sum("flights")).first()[0] == 4


def _forget_last_commit(checkpoint):
    """What a crash leaves that comes after a batch's output and before its commit."""
    commits = sorted(int(x) for x in os.listdir(os.path.join(checkpoint, "commits")) if x.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)


@pytest.mark.parametrize("job", [jobs.airport_traffic_table, jobs.busiest_airports, jobs.weekday_delay_ranking,
                                 jobs.best_trip_table])
def test_restart_between_output_and_commit(spark, scratch, job):
    def run(name, crash):
        topic = Topic(spark, os.path.join(scratch, name))
        target, checkpoint = os.path.join(scratch, name + "-t"), os.path.join(scratch, name + "-c")
        topic.send(*EDGE_ROWS[:5])
        job(spark, topic.stream(), target, checkpoint)
        if crash:
            _forget_last_commit(checkpoint)
        topic.send(*EDGE_ROWS[5:])
        found = job(spark, topic.stream(), target, checkpoint)
        return found.read() if isinstance(found, KeyedTable) else found

    whole = run("whole", False)
    assert table_rows(run("crashed", True), *whole.columns) == table_rows(whole, *whole.columns)


def test_table_of_another_checkpoint_is_refused(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    topic.send(EDGE_ROWS[0])
    target = os.path.join(scratch, "t")
    jobs.airport_traffic_table(spark, topic.stream(), target, os.path.join(scratch, "one"))
    with pytest.raises(RuntimeError, match="belongs to checkpoint"):
        jobs.airport_traffic_table(spark, topic.stream(), target, os.path.join(scratch, "two"))


def test_time_limit_ends_a_draining_stream(spark, scratch):
    topic, done = Topic(spark, os.path.join(scratch, "topic")), []
    for row in EDGE_ROWS[:4]:
        topic.send(row)
    writer = topic.stream().writeStream.foreachBatch(lambda batch, batch_id: done.append(batch_id) or time.sleep(6))
    run_stream(spark, writer, os.path.join(scratch, "c"), "slow", timeout=2)
    assert len(done) < 4


def test_live_jobs_read_the_topic(spark, scratch, monkeypatch):
    flights = Topic(spark, os.path.join(scratch, "topic"))
    flights.send(*EDGE_ROWS)
    asked, sent = [], []
    monkeypatch.setattr(live, "read_topic", lambda spark, *how: asked.append(how) or flights.stream())
    monkeypatch.setattr(live.topic, "publish", lambda messages, *how: sent.append((messages.collect(), how)))
    target = os.path.join(scratch, "t")
    where = ["--servers", "broker:9092", "--topic", "flights", "--trigger", "available-now"]
    live.main(["airport_traffic", *where, "--target", target, "--checkpoint", os.path.join(scratch, "c"),
               "--starting", "latest", "--option", "kafka.security.protocol=SSL"])
    assert asked == [("broker:9092", "flights", "latest", {"kafka.security.protocol": "SSL"})]
    assert KeyedTable(spark, target, ["airport"]).read().agg(F.sum("flights")).first()[0] > 0
    live.main(["status_counts", *where, "--target", "counts", "--checkpoint", os.path.join(scratch, "sc")])
    (rows, how), = sent
    assert how == ("broker:9092", "counts", {}) and ("0", '["800",1]') in {tuple(r) for r in rows}
    with pytest.raises(SystemExit):
        live.main(["delays_to_store", *where, "--checkpoint", "unused"])


def test_delay_items_after_restart_and_replay(spark, scratch):
    topic = Topic(spark, os.path.join(scratch, "topic"))
    folder, checkpoint = os.path.join(scratch, "items"), os.path.join(scratch, "c")
    for rows in (EDGE_ROWS[:5], EDGE_ROWS[5:7], EDGE_ROWS[7:]):
        topic.send(*rows)
        jobs.delays_to_store(spark, topic.stream(), partial(ItemFolder, folder), checkpoint)
        _forget_last_commit(checkpoint)
    jobs.delays_to_store(spark, topic.stream(), partial(ItemFolder, "file:" + folder), checkpoint)
    keys = ["question", "airport", "partner"]
    items = read_items(spark, folder, "question string, airport string, partner string, average_delay long, flights long",
                       keys, "flights")
    flights = flights_from_rows(spark)
    expected = [(question, *row) for question, means in (
        ("2.1", metrics.airport_carrier_delay(flights)), ("2.2", metrics.route_departure_delay(flights)),
        ("2.4", metrics.route_arrival_delay(flights))) for row in means.collect()]
    assert table_rows(items, *keys, "average_delay") == sorted(expected)


def test_status_messages_sum_to_the_counts(spark, scratch):
    topic, sent = Topic(spark, os.path.join(scratch, "topic")), []
    topic.send("1,7,F", "2,7,O", "3,7")
    topic.send("4,8,F", "5,8,F")
    lines = topic.stream().selectExpr("CAST(value AS STRING) AS value")

    def run():
        jobs.status_counts_to_topic(spark, lines, lambda messages, batch_id: sent.extend(
            (r["key"], r["value"]) for r in messages.collect()), os.path.join(scratch, "c"), "available-now")
    run()
    assert sorted(sent) == [("0", '["F",1]'), ("0", '["O",1]'), ("0", "[null,1]"), ("1", '["F",2]')]
    _forget_last_commit(os.path.join(scratch, "c"))
    run()
    assert len(sent) == 5 and len(set(sent)) == 4  # the repeat is recognisable by its key


def test_topic_ingestion_resumes_without_loss_or_repeat(spark, scratch):
    from flightlens.operators.ingest import ingest_messages
    topic = Topic(spark, os.path.join(scratch, "topic"))
    root, checkpoint = os.path.join(scratch, "landed"), os.path.join(scratch, "c")
    topic.send(EDGE_ROWS[0] + "\r\n" + EDGE_ROWS[1], "", "bad,record")
    jobs.ingest_topic_stream(spark, topic.stream(), root, checkpoint)
    topic.send(*EDGE_ROWS[2:])
    jobs.ingest_topic_stream(spark, topic.stream(), root, checkpoint)
    keys = ("partition", "offset", "record_no")
    got = landed.read_flights(spark, root, keys)
    expected, _ = ingest_messages(read_topic_archive(spark, topic.folder))
    cols = ("offset", "record_no", "origin", "flight_num")
    assert table_rows(got, *cols) == table_rows(expected, *cols)
    assert landed.read_quarantine(spark, root, keys, "line").count() == 1


def test_keyed_table_removes_versions_by_age(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "board"), ["airport"], keep_seconds=0)
    for batch_id in range(5):
        table.upsert(spark.createDataFrame([("AAA", batch_id)], "airport string, flights long"), batch_id)
    assert table.versions() == [3, 4]
    assert table_rows(table.read(), "airport", "flights") == [("AAA", 4)]
