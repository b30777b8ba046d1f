"""Streams of a table that is a folder of several files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightlens.operators import metrics
from flightlens.plans import landing_jobs, stream_jobs
from flights_fixture import EDGE_ROWS, flights_from_rows
from test_streaming import Topic


def rows(df):
    return sorted(map(tuple, df.collect()))


def delay_items(flights):
    """The batch answers that the store of running delays holds."""
    answers = {"2.1": metrics.airport_carrier_delay, "2.2": metrics.route_departure_delay, "2.4": metrics.route_arrival_delay}
    parts = [answer(flights).select(F.lit(question), "*") for question, answer in answers.items()]
    return parts[0].union(parts[1]).union(parts[2])


@pytest.fixture(scope="module")
def parts_dir(spark, tmp_path_factory):
    """A data folder whose topic dump and orders (made up for the test) are two files each."""
    folder = str(tmp_path_factory.mktemp("parts"))
    topic = Topic(spark, os.path.join(folder, "ontime_messages.parquet"))
    topic.send(*EDGE_ROWS[:4])
    topic.send(*EDGE_ROWS[4:])
    orders = spark.createDataFrame([(1, 7, "F"), (2, 7, "O"), (3, 8, "F")], "o_orderkey long, o_custkey long, o_orderstatus string")
    orders.repartition(2).write.parquet(os.path.join(folder, "orders.parquet"))
    return folder


@pytest.mark.parametrize("job, batch_job", [
    (stream_jobs.console_top_airports, metrics.top_airports),
    (stream_jobs.stream_airport_traffic_table, metrics.airport_traffic),
    (stream_jobs.stream_busiest_airports, metrics.top_airports),
    (stream_jobs.stream_delays_to_store, delay_items),
    (stream_jobs.stream_route_arrival_delay_table, metrics.route_arrival_delay),
    (stream_jobs.stream_route_departure_delay_table, metrics.route_departure_delay),
    (stream_jobs.stream_weekday_delay_ranking, metrics.best_weekdays),
], ids=lambda f: f.__name__)
def test_stream_equals_the_batch_answer(spark, parts_dir, job, batch_job):
    assert rows(job(spark, parts_dir)) == rows(batch_job(flights_from_rows(spark)))


def test_other_streams_read_every_file(spark, parts_dir):
    assert landing_jobs.ingest_flight_messages(spark, parts_dir).count() == len(EDGE_ROWS)
    assert stream_jobs.stream_status_counts(spark, parts_dir).groupBy().sum("n").first()[0] == 3
