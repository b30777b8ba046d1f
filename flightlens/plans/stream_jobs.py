"""Streaming jobs run over the data folder's topic dump and tables.

Each function streams a Parquet table of ``data_dir`` as its source (the
topic dump stands in for a live Kafka subscription), drains it with an
available-now trigger, and returns the job's final table. The same jobs run
against :func:`flightlens.sources.topic.read_topic` in production, with an
interval trigger.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import metrics, trips, warmups
from flightlens.operators.ingest import message_flights
from flightlens.plans.flight_trips import trips_sql
from flightlens.plans.landing_jobs import INGEST_FLIGHT_MESSAGES_SQL
from flightlens.session import new_work_dir
from flightlens.sinks.item_folder import ItemFolder, read_items
from flightlens.sinks.trip_table import merge_trips, trip_table
from flightlens.sources.landing import EVERY_AGE
from flightlens.sources.tables import read_table, table_files
from flightlens.sources.topic import read_topic_archive
from flightlens.streaming import jobs


def topic_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The topic dump of ``data_dir`` as a message stream of at most ``files_per_batch`` files a batch.

    Messages are parsed in the splits in which they are read.
    """
    return read_topic_archive(spark, *table_files(spark, data_dir, "ontime_messages"), streaming=True,
                              max_files_per_trigger=files_per_batch)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """A Parquet table of ``data_dir`` as a stream of rows, at most ``files_per_batch`` files a batch."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", EVERY_AGE).option("maxFilesPerTrigger", files_per_batch)
    folder, pattern = table_files(spark, data_dir, name)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def _work(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_work_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def stream_airport_traffic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running departures plus arrivals per airport, kept in a keyed table."""
    target, checkpoint = _work(spark, "airport_traffic_table")
    table = jobs.airport_traffic_table(spark, topic_stream(spark, data_dir), target, checkpoint)
    return table.read().select("airport", "flights")


def stream_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports after the last batch, printed after every batch."""
    target, checkpoint = _work(spark, "busiest_airports")
    return jobs.busiest_airports(spark, topic_stream(spark, data_dir), target, checkpoint)


def console_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the running top-ten airports to the console after every batch."""
    return stream_busiest_airports(spark, data_dir)


def stream_weekday_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays ranked by running mean arrival delay after the last batch."""
    target, checkpoint = _work(spark, "weekday_delay_ranking")
    return jobs.weekday_delay_ranking(spark, topic_stream(spark, data_dir), target, checkpoint)


def stream_airport_carrier_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean departure delay per airport and carrier, upserted into the served board."""
    target, checkpoint = _work(spark, "airport_carrier_delay_table")
    table = jobs.mean_delay_table(spark, topic_stream(spark, data_dir), target, checkpoint,
                                  ["origin", "carrier"], "dep_delay", ["airport", "carrier"],
                                  seed=read_table(spark, data_dir, "carrier_delay_board"),
                                  job="airport_carrier_delay_table")
    return table.read().select("airport", "carrier", "average_delay")


def stream_route_departure_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean departure delay per directed route, upserted into a served table."""
    target, checkpoint = _work(spark, "route_departure_delay_table")
    table = jobs.mean_delay_table(spark, topic_stream(spark, data_dir), target, checkpoint,
                                  ["origin", "dest"], "dep_delay", ["airport", "destination"],
                                  job="route_departure_delay_table")
    return table.read().select("airport", "destination", "average_delay")


def stream_route_arrival_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean arrival delay per directed route, upserted into a served table."""
    target, checkpoint = _work(spark, "route_arrival_delay_table")
    table = jobs.mean_delay_table(spark, topic_stream(spark, data_dir), target, checkpoint,
                                  ["origin", "dest"], "arr_delay", ["origin", "destination"],
                                  job="route_arrival_delay_table")
    return table.read().select("origin", "destination", "average_delay")


def stream_best_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best trip per route and date, kept current across batches."""
    target, checkpoint = _work(spark, "best_trip_table")
    return jobs.best_trip_table(spark, topic_stream(spark, data_dir), target, checkpoint)


def stream_airline_delay_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: arrival delay sum and count per airline, saved under the batch id."""
    target, checkpoint = _work(spark, "airline_delay_partials")
    saved = jobs.airline_delay_partials(spark, topic_stream(spark, data_dir), target, checkpoint)
    return saved.select("batch_id", "airline_id", "delay_sum", "delay_count")


def busiest_airports_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one saves per-batch airport counts from the topic; stage two sums them and ranks."""
    target, checkpoint = _work(spark, "airport_count_partials")
    saved = jobs.airport_count_partials(spark, topic_stream(spark, data_dir), target, checkpoint)
    totals = metrics.merge_counts(saved, ["airport"], "flights")
    ranking = metrics.top_k(totals, [F.col("flights").desc(), F.col("airport").asc()])
    return ranking


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines counted by status within each arrival batch, saved by batch id."""
    target, checkpoint = _work(spark, "status_counts")
    saved = jobs.per_batch_job(spark, table_stream(spark, data_dir, "orders"),
                               lambda batch: warmups.status_counts(warmups.order_lines(batch)),
                               target, checkpoint, "status_counts")
    return saved.select("batch_id", "status", "n")


def stream_status_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that each arrival batch's status counts send, kept in a folder that takes the topic's place."""
    target, checkpoint = _work(spark, "status_counts_to_topic")
    jobs.status_counts_to_topic(
        spark, warmups.order_lines(table_stream(spark, data_dir, "orders")),
        lambda messages, batch_id: jobs.write_batch_partition(messages, target, batch_id), checkpoint, "available-now")
    return spark.read.schema("batch_id long, value string").parquet(target)


def stream_delays_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean delays per airport and partner as items of a store, here a folder of items."""
    target, checkpoint = _work(spark, "delays_to_store")
    jobs.delays_to_store(spark, topic_stream(spark, data_dir), partial(ItemFolder, target), checkpoint)
    return read_items(spark, target, "question string, airport string, partner string, average_delay long, flights long",
                      ["question", "airport", "partner"], "flights").drop("flights")


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words counted within each arrival batch of the documents stream, saved by batch id."""
    target, checkpoint = _work(spark, "word_counts")
    saved = jobs.per_batch_job(spark, table_stream(spark, data_dir, "documents").select("text"),
                               warmups.word_counts, target, checkpoint, "word_counts")
    return saved.select("batch_id", "word", "n")


def batch_local_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined only within each arrival batch, merged into the trip table when strictly better."""
    target, checkpoint = _work(spark, "batch_local_trips")
    table = trip_table(spark, target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_trips(table, trips.best_trips(message_flights(batch)))

    writer = topic_stream(spark, data_dir).writeStream.foreachBatch(merge)
    jobs.run_stream(spark, writer, checkpoint, "batch_local_trips")
    return table.read()


# --- reference SQL of the final tables ------------------------------------------------

VALID_MESSAGE_FLIGHTS_SQL = f"({INGEST_FLIGHT_MESSAGES_SQL})"

STREAM_AIRPORT_TRAFFIC_TABLE_SQL = f"""
SELECT airport, count(*) AS flights
FROM (SELECT origin AS airport FROM {VALID_MESSAGE_FLIGHTS_SQL} a UNION ALL SELECT dest FROM {VALID_MESSAGE_FLIGHTS_SQL} b) v
GROUP BY airport
"""

STREAM_BUSIEST_AIRPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights
FROM ({STREAM_AIRPORT_TRAFFIC_TABLE_SQL}) t
ORDER BY flights DESC, airport
LIMIT 10
"""

CONSOLE_TOP_AIRPORTS_SQL = STREAM_BUSIEST_AIRPORTS_SQL

BUSIEST_AIRPORTS_TWO_STAGE_SQL = STREAM_BUSIEST_AIRPORTS_SQL

STREAM_WEEKDAY_DELAY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_delay, day_of_week) AS INTEGER) AS rank, day_of_week, mean_delay
FROM (SELECT day_of_week, avg(arr_delay) AS mean_delay FROM {VALID_MESSAGE_FLIGHTS_SQL} f GROUP BY day_of_week) m
WHERE mean_delay IS NOT NULL
ORDER BY mean_delay, day_of_week
LIMIT 10
"""

STREAM_AIRPORT_CARRIER_DELAY_TABLE_SQL = f"""
WITH fresh AS (
  SELECT origin AS airport, carrier, CAST(trunc(avg(dep_delay)) AS BIGINT) AS average_delay
  FROM {VALID_MESSAGE_FLIGHTS_SQL} f GROUP BY origin, carrier
)
SELECT airport, carrier, average_delay FROM carrier_delay_board b
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.airport = b.airport AND f.carrier = b.carrier)
UNION ALL
SELECT airport, carrier, average_delay FROM fresh
"""

STREAM_ROUTE_DEPARTURE_DELAY_TABLE_SQL = f"""
SELECT origin AS airport, dest AS destination, CAST(trunc(avg(dep_delay)) AS BIGINT) AS average_delay
FROM {VALID_MESSAGE_FLIGHTS_SQL} f GROUP BY origin, dest
"""

STREAM_ROUTE_ARRIVAL_DELAY_TABLE_SQL = f"""
SELECT origin, dest AS destination, CAST(trunc(avg(arr_delay)) AS BIGINT) AS average_delay
FROM {VALID_MESSAGE_FLIGHTS_SQL} f GROUP BY origin, dest
"""

STREAM_BEST_TRIP_TABLE_SQL = trips_sql(per_destination=False, best=True, source=VALID_MESSAGE_FLIGHTS_SQL)

STREAM_DELAYS_TO_STORE_SQL = f"""
SELECT question, airport, partner, CAST(trunc(avg(delay)) AS BIGINT) AS average_delay
FROM (SELECT '2.1' AS question, origin AS airport, carrier AS partner, dep_delay AS delay FROM {VALID_MESSAGE_FLIGHTS_SQL} a
      UNION ALL SELECT '2.2', origin, dest, dep_delay FROM {VALID_MESSAGE_FLIGHTS_SQL} b
      UNION ALL SELECT '2.4', origin, dest, arr_delay FROM {VALID_MESSAGE_FLIGHTS_SQL} c) d
GROUP BY question, airport, partner
"""
