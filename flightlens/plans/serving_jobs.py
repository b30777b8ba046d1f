"""Jobs that write served tables and text batches, plus the warm-up counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import heavy_hitters, metrics, trips, warmups
from flightlens.plans.flight_metrics import AIRPORT_CARRIER_DELAY_SQL, AIRPORT_TRAFFIC_SQL
from flightlens.plans.flight_trips import BEST_TRIPS_SQL
from flightlens.session import new_work_dir
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sinks.text_batches import csv_lines, save_text_batch
from flightlens.sinks.trip_table import merge_trips, trip_table
from flightlens.sources.tables import ontime, read_table


def upsert_carrier_delay_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the per airport and carrier mean departure delays into the served board."""
    board = KeyedTable(spark, new_work_dir(spark, "carrier_delay_board"), ["airport", "carrier"])
    board.seed(read_table(spark, data_dir, "carrier_delay_board"))
    board.upsert(metrics.airport_carrier_delay(ontime(spark, data_dir)), batch_id=0)
    return board.read().select("airport", "carrier", "average_delay")


UPSERT_CARRIER_DELAY_BOARD_SQL = f"""
WITH fresh AS ({AIRPORT_CARRIER_DELAY_SQL})
SELECT airport, carrier, average_delay FROM carrier_delay_board b
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.airport = b.airport AND f.carrier = b.carrier)
UNION ALL
SELECT airport, carrier, average_delay FROM fresh
"""


def route_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A served table of how each directed route's mean arrival delay moves from month to month."""
    table = KeyedTable(spark, new_work_dir(spark, "route_delay_by_month"), ["origin", "destination", "year", "month"])
    table.upsert(metrics.route_delay_by_month(ontime(spark, data_dir)), batch_id=0)
    return table.read()


ROUTE_DELAY_BY_MONTH_SQL = """
SELECT origin, dest AS destination, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       CAST(trunc(avg(arr_delay)) AS BIGINT) AS average_delay
FROM ontime GROUP BY ALL
"""


def merge_best_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the best trips into the served trip table, replacing a row only for a strictly better trip."""
    table = trip_table(spark, new_work_dir(spark, "trip_board"))
    table.replace(read_table(spark, data_dir, "trip_board"))
    merge_trips(table, trips.best_trips(ontime(spark, data_dir)))
    return table.read()


MERGE_BEST_TRIPS_SQL = f"""
WITH fresh AS ({BEST_TRIPS_SQL}),
candidates AS (
  SELECT route, depdate, flight_xy, xy_delay, flight_yz, yz_delay,
         xy_delay + yz_delay AS total, 0 AS newer
  FROM trip_board
  UNION ALL
  SELECT route, depdate, flight_xy, xy_delay, flight_yz, yz_delay, total_delay, 1 FROM fresh
)
SELECT route, depdate, flight_xy, xy_delay, flight_yz, yz_delay, xy_delay + yz_delay AS total_delay
FROM candidates
QUALIFY row_number() OVER (PARTITION BY route, depdate ORDER BY total, newer) = 1
"""


def trip_table_upkeep(spark: SparkSession, data_dir: str, keep_seconds: float = 3600) -> DataFrame:
    """Merge the best trips into the served table month by month, keeping it compact in between.

    Each of the twelve merges takes the trips of one calendar month. Upkeep after
    every third merge joins small writes into larger files and removes what was
    replaced more than ``keep_seconds`` ago. It changes no row, so the table
    equals one merged at once.
    """
    work = new_work_dir(spark, "trip_upkeep")
    trips.best_trips(ontime(spark, data_dir)).write.parquet(f"{work}/best")
    best = spark.read.parquet(f"{work}/best")
    table = trip_table(spark, f"{work}/table")
    table.replace(read_table(spark, data_dir, "trip_board"))
    for month in range(1, 13):
        merge_trips(table, best.where(F.month(F.col("depdate").cast("date")) == month))
        if month % 3 == 0:
            table.upkeep(keep_seconds)
    return table.read()


TRIP_TABLE_UPKEEP_SQL = MERGE_BEST_TRIPS_SQL


def save_airport_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the airport counts as text batch 0 and read the lines back."""
    root = new_work_dir(spark, "airport_counts_text")
    lines = csv_lines(metrics.airport_traffic(ontime(spark, data_dir)))
    save_text_batch(spark, lines, root, batch_id=0)
    return spark.read.text(f"{root}/batch_id=0").withColumnRenamed("value", "line")


SAVE_AIRPORT_COUNTS_TEXT_SQL = f"""
SELECT CASE WHEN airport = '' OR contains(airport, ',') OR contains(airport, '"')
            THEN '"' || replace(airport, '"', '""') || '"' ELSE airport END
       || ',' || CAST(flights AS VARCHAR) AS line
FROM ({AIRPORT_TRAFFIC_SQL}) t
"""


def approx_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports from bounded-memory count summaries."""
    return heavy_hitters.approx_top_airports(ontime(spark, data_dir))


# --- warm-ups -------------------------------------------------------------------

def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines counted by their third field, the status."""
    return warmups.status_counts(warmups.order_lines(read_table(spark, data_dir, "orders")))


STATUS_COUNTS_SQL = """
SELECT string_split(concat_ws(',', CAST(o_orderkey AS VARCHAR), CAST(o_custkey AS VARCHAR), o_orderstatus), ',')[3]
         AS status,
       count(*) AS n
FROM orders GROUP BY 1
"""


def status_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status counts as JSON array payloads, one message per status."""
    counts = warmups.status_counts(warmups.order_lines(read_table(spark, data_dir, "orders")))
    return counts.select(warmups.json_pair("status", "n").alias("value"))


STATUS_COUNTS_TO_TOPIC_SQL = f"""
SELECT '[' || coalesce(CAST(to_json(status) AS VARCHAR), 'null') || ',' || CAST(n AS VARCHAR) || ']' AS value
FROM ({STATUS_COUNTS_SQL}) c
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents split at single spaces, counted."""
    return warmups.word_counts(read_table(spark, data_dir, "documents"))


WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL) w
GROUP BY word
"""


def events_ten_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of events per aligned ten-second window and event type."""
    events = read_table(spark, data_dir, "events")
    return warmups.window_counts(events, "ts", "event_type", "10 seconds")


EVENTS_TEN_SECOND_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 10000000) * 10000000 AS BIGINT)) AS window_start,
       event_type, count(*) AS n
FROM events WHERE ts IS NOT NULL
GROUP BY 1, 2
"""
