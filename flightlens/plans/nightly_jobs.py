"""Jobs that run once a night: all answers anew, the audit of served tables and the delay forecast."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import answers, forecast, metrics, trips
from flightlens.plans import flight_metrics
from flightlens.plans.flight_trips import BEST_TRIPS_SQL
from flightlens.plans.landing_jobs import UNIFIED_FLIGHT_HISTORY_SQL, write_flight_history
from flightlens.session import new_work_dir
from flightlens.sinks.console import to_console
from flightlens.sinks.parted_table import PartedTable
from flightlens.sources.tables import landed_lines, ontime, read_table, topic_dump


def refresh_answers(spark: SparkSession, lines: DataFrame, messages: DataFrame, root: str) -> PartedTable:
    """Clean both feeds, count each flight once and replace the answer table ``root/answers``.

    Invalid records go to the quarantines under ``root``. The table is replaced in one
    step, so readers see all old or all new answers. Prints the three rankings.
    """
    flights = write_flight_history(spark, lines, messages, root)
    table = PartedTable(spark, f"{root}/answers", answers.ANSWER_SCHEMA, "question")
    table.replace(answers.all_answers(flights))
    to_console(table.read(answers.RANKINGS).orderBy("question", "rank"), 10 * len(answers.RANKINGS))
    return table


def refresh_all_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all seven questions from the same flights of both feeds, as one table."""
    return refresh_answers(spark, landed_lines(spark, data_dir), topic_dump(spark, data_dir),
                           new_work_dir(spark, "answers")).read()


REFRESH_ALL_ANSWERS_SQL = f"""
WITH ontime AS MATERIALIZED ({UNIFIED_FLIGHT_HISTORY_SQL})
SELECT '1.1' AS question, rank, airport AS subject, CAST(NULL AS VARCHAR) AS partner, CAST(flights AS DOUBLE) AS value
FROM ({flight_metrics.TOP_AIRPORTS_SQL}) a
UNION ALL SELECT '1.2', rank, CAST(airline_id AS VARCHAR), NULL, mean_delay FROM ({flight_metrics.BEST_AIRLINES_SQL}) b
UNION ALL SELECT '1.3', rank, CAST(day_of_week AS VARCHAR), NULL, mean_delay FROM ({flight_metrics.BEST_WEEKDAYS_SQL}) c
UNION ALL SELECT '2.1', NULL, airport, carrier, average_delay FROM ({flight_metrics.AIRPORT_CARRIER_DELAY_SQL}) d
UNION ALL SELECT '2.2', NULL, airport, destination, average_delay FROM ({flight_metrics.ROUTE_DEPARTURE_DELAY_SQL}) e
UNION ALL SELECT '2.4', NULL, origin, destination, average_delay FROM ({flight_metrics.ROUTE_ARRIVAL_DELAY_SQL}) f
UNION ALL SELECT '3.2', NULL, route, depdate, total_delay FROM ({BEST_TRIPS_SQL}) g
"""


def audit_served_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the served delay and trip tables that are missing, changed or no longer supported.

    Only reads the served tables. Prints the number of findings per table and kind.
    """
    flights = ontime(spark, data_dir)
    delays = answers.served_differences(
        "carrier_delay_board",
        read_table(spark, data_dir, "carrier_delay_board").select("airport", "carrier", "average_delay"),
        metrics.airport_carrier_delay(flights))
    best = answers.served_differences(
        "trip_board",
        read_table(spark, data_dir, "trip_board").select("route", "depdate", F.col("xy_delay") + F.col("yz_delay")),
        trips.best_trips(flights).select("route", "depdate", "total_delay"))
    findings = new_work_dir(spark, "audit")
    delays.unionByName(best).write.parquet(findings)
    found = spark.read.parquet(findings)
    to_console(found.groupBy("table_name", "finding").count().orderBy("table_name", "finding"))
    return found


AUDIT_SERVED_TABLES_SQL = f"""
WITH served AS (
  SELECT 'carrier_delay_board' AS table_name, airport AS first_key, carrier AS second_key, average_delay AS delay, 1 AS there
  FROM carrier_delay_board
  UNION ALL SELECT 'trip_board', route, depdate, xy_delay + yz_delay, 1 FROM trip_board
),
today AS (
  SELECT 'carrier_delay_board' AS table_name, airport AS first_key, carrier AS second_key, average_delay AS delay, 1 AS there
  FROM ({flight_metrics.AIRPORT_CARRIER_DELAY_SQL}) a
  UNION ALL SELECT 'trip_board', route, depdate, total_delay, 1 FROM ({BEST_TRIPS_SQL}) b
)
SELECT table_name, first_key, second_key, s.delay AS served_delay, t.delay AS current_delay,
       CASE WHEN s.there IS NULL THEN 'missing' WHEN t.there IS NULL THEN 'unsupported' ELSE 'changed' END AS finding
FROM served s FULL JOIN today t USING (table_name, first_key, second_key)
WHERE s.there IS NULL OR t.there IS NULL OR s.delay IS DISTINCT FROM t.delay
"""


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the arrival delay of every flight of the latest year, learnt from the years before.

    The model is saved, and the forecasts come from the saved one. Prints their error
    next to that of a simple rule: the departure delay plus the mean time gained in the air.
    """
    flights = ontime(spark, data_dir)
    latest = flights.agg(F.year(F.max("flight_date"))).first()[0]
    earlier = flights.where(F.year("flight_date") < latest)
    model = forecast.train_forecast(earlier)
    if model is not None:
        path = new_work_dir(spark, "forecast_model")
        model.write().save(path)
        model = PipelineModel.load(path)
    current = flights.where(F.year("flight_date") == latest).select(
        "flight_date", "origin", "dest", "carrier", "flight_num", "dep_delay", "arr_delay", "dep_time", "day_of_week")
    forecasts = forecast.forecast_arrival(model, current).drop("dep_time", "day_of_week")
    if model is not None:
        mean_gained = earlier.agg(F.avg(F.col("arr_delay") - F.col("dep_delay"))).first()[0]
        to_console(forecast.forecast_errors(forecasts, mean_gained))
    return forecasts
