"""Batch jobs over the landed flight table: traffic, mean delays and rankings.

Each job takes ``(spark, data_dir)``, reads the Parquet tables of that
folder and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import metrics as M
from flightlens.sources.tables import ontime, read_table


def airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight twice: once for its origin, once for its destination."""
    return M.airport_visits(ontime(spark, data_dir))


AIRPORT_VISITS_SQL = """
SELECT origin AS airport FROM ontime
UNION ALL
SELECT dest AS airport FROM ontime
"""


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per airport."""
    return M.airport_traffic(ontime(spark, data_dir))


AIRPORT_TRAFFIC_SQL = """
SELECT airport, count(*) AS flights
FROM (SELECT origin AS airport FROM ontime UNION ALL SELECT dest AS airport FROM ontime) v
GROUP BY airport
"""


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airports."""
    return M.top_airports(ontime(spark, data_dir))


TOP_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights
FROM (""" + AIRPORT_TRAFFIC_SQL + """) t
ORDER BY flights DESC, airport
LIMIT 10
"""


def combine_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-origin and per-destination counts unioned and summed again."""
    return M.combine_airport_counts(ontime(spark, data_dir))


def carrier_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier code."""
    return M.carrier_arrival_delay(ontime(spark, data_dir))


CARRIER_ARRIVAL_DELAY_SQL = """
SELECT carrier, avg(arr_delay) AS mean_delay FROM ontime GROUP BY carrier
"""


def best_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carrier codes with the lowest mean arrival delay."""
    return M.best_carriers(ontime(spark, data_dir))


def _rank_lowest_sql(inner: str, keys: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY mean_delay, {keys}) AS INTEGER) AS rank, *
FROM ({inner}) m
WHERE mean_delay IS NOT NULL
ORDER BY mean_delay, {keys}
LIMIT 10
"""


BEST_CARRIERS_SQL = _rank_lowest_sql(CARRIER_ARRIVAL_DELAY_SQL, "carrier")


def weekday_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per reported weekday."""
    return M.weekday_arrival_delay(ontime(spark, data_dir))


WEEKDAY_ARRIVAL_DELAY_SQL = """
SELECT day_of_week, avg(arr_delay) AS mean_delay FROM ontime GROUP BY day_of_week
"""


def best_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays ranked by rising mean arrival delay."""
    return M.best_weekdays(ontime(spark, data_dir))


BEST_WEEKDAYS_SQL = _rank_lowest_sql(WEEKDAY_ARRIVAL_DELAY_SQL, "day_of_week")


def airline_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of arrival delay per airline id (partial totals)."""
    return M.delay_totals(ontime(spark, data_dir))


AIRLINE_DELAY_TOTALS_SQL = """
SELECT airline_id, sum(arr_delay) AS delay_sum, count(*) AS delay_count
FROM ontime WHERE arr_delay IS NOT NULL GROUP BY airline_id
"""


def best_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airline ids with the lowest mean arrival delay."""
    return M.best_airlines(ontime(spark, data_dir))


BEST_AIRLINES_SQL = _rank_lowest_sql("""
SELECT airline_id, sum(arr_delay) / count(*) AS mean_delay
FROM ontime WHERE arr_delay IS NOT NULL AND airline_id IS NOT NULL GROUP BY airline_id
""", "airline_id")


def best_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with the lowest mean arrival delay, labelled from the airline table.

    A carrier code that served two airlines appears once per airline, each
    with its own name and years.
    """
    ranking = M.best_airlines(ontime(spark, data_dir))
    return M.label_airlines(ranking, read_table(spark, data_dir, "airlines"))


BEST_AIRLINE_NAMES_SQL = f"""
SELECT r.rank, r.airline_id, r.mean_delay, a.carrier, a.airline_name, a.first_year, a.last_year
FROM ({BEST_AIRLINES_SQL}) r LEFT JOIN airlines a ON a.airline_id = r.airline_id
"""


def carrier_code_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes that served more than one airline, with each airline's years under the code."""
    return M.carrier_code_reuse(ontime(spark, data_dir), read_table(spark, data_dir, "airlines"))


CARRIER_CODE_REUSE_SQL = """
WITH pairs AS (
  SELECT carrier, airline_id, min(year) AS first_flight_year, max(year) AS last_flight_year, count(*) AS flights
  FROM ontime WHERE airline_id IS NOT NULL GROUP BY carrier, airline_id
)
SELECT p.carrier, p.airline_id, a.airline_name, a.first_year, a.last_year,
       p.first_flight_year, p.last_flight_year, p.flights
FROM pairs p LEFT JOIN airlines a ON a.airline_id = p.airline_id
WHERE p.carrier IN (SELECT carrier FROM pairs GROUP BY carrier HAVING count(*) > 1)
"""


def airport_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per origin and carrier, truncated toward zero."""
    return M.airport_carrier_delay(ontime(spark, data_dir))


AIRPORT_CARRIER_DELAY_SQL = """
SELECT origin AS airport, carrier, CAST(trunc(avg(dep_delay)) AS BIGINT) AS average_delay
FROM ontime GROUP BY origin, carrier
"""


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per directed route, truncated toward zero."""
    return M.route_departure_delay(ontime(spark, data_dir))


ROUTE_DEPARTURE_DELAY_SQL = """
SELECT origin AS airport, dest AS destination, CAST(trunc(avg(dep_delay)) AS BIGINT) AS average_delay
FROM ontime GROUP BY origin, dest
"""


def route_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per directed route, truncated toward zero."""
    return M.route_arrival_delay(ontime(spark, data_dir))


ROUTE_ARRIVAL_DELAY_SQL = """
SELECT origin, dest AS destination, CAST(trunc(avg(arr_delay)) AS BIGINT) AS average_delay
FROM ontime GROUP BY origin, dest
"""


def best_airport_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (airport, carrier) pairs with the lowest mean departure delay overall."""
    return M.best_pairs(ontime(spark, data_dir), ["origin", "carrier"], "dep_delay", ["airport", "carrier"])


BEST_AIRPORT_CARRIERS_SQL = _rank_lowest_sql("""
SELECT origin AS airport, carrier, avg(dep_delay) AS mean_delay FROM ontime GROUP BY origin, carrier
""", "airport, carrier")


def best_departure_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directed routes with the lowest mean departure delay."""
    return M.best_pairs(ontime(spark, data_dir), ["origin", "dest"], "dep_delay", ["airport", "destination"])


BEST_DEPARTURE_ROUTES_SQL = _rank_lowest_sql("""
SELECT origin AS airport, dest AS destination, avg(dep_delay) AS mean_delay FROM ontime GROUP BY origin, dest
""", "airport, destination")


def best_arrival_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directed routes with the lowest mean arrival delay."""
    return M.best_pairs(ontime(spark, data_dir), ["origin", "dest"], "arr_delay", ["origin", "destination"])


BEST_ARRIVAL_ROUTES_SQL = _rank_lowest_sql("""
SELECT origin, dest AS destination, avg(arr_delay) AS mean_delay FROM ontime GROUP BY origin, dest
""", "origin, destination")


def merge_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final arrival delay totals and mean per airline from saved partial totals."""
    merged = M.merge_delay_totals(read_table(spark, data_dir, "delay_partials"))
    return merged.select("airline_id", "delay_sum", "delay_count", "mean_delay")


MERGE_DELAY_TOTALS_SQL = """
SELECT airline_id, sum(delay_sum) AS delay_sum, CAST(sum(delay_count) AS BIGINT) AS delay_count,
       sum(delay_sum) / sum(delay_count) AS mean_delay
FROM (SELECT DISTINCT * FROM delay_partials) p
GROUP BY airline_id
"""


def airline_ranking_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage of the airline ranking: merge saved partials and rank the best ten."""
    return M.airline_ranking_from_partials(read_table(spark, data_dir, "delay_partials"))


AIRLINE_RANKING_FROM_PARTIALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_delay, airline_id) AS INTEGER) AS rank,
       airline_id, mean_delay, delay_sum, delay_count
FROM (""" + MERGE_DELAY_TOTALS_SQL + """) m
WHERE airline_id IS NOT NULL
ORDER BY mean_delay, airline_id
LIMIT 10
"""


def route_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which carrier to take from X to Y: the ten least delayed ones of every directed route."""
    return M.route_carrier_ranking(ontime(spark, data_dir))


ROUTE_CARRIER_RANKING_SQL = """
SELECT origin, dest AS destination,
       CAST(row_number() OVER (PARTITION BY origin, dest ORDER BY avg(arr_delay), carrier) AS INTEGER) AS rank,
       carrier, avg(arr_delay) AS mean_delay, count(*) AS flights
FROM ontime WHERE arr_delay IS NOT NULL
GROUP BY origin, dest, carrier
QUALIFY rank <= 10
"""


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's month next to the same month a year earlier."""
    return M.airline_monthly_scorecard(ontime(spark, data_dir), read_table(spark, data_dir, "airlines"))


AIRLINE_MONTHLY_SCORECARD_SQL = """
WITH months AS (
  SELECT airline_id, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
         count(*) AS flights, count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (diverted) AS diverted,
         avg(arr_delay) AS mean_delay
  FROM ontime GROUP BY ALL
)
SELECT m.airline_id, a.airline_name, m.year, m.month, m.flights, m.cancelled, m.diverted, m.mean_delay,
       p.mean_delay AS previous_mean_delay
FROM months m
LEFT JOIN months p ON p.airline_id IS NOT DISTINCT FROM m.airline_id AND p.month = m.month AND p.year = m.year - 1
LEFT JOIN airlines a ON a.airline_id = m.airline_id
"""
