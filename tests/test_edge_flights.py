"""Exact answers on the hand-made edge flights: noon, ties, a leap day, negative means."""

from __future__ import annotations

from datetime import date

import pytest

from flightlens.operators import cleaning, metrics
from flights_fixture import flights_from_rows


@pytest.fixture(scope="module")
def flights(spark):
    return flights_from_rows(spark).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_airports(flights):
    got = [(r["rank"], r["airport"], r["flights"]) for r in metrics.top_airports(flights).collect()]
    assert got == [(1, "HUB", 9), (2, "ZZZ", 3), (3, "AAA", 2), (4, "BBB", 2), (5, "YYY", 2)]


def test_traffic_sums_to_twice_the_flights(flights):
    total = metrics.airport_traffic(flights).groupBy().sum("flights").first()[0]
    assert total == 2 * flights.count()


def test_combined_counts_equal_traffic(flights):
    assert rows(metrics.combine_airport_counts(flights), "airport", "flights") == \
        rows(metrics.airport_traffic(flights), "airport", "flights")


def test_best_weekdays(flights):
    got = [(r["day_of_week"], r["mean_delay"]) for r in metrics.best_weekdays(flights).collect()]
    assert got == [(5, -20.0), (6, -0.5), (4, 1.0)]


def test_best_carriers(flights):
    got = [(r["carrier"], round(r["mean_delay"], 6)) for r in metrics.best_carriers(flights).collect()]
    assert got == [("PA", -3.6), ("QB", 0.0)]


def test_delay_totals(flights):
    assert rows(metrics.delay_totals(flights), "airline_id", "delay_sum", "delay_count") == \
        [(1, -18.0, 5), (2, 0.0, 4)]


def test_merged_partials_equal_direct_totals(flights):
    halves = flights.randomSplit([0.5, 0.5], seed=7)
    parts = [metrics.delay_totals(h).selectExpr(f"{i} AS batch_id", "airline_id",
                                                 "CAST(airline_id AS STRING) AS airline_key", "delay_sum",
                                                 "delay_count") for i, h in enumerate(halves)]
    merged = metrics.merge_delay_totals(parts[0].unionByName(parts[1]))
    assert rows(merged, "airline_id", "delay_sum", "delay_count") == [(1, -18.0, 5), (2, 0.0, 4)]


def test_truncated_means(flights):
    assert rows(metrics.airport_carrier_delay(flights), "airport", "carrier", "average_delay") == \
        [("AAA", "PA", 1), ("BBB", "QB", -1), ("HUB", "PA", -8), ("HUB", "QB", 0)]
    assert rows(metrics.route_departure_delay(flights), "airport", "destination", "average_delay") == \
        [("AAA", "HUB", 1), ("BBB", "HUB", -1), ("HUB", "YYY", -2), ("HUB", "ZZZ", -6)]
    assert rows(metrics.route_arrival_delay(flights), "origin", "destination", "average_delay") == \
        [("AAA", "HUB", 3), ("BBB", "HUB", -1), ("HUB", "YYY", -2), ("HUB", "ZZZ", -5)]


TRIP_COLS = ("route", "depdate", "flight_xy", "xy_delay", "flight_yz", "yz_delay", "total_delay")
BEST = [
    ("AAA-HUB-ZZZ", "2008-02-28", "PA101", -5, "QB202", 2, -3),
    ("BBB-HUB-ZZZ", "2008-02-28", "QB200", -1, "QB202", 2, 1),
]


def test_clean_flight_times(spark):
    df = spark.createDataFrame([(35, 546, '"'), (2400, 1260, ""), (2500, None, "A"), (960, 0, None)],
                               "dep_time int, arr_time int, cancellation_code string")
    got = [(r["dep_minute"], r["arr_minute"], r["cancellation_code"])
           for r in cleaning.clean_flight_times(df).collect()]
    assert got == [(35, 346, None), (0, None, ""), (None, None, "A"), (None, 0, None)]


def test_completed_flights_keep_null_flags(spark):
    df = spark.createDataFrame(
        [(1, 1.0, None, None), (1, 1.0, True, False), (1, 1.0, False, True), (None, 1.0, False, False),
         (1, None, False, False), (2, 2.0, False, None)],
        "airline_id int, arr_delay double, cancelled boolean, diverted boolean")
    assert rows(cleaning.completed_flights(df), "airline_id", "arr_delay") == [(1, 1.0), (2, 2.0)]


def test_repeated_rows_count_copies_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (2, "y")], "a int, b string")
    assert rows(cleaning.repeated_rows(df), "a", "b", "copies") == [(1, None, 3)]


def test_partials_of_one_batch_count_unless_they_repeat_exactly(spark):
    partials = spark.createDataFrame([(7, 1, "1", 5.0, 2), (7, 1, "1", 5.0, 2), (7, 1, "1", 9.0, 3), (8, 1, "1", 5.0, 2)],
                                     "batch_id long, airline_id int, airline_key string, delay_sum double, delay_count long")
    assert rows(metrics.merge_delay_totals(partials), "airline_id", "delay_sum", "delay_count") == [(1, 19.0, 7)]


def test_carriers_ranked_within_each_route(spark):
    flights = [("A", "B", f"C{k:02}", float(k % 6)) for k in range(12)] * 2 + [("B", "A", "", -1.0), ("B", "A", "X", None)]
    flights = spark.createDataFrame(flights, "origin string, dest string, carrier string, arr_delay double")
    got = rows(metrics.route_carrier_ranking(flights), "origin", "rank", "carrier", "mean_delay", "flights")
    best = sorted(((k % 6, f"C{k:02}") for k in range(12)))[:10]
    assert got == [("A", n + 1, carrier, delay, 2) for n, (delay, carrier) in enumerate(best)] + [("B", 1, "", -1.0, 1)]


def test_scorecard_compares_with_the_same_month_a_year_before(spark):
    flights = spark.createDataFrame(
        [(airline, f"{month}-05", True, None, delay) for airline, month, delay in (
            (1, "2005-03", 4.0), (1, "2005-04", 9.0), (1, "2006-03", 6.0), (1, "2007-04", 1.0), (None, "2005-12", 2.0),
            (None, "2006-12", None))],
        "airline_id int, day string, cancelled boolean, diverted boolean, arr_delay double").selectExpr(
            "*", "CAST(day AS DATE) AS flight_date")
    airlines = spark.createDataFrame([(1, "Made-up Air")], "airline_id int, airline_name string")
    got = metrics.airline_monthly_scorecard(flights, airlines).collect()
    assert {(r["airline_name"], r["year"], r["month"]): (r["mean_delay"], r["previous_mean_delay"]) for r in got} == {
        ("Made-up Air", 2005, 3): (4.0, None), ("Made-up Air", 2005, 4): (9.0, None), ("Made-up Air", 2006, 3): (6.0, 4.0),
        ("Made-up Air", 2007, 4): (1.0, None), (None, 2005, 12): (2.0, None), (None, 2006, 12): (None, 2.0)}
    assert {(r["cancelled"], r["diverted"]) for r in got} == {(1, 0)}
