"""The nightly jobs on small flights made up for the tests: reruns, redeliveries, odd values and the forecast."""

from __future__ import annotations

import datetime

import pytest

from flightlens.operators import answers, forecast, metrics
from flightlens.plans import nightly_jobs
from flightlens.schema import MESSAGE_SCHEMA, ONTIME_SCHEMA
from flights_fixture import EDGE_ROWS, lines_frame


def flights_of(spark, rows):
    """Flights with the given fields; the others are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in ONTIME_SCHEMA.names) for row in rows], ONTIME_SCHEMA)


def flight(**fields):
    day = datetime.date(2007, 5, 1)
    return dict(flight_date=day, origin="AAA", dest="BBB", carrier="XX", flight_num=1, dep_time=900,
                dep_delay=0.0, arr_time=1000, arr_delay=0.0, day_of_week=2, year=2007) | fields


def messages(spark, *texts):
    now = datetime.datetime(2009, 1, 1)
    return spark.createDataFrame([("flights", 0, i, now, None, t.encode()) for i, t in enumerate(texts)], MESSAGE_SCHEMA)


def test_refresh_replaces_answers_and_ignores_redeliveries(spark, scratch):
    lines, half = lines_frame(spark, EDGE_ROWS), "\n".join(EDGE_ROWS[:4])
    once = nightly_jobs.refresh_answers(spark, lines, messages(spark, half), f"{scratch}/a").read().collect()
    assert ("1.1", 1, "HUB", None, 9.0) in once
    again = lines_frame(spark, [*EDGE_ROWS, "junk", *EDGE_ROWS])
    table = nightly_jobs.refresh_answers(spark, again, messages(spark, half, half), f"{scratch}/a")
    assert sorted(table.read().collect(), key=str) == sorted(once, key=str)
    smaller = nightly_jobs.refresh_answers(spark, lines_frame(spark, EDGE_ROWS[:1]), messages(spark, ""), f"{scratch}/a")
    assert {row.subject for row in smaller.read().where("question = '1.1'").collect()} == {"AAA", "HUB"}


def test_audit_lists_only_differences(spark):
    schema = "airport string, carrier string, delay bigint"
    today = spark.createDataFrame([("A", "", 1), ("A", "X", None), ("B", "X", 2), ("C", "X", 3)], schema)
    assert answers.served_differences("board", today, today).count() == 0
    served = spark.createDataFrame([("A", "", 1), ("A", "X", 0), ("B", "X", None), ("a", "X", None)], schema)
    assert {tuple(row) for row in answers.served_differences("board", served, today).collect()} == {
        ("board", "A", "X", 0, None, "changed"), ("board", "B", "X", None, 2, "changed"),
        ("board", "C", "X", None, 3, "missing"), ("board", "a", "X", None, None, "unsupported")}


def test_knock_on_window_and_repeats(spark):
    inbound = [flight(dest="HUB", arr_time=t, arr_delay=d) for t, d in ((1000, 30.0), (1030, -40.0))]
    overnight = flight(dest="HUB", dep_time=2300, arr_time=5, arr_delay=500.0)
    outbound = [flight(origin="HUB", dep_time=t, dep_delay=d, arr_time=None, arr_delay=None) for t, d in (
        (1000, 1.0),   # nothing landed before it
        (1001, 7.0), (1001, 7.0), (1030, 10.0),  # after the late one only
        (1100, 3.0),   # both in the last hour: -5 on average
        (1130, 4.0),   # the punctual one, exactly an hour before
        (1131, 99.0), (30, 99.0), (2575, 99.0))]
    found = metrics.knock_on_delays(flights_of(spark, [*inbound, overnight, *outbound])).collect()
    assert [tuple(row) for row in found] == [("HUB", 3, 8.0, 2, 3.5)]


def test_forecast_trusts_effects_by_their_flights(spark):
    usual = [flight(carrier=f"C{i % 8}", arr_delay=float(i // 8 % 2)) for i in range(40 * forecast.PRIOR_FLIGHTS)]
    rare = [flight(carrier="", arr_delay=20.5) for _ in range(forecast.PRIOR_FLIGHTS)]
    model = forecast.train_forecast(flights_of(spark, [*usual, *rare]))
    asked = flights_of(spark, [flight(carrier="C1"), flight(carrier=""), flight(carrier="new", origin="new", dep_time=None),
                               flight(dep_delay=None)])
    usually, rarely, unseen = (row.predicted_delay for row in forecast.forecast_arrival(model, asked).collect())
    assert usually == pytest.approx(0.5, abs=1)
    assert rarely == pytest.approx(10.5, abs=1)
    assert usually - 1 < unseen < rarely


def test_forecast_without_earlier_flights_is_null(spark):
    assert forecast.train_forecast(flights_of(spark, [flight(arr_delay=None)])) is None
    assert [r.predicted_delay for r in forecast.forecast_arrival(None, flights_of(spark, [flight()])).collect()] == [None]
    same = forecast.train_forecast(flights_of(spark, [flight(arr_delay=3.0)]))
    assert forecast.forecast_arrival(same, flights_of(spark, [flight()])).first().predicted_delay == pytest.approx(3.0)
