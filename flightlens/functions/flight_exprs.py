"""Column expressions over typed flights: clock times, delays and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of a clock time written as the number HHMM.

    2400 is midnight (0); 35 is 00:35; values with minutes of 60 or more,
    negative values and values past 2400 give null.
    """
    hours, minutes = F.floor(hhmm / 100), hhmm % 100
    valid = (hhmm >= 0) & (hhmm < 2400) & (minutes < 60)
    return (F.when(hhmm == 2400, F.lit(0))
            .when(valid, (hours * 60 + minutes).cast("int")))


def leg_delay(prefix: str = "") -> Column:
    """Departure plus arrival delay of a flight (a trip leg)."""
    return F.col(f"{prefix}dep_delay") + F.col(f"{prefix}arr_delay")


def truncate(x: Column) -> Column:
    """Truncate toward zero to a whole number (-1.7 is -1, 2.9 is 2)."""
    return x.cast("long")


def flight_label(carrier: Column, flight_num: Column) -> Column:
    """Carrier code followed by the flight number: 'BT87'."""
    return F.concat(carrier, flight_num.cast("string"))


def route_label(*airports: Column) -> Column:
    """Airports of a route joined by dashes: 'X-Y-Z'."""
    return F.concat_ws("-", *airports)
