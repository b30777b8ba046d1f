"""Cleaning the landed flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.flight_exprs import clock_minutes


def _not_true(flag: str):
    """True unless the flag is true; a null flag keeps the row."""
    return ~F.coalesce(F.col(flag), F.lit(False))


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights that completed: not cancelled, not diverted, with an airline and an arrival delay.

    The flags are optional; a frame without them is filtered on the rest.
    """
    cond = F.col("airline_id").isNotNull() & F.col("arr_delay").isNotNull()
    for flag in ("cancelled", "diverted"):
        if flag in flights.columns:
            cond = cond & _not_true(flag)
    return flights.where(cond)


def clean_flight_times(flights: DataFrame) -> DataFrame:
    """Add ``dep_minute`` and ``arr_minute`` (minutes after midnight, null when
    the clock value is invalid) and null a cancellation code that is a lone
    double quote. ``dep_time`` and ``arr_time`` stay as they are.
    """
    out = flights
    if "cancellation_code" in flights.columns:
        out = out.withColumn("cancellation_code",
                             F.when(F.col("cancellation_code") != '"', F.col("cancellation_code")))
    return out.withColumns({"dep_minute": clock_minutes(F.col("dep_time")),
                            "arr_minute": clock_minutes(F.col("arr_time"))})


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Rows are copies when every column is equal, nulls equal to nulls. Few rows have
    copies, so counting within each split first would hold nearly all its rows in
    memory. Rows are dealt out by their values instead and counted once.
    """
    return (df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def late_records(flights: DataFrame, group: str = "file_name", order: str = "line_no",
                 chunk: int = 100_000) -> DataFrame:
    """Records dated earlier than some record before them in the same file (or partition).

    For each record, ``latest_earlier_date`` is the latest ``flight_date``
    among the records before it in ``order`` within its ``group``; a record
    is late when its own date is earlier, by ``days_late`` days.

    A running maximum over a whole file would gather the file in one task.
    Instead the order is cut into chunks of ``chunk`` positions: one small
    aggregate gives each chunk's latest date and, by a window over the
    chunks of a file, the latest date before the chunk; a window within each
    chunk (at most ``chunk`` rows) gives the latest date before the record
    inside its chunk.
    """
    rows = flights.select(group, order, "flight_date",
                          F.floor(F.col(order) / chunk).alias("_chunk"))
    per_chunk = rows.groupBy(group, "_chunk").agg(F.max("flight_date").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = per_chunk.select(group, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_before_chunk"))
    earlier_rows = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select("*", F.max("flight_date").over(earlier_rows).alias("_before_row"))
    latest = F.greatest(F.col("_before_chunk"), F.col("_before_row"))
    joined = within.join(before_chunk, [group, "_chunk"]).select(group, order, "flight_date",
                                                                 latest.alias("latest_earlier_date"))
    return (joined.where(F.col("flight_date") < F.col("latest_earlier_date"))
            .select(group, order, "flight_date", "latest_earlier_date",
                    F.datediff("latest_earlier_date", "flight_date").alias("days_late")))
