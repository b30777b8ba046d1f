"""All answers about one set of flights as one table, and the audit of served answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.operators import metrics, trips

ANSWER_SCHEMA = T.StructType([
    T.StructField("question", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

RANKINGS = ("1.1", "1.2", "1.3")


def all_answers(flights: DataFrame) -> DataFrame:
    """The answers to the seven questions, one row each (:data:`ANSWER_SCHEMA`).

    Rankings of ten, with ``rank``: 1.1 busiest airports, 1.2 airlines and 1.3
    weekdays by mean arrival delay. All groups, without ``rank``: truncated means 2.1
    per airport and carrier, 2.2 of departures and 2.4 of arrivals per route, and 3.2
    the total delay of the best trip per route and date.
    """
    tables = {
        "1.1": metrics.top_airports(flights),
        "1.2": metrics.best_airlines(flights),
        "1.3": metrics.best_weekdays(flights),
        "2.1": metrics.airport_carrier_delay(flights),
        "2.2": metrics.route_departure_delay(flights),
        "2.4": metrics.route_arrival_delay(flights),
        "3.2": trips.best_trips(flights).select("route", "depdate", "total_delay"),
    }
    answers = None
    for question, rows in tables.items():
        ranked = question in RANKINGS
        first, second, value = rows.columns
        found = rows.select(
            F.lit(question).alias("question"),
            (F.col("rank") if ranked else F.lit(None).cast("int")).alias("rank"),
            F.col(second if ranked else first).cast("string").alias("subject"),
            (F.lit(None) if ranked else F.col(second)).cast("string").alias("partner"),
            F.col(value).cast("double").alias("value"))
        answers = found if answers is None else answers.unionByName(found)
    return answers


def served_differences(name: str, served: DataFrame, current: DataFrame) -> DataFrame:
    """Entries in which a served table differs from what the flights give today.

    Both frames hold two key columns and a delay, in this order. ``finding`` is
    ``missing`` (not served), ``unsupported`` (no longer given) or ``changed``; equal
    entries give no row, and two nulls are equal. Keys are matched by one aggregate
    over both sides, so null keys match too and neither side is broadcast.
    """
    def side(rows: DataFrame, is_served: bool) -> DataFrame:
        return rows.toDF("first_key", "second_key", "delay").withColumn("is_served", F.lit(is_served))

    def delay_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("delay")))

    is_served = F.col("is_served")
    both = side(served, True).unionByName(side(current, False)).groupBy("first_key", "second_key").agg(
        delay_where(is_served).alias("served_delay"), delay_where(~is_served).alias("current_delay"),
        F.bool_or(is_served).alias("in_served"), F.bool_or(~is_served).alias("in_current"))
    finding = (F.when(~F.col("in_served"), "missing").when(~F.col("in_current"), "unsupported")
               .when(~F.col("served_delay").eqNullSafe(F.col("current_delay")), "changed"))
    return both.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        F.lit(name).alias("table_name"), "first_key", "second_key", "served_delay", "current_delay", "finding")
