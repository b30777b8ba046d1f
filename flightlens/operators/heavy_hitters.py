"""Approximate heaviest keys with a bounded count error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.metrics import airport_visits, top_k


def heavy_hitters(df: DataFrame, column: str, k: int = 10, tracked: int = 4096) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts, as ``column, count``.

    Each task keeps a frequent-items sketch of at most ``tracked`` values, so
    its memory is bounded and a hot key is combined before the shuffle. With
    fewer distinct values the counts are exact.
    """
    found = df.agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"))
    return found.select(F.inline("top")).toDF(column, "count")


def approx_top_airports(flights: DataFrame, k: int = 10, tracked: int = 4096) -> DataFrame:
    """The k busiest airports by estimated departures plus arrivals."""
    estimates = heavy_hitters(airport_visits(flights), "airport", k, tracked)
    return top_k(estimates.withColumnRenamed("count", "flights"),
                 [F.col("flights").desc(), F.col("airport").asc()], k)
