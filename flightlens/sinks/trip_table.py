"""The served best-trip table: the least delayed trip per route and ``depdate``.

It is a :class:`~flightlens.sinks.parted_table.PartedTable` whose parts are the
dates, so a merge rewrites only the dates it changes. ``depdate`` stays text
('2008-02-28').
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.schema import TRIP_NAMES, TRIP_SCHEMA
from flightlens.sinks import storage
from flightlens.sinks.parted_table import PartedTable


def trip_table(spark: SparkSession, root: str) -> PartedTable:
    """The trip table under ``root``."""
    return PartedTable(spark, root, TRIP_SCHEMA, "depdate")


def _total():
    return F.col("xy_delay") + F.col("yz_delay")


def _dates(rows: DataFrame) -> set[str]:
    return {row[0] for row in rows.select("depdate").distinct().collect()}  # days, so few


def merge_best(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (route, depdate), keep the old row unless the new one is strictly less delayed.

    A trip's total is the sum of its legs' delays, whatever ``total_delay`` an old
    row holds; each returned row has that sum. ``changed`` marks rows that the old
    side lacks or holds with another total. One aggregation over the union of both
    sides with a map-side partial step; ties keep the old row.
    """
    def tagged(df: DataFrame, newer: bool) -> DataFrame:
        changed = F.lit(True) if newer else ~F.col("total_delay").eqNullSafe(_total())
        return df.select("route", "depdate", F.struct(
            _total().alias("total_delay"), F.lit(newer).alias("newer"), "flight_xy", "xy_delay", "flight_yz",
            "yz_delay", changed.alias("changed")).alias("best"))

    best = tagged(old, False).unionByName(tagged(new, True)).groupBy("route", "depdate").agg(F.min("best").alias("best"))
    return best.select("route", "depdate", "best.*").select(*TRIP_NAMES, "changed")


def merge_trips(table: PartedTable, new: DataFrame) -> list[str]:
    """Merge ``new`` trips into the table and return the dates this changed, which alone are rewritten.

    The new trips are computed once, into a staging folder, and read from there.
    Old rows without the right total are corrected, also on dates without new trips.
    """
    spark = table.spark
    staging = f"{table.root}/_staged-{uuid.uuid4().hex}"
    try:
        new.select(*TRIP_NAMES).write.parquet(staging)
        staged = spark.read.schema(TRIP_SCHEMA).parquet(staging)
        concerned = _dates(staged) | _dates(table.read().where(~F.col("total_delay").eqNullSafe(_total())))
        merged = merge_best(table.read(concerned), staged)
        changed = sorted(_dates(merged.where("changed")))
        if changed:
            table.replace(merged.where(F.col("depdate").isin(changed)), changed)
    finally:
        storage.remove_own_folder(spark, staging)
    return changed
