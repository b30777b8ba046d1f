"""The trip table and the job that keeps it: merges, crashes and upkeep."""

from __future__ import annotations

import os

import pytest
from flightlens.schema import TRIP_SCHEMA
from flightlens.sinks import storage
from flightlens.sinks.parted_table import PartedTable
from flightlens.sinks.trip_table import merge_trips, trip_table
from flightlens.streaming import jobs
from test_streaming import TRIP_COLS, table_rows

OLD = [
    ("A-B-C", "2008-01-01", "XX1.0", 5, "YY2.0", 5, None),
    ("A-B-D", "2008-01-01", "XX1", 1, "YY2", 1, 2),
    ("A-B-E", "2008-01-02", "XX1", 5, "YY2", 5, 3),  # a wrong total on a date without new trips
    ("A-B-E", "2008-01-03", "XX1", 0, "YY2", 0, 0),
]
NEW = [
    ("A-B-C", "2008-01-01", "XX7", 4, "YY8", 5, 9),
    ("A-B-D", "2008-01-01", "XX7", 1, "YY8", 1, 2),
    ("A-B-F", "2008-01-01", "XX9", 1, "YY9", 1, 2),
    ("A-B-E", "2008-01-03", "XX9", 2, "YY9", 1, 3),
]


def folders(path):
    return {x for x in os.listdir(path) if x.startswith("write=")}


def test_merge_corrects_totals_and_rewrites_only_changed_dates(spark, scratch):
    table = trip_table(spark, os.path.join(scratch, "trips"))
    table.replace(spark.createDataFrame(OLD, TRIP_SCHEMA))
    new = spark.createDataFrame(NEW, TRIP_SCHEMA)
    assert merge_trips(table, new) == ["2008-01-01", "2008-01-02"]
    merged = table_rows(table.read(), *TRIP_COLS)
    assert merged == [
        ("A-B-C", "2008-01-01", "XX7", 4, "YY8", 5, 9),
        ("A-B-D", "2008-01-01", "XX1", 1, "YY2", 1, 2),
        ("A-B-E", "2008-01-02", "XX1", 5, "YY2", 5, 10),
        ("A-B-E", "2008-01-03", "XX1", 0, "YY2", 0, 0),
        ("A-B-F", "2008-01-01", "XX9", 1, "YY9", 1, 2),
    ]
    before = folders(table.root)
    assert merge_trips(table, new) == [] and folders(table.root) == before
    assert table_rows(table.read(), *TRIP_COLS) == merged


def test_upkeep_deals_a_merge_over_tasks(spark, scratch, monkeypatch):
    """Two writes of 24 MB, a size made up for the test, are more than one task sorts."""
    table = trip_table(spark, os.path.join(scratch, "trips"))
    for day in ("2008-01-01", "2008-01-03"):
        table.replace(spark.createDataFrame([x for x in NEW if x[1] == day], TRIP_SCHEMA), [day])
    size = storage.size
    monkeypatch.setattr(storage, "size", lambda *args: (size(*args)[0], 24 << 20))
    assert table.upkeep().new_files == 2
    assert table.read().count() == len(NEW)


def test_upkeep_merges_small_writes_and_removes_by_age(spark, scratch):
    table = trip_table(spark, os.path.join(scratch, "trips"))
    for day in range(1, 9):
        date = f"2008-01-{day:02}"
        table.replace(spark.createDataFrame([("A-B-C", date, "XX1", day, "YY2", 0, day)], TRIP_SCHEMA), [date])
    rows, early_reader = table_rows(table.read(), *TRIP_COLS), table.read()
    done = table.upkeep(keep_seconds=3600)
    assert (done.merged_files, done.new_files, done.removed) == (8, 1, 0)
    assert table_rows(early_reader, *TRIP_COLS) == table_rows(table.read(), *TRIP_COLS) == rows
    done = table.upkeep(keep_seconds=0)
    assert done.merged_files == done.new_files == 0 and done.removed > 8
    assert len(folders(table.root)) == 1 and table_rows(table.read(), *TRIP_COLS) == rows

    other = trip_table(spark, table.root)  # another run leaves alone what it did not write
    other.replace(spark.createDataFrame(OLD, TRIP_SCHEMA))
    assert len(other.upkeep(keep_seconds=0).left_by_others) == 1
    assert len(folders(table.root)) == 2 and other.read().count() == len(OLD)


def test_failed_write_leaves_the_table_whole(spark, scratch):
    table = trip_table(spark, os.path.join(scratch, "trips"))
    table.replace(spark.createDataFrame(OLD, TRIP_SCHEMA))
    broken = spark.createDataFrame(OLD, TRIP_SCHEMA).selectExpr("*").withColumn(
        "route", jobs.F.raise_error(jobs.F.lit("made-up fault")).cast("string"))
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(broken)
    assert table.read().count() == len(OLD)
    table.upkeep(keep_seconds=0)
    assert len(folders(table.root)) == 1


def test_only_one_of_two_writers_publishes(spark, scratch):
    path = os.path.join(scratch, "lists", "0.json")
    storage.publish_text(spark, path, "first")
    with pytest.raises(Exception, match="(?i)exist"):
        storage.publish_text(spark, path, "second")
    assert storage.read_small_text(spark, path) == "first"


def test_parts_are_read_and_replaced_alone(spark, scratch):
    table = PartedTable(spark, os.path.join(scratch, "t"), spark.createDataFrame([], "k string, n int").schema, "k")
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], table.schema))
    table.replace(spark.createDataFrame([("a", 9)], table.schema), ["a", "b"])
    assert table_rows(table.read(), "k", "n") == [("a", 9), ("c", 3)]
    assert table_rows(table.read(["a", "b", "x"]), "k", "n") == [("a", 9)]
    table.replace(table.read().limit(0))
    assert table.read().count() == 0
