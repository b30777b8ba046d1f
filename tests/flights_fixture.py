"""Small hand-made flights for exact expectations.

The rows are made up for the tests: three airports around a hub, a leap
day, departures at exactly noon and at 2400, and ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.ingest import ingest_lines
from flightlens.schema import LINE_SCHEMA

EDGE_ROWS = [
    "2008-02-28,AAA,800,5,HUB,1000,10,4,1,PA,100,2008",
    "2008-02-28,AAA,900,-2,HUB,1100,-3,4,1,PA,101,2008",
    "2008-02-28,BBB,1159,-1,HUB,1400,0,4,2,QB,200,2008",
    "2008-02-28,BBB,1200,-2,HUB,1405,-3,4,2,QB,201,2008",
    "2008-03-01,HUB,1200,-9,YYY,1400,-9,6,1,PA,102,2008",
    "2008-03-01,HUB,1201,4,YYY,1400,4,6,1,PA,103,2008",
    "2008-03-01,HUB,1500,1,ZZZ,1700,1,6,2,QB,202,2008",
    "2008-03-01,HUB,2400,0,ZZZ,200,2,6,2,QB,203,2008",
    "2008-02-29,HUB,1500,-20,ZZZ,1700,-20,5,1,PA,104,2008",
]


def lines_frame(spark: SparkSession, rows, file_name: str = "made-up.csv") -> DataFrame:
    return spark.createDataFrame([(file_name, i + 1, r) for i, r in enumerate(rows)], LINE_SCHEMA)


def flights_from_rows(spark: SparkSession, rows=EDGE_ROWS) -> DataFrame:
    flights, _ = ingest_lines(lines_frame(spark, rows))
    return flights.drop("file_name", "line_no")
