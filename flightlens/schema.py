"""Column names and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a flight record, in the order a CSV record carries them.
CSV_FIELDS = (
    "FlightDate", "Origin", "DepTime", "DepDelay", "Dest", "ArrTime",
    "ArrDelay", "DayOfWeek", "AirlineID", "Carrier", "FlightNum", "Year",
)

# Our column for each CSV field, with its type and kind: date, text,
# decimal (a finite number) or whole (a finite number with no fraction).
FLIGHT_COLUMNS = (
    ("flight_date", T.DateType(), "date"),
    ("origin", T.StringType(), "text"),
    ("dep_time", T.IntegerType(), "whole"),
    ("dep_delay", T.DoubleType(), "decimal"),
    ("dest", T.StringType(), "text"),
    ("arr_time", T.IntegerType(), "whole"),
    ("arr_delay", T.DoubleType(), "decimal"),
    ("day_of_week", T.IntegerType(), "whole"),
    ("airline_id", T.IntegerType(), "whole"),
    ("carrier", T.StringType(), "text"),
    ("flight_num", T.IntegerType(), "whole"),
    ("year", T.IntegerType(), "whole"),
)

FLIGHT_NAMES = tuple(name for name, _, _ in FLIGHT_COLUMNS)

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in FLIGHT_COLUMNS])

# The landed flight table adds the three status columns to the twelve fields.
STATUS_COLUMNS = (
    ("cancelled", T.BooleanType()),
    ("diverted", T.BooleanType()),
    ("cancellation_code", T.StringType()),
)

ONTIME_NAMES = FLIGHT_NAMES + tuple(n for n, _ in STATUS_COLUMNS)

ONTIME_SCHEMA = T.StructType(
    list(FLIGHT_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in STATUS_COLUMNS]
)

# The served trip table, keyed by (route, depdate).
TRIP_SCHEMA = T.StructType([
    T.StructField("route", T.StringType(), True),
    T.StructField("depdate", T.StringType(), True),
    T.StructField("flight_xy", T.StringType(), True),
    T.StructField("xy_delay", T.LongType(), True),
    T.StructField("flight_yz", T.StringType(), True),
    T.StructField("yz_delay", T.LongType(), True),
    T.StructField("total_delay", T.LongType(), True),
])

TRIP_NAMES = tuple(f.name for f in TRIP_SCHEMA.fields)

# Messages in the shape a Kafka source yields them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Lines of landed files: path, 1-based line number and text.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])
