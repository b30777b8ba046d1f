"""Batch jobs over the landing folder's lines and the flight topic's messages.

The landing folder is given as its lines ``(file_name, line_no, value)``:
the ``ontime_lines`` table, or :func:`flightlens.sources.landing.read_landing_lines`
over real CSV files. The topic is given as its messages in the Kafka
shape: the ``ontime_messages`` table, or a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import cleaning, ingest, metrics, trips
from flightlens.plans.flight_trips import trips_sql
from flightlens.schema import CSV_FIELDS, FLIGHT_COLUMNS, FLIGHT_NAMES
from flightlens.session import new_work_dir
from flightlens.sinks import landed
from flightlens.sinks.topic import lines_as_messages
from flightlens.sinks.trip_table import trip_table
from flightlens.sources.tables import landed_lines, table_files, topic_dump
from flightlens.sources.topic import read_topic_archive
from flightlens.streaming.jobs import ingest_topic_stream

LINE_KEYS = ("file_name", "line_no")
RECORD_KEYS = ("partition", "offset", "record_no")
US_DATES = ("yyyy-M-d", "M/d/yyyy")


def land_flight_files(spark: SparkSession, lines: DataFrame, root: str,
                      date_layouts=("yyyy-M-d",), on_error: str = "drop") -> str:
    """Validate landed lines and write the flight table (by year) and quarantine under ``root``."""
    classified = ingest.classify_lines(lines, date_layouts=date_layouts)
    landed.write_landed(landed.landed_rows(classified, LINE_KEYS, on_error=on_error), root)
    return root


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV flight files: typed flights with file and line number."""
    root = land_flight_files(spark, landed_lines(spark, data_dir), new_work_dir(spark, "landing"))
    return landed.read_flights(spark, root, LINE_KEYS)


def flight_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written next to the flight table: invalid lines with a reason."""
    root = land_flight_files(spark, landed_lines(spark, data_dir), new_work_dir(spark, "landing"))
    return landed.read_quarantine(spark, root, LINE_KEYS)


def ingest_flight_files_us_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV flight files accepting month/day/year dates as well."""
    root = land_flight_files(spark, landed_lines(spark, data_dir), new_work_dir(spark, "landing"),
                             date_layouts=US_DATES)
    return landed.read_flights(spark, root, LINE_KEYS)


def flight_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, valid records and quarantined lines."""
    return ingest.file_load_report(landed_lines(spark, data_dir))


def carrier_delay_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier (10th piece) and arrival delay (7th piece) by a plain comma split."""
    return ingest.fields_by_position(landed_lines(spark, data_dir),
                                     {"carrier": (10, "string"), "arr_delay": (7, "double")})


def carrier_ranking_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carrier codes with the lowest mean arrival delay over the valid landed records."""
    flights, _ = ingest.ingest_lines(landed_lines(spark, data_dir))
    return metrics.best_carriers(flights)


def late_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed records dated earlier than a record before them in the same file.

    Sizes how much history a date watermark would drop for a feed read in
    file order: ``days_late`` is how far each such record lags the latest
    date already seen in its file. The lines are parsed once; their
    positions and dates are written to the work folder, which the report's
    two branches then read.
    """
    flights, _ = ingest.ingest_lines(landed_lines(spark, data_dir))
    narrow = new_work_dir(spark, "late_records")
    flights.select("file_name", "line_no", "flight_date").write.parquet(narrow)
    return cleaning.late_records(spark.read.parquet(narrow))


def trip_table_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best trips from the landed files, written as a trip table whose parts are the dates."""
    flights, _ = ingest.ingest_lines(landed_lines(spark, data_dir))
    table = trip_table(spark, new_work_dir(spark, "trip_table"))
    table.replace(trips.best_trips(flights))
    return table.read()


# --- topic ----------------------------------------------------------------------

def read_flight_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's messages as text with their positions."""
    return ingest.message_text(topic_dump(spark, data_dir))


def split_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message split into its non-blank text records."""
    return ingest.message_records(topic_dump(spark, data_dir))


def ingest_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights decoded from the topic, with partition, offset and record number.

    Runs the streaming ingestion over the topic dump from its first offset,
    so the flights and quarantine are written batch by batch with the
    offsets committed in a checkpoint.
    """
    work = new_work_dir(spark, "topic_landing")
    stream = read_topic_archive(spark, *table_files(spark, data_dir, "ontime_messages"), streaming=True,
                                max_files_per_trigger=64)
    ingest_topic_stream(spark, stream, f"{work}/landed", f"{work}/checkpoint")
    return landed.read_flights(spark, f"{work}/landed", RECORD_KEYS)


def message_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: message and record counts, offset and publish-time ranges."""
    return ingest.message_load_report(topic_dump(spark, data_dir))


def publish_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines as topic messages: null key, the line's UTF-8 bytes as value."""
    return lines_as_messages(landed_lines(spark, data_dir))


def write_flight_history(spark: SparkSession, lines: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Build one flight table under ``root`` from landed lines and topic messages.

    Both feeds are validated, with their invalid records in a quarantine of their
    own: ``root/files``, ``root/messages`` and the table itself, ``root/history``.
    A rerun replaces all three.
    """
    land_flight_files(spark, lines, f"{root}/files")
    records = ingest.classify_lines(ingest.message_records(messages), text_col="line", strip_cr=False)
    landed.write_landed(landed.landed_rows(records, RECORD_KEYS, text_col="line"), f"{root}/messages")
    history = ingest.unify_feeds({"file_copies": landed.read_flights(spark, f"{root}/files", ()),
                                  "message_copies": landed.read_flights(spark, f"{root}/messages", ())})
    history.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")


def unified_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight record of both feeds once, with how often each feed delivered it."""
    return write_flight_history(spark, landed_lines(spark, data_dir), topic_dump(spark, data_dir),
                                new_work_dir(spark, "flight_history"))


# --- reference SQL -----------------------------------------------------------------
# The same line rules in plain SQL (DuckDB dialect): one trailing carriage
# return removed, blank lines skipped, commas inside double quotes kept,
# surrounding quotes dropped, numbers finite and decimal, whole where the
# field is a count or a code, and dates real calendar dates.

_WHITE = r"[ \t\n\r\f\x0B]"
_FIELD_SPECS = [(name, kind) for name, _, kind in FLIGHT_COLUMNS]


def _sql_field(i: int) -> str:
    f = f"fields[{i + 1}]"
    return (f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")


def _sql_typed(raw: str, kind: str, layouts) -> str:
    if kind == "text":
        return raw
    if kind == "date":
        parts = []
        if "yyyy-M-d" in layouts:
            parts.append(f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                         f"THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END")
        if "M/d/yyyy" in layouts:
            parts.append(f"CASE WHEN regexp_full_match({raw}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                         f"THEN CAST(try_strptime({raw}, '%m/%d/%Y') AS DATE) END")
        return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"
    trimmed = f"regexp_replace({raw}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"
    value = f"try_cast({trimmed} AS DOUBLE)"
    decimal = (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
               f"AND isfinite({value}) THEN {value} END")
    if kind == "decimal":
        return decimal
    return (f"CASE WHEN ({decimal}) = floor({decimal}) AND ({decimal}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({decimal} AS INTEGER) END")


def classified_lines_sql(source: str, keys: str, text: str, strip_cr: bool = True,
                         layouts=("yyyy-M-d",)) -> str:
    """SQL giving ``keys``, the text, ``line_status``, ``reason`` and typed fields of each line."""
    line = (f"CASE WHEN ends_with({text}, chr(13)) THEN substr({text}, 1, length({text}) - 1) ELSE {text} END"
            if strip_cr else text)
    split = ("CASE WHEN position('\"' IN line) = 0 THEN string_split(line, ',') ELSE "
             "list_transform(string_split(array_to_string(list_transform("
             "regexp_extract_all(line, '\"[^\"]*\"?|[^\"]+'), "
             "lambda s: CASE WHEN starts_with(s, '\"') THEN replace(s, ',', chr(1)) ELSE s END), ''), ','), "
             "lambda f: replace(f, chr(1), ',')) END")
    typed = ",\n       ".join(f"{_sql_typed(_sql_field(i), kind, layouts)} AS p_{name}"
                               for i, (name, kind) in enumerate(_FIELD_SPECS))
    checks = " ".join(f"WHEN p_{name} IS NULL THEN 'bad {label}'"
                      for (name, kind), label in zip(_FIELD_SPECS, CSV_FIELDS) if kind != "text")
    return f"""
WITH l0 AS (SELECT {keys}, {text} AS text, {line} AS line FROM {source}),
l1 AS (
  SELECT *, regexp_full_match(line, '{_WHITE}*') AS blank,
         CASE WHEN NOT regexp_full_match(line, '{_WHITE}*') THEN {split} END AS fields
  FROM l0
),
l2 AS (SELECT *, len(fields) AS n,
       {typed}
       FROM l1),
l3 AS (
  SELECT *, CASE WHEN blank THEN NULL
                 WHEN n <> 12 THEN 'field count ' || CAST(n AS VARCHAR)
                 WHEN starts_with(line, 'FlightDate,') THEN 'header line'
                 {checks} END AS reason
  FROM l2
)
SELECT *, CASE WHEN blank THEN 'blank' WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS line_status
FROM l3
"""


_TYPED_OUT = ", ".join(f"p_{n} AS {n}" for n, _ in _FIELD_SPECS)


def _landed_flights_sql(layouts) -> str:
    inner = classified_lines_sql("ontime_lines", "file_name, line_no", "value", layouts=layouts)
    return f"SELECT {_TYPED_OUT}, file_name, line_no FROM ({inner}) c WHERE line_status = 'valid'"


INGEST_FLIGHT_FILES_SQL = _landed_flights_sql(("yyyy-M-d",))

INGEST_FLIGHT_FILES_US_DATES_SQL = _landed_flights_sql(US_DATES)

FLIGHT_FILE_QUARANTINE_SQL = f"""
SELECT file_name, line_no, text AS value, reason
FROM ({classified_lines_sql("ontime_lines", "file_name, line_no", "value")}) c
WHERE line_status = 'invalid'
"""

FLIGHT_FILE_LOAD_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE line_status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE line_status = 'valid') AS valid_records,
       count(*) FILTER (WHERE line_status = 'invalid') AS rejected_lines
FROM ({classified_lines_sql("ontime_lines", "file_name, line_no", "value")}) c
GROUP BY file_name
"""

CARRIER_DELAY_FIELDS_SQL = f"""
WITH p AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(value, chr(13)) THEN substr(value, 1, length(value) - 1)
                      ELSE value END, ',') AS pieces
  FROM ontime_lines
)
SELECT file_name, line_no, pieces[10] AS carrier, {_sql_typed("pieces[7]", "decimal", ())} AS arr_delay
FROM p
"""

CARRIER_RANKING_FROM_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_delay, carrier) AS INTEGER) AS rank, carrier, mean_delay
FROM (SELECT carrier, avg(arr_delay) AS mean_delay FROM ({INGEST_FLIGHT_FILES_SQL}) f GROUP BY carrier) m
WHERE mean_delay IS NOT NULL
ORDER BY mean_delay, carrier
LIMIT 10
"""

READ_FLIGHT_TOPIC_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value FROM ontime_messages
"""

_MESSAGE_LINES = """
  SELECT "partition", "offset", CAST(generate_subscripts(pieces, 1) AS INTEGER) AS record_no,
         unnest(pieces) AS piece
  FROM (SELECT "partition", "offset", string_split(decode(value), chr(10)) AS pieces FROM ontime_messages) m
"""

_RECORDS = f"""
SELECT "partition", "offset", record_no, line FROM (
  SELECT *, CASE WHEN ends_with(piece, chr(13)) THEN substr(piece, 1, length(piece) - 1) ELSE piece END AS line
  FROM ({_MESSAGE_LINES}) x
) y WHERE NOT regexp_full_match(line, '{_WHITE}*')
"""

SPLIT_MESSAGE_RECORDS_SQL = _RECORDS

INGEST_FLIGHT_MESSAGES_SQL = f"""
SELECT {_TYPED_OUT}, "partition", "offset", record_no
FROM ({classified_lines_sql(f"({_RECORDS}) r", '"partition", "offset", record_no', "line", strip_cr=False)}) c
WHERE line_status = 'valid'
"""

MESSAGE_LOAD_REPORT_SQL = f"""
WITH c AS ({classified_lines_sql(f"({_RECORDS}) r", '"partition", "offset", record_no', "line", strip_cr=False)}),
per_message AS (
  SELECT m.topic, m."partition", m."offset", m."timestamp",
         count(c.record_no) FILTER (WHERE c.line_status = 'valid') AS valid,
         count(c.record_no) FILTER (WHERE c.line_status = 'invalid') AS rejected,
         count(c.record_no) AS records
  FROM ontime_messages m LEFT JOIN c ON c."partition" = m."partition" AND c."offset" = m."offset"
  GROUP BY ALL
)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE records = 0) AS empty_messages,
       CAST(sum(valid) AS BIGINT) AS valid_records, CAST(sum(rejected) AS BIGINT) AS rejected_records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_publish, max("timestamp") AS last_publish
FROM per_message GROUP BY topic, "partition"
"""

PUBLISH_FLIGHT_FILES_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value FROM ontime_lines
"""

TRIP_TABLE_FROM_FILES_SQL = trips_sql(per_destination=False, best=True, source=f"({INGEST_FLIGHT_FILES_SQL})")

LATE_FLIGHT_RECORDS_SQL = f"""
WITH f AS ({INGEST_FLIGHT_FILES_SQL}),
w AS (
  SELECT file_name, line_no, flight_date,
         max(flight_date) OVER (PARTITION BY file_name ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM f
)
SELECT file_name, line_no, flight_date, latest_earlier_date,
       CAST(datediff('day', flight_date, latest_earlier_date) AS INTEGER) AS days_late
FROM w WHERE flight_date < latest_earlier_date
"""

_FIELDS = ", ".join(FLIGHT_NAMES)
UNIFIED_FLIGHT_HISTORY_SQL = f"""
SELECT {_FIELDS}, CAST(sum(of_file) AS BIGINT) AS file_copies, CAST(sum(1 - of_file) AS BIGINT) AS message_copies
FROM (SELECT {_FIELDS}, 1 AS of_file FROM ({INGEST_FLIGHT_FILES_SQL}) f
      UNION ALL SELECT {_FIELDS}, 0 FROM ({INGEST_FLIGHT_MESSAGES_SQL}) m) b
GROUP BY {_FIELDS}
"""
