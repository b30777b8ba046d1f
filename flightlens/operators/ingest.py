"""Turning raw text into typed flights.

A line is *blank* (empty or white space after one trailing carriage return is
removed), *valid* (exactly twelve CSV fields with a real date and finite
numbers, whole numbers where the field is a count or a code), or *invalid*.
Valid lines become flights; invalid lines go to a quarantine with a reason.
The same classification serves landed files, topic messages, batch jobs and
streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import csvfields as C
from flightlens.schema import CSV_FIELDS, FLIGHT_COLUMNS, FLIGHT_NAMES

BLANK, VALID, INVALID = "blank", "valid", "invalid"

ON_ERROR_MODES = ("drop", "fail")


def classify_lines(lines: DataFrame, text_col: str = "value", strip_cr: bool = True,
                   date_layouts=("yyyy-M-d",)) -> DataFrame:
    """Add ``line_status``, ``reason`` and the twelve typed flight columns.

    ``line_status`` is blank, valid or invalid. ``reason`` names the first
    fault of an invalid line: its field count, a header, or the first field
    that is not a real date or a finite (whole) number. Typed columns are
    filled for valid lines only.

    The parse runs as a chain of projections, each step computed once per
    row and referenced by name in the next (split, trim, cast, check), so
    every regular expression runs once per field.
    """
    keep = list(lines.columns)
    text = F.col(text_col)
    if strip_cr:
        text = C.strip_one_cr(text)
    kinds = {name: kind for name, _, kind in FLIGHT_COLUMNS}
    numeric = [n for n in FLIGHT_NAMES if kinds[n] in ("decimal", "whole")]

    df = lines.select("*", text.alias("_line"))
    df = df.select("*", C.is_blank(F.col("_line")).alias("_blank"))
    df = df.select("*", F.when(~F.col("_blank"), C.split_csv(F.col("_line"))).alias("_fields"))
    df = df.select("*", F.size("_fields").alias("_n"),
                   *[F.get(F.col("_fields"), i).alias(f"_f_{n}") for i, n in enumerate(FLIGHT_NAMES)])
    df = df.select("*", *[C.trim_white(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in numeric])
    df = df.select("*", *[F.when(F.col(f"_t_{n}").rlike(C.DECIMAL_PATTERN),
                                 F.col(f"_t_{n}").try_cast("double")).alias(f"_d_{n}") for n in numeric])
    typed = {}
    for name in FLIGHT_NAMES:
        kind = kinds[name]
        if kind == "text":
            typed[name] = F.col(f"_f_{name}")
        elif kind == "date":
            typed[name] = C.date_value(F.col(f"_f_{name}"), date_layouts)
        elif kind == "decimal":
            d = F.col(f"_d_{name}")
            typed[name] = F.when(F.abs(d) <= F.lit(C.DOUBLE_MAX), d)
        else:
            d = F.col(f"_d_{name}")
            typed[name] = F.when((d == F.floor(d)) & d.between(C.INT_MIN, C.INT_MAX), d.cast("int"))
    df = df.select(*keep, "_line", "_blank", "_n", *[typed[n].alias(f"_p_{n}") for n in FLIGHT_NAMES])

    reason = F.when(F.col("_n") != len(FLIGHT_COLUMNS),
                    F.concat(F.lit("field count "), F.col("_n").cast("string")))
    reason = reason.when(F.col("_line").startswith(CSV_FIELDS[0] + ","), F.lit("header line"))
    for (name, _, kind), label in zip(FLIGHT_COLUMNS, CSV_FIELDS):
        if kind != "text":
            reason = reason.when(F.col(f"_p_{name}").isNull(), F.lit(f"bad {label}"))
    df = df.select("*", F.when(~F.col("_blank"), reason).alias("reason"))
    status = (F.when(F.col("_blank"), F.lit(BLANK))
              .when(F.col("reason").isNull(), F.lit(VALID))
              .otherwise(F.lit(INVALID)))
    df = df.select(*keep, "reason", *[f"_p_{n}" for n in FLIGHT_NAMES], status.alias("line_status"))
    valid = F.col("line_status") == VALID
    return df.select(*keep, "line_status", "reason",
                     *[F.when(valid, F.col(f"_p_{n}")).alias(n) for n in FLIGHT_NAMES])


def select_by_status(classified: DataFrame, statuses, columns, fail_on_invalid: Column | None = None) -> DataFrame:
    """Rows whose ``line_status`` is in ``statuses``, projected to ``columns``.

    The rows are selected by a generator over a zero- or one-element array
    instead of a filter: a filter on ``line_status`` would be pushed below
    the parse and have the whole parse inlined into its condition, so each
    line would be parsed again there. With ``fail_on_invalid`` set, an
    invalid line raises that message and stops the job.
    """
    wanted = F.col("line_status").isin(*statuses)
    if fail_on_invalid is not None:
        wanted = F.when(F.col("line_status") == INVALID, F.raise_error(fail_on_invalid)).otherwise(wanted)
    payload = F.array(F.struct(*[F.col(c) for c in columns]))
    return classified.select(F.inline(F.when(wanted, payload)))


def _fail_message(keep) -> Column:
    return F.concat_ws(" ", F.lit("invalid flight record:"),
                       *[F.col(c).cast("string") for c in keep], F.col("reason"))


def valid_flights(classified: DataFrame, keep=(), on_error: str = "drop") -> DataFrame:
    """The typed flights of a classified frame, with the ``keep`` provenance columns.

    ``on_error="fail"`` raises on the first invalid line instead of dropping it.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    fail = _fail_message(keep) if on_error == "fail" else None
    return select_by_status(classified, [VALID], [*FLIGHT_NAMES, *keep], fail)


def rejected_lines(classified: DataFrame, keep=(), text_col: str = "value") -> DataFrame:
    """The invalid lines with their provenance, text as stored, and reason."""
    return select_by_status(classified, [INVALID], [*keep, text_col, "reason"])


def parse_flights(lines: DataFrame, date_formats=("yyyy-M-d",), on_error: str = "fail",
                  text_col: str = "value", keep=()) -> DataFrame:
    """Typed flights from text records, one per non-blank line.

    ``on_error`` decides what an invalid line does: ``"fail"`` stops the job
    at the first one, ``"drop"`` leaves it out, and ``"keep"`` returns every
    non-blank line with the typed columns null and an ``error`` column
    naming the fault.
    """
    classified = classify_lines(lines, text_col=text_col, date_layouts=date_formats)
    if on_error == "keep":
        return select_by_status(classified.withColumnRenamed("reason", "error"), [VALID, INVALID],
                                [*FLIGHT_NAMES, *keep, "error"])
    return valid_flights(classified, keep, on_error)


def ingest_lines(lines: DataFrame, date_layouts=("yyyy-M-d",), on_error: str = "drop"):
    """Classify landed lines ``(file_name, line_no, value)``.

    Returns ``(flights, quarantine)``: typed flights with ``file_name`` and
    ``line_no``, and invalid lines with ``file_name, line_no, value, reason``.
    """
    classified = classify_lines(lines, date_layouts=date_layouts)
    keep = ("file_name", "line_no")
    return valid_flights(classified, keep, on_error), rejected_lines(classified, keep)


def file_load_report(lines: DataFrame, date_layouts=("yyyy-M-d",)) -> DataFrame:
    """Per file: lines, blank lines, valid records and quarantined lines."""
    classified = classify_lines(lines, date_layouts=date_layouts)
    status = F.col("line_status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == BLANK, 1)).alias("blank_lines"),
        F.count(F.when(status == VALID, 1)).alias("valid_records"),
        F.count(F.when(status == INVALID, 1)).alias("rejected_lines"),
    )


def fields_by_position(lines: DataFrame, picks: dict, text_col: str = "value",
                       keep=("file_name", "line_no")) -> DataFrame:
    """Pick fields by 1-based position after a plain comma split that ignores quotes.

    ``picks`` maps an output column to ``(position, type)``, type being
    ``"string"`` or ``"double"``. A missing piece gives null; a numeric piece
    that is not a finite decimal number gives null.
    """
    pieces = F.split(C.strip_one_cr(F.col(text_col)), ",", -1)
    out = []
    for name, (position, kind) in picks.items():
        piece = F.get(pieces, position - 1)
        out.append((piece if kind == "string" else C.decimal_value(piece)).alias(name))
    return lines.select(*keep, *out)


# --- topic messages -------------------------------------------------------------

def message_text(messages: DataFrame) -> DataFrame:
    """Message positions and their values decoded as UTF-8 text.

    Invalid byte sequences become U+FFFD; the key and topic are dropped.
    """
    return messages.select(
        "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def message_records(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Split each message into its non-blank text records.

    Records are separated by line feeds; one carriage return before a line
    feed or at the end of the value is removed. ``record_no`` is the 1-based
    line number within the message, blank lines counted.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    exploded = messages.select(*keep, F.posexplode(F.split(text, "\n", -1)).alias("pos", "piece"))
    line = C.strip_one_cr(F.col("piece"))
    return (exploded
            .select(*keep, (F.col("pos") + 1).cast("int").alias("record_no"), line.alias("line"))
            .where(~C.is_blank(F.col("line"))))


def ingest_messages(messages: DataFrame, date_layouts=("yyyy-M-d",), on_error: str = "drop"):
    """Decode topic messages into ``(flights, quarantine)``.

    Flights carry ``partition, offset, record_no``; the quarantine holds the
    same positions with the record text and a reason.
    """
    records = message_records(messages)
    classified = classify_lines(records, text_col="line", strip_cr=False, date_layouts=date_layouts)
    keep = ("partition", "offset", "record_no")
    return (valid_flights(classified, keep, on_error),
            rejected_lines(classified, keep, text_col="line"))


def message_flights(messages: DataFrame) -> DataFrame:
    """Valid flights of topic messages, invalid records dropped."""
    return ingest_messages(messages)[0]


def message_load_report(messages: DataFrame, date_layouts=("yyyy-M-d",)) -> DataFrame:
    """Per topic partition: messages, empty messages, valid and rejected records,
    first and last offsets and publish times.

    One aggregation with map-side partial results; every message keeps one
    row (its first line) even when it is empty, so messages are counted
    without a second shuffle.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    pieces = F.split(text, "\n", -1)
    has_record = F.exists(pieces, lambda p: ~C.is_blank(C.strip_one_cr(p)))
    exploded = messages.select(
        "topic", "partition", "offset", "timestamp", has_record.alias("has_record"),
        F.posexplode(pieces).alias("pos", "piece"))
    records = exploded.select("*", C.strip_one_cr(F.col("piece")).alias("line"))
    classified = classify_lines(records, text_col="line", strip_cr=False, date_layouts=date_layouts)
    first = F.col("pos") == 0
    status = F.col("line_status")
    return classified.groupBy("topic", "partition").agg(
        F.count(F.when(first, 1)).alias("messages"),
        F.count(F.when(first & ~F.col("has_record"), 1)).alias("empty_messages"),
        F.count(F.when(status == VALID, 1)).alias("valid_records"),
        F.count(F.when(status == INVALID, 1)).alias("rejected_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_publish"),
        F.max("timestamp").alias("last_publish"),
    )


def unify_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each distinct flight of all feeds once, with how often every feed delivered it.

    ``feeds`` maps the name of a count column to the flights of one feed. Flights
    are the same when all twelve fields are equal. Copies are counted in each task
    before the shuffle, so a record that was sent very often costs no more.
    """
    names = list(feeds)
    parts = [flights.select(*FLIGHT_NAMES, *(F.lit(int(x == name)).cast("long").alias(x) for x in names))
             for name, flights in feeds.items()]
    return reduce(DataFrame.unionByName, parts).groupBy(*FLIGHT_NAMES).agg(*(F.sum(x).alias(x) for x in names))
