"""Column expressions that read CSV flight records.

Everything here is a built-in Spark expression, so parsing runs inside the
JVM and inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE = r"[ \t\n\r\f\x0B]"

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Date layouts a flight date may be written in.
DATE_LAYOUTS = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}

# Segments of a line: a quoted run (possibly unterminated) or a run without quotes.
_SEGMENT = r'"[^"]*"?|[^"]+'

# While a line is split, a comma inside quotes is written as the mark and "b",
# and the mark itself as the mark and "a".
_MARK, _MARK_ITSELF, _COMMA = "\u0001", "\u0001a", "\u0001b"

INT_MIN, INT_MAX = -2147483648, 2147483647
DOUBLE_MAX = 1.7976931348623157e308


def strip_one_cr(text: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def is_blank(text: Column) -> Column:
    """True for an empty line or one of white space only."""
    return text.rlike(f"^{WHITE}*$")


def split_csv(line: Column) -> Column:
    """Split a line at commas outside double quotes and unquote the fields; keep empty ones.

    Lines without quotes take a plain split. Otherwise quoted segments,
    paired left to right, have their commas masked before the split.
    Unquoting here, for all fields in one expression, keeps the code that
    Spark generates for a line small enough for the JVM to compile.
    """
    plain = F.split(line, ",", -1)
    segments = F.regexp_extract_all(F.replace(line, F.lit(_MARK), F.lit(_MARK_ITSELF)), F.lit(_SEGMENT), 0)
    masked = F.array_join(
        F.transform(segments, lambda s: F.when(s.startswith('"'), F.replace(s, F.lit(","), F.lit(_COMMA)))
                    .otherwise(s)),
        "")
    quoted = F.transform(F.split(masked, ",", -1), lambda f: F.replace(
        F.replace(f, F.lit(_COMMA), F.lit(",")), F.lit(_MARK_ITSELF), F.lit(_MARK)))
    return F.when(F.instr(line, '"') == 0, plain).otherwise(F.transform(quoted, unquote))


def unquote(field: Column) -> Column:
    """Drop the double quotes around a field and undo doubled quotes inside."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return (F.when((F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
                   F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(field))


def trim_white(field: Column) -> Column:
    """Remove ASCII white space at both ends."""
    return F.btrim(field, F.lit(" \t\n\r\f\u000b"))


def decimal_value(field: Column) -> Column:
    """The field as a finite double, or null when it is not a decimal number."""
    text = trim_white(field)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) <= F.lit(DOUBLE_MAX)), value)


def date_value(field: Column, layouts=("yyyy-M-d",)) -> Column:
    """The field as a DATE when it is a real date in one of ``layouts``."""
    parsed = None
    for layout in layouts:
        candidate = F.when(field.rlike(DATE_LAYOUTS[layout]), F.try_to_date(field, layout))
        parsed = candidate if parsed is None else F.coalesce(parsed, candidate)
    return parsed
