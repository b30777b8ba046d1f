"""Formatting chat records of different layouts with one template.

Data sets store conversations in different shapes: a prompt with its response,
an instruction with input and output, a list of messages. The nested field
paths of a record's schema are hashed, and the fingerprint selects the
expression that turns such records into canonical turns of role and text.

The template wraps each turn in control strings. Texts that contain control
strings themselves get a backslash after the opening bracket, one more than
there already is, so every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TURNS = "array<struct<role:string,text:string>>"
_OPENING = {"user": "[INST] ", "system": "[SYS] ", "assistant": ""}
_CLOSING = {"user": " [/INST]", "system": " [/SYS]", "assistant": ""}
_CONTROL = r"(/?(?:INST|SYS|ROLE)\]|/?s>)"


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """The dotted paths of all leaf fields; ``[]`` marks the elements of a list."""
    if isinstance(kind, T.StructType):
        return sorted(x for f in kind.fields for x in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".")))
    return field_paths(kind.elementType, f"{prefix}[]") if isinstance(kind, T.ArrayType) else [prefix]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(role: str, *text: str) -> Column:
    parts = [F.when(F.length(x) > 0, F.col(x)) for x in text]
    return F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *parts).alias("text"))


def _messages(column: str, role: str, text: str) -> Column:
    names = {"human": "user", "gpt": "assistant"}
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.transform(column, lambda x: F.struct(F.coalesce(F.try_element_at(known, x[role]), x[role]).alias("role"),
                                                  x[text].alias("text")))


#: The turns of a record for each known layout, by the paths of its fields.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column]] = {
    ("prompt", "response"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response")),
    ("completion", "prompt"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion")),
    ("input", "instruction", "output"): lambda: F.array(
        _turn("user", "instruction", "input"), _turn("assistant", "output")),
    ("messages[].content", "messages[].role"): lambda: _messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _messages("conversations", "from", "value"),
    ("turns[].role", "turns[].text"): lambda: F.col("turns"),
}
_MAPPINGS = {fingerprint(list(paths)): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, turns`` of records in any layout of ``LAYOUTS``; other layouts raise a ``ValueError``.

    A null list of messages is a conversation without turns, and null texts are empty.
    """
    paths = field_paths(T.StructType([f for f in records.schema.fields if f.name != key]))
    if fingerprint(paths) not in _MAPPINGS:
        raise ValueError(f"no mapping for records with the fields {', '.join(paths)}")
    turns = F.coalesce(_MAPPINGS[fingerprint(paths)]().cast(_TURNS), F.array().cast(_TURNS))
    return records.select(key, F.transform(turns, lambda x: F.struct(
        F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))).alias("turns"))


def records_of_turns(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` gathered into a record per conversation.

    Turns go by number; those without one come first, and equal numbers go by
    role and text. Repeated rows stay. Other columns are ignored.
    """
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "sorted")).select("conv_id", F.transform("sorted", lambda x: F.struct(x["role"], x["text"])).cast(
            _TURNS).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)\\" + _CONTROL, "$1$2$3")


def format_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, segments``: each conversation as pieces of formatted text, of which some bear loss.

    The pieces joined give the formatted conversation. Exactly the assistant's
    texts have ``loss`` set; markup, and what others say, have not.
    """
    def pieces(turn: Column) -> Column:
        role, known = turn["role"], list(_OPENING)
        opening, closing = (F.coalesce(*(F.when(role == x, F.lit(marks[x])) for x in known), other)
                            for marks, other in ((_OPENING, F.concat(F.lit("[ROLE] "), escape(role), F.lit(" [/ROLE]"))),
                                                 (_CLOSING, F.lit(""))))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit("<s>"), opening), F.lit(False)),
                       piece(escape(turn["text"]), role == "assistant"),
                       piece(F.concat(closing, F.lit("</s>")), F.lit(False)))
    return canonical_turns(records, key).select(key, F.flatten(F.transform("turns", pieces)).alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``role, text``."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(4), F.length(piece))
        inner = lambda role: F.substring(body, F.lit(len(_OPENING[role]) + 1),
                                         F.length(body) - len(_OPENING[role]) - len(_CLOSING[role]))
        named = F.split(body, r" \[/ROLE\]", 2)
        role = F.when(body.startswith("[INST] "), "user").when(body.startswith("[SYS] "), "system").when(
            body.startswith("[ROLE] "), unescape(F.substring(named[0], F.lit(8), F.length(body)))).otherwise("assistant")
        text = F.when(body.startswith("[INST] "), inner("user")).when(body.startswith("[SYS] "), inner("system")).when(
            body.startswith("[ROLE] "), F.get(named, F.lit(1))).otherwise(body)
        return F.struct(role.alias("role"), unescape(text).alias("text"))
    return F.transform(F.filter(F.split(formatted, "</s>"), lambda x: x != ""), turn)
