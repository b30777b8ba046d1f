"""Joining the words of all documents with the rarest words of given texts.

The searched texts give their words in order of how rare they are in all
documents. A document can only match where one of a text's few rarest words
stands (its necessary prefix), so only those words take part in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import alphanumeric_words

#: Tables with more than these bytes are joined in several parts, each broadcast by itself.
BROADCAST_BYTES = 32 << 20


def broadcast_parts(table: DataFrame, size: Column, key: str, limit: int = BROADCAST_BYTES) -> list[DataFrame]:
    """``table`` in parts that are small enough to broadcast; ``size`` estimates a row's bytes."""
    total = table.agg(F.sum(size)).first()[0] or 0
    parts = -(-int(total) // limit) or 1
    if parts == 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == k)) for k in range(parts)]


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, words``: each document's words; the key tells apart texts that share an id."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), alphanumeric_words("text").alias("words"))


def placed_words(documents: DataFrame) -> DataFrame:
    """A row for each ``word`` and ``position`` of a document, and one past its last word with an empty word."""
    return document_words(documents).select("*", F.posexplode(F.array_append("words", F.lit(""))).alias(
        "position", "word"))


def rarity(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``word, frequency`` for each distinct ``word`` of ``vocabulary``, counted over all documents."""
    vocabulary = vocabulary.select("word").distinct()
    # explode would first filter out texts without words, and split every text twice for that
    placed = document_words(documents).select(F.explode_outer("words").alias("word"))
    counts = None
    for part in broadcast_parts(vocabulary, F.octet_length("word") + 16, "word"):
        found = placed.join(part, "word").groupBy("word").count()
        counts = found if counts is None else counts.union(found)
    return vocabulary.join(counts, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("frequency"))
