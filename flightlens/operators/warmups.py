"""Warm-up counts: order lines by status, words in text, rows per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_lines(orders: DataFrame) -> DataFrame:
    """Comma-joined order lines ``key,customer,status``; a null value is left out."""
    return orders.select(F.concat_ws(",", F.col("o_orderkey").cast("string"),
                                     F.col("o_custkey").cast("string"),
                                     F.col("o_orderstatus")).alias("value"))


def field_at(lines: DataFrame, index: int, name: str, text_col: str = "value") -> DataFrame:
    """The 0-based ``index``-th comma-separated field of each line; null when missing."""
    return lines.select(F.get(F.split(F.col(text_col), ",", -1), index).alias(name))


def status_counts(lines: DataFrame, index: int = 2) -> DataFrame:
    """Lines counted by their third field, the order status."""
    return (field_at(lines, index, "status").groupBy("status")
            .agg(F.count(F.lit(1)).alias("n")))


def json_pair(first: str, second: str):
    """A two-element JSON array of mixed types, e.g. ``["F",4933]``; null stays null."""
    return F.to_json(F.array(F.col(first).cast("variant"), F.col(second).cast("variant")))


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Words split at every single space, counted as exact text.

    Empty pieces from leading, trailing or repeated spaces count. Hot words
    are pre-aggregated in each task before the shuffle.
    """
    words = texts.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def window_counts(rows: DataFrame, ts_col: str, key_col: str, width: str = "10 seconds") -> DataFrame:
    """Rows per aligned time window and key: the repeatable form of per-batch counts."""
    return (rows.where(F.col(ts_col).isNotNull())
            .groupBy(F.window(ts_col, width).start.alias("window_start"), F.col(key_col))
            .agg(F.count(F.lit(1)).alias("n")))
