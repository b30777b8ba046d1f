"""Numbering rows without sending all of them, or all of one key, through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 100_000


def numbered(rows: DataFrame, key: str, order: str, total: int, name: str) -> DataFrame:
    """Adds ``name``: a row's number within its ``key``, from 0 and without gaps.

    Rows are dealt into blocks by ``order``, numbered in order within each
    block, and moved on by the sizes of the key's blocks before. ``total`` is
    about how many rows there are.
    """
    blocks = total // ROWS_PER_BLOCK + 1
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_at")).agg(F.count("*").alias("_size"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order)) - 1
    return dealt.withColumn("_inside", inside).join(
        sizes, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_at"))).withColumn(
            name, F.col("_before") + F.col("_inside")).drop("_block", "_key", "_at", "_before", "_inside")
