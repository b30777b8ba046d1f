"""Batches saved as text: one folder per batch id, one file per folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sinks import storage


def csv_field(col: Column) -> Column:
    """The value as a CSV field: wrapped in double quotes (inner quotes doubled)
    when it holds a comma or a quote or is empty."""
    text = col.cast("string")
    needs = (text == "") | F.contains(text, F.lit(",")) | F.contains(text, F.lit('"'))
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_lines(df: DataFrame, name: str = "line") -> DataFrame:
    """Each row as one CSV line of its columns in order."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias(name))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def save_text_batch(spark: SparkSession, lines: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``lines`` (one string column) as the single file of the batch's folder.

    A batch id whose folder is already complete is skipped; the result goes
    through one task, so use it for per-batch summaries, not raw data.
    """
    folder = batch_folder(root, batch_id)
    if storage.is_complete(spark, folder):
        return False
    lines.repartition(1).write.mode("overwrite").text(folder)
    return True
