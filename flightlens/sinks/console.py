"""Printing results and writing rows to an external key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_console(df: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` rows of a batch result (a ranking is already ordered)."""
    df.show(n, truncate=False)


def write_to_store(df: DataFrame, client_factory, batch_size: int = 500) -> None:
    """Write every row to a key-value store, one client per task.

    ``client_factory()`` runs on the executors and returns an object with a
    ``put_many(list_of_dicts)`` method and an optional ``close()``; rows go
    in batches of ``batch_size``. The store replaces an item by its key, so
    a retried task writes the same items again without duplicates.
    """
    def write_partition(rows):
        client = client_factory()
        try:
            chunk = []
            for row in rows:
                chunk.append(row.asDict())
                if len(chunk) >= batch_size:
                    client.put_many(chunk)
                    chunk = []
            if chunk:
                client.put_many(chunk)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()
    df.foreachPartition(write_partition)
