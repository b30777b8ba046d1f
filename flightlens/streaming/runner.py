"""Running streaming queries: triggers, checkpoints, time limits.

A query always resumes from its checkpoint: Spark records the source
offsets and the aggregation state there, so a restarted query neither loses
nor repeats input. Each checkpoint folder carries a marker naming the job
that owns it, and a different job refuses to start on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.sinks import storage

OWNER_FILE = "_flightlens_job"


def claim_checkpoint(spark: SparkSession, checkpoint: str, job: str) -> None:
    """Mark ``checkpoint`` as owned by ``job``; raise if another job owns it."""
    marker = f"{checkpoint.rstrip('/')}/{OWNER_FILE}"
    owner = storage.read_small_text(spark, marker)
    if owner is None:
        storage.write_small_text(spark, marker, job)
    elif owner != job:
        raise RuntimeError(f"checkpoint {checkpoint} belongs to job {owner!r}, not {job!r}")


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """A name for the checkpoint's contents: a folder made anew at the same path gets another."""
    marker = f"{checkpoint.rstrip('/')}/_flightlens_id"
    found = storage.read_small_text(spark, marker)
    if found is None:
        storage.write_small_text(spark, marker, found := uuid.uuid4().hex)
    return found


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``"available-now"`` drains what is there and stops; ``"once"`` runs one batch;
    any other text is a processing-time interval such as ``"1 second"``."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def run_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, job: str,
               trigger: str | None = "available-now", timeout: float | None = None,
               stop_when_drained: bool = False) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint`` and wait for it.

    With an available-now or once trigger the call returns when the input is
    drained. With an interval trigger it runs until stopped or, with
    ``stop_when_drained``, until everything available has been processed. With
    any trigger, ``timeout`` seconds end it; a later run goes on from there.
    """
    claim_checkpoint(spark, checkpoint, job)
    query = apply_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    if stop_when_drained and trigger not in (None, "available-now", "once"):
        query.processAllAvailable()
        query.stop()
    elif timeout is not None:
        if not query.awaitTermination(timeout):
            query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
