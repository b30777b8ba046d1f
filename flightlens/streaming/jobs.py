"""Streaming jobs over the flight topic.

Every job takes a streaming DataFrame of messages in the Kafka shape
(``partition, offset, timestamp, key, value``), decodes it into valid
flights with the batch operators, and keeps its result current:

- running counts and means hold their sum and count in Spark's state store
  (update mode) and upsert the keys each batch changed into a
  :class:`~flightlens.sinks.keyed_table.KeyedTable`;
- rankings keep the whole running state (complete mode), print the top
  rows after every batch and save the state;
- per-batch jobs aggregate each batch alone and write it under its batch
  id, so a replayed batch rewrites the same rows;
- the trip job keeps the least delayed legs per (date, airport, destination)
  in state and recomputes the trips of every date a batch touched.

A restart resumes from the checkpoint; a batch that Spark replays after a
failure finds its output already complete and changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.flight_exprs import truncate
from flightlens.operators import metrics, trips, warmups
from flightlens.operators.ingest import classify_lines, message_flights, message_records
from flightlens.sinks import landed, storage
from flightlens.sinks.console import to_console, write_to_store
from flightlens.sinks.keyed_table import KeyedTable
from flightlens.sinks.parted_table import PartedTable
from flightlens.sinks.trip_table import trip_table
from flightlens.sources.landing import count_blocks, landing_stream, number_lines, qualified_uri
from flightlens.streaming.runner import checkpoint_id, run_stream


def _each_batch(handler):
    """Wrap a per-batch handler so the batch is computed once however often it is read."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


# --- running keyed tables ---------------------------------------------------------

def keyed_table_job(spark: SparkSession, running: DataFrame, table: KeyedTable, checkpoint: str, job: str,
                    trigger: str | None = "available-now", timeout: float | None = None,
                    stop_when_drained: bool = False):
    """Upsert each batch's changed rows of a running aggregate into ``table``."""
    table.claim(checkpoint_id(spark, checkpoint))
    writer = running.writeStream.outputMode("update").foreachBatch(
        _each_batch(lambda batch, batch_id: table.upsert(batch, batch_id)))
    return run_stream(spark, writer, checkpoint, job, trigger, timeout, stop_when_drained)


def running_airport_traffic(messages: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport since the job started."""
    return metrics.airport_traffic(message_flights(messages))


def running_mean_delay(messages: DataFrame, keys, measure: str, names) -> DataFrame:
    """Mean ``measure`` per key since the job started, truncated toward zero."""
    flights = message_flights(messages)
    means = flights.groupBy(*keys).agg(F.avg(measure).alias("_mean"))
    return means.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                        truncate(F.col("_mean")).alias("average_delay"))


def airport_traffic_table(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                          trigger: str | None = "available-now", timeout: float | None = None,
                          stop_when_drained: bool = False) -> KeyedTable:
    """Keep a table of running departures plus arrivals per airport."""
    table = KeyedTable(spark, target, ["airport"])
    keyed_table_job(spark, running_airport_traffic(messages), table, checkpoint, "airport_traffic_table",
                    trigger, timeout, stop_when_drained)
    return table


def mean_delay_table(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str, keys, measure: str,
                     names, seed: DataFrame | None = None, trigger: str | None = "available-now",
                     timeout: float | None = None, job: str = "mean_delay_table") -> KeyedTable:
    """Keep a served table of running truncated mean ``measure`` per key.

    ``seed`` is the table the target starts as, when it does not exist yet.
    """
    table = KeyedTable(spark, target, names)
    if seed is not None:
        table.seed(seed)
    keyed_table_job(spark, running_mean_delay(messages, keys, measure, names), table, checkpoint, job,
                    trigger, timeout)
    return table


def running_delay_items(messages: DataFrame) -> DataFrame:
    """The running mean delays of questions 2.1, 2.2 and 2.4 as items of one store.

    An item is keyed by ``question``, ``airport`` and ``partner``: the carrier in
    2.1, else the destination. ``average_delay`` is truncated toward zero, and
    ``flights`` counts the flights seen so far, which only grows.
    """
    def item(question: str, partner: str, measure: str):
        return F.struct(F.lit(question).alias("question"), F.col("origin").alias("airport"),
                        F.col(partner).alias("partner"), F.col(measure).alias("delay"))

    items = message_flights(messages).select(F.inline(F.array(
        item("2.1", "carrier", "dep_delay"), item("2.2", "dest", "dep_delay"), item("2.4", "dest", "arr_delay"))))
    means = items.groupBy("question", "airport", "partner").agg(F.avg("delay").alias("_mean"),
                                                                 F.count(F.lit(1)).alias("flights"))
    return means.select("question", "airport", "partner", truncate(F.col("_mean")).alias("average_delay"), "flights")


def delays_to_store(spark: SparkSession, messages: DataFrame, client_factory, checkpoint: str,
                    trigger: str | None = "available-now", timeout: float | None = None):
    """Keep :func:`running_delay_items` current in a key-value store.

    ``client_factory`` makes a store client in each task (see
    :func:`~flightlens.sinks.console.write_to_store`). The store replaces an item by
    its key, so writing a batch again changes nothing.
    """
    writer = running_delay_items(messages).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_to_store(batch, client_factory))
    return run_stream(spark, writer, checkpoint, "delays_to_store", trigger, timeout)


# --- running rankings ------------------------------------------------------------

def ranking_job(spark: SparkSession, running: DataFrame, rank, table: KeyedTable, checkpoint: str, job: str,
                trigger: str | None = "available-now", timeout: float | None = None, show: int = 10):
    """Keep the whole running state (complete mode), print ``rank(state)`` after
    every batch and save the state as a new version of ``table``."""
    table.claim(checkpoint_id(spark, checkpoint))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.upsert(batch, batch_id):
            to_console(rank(batch), show)
    writer = running.writeStream.outputMode("complete").foreachBatch(_each_batch(handle))
    return run_stream(spark, writer, checkpoint, job, trigger, timeout)


def busiest_airports(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                     trigger: str | None = "available-now", timeout: float | None = None, k: int = 10) -> DataFrame:
    """Running departures plus arrivals per airport, printing the k busiest after every batch.

    Returns the final ranking.
    """
    table = KeyedTable(spark, target, ["airport"])
    order = [F.col("flights").desc(), F.col("airport").asc()]
    ranking_job(spark, running_airport_traffic(messages), lambda s: metrics.top_k(s, order, k), table,
                checkpoint, "busiest_airports", trigger, timeout, k)
    return metrics.top_k(table.read(), order, k)


def weekday_delay_ranking(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                          trigger: str | None = "available-now", timeout: float | None = None,
                          k: int = 10) -> DataFrame:
    """Weekdays by running mean arrival delay (sum and count in state), printed after every batch."""
    flights = message_flights(messages).where(F.col("arr_delay").isNotNull())
    running = flights.groupBy("day_of_week").agg(F.sum("arr_delay").alias("delay_sum"),
                                                 F.count(F.lit(1)).alias("delay_count"))

    def rank(state: DataFrame) -> DataFrame:
        means = state.select("day_of_week", (F.col("delay_sum") / F.col("delay_count")).alias("mean_delay"))
        return metrics.rank_lowest(means, ["day_of_week"], k)

    table = KeyedTable(spark, target, ["day_of_week"])
    ranking_job(spark, running, rank, table, checkpoint, "weekday_delay_ranking", trigger, timeout, k)
    return rank(table.read())


# --- per-batch jobs ---------------------------------------------------------------

def write_batch_partition(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id``; a replay overwrites that partition only."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(target))


def per_batch_job(spark: SparkSession, stream: DataFrame, operator, target: str, checkpoint: str, job: str,
                  trigger: str | None = "available-now", timeout: float | None = None) -> DataFrame:
    """Apply a batch ``operator`` to each micro-batch alone and save it by batch id.

    No state carries over between batches: in effect a tumbling window on
    arrival time. Returns the saved rows of all batches with their
    ``batch_id``; there may be none.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_partition(operator(batch), target, batch_id))
    run_stream(spark, writer, checkpoint, job, trigger, timeout)
    schema = operator(spark.createDataFrame([], stream.schema)).withColumn("batch_id", F.lit(0).cast("long")).schema
    saved = storage.exists(spark, target)
    return spark.read.schema(schema).parquet(target) if saved else spark.createDataFrame([], schema)


def airline_delay_partials(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                           trigger: str | None = "available-now", timeout: float | None = None):
    """Per batch: sum and count of arrival delay per airline, saved under the batch id."""
    return per_batch_job(spark, messages, lambda batch: metrics.delay_totals(message_flights(batch)),
                         target, checkpoint, "airline_delay_partials", trigger, timeout)


def airport_count_partials(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                           trigger: str | None = "available-now", timeout: float | None = None):
    """Per batch: departures plus arrivals per airport, saved under the batch id."""
    return per_batch_job(spark, messages, lambda batch: metrics.airport_traffic(message_flights(batch)),
                         target, checkpoint, "airport_count_partials", trigger, timeout)


def status_counts_to_topic(spark: SparkSession, lines: DataFrame, send, checkpoint: str,
                           trigger: str | None = "10 seconds", timeout: float | None = None):
    """Count each batch's lines by their third field and send one message for every status.

    ``send(messages, batch_id)`` publishes rows of ``key`` and ``value``. The value is
    a JSON array such as ``["F",4933]``. The key is the batch id: a batch that is
    replayed after a failure sends the same keys and values again, which tells
    readers that they are repeats. Each batch's counts are printed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = warmups.status_counts(batch)
        to_console(counts)
        send(counts.select(F.lit(str(batch_id)).alias("key"), warmups.json_pair("status", "n").alias("value")), batch_id)

    return run_stream(spark, lines.writeStream.foreachBatch(_each_batch(handle)), checkpoint, "status_counts_to_topic",
                      trigger, timeout)


# --- trips ----------------------------------------------------------------------------

_LEG_KEYS = ["kind", "flight_date", "origin", "dest"]
_LEG_ORDER = ["delay", "carrier", "flight_num", "dep_time", "dep_delay", "arr_delay"]


def running_best_legs(messages: DataFrame, cutoff: int = trips.NOON) -> DataFrame:
    """The least delayed morning and afternoon legs per (date, origin, destination) so far.

    Every leg stays in state, since files and messages may arrive long after
    later dates.
    """
    flights = message_flights(messages).where(
        F.col("dep_time").isNotNull() & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    kind = F.when(F.col("dep_time") < cutoff, F.lit("first")).when(F.col("dep_time") > cutoff, F.lit("second"))
    legs = flights.select(kind.alias("kind"), "flight_date", "origin", "dest", "carrier", "flight_num",
                          "dep_time", "dep_delay", "arr_delay",
                          (F.col("dep_delay") + F.col("arr_delay")).alias("delay")).where(F.col("kind").isNotNull())
    best = legs.groupBy(*_LEG_KEYS).agg(F.min(F.struct(*_LEG_ORDER)).alias("b"))
    return best.select(*_LEG_KEYS, *[F.col(f"b.{c}").alias(c) for c in _LEG_ORDER])


def _month(date_col):
    return F.date_format(date_col, "yyyy-MM")


def legs_table(spark: SparkSession, root: str) -> PartedTable:
    """The trip job's own store of the least delayed legs, replaced by month of ``flight_date``."""
    return PartedTable(spark, root, T.StructType.fromDDL(
        "kind string, flight_date date, origin string, dest string, delay double, carrier string, flight_num int, "
        "dep_time int, dep_delay double, arr_delay double, month string"), "month")


def refresh_trips(changed: DataFrame, legs: PartedTable, table: PartedTable) -> None:
    """Fold changed legs into the legs table and recompute the trips of every affected date.

    Only the touched months and dates are read and rewritten. Both are few, so
    they are named in the filters and prune the scans. Each table changes in one
    step: after a crash at any point, the replayed batch folds the same legs in
    again, to the same result, and writes the same trips. A route whose final
    airport changed leaves no stale row. A batch without usable legs changes
    nothing.
    """
    depdate = F.when(F.col("kind") == "first", F.col("flight_date")).otherwise(
        F.date_sub("flight_date", trips.GAP_DAYS))
    changed = changed.withColumn("month", _month(F.col("flight_date")))
    touched = changed.select("month", depdate.alias("depdate")).distinct().collect()
    if not touched:
        return
    months = sorted({r["month"] for r in touched})
    depdates = sorted({r["depdate"] for r in touched})

    keys, best = ["month", *_LEG_KEYS], F.struct(*_LEG_ORDER).alias("best")
    both = legs.read(months).select(*keys, best).unionByName(changed.select(*keys, best))
    legs.replace(both.groupBy(*keys).agg(F.min("best").alias("best")).select(*keys, "best.*"), months)

    days = sorted({d + timedelta(days=k) for d in depdates for k in (0, trips.GAP_DAYS)})
    flights = legs.read({f"{d:%Y-%m}" for d in days}).where(F.col("flight_date").isin(days))
    texts = [d.isoformat() for d in depdates]
    table.replace(trips.best_trips(flights).where(F.col("depdate").isin(texts)), texts)


def best_trip_table(spark: SparkSession, messages: DataFrame, target: str, checkpoint: str,
                    trigger: str | None = "available-now", timeout: float | None = None,
                    upkeep_every: int = 20, keep_seconds: float = 3600) -> DataFrame:
    """Keep the best trip per (route, depdate) current as flights arrive, matching legs across batches.

    Every ``upkeep_every`` batches, small writes are merged and what was replaced
    more than ``keep_seconds`` ago is removed, so the number of folders stays
    bounded however long the job runs.
    """
    legs, table = legs_table(spark, f"{target}/legs"), trip_table(spark, f"{target}/trips")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_trips(batch, legs, table)
        if (batch_id + 1) % upkeep_every == 0:
            legs.upkeep(keep_seconds), table.upkeep(keep_seconds)

    writer = running_best_legs(messages).writeStream.outputMode("update").foreachBatch(_each_batch(refresh))
    run_stream(spark, writer, checkpoint, "best_trip_table", trigger, timeout)
    return table.read()


# --- landing folder -----------------------------------------------------------------

def ingest_landing_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: str | None = "available-now",
                          timeout: float | None = None, date_layouts=("yyyy-M-d",), pattern: str = "*.csv"):
    """Ingest CSV files as they land in ``folder``, each file exactly once.

    The file source records the files it took in the checkpoint, so a
    restart neither reloads nor skips a file. Each micro-batch numbers its
    lines per file, classifies them, and appends flights and quarantine
    under its batch id (see :mod:`flightlens.sinks.landed`); a replayed
    batch overwrites its own partitions.
    """
    prefix = qualified_uri(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = count_blocks(batch)
        try:
            classified = classify_lines(number_lines(batch, prefix, blocks), date_layouts=date_layouts)
            landed.append_landed_batch(landed.landed_rows(classified, ("file_name", "line_no")), root, batch_id)
        finally:
            blocks.unpersist()

    stream = landing_stream(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)
    return run_stream(spark, stream.writeStream.foreachBatch(handle), checkpoint, "ingest_landing_stream",
                      trigger, timeout)


# --- topic ingestion -------------------------------------------------------------------

def ingest_topic_stream(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str,
                        trigger: str | None = "available-now", timeout: float | None = None,
                        date_layouts=("yyyy-M-d",)):
    """Decode the topic into typed flights and a quarantine as messages arrive.

    Offsets are committed in the checkpoint with each batch, so a restart
    resumes after the last committed batch. Each batch appends its flights
    (with partition, offset and record number) and its invalid records
    under its batch id; a replayed batch overwrites its own partitions.
    """
    keep = ("partition", "offset", "record_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(message_records(batch), text_col="line", strip_cr=False,
                                    date_layouts=date_layouts)
        landed.append_landed_batch(landed.landed_rows(classified, keep, text_col="line"), root, batch_id)

    return run_stream(spark, messages.writeStream.foreachBatch(handle), checkpoint, "ingest_topic_stream",
                      trigger, timeout)
