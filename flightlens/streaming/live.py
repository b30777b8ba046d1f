"""Starting the running jobs on a live Kafka topic from the command line."""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import functions as F

from flightlens.session import build_session
from flightlens.sinks import topic
from flightlens.sources.topic import read_topic
from flightlens.streaming import jobs

#: Running means: their keys, measure and the names of the served keys.
MEANS = {
    "airport_carrier_delay": (["origin", "carrier"], "dep_delay", ["airport", "carrier"]),
    "route_departure_delay": (["origin", "dest"], "dep_delay", ["airport", "destination"]),
    "route_arrival_delay": (["origin", "dest"], "arr_delay", ["origin", "destination"]),
}
#: Jobs of ``(spark, messages, target, checkpoint, trigger=, timeout=)``.
TABLES = {
    "airport_traffic": jobs.airport_traffic_table,
    "busiest_airports": jobs.busiest_airports,
    "weekday_delay_ranking": jobs.weekday_delay_ranking,
    "best_trips": jobs.best_trip_table,
    "airline_delay_partials": jobs.airline_delay_partials,
}
#: All running means as items of one key-value store, and order statuses counted per batch into another topic.
STORE, STATUSES = "delays_to_store", "status_counts"


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlens live", description=__doc__)
    parser.add_argument("job", choices=[*TABLES, *MEANS, STORE, STATUSES])
    parser.add_argument("--servers", required=True, help="the brokers, as host:port,...")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--starting", default="earliest",
                        help="where a job without a checkpoint begins: earliest, latest, or offsets as JSON")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="a setting of the connection, such as kafka.security.protocol=SSL; may be repeated")
    parser.add_argument("--checkpoint", required=True, help="a folder of this job alone on shared storage")
    parser.add_argument("--target", help=f"folder of the served table, or the topic that {STATUSES} writes to")
    parser.add_argument("--store", metavar="MODULE:FUNCTION", help=f"makes a store client, for {STORE}")
    parser.add_argument("--trigger", help="interval between batches; 10 seconds for statuses, else 1 second")
    parser.add_argument("--timeout", type=float, help="seconds after which the job stops; it can go on later")
    return parser


def main(argv: list[str]) -> None:
    parser = arguments()
    args = parser.parse_args(argv)
    if not (args.store if args.job == STORE else args.target):
        parser.error("--store is needed" if args.job == STORE else "--target is needed")
    options = dict(x.partition("=")[::2] for x in args.option)

    spark = build_session()
    messages = read_topic(spark, args.servers, args.topic, args.starting, options)
    how = {"trigger": args.trigger or ("10 seconds" if args.job == STATUSES else "1 second"), "timeout": args.timeout}
    if args.job in TABLES:
        TABLES[args.job](spark, messages, args.target, args.checkpoint, **how)
    elif args.job == STATUSES:
        lines = messages.select(F.col("value").cast("string").alias("value"))
        jobs.status_counts_to_topic(
            spark, lines, lambda counts, batch_id: topic.publish(counts, args.servers, args.target, options),
            args.checkpoint, **how)
    elif args.job == STORE:
        module, _, name = args.store.partition(":")
        jobs.delays_to_store(spark, messages, getattr(importlib.import_module(module), name), args.checkpoint, **how)
    else:
        jobs.mean_delay_table(spark, messages, args.target, args.checkpoint, *MEANS[args.job], job=args.job, **how)
