"""Run one job over a data folder and print its result, or a running job on a live topic.

    python -m flightlens top_airports /data/ontime-tables
    python -m flightlens best_trips /data/ontime-tables --rows 50
    python -m flightlens live airport_traffic --servers broker:9092 --topic flights \\
        --target s3a://bucket/traffic --checkpoint s3a://bucket/traffic-checkpoint

Jobs are the functions of ``(spark, data_dir)`` in :mod:`flightlens.plans`; the
running ones are listed in :mod:`flightlens.streaming.live`.
The session comes from ``spark-submit`` settings, with the package's
recommended settings filled in where unset.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from flightlens.session import build_session
from flightlens.streaming import live

PLAN_MODULES = ("flight_metrics", "flight_trips", "landing_jobs", "nightly_jobs", "serving_jobs", "stream_jobs")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"flightlens.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        live.main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=10)
    args = parser.parse_args(argv)
    spark = build_session()
    find_job(args.job)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
