"""The command line finds jobs by name."""

from __future__ import annotations

import pytest

from flightlens.__main__ import find_job
from flightlens.plans import flight_metrics, stream_jobs


def test_find_job_by_name():
    assert find_job("top_airports") is flight_metrics.top_airports
    assert find_job("stream_best_trip_table") is stream_jobs.stream_best_trip_table


def test_unknown_or_imported_names_are_refused():
    for name in ("no_such_job", "ontime", "read_table"):
        with pytest.raises(SystemExit):
            find_job(name)
