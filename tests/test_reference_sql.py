"""Every job with reference SQL gives the same rows as that SQL run in DuckDB.

The jobs and their ``<NAME>_SQL`` constants live side by side in the plan
modules; this test pairs them by name.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same, duckdb_over

MODULES = [
    "flightlens.plans.flight_metrics",
    "flightlens.plans.flight_trips",
    "flightlens.plans.landing_jobs",
    "flightlens.plans.nightly_jobs",
    "flightlens.plans.serving_jobs",
    "flightlens.plans.stream_jobs",
]


def _pairs():
    found = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(vars(module)):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(module, attr[: -len("_SQL")].lower(), None)
            if job is not None and job.__module__ == module_name:
                found.append(pytest.param(job, getattr(module, attr), id=job.__name__))
    return found


PAIRS = _pairs()


def test_every_plan_has_pairs():
    assert len(PAIRS) >= 50


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small_tables(spark, small_dir, small_con, job, sql):
    assert_same(job(spark, small_dir), small_con, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd_tables(spark, odd_dir, odd_con, job, sql):
    assert_same(job(spark, odd_dir), odd_con, sql)
