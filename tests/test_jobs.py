"""Tests comparing each SQL-expressible job with its DuckDB reference query on sample and edge-case data."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

import pytest

from tallybook.jobs import JOBS
from tests.awkward import generate_edge_case_rows
from tests.builders import write_tables
from tests.support import assert_matches_sql, sample_data_path

APPROXIMATE_JOB_NAMES = {
    "mart_statistics",
    "approx_active_bettors",
    "approx_stake_quantiles",
    "approx_heavy_keys",
}
EXACT_JOBS = [
    job
    for job in JOBS
    if job.__name__ not in APPROXIMATE_JOB_NAMES and ".models." not in job.__module__
]
READ_ONLY_JOBS = [
    job
    for job in EXACT_JOBS
    if "warehouse" not in inspect.signature(job).parameters
    and not job.__module__.endswith(("drill", "replay"))
]


def get_reference_sql(job: Callable) -> str:
    package = job.__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job.__name__.upper())


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job):
    source = sample_data_path("sf0.001")
    assert_matches_sql(job(spark, source), source, get_reference_sql(job))


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=2)
    )


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_report_matches_reference_sql_on_edge_cases(spark, awkward_tables, job):
    assert_matches_sql(
        job(spark, awkward_tables), awkward_tables, get_reference_sql(job)
    )
