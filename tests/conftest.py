from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tallybook.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.trial(spark)


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes input tables from row lists and returns their directory. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)
