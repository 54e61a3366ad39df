"""Shared test helpers for local Spark sessions, DuckDB reference queries and row comparison."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallybook.session import build_session
from tallybook.sources.schemas import INPUT_SCHEMAS
from tallybook.sources.warehouse import Table, Warehouse


def local_session(scratch_dir: Path, cores: int = 8, **settings: str) -> SparkSession:
    """Build a local session that writes to ``scratch_dir``, using a time zone with DST to expose time zone bugs."""
    spark = build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            **settings,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    return spark


def sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Only floats are compared with a tolerance."""

    def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
        row_tuples = (
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        )
        return sorted(row_tuples, key=_sort_key)

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (1, 0) if isinstance(value, float) else (0, 0) if value is None else (1, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def data_files(table: Table) -> dict[str, set[str]]:
    """Return the names of a partitioned table's Parquet files on disk, keyed by partition value."""
    partition_dirs = [
        path for path in to_local_path(table.location).iterdir() if "=" in path.name
    ]
    return {
        path.name.partition("=")[2]: {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job that reads one of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def count_scanned_rows(df: DataFrame, table: str) -> int:
    """Execute ``df`` and count the rows scanned from a table's files. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    table_scans = [
        scan
        for scan in scans
        if "FileScan" in str(scan)
        and table in str(scan.relation().location().rootPaths())
    ]
    assert table_scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


def list_partition_files(table: Table, *partitions: str) -> list[Path]:
    return [
        path
        for part in partitions
        for path in to_local_path(table.location).glob(f"*={part}/*.parquet")
    ]


def to_local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def get_table_names(warehouse: Warehouse) -> set[str]:
    return {
        row.tableName
        for row in warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    }


def reopen_with_empty_catalog(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location under a new database with no registered tables."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.location
    )
