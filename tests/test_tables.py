"""Tests for table writes: selective partition overwrites, compaction and failure recovery."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallybook.operators import merge
from tallybook.operators.compare import TotalsMismatchError
from tallybook.plans.drill import FailingTable, SimulatedOutage
from tallybook.sources.warehouse import NULL_PARTITION, Table, Warehouse
from tallybook.sources.work import WorkArea
from tests.builders import make_df
from tests.support import (
    reopen_with_empty_catalog,
    assert_same_rows,
    data_files,
    list_partition_files,
    to_local_path,
    get_table_names,
    unreadable,
)

SALES_SCHEMA = {"channel": "string", "amount": "int", "day": "date"}
MON, TUE, WED, THU = [date(2025, 6, day) for day in (2, 3, 4, 5)]
ROWS = [
    ("a", 1, MON),
    ("b", 2, MON),
    (None, 3, MON),
    ("a", 4, TUE),
    ("b", 5, WED),
    ("b", 5, WED),
    ("a", 6, None),
]
REPLACE_PREDICATE = "channel = 'a' AND day <= DATE '2025-06-05'"
NEW_ROWS = [("a", 10, MON), ("a", 11, THU)]
EXPECTED_ROWS_AFTER_REPLACE = [
    ("b", 2, MON),
    (None, 3, MON),
    ("b", 5, WED),
    ("b", 5, WED),
    ("a", 6, None),
    *NEW_ROWS,
]


def create_sales_table(warehouse) -> Table:
    return warehouse.table("sales", "day", ["channel"]).create(SALES_SCHEMA)


@pytest.fixture
def sales(spark, warehouse) -> Table:
    table = create_sales_table(warehouse)
    merge.publish(table, make_df(spark, SALES_SCHEMA, ROWS))
    return table


def test_replace_where_rewrites_only_affected_partitions(spark, sales):
    files_before = data_files(sales)
    for _ in range(2):
        merge.replace_where(
            sales, REPLACE_PREDICATE, make_df(spark, SALES_SCHEMA, NEW_ROWS)
        )
        assert_same_rows(sales.read(), EXPECTED_ROWS_AFTER_REPLACE)
    files_after = data_files(sales)
    assert str(TUE) not in files_after
    assert (
        files_after[str(WED)] == files_before[str(WED)]
        and files_after[NULL_PARTITION] == files_before[NULL_PARTITION]
    )
    assert get_table_names(sales.warehouse) == {"sales"}


def test_delete_drops_emptied_null_partition(sales):
    merge.replace_where(sales, "amount > 5")
    assert_same_rows(sales.read(), ROWS[:-1])
    assert NULL_PARTITION not in data_files(sales)


def test_replace_where_rejects_rows_not_matching_predicate(spark, sales):
    with pytest.raises(ValueError, match="outside the scope"):
        merge.replace_where(
            sales, REPLACE_PREDICATE, make_df(spark, SALES_SCHEMA, [("b", 9, MON)])
        )
    assert_same_rows(sales.read(), ROWS)


@pytest.mark.parametrize(
    "new_session", [False, True], ids=["same session", "new session"]
)
def test_interrupted_overwrite_recovers_without_data_loss(spark, sales, new_session):
    failing_table = FailingTable.like(sales)
    failing_table.armed.set()
    with pytest.raises(SimulatedOutage):
        merge.replace_where(
            failing_table, REPLACE_PREDICATE, make_df(spark, SALES_SCHEMA, NEW_ROWS[:1])
        )
    assert str(MON) not in data_files(sales)

    table = (
        create_sales_table(reopen_with_empty_catalog(sales.warehouse))
        if new_session
        else sales
    )
    merge.replace_where(
        table, REPLACE_PREDICATE, make_df(spark, SALES_SCHEMA, NEW_ROWS)
    )
    assert_same_rows(table.read(), EXPECTED_ROWS_AFTER_REPLACE)

    reopened_table = create_sales_table(reopen_with_empty_catalog(sales.warehouse))
    merge.resume_rewrite(reopened_table)
    assert_same_rows(reopened_table.read(), EXPECTED_ROWS_AFTER_REPLACE)


def test_publish_rejects_full_overwrite_of_externally_created_table(spark, warehouse):
    table = warehouse.table("foreign", "day")
    make_df(spark, SALES_SCHEMA, ROWS).write.partitionBy("day").saveAsTable(
        table.identifier
    )
    with pytest.raises(ValueError, match="would empty"):
        merge.publish(table, make_df(spark, SALES_SCHEMA, NEW_ROWS))
    assert_same_rows(table.read(), ROWS)


def test_unrelated_directories_are_not_treated_as_tables(spark, tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "notes.txt").write_text("mine")
    warehouse = Warehouse(spark, "shared_folder", str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="LOCATION_ALREADY_EXISTS"):
        warehouse.save("sales", make_df(spark, SALES_SCHEMA, ROWS))
    with pytest.raises(ValueError, match="table name"):
        warehouse.table("../sales")
    assert (tmp_path / "sales" / "notes.txt").read_text() == "mine"


def test_save_overwrites_rows_and_schema(spark, warehouse):
    warehouse.save("report", make_df(spark, SALES_SCHEMA, ROWS))
    assert_same_rows(
        warehouse.save("report", make_df(spark, SALES_SCHEMA, NEW_ROWS)), NEW_ROWS
    )
    for target_warehouse in (warehouse, reopen_with_empty_catalog(warehouse)):
        saved_df = target_warehouse.save(
            "report", make_df(spark, {target_warehouse.database: "int"}, [(1,)])
        )
        assert saved_df.columns == [target_warehouse.database] and saved_df.count() == 1


def test_incomplete_initial_load_raises_on_retry_and_preserves_partial_data(
    spark, warehouse
):
    table = create_sales_table(warehouse)

    def load_table(fail: bool) -> None:
        merge.append(table, make_df(spark, SALES_SCHEMA, ROWS[:3]))
        if fail:
            raise SimulatedOutage()
        merge.append(table, make_df(spark, SALES_SCHEMA, ROWS[3:]))

    with pytest.raises(SimulatedOutage):
        merge.initialize_if_empty(table, lambda: load_table(fail=True))
    with pytest.raises(RuntimeError, match="didn't finish"):
        merge.initialize_if_empty(table, lambda: load_table(fail=False))
    assert_same_rows(table.read(), ROWS[:3])

    table.drop()
    merge.initialize_if_empty(
        table.create(SALES_SCHEMA), lambda: load_table(fail=False)
    )
    merge.initialize_if_empty(table, lambda: load_table(fail=True))
    assert_same_rows(table.read(), ROWS)


def test_compaction_merges_small_files_and_splits_skewed_partition(spark, sales):
    skewed_rows = [("b" if n % 10 == 0 else "a", 0, THU) for n in range(1000)]
    merge.append(
        sales,
        make_df(spark, SALES_SCHEMA, [("c", 7, MON), ("a", 8, MON), *skewed_rows]),
    )

    result = merge.compact(sales, rows_per_file=200)
    files_after = data_files(sales)
    assert_same_rows(sales.read(), [*ROWS, ("c", 7, MON), ("a", 8, MON), *skewed_rows])
    assert (result.partitions, result.files_before, result.files_after) == (5, 6, 9)
    assert (len(files_after[str(MON)]), len(files_after[str(THU)])) == (1, 5)
    for path in to_local_path(sales.location).glob("*/*.parquet"):
        channels = [
            name or "" for name in pq.ParquetFile(path).read()["channel"].to_pylist()
        ]
        assert channels == sorted(channels) and len(channels) <= 400

    assert merge.compact(sales, rows_per_file=200).partitions == 0
    assert data_files(sales) == files_after


def test_compaction_clusters_partitions_of_any_size_then_skips_unchanged_ones(
    spark, warehouse
):
    sales = create_sales_table(warehouse)

    def make_unsorted_df(day: date, rows_per_file: int, num_files: int):
        columns = (
            "string(id % 7) AS channel",
            "int(id) AS amount",
            f"DATE '{day}' AS day",
        )
        return spark.range(
            rows_per_file * num_files, numPartitions=num_files
        ).selectExpr(*columns)

    sales.append(make_unsorted_df(MON, 51_000, 6).union(make_unsorted_df(TUE, 1000, 1)))
    assert merge.compact(sales) == merge.Compaction(
        partitions=2, rows=307_000, files_before=7, files_after=2
    )
    for path in to_local_path(sales.location).glob("*/*.parquet"):
        channels = pq.ParquetFile(path).read()["channel"].to_pylist()
        assert channels == sorted(channels)

    sales.append(make_unsorted_df(TUE, 1, 1))
    with unreadable(list_partition_files(sales, str(MON))):
        assert merge.compact(
            create_sales_table(reopen_with_empty_catalog(warehouse))
        ) == merge.Compaction(1, 1001, 3, 2)


def test_compaction_keeps_original_files_if_rewrite_loses_rows(
    spark, sales, monkeypatch
):
    merge.append(sales, make_df(spark, SALES_SCHEMA, NEW_ROWS))
    files_before = data_files(sales)
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: original_replace(table, df.filter("amount > 1")),
    )
    with pytest.raises(TotalsMismatchError):
        merge.compact(sales)
    merge.resume_rewrite(sales)
    assert data_files(sales) == files_before


def test_work_area_persists_rows_metadata_and_progress_until_cleared(spark, warehouse):
    initial_area = WorkArea(warehouse, "job")
    initial_area.keep(
        "listed",
        lambda: make_df(spark, SALES_SCHEMA, NEW_ROWS),
        note={"why": "it's kept"},
    )
    initial_area.once("acted", lambda: None)

    resumed_area = WorkArea(reopen_with_empty_catalog(warehouse), "job")
    resumed_area.once("acted", lambda: pytest.fail("A completed step ran again."))
    assert_same_rows(
        resumed_area.keep("listed", lambda: make_df(spark, SALES_SCHEMA, ROWS)),
        NEW_ROWS,
    )
    assert (resumed_area.note("listed"), resumed_area.note("acted")) == (
        {"why": "it's kept"},
        None,
    )
    resumed_area.clear()

    cleared_area = WorkArea(reopen_with_empty_catalog(warehouse), "job")
    assert not cleared_area.is_done("acted")
    assert_same_rows(
        cleared_area.keep("listed", lambda: make_df(spark, SALES_SCHEMA, ROWS)), ROWS
    )
