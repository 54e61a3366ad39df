"""Tests that repartitioning wide rows respects per-task row limits without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.channels import CANADA
from tallybook.operators import layout, merge
from tallybook.params import CUTOVER_RUN
from tallybook.plans.marts import aggregate_monthly, roll_up_detail_columns
from tallybook.plans.staging import ALL_DAYS, stage
from tallybook.session import SMALL_SCANS, small_scans
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART
from tallybook.sources.warehouse import Table
from tests.builders import make_df, leg, mart_row
from tests.support import assert_same_rows, data_files

ROWS_PER_TASK = 40


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(layout, "SUMMED_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture each DataFrame passed to ``Table.overwrite_partitions``, with its partitioning intact."""
    captured_dfs = []
    original_overwrite = Table.overwrite_partitions

    def capture_overwrite(table: Table, df: DataFrame) -> None:
        captured_dfs.append(df)
        original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite_partitions", capture_overwrite)
    return captured_dfs


@pytest.fixture
def numbers(warehouse) -> Table:
    return warehouse.table("numbers", "day", ["id"]).create(
        {"id": "bigint", "day": "bigint"}
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "sizes",
    [{}, {None: 3}, {7: 200}, {None: 90, 1: 30, 2: 30, 3: 5, 5: 400, 8: 1, 13: 40}],
)
def test_repartition_by_period_splits_only_large_periods(spark, sizes):
    rows = [(day, number) for day, size in sizes.items() for number in range(size)]
    df = layout.repartition_by_period(
        make_df(spark, {"day": "int", "number": "int"}, rows),
        "day",
        sizes,
        ["number"],
        ROWS_PER_TASK,
    )
    assert_same_rows(df.drop(layout.TASK), rows)
    task_counts_df = df.groupBy("day").agg(F.count_distinct(layout.TASK))
    assert dict(task_counts_df.collect()) == {
        day: -(-size // ROWS_PER_TASK) for day, size in sizes.items()
    }


def test_staging_splits_skewed_day_and_merges_case_variants(spark, tables, small_tasks):
    case_variants = "hawks at gulls", "HAWKS AT GULLS"
    legs = [
        leg(bet_id, selection_id=bet_id // 2, event_name=case_variants[bet_id % 2])
        for bet_id in range(400)
    ]
    staged_df = stage(
        Inputs(spark, tables(legs_canada=legs)), CUTOVER_RUN, ALL_DAYS, [CANADA]
    )
    expected = [("Hawks at Gulls", str(selection), 20) for selection in range(200)]
    assert_same_rows(
        staged_df.select("event_name", "selection_id", "gross_handle"), expected
    )
    assert get_max_partition_size(staged_df) <= ROWS_PER_TASK


def test_publish_skips_shuffle_when_already_partitioned_by_day(
    spark, numbers, written, capsys
):
    df = spark.range(9000, numPartitions=3).selectExpr("id", "id div 3000 AS day")
    merge.publish(numbers, df)
    written[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(numbers.read(), df)


def test_publish_writes_one_file_per_partition_for_scattered_and_small_days(
    spark, numbers
):
    day_expr = "CASE WHEN id % 4 = 0 THEN 7 WHEN id % 1000 = 1 THEN NULL ELSE id div 3000 END AS day"
    df = spark.range(9000, numPartitions=3).selectExpr("id", day_expr)
    merge.publish(numbers, df)
    assert [len(files) for files in data_files(numbers).values()] == [1] * 5
    assert_same_rows(numbers.read(), df)


def test_small_scans_restores_config_after_exception(spark):
    original_conf = {key: spark.conf.get(key) for key in SMALL_SCANS}
    with pytest.raises(InterruptedError), small_scans(spark):
        assert {key: spark.conf.get(key) for key in SMALL_SCANS} == SMALL_SCANS
        raise InterruptedError
    assert (
        {key: spark.conf.get(key) for key in SMALL_SCANS}
        == original_conf
        != SMALL_SCANS
    )


def test_monthly_aggregation_splits_skewed_month_across_tasks(spark, small_tasks):
    rows = [
        mart_row(day, shop_name=str(shop))
        for shop in range(200)
        for day in ("2025-10-01", "2025-10-02", None)
    ]
    monthly_df = aggregate_monthly(make_df(spark, DAILY_MART, rows))
    assert_same_rows(
        monthly_df.select("shop_name", "gross_handle"),
        [(str(shop), 2) for shop in range(200)],
    )
    assert get_max_partition_size(monthly_df) <= ROWS_PER_TASK


def test_rollup_splits_skewed_day_across_tasks(spark, small_tasks):
    rows = [
        mart_row("2025-10-01", shop_name=str(shop), event_id=event)
        for shop in range(200)
        for event in "12"
    ]
    totals_df = roll_up_detail_columns(make_df(spark, DAILY_MART, rows))
    expected = [(str(shop), None, 2) for shop in range(200)]
    assert_same_rows(
        totals_df.select("shop_name", "event_id", "gross_handle"), expected
    )
    assert get_max_partition_size(totals_df) <= ROWS_PER_TASK


def test_publish_respects_sorted_rows_per_task_limit(
    spark, numbers, written, monkeypatch
):
    monkeypatch.setattr(merge, "SORTED_ROWS_PER_TASK", ROWS_PER_TASK)
    df = spark.range(600).selectExpr("id", "id % 20 AS day")
    merge.publish(numbers, df)
    assert get_max_partition_size(written[0]) <= ROWS_PER_TASK
    assert_same_rows(numbers.read(), df)
