"""The three published marts and their refresh steps."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallybook.functions.expressions import (
    Sql,
    is_in,
    any_of,
    literal,
    to_aliased_columns,
)
from tallybook.functions.measures import mart_totals
from tallybook.operators.layout import TASK, repartition_for_aggregation
from tallybook.operators.merge import (
    initialize_if_empty,
    resume_rewrite,
    publish,
    replace_where,
)
from tallybook.operators.summaries import PartitionSummaries
from tallybook.params import RunParams
from tallybook.plans.scope import ChannelDays, listed
from tallybook.session import small_scans, run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import (
    DAILY_MART,
    DETAIL_COLUMNS,
    DIMENSIONS,
    MONTHLY_DIMENSIONS,
    MONTHLY_MART,
)
from tallybook.sources.warehouse import Table, Warehouse
from tallybook.sources.work import WorkArea

# Dashboards filter by period first, then by these columns.
CLUSTER_BY = ("channel", "sport_group")

HAS_DETAIL = any_of(f"{name} IS NOT NULL" for name in DETAIL_COLUMNS)


@dataclass(frozen=True)
class Marts:
    """``daily`` holds the full history, ``recent`` the latest months, and ``monthly`` a rollup with fewer dimensions."""

    daily: Table
    recent: Table
    monthly: Table

    @classmethod
    def open(cls, warehouse: Warehouse) -> Marts:
        """Return the warehouse's marts, creating empty tables for any that don't exist."""
        return cls(
            daily=warehouse.table("daily", "settled_day_local", CLUSTER_BY).create(
                DAILY_MART
            ),
            recent=warehouse.table("recent", "settled_day_local", CLUSTER_BY).create(
                DAILY_MART
            ),
            monthly=warehouse.table("monthly", "settled_month", CLUSTER_BY).create(
                MONTHLY_MART
            ),
        )

    @property
    def warehouse(self) -> Warehouse:
        return self.daily.warehouse

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        return self.daily, self.recent, self.monthly


def seed_from_history(inputs: Inputs, *tables: Table) -> None:
    """Seed any empty day-level ``tables`` from the historical daily mart."""
    if not all(table.partitions() for table in tables):
        inputs.checked("daily_mart")

    def seed_table(table: Table) -> None:
        initialize_if_empty(table, lambda: publish(table, inputs.table("daily_mart")))

    with small_scans(inputs.spark):
        run_concurrently(
            inputs.spark, *[partial(seed_table, table) for table in tables]
        )


def replace_days(
    tables: Sequence[Table], scope: ChannelDays, updates: DataFrame | None = None
) -> None:
    """Overwrite the channel-days in ``scope`` with the materialized ``updates``. Those with no new rows end up empty."""
    spark = tables[0].spark
    with small_scans(spark):
        run_concurrently(
            spark,
            *[
                partial(replace_where, table, scope.contains(), updates, scope.days)
                for table in tables
            ],
        )


def is_detail_expired(run: RunParams) -> Sql:
    """Return a predicate for rows older than the retention window for selection-level detail."""
    return f"settled_day_local < {literal(run.detail_from)}"


def is_expired(run: RunParams) -> Sql:
    """Return a predicate for rows older than the recent mart's retention window; null if the settlement time is null."""
    return f"(settled_day < {literal(run.recent_from)})"


def find_stale_detail_days(daily: Table, run: RunParams) -> DataFrame:
    """Return the days that still contain expired detail, skipping partitions whose summaries show no detail."""
    candidate_partitions = PartitionSummaries(daily).candidates(
        f"{is_in('column_name', DETAIL_COLUMNS)} AND nulls < rows"
    )
    return (
        daily.read(candidate_partitions)
        .filter(f"{is_detail_expired(run)} AND {HAS_DETAIL}")
        .select("settled_day_local")
        .distinct()
    )


def find_partitions_for_months(
    mart: Table, months: Collection[datetime]
) -> set[str | None]:
    """Return the partitions that may contain rows for ``months``. A row's month can be far from its local date."""
    overlaps_months = any_of(
        f"{literal(month)} BETWEEN min_time AND max_time" for month in months
    )
    return PartitionSummaries(mart).candidates(
        f"column_name = 'settled_month' AND {overlaps_months}"
    )


def _aggregate_measures(
    daily: DataFrame, period: str, dimensions: Collection[str]
) -> DataFrame:
    return (
        repartition_for_aggregation(daily, period, dimensions)
        .groupBy(TASK, *dimensions)
        .agg(*to_aliased_columns(mart_totals()))
        .drop(TASK)
    )


def roll_up_detail_columns(daily: DataFrame) -> DataFrame:
    """Aggregate daily rows by the non-detail dimensions, keeping the five detail columns as typed nulls."""
    aggregated = _aggregate_measures(
        daily,
        "settled_day_local",
        [name for name in DIMENSIONS if name not in DETAIL_COLUMNS],
    )
    return aggregated.selectExpr(
        "*", *[f"CAST(NULL AS {DAILY_MART[name]}) AS {name}" for name in DETAIL_COLUMNS]
    )


def roll_up_detail(
    daily: Table,
    run: RunParams,
    recent: Table | None = None,
    keep_undated: bool = False,
) -> None:
    """Overwrite stale days with their rolled-up totals in ``daily`` and then, if given, in ``recent``.

    The stale days and their totals are checkpointed before either table changes, because they can't be identified once
    ``daily`` is rolled up. Otherwise, a retry would leave their detail in ``recent`` or double-count them.
    Totals with a null settlement time are written to ``recent`` only if ``keep_undated`` is set.
    """
    for table in filter(None, (daily, recent)):
        resume_rewrite(table)
    work_area = WorkArea(daily.warehouse, f"{daily.name}_rollup")
    stale_days = listed(
        work_area.keep("days", lambda: find_stale_detail_days(daily, run)),
        "settled_day_local",
    )
    if stale_days:
        totals = work_area.keep(
            "totals", lambda: roll_up_detail_columns(daily.read(stale_days))
        )
        with small_scans(daily.spark):
            publish(daily, totals, stale_days)
            if recent:
                publish(
                    recent,
                    totals.filter(f"coalesce(NOT {is_expired(run)}, {keep_undated})"),
                    stale_days,
                )
    work_area.clear()


def purge_expired(recent: Table, run: RunParams) -> None:
    """Delete expired rows. Partitions whose summaries show none are skipped, and fully expired partitions are dropped."""
    resume_rewrite(recent)
    candidate_partitions = PartitionSummaries(recent).candidates(
        f"column_name = 'settled_day' AND min_time < {literal(run.recent_from)}"
    )
    replace_where(recent, is_expired(run), partitions=candidate_partitions)


def aggregate_monthly(daily: DataFrame) -> DataFrame:
    """Aggregate daily rows by the monthly mart's 22 dimensions, excluding rows with a null month."""
    return _aggregate_measures(
        daily.filter("settled_month IS NOT NULL"), "settled_month", MONTHLY_DIMENSIONS
    )


def replace_months(
    monthly: Table, daily: DataFrame, months: Collection[datetime] | None = None
) -> None:
    """Recompute ``months`` (all by default) from the daily rows of all channels. Other months are not rewritten."""
    if months is not None:
        daily = daily.filter(is_in("settled_month", months))
    staging = monthly.warehouse.table(f"work_{monthly.name}_staging")
    totals = staging.replace(aggregate_monthly(daily))
    with small_scans(monthly.spark):
        publish(monthly, totals, monthly.partitions() if months is None else months)
    staging.drop()
