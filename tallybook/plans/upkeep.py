"""Standalone mart maintenance tasks that run outside the nightly job."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import literal, to_aliased_columns
from tallybook.operators.merge import compact
from tallybook.operators.profile import aggregate_to_rows
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.audit import finalize_run, get_optimizer_statistics
from tallybook.plans.marts import (
    HAS_DETAIL,
    Marts,
    seed_from_history,
    is_detail_expired,
    purge_expired,
    replace_days,
    replace_months,
    roll_up_detail,
)
from tallybook.plans.nightly import require_no_interrupted_run
from tallybook.plans.scope import ChannelDays, listed, find_affected_periods
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART, MEASURES, MONTHLY_MART
from tallybook.sources.warehouse import Table, Warehouse


def _open_idle_marts(spark: SparkSession, warehouse: Warehouse | None) -> Marts:
    marts = Marts.open(warehouse or Warehouse.trial(spark))
    require_no_interrupted_run(marts)
    return marts


def purge_refreshed_days(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Delete the channel-days due for reload from the daily mart, and return the remaining rows."""
    inputs = Inputs(spark, source)
    marts = _open_idle_marts(spark, warehouse)
    seed_from_history(inputs, marts.daily)
    replace_days([marts.daily], ChannelDays.refreshed(inputs.legs(), run))
    return marts.daily.read().selectExpr(*DAILY_MART)


def stale_detail_days(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save the legacy mart's days that are overdue for a roll-up, with their detail and total row counts."""
    overdue_rows = (
        Inputs(spark, source).table("daily_mart").filter(is_detail_expired(run))
    )
    agg_exprs = {"detail_rows": f"count_if({HAS_DETAIL})", "day_rows": "count(*)"}
    daily_counts = overdue_rows.groupBy("settled_day_local").agg(
        *to_aliased_columns(agg_exprs)
    )
    return (warehouse or Warehouse.trial(spark)).save(
        "stale_detail_days", daily_counts.filter("detail_rows > 0")
    )


def daily_detail_rollup(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace the daily mart's expired selection-level rows with their aggregates, and return the mart.

    A non-empty recent mart is updated too, because later runs could no longer detect that these days were stale.
    """
    marts = _open_idle_marts(spark, warehouse)
    seed_from_history(Inputs(spark, source), marts.daily)
    roll_up_detail(
        marts.daily, run, marts.recent if marts.recent.partitions() else None
    )
    return marts.daily.read().selectExpr(*DAILY_MART)


def recent_retention_swap(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Roll up both day-level marts, then purge the recent mart's expired rows and return that mart."""
    marts = _open_idle_marts(spark, warehouse)
    seed_from_history(Inputs(spark, source), marts.daily, marts.recent)
    roll_up_detail(marts.daily, run, marts.recent)
    purge_expired(marts.recent, run)
    return marts.recent.read().selectExpr(*DAILY_MART)


def refresh_monthly(
    monthly_mart: Table,
    daily_rows: DataFrame,
    legs: DataFrame,
    run: RunParams = CUTOVER_RUN,
) -> DataFrame:
    """Recompute the months affected by recently loaded ``legs`` from ``daily_rows``, and return the monthly mart."""
    replace_months(
        monthly_mart,
        daily_rows,
        listed(find_affected_periods(legs, run), "settled_month"),
    )
    return monthly_mart.read().selectExpr(*MONTHLY_MART)


def compact_marts(marts: Marts) -> DataFrame:
    """Compact and cluster the three marts; save and return each one's file counts before and after."""
    results = run_concurrently(
        marts.warehouse.spark, *[partial(compact, table) for table in marts.tables]
    )
    rows = [
        {"table_name": table.name, **asdict(result)}
        for table, result in zip(marts.tables, results)
    ]
    report = marts.warehouse.spark.createDataFrame(pa.Table.from_pylist(rows))
    return marts.warehouse.save("compaction_report", report)


def maintain_marts(marts: Marts) -> DataFrame:
    """Compact and cluster the three marts, then refresh the optimizer statistics and the audit.

    Returns the catalog statistics for every column, with each measure's ``total`` computed from the stored data.
    """
    require_no_interrupted_run(marts)
    compact_marts(marts)
    finalize_run(marts)

    def sum_measures(table: Table) -> DataFrame:
        agg_exprs = [
            {"column_name": literal(name), "total": f"double(sum({name}))"}
            for name in MEASURES
        ]
        return aggregate_to_rows(table.read(), agg_exprs).selectExpr(
            f"{literal(table.name)} AS mart", "*"
        )

    measure_totals = reduce(DataFrame.union, map(sum_measures, marts.tables))
    return get_optimizer_statistics(marts).join(
        measure_totals, ["mart", "column_name"], "left"
    )
