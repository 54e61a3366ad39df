"""Reconcile the recent and monthly marts against the daily mart, and rebuild mismatched months."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.classify import rules
from tallybook.functions.expressions import is_in, is_true, literal
from tallybook.operators.compare import DIFFERS, MATCH, TotalsMismatchError, reconcile
from tallybook.operators.merge import initialize_if_empty, resume_rewrite, replace_where
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.audit import finalize_run
from tallybook.plans.marts import (
    Marts,
    seed_from_history,
    find_partitions_for_months,
    is_expired,
    replace_months,
)
from tallybook.plans.nightly import require_no_interrupted_run, run_nightly
from tallybook.plans.scope import listed
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Table, Warehouse

IS_MISMATCH = f"verdict <> {literal(MATCH)}"
IS_EQUAL = "old_gross_handle <=> new_gross_handle AND old_finance_revenue <=> new_finance_revenue"
VERDICT = rules(
    {
        "new_rows IS NULL": "daily_only",
        "old_rows IS NULL": "mart_only",
        IS_EQUAL: MATCH,
    },
    DIFFERS,
)


def compare_marts(
    marts: Marts, run: RunParams, months: Collection[datetime] | None = None
) -> DataFrame:
    """Compare stakes and revenue per channel and month between ``daily`` and each mart derived from it.

    ``recent`` is compared within its retention window only. If ``months`` is given, only their partitions are read.
    """

    def read_months(table: Table) -> DataFrame:
        if months is None:
            return table.read().filter("settled_month IS NOT NULL")
        return table.read(find_partitions_for_months(table, months)).filter(
            is_in("settled_month", months)
        )

    def reconcile_with_daily(mart: Table, predicate: str) -> DataFrame:
        filtered_marts = [
            read_months(table).filter(predicate) for table in (marts.daily, mart)
        ]
        return reconcile(
            *filtered_marts,
            ["channel", "settled_month"],
            ["gross_handle", "finance_revenue"],
        ).selectExpr(
            f"{literal(mart.name)} AS mart",
            "channel",
            "settled_month",
            "double(old_gross_handle) AS daily_handle",
            "double(new_gross_handle) AS mart_handle",
            "double(old_finance_revenue) AS daily_revenue",
            "double(new_finance_revenue) AS mart_revenue",
            f"{VERDICT} AS verdict",
        )

    return reconcile_with_daily(marts.monthly, "true").union(
        reconcile_with_daily(marts.recent, f"NOT {is_expired(run)}")
    )


def tie_out(marts: Marts, run: RunParams = CUTOVER_RUN) -> DataFrame:
    """Reconcile the stored marts, rebuild mismatched months from ``daily``, and return the pre-repair results.

    Mismatches are saved to ``tie_out_mismatches``. They occur in normal operation: a refreshed day may contain legs
    from a month with no recently loaded legs, and the nightly run does not refresh that month.
    """
    require_no_interrupted_run(marts)
    for table in marts.tables:
        resume_rewrite(table)
    reconciliation = marts.warehouse.save("tie_out", compare_marts(marts, run))
    mismatches = marts.warehouse.save(
        "tie_out_mismatches", reconciliation.filter(IS_MISMATCH)
    )
    stale_monthly_months = listed(
        mismatches.filter(f"mart = {literal(marts.monthly.name)}"), "settled_month"
    )
    stale_recent_months = listed(
        mismatches.filter(f"mart = {literal(marts.recent.name)}"), "settled_month"
    )
    if stale_monthly_months:
        replace_months(
            marts.monthly,
            marts.daily.read(
                find_partitions_for_months(marts.daily, stale_monthly_months)
            ),
            stale_monthly_months,
        )
    if stale_recent_months:
        month_filter = is_in("settled_month", stale_recent_months)
        daily_partitions = find_partitions_for_months(marts.daily, stale_recent_months)
        unexpired_rows = marts.daily.read(daily_partitions).filter(
            f"{month_filter} AND NOT {is_true(is_expired(run))}"
        )
        replace_where(
            marts.recent,
            month_filter,
            unexpired_rows,
            daily_partitions
            | find_partitions_for_months(marts.recent, stale_recent_months),
        )
    if stale_monthly_months or stale_recent_months:
        if (
            remaining_mismatch := compare_marts(
                marts, run, stale_monthly_months | stale_recent_months
            )
            .filter(IS_MISMATCH)
            .first()
        ):
            raise TotalsMismatchError(
                f"A rebuilt month still differs from the daily mart: {remaining_mismatch.asDict()}"
            )
        finalize_run(marts)
    return reconciliation


def mart_tie_out(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the nightly job, then reconcile the recent and monthly marts against the daily mart and repair them.

    Empty marts, including the monthly mart, are first seeded from the legacy history.
    """
    inputs = Inputs(spark, source)
    marts = Marts.open(warehouse or Warehouse.trial(spark))
    seed_from_history(inputs, marts.daily, marts.recent)
    initialize_if_empty(
        marts.monthly, lambda: replace_months(marts.monthly, inputs.table("daily_mart"))
    )
    run_nightly(inputs, marts, run)
    return tie_out(marts, run)
