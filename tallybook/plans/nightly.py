"""The nightly run: rebuild the days affected by recent loads and publish the three marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, time, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import literal, to_aliased_columns
from tallybook.functions.measures import totals
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.audit import finalize_run
from tallybook.plans.ledger import get_or_create_ledger, record_run
from tallybook.plans.marts import (
    Marts,
    seed_from_history,
    find_partitions_for_months,
    purge_expired,
    replace_days,
    replace_months,
    roll_up_detail,
)
from tallybook.plans.scope import (
    ChannelDays,
    listed,
    prune_to_recent_loads,
    find_affected_periods,
)
from tallybook.plans.staging import validate_sources, stage
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse
from tallybook.sources.work import WorkArea

JOB = "nightly"
STARTS_AT_UTC = time(9)

FIX_PERIODS = "fix_periods"
STAGE_CHANNELS = "stage_channels"
REPLACE_DAYS = "replace_days"
ROLL_UP_DETAIL = "roll_up_detail"
PURGE_EXPIRED = "purge_expired"
REPLACE_MONTHS = "replace_months"


def run_nightly(
    inputs: Inputs,
    marts: Marts,
    run: RunParams,
    on_step: Callable[[str], None] | None = None,
) -> None:
    """Refresh the marts. After a failure, call it again to resume from the checkpointed periods and staged rows.

    If the interrupted run had different parameters, such as yesterday's date, that run is completed first.
    ``on_step`` is called with the name of each step as it starts.
    """
    validate_sources(inputs)
    work_area = WorkArea(marts.warehouse, JOB, on_step)
    if (
        work_area.is_done(FIX_PERIODS)
        and (interrupted_run := RunParams.from_dict(work_area.note(FIX_PERIODS))) != run
    ):
        _refresh(inputs, marts, interrupted_run, work_area)
    _refresh(inputs, marts, run, work_area)
    finalize_run(marts)


def require_no_interrupted_run(marts: Marts) -> None:
    """Raise if a nightly run is unfinished, since resuming it would overwrite changes to the marts with its staged rows."""
    if WorkArea(marts.warehouse, JOB).is_done(FIX_PERIODS):
        raise RuntimeError(
            f"A nightly run on {marts.warehouse.database} is unfinished. Run it again first."
        )


def _refresh(inputs: Inputs, marts: Marts, run: RunParams, work_area: WorkArea) -> None:
    recent_inputs = prune_to_recent_loads(inputs, run)
    periods = work_area.keep(
        FIX_PERIODS,
        lambda: find_affected_periods(recent_inputs.legs(), run),
        note=run.to_dict(),
    )
    channel_days = ChannelDays.of(periods)
    months = listed(periods, "settled_month")
    staged = work_area.keep(
        STAGE_CHANNELS, lambda: stage(inputs, run, channel_days.contains())
    )

    work_area.once(
        REPLACE_DAYS,
        lambda: replace_days([marts.daily, marts.recent], channel_days, staged),
    )
    # Keep undated rows for idempotency: a rerun has nothing to roll up and leaves the staged rows in the recent mart.
    work_area.once(
        ROLL_UP_DETAIL,
        lambda: roll_up_detail(marts.daily, run, marts.recent, keep_undated=True),
    )

    def refresh_months() -> None:
        replace_months(
            marts.monthly,
            marts.daily.read(find_partitions_for_months(marts.daily, months)),
            months,
        )

    run_concurrently(
        inputs.spark,
        partial(
            work_area.once, PURGE_EXPIRED, lambda: purge_expired(marts.recent, run)
        ),
        partial(work_area.once, REPLACE_MONTHS, refresh_months),
    )

    table_names = [table.name for table in marts.tables]
    record_run(
        get_or_create_ledger(marts.warehouse),
        marts.warehouse.database,
        table_names,
        run.run_type,
        datetime.now(timezone.utc),
    )
    work_area.clear()


def published_totals(marts: Marts, count_events: bool = False) -> DataFrame:
    """Return the published handle and revenue totals per mart, channel and period.

    If ``count_events`` is set, add ``event_count``, the number of distinct events in rows that still have detail.
    """
    measure_aggs = totals("gross_handle", "finance_revenue")
    daily_columns = ("settled_day AS period", "event_id")
    monthly_columns = ("settled_month AS period", "string(NULL) AS event_id")
    mart_dfs = [
        table.read().selectExpr(
            f"{literal(table.name)} AS mart", "channel", *columns, *measure_aggs
        )
        for table, columns in zip(
            marts.tables, (daily_columns, daily_columns, monthly_columns)
        )
    ]
    combined = reduce(DataFrame.unionByName, mart_dfs).filter("period IS NOT NULL")
    event_aggs = {"event_count": "count(DISTINCT event_id)"} if count_events else {}
    return combined.groupBy("mart", "channel", "period").agg(
        *to_aliased_columns({**measure_aggs, **event_aggs})
    )


def daily_refresh_run(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the nightly refresh and return the published totals. Empty day-level marts are first seeded from history."""
    inputs = Inputs(spark, source)
    marts = Marts.open(warehouse or Warehouse.trial(spark))
    seed_from_history(inputs, marts.daily, marts.recent)
    run_nightly(inputs, marts, run)
    return published_totals(marts)


def daily_refresh_next_day(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
    catch_up_days: int = 14,
) -> DataFrame:
    """Run a catch-up refresh for the previous night using the legs loaded by then, followed by the current refresh.

    Returns the published totals after each run.
    """
    inputs = Inputs(spark, source)
    marts = Marts.open(warehouse or Warehouse.trial(spark))
    seed_from_history(inputs, marts.daily, marts.recent)
    catch_up_run = replace(run, as_of=run.days_ago(1), lookback_days=catch_up_days)
    catch_up_inputs = inputs.loaded(
        before=datetime.combine(catch_up_run.as_of, STARTS_AT_UTC)
    )
    snapshots = []
    for run_inputs, run_params in ((catch_up_inputs, catch_up_run), (inputs, run)):
        run_nightly(run_inputs, marts, run_params)
        run_totals = published_totals(marts, count_events=True).selectExpr(
            f"{literal(run_params.as_of)} AS run_date", "*"
        )
        snapshots.append(
            marts.warehouse.save(f"published_{run_params.as_of:%Y%m%d}", run_totals)
        )
    return reduce(DataFrame.union, snapshots)
