"""Backfill the marts from the full leg history, at cutover or to rebuild a channel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CHANNELS, Channel
from tallybook.functions.expressions import is_in, to_aliased_columns
from tallybook.functions.measures import totals
from tallybook.operators.merge import replace_where
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.audit import finalize_run
from tallybook.plans.marts import Marts, is_expired, replace_months
from tallybook.plans.nightly import require_no_interrupted_run
from tallybook.plans.staging import ALL_DAYS, validate_sources, stage
from tallybook.session import small_scans, run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse
from tallybook.sources.work import WorkArea


def run_backfill(
    inputs: Inputs, marts: Marts, run: RunParams, channels: Sequence[Channel] = CHANNELS
) -> None:
    """Overwrite all mart rows for ``channels``, leaving other channels unchanged.

    Channels are staged sequentially, and a restart with the same parameters reuses those already staged. They are
    published together, so that each daily partition is written once rather than once per channel.
    """
    channels = list(dict.fromkeys(channels))
    require_no_interrupted_run(marts)
    validate_sources(inputs, channels)
    work_area = WorkArea(marts.warehouse, "backfill")
    if any(
        work_area.is_done(channel.key) and work_area.note(channel.key) != run.to_dict()
        for channel in CHANNELS
    ):
        work_area.clear()
    channel_dfs = [
        work_area.keep(
            channel.key,
            partial(stage, inputs, run, ALL_DAYS, [channel]),
            note=run.to_dict(),
        )
        for channel in channels
    ]

    staged_df = reduce(DataFrame.unionByName, channel_dfs)
    channel_filter = is_in("channel", [channel.name for channel in channels])
    with small_scans(inputs.spark):
        run_concurrently(
            inputs.spark,
            partial(replace_where, marts.daily, channel_filter, staged_df),
            partial(
                replace_where,
                marts.recent,
                channel_filter,
                staged_df.filter(f"NOT {is_expired(run)}"),
            ),
        )
    replace_months(marts.monthly, marts.daily.read())
    work_area.clear()
    finalize_run(marts)


def history_backfill(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Create and backfill the marts; return the monthly mart's totals by channel, state, month and in-play flag."""
    marts = Marts.open(warehouse or Warehouse.trial(spark))
    run_backfill(Inputs(spark, source), marts, run, channels)
    aggregates = totals("gross_handle", "finance_revenue", "trading_revenue")
    return (
        marts.monthly.read()
        .groupBy("channel", "state_id", "settled_month", "in_play_yn")
        .agg(*to_aliased_columns(aggregates))
    )
