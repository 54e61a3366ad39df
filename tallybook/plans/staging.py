"""Transform bet legs into daily mart rows. All channels share one code path."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CANADA, CHANNELS, ONLINE, RETAIL, Channel
from tallybook.functions import labels, measures
from tallybook.functions.expressions import (
    Sql,
    to_select_exprs,
    is_in,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE
from tallybook.operators.joins import assert_unique
from tallybook.operators.layout import TASK, repartition_for_aggregation
from tallybook.params import CUTOVER_RUN, Conventions, RunParams
from tallybook.plans import enrich
from tallybook.plans.scope import ChannelDays, prune_to_recent_loads
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART, DETAIL_COLUMNS, DIMENSIONS
from tallybook.sources.warehouse import Warehouse

# Scope predicate for a backfill, which needs nearly all risk features.
ALL_DAYS = HAS_DAY

# Raw leg columns that the labelling rules read, used as grouping keys in the pre-aggregation.
RAW_KEYS = (
    "channel",
    "source_system",
    "state_code",
    "business_unit_name",
    "shop_channel",
    "settled_on",
    "settled_day_local",
    "event_on",
    "event_name",
    "price_type_code",
    *enrich.MARKET_KEY,
    *DETAIL_COLUMNS,
)

CONTROL_TOTALS = measures.totals(
    "gross_handle",
    "free_bet_handle",
    "finance_revenue",
    "trading_revenue",
    "exp_handle",
    "override_handle",
    "matched_all_stake",
)


def validate_sources(inputs: Inputs, channels: Sequence[Channel] = CHANNELS) -> None:
    """Fail before any write on source schema drift or duplicate keys in the manually maintained market lookup."""
    table_names = [channel.table for channel in channels] + [
        "market_groupings",
        "risk_features",
    ]
    if any(channel.has_profiles for channel in channels):
        table_names.append("customer_profiles")
    assert_unique(
        inputs.checked(*table_names).table("market_groupings"), enrich.MARKET_KEY
    )


def stage(
    inputs: Inputs, run: RunParams, scope: Sql, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Build daily mart rows from the reportable legs of ``channels`` that match ``scope``.

    Channels are unioned before the risk feature join, so the largest lookup is scanned once, and it is prefiltered
    against these legs to reduce the shuffle. One more shuffle, by day, serves both aggregations and keeps each
    day's rows co-located.
    """
    leg_filter = f"{IS_REPORTABLE} AND {scope}"
    if run.conventions.window_days is not None:
        leg_filter += f" AND settled_day_local >= {literal(run.days_ago(run.conventions.window_days))}"

    def prepare_channel_legs(channel: Channel) -> DataFrame:
        legs = enrich.mask_expired_detail(
            inputs.legs([channel]).filter(leg_filter), run
        )
        if channel.has_profiles:
            return enrich.with_profiles(legs, inputs.table("customer_profiles"))
        return legs.selectExpr(
            "*", "string(NULL) AS liability_group", "bigint(NULL) AS profiles"
        )

    feed_filter = is_in("feed", {channel.risk_feed for channel in channels})
    features = enrich.filter_current_features(
        inputs.table("risk_features"), run
    ).filter(feed_filter)
    scoped_legs = inputs.legs(channels).filter(leg_filter)
    if scope != ALL_DAYS:
        features = enrich.prefilter_features(features, scoped_legs)
    legs = enrich.with_features(
        reduce(DataFrame.unionByName, map(prepare_channel_legs, channels)), features
    )
    legs = repartition_for_aggregation(
        legs,
        "settled_day_local",
        _mart_shuffle_keys(run.conventions),
        census=scoped_legs,
    )
    return finalize_mart_rows(
        aggregate_by_bands(legs, run.conventions),
        inputs.table("market_groupings"),
        run.conventions,
    )


def _mart_shuffle_keys(conventions: Conventions) -> list[Sql]:
    """Return inexpensive shuffle keys that are the same for all legs of a mart row.

    Raw names are excluded because normalization maps several spellings to one value.
    """
    dimension_exprs = {**labels.origin(), **labels.band_columns(conventions)}
    return [
        *dimension_exprs.values(),
        "selection_id",
        "in_play",
        "cashed_out",
        "is_profit_boost",
    ]


def aggregate_by_bands(legs: DataFrame, conventions: Conventions) -> DataFrame:
    """Pre-aggregate enriched, repartitioned legs by bands, flags and raw names, without rounding."""
    band_exprs = {
        **labels.monitoring_columns(),
        **labels.timing_columns(),
        **labels.shape(conventions),
        **labels.band_columns(conventions),
        **labels.promotion_columns(),
        **labels.liability_columns(),
        **labels.margin_populated_columns(),
    }
    measure_exprs = {
        **measures.base(),
        **measures.expected_margin_columns(),
        **measures.override_columns(),
        **measures.matched(),
    }
    agg_exprs = {name: f"sum({expr})" for name, expr in measure_exprs.items()}
    localized_legs = enrich.with_local_time_columns(legs, conventions)
    return localized_legs.groupBy(
        TASK, *RAW_KEYS, "profiles", *to_aliased_columns(band_exprs)
    ).agg(*to_aliased_columns(agg_exprs))


def finalize_mart_rows(
    totals: DataFrame, groupings: DataFrame, conventions: Conventions
) -> DataFrame:
    """Build mart rows from ``aggregate_by_bands`` output: normalize names, re-aggregate and round the sums.

    On pre-aggregated data, the expensive string functions run once per group rather than once per leg. The two-stage
    aggregation also keeps each generated method under the JVM's 8,000-byte limit for JIT compilation.
    """
    column_exprs = {
        **{name: name for name in DAILY_MART},
        **labels.origin(),
        **labels.shop(),
        **labels.calendar_columns(),
        **labels.sport(conventions),
        **labels.market_columns(),
        **labels.display_columns(conventions),
    }
    labelled_totals = enrich.with_groupings(totals, groupings, conventions).selectExpr(
        TASK, "profiles", *to_select_exprs(column_exprs)
    )
    return (
        labelled_totals.groupBy(TASK, *DIMENSIONS)
        .agg(*to_aliased_columns(measures.mart_totals(measures.once_per_profile)))
        .drop(TASK)
    )


def stage_refreshed_days(
    inputs: Inputs, run: RunParams, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Build daily mart rows for the days affected by the lookback window. The day list is collected eagerly."""
    refreshed_days = ChannelDays.refreshed(
        prune_to_recent_loads(inputs, run).legs(channels), run
    )
    return stage(inputs, run, refreshed_days.contains(), channels)


def write_staging(
    inputs: Inputs,
    warehouse: Warehouse,
    table_name: str,
    run: RunParams,
    channels: Sequence[Channel],
) -> DataFrame:
    """Overwrite the staging table ``table_name`` with the refreshed days of ``channels``, and read it back."""
    _, staged_rows = run_concurrently(
        inputs.spark,
        lambda: validate_sources(inputs, channels),
        lambda: stage_refreshed_days(inputs, run, channels),
    )
    return warehouse.save(table_name, staged_rows)


def staging_online(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the US online staging table; return its control totals by state, day, risk category and margin flag."""
    staged_rows = write_staging(
        Inputs(spark, source),
        warehouse or Warehouse.trial(spark),
        "staging_online",
        run,
        [ONLINE],
    )
    return _control_totals(staged_rows, "liability_group")


def staging_retail(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the US retail staging table; return its control totals by state, day, monitoring and margin flag."""
    staged_rows = write_staging(
        Inputs(spark, source),
        warehouse or Warehouse.trial(spark),
        "staging_retail",
        run,
        [RETAIL],
    )
    return _control_totals(staged_rows, "monitored_yn")


def staging_canada(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the Canada staging table; return its control totals by province, day, boost and margin flag."""
    staged_rows = write_staging(
        Inputs(spark, source),
        warehouse or Warehouse.trial(spark),
        "staging_canada",
        run,
        [CANADA],
    )
    return _control_totals(staged_rows, "profit_boost_yn")


def staging_union_rows(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the combined staging table for all three channels and return all of its rows."""
    return write_staging(
        Inputs(spark, source),
        warehouse or Warehouse.trial(spark),
        "staging_union",
        run,
        CHANNELS,
    )


def _control_totals(staged_rows: DataFrame, group_column: str) -> DataFrame:
    return staged_rows.groupBy(
        "state_id", "settled_day_local", group_column, "em_populated_yn"
    ).agg(*to_aliased_columns(CONTROL_TOTALS))
