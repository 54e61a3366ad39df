"""Non-additive metrics that can't be derived from the marts, estimated with fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions import labels
from tallybook.functions.clock import first_day
from tallybook.functions.expressions import (
    to_select_exprs,
    is_in,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE, IS_SETTLED
from tallybook.functions.measures import total
from tallybook.operators.merge import replace_where
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Table, Warehouse

# Theta sketches of 2**14 entries are exact up to that many customers and have a standard error of 0.8% above it.
# Unlike HyperLogLog, their estimate depends only on the set of customers, not on row order.
SKETCH_SIZE = 14
BETTOR_DAYS_SCHEMA = {
    "settled_day_local": "date",
    "state_id": "string",
    "legs": "bigint",
    "sketch": "binary",
    "local_month": "date",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

# Tracking this many values bounds the error of a count at 0.03% of all rows.
MAX_TRACKED_VALUES = 10_000
SKETCHES_PER_MERGE = 1000


def refresh_bettor_days(
    sketch_table: Table, legs: DataFrame, days: Collection[date] | None = None
) -> None:
    """Write a sketch of distinct customers per day and state, for the given ``days`` or all days by default."""
    day_filter = HAS_DAY if days is None else is_in("settled_day_local", days)
    daily_sketches = (
        legs.filter(f"{IS_REPORTABLE} AND {day_filter} AND user_id IS NOT NULL")
        .groupBy("settled_day_local", *to_aliased_columns(labels.origin(), "state_id"))
        .agg(
            *to_aliased_columns(
                {
                    "legs": "count(*)",
                    "sketch": f"theta_sketch_agg(user_id, {SKETCH_SIZE})",
                }
            )
        )
        .selectExpr("*", f"{first_day('settled_day_local', 'month')} AS local_month")
    )
    months = None if days is None else {day.replace(day=1) for day in days}
    replace_where(
        sketch_table.create(BETTOR_DAYS_SCHEMA),
        day_filter,
        materialise(daily_sketches),
        months,
    )


def estimate_active_bettors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and state, per month, and per state, using only the daily sketches."""
    month, state = "local_month", "state_id"
    agg_exprs = {
        "legs": "sum(legs)",
        "bettors": f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_SIZE}))",
    }
    return daily_sketches.groupingSets(
        [[month, state], [month], [state]], month, state
    ).agg(*to_aliased_columns(agg_exprs))


def approx_active_bettors(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the distinct online bettors per month and state, saving daily sketches for later refreshes."""
    sketch_table = (warehouse or Warehouse.trial(spark)).table(
        "bettor_days", "local_month"
    )
    refresh_bettor_days(sketch_table, Inputs(spark, source).legs([ONLINE]))
    return estimate_active_bettors(sketch_table.read())


def approx_stake_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of bet-level stakes per channel and raw bet type."""
    percentile_expr = f"percentile_approx(stake, array({', '.join(map(literal, QUANTILES.values()))}), {QUANTILE_ACCURACY})"
    quantile_exprs = {
        name: f"estimates[{index}]" for index, name in enumerate(QUANTILES)
    }
    return (
        Inputs(spark, source)
        .legs()
        .filter(IS_SETTLED)
        .groupBy("channel", "bet_type", "bet_id")
        .agg(*to_aliased_columns({"stake": total("gross_stake")}))
        .groupBy("channel", "bet_type")
        .agg(*to_aliased_columns({"bets": "count(*)", "estimates": percentile_expr}))
        .selectExpr("channel", "bet_type", "bets", *to_select_exprs(quantile_exprs))
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.0045
) -> DataFrame:
    """Find heavy hitters: customers and events estimated to account for at least ``share`` of all online rows.

    One scan builds a frequent-items sketch per task. Only the sketches are shuffled, and they are merged in two stages.
    """
    sketch_exprs = {
        "all_rows": "count(*)",
        "sketch": f"approx_top_k_accumulate(key_value, {MAX_TRACKED_VALUES})",
    }
    merge_exprs = {
        "all_rows": "sum(all_rows)",
        "sketch": f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})",
    }
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (key_value, estimated_rows)"
    return (
        Inputs(spark, source)
        .table(ONLINE.table)
        .selectExpr(
            "stack(2, 'user', user_id, 'event', event_id) AS (key_kind, key_value)"
        )
        .selectExpr("*", f"spark_partition_id() div {SKETCHES_PER_MERGE} AS merger")
        .groupBy("key_kind", "merger")
        .agg(*to_aliased_columns(sketch_exprs))
        .groupBy("key_kind")
        .agg(*to_aliased_columns(merge_exprs))
        .selectExpr("all_rows", "key_kind", top_k_expr)
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {share} * all_rows")
        .drop("all_rows")
    )
