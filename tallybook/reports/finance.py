"""Reports on stakes, revenue, expected revenue and promotion costs, computed directly from bet legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CANADA, ONLINE
from tallybook.functions import labels, measures
from tallybook.functions.clock import first_day
from tallybook.functions.expressions import Columns, literal, to_aliased_columns
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE, IS_SETTLED
from tallybook.functions.measures import leg_totals, report_totals, total, sum_or_zero
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.enrich import (
    filter_current_features,
    with_features,
    with_local_time_columns,
)
from tallybook.plans.scope import CHANNEL_DAY
from tallybook.sources.inputs import Inputs


def _aggregate_daily_with_features(
    inputs: Inputs, run: RunParams, agg_exprs: Columns
) -> DataFrame:
    """Join settled legs to their risk features and compute ``agg_exprs`` per channel and day."""
    features = filter_current_features(inputs.table("risk_features"), run)
    return (
        with_features(inputs.legs().filter(IS_SETTLED), features)
        .groupBy(*CHANNEL_DAY)
        .agg(*to_aliased_columns(agg_exprs))
    )


def daily_base_measures(spark: SparkSession, source: str) -> DataFrame:
    """Return bets, stakes, free bets and revenue per channel and day, split by free bet and profit boost flags."""
    legs = Inputs(spark, source).legs().filter(f"{IS_REPORTABLE} AND {HAS_DAY}")
    return legs.groupBy(
        *CHANNEL_DAY, *to_aliased_columns(labels.promotion_columns())
    ).agg(*to_aliased_columns(report_totals(measures.base())))


def expected_revenue(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return unrounded expected revenue per channel and day, based on model margins and adjusted for promotions."""
    unrounded_exprs = {
        name: total(expr)
        for name, expr in measures.expected_margin_columns(
            measures.FULL_PRECISION_DECIMAL_TYPE
        ).items()
    }
    return _aggregate_daily_with_features(Inputs(spark, source), run, unrounded_exprs)


def override_margin_revenue(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return stakes with a margin override, and the expected revenue at that margin, per channel and day."""
    return _aggregate_daily_with_features(
        Inputs(spark, source), run, report_totals(measures.override_columns())
    )


def matched_flagged_stake(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return stakes per channel and day where similar bets came largely from sharp or limit-hitting accounts."""
    return _aggregate_daily_with_features(
        Inputs(spark, source), run, report_totals(measures.matched())
    )


def last_90_days_by_state(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN, days: int = 90
) -> DataFrame:
    """Return weekly online bets, stakes and revenue per platform and state over the last ``days`` days."""
    group_exprs = {
        **labels.origin(),
        "week_start": first_day("settled_day_local", "week"),
    }
    return (
        Inputs(spark, source)
        .legs([ONLINE])
        .filter(
            f"{IS_REPORTABLE} AND settled_day_local >= {literal(run.days_ago(days))}"
        )
        .groupBy(
            *to_aliased_columns(group_exprs, "source_id", "state_id", "week_start")
        )
        .agg(
            *to_aliased_columns(
                report_totals(measures.base()),
                "bet_count",
                "gross_handle",
                "finance_revenue",
            )
        )
    )


def costliest_bets(spark: SparkSession, source: str, top: int = 1000) -> DataFrame:
    """Return the ``top`` bets with the lowest revenue for the house, across all channels.

    Each task keeps only its local top N, which avoids a global sort of all bets.
    """
    sort_columns = ["finance_revenue", "channel", "bet_id"]
    bets = (
        Inputs(spark, source)
        .legs()
        .filter(IS_REPORTABLE)
        .groupBy("channel", "bet_id")
        .agg(*to_aliased_columns(leg_totals()))
    )
    rank_expr = f"row_number() OVER (ORDER BY {', '.join(sort_columns)}) AS place"
    return (
        bets.orderBy(*sort_columns)
        .limit(top)
        .selectExpr("channel", "bet_id", rank_expr, *leg_totals())
    )


def promotion_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return free bet and boosted stakes, promotion cost and participant counts per channel, state and month."""
    has_promotion = "is_profit_boost OR free_bet > 0"
    agg_exprs = {
        "gross_handle": sum_or_zero("gross_stake"),
        "free_bet_handle": sum_or_zero("free_bet"),
        "boosted_handle": sum_or_zero("gross_stake", "is_profit_boost"),
        "promo_cost": sum_or_zero("trading_revenue - ggr", has_promotion),
        "promo_customers": f"count(DISTINCT if({has_promotion}, user_id, NULL))",
    }
    return (
        with_local_time_columns(Inputs(spark, source).legs([ONLINE, CANADA]))
        .filter(f"{IS_REPORTABLE} AND settled_ts IS NOT NULL")
        .groupBy(
            *to_aliased_columns(
                {**labels.origin(), **labels.calendar_columns()},
                "channel",
                "state_id",
                "settled_month",
            )
        )
        .agg(*to_aliased_columns(agg_exprs))
    )
