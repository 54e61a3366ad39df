"""Management reports on the daily mart. Window functions and rollups always run on pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import (
    Sql,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.functions.measures import safe_divide, total, sum_or_zero, totals
from tallybook.functions.vocabulary import IN_PLAY
from tallybook.sources.inputs import Inputs


def monthly_hold_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly handle and hold by channel and sport group, with prior-month and prior-year handle."""
    month_window = "PARTITION BY channel, sport_group ORDER BY year(settled_month) * 12 + month(settled_month)"
    ytd_window = (
        "PARTITION BY channel, sport_group, year(settled_month) ORDER BY settled_month"
    )

    def lag_handle(months: int) -> Sql:
        return f"max(handle) OVER ({month_window} RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"

    measure_exprs = {
        "gross_handle": "handle",
        "finance_revenue": "double(revenue)",
        "hold": safe_divide("revenue", "handle"),
        "prior_month_handle": lag_handle(1),
        "prior_year_handle": lag_handle(12),
        "year_to_date_revenue": f"double(sum(revenue) OVER ({ytd_window}))",
    }
    return (
        Inputs(spark, source)
        .table("daily_mart")
        .filter("settled_month IS NOT NULL")
        .groupBy("channel", "sport_group", "settled_month")
        .agg(
            *to_aliased_columns(
                {"handle": total("gross_handle"), "revenue": "sum(finance_revenue)"}
            )
        )
        .selectExpr(
            "channel", "sport_group", "settled_month", *to_select_exprs(measure_exprs)
        )
    )


def actual_vs_expected_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual and expected margin of scored bets by channel, sport group and bet type, with subtotals."""
    rollup_columns = ["channel", "sport_group", "bet_type"]
    measure_columns = ["gross_handle", "trading_revenue", "exp_handle", "exp_revenue"]
    depth_expr = " + ".join(f"(1 - grouping({column}))" for column in rollup_columns)
    margin_exprs = {
        "actual_margin": safe_divide("trading_revenue", "gross_handle"),
        "expected_margin": safe_divide("exp_revenue", "exp_handle"),
    }
    return (
        Inputs(spark, source)
        .table("daily_mart")
        .filter("em_populated_yn = 'Y'")
        .groupBy(*rollup_columns)
        .agg(*to_aliased_columns({name: f"sum({name})" for name in measure_columns}))
        .rollup(*rollup_columns)
        .agg(
            *to_aliased_columns(
                {
                    "depth": depth_expr,
                    **{name: sum_or_zero(name) for name in measure_columns},
                }
            )
        )
        .selectExpr(
            "depth", *rollup_columns, *measure_columns, *to_select_exprs(margin_exprs)
        )
    )


def top_events_by_week(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return each week's ``top`` events by handle across channels, with in-play handle and flagged stake."""
    agg_exprs = {
        **totals("gross_handle", "finance_revenue"),
        "in_play_handle": sum_or_zero(
            "gross_handle", f"in_play_yn = {literal(IN_PLAY)}"
        ),
        **totals("matched_flagged_stake"),
    }
    rank_expr = "row_number() OVER (PARTITION BY settled_week ORDER BY gross_handle DESC, event_date, event_name) AS place"
    return (
        Inputs(spark, source)
        .table("daily_mart")
        .filter(
            "settled_week IS NOT NULL AND event_name IS NOT NULL AND event_date IS NOT NULL"
        )
        .groupBy("settled_week", "event_name", "event_date")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("settled_week", rank_expr, "event_name", "event_date", *agg_exprs)
        .filter(f"place <= {top}")
    )
