"""Cutover parity checks that report where the converted rules produce different results from the original rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions import labels
from tallybook.functions.clock import first_day, to_local_date
from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE, IS_SETTLED
from tallybook.functions.labels import college_league
from tallybook.functions.measures import leg_totals, sum_or_zero, totals
from tallybook.functions.text import title_case
from tallybook.operators.compare import DIFFERS, MATCH, NEW_ONLY, OLD_ONLY, reconcile
from tallybook.operators.profile import aggregate_to_rows
from tallybook.params import (
    CONVERTED_CONVENTIONS,
    CUTOVER_RUN,
    ORIGINAL_CONVENTIONS,
    RunParams,
)
from tallybook.plans.scope import CHANNEL_DAY, ChannelDays, is_recently_loaded
from tallybook.plans.staging import validate_sources, stage_refreshed_days
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DIMENSIONS, MEASURES
from tallybook.sources.warehouse import Warehouse

IS_MISMATCH = f"verdict <> {literal(MATCH)}"
OUTCOME_AGGREGATES = {
    "compared": "count(*)",
    "mismatches": f"count_if({IS_MISMATCH})",
    "passed": f"count_if({IS_MISMATCH}) = 0",
}

OLD_DAY = to_local_date("settled_ts", ORIGINAL_CONVENTIONS.zone)
NEW_DAY = to_local_date("settled_ts", CONVERTED_CONVENTIONS.zone)


def publish_comparison(
    warehouse: Warehouse, name: str, comparison: DataFrame
) -> DataFrame:
    """Write a reconciliation result and return the saved table.

    Also writes the mismatched rows to ``<name>_mismatches`` and a summary to ``<name>_outcome``, which passes only
    if there are no mismatches.
    """
    saved_df = warehouse.save(name, comparison)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(f"{name}_mismatches", saved_df.filter(IS_MISMATCH)),
        lambda: warehouse.save(
            f"{name}_outcome", saved_df.selectExpr(*to_select_exprs(OUTCOME_AGGREGATES))
        ),
    )
    return saved_df


def parallel_run_reconcile(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile leg counts, stakes and revenue per channel and day, using each system's settlement date."""
    daily_totals = (
        Inputs(spark, source)
        .legs()
        .filter(f"{IS_REPORTABLE} AND settled_ts IS NOT NULL")
        .groupBy("channel", *to_aliased_columns({"old": OLD_DAY, "new": NEW_DAY}))
        .agg(
            *to_aliased_columns(
                {
                    "legs": "count(*)",
                    "handle": "sum(gross_stake)",
                    "revenue": "sum(ggr)",
                }
            )
        )
    )
    sides = ["old", "new"]
    amount_columns = ["handle", "revenue"]
    old_df, new_df = [
        daily_totals.withColumnRenamed(side, "settled_day") for side in sides
    ]
    amount_casts = {
        f"{side}_{name}": f"double({side}_{name})"
        for name in amount_columns
        for side in sides
    }
    comparison = reconcile(
        old_df, new_df, ["channel", "settled_day"], amount_columns, weight="legs"
    ).selectExpr(
        "channel",
        "settled_day",
        "old_rows AS old_legs",
        "new_rows AS new_legs",
        *to_select_exprs(amount_casts),
        "verdict",
    )
    return publish_comparison(
        warehouse or Warehouse.trial(spark), "parallel_run", comparison
    )


def compare_mart_versions(
    old_df: DataFrame, new_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compare two versions of the daily mart on all dimensions and measures; count verdicts per channel and month."""
    comparison = publish_comparison(
        warehouse,
        "mart_versions",
        reconcile(old_df, new_df, list(DIMENSIONS), list(MEASURES)),
    )
    verdicts = {
        "same": MATCH,
        "changed": DIFFERS,
        "old_only": OLD_ONLY,
        "new_only": NEW_ONLY,
    }
    counts = {
        name: f"count_if(verdict = {literal(verdict)})"
        for name, verdict in verdicts.items()
    }
    return comparison.groupBy("channel", "settled_month").agg(
        *to_aliased_columns(counts)
    )


def converted_staging_parity(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build a run's staging rows under both the original and converted rules, and return the mismatches.

    Each side computes its own refreshed days, so a correction missed by the converted lookback appears as 'old_only'.
    """
    inputs = Inputs(spark, source)
    _, old_df, new_df = run_concurrently(
        spark,
        lambda: validate_sources(inputs),
        lambda: stage_refreshed_days(
            inputs, replace(run, conventions=ORIGINAL_CONVENTIONS)
        ),
        lambda: stage_refreshed_days(
            inputs, replace(run, conventions=CONVERTED_CONVENTIONS)
        ),
    )
    comparison = reconcile(old_df, new_df, list(DIMENSIONS), list(MEASURES))
    return publish_comparison(
        warehouse or Warehouse.trial(spark), "staging_parity", comparison
    ).filter(IS_MISMATCH)


def aggregate_by_condition(legs: DataFrame, conditions: Columns) -> DataFrame:
    """Return one row per named condition with the count and total stake of the matching legs."""
    aggregates = [
        {
            "rule_name": literal(name),
            "legs": f"count_if({condition})",
            "gross_handle": sum_or_zero("gross_stake", condition),
        }
        for name, condition in conditions.items()
    ]
    return aggregate_to_rows(legs, aggregates)


def conversion_label_drift(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return the count and total stake of settled online legs affected by each change in the converted rules."""
    drift_conditions = {
        "day_shift": "old_day <> new_day",
        "month_shift": f"{first_day('old_day', 'month')} <> {first_day('new_day', 'month')}",
        "null_price": "leg_price IS NULL",
        "null_percent": "percent_max_bet IS NULL",
        "null_stake_factor": "stake_factor IS NULL",
        "low_leg_count": "leg_numbers <= 0",
        "pattern_case": f"{college_league(ignore_case=True)} IS DISTINCT FROM {college_league(ignore_case=False)}",
        "outside_90_days": f"settled_day_local < {literal(run.days_ago(CONVERTED_CONVENTIONS.window_days))}",
    }
    legs = Inputs(spark, source).table(ONLINE.table).filter(IS_SETTLED)
    return aggregate_by_condition(
        legs.selectExpr("*", f"{OLD_DAY} AS old_day", f"{NEW_DAY} AS new_day"),
        drift_conditions,
    )


def lookback_missed_days(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return corrected channel-days detected by a load-time lookback but missed by a settlement-time lookback."""
    in_load_window, in_settlement_window = [
        is_recently_loaded(replace(run, conventions=conventions))
        for conventions in (ORIGINAL_CONVENTIONS, CONVERTED_CONVENTIONS)
    ]
    aggregates = {
        "day_legs": "count(*)",
        "updated_legs": f"count_if({in_load_window})",
        "updated_revenue": sum_or_zero("ggr", in_load_window),
        "last_updated_ts": "max(updated_ts)",
        "settled_legs": f"count_if({in_settlement_window})",
    }
    daily_stats = (
        Inputs(spark, source)
        .legs()
        .filter(HAS_DAY)
        .groupBy(*CHANNEL_DAY)
        .agg(*to_aliased_columns(aggregates))
    )
    return daily_stats.filter("updated_legs > 0 AND settled_legs = 0").drop(
        "settled_legs"
    )


def merge_scope_leftovers(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Aggregate the stale daily mart rows that the converted merge retains for legs that are no longer reportable.

    The merge only overwrites channel-days that have new rows, so it never clears a day whose bets were all reopened.
    """
    inputs = Inputs(spark, source)
    legs = inputs.legs()
    is_refreshed = ChannelDays.refreshed(legs, run).contains()
    is_overwritten = ChannelDays.of(
        legs.filter(f"{is_refreshed} AND {IS_REPORTABLE}")
    ).contains()
    aggregates = {"mart_rows": "count(*)", **totals("gross_handle", "finance_revenue")}
    stale_rows = inputs.table("daily_mart").filter(
        f"{is_refreshed} AND NOT {is_overwritten}"
    )
    return stale_rows.groupBy(*CHANNEL_DAY).agg(*to_aliased_columns(aggregates))


def time_to_off_drift(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs whose time-to-off band changes under the converted rules, by old and new band.

    The original rules count minute boundaries in New York local time; the converted rules count elapsed minutes in UTC.
    """
    legs = Inputs(spark, source).legs().filter(IS_SETTLED)
    for band_column, conventions in {
        "old_band": ORIGINAL_CONVENTIONS,
        "new_band": CONVERTED_CONVENTIONS,
    }.items():
        legs_with_minutes = legs.selectExpr(
            "*",
            *to_select_exprs(labels.local_time_columns(conventions), "minutes_to_off"),
        )
        legs = legs_with_minutes.selectExpr(
            "* EXCEPT (minutes_to_off)",
            f"{labels.timing_columns()['time_to_off']} AS {band_column}",
        )
    return (
        legs.groupBy("old_band", "new_band")
        .agg(*to_aliased_columns(leg_totals()))
        .filter(_prevent_pushdown("old_band <> new_band"))
    )


def title_case_drift(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return names on settled legs whose title case depends on whether punctuation is a word boundary.

    SQL engines differ on this, so a dashboard filter on one spelling won't match the other. Covers every name that
    the marts title-case, which excludes shops with a name override and selections past the retention window.
    """
    columns = {
        name: name
        for name in ("competition_name", "event_name", "market_name", "shop_channel")
    } | {
        "selection_name": f"if(settled_day_local >= {literal(run.detail_from)}, selection_name, NULL)",
        "business_unit_name": f"if({labels.shop_name_override()} IS NULL, business_unit_name, NULL)",
    }
    unpivot_expr = f"stack({len(columns)}, {', '.join(f'{literal(name)}, {value}' for name, value in columns.items())})"
    case_variants = {
        "after_spaces": title_case("raw_name"),
        "after_punctuation": title_case("raw_name", True),
    }
    return (
        Inputs(spark, source)
        .legs()
        .filter(IS_SETTLED)
        .selectExpr(f"{unpivot_expr} AS (column_name, raw_name)")
        .groupBy("column_name", "raw_name")
        .agg(*to_aliased_columns({**case_variants, "legs": "count(*)"}))
        .filter(_prevent_pushdown("after_spaces <> after_punctuation"))
    )


def _prevent_pushdown(condition: Sql) -> Sql:
    """Prevent predicate pushdown by making an expensive filter on grouping keys depend on the group's count.

    Otherwise Spark would push the filter below the aggregation and evaluate it for every leg.
    """
    return f"if(legs > 0, {condition}, false)"
