"""Data quality checks for bet legs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CHANNELS, Channel
from tallybook.functions.classify import flag
from tallybook.functions.expressions import literal, to_aliased_columns
from tallybook.functions.filters import IS_CLOSED, REPORTING_OUTCOME
from tallybook.functions.measures import leg_totals, safe_divide
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

# A raw leg is quarantined if it matches any of these predicates.
VALIDATION_RULES = {
    "bad_flag": "in_play NOT IN (-1, 0) OR cashed_out NOT IN (-1, 0)",
    "bad_leg_count": "leg_numbers < 1",
    "bad_price": "leg_price IS NULL OR leg_price < 1",
    "missing_settlement": f"{IS_CLOSED} AND (settled_ts IS NULL OR settled_day_local IS NULL)",
    "negative_stake": "gross_stake < 0",
    "settled_before_placed": "settled_ts < placed_ts",
}
FAILURE_REASONS = f"concat_ws(',', {', '.join(flag(predicate, name, None) for name, predicate in VALIDATION_RULES.items())})"

PORTION_TOLERANCE = 0.0001


def leg_validation(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each channel's valid legs, quarantine the full invalid rows, and return their keys and failure reasons."""
    warehouse = warehouse or Warehouse.trial(spark)
    inputs = Inputs(spark, source).checked(*[channel.table for channel in CHANNELS])

    def write_valid_legs(channel: Channel) -> None:
        warehouse.save(
            f"{channel.table}_accepted",
            inputs.table(channel.table).filter(f"{FAILURE_REASONS} = ''"),
        )

    def get_invalid_legs(channel: Channel) -> DataFrame:
        legs = inputs.table(channel.table)
        legs_with_reasons = legs.selectExpr(
            f"{literal(channel.name)} AS channel", "*", f"{FAILURE_REASONS} AS reasons"
        )
        return legs_with_reasons.filter("reasons <> ''")

    def quarantine_invalid_legs() -> DataFrame:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        invalid_legs = warehouse.save(
            "legs_quarantine", reduce(union_by_name, map(get_invalid_legs, CHANNELS))
        )
        violations = invalid_legs.selectExpr(
            "channel", "explode(split(reasons, ',')) AS rule_name"
        )
        violations_by_rule = violations.groupBy("channel", "rule_name")
        warehouse.save(
            "legs_quarantine_counts",
            violations_by_rule.agg(*to_aliased_columns(leg_totals(), "legs")),
        )
        return invalid_legs

    quarantined_legs, *_ = run_concurrently(
        spark,
        quarantine_invalid_legs,
        *[partial(write_valid_legs, channel) for channel in CHANNELS],
    )
    return quarantined_legs.selectExpr(
        "channel", "bet_id", "leg_id", "updated_ts", "reasons"
    )


def reportable_leg_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Return leg counts and stakes per channel and outcome: reported in the marts, or the reason for exclusion."""
    legs_by_outcome = (
        Inputs(spark, source)
        .legs()
        .groupBy("channel", *to_aliased_columns({"outcome": REPORTING_OUTCOME}))
    )
    return legs_by_outcome.agg(
        *to_aliased_columns(leg_totals(), "legs", "gross_handle")
    )


def bet_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """Find bets with duplicate legs, an incorrect stated leg count, or portions that don't sum to 1."""
    agg_exprs = {
        "row_count": "count(*)",
        "distinct_legs": "count(DISTINCT leg_id)",
        "stated_legs": "max(leg_numbers)",
        "portions": "sum(bet_portion)",
    }
    has_duplicates = "row_count > distinct_legs"
    has_count_mismatch = "stated_legs IS DISTINCT FROM distinct_legs"
    return (
        Inputs(spark, source)
        .legs()
        .groupBy("channel", "bet_id")
        .agg(*to_aliased_columns(agg_exprs))
        .filter(
            f"{has_duplicates} OR {has_count_mismatch} OR abs(portions - 1) > {PORTION_TOLERANCE}"
        )
        .selectExpr("* EXCEPT (portions)", "double(portions) AS portion_total")
    )


def load_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of days from settlement to load or correction, showing how long totals keep changing."""
    cumulative_share = safe_divide(
        "sum(legs) OVER (PARTITION BY channel ORDER BY days_late)",
        "sum(legs) OVER (PARTITION BY channel)",
    )
    return (
        Inputs(spark, source)
        .legs()
        .filter("settled_ts IS NOT NULL")
        .groupBy(
            "channel",
            *to_aliased_columns(
                {"days_late": "datediff(date(updated_ts), date(settled_ts))"}
            ),
        )
        .agg(*to_aliased_columns(leg_totals(), "legs", "gross_handle"))
        .selectExpr("*", f"{cumulative_share} AS cumulative_share")
    )
