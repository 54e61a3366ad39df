"""Join coverage checks for the risk feature and market grouping lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import RETAIL
from tallybook.functions import labels
from tallybook.functions.classify import rules
from tallybook.functions.clock import first_day
from tallybook.functions.expressions import (
    Sql,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import IS_SETTLED
from tallybook.functions.measures import leg_totals, total
from tallybook.operators.joins import anti_join, semi_join, lookup
from tallybook.operators.skew import salted_join
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.enrich import (
    FEATURE_KEY,
    MARKET_KEY,
    filter_current_features,
    feature_key,
    with_features,
)
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

# Matches a numeric leg id, which the risk feed may have padded with spaces or leading zeros.
PADDED_NUMBER_PATTERN = r"^ *[0-9]{1,18} *\z"


def risk_feature_coverage(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Report risk feature and margin coverage of settled legs per channel and placement month."""
    inputs = Inputs(spark, source)
    agg_exprs = {
        "legs": "count(*)",
        "matched_legs": "count(has_features)",
        "gross_handle": total("gross_stake"),
    }
    return (
        with_features(
            inputs.legs().filter(IS_SETTLED),
            filter_current_features(inputs.table("risk_features"), run),
        )
        .groupBy(
            "channel",
            *to_aliased_columns(
                {
                    "placed_month": first_day("placed_ts", "month"),
                    **labels.margin_populated_columns(),
                }
            ),
        )
        .agg(*to_aliased_columns(agg_exprs))
    )


def retail_leg_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find retail legs that share a risk feature join key because their ids differ only in trailing zeros.

    At most 19 distinct 64-bit ids can collide this way, which bounds the array collected per key.
    """
    inputs = Inputs(spark, source)
    collisions = (
        inputs.legs([RETAIL])
        .selectExpr(*to_select_exprs(feature_key()), "leg_id AS number", "gross_stake")
        .groupBy(*FEATURE_KEY)
        .agg(
            *to_aliased_columns(
                {
                    "numbers": "sort_array(collect_set(number))",
                    "gross_handle": total("gross_stake"),
                }
            )
        )
        .filter("size(numbers) > 1")
    )
    feature_keys = inputs.table("risk_features").selectExpr(
        *FEATURE_KEY, "true AS is_known"
    )
    return collisions.join(feature_keys, FEATURE_KEY, "left").selectExpr(
        "bet_id",
        "placed_ts",
        "leg_id AS leg_key",
        "array_join(CAST(numbers AS array<string>), ',') AS leg_ids",
        "gross_handle",
        "is_known IS NOT NULL AS has_features",
    )


def classify_unmatched_features(features: DataFrame, leg_keys: DataFrame) -> DataFrame:
    """Return the feature rows whose join key matches no leg, with the reason in ``outcome``.

    Only the initial anti join processes both tables in full. Each unmatched row is then compared with its bet's legs
    at three levels: bet, bet and placement time, and both of those plus the normalized leg id. The most specific
    matching level determines the outcome.
    """

    def stack_match_levels(leg_id_expr: Sql) -> Sql:
        return f"stack(3, 1, '', 2, string(placed_ts), 3, string(placed_ts) || '/' || {leg_id_expr}) AS (closeness, detail)"

    bet_key = ["bet_id", "feed"]
    normalized_leg_id = f"if(leg_id RLIKE {literal(PADDED_NUMBER_PATTERN)}, string(try_cast(leg_id AS bigint)), NULL)"
    unmatched_features = materialise(
        anti_join(features, leg_keys.distinct(), FEATURE_KEY)
    )
    leg_levels = (
        semi_join(leg_keys, unmatched_features, bet_key)
        .selectExpr(*bet_key, stack_match_levels("leg_id"), "true AS is_answered")
        .distinct()
    )
    feature_levels = unmatched_features.selectExpr(
        "*", stack_match_levels(normalized_leg_id)
    )

    best_match_level = "max(if(is_answered, closeness, 0))"
    outcome_rules = {
        f"{best_match_level} = 0": "unknown_bet",
        f"{best_match_level} = 1": "time_mismatch",
        f"{best_match_level} = 3": "repairable_leg",
        f"{normalized_leg_id} IS NULL": "unreadable_leg",
    }
    return (
        salted_join(
            feature_levels,
            leg_levels,
            [*bet_key, "closeness", "detail"],
            spread_by=FEATURE_KEY,
            how="left",
        )
        .groupBy(*features.columns)
        .agg(*to_aliased_columns({"outcome": rules(outcome_rules, "unknown_leg")}))
    )


def risk_key_audit(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the risk feature rows that match no leg, with the reason; return row counts per feed and outcome."""
    inputs = Inputs(spark, source)
    features = inputs.table("risk_features")
    classified_features = classify_unmatched_features(
        features, inputs.legs().selectExpr(*to_select_exprs(feature_key()))
    )
    unmatched_features = (warehouse or Warehouse.trial(spark)).save(
        "unmatched_risk_features", classified_features
    )
    # Count every row as matched, then subtract each unmatched row from that count and add it to its own outcome.
    count_adjustments = unmatched_features.selectExpr(
        "feed", "stack(2, outcome, 1, 'matched', -1) AS (outcome, change)"
    )
    return (
        features.selectExpr("feed", "'matched' AS outcome", "1 AS change")
        .unionByName(count_adjustments)
        .groupBy("feed", "outcome")
        .agg(*to_aliased_columns({"feature_rows": "sum(change)"}))
        .filter("feature_rows > 0")
    )


def ungrouped_markets(spark: SparkSession, source: str) -> DataFrame:
    """Find markets missing from the manually maintained lookup, with the affected stakes.

    ``near_match`` flags markets that differ from a lookup entry only in case or surrounding spaces.
    """
    inputs = Inputs(spark, source)
    groupings = inputs.table("market_groupings")
    agg_columns = to_aliased_columns(
        {**leg_totals(), "last_day": "max(settled_day_local)"},
        "legs",
        "gross_handle",
        "last_day",
    )
    market_totals = (
        inputs.legs().filter(IS_SETTLED).groupBy(*MARKET_KEY).agg(*agg_columns)
    )
    normalized_key = {name: f"lower(trim({name}))" for name in MARKET_KEY}
    normalized_groupings = groupings.selectExpr(
        *to_select_exprs(normalized_key), "true AS near_match"
    ).distinct()
    return lookup(
        anti_join(market_totals, groupings, MARKET_KEY),
        normalized_groupings,
        normalized_key,
    ).fillna({"near_match": False})
