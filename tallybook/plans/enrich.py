"""Enrich conformed legs with curated names, risk features and customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybook.channels import CANADA_FEED, CHANNELS, US_FEED, channel_has_trait
from tallybook.functions import labels, measures
from tallybook.functions.classify import rules
from tallybook.functions.expressions import (
    Columns,
    to_select_exprs,
    literal,
    to_column_map,
)
from tallybook.functions.text import trim_trailing
from tallybook.operators.intervals import weighted_point_in_time_join
from tallybook.operators.joins import lookup, prefilter_by_keys
from tallybook.params import ORIGINAL_CONVENTIONS, Conventions, RunParams
from tallybook.sources.schemas import DETAIL_COLUMNS

MARKET_KEY = ["sport_name", "competition_name", "market_name"]
PROFILE_KEY = ["user_id", "state_code"]
FEATURE_KEY = ["bet_id", "leg_id", "placed_ts", "feed"]


def with_local_time_columns(
    legs: DataFrame, conventions: Conventions = ORIGINAL_CONVENTIONS
) -> DataFrame:
    """Add the settlement and event dates in the reporting time zone, and the minutes from placement to event start."""
    return legs.selectExpr(
        "*", *to_select_exprs(labels.local_time_columns(conventions))
    )


def with_groupings(
    legs: DataFrame,
    groupings: DataFrame,
    conventions: Conventions = ORIGINAL_CONVENTIONS,
) -> DataFrame:
    """Left join the market lookup to add the ``curated_`` name columns, which are null for unmatched markets."""
    return legs.join(
        groupings.selectExpr(
            *MARKET_KEY, *to_select_exprs(labels.market_lookup_columns(conventions))
        ),
        MARKET_KEY,
        "left",
    )


def feature_key() -> Columns:
    """Return the key expressions for joining legs to the risk feed.

    Retail terminals number legs 10, 20, 30 while the feed uses 1, 2, 3.
    ``bet_id`` comes first because a sort-merge join compares its first key fastest.
    """
    return {
        "bet_id": "bet_id",
        "leg_id": f"if({channel_has_trait('pads_leg_ids')}, {trim_trailing('string(leg_id)', '0')}, string(leg_id))",
        "placed_ts": "placed_ts",
        "feed": rules(
            {
                f"channel = {literal(channel.name)}": channel.risk_feed
                for channel in CHANNELS
            }
        ),
    }


def filter_current_features(features: DataFrame, run: RunParams) -> DataFrame:
    """Filter to the risk features used by the marts: recent US feed rows and all Canadian feed rows."""
    risk_days = run.conventions.risk_days
    lower_bound = (
        f"> {literal(run.months_ago(run.risk_months))}"
        if risk_days is None
        else f">= {literal(run.days_ago(risk_days))}"
    )
    return features.filter(
        f"feed = {literal(CANADA_FEED)} OR (feed = {literal(US_FEED)} AND placed_ts {lower_bound})"
    )


def prefilter_features(features: DataFrame, legs: DataFrame) -> DataFrame:
    """Filter features at scan time, by placement date and bet ID, to those that may match ``legs``.

    Dates have low cardinality, so the date filter stays selective even when there are too many bets for the ID filter.
    """
    leg_keys = legs.selectExpr(
        *to_select_exprs(feature_key(), "feed", "placed_ts", "bet_id")
    )
    return prefilter_by_keys(features, leg_keys, "feed, date(placed_ts)", "bet_id")


def with_features(legs: DataFrame, features: DataFrame) -> DataFrame:
    """Add risk signal columns, null for unmatched legs. Like-bet metrics are reduced to flags before the shuffle."""
    return lookup(
        legs,
        features.selectExpr(
            *FEATURE_KEY, *to_select_exprs(measures.risk_signal_columns())
        ),
        feature_key(),
    )


def with_profiles(legs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the customer's ``liability_group`` as of placement, and ``profiles``, the row's count of matching profiles."""
    joined = weighted_point_in_time_join(
        legs, profiles, PROFILE_KEY, "placed_ts", spread_by="bet_id"
    )
    return joined.withColumnRenamed("depth", "profiles")


def mask_expired_detail(legs: DataFrame, run: RunParams) -> DataFrame:
    """Set selection-level columns to null for legs settled before the detail retention window."""
    within_retention = f"settled_day_local >= {literal(run.detail_from)}"
    return legs.withColumns(
        to_column_map(
            {name: f"if({within_retention}, {name}, NULL)" for name in DETAIL_COLUMNS}
        )
    )
