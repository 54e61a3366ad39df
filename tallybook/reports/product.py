"""Settled leg reports grouped by mart dimensions: sport, market, bet type, time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE, RETAIL
from tallybook.functions import labels
from tallybook.functions.expressions import (
    Columns,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import IS_SETTLED
from tallybook.functions.measures import leg_totals
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.enrich import (
    MARKET_KEY,
    mask_expired_detail,
    with_groupings,
    with_local_time_columns,
)
from tallybook.sources.inputs import Inputs

# Game period market names start with an ordinal and a unit, e.g. '1st Half Spread'.
GAME_PERIOD_PATTERN = (
    r"(?i)^[0-9]+(?:st|nd|rd|th) +(?:half|quarter|period|inning|set)(?= |\z)"
)


def aggregate_settled_legs(legs: DataFrame, group_exprs: Columns) -> DataFrame:
    """Return the leg count, handle and revenue of the settled legs in each group."""
    return (
        legs.filter(IS_SETTLED)
        .groupBy(*to_aliased_columns(group_exprs))
        .agg(*to_aliased_columns(leg_totals()))
    )


def _aggregate_by_raw_names(legs: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate settled legs by raw columns, keeping sums exact, so lookups and string rules process fewer rows."""
    agg_exprs = {
        "legs": "count(*)",
        "gross_stake": "sum(gross_stake)",
        "ggr": "sum(ggr)",
    }
    return legs.filter(IS_SETTLED).groupBy(*columns).agg(*to_aliased_columns(agg_exprs))


def _aggregate_by_market(inputs: Inputs, *columns: str) -> DataFrame:
    return with_groupings(
        _aggregate_by_raw_names(inputs.legs(), *MARKET_KEY, *columns),
        inputs.table("market_groupings"),
    )


def _reaggregate_totals(
    totals: DataFrame, group_exprs: Columns, *names: str
) -> DataFrame:
    return totals.groupBy(*to_aliased_columns(group_exprs, *names)).agg(
        *to_aliased_columns({**leg_totals(), "legs": "sum(legs)"})
    )


def sport_groups(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by sport and competition group, using the curated lookup with league rules as fallback."""
    return _reaggregate_totals(
        _aggregate_by_market(Inputs(spark, source)),
        labels.sport(),
        "sport_group",
        "competition_group",
    )


def sport_names(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by raw sport name and its normalised reporting name."""
    group_exprs = {
        "raw_sport": "sport_name",
        "sport_name": labels.sport()["sport_name"],
    }
    return _reaggregate_totals(_aggregate_by_market(Inputs(spark, source)), group_exprs)


def market_groups(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by channel and market group, reporting teasers and odds boosts separately."""
    market_totals = _aggregate_by_market(
        Inputs(spark, source), "channel", "price_type_code"
    )
    return _reaggregate_totals(
        market_totals, {"channel": "channel", **labels.market_columns()}
    )


def time_to_off_bands(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by the time between placement and event start."""
    return aggregate_settled_legs(
        with_local_time_columns(Inputs(spark, source).legs()), labels.timing_columns()
    )


def bet_shape_labels(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by bet type (straight, parlay, same-game parlay), leg count and cash-out status."""
    return aggregate_settled_legs(Inputs(spark, source).legs(), labels.shape())


def price_limit_bands(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by odds, percentage of the bet limit used and customer stake factor."""
    return aggregate_settled_legs(Inputs(spark, source).legs(), labels.band_columns())


def shop_labels(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled retail legs by shop, retail channel and customer monitoring status."""
    legs = (
        Inputs(spark, source)
        .legs([RETAIL])
        .selectExpr("*", *to_select_exprs(labels.monitoring_columns()))
    )
    shop_totals = _aggregate_by_raw_names(
        legs,
        "channel",
        "state_code",
        "business_unit_name",
        "shop_channel",
        "monitored_yn",
    )
    return _reaggregate_totals(
        shop_totals, {**labels.shop(), "monitored_yn": "monitored_yn"}
    )


def local_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs by channel, reporting month, week and day, state-local settlement date and event date."""
    return aggregate_settled_legs(
        with_local_time_columns(Inputs(spark, source).legs()),
        {"channel": "channel", **labels.calendar_columns()},
    )


def period_market_handle(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate settled legs on period markets (halves, quarters, etc.) by raw sport name and game period."""
    legs = (
        Inputs(spark, source)
        .legs()
        .filter(f"market_name RLIKE {literal(GAME_PERIOD_PATTERN)}")
    )
    period_expr = f"lower(regexp_replace(regexp_substr(market_name, {literal(GAME_PERIOD_PATTERN)}), ' +', ' '))"
    market_totals = _aggregate_by_raw_names(legs, "sport_name", "market_name")
    return _reaggregate_totals(
        market_totals, {"sport_name": "sport_name", "game_period": period_expr}
    )


def display_names_detail_gate(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Return settled online legs with dashboard display names, masking detail columns past the retention period."""
    legs = mask_expired_detail(
        Inputs(spark, source).table(ONLINE.table).filter(IS_SETTLED), run
    )
    return legs.selectExpr(
        "bet_id",
        "leg_id",
        "settled_day_local",
        *to_select_exprs(labels.display_columns()),
    )
