"""Mart dimensions as expressions over conformed legs.

Each function returns a group of related label expressions keyed by column name. The staging job uses all of them and
reports select the ones they group by, which keeps the two consistent.
"""

from __future__ import annotations

from tallybook.channels import ONLINE, channel_has_trait
from tallybook.functions import vocabulary as words
from tallybook.functions.classify import bucketize, decode, coalesce, flag, rules
from tallybook.functions.clock import (
    MINUTE,
    boundaries,
    elapsed,
    to_local_date,
    period_start,
)
from tallybook.functions.expressions import Columns, Sql, literal
from tallybook.functions.text import contains_any, lowercase_connectors, title_case
from tallybook.params import ORIGINAL_CONVENTIONS, Conventions

OTHER = literal(words.OTHER)


def origin() -> Columns:
    return {
        "source_id": "upper(source_system)",
        "state_id": "upper(state_code)",
        "channel": "channel",
    }


def shop_name_override() -> Sql:
    """Return the name override for the leg's shop, or null if none applies."""
    state_overrides = {
        f"business_unit_name = {literal(raw_name)} AND state_code = {literal(state)}": name
        for (raw_name, state), name in words.STATE_SHOP_OVERRIDES.items()
    }
    return coalesce(
        rules(state_overrides), decode("business_unit_name", words.SHOP_ALIASES)
    )


def shop() -> Columns:
    """Return the shop name and retail channel, or empty strings for non-retail channels."""
    return {
        "shop_name": _retail_only_label(
            coalesce(shop_name_override(), title_case("business_unit_name"))
        ),
        "retail_channel": _retail_only_label(title_case("shop_channel")),
    }


def monitoring_columns() -> Columns:
    """Return the retail customer's monitoring status, or an empty string for non-retail channels."""
    return {
        "monitored_yn": _retail_only_label(
            flag("mc_code IS NOT NULL", "Monitored", words.OTHER)
        )
    }


def _retail_only_label(label: Sql) -> Sql:
    return f"if({channel_has_trait('has_shops')}, {label}, '')"


def local_time_columns(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return the settlement date, event date and minutes to event start in the reporting time zone.

    Add these columns once, before applying ``calendar_columns`` or ``timing_columns``, which depend on them.
    """
    zone = conventions.zone
    time_diff = boundaries if conventions.count_minute_boundaries else elapsed
    return {
        "settled_on": to_local_date("settled_ts", zone),
        "event_on": to_local_date("event_start_ts", zone),
        "minutes_to_off": time_diff("placed_ts", "event_start_ts", MINUTE, zone),
    }


def calendar_columns() -> Columns:
    """Return the reporting calendar periods, plus the settlement day in the state's local time zone."""
    return {
        **{
            f"settled_{unit}": period_start("settled_on", unit)
            for unit in ("month", "week", "day")
        },
        "settled_day_local": "settled_day_local",
        "event_date": period_start("event_on", "day"),
    }


def timing_columns() -> Columns:
    """Return labels for when a leg was placed relative to the start of its event."""
    overflow_label = words.MINUTES_TO_OFF_OVERFLOW_LABEL
    band = bucketize(
        "minutes_to_off",
        words.MINUTES_TO_OFF_BANDS,
        above=overflow_label,
        missing=overflow_label,
    )
    return {
        "in_play_yn": flag("in_play", words.IN_PLAY, "Pre-Match"),
        "time_to_off": f"if(in_play, {literal(words.IN_PLAY)}, {band})",
    }


def market_lookup_columns(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return curated labels for a market lookup row, null where missing. Computed before the join, not per leg."""
    has_boost_in_name = contains_any(
        "market_name", ["boost"], conventions.patterns_ignore_case
    )
    return {
        "curated_sport": "sport",
        "curated_sport_group": coalesce(
            f"nullif(sport_group_2, {OTHER})",
            rules({"competition_group = 'NHL'": "NHL"}),
        ),
        "curated_competition_group": "competition_group",
        "curated_market_group": coalesce(
            rules({"oddsboost_yn = 'Y'": words.ODDS_BOOST}),
            "market_group",
            rules({has_boost_in_name: words.ODDS_BOOST}),
        ),
    }


def college_league(ignore_case: bool = True) -> Sql:
    """Return the sport's college league for college competitions, otherwise null."""
    is_college = contains_any("competition_name", words.COLLEGE_KEYWORDS, ignore_case)
    return f"if({is_college}, {decode('sport_name', words.COLLEGE_LEAGUES)}, NULL)"


def sport(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return curated labels from the lookup, falling back to labels derived from the raw sport and competition."""
    major_league_cases = {
        f"sport_name = {literal(sport_name)} AND competition_name = {literal(competition)}": name
        for (sport_name, competition), name in words.LEAGUES.items()
    }
    league = coalesce(
        rules(major_league_cases), college_league(conventions.patterns_ignore_case)
    )
    standalone_group = decode("sport_name", words.STANDALONE_SPORTS, words.OTHER)
    return {
        "sport_group": coalesce("curated_sport_group", league, standalone_group),
        "sport_name": coalesce(
            "curated_sport", decode("sport_name", words.SPORT_ALIASES, words.OTHER)
        ),
        "competition_group": coalesce("curated_competition_group", league, OTHER),
    }


def market_columns() -> Columns:
    teaser_label = decode("price_type_code", {"Teasers": [words.TEASER_CODE]})
    return {"market_group": coalesce(teaser_label, "curated_market_group", OTHER)}


def display_columns(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return dashboard display names and selection-level detail columns."""
    competition = title_case("competition_name")
    if not conventions.title_online_competitions:
        competition = (
            f"if(channel = {literal(ONLINE.name)}, competition_name, {competition})"
        )
    return {
        "competition_name": competition,
        "event_name": lowercase_connectors(
            title_case("event_name"), words.EVENT_CONNECTORS
        ),
        "market_name": title_case("market_name"),
        "handicap_value": "handicap_value",
        "selection_name": title_case("selection_name"),
        **{
            name: f"CAST({name} AS string)"
            for name in ("event_id", "market_id", "selection_id")
        },
    }


def shape(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return the bet type, leg count and cash-out labels."""
    is_same_game_parlay = (
        f"price_type_code = {literal(words.SAME_GAME_CODE)} AND leg_numbers > 1"
    )
    standard_bet_type = flag(
        "bet_type = 'straight' AND leg_numbers = 1", "Straight", "Parlay"
    )
    leg_count = coalesce(
        decode("leg_numbers", words.LEG_COUNT_LABELS),
        bucketize("leg_numbers", words.LEG_COUNT_BANDS, words.LEG_COUNT_OVERFLOW_LABEL),
    )
    return {
        "bet_type": f"if({is_same_game_parlay}, {flag('is_same_game_plus', 'SGP+', 'SGP')}, {standard_bet_type})",
        "leg_count": (
            leg_count
            if conventions.label_low_leg_counts
            else f"if(leg_numbers > 0, {leg_count}, NULL)"
        ),
        "cashout_yn": flag("cashed_out", "CashOut", "No C/O"),
    }


def band_columns(conventions: Conventions = ORIGINAL_CONVENTIONS) -> Columns:
    """Return bands for the odds, bet limit usage and stake factor (the customer's limit multiplier)."""
    price_band = bucketize(
        "leg_price",
        words.PRICE_BANDS,
        words.PRICE_OVERFLOW_LABEL,
        conventions.missing_price,
    )
    limit_usage_band = bucketize(
        "percent_max_bet",
        words.LIMIT_USAGE_BANDS,
        words.LIMIT_USAGE_OVERFLOW_LABEL,
        conventions.missing_percent,
    )
    stake_factor_band = bucketize(
        "stake_factor",
        words.STAKE_FACTOR_BANDS,
        words.STAKE_FACTOR_OVERFLOW_LABEL,
        conventions.missing_stake_factor,
    )
    return {
        "price_group": price_band,
        "percent_max": limit_usage_band,
        "stake_factor_group": f"if(stake_factor = 1, {literal(words.STANDARD_STAKE_FACTOR)}, {stake_factor_band})",
    }


def promotion_columns() -> Columns:
    return {
        "free_bet_yn": flag("free_bet > 0", "Free Bet", "Cash Bet"),
        "profit_boost_yn": flag("is_profit_boost", "Profit Boost", "Unboosted"),
    }


def liability_columns() -> Columns:
    """Return the joined profile's risk category on the only platform with profiles, otherwise an empty string."""
    supports_profiles = f"{channel_has_trait('has_profiles')} AND source_system = {literal(words.PROFILED_PLATFORM)}"
    return {
        "liability_group": f"if({supports_profiles}, {coalesce('liability_group', literal(words.UNREVIEWED))}, '')"
    }


def margin_populated_columns() -> Columns:
    return {"em_populated_yn": flag("margin IS NULL", "N", "Y")}
