"""Edge-case tests for the labels, measures and joins applied to bet legs in staging."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from tallybook.functions.filters import HAS_DAY
from tallybook.operators.joins import DuplicateKeyError
from tallybook.params import CONVERTED_CONVENTIONS, CUTOVER_RUN, ORIGINAL_CONVENTIONS
from tallybook.plans import sql
from tallybook.plans.staging import validate_sources, stage
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART
from tests.builders import features, leg, write_tables
from tests.support import assert_matches_sql

BOOST = {"is_profit_boost": True, "price_actual": 3, "price_unboosted": 2}
SCORED = {"base_margin": 0.1}
LIKE_BETS = {"matched_accounts": 10, "matched_vol": 100}

# Case name -> (online leg overrides, risk features, expected values in the single staged row).
STAGING_CASES = {
    "price on an edge": ({"leg_price": 3.33}, None, {"price_group": "2.11 - 3.33"}),
    "price past an edge": (
        {"leg_price": 3.330001},
        None,
        {"price_group": "3.34 - 7.00"},
    ),
    "no price": ({"leg_price": None}, None, {"price_group": None}),
    "no limit share": ({"percent_max_bet": None}, None, {"percent_max": None}),
    "no stake factor": ({"stake_factor": None}, None, {"stake_factor_group": "1.00"}),
    "stake factor just under one": (
        {"stake_factor": 0.999999},
        None,
        {"stake_factor_group": "0.31 - 0.99"},
    ),
    "zero legs": (
        {"leg_numbers": 0},
        None,
        {"leg_count": "5-6 legs", "bet_type": "Parlay"},
    ),
    "unknown legs": ({"leg_numbers": None}, None, {"leg_count": None}),
    "same game": (
        {"price_type_code": "sgm", "leg_numbers": 16},
        None,
        {"bet_type": "SGP", "leg_count": "16+ legs"},
    ),
    "flag of one": (
        {"in_play": 1, "cashed_out": 1},
        None,
        {"in_play_yn": "Pre-Match", "cashout_yn": "No C/O"},
    ),
    "live": (
        {"in_play": -1, "cashed_out": -1},
        None,
        {"time_to_off": "In-Play", "cashout_yn": "CashOut"},
    ),
    "no start": (
        {"event_start_ts": None},
        None,
        {"time_to_off": "3m +", "event_date": None},
    ),
    "placed after the start": (
        {"event_start_ts": "2025-09-01"},
        None,
        {"time_to_off": "0m - 30m"},
    ),
    "seconds over a boundary": (
        {"placed_ts": "2025-10-01 12:00:59", "event_start_ts": "2025-10-01 12:31:00"},
        None,
        {"time_to_off": "30m - 1h"},
    ),
    "late on the last of a month": (
        {"settled_ts": "2025-11-01 03:30"},
        None,
        {"settled_month": datetime(2025, 10, 1)},
    ),
    "college in capitals": (
        {"competition_name": "NCAA Bowl"},
        None,
        {"sport_group": "NCAAF"},
    ),
    "boost in the lookup": (
        {"market_name": "Big BOOST"},
        None,
        {"market_group": "OddsBoost", "sport_group": "NHL"},
    ),
    "boost outside the lookup": (
        {"market_name": "boost"},
        None,
        {"market_group": "Other", "sport_group": "NFL"},
    ),
    "last day with detail": (
        {"day": "2025-10-21"},
        None,
        {"selection_name": "Hawks", "event_id": "7"},
    ),
    "first day without detail": (
        {"day": "2025-10-20"},
        None,
        {"selection_name": None, "event_id": None},
    ),
    "unscored": (
        {},
        None,
        {"em_populated_yn": "N", "exp_revenue": 0, "free_bet_handle": None},
    ),
    "half a cent": ({}, {"base_margin": 0.0455}, {"exp_revenue": Decimal("0.46")}),
    "minus half a cent": (
        {},
        {"base_margin": -0.0455},
        {"exp_revenue": Decimal("-0.46")},
    ),
    "override alone": (
        {},
        {"override_margin": 0.2},
        {"em_populated_yn": "Y", "exp_handle": 0, "override_exp_revenue": 2},
    ),
    "override wins": ({}, {**SCORED, "override_margin": 0.2}, {"exp_revenue": 2}),
    "boosted": (BOOST, SCORED, {"exp_revenue": Decimal("-3.5")}),
    "boosted free bet": (
        {**BOOST, "free_bet": 10},
        SCORED,
        {"finance_exp_revenue": 1, "free_bet_yn": "Free Bet"},
    ),
    "boosted from zero": (
        {**BOOST, "price_unboosted": 0},
        SCORED,
        {"exp_handle": 10, "exp_revenue": None},
    ),
    "free bet without a price": (
        {"free_bet": 5},
        SCORED,
        {"exp_revenue": 1, "finance_exp_revenue": None},
    ),
    "share on the threshold": (
        {},
        {**LIKE_BETS, "limit_accounts": 1},
        {"matched_flagged_stake": 0},
    ),
    "share over the threshold": (
        {},
        {**LIKE_BETS, "flagged_vol": 45.01},
        {"matched_flagged_stake": 10},
    ),
    "no like volume": (
        {},
        {**LIKE_BETS, "matched_vol": 0, "limit_accounts": 9},
        {"matched_flagged_stake": 0},
    ),
    "unknown like accounts": (
        {},
        {"matched_vol": 10, "limit_vol": 9},
        {"matched_flagged_stake": 10, "matched_all_stake": 0},
    ),
    "padded feature key": ({}, {**SCORED, "leg_id": "01"}, {"em_populated_yn": "N"}),
    "wrong feed": ({}, {**SCORED, "feed": "ca"}, {"em_populated_yn": "N"}),
    "features too old": (
        {"placed_ts": "2024-10-04"},
        {**SCORED, "placed_ts": "2024-10-04"},
        {"em_populated_yn": "N"},
    ),
    "features just in time": (
        {"placed_ts": "2024-10-04 01:00"},
        {**SCORED, "placed_ts": "2024-10-04 01:00"},
        {"exp_handle": 10},
    ),
    "profile starts at placement": ({"user_id": 2}, None, {"liability_group": "VIP"}),
    "profile ends at placement": (
        {"user_id": 3},
        None,
        {"liability_group": "Unreviewed"},
    ),
    "two profiles": (
        {"user_id": 4},
        None,
        {"liability_group": "Watch", "gross_handle": 20, "bet_count": 2},
    ),
    "two profiles on the old platform": (
        {"user_id": 4, "source_system": "v1"},
        None,
        {"liability_group": "", "bet_count": 2},
    ),
}

CONVERTED_CASES = {
    "no price": {"price_group": "51.01 +"},
    "no limit share": {"percent_max": "> 100%"},
    "no stake factor": {"stake_factor_group": "0.31 - 0.99"},
    "zero legs": {"leg_count": None},
    "seconds over a boundary": {"time_to_off": "0m - 30m"},
    "late on the last of a month": {"settled_month": datetime(2025, 11, 1)},
    "college in capitals": {"sport_group": "Other", "competition_name": "NCAA Bowl"},
    "boost in the lookup": {"market_group": "Other"},
    "features just in time": {"exp_handle": 0},
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    indexed_cases = list(enumerate(STAGING_CASES.items()))
    return write_tables(
        tmp_path_factory.mktemp("edges"),
        legs_online=[
            *[
                leg(bet_id, event_name=name, **leg_overrides)
                for bet_id, (name, (leg_overrides, _, _)) in indexed_cases
            ],
            leg(100, event_name="online unflagged", is_test_account=None),
            leg(101, event_name="online in house", state_code="fd"),
            leg(102, event_name="online stateless", state_code=None),
            *[
                leg(
                    200 + n,
                    event_name="pooled",
                    user_id=5,
                    placed_ts=f"2025-09-{1 + n % 28:02}",
                )
                for n in range(70)
            ],
        ],
        legs_retail=[
            *[
                leg(103, event_name="retail padded", leg_id=leg_id, promo_redeemed=5)
                for leg_id in (1, 10, 100)
            ],
            leg(
                104,
                event_name="retail shop",
                state_code="md",
                business_unit_name="zest! casino",
                mc_code="",
            ),
        ],
        legs_canada=[
            leg(105, event_name="canada unflagged", is_test_account=None),
            leg(106, event_name="canada old", placed_ts="2020-01-01", user_id=4),
        ],
        risk_features=[
            *[
                features(bet_id, **feature_values)
                for bet_id, (_, (_, feature_values, _)) in indexed_cases
                if feature_values
            ],
            features(103, **SCORED),
            features(106, feed="ca", placed_ts="2020-01-01", **SCORED),
        ],
        market_groupings=[
            ("football", "nfl", "Big BOOST", None, "Other", "NHL", None, "y")
        ],
        customer_profiles=[
            (2, "nj", "2025-10-01 12:00", "2199-12-31", "VIP"),
            (3, "nj", "2024-01-01", "2025-10-01 12:00", "VIP"),
            (4, "nj", "2019-01-01", "2199-12-31", "Watch"),
            (4, "nj", "2019-01-01", "2199-12-31", "Watch"),
            *[
                (
                    5,
                    "nj",
                    f"2025-09-{1 + n % 20:02}",
                    f"2025-09-{5 + n % 23:02}",
                    ["VIP", None][n % 2],
                )
                for n in range(140)
            ],
        ],
    )


def stage_rows_by_event(spark, source, conventions) -> dict[str, list[dict]]:
    rows_by_event = defaultdict(list)
    for row in stage(
        Inputs(spark, source), replace(CUTOVER_RUN, conventions=conventions), HAS_DAY
    ).collect():
        rows_by_event[row.event_name.lower()].append(row.asDict())
    return rows_by_event


@pytest.fixture(scope="module")
def staged(spark, source):
    return stage_rows_by_event(spark, source, ORIGINAL_CONVENTIONS)


@pytest.fixture(scope="module")
def converted(spark, source):
    return stage_rows_by_event(spark, source, CONVERTED_CONVENTIONS)


def assert_single_row_matches(rows: list[dict], expected: dict) -> None:
    assert [{column: row[column] for column in expected} for row in rows] == [expected]


@pytest.mark.parametrize("case", STAGING_CASES)
def test_staging_with_original_conventions(staged, case):
    assert_single_row_matches(staged[case], STAGING_CASES[case][2])


@pytest.mark.parametrize("case", CONVERTED_CASES)
def test_staging_with_converted_conventions(converted, case):
    assert_single_row_matches(converted[case], CONVERTED_CASES[case])


def test_applies_channel_specific_filters(staged):
    assert staged["online unflagged"]
    assert (
        not staged["canada unflagged"]
        and not staged["online in house"]
        and not staged["online stateless"]
    )


def test_retail_legs_share_features_and_have_no_free_bet_adjustment(staged):
    assert_single_row_matches(
        staged["retail padded"],
        {"exp_handle": 30, "finance_exp_revenue": 3, "free_bet_handle": 15},
    )
    assert_single_row_matches(
        staged["retail shop"],
        {"shop_name": "Zest! Casino Maryland", "monitored_yn": "Monitored"},
    )


def test_canada_uses_features_of_any_age_and_no_profiles(staged):
    assert_single_row_matches(
        staged["canada old"], {"exp_handle": 10, "liability_group": "", "shop_name": ""}
    )


def test_all_columns_match_reference_sql_with_profile_join_fan_out(spark, source):
    staged_df = stage(Inputs(spark, source), CUTOVER_RUN, HAS_DAY)
    assert dict(staged_df.dtypes) == DAILY_MART
    assert_matches_sql(staged_df, source, sql.BACKFILLED_DAILY)


def test_duplicate_market_lookup_key_fails_validation(spark, tables):
    duplicate_markets = [
        ("golf", "open", "winner", sport, None, None, None, "N")
        for sport in ("Golf", "Other")
    ]
    with pytest.raises(DuplicateKeyError, match="winner"):
        validate_sources(Inputs(spark, tables(market_groupings=duplicate_markets)))
