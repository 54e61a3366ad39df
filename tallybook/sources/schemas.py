"""Declared schemas of the inputs and the marts, as ordered mappings from column name to SQL type.

Timestamps are timezone-naive: UTC in the inputs and local time in the reporting time zone in the marts.
"""

from __future__ import annotations

from collections.abc import Mapping

from tallybook.functions.expressions import quoted

Schema = Mapping[str, str]

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
RATIO = "decimal(18,6)"

LEG_FIELDS = {
    "bet_id": "bigint",
    "leg_id": "bigint",
    "source_system": TEXT,
    "state_code": TEXT,
    "placed_ts": TIME,
    "settled_ts": TIME,
    "settled_day_local": "date",
    "updated_ts": TIME,
    "bet_status": TEXT,
    "bet_result": TEXT,
    "sport_name": TEXT,
    "competition_name": TEXT,
    "market_name": TEXT,
    "event_name": TEXT,
    "selection_name": TEXT,
    "event_id": "bigint",
    "market_id": "bigint",
    "selection_id": "bigint",
    "event_start_ts": TIME,
    "handicap_value": RATIO,
    "bet_type": TEXT,
    "price_type_code": TEXT,
    "is_same_game_plus": "boolean",
    "leg_numbers": "int",
    "in_play": "int",
    "cashed_out": "int",
    "leg_price": RATIO,
    "percent_max_bet": RATIO,
    "stake_factor": RATIO,
    "bet_portion": RATIO,
    "gross_stake": MONEY,
    "ggr": MONEY,
}
ACCOUNT_FIELDS = {
    "free_bet": MONEY,
    "trading_revenue": MONEY,
    "is_profit_boost": "boolean",
    "price_actual": RATIO,
    "price_unboosted": RATIO,
    "user_id": "bigint",
    "is_test_account": "boolean",
}
SHOP_FIELDS = {"business_unit_name": TEXT, "shop_channel": TEXT, "mc_code": TEXT}

DIMENSIONS = {
    "source_id": TEXT,
    "state_id": TEXT,
    "channel": TEXT,
    "shop_name": TEXT,
    "retail_channel": TEXT,
    "monitored_yn": TEXT,
    "settled_month": TIME,
    "settled_week": TIME,
    "settled_day": TIME,
    "settled_day_local": "date",
    "sport_group": TEXT,
    "sport_name": TEXT,
    "competition_group": TEXT,
    "competition_name": TEXT,
    "event_name": TEXT,
    "event_date": TIME,
    "market_group": TEXT,
    "market_name": TEXT,
    "handicap_value": RATIO,
    "selection_name": TEXT,
    "event_id": TEXT,
    "market_id": TEXT,
    "selection_id": TEXT,
    "in_play_yn": TEXT,
    "time_to_off": TEXT,
    "bet_type": TEXT,
    "leg_count": TEXT,
    "cashout_yn": TEXT,
    "price_group": TEXT,
    "percent_max": TEXT,
    "free_bet_yn": TEXT,
    "profit_boost_yn": TEXT,
    "stake_factor_group": TEXT,
    "liability_group": TEXT,
    "em_populated_yn": TEXT,
}
MEASURES = {
    "bet_count": "decimal(18,4)",
    "gross_handle": MONEY,
    "free_bet_handle": MONEY,
    "finance_revenue": MONEY,
    "trading_revenue": MONEY,
    "exp_handle": MONEY,
    "exp_revenue": MONEY,
    "finance_exp_revenue": MONEY,
    "override_handle": MONEY,
    "override_exp_revenue": MONEY,
    "matched_flagged_stake": MONEY,
    "matched_all_stake": MONEY,
}
DETAIL_COLUMNS = (
    "handicap_value",
    "selection_name",
    "event_id",
    "market_id",
    "selection_id",
)
DAILY_ONLY_COLUMNS = (
    "settled_week",
    "settled_day",
    "settled_day_local",
    "competition_name",
    "event_name",
    "event_date",
    "market_name",
    *DETAIL_COLUMNS,
    "leg_count",
)
MONTHLY_DIMENSIONS = {
    name: dtype for name, dtype in DIMENSIONS.items() if name not in DAILY_ONLY_COLUMNS
}
DAILY_MART = {**DIMENSIONS, **MEASURES}
MONTHLY_MART = {**MONTHLY_DIMENSIONS, **MEASURES}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "legs_online": {**LEG_FIELDS, **ACCOUNT_FIELDS},
    "legs_retail": {**LEG_FIELDS, "promo_redeemed": MONEY, **SHOP_FIELDS},
    "legs_canada": {**LEG_FIELDS, **ACCOUNT_FIELDS},
    "risk_features": {
        "bet_id": "bigint",
        "leg_id": TEXT,
        "placed_ts": TIME,
        "feed": TEXT,
        "base_margin": RATIO,
        "override_margin": RATIO,
        "matched_accounts": "bigint",
        "matched_vol": MONEY,
        "limit_accounts": "bigint",
        "limit_vol": MONEY,
        "flagged_accounts": "bigint",
        "flagged_vol": MONEY,
    },
    "market_groupings": {
        "sport_name": TEXT,
        "competition_name": TEXT,
        "market_name": TEXT,
        "sport": TEXT,
        "sport_group_2": TEXT,
        "competition_group": TEXT,
        "market_group": TEXT,
        "oddsboost_yn": TEXT,
    },
    "customer_profiles": {
        "user_id": "bigint",
        "state_code": TEXT,
        "start_ts": TIME,
        "end_ts": TIME,
        "liability_group": TEXT,
    },
    "daily_mart": DAILY_MART,
    "deposits": {
        "deposit_id": "bigint",
        "user_id": "bigint",
        "product": TEXT,
        "product_id": TEXT,
        "deposit_ts": TIME,
        "complete_ts": TIME,
        "payment_method": TEXT,
        "deposit_amount": MONEY,
        "payment_status": TEXT,
        "processor_transaction_id": TEXT,
    },
    "gateway_transactions": {
        "transaction_id": TEXT,
        "merchant_account_id": TEXT,
        "requested_amount": MONEY,
        "amount_authorized": MONEY,
        "amount_submitted": MONEY,
        "currency": TEXT,
        "instrument_type": TEXT,
        "card_type": TEXT,
        "issuing_bank": TEXT,
        "transaction_status": TEXT,
        "response_code": TEXT,
        "response_text": TEXT,
        "response_type": TEXT,
        "rejection_reason": TEXT,
        "issuing_country": TEXT,
        "card_bin": TEXT,
        "network_token": TEXT,
        "healthcare": TEXT,
        "debit": TEXT,
    },
    "verified_users": {"user_id": "bigint", "state_code": TEXT},
    "identifier_map": {"src_schema": TEXT, "mapping_json": TEXT},
    "identifier_requests": {
        "request_id": "bigint",
        "file_name": TEXT,
        "dotted_name": TEXT,
    },
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def validate_schema(table: str, actual_schema: Schema, expected_schema: Schema) -> None:
    """Raise ``SchemaMismatchError`` for missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {name.lower(): dtype for name, dtype in actual_schema.items()}
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
