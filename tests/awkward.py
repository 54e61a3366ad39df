"""Random input tables with many edge cases: nulls, duplicates, ties, boundary values, DST changes and near matches.

All values are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tallybook.migration.mapping import TARGET_FIELDS
from tallybook.sources.schemas import INPUT_SCHEMAS

ROWS = {
    "legs_online": 900,
    "legs_retail": 300,
    "legs_canada": 300,
    "risk_features": 2500,
    "market_groupings": 250,
    "customer_profiles": 700,
    "daily_mart": 300,
    "deposits": 400,
    "gateway_transactions": 300,
    "verified_users": 8,
    "identifier_requests": 60,
}

# Rows that share a key are exact duplicates; the lookup tables have no duplicates at all.
KEYS = {
    "risk_features": ["bet_id", "leg_id", "placed_ts", "feed"],
    "market_groupings": ["sport_name", "competition_name", "market_name"],
    "deposits": ["deposit_id"],
    "gateway_transactions": ["transaction_id"],
    "verified_users": ["user_id"],
    "identifier_requests": ["request_id"],
}
REQUIRED_LEG_COLUMNS = "bet_id leg_id source_system placed_ts updated_ts bet_status bet_portion gross_stake ggr".split()
NON_NULL_COLUMNS = {
    **dict.fromkeys(
        ["legs_online", "legs_retail", "legs_canada"], REQUIRED_LEG_COLUMNS
    ),
    "customer_profiles": ["user_id", "start_ts"],
    "daily_mart": "channel sport_group bet_type gross_handle finance_revenue exp_handle matched_flagged_stake".split(),
    "deposits": ["deposit_ts"],
    "identifier_requests": ["file_name"],
}

CUTOFFS = [
    "2025-11-01",
    "2025-11-02 06:00",
    "2025-03-09 07:00",
    "2025-03-09 02:30",
    "2024-10-04",
]
OTHER_TIMES = [
    "2024-08-01 04:00",
    "2025-10-21",
    "2025-11-04",
    "2023-01-01",
    "1999-12-31",
    "2031-01-01",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0,
    60,
    -60,
    1e-6,
    -1e-6,
    59.5,
    1800,
    3600,
    3600.000001,
    86_400,
]
TRANSACTIONS = [f"t{i}" for i in range(150)]

VALUES = {
    "bet_id": range(-3, 40),
    "leg_id": [0, 1, 1, 2, 10, 20, 100, -10],
    "source_system": ["v2", "v2", "V2", "v1", ""],
    "state_code": ["nj", "nj", "NJ", "fd", "FD", "md", ""],
    "bet_status": [*"cccccc", "C", "o"],
    "bet_result": ["won", "won", "lost", "lost", "void", "push", "WON"],
    "sport_name": [
        "football",
        "basketball",
        "hockey",
        "golf",
        "Golf",
        " golf",
        "mma",
        "",
    ],
    "competition_name": ["nfl", "nba", "nhl", "NCAA x", "college", ""],
    "market_name": [
        "1st half",
        "2ND  Quarter x",
        "3rd set\n",
        " 1st half",
        "1st halftime",
        "Boost",
        "boost me",
        "",
    ],
    "event_name": ["a at b v c", "A AT at B", "é v v ö", "x-y o'z", "🎲 a", "￮ b", ""],
    "user_id": [1, 1, 1, 2, 3, 4, 5, 6, -7, 2**62],
    "event_id": [1, 2, 3],
    "market_id": [0, 1],
    "selection_id": [1, 2],
    "bet_type": ["straight", "Straight", "parlay"],
    "price_type_code": ["l", "sgm", "t"],
    "leg_numbers": [1, 1, 1, 1, 2, 6, 7, 16, 0, -1],
    "in_play": [0, 0, -1, 1],
    "cashed_out": [0, 0, -1, 1],
    "leg_price": [-2, 0, 1, 1.5, 1.9, 2.1, 3.33, 7, 15, 51, 52],
    "percent_max_bet": [-1, 0.1, 0.3, 0.8, 0.800001, 1, 1.2],
    "stake_factor": [0, 0.1, 0.3, 0.5, 1, 2],
    "bet_portion": [1, 0.5, 0.333333, 0.00005, 0, -0.00005],
    "price_actual": [-1, 0, 2, 3.3],
    "price_unboosted": [0, 1.7, 2],
    "business_unit_name": ["zest! casino", "dunlo's", "x  y"],
    "feed": ["us", "us", "ca", "US"],
    "base_margin": [-0.1, 0, 0.0455, 0.333333],
    "override_margin": [0.0005, 0.2],
    "matched_accounts": [-10, 0, 3, 10],
    "limit_accounts": [-2, 0, 1, 2],
    "flagged_accounts": [-1, 0, 1],
    "matched_vol": [-100, 0, 100],
    "limit_vol": [-36, 35, 35.01],
    "flagged_vol": [45, 45.01],
    "sport_group_2": ["Other", "Racing", ""],
    "competition_group": ["NHL", "Cup"],
    "oddsboost_yn": ["Y", "y", "N"],
    "liability_group": ["Sharp", "Restricted", "VIP", "Unreviewed", "é", ""],
    "channel": ["US Online", "US Retail", "Canada Online", "it's another", ""],
    "em_populated_yn": ["Y", "N"],
    "in_play_yn": ["In-Play", "Pre-Match"],
    "deposit_id": range(10_000),
    "payment_method": [*["card_gateway"] * 4, "Card_Gateway", "wallet"],
    "payment_status": ["completed", "completed", "failed", "Failed"],
    "processor_transaction_id": TRANSACTIONS,
    "transaction_id": TRANSACTIONS,
    "merchant_account_id": ["book_tf", "BOOK_TF", "book_bank", "book_east", "xWPx"],
    "instrument_type": [*["credit_card"] * 3, "apple_pay_card", "bank_account"],
    "card_type": ["Visa", "AMERICAN EXPRESS visa", "x", ""],
    "transaction_status": [
        "settled",
        "settling",
        "processor_declined",
        "gateway_rejected",
    ],
    "response_code": ["1", "é", "🎲", "￮"],
    "request_id": range(10_000),
    "dotted_name": [
        "s.t",
        "s.t.",
        "s.t.c",
        "s.t.d",
        "s.t.é",
        "s.e",
        "S.t",
        "s..",
        "..",
        ".t.c",
        "s",
        "s.t.c.d",
    ],
}
FEATURE_LEG_IDS = [
    "1",
    "1",
    "2",
    "",
    "01",
    " 1 ",
    "1\n",
    "1.0",
    "-1",
    "0",
    "9" * 18,
    "9" * 19,
]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **{table: _random_rows(rng, table) for table in ROWS},
        "identifier_map": _identifier_map(),
    }


def _random_rows(rng: random.Random, table: str) -> list[dict]:
    rows = [
        {column: _random_value(rng, table, column) for column in INPUT_SCHEMAS[table]}
        for _ in range(ROWS[table])
    ]
    if table in KEYS:
        rows = list(
            {tuple(row[column] for column in KEYS[table]): row for row in rows}.values()
        )
    has_duplicates = table == "deposits" or table not in KEYS
    return rows + rng.choices(rows, k=len(rows) // 5) if has_duplicates else rows


def _random_value(rng: random.Random, table: str, column: str) -> object:
    dtype = INPUT_SCHEMAS[table][column]
    if (
        column not in NON_NULL_COLUMNS.get(table, []) + KEYS.get(table, [])
        and rng.random() < 0.1
    ):
        return None
    if column in VALUES:
        value = rng.choice(
            FEATURE_LEG_IDS
            if (table, column) == ("risk_features", "leg_id")
            else VALUES[column]
        )
        return str(value) if dtype == "string" else value
    if dtype in ("date", "timestamp_ntz"):
        base_ts = datetime.fromisoformat(rng.choice(CUTOFFS * 3 + OTHER_TIMES))
        ts = base_ts + timedelta(seconds=rng.choice(OFFSET_SECONDS))
        if table == "daily_mart":
            ts = datetime(ts.year, ts.month, 1 if column == "settled_month" else ts.day)
        return ts.date() if dtype == "date" else ts
    if dtype == "boolean":
        return rng.random() < 0.25
    return rng.choice(
        [-10, 0, 0.01, 5, 10, 123_456.78]
        if dtype.startswith("decimal")
        else ["a", "a", "B b", ""]
    )


def _identifier_map() -> list[tuple]:
    def target(*fields: str) -> dict:
        return dict(zip(TARGET_FIELDS, fields))

    columns = {
        "c": target("a", "b", "🎲", "d"),
        "d": target("a", "b", "￮", ""),
        "é": target("A", "b", "🎲", "D"),
    }
    schemas = {
        "s": {"t": columns, "e": {}, "": {"": target()}},
        "": {"t": {"c": target("a", "b", "c", "d")}},
    }
    return [(name, json.dumps(tables)) for name, tables in schemas.items()]
