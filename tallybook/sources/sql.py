"""Shared SQL fragments for the DuckDB reference queries, which compute expected results independently of Spark.

Each package defines its queries in its own ``sql`` module. They are used only by tests, to verify job output.
"""


def new_york(timestamp: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {timestamp}))"


def title(expr: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({expr}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


# legs: union of all channels; settled: closed with a result; reportable: settled legs from real customer accounts.
LEGS_CTE = """
legs AS (
    SELECT 'US Online' AS channel, 'us' AS leg_feed, leg_id::VARCHAR AS leg_key, * FROM legs_online
    UNION ALL BY NAME
    SELECT 'US Retail' AS channel, 'us' AS leg_feed, rtrim(leg_id::VARCHAR, '0') AS leg_key, *,
        coalesce(promo_redeemed, 0) AS free_bet, ggr AS trading_revenue
    FROM legs_retail
    UNION ALL BY NAME
    SELECT 'Canada Online' AS channel, 'ca' AS leg_feed, leg_id::VARCHAR AS leg_key, * FROM legs_canada
),
settled AS (FROM legs WHERE bet_status = 'c' AND bet_result IN ('won', 'lost', 'void')),
reportable AS (
    FROM settled
    WHERE CASE channel WHEN 'US Online' THEN state_code <> 'fd' AND is_test_account IS NOT TRUE
                       WHEN 'Canada Online' THEN is_test_account IS FALSE
                       ELSE true END
)"""

LEG_TOTALS = "count(*) AS legs, sum(gross_stake)::DOUBLE AS gross_handle, sum(ggr)::DOUBLE AS finance_revenue"

# Join clauses and conditions from legs (l) to market groupings (g), risk features (r) and point-in-time profiles (p).
JOIN_GROUPING = """LEFT JOIN market_groupings g
    ON g.sport_name = l.sport_name AND g.competition_name = l.competition_name AND g.market_name = l.market_name"""
ON_FEATURES = "r.feed = l.leg_feed AND r.bet_id = l.bet_id AND r.placed_ts = l.placed_ts AND r.leg_id = l.leg_key"
JOIN_FEATURES = f"LEFT JOIN (FROM risk_features WHERE feed = 'ca' OR placed_ts > '2024-10-04') r ON {ON_FEATURES}"
ON_PROFILE = """p.user_id = l.user_id AND p.state_code = l.state_code
    AND p.start_ts <= l.placed_ts AND l.placed_ts < p.end_ts"""
