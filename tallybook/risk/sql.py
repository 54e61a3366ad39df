"""DuckDB reference queries that tests use to verify the risk jobs as of the cutover date."""

from tallybook.sources.sql import LEGS_CTE, ON_FEATURES, ON_PROFILE

LIABILITY_AT_PLACEMENT = f"""
SELECT bet_id, leg_id, l.user_id, placed_ts, gross_stake, start_ts AS profile_start_ts,
    if(source_system = 'v2', coalesce(p.liability_group, 'Unreviewed'), '') AS liability_group
FROM legs_online l LEFT JOIN customer_profiles p ON {ON_PROFILE}
"""

CUSTOMER_RISK_SUMMARY = f"""
WITH {LEGS_CTE},
results AS (
    SELECT user_id, count(DISTINCT l.bet_id) AS bets, sum(gross_stake)::DOUBLE AS gross_handle,
        sum(ggr)::DOUBLE AS finance_revenue,
        sum(if(percent_max_bet > 0.8, gross_stake, 0))::DOUBLE AS near_limit_handle,
        sum(gross_stake::DECIMAL(20, 2) * coalesce(base_margin, 0))::DOUBLE AS base_exp_revenue
    FROM reportable l LEFT JOIN risk_features r ON {ON_FEATURES}
    WHERE channel = 'US Online' AND user_id IS NOT NULL GROUP BY ALL
),
paid AS (
    SELECT user_id, sum(deposit_amount) AS amount
    FROM (SELECT DISTINCT * FROM deposits WHERE payment_status = 'completed') GROUP BY ALL
),
category AS (
    FROM customer_profiles WHERE start_ts <= '2025-11-04' AND end_ts > '2025-11-04'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_ts DESC, liability_group DESC NULLS LAST) = 1
)
SELECT results.*, coalesce(amount, 0)::DOUBLE AS deposited, coalesce(liability_group, 'Unreviewed') AS current_group
FROM results LEFT JOIN paid USING (user_id) LEFT JOIN category USING (user_id)
"""

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE singles AS (
    SELECT DISTINCT user_id, selection_id, placed_ts FROM legs_online
    WHERE leg_numbers = 1 AND percent_max_bet > 0.8 AND is_test_account IS NOT TRUE
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS partner
    FROM singles a JOIN singles b USING (selection_id)
    WHERE a.user_id <> b.user_id
        AND b.placed_ts BETWEEN a.placed_ts - INTERVAL 60 SECOND AND a.placed_ts + INTERVAL 60 SECOND
),
reachable AS (
    SELECT user_id, user_id AS member FROM links
    UNION SELECT reachable.user_id, partner FROM reachable JOIN links ON links.user_id = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size, max(direct) AS direct_links
FROM reachable JOIN (SELECT user_id, count(*) AS direct FROM links GROUP BY ALL) USING (user_id) GROUP BY ALL
"""
