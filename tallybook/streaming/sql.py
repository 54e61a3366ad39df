"""DuckDB reference queries that the tests compare with each streaming query's final output."""

from tallybook.functions.sql import market_group
from tallybook.payments.sql import CARDS_CTE, FEES
from tallybook.plans.sql import IS_CURRENT_VERSION
from tallybook.sources.sql import (
    JOIN_GROUPING,
    LEG_TOTALS,
    LEGS_CTE,
    ON_FEATURES,
    new_york,
)

STREAM_REFRESH_SCOPE = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, count(*) AS row_count, max(updated_ts) AS last_updated_ts,
    max(updated_ts) >= '2025-11-01' AS needs_refresh
FROM legs WHERE settled_day_local IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_TOTALS = f"""
WITH {LEGS_CTE}
SELECT {new_york("settled_ts")}::DATE AS settled_day, upper(state_code) AS state_id, {market_group()} AS market_group,
    {LEG_TOTALS}
FROM reportable l {JOIN_GROUPING} WHERE channel = 'US Online' AND settled_ts IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_CORRECTED_TOTALS = f"""
SELECT settled_day_local, {LEG_TOTALS}
FROM (FROM legs_online QUALIFY {IS_CURRENT_VERSION})
WHERE settled_day_local IS NOT NULL AND bet_status = 'c' AND bet_result IN ('won', 'lost', 'void') GROUP BY ALL
"""

STREAM_LEG_RISK_MATCH = f"""
WITH {LEGS_CTE}
SELECT l.bet_id, l.leg_id, l.placed_ts, updated_ts, gross_stake, coalesce(override_margin, base_margin) AS margin
FROM legs l JOIN risk_features r ON {ON_FEATURES} WHERE channel = 'US Online'
"""

STREAM_CARD_FEES = f"""
WITH {CARDS_CTE} SELECT deposit_id, deposit_date, processor, {FEES}, kyc_state
FROM attempts WHERE deposit_ts >= '2023-01-01'
"""

STREAM_DECLINE_RATE_WINDOWS = f"""
WITH {CARDS_CTE}
SELECT time_bucket(INTERVAL 6 HOUR, deposit_ts) - to_hours(back) AS window_start, merchant_account_id,
    count(*) AS attempts, count(*) FILTER (is_declined) AS declines, avg(is_declined::INT) AS decline_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM attempts) GROUP BY ALL
"""

STREAM_DEPOSIT_BURSTS = """
WITH marked AS (
    SELECT *, if(deposit_ts <= lag(deposit_ts) OVER (PARTITION BY user_id ORDER BY deposit_ts) + INTERVAL 30 MINUTE,
        0, 1)
        AS opens
    FROM (SELECT DISTINCT * FROM deposits WHERE user_id IS NOT NULL)
)
SELECT user_id, min(deposit_ts) AS first_ts, max(deposit_ts) AS last_ts, count(*) AS attempts,
    count(*) FILTER (payment_status = 'failed') AS failures,
    coalesce(sum(deposit_amount) FILTER (payment_status = 'completed'), 0)::DOUBLE AS completed_amount
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY deposit_ts) AS burst FROM marked)
GROUP BY user_id, burst
"""
