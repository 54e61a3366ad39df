"""DuckDB reference queries that give tests the expected results of the data quality checks on the cutover date."""

from tallybook.functions.sql import EM_POPULATED
from tallybook.sources.schemas import DIMENSIONS
from tallybook.sources.sql import (
    JOIN_FEATURES,
    JOIN_GROUPING,
    LEGS_CTE,
    ON_FEATURES,
    ON_PROFILE,
)

LEG_VALIDATION = f"""
WITH {LEGS_CTE}
SELECT channel, bet_id, leg_id, updated_ts, concat_ws(',',
    if(in_play NOT IN (-1, 0) OR cashed_out NOT IN (-1, 0), 'bad_flag', NULL),
    if(leg_numbers < 1, 'bad_leg_count', NULL),
    if(leg_price >= 1, NULL, 'bad_price'),
    if(bet_status = 'c' AND (settled_ts IS NULL OR settled_day_local IS NULL), 'missing_settlement', NULL),
    if(gross_stake < 0, 'negative_stake', NULL),
    if(settled_ts < placed_ts, 'settled_before_placed', NULL)) AS reasons
FROM legs WHERE reasons <> ''
"""

REPORTABLE_LEG_FUNNEL = f"""
WITH {LEGS_CTE}
SELECT channel,
    CASE WHEN settled_day_local IS NULL THEN 'no_day'
         WHEN bet_status <> 'c' THEN 'not_closed'
         WHEN bet_result IS NULL OR bet_result NOT IN ('won', 'lost', 'void') THEN 'other_result'
         WHEN channel = 'US Online' AND coalesce(state_code, 'fd') = 'fd' THEN 'excluded_state'
         WHEN coalesce(is_test_account, channel = 'Canada Online') THEN 'test_account'
         ELSE 'reported' END AS outcome,
    count(*) AS legs, sum(gross_stake)::DOUBLE AS gross_handle
FROM legs GROUP BY ALL
"""

BET_INTEGRITY_CHECK = f"""
WITH {LEGS_CTE}
SELECT channel, bet_id, count(*) AS row_count, count(DISTINCT leg_id) AS distinct_legs, max(leg_numbers) AS stated_legs,
    sum(bet_portion)::DOUBLE AS portion_total
FROM legs GROUP BY ALL
HAVING row_count > distinct_legs OR stated_legs IS DISTINCT FROM distinct_legs OR abs(sum(bet_portion) - 1) > 0.0001
"""

LOAD_LATENESS = f"""
WITH {LEGS_CTE},
late AS (SELECT channel, gross_stake, (updated_ts::DATE - settled_ts::DATE)::INT AS days_late FROM legs)
SELECT channel, days_late, count(*) AS legs, sum(gross_stake)::DOUBLE AS gross_handle, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY channel ORDER BY days_late) AS share
    FROM late WHERE days_late IS NOT NULL)
GROUP BY ALL
"""

PROFILE_INTERVAL_AUDIT = """
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n, coalesce(start_ts < end_ts, false) AS usable FROM customer_profiles
),
related AS (
    SELECT a.n, a.user_id, a.state_code, a.start_ts, a.usable,
        coalesce(bool_or(b.n <> a.n AND b.start_ts < a.end_ts AND a.start_ts < b.end_ts), false) AS shares_time,
        coalesce(max(b.end_ts) FILTER (b.start_ts < a.start_ts) < a.start_ts, false) AS follows_gap
    FROM numbered a
    LEFT JOIN (FROM numbered WHERE usable) b ON b.user_id = a.user_id AND b.state_code IS NOT DISTINCT FROM a.state_code
    GROUP BY a.n, a.user_id, a.state_code, a.start_ts, a.usable
)
SELECT user_id, state_code, count(*) AS profile_rows, count(*) FILTER (NOT usable) AS invalid_rows,
    count(*) FILTER (usable AND shares_time) AS overlapping_rows,
    count(DISTINCT start_ts) FILTER (usable AND follows_gap) AS gaps
FROM related GROUP BY ALL
"""

PROFILE_DOUBLE_COUNT = f"""
WITH {LEGS_CTE},
covered AS (
    SELECT *, (SELECT count(*) FROM customer_profiles p WHERE {ON_PROFILE}) AS n
    FROM reportable l WHERE channel = 'US Online' AND settled_day_local IS NOT NULL
)
SELECT date_trunc('month', settled_day_local)::DATE AS local_month, count(*) AS legs,
    count(*) FILTER (n = 0) AS uncovered_legs, count(*) FILTER (n > 1) AS repeated_legs,
    sum(gross_stake)::DOUBLE AS true_handle, sum(gross_stake * greatest(n - 1, 0))::DOUBLE AS extra_handle,
    sum(ggr * greatest(n - 1, 0))::DOUBLE AS extra_revenue
FROM covered GROUP BY ALL
"""

RISK_FEATURE_COVERAGE = f"""
WITH {LEGS_CTE}
SELECT channel, date_trunc('month', l.placed_ts)::DATE AS placed_month, {EM_POPULATED} AS em_populated_yn,
    count(*) AS legs, count(r.feed) AS matched_legs, sum(gross_stake)::DOUBLE AS gross_handle
FROM settled l {JOIN_FEATURES} GROUP BY ALL
"""

RETAIL_LEG_KEY_COLLISIONS = f"""
WITH {LEGS_CTE}
SELECT l.bet_id, l.placed_ts, leg_key, array_to_string(list_sort(list(DISTINCT l.leg_id)), ',') AS leg_ids,
    sum(gross_stake)::DOUBLE AS gross_handle, count(r.feed) > 0 AS has_features
FROM legs l LEFT JOIN risk_features r ON {ON_FEATURES}
WHERE channel = 'US Retail' GROUP BY 1, 2, 3 HAVING count(DISTINCT l.leg_id) > 1
"""

RISK_KEY_AUDIT = f"""
WITH {LEGS_CTE},
compared AS (
    SELECT r.feed, r.bet_id, r.placed_ts, r.leg_id, count(l.bet_id) AS bet_legs,
        list(leg_key) FILTER (l.placed_ts = r.placed_ts) AS keys
    FROM risk_features r LEFT JOIN legs l ON l.leg_feed = r.feed AND l.bet_id = r.bet_id GROUP BY ALL
)
SELECT feed,
    CASE WHEN bet_legs = 0 THEN 'unknown_bet' WHEN keys IS NULL THEN 'time_mismatch'
         WHEN list_contains(keys, leg_id) THEN 'matched'
         WHEN NOT regexp_full_match(leg_id, ' *[0-9]{{1,18}} *') THEN 'unreadable_leg'
         WHEN list_contains(keys, try_cast(leg_id AS BIGINT)::VARCHAR) THEN 'repairable_leg'
         ELSE 'unknown_leg' END AS outcome,
    count(*) AS feature_rows
FROM compared GROUP BY ALL
"""

UNGROUPED_MARKETS = f"""
WITH {LEGS_CTE},
missing AS (
    SELECT l.sport_name, l.competition_name, l.market_name, count(*) AS legs, sum(gross_stake)::DOUBLE AS gross_handle,
        max(settled_day_local) AS last_day
    FROM settled l {JOIN_GROUPING} WHERE g.sport_name IS NULL GROUP BY ALL
)
SELECT *, EXISTS (
    FROM market_groupings g
    WHERE lower(trim(g.sport_name, ' ')) = lower(trim(m.sport_name, ' '))
        AND lower(trim(g.competition_name, ' ')) = lower(trim(m.competition_name, ' '))
        AND lower(trim(g.market_name, ' ')) = lower(trim(m.market_name, ' '))) AS near_match
FROM missing m
"""

MART_GRAIN_CHECK = f"""
SELECT channel, settled_day_local, count(*) FILTER (position = 2) AS repeated_combinations, count(*) AS surplus_rows,
    sum(gross_handle)::DOUBLE AS surplus_handle
FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(DIMENSIONS)} ORDER BY gross_handle DESC) AS position
    FROM daily_mart
)
WHERE position > 1 GROUP BY ALL
"""
