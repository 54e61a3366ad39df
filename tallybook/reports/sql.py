"""DuckDB reference queries that tests use to verify the reports as of the cutover date."""

from tallybook.functions import sql as rule
from tallybook.sources.sql import (
    JOIN_FEATURES,
    JOIN_GROUPING,
    LEG_TOTALS,
    LEGS_CTE,
    new_york,
    title,
)

SPORT_GROUPS = f"""
WITH {LEGS_CTE}
SELECT {rule.sport_group()} AS sport_group, {rule.competition_group()} AS competition_group, {LEG_TOTALS}
FROM settled l {JOIN_GROUPING} GROUP BY 1, 2
"""

SPORT_NAMES = f"""
WITH {LEGS_CTE}
SELECT l.sport_name AS raw_sport, {rule.SPORT_NAME} AS sport_name, {LEG_TOTALS}
FROM settled l {JOIN_GROUPING} GROUP BY 1, 2
"""

MARKET_GROUPS = f"""
WITH {LEGS_CTE}
SELECT channel, {rule.market_group()} AS market_group, {LEG_TOTALS} FROM settled l {JOIN_GROUPING} GROUP BY 1, 2
"""

TIME_TO_OFF_BANDS = f"""
WITH {LEGS_CTE}
SELECT {rule.IN_PLAY} AS in_play_yn, {rule.time_to_off("minutes")} AS time_to_off, {LEG_TOTALS}
FROM (SELECT *, {rule.MINUTES_TO_OFF} AS minutes FROM settled l) GROUP BY 1, 2
"""

BET_SHAPE_LABELS = f"""
WITH {LEGS_CTE}
SELECT {rule.BET_TYPE} AS bet_type, {rule.LEG_COUNT} AS leg_count, {rule.CASHOUT} AS cashout_yn, {LEG_TOTALS}
FROM settled l GROUP BY 1, 2, 3
"""

PRICE_LIMIT_BANDS = f"""
WITH {LEGS_CTE}
SELECT {rule.PRICE_GROUP} AS price_group, {rule.PERCENT_MAX} AS percent_max,
    {rule.STAKE_FACTOR_GROUP} AS stake_factor_group, {LEG_TOTALS}
FROM settled l GROUP BY 1, 2, 3
"""

SHOP_LABELS = f"""
WITH {LEGS_CTE}
SELECT {rule.SHOP_NAME} AS shop_name, {title("shop_channel")} AS retail_channel, {rule.MONITORED} AS monitored_yn,
    {LEG_TOTALS}
FROM settled l WHERE channel = 'US Retail' GROUP BY 1, 2, 3
"""

LOCAL_CALENDAR = f"""
WITH {LEGS_CTE}
SELECT channel, date_trunc('month', wall)::TIMESTAMP AS settled_month,
    date_trunc('week', wall)::TIMESTAMP AS settled_week,
    wall::DATE::TIMESTAMP AS settled_day, settled_day_local,
    {new_york("event_start_ts")}::DATE::TIMESTAMP AS event_date,
    {LEG_TOTALS}
FROM (SELECT *, {new_york("settled_ts")} AS wall FROM settled) GROUP BY ALL
"""

PERIOD_MARKET_HANDLE = f"""
WITH {LEGS_CTE}
SELECT sport_name, words[1] || ' ' || words[2] AS game_period, {LEG_TOTALS}
FROM (SELECT *, regexp_split_to_array(lower(market_name), ' +') AS words FROM settled)
WHERE regexp_full_match(words[1], '[0-9]+(st|nd|rd|th)') AND words[2] IN ('half', 'quarter', 'period', 'inning', 'set')
GROUP BY ALL
"""

DISPLAY_NAMES_DETAIL_GATE = f"""
WITH {LEGS_CTE}
SELECT bet_id, leg_id, settled_day_local, {title("competition_name")} AS competition_name,
    {rule.EVENT_NAME} AS event_name, {title("market_name")} AS market_name,
    if(fresh, handicap_value, NULL) AS handicap_value, if(fresh, {title("selection_name")}, NULL) AS selection_name,
    if(fresh, event_id::VARCHAR, NULL) AS event_id, if(fresh, market_id::VARCHAR, NULL) AS market_id,
    if(fresh, selection_id::VARCHAR, NULL) AS selection_id
FROM (SELECT *, settled_day_local >= '2025-10-21' AS fresh FROM settled WHERE channel = 'US Online')
"""

DAILY_BASE_MEASURES = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, {rule.FREE_BET} AS free_bet_yn, {rule.PROFIT_BOOST} AS profit_boost_yn,
    round(sum(bet_portion), 4)::DOUBLE AS bet_count, sum(gross_stake)::DOUBLE AS gross_handle,
    sum(free_bet)::DOUBLE AS free_bet_handle, sum(ggr)::DOUBLE AS finance_revenue,
    sum(trading_revenue)::DOUBLE AS trading_revenue
FROM reportable WHERE settled_day_local IS NOT NULL GROUP BY ALL
"""

EXPECTED_REVENUE = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, sum({rule.EXP_HANDLE})::DOUBLE AS exp_handle, sum({rule.EXP_REVENUE}) AS exp_revenue,
    sum({rule.FINANCE_EXP_REVENUE}) AS finance_exp_revenue
FROM settled l {JOIN_FEATURES} GROUP BY ALL
"""

OVERRIDE_MARGIN_REVENUE = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, sum({rule.OVERRIDE_HANDLE})::DOUBLE AS override_handle,
    round(sum({rule.OVERRIDE_REVENUE}), 2)::DOUBLE AS override_exp_revenue
FROM settled l {JOIN_FEATURES} GROUP BY ALL
"""

MATCHED_FLAGGED_STAKE = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, sum({rule.FLAGGED_STAKE})::DOUBLE AS matched_flagged_stake,
    sum({rule.MATCHED_STAKE})::DOUBLE AS matched_all_stake
FROM settled l {JOIN_FEATURES} GROUP BY ALL
"""

LAST_90_DAYS_BY_STATE = f"""
WITH {LEGS_CTE}
SELECT upper(source_system) AS source_id, upper(state_code) AS state_id,
    date_trunc('week', settled_day_local)::DATE AS week_start, round(sum(bet_portion), 4)::DOUBLE AS bet_count,
    sum(gross_stake)::DOUBLE AS gross_handle, sum(ggr)::DOUBLE AS finance_revenue
FROM reportable WHERE channel = 'US Online' AND settled_day_local >= '2025-08-06' GROUP BY ALL
"""

COSTLIEST_BETS = f"""
WITH {LEGS_CTE}
SELECT channel, bet_id, (row_number() OVER (ORDER BY sum(ggr), channel, bet_id))::INT AS place, {LEG_TOTALS}
FROM reportable GROUP BY channel, bet_id QUALIFY place <= 1000
"""

PROMOTION_COST = f"""
WITH {LEGS_CTE}
SELECT channel, upper(state_code) AS state_id,
    date_trunc('month', {new_york("settled_ts")})::TIMESTAMP AS settled_month,
    sum(gross_stake)::DOUBLE AS gross_handle, coalesce(sum(free_bet), 0)::DOUBLE AS free_bet_handle,
    coalesce(sum(gross_stake) FILTER (is_profit_boost), 0)::DOUBLE AS boosted_handle,
    coalesce(sum(trading_revenue - ggr) FILTER (is_profit_boost OR free_bet > 0), 0)::DOUBLE AS promo_cost,
    count(DISTINCT user_id) FILTER (is_profit_boost OR free_bet > 0) AS promo_customers
FROM reportable WHERE channel <> 'US Retail' AND settled_ts IS NOT NULL GROUP BY ALL
"""

MONTHLY_HOLD_TREND = """
WITH months AS (
    SELECT channel, sport_group, settled_month, sum(gross_handle) AS handle, sum(finance_revenue) AS revenue
    FROM daily_mart WHERE settled_month IS NOT NULL GROUP BY ALL
)
SELECT channel, sport_group, m.settled_month, m.handle::DOUBLE AS gross_handle, m.revenue::DOUBLE AS finance_revenue,
    m.revenue / nullif(m.handle, 0) AS hold,
    (max(o.handle) FILTER (o.settled_month = m.settled_month - INTERVAL 1 MONTH))::DOUBLE AS prior_month_handle,
    (max(o.handle) FILTER (o.settled_month = m.settled_month - INTERVAL 1 YEAR))::DOUBLE AS prior_year_handle,
    (sum(o.revenue) FILTER (o.settled_month BETWEEN date_trunc('year', m.settled_month) AND m.settled_month))::DOUBLE
        AS year_to_date_revenue
FROM months m JOIN months o USING (channel, sport_group)
GROUP BY channel, sport_group, m.settled_month, m.handle, m.revenue
"""

ACTUAL_VS_EXPECTED_MARGIN = """
SELECT *, trading_revenue / nullif(gross_handle, 0) AS actual_margin,
    exp_revenue / nullif(exp_handle, 0) AS expected_margin
FROM (
    SELECT (3 - bit_count(grouping(channel, sport_group, bet_type)))::INT AS depth, channel, sport_group, bet_type,
        sum(gross_handle)::DOUBLE AS gross_handle, coalesce(sum(trading_revenue), 0)::DOUBLE AS trading_revenue,
        sum(exp_handle)::DOUBLE AS exp_handle, coalesce(sum(exp_revenue), 0)::DOUBLE AS exp_revenue
    FROM daily_mart WHERE em_populated_yn = 'Y' GROUP BY ROLLUP (channel, sport_group, bet_type) HAVING count(*) > 0
)
"""

TOP_EVENTS_BY_WEEK = """
SELECT settled_week,
    (row_number() OVER (PARTITION BY settled_week ORDER BY sum(gross_handle) DESC, event_date,
    event_name))::INT AS place,
    event_name, event_date, sum(gross_handle)::DOUBLE AS gross_handle, sum(finance_revenue)::DOUBLE AS finance_revenue,
    sum(if(in_play_yn = 'In-Play', gross_handle, 0))::DOUBLE AS in_play_handle,
    sum(matched_flagged_stake)::DOUBLE AS matched_flagged_stake
FROM daily_mart WHERE settled_week IS NOT NULL AND event_name IS NOT NULL AND event_date IS NOT NULL
GROUP BY settled_week, event_name, event_date QUALIFY place <= 10
"""

# Exact results used to check the accuracy of the approximate aggregations.
EXACT_ACTIVE_BETTORS = f"""
WITH {LEGS_CTE}
SELECT local_month, state_id, count(*) AS legs, count(DISTINCT user_id) AS bettors
FROM (
    SELECT date_trunc('month', settled_day_local)::DATE AS local_month, upper(state_code) AS state_id, user_id
    FROM reportable WHERE channel = 'US Online' AND user_id IS NOT NULL AND settled_day_local IS NOT NULL
)
GROUP BY GROUPING SETS ((local_month, state_id), (local_month), (state_id))
"""

EXACT_BET_STAKES = f"""
WITH {LEGS_CTE}
SELECT channel, bet_type, list(stake ORDER BY stake) AS stakes
FROM (SELECT channel, bet_type, bet_id, sum(gross_stake)::DOUBLE AS stake FROM settled GROUP BY ALL) GROUP BY ALL
"""

EXACT_KEY_ROWS = """
SELECT 'user' AS key_kind, user_id AS key_value, count(*) FROM legs_online WHERE user_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'event', event_id, count(*) FROM legs_online WHERE event_id IS NOT NULL GROUP BY ALL
"""
