"""DuckDB reference queries that give tests the expected output of the mart jobs on the cutover date."""

from tallybook.functions import sql as rule
from tallybook.sources.schemas import (
    DAILY_MART,
    DETAIL_COLUMNS,
    DIMENSIONS,
    MEASURES,
    MONTHLY_DIMENSIONS,
)
from tallybook.sources.sql import (
    JOIN_GROUPING,
    LEGS_CTE,
    ON_FEATURES,
    ON_PROFILE,
    new_york,
    title,
)

MEASURE_SUMS = ", ".join(
    f"sum({name})::{data_type} AS {name}" for name, data_type in MEASURES.items()
)
HAS_DETAIL = "(" + " OR ".join(f"{name} IS NOT NULL" for name in DETAIL_COLUMNS) + ")"
MONEY_TOTALS = "sum(gross_handle)::DOUBLE AS gross_handle, sum(finance_revenue)::DOUBLE AS finance_revenue"

RECENTLY_LOADED_LEGS = (
    "legs WHERE updated_ts >= '2025-11-01' AND settled_day_local IS NOT NULL"
)
SETTLED_MONTH = f"date_trunc('month', {new_york('settled_ts')})::TIMESTAMP"
REFRESHED_DAYS = f"refreshed_days AS (SELECT DISTINCT channel, settled_day_local FROM {RECENTLY_LOADED_LEGS})"
REFRESHED_MONTHS = f"refreshed_months AS (SELECT DISTINCT {SETTLED_MONTH} FROM {RECENTLY_LOADED_LEGS} AND settled_ts IS NOT NULL)"
REFRESHED_LEGS = (
    "(FROM reportable SEMI JOIN refreshed_days USING (channel, settled_day_local))"
)


def staging_rows_sql(
    legs: str, converted: bool = False, detail_from: str = "2025-10-21"
) -> str:
    """Build a query that computes all 47 mart columns from ``legs``, using the original or converted rules."""
    to_local_time = (lambda timestamp: timestamp) if converted else new_york
    like_operator = "LIKE" if converted else "ILIKE"
    is_retail = "channel = 'US Retail'"
    within_retention = f"settled_day_local >= '{detail_from}'"
    columns = {
        "source_id": "upper(source_system)",
        "state_id": "upper(l.state_code)",
        "channel": "channel",
        "shop_name": f"if({is_retail}, {rule.SHOP_NAME}, '')",
        "retail_channel": f"if({is_retail}, {title('shop_channel')}, '')",
        "monitored_yn": f"if({is_retail}, {rule.MONITORED}, '')",
        "settled_month": f"date_trunc('month', {to_local_time('settled_ts')})::TIMESTAMP",
        "settled_week": f"date_trunc('week', {to_local_time('settled_ts')})::TIMESTAMP",
        "settled_day": f"{to_local_time('settled_ts')}::DATE::TIMESTAMP",
        "settled_day_local": "settled_day_local",
        "sport_group": rule.sport_group(like_operator),
        "sport_name": rule.SPORT_NAME,
        "competition_group": rule.competition_group(like_operator),
        "competition_name": title("l.competition_name"),
        "event_name": rule.EVENT_NAME,
        "event_date": f"{to_local_time('event_start_ts')}::DATE::TIMESTAMP",
        "market_group": rule.market_group(like_operator),
        "market_name": title("l.market_name"),
        "handicap_value": f"if({within_retention}, handicap_value, NULL)",
        "selection_name": f"if({within_retention}, {title('selection_name')}, NULL)",
        **{
            name: f"if({within_retention}, {name}::VARCHAR, NULL)"
            for name in ("event_id", "market_id", "selection_id")
        },
        "in_play_yn": rule.IN_PLAY,
        "time_to_off": rule.time_to_off(rule.MINUTES_TO_OFF),
        "bet_type": rule.BET_TYPE,
        "leg_count": rule.LEG_COUNT,
        "cashout_yn": rule.CASHOUT,
        "price_group": rule.PRICE_GROUP,
        "percent_max": rule.PERCENT_MAX,
        "free_bet_yn": rule.FREE_BET,
        "profit_boost_yn": rule.PROFIT_BOOST,
        "stake_factor_group": rule.STAKE_FACTOR_GROUP,
        "liability_group": """if(channel = 'US Online' AND source_system = 'v2',
            coalesce(p.liability_group, 'Unreviewed'), '')""",
        "em_populated_yn": rule.EM_POPULATED,
        "bet_count": "bet_portion",
        "gross_handle": "gross_stake",
        "free_bet_handle": "free_bet",
        "finance_revenue": "ggr",
        "trading_revenue": "trading_revenue",
        "exp_handle": rule.EXP_HANDLE,
        "exp_revenue": f"{rule.EXP_REVENUE}::DECIMAL(28, 10)",
        "finance_exp_revenue": f"{rule.FINANCE_EXP_REVENUE}::DECIMAL(28, 10)",
        "override_handle": rule.OVERRIDE_HANDLE,
        "override_exp_revenue": rule.OVERRIDE_REVENUE,
        "matched_flagged_stake": rule.FLAGGED_STAKE,
        "matched_all_stake": rule.MATCHED_STAKE,
    }
    if converted:
        columns.update(
            competition_name=f"if(channel = 'US Online', l.competition_name, {columns['competition_name']})",
            time_to_off=rule.time_to_off(
                "date_sub('minute', l.placed_ts, event_start_ts)"
            ),
            leg_count=f"if(leg_numbers > 0, {rule.LEG_COUNT}, NULL)",
            price_group=f"coalesce({rule.PRICE_GROUP}, '51.01 +')",
            percent_max=f"coalesce({rule.PERCENT_MAX}, '> 100%')",
            stake_factor_group=f"if(stake_factor IS NULL, '0.31 - 0.99', {rule.STAKE_FACTOR_GROUP})",
        )
    within_risk_window = (
        "placed_ts >= '2024-10-05'" if converted else "placed_ts > '2024-10-04'"
    )
    return f"""
    SELECT {", ".join(DIMENSIONS)}, {MEASURE_SUMS}
    FROM (
        SELECT {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
        FROM {legs} l
        {JOIN_GROUPING}
        LEFT JOIN (FROM risk_features WHERE feed = 'ca' OR {within_risk_window}) r ON {ON_FEATURES}
        LEFT JOIN (SELECT *, 'US Online' AS profiled FROM customer_profiles) p ON profiled = channel AND {ON_PROFILE}
    )
    GROUP BY ALL"""


def monthly_rollup_sql(daily: str) -> str:
    return f"SELECT {', '.join(MONTHLY_DIMENSIONS)}, {MEASURE_SUMS} FROM {daily} WHERE settled_month IS NOT NULL GROUP BY ALL"


def control_totals_sql(channel: str, group_column: str) -> str:
    measure_columns = """gross_handle free_bet_handle finance_revenue trading_revenue
        exp_handle override_handle matched_all_stake"""
    return f"""
    SELECT state_id, settled_day_local, {group_column}, em_populated_yn,
        {", ".join(f"sum({name})::DOUBLE AS {name}" for name in measure_columns.split())}
    FROM ({STAGING_UNION_ROWS}) WHERE channel = '{channel}' GROUP BY ALL"""


STAGING_UNION_ROWS = (
    f"WITH {LEGS_CTE}, {REFRESHED_DAYS} {staging_rows_sql(REFRESHED_LEGS)}"
)
STAGING_ONLINE = control_totals_sql("US Online", "liability_group")
STAGING_RETAIL = control_totals_sql("US Retail", "monitored_yn")
STAGING_CANADA = control_totals_sql("Canada Online", "profit_boost_yn")

REFRESH_DAY_LIST = f"WITH {LEGS_CTE} SELECT channel, settled_day_local, count(*) AS updated_rows FROM {RECENTLY_LOADED_LEGS} GROUP BY ALL"

REFRESH_MONTH_LIST = f"""
WITH {LEGS_CTE} SELECT {SETTLED_MONTH} AS settled_month, count(DISTINCT channel) AS channels FROM {RECENTLY_LOADED_LEGS} GROUP BY ALL
"""

PURGE_REFRESHED_DAYS = f"""
WITH {LEGS_CTE}, {REFRESHED_DAYS}
SELECT daily_mart.* FROM daily_mart ANTI JOIN refreshed_days USING (channel, settled_day_local)
"""

REPLACED_CTE = (
    f"replaced AS (({PURGE_REFRESHED_DAYS}) UNION ALL BY NAME ({STAGING_UNION_ROWS}))"
)


def rollup_ctes(daily: str, keep_undated: bool = False) -> str:
    """Build the ``daily`` and ``recent`` CTEs by applying the detail rollup and retention purge to the given rows."""
    masked_dimensions = [
        f"NULL::{DAILY_MART[name]} AS {name}" if name in DETAIL_COLUMNS else name
        for name in DIMENSIONS
    ]
    return f"""
    stale AS (SELECT DISTINCT settled_day_local FROM {daily} WHERE settled_day_local < '2025-10-21' AND {HAS_DETAIL}),
    untouched AS (SELECT {daily}.* FROM {daily} ANTI JOIN stale USING (settled_day_local)),
    totals AS (SELECT {", ".join(masked_dimensions)}, {MEASURE_SUMS} FROM {daily} SEMI JOIN stale USING (settled_day_local) GROUP BY ALL),
    daily AS (FROM untouched UNION ALL FROM totals),
    recent AS (
        FROM untouched WHERE settled_day IS NULL OR settled_day >= '2024-08-01'
        UNION ALL FROM totals WHERE coalesce(settled_day >= '2024-08-01', {keep_undated})
    )"""


DAILY_DETAIL_ROLLUP = f"WITH {rollup_ctes('daily_mart')} FROM daily"
RECENT_RETENTION_SWAP = f"WITH {rollup_ctes('daily_mart')} FROM recent"

MARTS_AFTER_RUN = f"""
{LEGS_CTE}, {REFRESHED_MONTHS}, {REPLACED_CTE}, {rollup_ctes("replaced", keep_undated=True)},
monthly AS (FROM ({monthly_rollup_sql("daily")}) WHERE settled_month IN (FROM refreshed_months))"""

DAILY_REFRESH_RUN = f"""
WITH {MARTS_AFTER_RUN}
SELECT mart, channel, period, {MONEY_TOTALS}
FROM (
    SELECT 'daily' AS mart, channel, settled_day AS period, gross_handle, finance_revenue FROM daily
    UNION ALL SELECT 'recent', channel, settled_day, gross_handle, finance_revenue FROM recent
    UNION ALL SELECT 'monthly', channel, settled_month, gross_handle, finance_revenue FROM monthly
)
WHERE period IS NOT NULL GROUP BY ALL
"""


def nightly_run_ctes(
    run_number: int,
    run_date: str,
    legs_template: str,
    loaded_from: str,
    detail_from: str,
) -> str:
    """Build the ``daily_<n>`` (not rolled up), ``monthly_<n>`` and ``published_<n>`` CTEs for run n from run n - 1."""
    recent_legs = f"{legs_template.format('legs')} WHERE updated_ts >= '{loaded_from}' AND settled_day_local IS NOT NULL"
    refreshed_legs = f"(FROM {legs_template.format('reportable')} SEMI JOIN days_{run_number} USING (channel, settled_day_local))"
    return f"""
    days_{run_number} AS (SELECT DISTINCT channel, settled_day_local FROM {recent_legs}),
    months_{run_number} AS (SELECT DISTINCT {SETTLED_MONTH} AS settled_month FROM {recent_legs}),
    daily_{run_number} AS (
        SELECT d.* FROM daily_{run_number - 1} d ANTI JOIN days_{run_number} USING (channel, settled_day_local)
        UNION ALL BY NAME ({staging_rows_sql(refreshed_legs, detail_from=detail_from)})
    ),
    monthly_{run_number} AS (
        SELECT m.* FROM monthly_{run_number - 1} m ANTI JOIN months_{run_number} USING (settled_month)
        UNION ALL SELECT d.* FROM daily_{run_number} d SEMI JOIN months_{run_number} USING (settled_month)
    ),
    published_{run_number} AS (
        SELECT DATE '{run_date}' AS run_date, mart, channel, period, {MONEY_TOTALS},
            count(DISTINCT event_id) FILTER (mart <> 'monthly' AND (settled_day_local < '{detail_from}') IS NOT TRUE)
                AS event_count
        FROM (
            SELECT 'daily' AS mart, settled_day AS period, * FROM daily_{run_number}
            UNION ALL SELECT 'recent', settled_day, * FROM daily_{run_number} WHERE settled_day >= '2024-08-01'
            UNION ALL SELECT 'monthly', settled_month, * FROM monthly_{run_number}
        )
        WHERE period IS NOT NULL GROUP BY ALL
    )"""


DAILY_REFRESH_NEXT_DAY = f"""
WITH {LEGS_CTE}, daily_0 AS (FROM daily_mart), monthly_0 AS (FROM daily_mart LIMIT 0),
{nightly_run_ctes(1, "2025-11-03", "(FROM {} WHERE updated_ts < '2025-11-03 09:00')", "2025-10-20", "2025-10-20")},
{nightly_run_ctes(2, "2025-11-04", "{}", "2025-11-01", "2025-10-21")}
FROM published_1 UNION ALL FROM published_2
"""

MART_TIE_OUT = f"""
WITH {MARTS_AFTER_RUN},
of_daily AS (
    SELECT mart, channel, settled_month, true AS in_daily, sum(gross_handle) AS handle, sum(finance_revenue) AS revenue
    FROM (SELECT 'monthly' AS mart, * FROM daily
        UNION ALL SELECT 'recent', * FROM daily WHERE settled_day >= '2024-08-01')
    GROUP BY ALL
),
of_marts AS (
    SELECT mart, channel, settled_month, true AS in_mart, sum(gross_handle) AS handle, sum(finance_revenue) AS revenue
    FROM (
        SELECT 'monthly' AS mart, * FROM monthly
        UNION ALL BY NAME SELECT 'monthly' AS mart, * FROM daily_mart WHERE settled_month NOT IN (FROM refreshed_months)
        UNION ALL BY NAME SELECT 'recent' AS mart, * FROM recent WHERE settled_day >= '2024-08-01'
    )
    GROUP BY ALL
)
SELECT mart, channel, settled_month, d.handle::DOUBLE AS daily_handle, m.handle::DOUBLE AS mart_handle,
    d.revenue::DOUBLE AS daily_revenue, m.revenue::DOUBLE AS mart_revenue,
    CASE WHEN in_mart IS NULL THEN 'daily_only' WHEN in_daily IS NULL THEN 'mart_only'
        WHEN d.handle = m.handle AND d.revenue = m.revenue THEN 'match' ELSE 'differs' END AS verdict
FROM of_daily d FULL JOIN of_marts m USING (mart, channel, settled_month) WHERE settled_month IS NOT NULL
"""

DAILY_REFRESH_RESTART = f"""
WITH {REPLACED_CTE}, {rollup_ctes("replaced")}
SELECT channel, settled_day_local, {MONEY_TOTALS}, count(DISTINCT event_id) AS event_count FROM daily GROUP BY ALL
"""

BACKFILLED_DAILY = f"WITH {LEGS_CTE} {staging_rows_sql('(FROM reportable WHERE settled_day_local IS NOT NULL)')}"

HISTORY_BACKFILL = f"""
SELECT channel, state_id, settled_month, in_play_yn, {MONEY_TOTALS}, sum(trading_revenue)::DOUBLE AS trading_revenue
FROM ({BACKFILLED_DAILY}) WHERE settled_month IS NOT NULL GROUP BY ALL
"""

STALE_DETAIL_DAYS = f"""
SELECT settled_day_local, count(*) FILTER {HAS_DETAIL} AS detail_rows, count(*) AS day_rows
FROM daily_mart WHERE settled_day_local < '2025-10-21' GROUP BY ALL HAVING detail_rows > 0
"""

MART_AUDIT = f"""
SELECT 'daily' AS table_name, count(*) AS row_count,
    min(settled_day_local) AS min_date, max(settled_day_local) AS max_date
FROM daily_mart
UNION ALL
SELECT 'recent', count(*), min(settled_day_local), max(settled_day_local)
FROM daily_mart WHERE settled_day IS NULL OR settled_day >= '2024-08-01'
UNION ALL
SELECT 'monthly', count(*), min(settled_month)::DATE, max(settled_month)::DATE FROM ({monthly_rollup_sql("daily_mart")})
"""

MERGE_CHANNEL_DAY_TOTALS = f"""
WITH {LEGS_CTE}, {REFRESHED_DAYS},
stored AS (SELECT channel, settled_day_local, state_id, {MONEY_TOTALS} FROM daily_mart GROUP BY ALL),
fresh AS (
    SELECT channel, settled_day_local, upper(state_code) AS state_id, sum(gross_stake)::DOUBLE, sum(ggr)::DOUBLE
    FROM {REFRESHED_LEGS} GROUP BY ALL
)
SELECT stored.*, 'kept' AS action FROM stored ANTI JOIN fresh USING (channel, settled_day_local)
UNION ALL SELECT fresh.*, 'replaced' FROM fresh SEMI JOIN stored USING (channel, settled_day_local)
UNION ALL SELECT fresh.*, 'inserted' FROM fresh ANTI JOIN stored USING (channel, settled_day_local)
"""

IS_CURRENT_VERSION = """row_number() OVER (
    PARTITION BY bet_id, leg_id
    ORDER BY updated_ts DESC, bet_status DESC, bet_result DESC NULLS LAST, settled_day_local DESC NULLS LAST,
        gross_stake DESC, ggr DESC) = 1"""

LATEST_LEG_UPSERT = f"""
SELECT bet_id, leg_id, updated_ts, bet_status, bet_result, settled_day_local, gross_stake, ggr,
    CASE WHEN max(updated_ts) OVER leg < '2025-11-01' THEN 'kept'
         WHEN min(updated_ts) OVER leg >= '2025-11-01' THEN 'inserted' ELSE 'updated' END AS action
FROM legs_online
WINDOW leg AS (PARTITION BY bet_id, leg_id)
QUALIFY {IS_CURRENT_VERSION}
"""
