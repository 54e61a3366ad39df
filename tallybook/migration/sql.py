"""DuckDB reference queries that give the tests the expected output of the migration jobs on the cutover date.

The mapping queries assume well-formed JSON without duplicate keys; malformed documents are tested separately.
"""

from tallybook.functions.sql import SHOP_NAME_OVERRIDE, MINUTES_TO_OFF, time_to_off
from tallybook.plans.sql import (
    MONEY_TOTALS,
    REFRESHED_DAYS,
    REFRESHED_LEGS,
    staging_rows_sql,
)
from tallybook.sources.schemas import DIMENSIONS, INPUT_SCHEMAS, MEASURES
from tallybook.sources.sql import LEG_TOTALS, LEGS_CTE, new_york, title

MAPPING_CTES = """
map_tables AS (SELECT src_schema, t.key AS src_table, t.value AS members
    FROM identifier_map, json_each(mapping_json) t),
map_columns AS (
    SELECT src_schema, src_table, c.key AS src_column,
        nullif(c.value ->> 'delta_catalog', '') AS delta_catalog,
        nullif(c.value ->> 'delta_schema', '') AS delta_schema,
        nullif(c.value ->> 'delta_table', '') AS delta_table, nullif(c.value ->> 'delta_column', '') AS delta_column,
        delta_catalog || '.' || delta_schema || '.' || delta_table AS new_table,
        new_table || '.' || delta_column AS new_column
    FROM map_tables, json_each(members) c
)"""

LOOKUP_CTES = """
asked AS (
    SELECT *, string_split(dotted_name, '.') AS pieces, coalesce(len(pieces) IN (2, 3), false) AS well_formed,
        pieces[1] AS src_schema, pieces[2] AS src_table, nullif(pieces[3], '') AS src_column
    FROM identifier_requests
),
homes AS (
    SELECT src_schema, src_table, list(DISTINCT new_table) AS new_tables
    FROM map_columns WHERE new_table IS NOT NULL GROUP BY ALL
),
answers AS (
    SELECT request_id, file_name, dotted_name,
        CASE WHEN NOT well_formed THEN 1 WHEN mapping_json IS NULL THEN 2 WHEN members IS NULL THEN 3
             WHEN asked.src_column IS NULL THEN if(new_tables IS NULL, 6, 0)
             WHEN map_columns.src_column IS NULL THEN 4 WHEN new_column IS NULL THEN 5 ELSE 0 END AS status_code,
        CASE WHEN status_code > 0 THEN [NULL] WHEN asked.src_column IS NULL THEN new_tables
            ELSE [new_column] END AS targets
    FROM asked
    LEFT JOIN identifier_map USING (src_schema)
    LEFT JOIN map_tables USING (src_schema, src_table)
    LEFT JOIN homes USING (src_schema, src_table)
    LEFT JOIN map_columns USING (src_schema, src_table, src_column)
)"""

FLATTEN_IDENTIFIER_MAP = f"""
WITH {MAPPING_CTES} SELECT * EXCLUDE (new_table, new_column), new_column IS NOT NULL AS is_complete FROM map_columns
"""

IDENTIFIER_LOOKUP = f"""
WITH {MAPPING_CTES}, {LOOKUP_CTES} SELECT request_id, unnest(targets) AS target, dotted_name, status_code FROM answers
"""

TABLE_MAPPING_COVERAGE = f"""
WITH {MAPPING_CTES}, {LOOKUP_CTES},
uses AS (SELECT src_schema, src_table, count(*) AS uses FROM asked WHERE well_formed GROUP BY ALL)
SELECT src_schema, src_table, count(src_column) AS column_count, count(new_column) AS complete_columns,
    string_agg(DISTINCT new_table, ',' ORDER BY new_table) AS target_tables, coalesce(max(uses.uses), 0) AS requests
FROM map_tables LEFT JOIN map_columns USING (src_schema, src_table) LEFT JOIN uses USING (src_schema, src_table)
GROUP BY ALL
"""

MISSING_MAPPING_PLACEHOLDERS = f"""
WITH {MAPPING_CTES}, {LOOKUP_CTES}
SELECT dotted_name, '[' || upper(replace(dotted_name, '.', '_')) || '_PLACEHOLDER]' AS placeholder,
    count(*) AS requests, count(DISTINCT file_name) AS files
FROM answers WHERE status_code > 1 GROUP BY ALL
"""

MAPPING_LOG_BY_FILE = f"""
WITH {MAPPING_CTES}, {LOOKUP_CTES}
SELECT file_name, count(*) AS requests, count(DISTINCT dotted_name) FILTER (status_code = 0) AS confirmed_names,
    count(DISTINCT dotted_name) FILTER (status_code > 1) AS missing_names,
    count(*) FILTER (status_code = 1) AS malformed_requests, max(status_code) = 0 AS is_ready
FROM answers GROUP BY ALL
"""

COLUMN_COUNTS = ", ".join(
    f"{{'src_column': '{name}', 'non_null_count': count({name})}}"
    for name in INPUT_SCHEMAS["legs_online"]
)

APPLY_COLUMN_MAP = f"""
WITH {MAPPING_CTES},
counted AS (SELECT count(*) AS row_count, unnest([{COLUMN_COUNTS}], recursive := true) FROM legs_online),
proposed AS (
    SELECT counted.*, delta_column, coalesce(delta_column, src_column) AS proposal
    FROM counted
    LEFT JOIN (FROM map_columns WHERE src_schema = 'wagering' AND src_table = 'legs_online' AND new_column IS NOT NULL)
        USING (src_column)
),
decided AS (
    SELECT *, CASE WHEN delta_column IS NULL THEN 'unmapped'
        WHEN EXISTS (FROM proposed o WHERE o.src_column <> p.src_column
                     AND lower(p.proposal) IN (lower(o.proposal), lower(o.src_column))) THEN 'conflict'
        ELSE 'mapped' END AS outcome
    FROM proposed p
)
SELECT src_column, if(outcome = 'mapped', proposal, src_column) AS written_column, outcome, row_count, non_null_count
FROM decided
"""

LEGS_CONFORMED_UNION = f"""
WITH {LEGS_CTE}
SELECT channel, bet_id, leg_id, upper(state_code) || '-' || bet_id || '-' || leg_id AS leg_ref,
    upper(source_system) AS source_id, upper(state_code) AS state_id, user_id, placed_ts, settled_ts, settled_day_local,
    updated_ts, bet_status, bet_result, coalesce(in_play = -1, false) AS in_play,
    coalesce(cashed_out = -1, false) AS cashed_out, coalesce(is_profit_boost, false) AS is_profit_boost,
    gross_stake, free_bet, ggr, trading_revenue
FROM legs
"""

LEGS_EXPORT_RELOAD = """
SELECT bet_id, leg_id, updated_ts, settled_day_local, sport_name, market_name, event_name, selection_name,
    business_unit_name, mc_code, is_same_game_plus, in_play, leg_price, gross_stake
FROM legs_retail
"""

PARALLEL_RUN_RECONCILE = f"""
WITH {LEGS_CTE},
original AS (
    SELECT channel, {new_york("settled_ts")}::DATE AS settled_day, count(*) AS n, sum(gross_stake) AS stake,
        sum(ggr) AS ggr
    FROM reportable WHERE settled_ts IS NOT NULL GROUP BY ALL
),
converted AS (
    SELECT channel, settled_ts::DATE AS settled_day, count(*) AS n, sum(gross_stake) AS stake, sum(ggr) AS ggr
    FROM reportable WHERE settled_ts IS NOT NULL GROUP BY ALL
)
SELECT channel, settled_day, o.n AS old_legs, c.n AS new_legs, o.stake::DOUBLE AS old_handle,
    c.stake::DOUBLE AS new_handle,
    o.ggr::DOUBLE AS old_revenue, c.ggr::DOUBLE AS new_revenue,
    CASE WHEN c.n IS NULL THEN 'old_only' WHEN o.n IS NULL THEN 'new_only'
         WHEN o.n = c.n AND o.stake = c.stake AND o.ggr = c.ggr THEN 'match' ELSE 'differs' END AS verdict
FROM original o FULL JOIN converted c USING (channel, settled_day)
"""


def build_comparison_query(old_table: str, new_table: str) -> str:
    """Build a query that compares two versions of the daily mart, with one row per combination of dimensions."""
    metrics = ["rows", *MEASURES]
    aggregate_select = f"SELECT {', '.join(DIMENSIONS)}, count(*) AS rows, {', '.join(f'sum({m}) AS {m}' for m in MEASURES)} FROM"
    diff_exprs = ", ".join(
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in metrics
    )
    return f"""
    SELECT {", ".join(f"coalesce(o.{name}, n.{name}) AS {name}" for name in DIMENSIONS)},
        {", ".join(f"o.{name} AS old_{name}, n.{name} AS new_{name}" for name in metrics)},
        concat_ws(',', {diff_exprs}) AS differences,
        CASE WHEN n.rows IS NULL THEN 'old_only' WHEN o.rows IS NULL THEN 'new_only'
             WHEN differences = '' THEN 'match' ELSE 'differs' END AS verdict
    FROM ({aggregate_select} {old_table} GROUP BY ALL) o FULL JOIN ({aggregate_select} {new_table} GROUP BY ALL) n
        ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in DIMENSIONS)}"""


CONVERTED_STAGING_PARITY = f"""
WITH {LEGS_CTE}, {REFRESHED_DAYS},
settled_lately AS (
    FROM reportable SEMI JOIN (FROM legs WHERE settled_ts >= '2025-11-01') USING (channel, settled_day_local)
    WHERE settled_day_local >= '2025-08-06'
),
original AS ({staging_rows_sql(REFRESHED_LEGS)}),
converted AS ({staging_rows_sql("settled_lately", converted=True)})
FROM ({build_comparison_query("original", "converted")}) WHERE verdict <> 'match'
"""

CONVERSION_LABEL_DRIFT = f"""
WITH {LEGS_CTE},
tested AS (
    SELECT gross_stake, {new_york("settled_ts")}::DATE <> settled_ts::DATE AS day_shift,
        month({new_york("settled_ts")}) <> month(settled_ts) AS month_shift,
        leg_price IS NULL AS null_price, percent_max_bet IS NULL AS null_percent,
        stake_factor IS NULL AS null_stake_factor, leg_numbers <= 0 AS low_leg_count,
        sport_name IN ('basketball', 'football') AND regexp_matches(lower(competition_name), 'ncaa|college')
            AND NOT regexp_matches(competition_name, 'ncaa|college') AS pattern_case,
        settled_day_local < '2025-08-06' AS outside_90_days
    FROM settled WHERE channel = 'US Online'
    UNION ALL SELECT 0, false, false, false, false, false, false, false, false
)
SELECT rule_name, count(*) FILTER (met) AS legs, sum(if(met, gross_stake, 0))::DOUBLE AS gross_handle
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE gross_stake) INTO NAME rule_name VALUE met) GROUP BY ALL
"""

LOOKBACK_MISSED_DAYS = f"""
WITH {LEGS_CTE}
SELECT channel, settled_day_local, count(*) AS day_legs, count(*) FILTER (updated_ts >= '2025-11-01') AS updated_legs,
    (sum(ggr) FILTER (updated_ts >= '2025-11-01'))::DOUBLE AS updated_revenue, max(updated_ts) AS last_updated_ts
FROM legs WHERE settled_day_local IS NOT NULL
GROUP BY ALL HAVING updated_legs > 0 AND coalesce(max(settled_ts) < '2025-11-01', true)
"""

MERGE_SCOPE_LEFTOVERS = f"""
WITH {LEGS_CTE}, {REFRESHED_DAYS}
SELECT channel, settled_day_local, count(*) AS mart_rows, {MONEY_TOTALS}
FROM daily_mart
SEMI JOIN (FROM refreshed_days EXCEPT SELECT channel, settled_day_local FROM reportable)
    USING (channel, settled_day_local)
GROUP BY ALL
"""

TIME_TO_OFF_DRIFT = f"""
WITH {LEGS_CTE}
SELECT {time_to_off("boundaries")} AS old_band, {time_to_off("elapsed")} AS new_band, {LEG_TOTALS}
FROM (SELECT *, {MINUTES_TO_OFF} AS boundaries, date_sub('minute', placed_ts, event_start_ts) AS elapsed FROM settled l)
WHERE old_band <> new_band GROUP BY 1, 2
"""

TITLE_CASE_DRIFT = rf"""
WITH {LEGS_CTE},
names AS (
    UNPIVOT (
        SELECT competition_name, event_name, market_name, shop_channel,
            if(settled_day_local >= '2025-10-21', selection_name, NULL) AS selection_name,
            if({SHOP_NAME_OVERRIDE} IS NULL, business_unit_name, NULL) AS business_unit_name
        FROM settled l
    )
    ON COLUMNS(*) INTO NAME column_name VALUE raw_name
)
SELECT column_name, raw_name, {title("raw_name")} AS after_spaces,
    array_to_string(
        list_transform(regexp_extract_all(lower(raw_name), '(?s)[\pL\pN]+|.'), lambda w: upper(w[1]) || w[2:]), '')
        AS after_punctuation,
    uses AS legs
FROM (SELECT column_name, raw_name, count(*) AS uses FROM names GROUP BY ALL) WHERE after_spaces <> after_punctuation
"""

MAPPING_TARGET_COLLISIONS = f"""
WITH {MAPPING_CTES}
SELECT lower(new_column) AS target, src_schema, src_table, src_column,
    count(*) OVER (PARTITION BY lower(new_column)) AS claimants
FROM map_columns WHERE new_column IS NOT NULL QUALIFY claimants > 1
"""
