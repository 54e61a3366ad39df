"""DuckDB SQL for the labels and measures, used by tests. Aliases: legs ``l``, groupings ``g``, risk features ``r``."""

from tallybook.sources.sql import new_york, title


def league(like_op: str = "ILIKE") -> str:
    is_college = f"(l.competition_name {like_op} '%ncaa%' OR l.competition_name {like_op} '%college%')"
    return f"""CASE
        WHEN l.sport_name = 'baseball' AND l.competition_name = 'mlb' THEN 'MLB'
        WHEN l.sport_name = 'basketball' AND l.competition_name = 'nba' THEN 'NBA'
        WHEN l.sport_name = 'basketball' AND {is_college} THEN 'NCAAB'
        WHEN l.sport_name = 'football' AND l.competition_name = 'nfl' THEN 'NFL'
        WHEN l.sport_name = 'football' AND {is_college} THEN 'NCAAF'
        WHEN l.sport_name = 'hockey' AND l.competition_name = 'nhl' THEN 'NHL' END"""


def sport_group(like_op: str = "ILIKE") -> str:
    return f"""coalesce(nullif(g.sport_group_2, 'Other'), if(g.competition_group = 'NHL', 'NHL', NULL), {league(like_op)},
        if(l.sport_name IN ('golf', 'soccer', 'tennis'), {title("l.sport_name")}, 'Other'))"""


def competition_group(like_op: str = "ILIKE") -> str:
    return f"coalesce(g.competition_group, {league(like_op)}, 'Other')"


def market_group(like_op: str = "ILIKE") -> str:
    return f"""coalesce(if(price_type_code = 't', 'Teasers', NULL), if(g.oddsboost_yn = 'Y', 'OddsBoost', NULL),
        g.market_group, if(g.market_name {like_op} '%boost%', 'OddsBoost', 'Other'))"""


def band(value: str, upper_bounds: str, labels: str) -> str:
    """Map ``value`` to its band label, indexing ``labels`` by the number of upper bounds below the value."""
    return f"if({value} IS NULL, NULL, [{labels}][1 + len(list_filter([{upper_bounds}], lambda edge: edge < {value}))])"


def time_to_off(minutes: str) -> str:
    band_label = band(
        minutes,
        "30, 60, 120, 240, 480, 720, 1440, 2880, 4320, 10080, 20160, 43200, 131040",
        """'0m - 30m', '30m - 1h', '1h - 2h', '2h - 4h', '4h - 8h', '8h - 12h', '12h - 24h', '24h - 48h', '48h - 72h',
        '3d - 1w', '1w - 2w', '2w - 1m', '1m - 3m', '3m +'""",
    )
    return f"if(in_play = -1, 'In-Play', coalesce({band_label}, '3m +'))"


# Map raw sport names to canonical names.
SPORT_NAME = """coalesce(g.sport, MAP {
    'baseball': 'Baseball',
    'basketball': 'Basketball', 'basketball-us basketball': 'Basketball', 'european basketball': 'Basketball',
    'us basketball': 'Basketball',
    'football': 'Football',
    'golf': 'Golf', 'golf-golf': 'Golf',
    'hockey': 'Hockey', 'american ice hockey': 'Hockey', 'hockey-hockey': 'Hockey',
    'ice hockey-american ice hockey': 'Hockey',
    'mma': 'MMA', 'mixed martial arts': 'MMA',
    'odds boost': 'Promotions',
    'soccer': 'Soccer', 'football matches': 'Soccer', 'international football outrights': 'Soccer',
    'table tennis': 'Table Tennis',
    'tennis': 'Tennis', 'tennis-tennis': 'Tennis'
}[l.sport_name], 'Other')"""

SHOP_NAME_OVERRIDE = """CASE
    WHEN business_unit_name IN ('dunlo''s', 'dunlos ac') THEN 'Dunlo''s AC'
    WHEN business_unit_name = 'qv resort spa' THEN 'QV Resort Spa'
    WHEN business_unit_name = 'rivermint casino' THEN 'RiverMint Casino'
    WHEN business_unit_name = 'tip-a-top' THEN 'Tip-A-Top'
    WHEN business_unit_name = 'zest! casino' AND l.state_code = 'md' THEN 'Zest! Casino Maryland' END"""
SHOP_NAME = f"coalesce({SHOP_NAME_OVERRIDE}, {title('business_unit_name')})"
MONITORED = "if(mc_code IS NULL, 'Other', 'Monitored')"
EVENT_NAME = f"replace(replace({title('event_name')}, ' At ', ' at '), ' V ', ' v ')"

MINUTES_TO_OFF = (
    f"date_diff('minute', {new_york('l.placed_ts')}, {new_york('event_start_ts')})"
)
IN_PLAY = "if(in_play = -1, 'In-Play', 'Pre-Match')"
BET_TYPE = """CASE WHEN l.bet_type = 'straight' AND leg_numbers = 1 THEN 'Straight'
    WHEN price_type_code = 'sgm' AND leg_numbers > 1 THEN if(is_same_game_plus, 'SGP+', 'SGP') ELSE 'Parlay' END"""
LEG_COUNT_BAND = band(
    "leg_numbers", "6, 9, 15", "'5-6 legs', '7-9 legs', '10-15 legs', '16+ legs'"
)
LEG_COUNT = f"if(leg_numbers BETWEEN 1 AND 4, leg_numbers || if(leg_numbers = 1, ' leg', ' legs'), {LEG_COUNT_BAND})"
CASHOUT = "if(cashed_out = -1, 'CashOut', 'No C/O')"
PRICE_GROUP = band(
    "leg_price",
    "1.5, 1.9, 2.1, 3.33, 7, 15, 51",
    """'1.00 - 1.50', '1.51 - 1.90', '1.91 - 2.10', '2.11 - 3.33', '3.34 - 7.00', '7.01 - 15.00', '15.01 - 51.00',
    '51.01 +'""",
)
PERCENT_MAX = band(
    "percent_max_bet",
    "0.1, 0.3, 0.8, 1",
    "'0% - 10%', '11% - 30%', '31% - 80%', '81% - 100%', '> 100%'",
)
STAKE_FACTOR_BAND = band(
    "stake_factor",
    "0.1, 0.3, 1",
    "'0.01 - 0.10', '0.11 - 0.30', '0.31 - 0.99', '1.01 +'",
)
STAKE_FACTOR_GROUP = f"if(coalesce(stake_factor, 1) = 1, '1.00', {STAKE_FACTOR_BAND})"
FREE_BET = "if(free_bet > 0, 'Free Bet', 'Cash Bet')"
PROFIT_BOOST = "if(is_profit_boost, 'Profit Boost', 'Unboosted')"
EM_POPULATED = "if(base_margin IS NULL AND override_margin IS NULL, 'N', 'Y')"

MARGIN = "coalesce(override_margin, base_margin)"
EXP_HANDLE = "if(base_margin IS NULL, 0, gross_stake)"
EXP_REVENUE = f"""if(base_margin IS NULL, 0,
    gross_stake * (1 - (1 - {MARGIN}::DOUBLE) * if(is_profit_boost, price_actual / nullif(price_unboosted, 0), 1)))"""
FINANCE_EXP_REVENUE = f"""({EXP_REVENUE} + if(base_margin IS NOT NULL AND free_bet > 0 AND channel <> 'US Retail',
    free_bet * (1 - {MARGIN}::DOUBLE) / nullif(coalesce(price_unboosted, price_actual), 0), 0))"""
OVERRIDE_HANDLE = "if(override_margin IS NULL, 0, gross_stake)"
OVERRIDE_REVENUE = "coalesce(gross_stake::DECIMAL(20, 2) * override_margin, 0)"
MATCHED_STAKE = "if(matched_accounts IS NULL, 0, gross_stake)"
FLAGGED_STAKE = """if(matched_accounts IS DISTINCT FROM 0 AND matched_vol IS DISTINCT FROM 0 AND 0 < greatest(
    sign(matched_accounts) * (10 * limit_accounts - matched_accounts),
    sign(matched_accounts) * (10 * flagged_accounts - matched_accounts),
    sign(matched_vol) * (100 * limit_vol - 35 * matched_vol),
    sign(matched_vol) * (100 * flagged_vol - 45 * matched_vol)), gross_stake, 0)"""
