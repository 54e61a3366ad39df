"""Dimension labels and band definitions for the marts. Dashboards filter on these exact strings."""

OTHER = "Other"
UNREVIEWED = "Unreviewed"
ODDS_BOOST = "OddsBoost"
IN_PLAY = "In-Play"

# Source system codes: the platform with customer risk profiles, and the teaser and same-game price types.
PROFILED_PLATFORM = "v2"
TEASER_CODE = "t"
SAME_GAME_CODE = "sgm"

# Leagues keyed by raw (sport, competition).
LEAGUES = {
    ("baseball", "mlb"): "MLB",
    ("basketball", "nba"): "NBA",
    ("football", "nfl"): "NFL",
    ("hockey", "nhl"): "NHL",
}

# College leagues mapped to their raw sport names, and keywords that identify a college competition.
COLLEGE_LEAGUES = {"NCAAB": ["basketball"], "NCAAF": ["football"]}
COLLEGE_KEYWORDS = ("ncaa", "college")

# Sports that have their own sport group.
STANDALONE_SPORTS = {"Golf": ["golf"], "Soccer": ["soccer"], "Tennis": ["tennis"]}

# Canonical sport names mapped to their raw aliases.
SPORT_ALIASES = {
    "Baseball": ["baseball"],
    "Basketball": [
        "basketball",
        "us basketball",
        "basketball-us basketball",
        "european basketball",
    ],
    "Football": ["football"],
    "Golf": ["golf", "golf-golf"],
    "Hockey": [
        "hockey",
        "hockey-hockey",
        "american ice hockey",
        "ice hockey-american ice hockey",
    ],
    "MMA": ["mixed martial arts", "mma"],
    "Promotions": ["odds boost"],
    "Soccer": ["soccer", "football matches", "international football outrights"],
    "Table Tennis": ["table tennis"],
    "Tennis": ["tennis", "tennis-tennis"],
}

# Global and per-state overrides for shops whose display name isn't the title-cased business unit name.
SHOP_ALIASES = {
    "Dunlo's AC": ["dunlo's", "dunlos ac"],
    "QV Resort Spa": ["qv resort spa"],
    "RiverMint Casino": ["rivermint casino"],
    "Tip-A-Top": ["tip-a-top"],
}
STATE_SHOP_OVERRIDES = {("zest! casino", "md"): "Zest! Casino Maryland"}

# Words that stay lowercase within event names.
EVENT_CONNECTORS = ("at", "v")

# Bands map inclusive upper bounds to labels. Each has an overflow label for values above the highest bound.
MINUTES_TO_OFF_BANDS = {
    30: "0m - 30m",
    60: "30m - 1h",
    120: "1h - 2h",
    240: "2h - 4h",
    480: "4h - 8h",
    720: "8h - 12h",
    1440: "12h - 24h",
    2880: "24h - 48h",
    4320: "48h - 72h",
    10080: "3d - 1w",
    20160: "1w - 2w",
    43200: "2w - 1m",
    131040: "1m - 3m",
}
MINUTES_TO_OFF_OVERFLOW_LABEL = "3m +"

LEG_COUNT_LABELS = {"1 leg": [1], "2 legs": [2], "3 legs": [3], "4 legs": [4]}
LEG_COUNT_BANDS = {6: "5-6 legs", 9: "7-9 legs", 15: "10-15 legs"}
LEG_COUNT_OVERFLOW_LABEL = "16+ legs"

PRICE_BANDS = {
    1.5: "1.00 - 1.50",
    1.9: "1.51 - 1.90",
    2.1: "1.91 - 2.10",
    3.33: "2.11 - 3.33",
    7: "3.34 - 7.00",
    15: "7.01 - 15.00",
    51: "15.01 - 51.00",
}
PRICE_OVERFLOW_LABEL = "51.01 +"

LIMIT_USAGE_BANDS = {
    0.1: "0% - 10%",
    0.3: "11% - 30%",
    0.8: "31% - 80%",
    1: "81% - 100%",
}
LIMIT_USAGE_OVERFLOW_LABEL = "> 100%"

STAKE_FACTOR_BANDS = {0.1: "0.01 - 0.10", 0.3: "0.11 - 0.30", 1: "0.31 - 0.99"}
STAKE_FACTOR_OVERFLOW_LABEL = "1.01 +"
STANDARD_STAKE_FACTOR = "1.00"
