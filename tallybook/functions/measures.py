"""Leg-level expressions and aggregations for the twelve mart measures.

All amounts are decimals, so sums are exact and independent of task completion order.
"""

from __future__ import annotations

from collections.abc import Callable

from tallybook.channels import channel_has_trait
from tallybook.functions.expressions import Columns, Sql, any_of, is_true, quoted
from tallybook.sources.schemas import MEASURES

# (numerator, denominator, threshold): a leg is flagged when any ratio over its similar bets exceeds the threshold.
FLAG_THRESHOLDS = (
    ("limit_accounts", "matched_accounts", 0.10),
    ("flagged_accounts", "matched_accounts", 0.10),
    ("limit_vol", "matched_vol", 0.35),
    ("flagged_vol", "matched_vol", 0.45),
)

# Enough precision to keep stake * margin exact, with a scale small enough to round off floating-point noise.
UNROUNDED_DECIMAL_TYPE = "decimal(28,10)"

# For sums that are never rounded to cents and so must preserve the full precision of division results.
FULL_PRECISION_DECIMAL_TYPE = "decimal(36,16)"


def share_exceeds(numerator: Sql, denominator: Sql, threshold: float) -> Sql:
    """``part / whole > threshold`` without dividing, so a share on the threshold is never rounded over it."""
    return f"sign({numerator} - {threshold} * {denominator}) * sign({denominator}) > 0"


def risk_signal_columns() -> Columns:
    """Derive the measure inputs from a risk feature row. An override takes precedence over the model margin."""
    has_zero_matches = is_true("matched_accounts = 0 OR matched_vol = 0")
    exceeds_threshold = is_true(
        any_of(share_exceeds(*rule) for rule in FLAG_THRESHOLDS)
    )
    return {
        "margin": "coalesce(override_margin, base_margin)",
        "base_margin": "base_margin",
        "is_overridden": "override_margin IS NOT NULL",
        "has_like_bets": "matched_accounts IS NOT NULL",
        "is_flagged": f"NOT {has_zero_matches} AND {exceeds_threshold}",
        "has_features": "true",
    }


def base() -> Columns:
    return {
        "bet_count": "bet_portion",
        "gross_handle": "gross_stake",
        "free_bet_handle": "free_bet",
        "finance_revenue": "ggr",
        "trading_revenue": "trading_revenue",
    }


def expected_margin_columns(decimal_type: str = UNROUNDED_DECIMAL_TYPE) -> Columns:
    """Return expected-margin handle and revenue using ``decimal_type``; zero for legs without a model margin.

    The expected payout is ``1 - margin`` of the stake. A profit boost scales it by the ratio of the boosted to the
    unboosted price. Finance revenue also accounts for winning free bets not returning their stake, except in shops,
    which record no bet-level price. An invalid price yields null.
    """
    payout = "(1 - CAST(margin AS double))"
    boosted_payout = f"try_divide({payout} * price_actual, price_unboosted)"
    win_probability = f"try_divide({payout}, coalesce(price_unboosted, price_actual))"

    boosted_revenue = f"CAST(gross_stake * (1 - {boosted_payout}) AS {decimal_type})"
    unboosted_revenue = f"CAST(gross_stake * margin AS {decimal_type})"
    revenue = f"if(is_profit_boost, {boosted_revenue}, {unboosted_revenue})"
    free_bet_adjustment = f"if(free_bet > 0 AND NOT {channel_has_trait('has_shops')}, CAST(free_bet * {win_probability} AS {decimal_type}), 0)"
    amounts = {
        "exp_handle": "gross_stake",
        "exp_revenue": revenue,
        "finance_exp_revenue": f"{revenue} + {free_bet_adjustment}",
    }
    return _zero_unless("base_margin IS NOT NULL", amounts)


def override_columns() -> Columns:
    amounts = {
        "override_handle": "gross_stake",
        "override_exp_revenue": _cast_unrounded("gross_stake * margin"),
    }
    return _zero_unless("is_overridden", amounts)


def matched() -> Columns:
    return {
        **_zero_unless("is_flagged", {"matched_flagged_stake": "gross_stake"}),
        **_zero_unless("has_like_bets", {"matched_all_stake": "gross_stake"}),
    }


def once_per_profile(amount: Sql) -> Sql:
    """Weight ``amount`` as the marts do: count a leg once per matching customer profile, and at least once."""
    return f"if(profiles > 1, {_cast_unrounded(amount)} * CAST(profiles AS decimal(9,0)), {_cast_unrounded(amount)})"


def mart_totals(to_expr: Callable[[str], Sql] = quoted) -> Columns:
    """Sum the twelve measure columns exactly and cast to the mart types. The cast rounds half away from zero."""
    return {
        name: f"CAST(sum({to_expr(name)}) AS {data_type})"
        for name, data_type in MEASURES.items()
    }


def report_totals(amounts: Columns) -> Columns:
    """Sum the given measures, round them as in the marts, and cast to double."""
    return {
        name: f"double(CAST(sum({amount}) AS {MEASURES[name]}))"
        for name, amount in amounts.items()
    }


def leg_totals() -> Columns:
    """Return the aggregates used by most reports: leg count, gross handle and finance revenue."""
    return {
        "legs": "count(*)",
        "gross_handle": total("gross_stake"),
        "finance_revenue": total("ggr"),
    }


def total(amount: Sql) -> Sql:
    """Sum exactly and cast to double for reporting; null if there are no non-null values."""
    return f"double(sum({amount}))"


def totals(*columns: str) -> Columns:
    """Return the ``total`` of each column, keyed by column name."""
    return {name: total(name) for name in columns}


def sum_or_zero(amount: Sql, condition: Sql = "true") -> Sql:
    """Return the ``total`` over rows matching ``condition``, or 0 if there are no non-null values."""
    return f"coalesce({total(f'if({condition}, {amount}, NULL)')}, 0D)"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Divide as doubles, returning null on division by zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def _cast_unrounded(amount: Sql) -> Sql:
    return f"CAST({amount} AS {UNROUNDED_DECIMAL_TYPE})"


def _zero_unless(condition: Sql, amounts: Columns) -> Columns:
    return {name: f"if({condition}, {amount}, 0)" for name, amount in amounts.items()}
