"""Helpers that build CASE expressions from rule mappings."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from tallybook.functions.expressions import Sql, Value, is_in, literal


def rules(cases: Mapping[Sql, Value], otherwise: Value = None) -> Sql:
    """Build a CASE expression that returns the result of the first true condition. Null conditions don't match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for condition, result in cases.items()
    )
    return (
        f"CASE {when_clauses} ELSE {literal(otherwise)} END"
        if cases
        else literal(otherwise)
    )


def bucketize(
    value: Sql, bands: Mapping[float, str], above: str, missing: str | None = None
) -> Sql:
    """Map ``value`` to its band label. ``bands`` maps inclusive upper bounds to labels."""
    band_cases = {
        f"{value} <= {literal(upper_bound)}": bands[upper_bound]
        for upper_bound in sorted(bands)
    }
    return rules({f"{value} IS NULL": missing, **band_cases}, above)


def decode(
    value: Sql,
    values_by_label: Mapping[Value, Collection[Value]],
    otherwise: Value = None,
) -> Sql:
    """Map ``value`` to the label whose raw values contain it."""
    return rules(
        {
            is_in(value, raw_values): label
            for label, raw_values in values_by_label.items()
        },
        otherwise,
    )


def flag(condition: Sql, true_value: Value, false_value: Value) -> Sql:
    """Return ``true_value`` where the condition is true and ``false_value`` where it is false or null."""
    return f"if({condition}, {literal(true_value)}, {literal(false_value)})"


def coalesce(*exprs: Sql) -> Sql:
    """Build an expression that returns the first non-null value."""
    return f"coalesce({', '.join(exprs)})"
