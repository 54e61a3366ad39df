"""Helpers for building Spark SQL expressions from Python values and passing them to the DataFrame API."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str
Columns = Mapping[str, Sql]
Value = str | int | float | Decimal | date | timedelta | None


def quoted(name: str) -> Sql:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> Sql:
    """Render a SQL literal. Fractional numbers become exact decimals; a ``datetime`` becomes ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${...} because Spark applies variable substitution even inside string literals.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    return str(value) if isinstance(value, int) else format(Decimal(str(value)), "f")


def is_in(value: Sql, allowed_values: Collection[Value]) -> Sql:
    """Build an IN predicate for a short list, allowing partition and row group pruning. ``None`` matches null."""
    literals = sorted(literal(item) for item in allowed_values if item is not None)
    predicates = [f"{value} IN ({', '.join(literals)})"] if literals else []
    return any_of(
        [*predicates, f"{value} IS NULL"] if None in allowed_values else predicates
    )


def any_of(conditions: Iterable[Sql]) -> Sql:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def is_true(condition: Sql) -> Sql:
    """Wrap a condition so that null evaluates to false."""
    return f"(({condition}) IS TRUE)"


def to_select_exprs(columns: Columns, *names: str) -> list[Sql]:
    """Return the named expressions (all by default) as aliased SQL strings for ``selectExpr``."""
    return [f"{columns[name]} AS {quoted(name)}" for name in names or columns]


def to_aliased_columns(columns: Columns, *names: str) -> list[Column]:
    """Return the named expressions (all by default) as aliased ``Column`` objects for ``groupBy`` and ``agg``."""
    return [F.expr(expr) for expr in to_select_exprs(columns, *names)]


def to_column_map(columns: Columns) -> dict[str, Column]:
    """Return the expressions as a name-to-``Column`` mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in columns.items()}
