"""Reconciliation of two versions of a table by row counts and measure totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.classify import flag, rules
from tallybook.functions.expressions import (
    Sql,
    to_select_exprs,
    to_aliased_columns,
    quoted,
)

MATCH = "match"
DIFFERS = "differs"
OLD_ONLY = "old_only"
NEW_ONLY = "new_only"
VERDICT = rules(
    {
        "new_rows IS NULL": OLD_ONLY,
        "old_rows IS NULL": NEW_ONLY,
        "differences <> ''": DIFFERS,
    },
    MATCH,
)


class TotalsMismatchError(RuntimeError):
    """Raised when the totals of a copy don't match those of its source."""


def reconcile(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weight: Sql = "1",
) -> DataFrame:
    """Return one row per key in either version, with ``old_`` and ``new_`` totals for ``rows`` and each measure.

    ``differences`` lists the mismatched metrics and ``verdict`` gives the overall status. Comparisons are null-safe.
    ``weight`` is the number of rows that each input row represents. The versions are unioned and aggregated together,
    which takes one shuffle and no join.
    """
    metrics = {"rows": weight, **{name: quoted(name) for name in measures}}

    def prefix_metrics(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            *to_select_exprs(
                {f"{side}_{name}": expr for name, expr in metrics.items()}
            ),
        )

    sum_exprs = {
        f"{side}_{name}": f"sum({side}_{name})"
        for name in metrics
        for side in ("old", "new")
    }
    mismatch_flags = ", ".join(
        flag(f"old_{name} <=> new_{name}", None, name) for name in metrics
    )
    return (
        prefix_metrics(old_df, "old")
        .unionByName(prefix_metrics(new_df, "new"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*to_aliased_columns(sum_exprs))
        .selectExpr("*", f"concat_ws(',', {mismatch_flags}) AS differences")
        .selectExpr("*", f"{VERDICT} AS verdict")
    )


def validate_totals_match(
    source_df: DataFrame, target_df: DataFrame, amount_cols: Sequence[str]
) -> None:
    """Raise ``TotalsMismatchError`` if the row counts, ``amount_cols`` sums or checksums over all columns differ."""
    checksum = f"CAST(xxhash64({', '.join(map(quoted, source_df.columns))}) AS decimal(28,0)) AS checksum"
    old_df = source_df.selectExpr("*", checksum)
    new_df = target_df.selectExpr("*", checksum)
    totals = reconcile(
        old_df, new_df, keys=[], measures=[*amount_cols, "checksum"]
    ).first()
    if totals.differences:
        raise TotalsMismatchError(
            f"The copy differs from its source in {totals.differences}: {totals.asDict()}"
        )
