"""Daily totals with corrections: a newer version of a leg retracts the previous version's contribution.

Two state tables, partitioned by batch ID, hold the versions that became current and the running totals per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybook.functions.expressions import to_aliased_columns
from tallybook.functions.filters import HAS_DAY, IS_SETTLED
from tallybook.operators.joins import build_key_range_filter, prefilter_by_keys
from tallybook.plans.merges import LEG_KEY, LATEST_VERSION, VERSION_COLUMNS
from tallybook.sources.schemas import LEG_FIELDS
from tallybook.sources.warehouse import Table
from tallybook.streaming.batches import (
    BATCH,
    update_balances,
    compact_batches,
    held,
    write_batch,
)

VERSION_TYPE = (
    f"struct<{', '.join(f'{name}: {LEG_FIELDS[name]}' for name in VERSION_COLUMNS)}>"
)
VERSIONS_SCHEMA = {
    **dict.fromkeys(LEG_KEY, "bigint"),
    "version": VERSION_TYPE,
    "displaced": VERSION_TYPE,
    **BATCH,
}

AMOUNT_FIELDS = {
    "legs": "bigint",
    "gross_stake": "decimal(28,2)",
    "ggr": "decimal(28,2)",
}
BALANCES_SCHEMA = {"settled_day_local": "date", **AMOUNT_FIELDS, **BATCH}


def correct_totals(totals: Table, legs: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch of legs to the daily ``totals``. Days with no remaining legs are removed."""
    versions = totals.warehouse.table(
        f"{totals.name}_versions", "batch_id", LEG_KEY
    ).create(VERSIONS_SCHEMA)
    balances = totals.warehouse.table(f"{totals.name}_balances", "batch_id").create(
        BALANCES_SCHEMA
    )

    compact_batches(versions, batch_id, _keep_latest_versions)
    with held(
        totals,
        legs.groupBy(*LEG_KEY).agg(*to_aliased_columns({"version": LATEST_VERSION})),
    ) as batch_df:
        candidates = batch_df.join(
            get_current_versions(versions, batch_df, batch_id), LEG_KEY, "left"
        )
        write_batch(
            versions,
            candidates.filter("displaced IS NULL OR version > displaced").orderBy(
                *LEG_KEY
            ),
            batch_id,
        )
    daily_totals = update_balances(
        balances,
        _compute_deltas(versions.read([batch_id])),
        ["settled_day_local"],
        batch_id,
    )
    amount_exprs = [
        "double(gross_stake) AS gross_handle",
        "double(ggr) AS finance_revenue",
    ]
    totals.replace(daily_totals.selectExpr("settled_day_local", "legs", *amount_exprs))


def get_current_versions(
    versions: Table, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest version before this batch for each leg in ``batch_df``. May include a few other legs.

    Versions are sorted by leg key, so only Parquet pages overlapping the batch's ``bet_id`` ranges are read.
    """
    in_range = versions.read().filter(
        f"batch_id < {batch_id} AND {build_key_range_filter(batch_df, 'bet_id')}"
    )
    return (
        prefilter_by_keys(in_range, batch_df, "bet_id")
        .groupBy(*LEG_KEY)
        .agg(*to_aliased_columns({"displaced": "max(version)"}))
    )


def _keep_latest_versions(versions: DataFrame) -> DataFrame:
    latest_versions = versions.groupBy(*LEG_KEY).agg(
        *to_aliased_columns({"version": "max(version)"})
    )
    return latest_versions.selectExpr("*", f"CAST(NULL AS {VERSION_TYPE}) AS displaced")


def _compute_deltas(version_changes: DataFrame) -> DataFrame:
    """Return signed deltas that add new versions to the daily totals and retract superseded ones."""
    return (
        version_changes.selectExpr("stack(2, 1, version, -1, displaced) AS (sign, leg)")
        .selectExpr("sign", "leg.*")
        .filter(f"{IS_SETTLED} AND {HAS_DAY}")
        .selectExpr(
            "settled_day_local",
            "sign AS legs",
            "sign * gross_stake AS gross_stake",
            "sign * ggr AS ggr",
        )
    )
