"""Auxiliary tables maintained by merges: totals per channel, day and state, and the latest version of each leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CHANNELS, ONLINE
from tallybook.functions import labels
from tallybook.functions.classify import flag, rules
from tallybook.functions.clock import first_day
from tallybook.functions.expressions import literal, to_aliased_columns
from tallybook.functions.filters import IS_REPORTABLE
from tallybook.functions.measures import leg_totals, totals
from tallybook.operators.merge import (
    initialize_if_empty,
    resume_rewrite,
    publish,
    upsert,
)
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.marts import replace_days
from tallybook.plans.scope import CHANNEL_DAY, ChannelDays
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import LEG_FIELDS, TEXT, TIME
from tallybook.sources.warehouse import Table, Warehouse

STATE_TOTALS_SCHEMA = {
    "channel": TEXT,
    "settled_day_local": "date",
    "state_id": TEXT,
    "gross_handle": "double",
    "finance_revenue": "double",
    "action": TEXT,
}

LEG_KEY = ["bet_id", "leg_id"]

# A leg's latest version is the maximum of these columns, compared in order with nulls lowest. Using an aggregate
# drops duplicates and superseded versions before the shuffle.
VERSION_COLUMNS = [
    "updated_ts",
    "bet_status",
    "bet_result",
    "settled_day_local",
    "gross_stake",
    "ggr",
]
LATEST_VERSION = f"max(struct({', '.join(VERSION_COLUMNS)}))"

CURRENT_LEGS_SCHEMA = {
    **{name: LEG_FIELDS[name] for name in LEG_KEY + VERSION_COLUMNS},
    "first_loaded_ts": TIME,
    "load_period": "date",
}


def merge_by_channel_day(target: Table, updates: DataFrame) -> None:
    """Overwrite the channel-days present in the materialized ``updates``, setting ``action`` to replaced or inserted.

    Unlike the nightly run, this derives the scope from the new rows, so a day with no remaining legs keeps its old totals.
    """
    resume_rewrite(target)
    scope = ChannelDays.of(updates)
    action = flag(
        ChannelDays.of(target.read(scope.days)).contains(), "replaced", "inserted"
    )
    replace_days([target], scope, updates.selectExpr("*", f"{action} AS action"))


def merge_channel_day_totals(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge the refreshed days into a table of totals per channel, day and state, and return that table."""
    inputs = Inputs(spark, source).checked(*[channel.table for channel in CHANNELS])
    target = (
        (warehouse or Warehouse.trial(spark))
        .table("state_totals", "settled_day_local")
        .create(STATE_TOTALS_SCHEMA)
    )
    measure_columns = ["gross_handle", "finance_revenue"]

    def seed_target() -> None:
        history = (
            inputs.table("daily_mart")
            .groupBy(*CHANNEL_DAY, "state_id")
            .agg(*to_aliased_columns(totals(*measure_columns)))
        )
        publish(target, materialise(history.selectExpr("*", "'kept' AS action")))

    initialize_if_empty(target, seed_target)
    legs = inputs.legs()
    refreshed_legs = legs.filter(
        f"{IS_REPORTABLE} AND {ChannelDays.refreshed(legs, run).contains()}"
    )
    new_totals = refreshed_legs.groupBy(
        *CHANNEL_DAY, *to_aliased_columns(labels.origin(), "state_id")
    ).agg(*to_aliased_columns(leg_totals(), *measure_columns))
    merge_by_channel_day(target, materialise(new_totals))
    return target.read().selectExpr(*STATE_TOTALS_SCHEMA)


def merge_legs(target: Table, legs: DataFrame, period: str = "month") -> None:
    """Upsert the latest version of each leg into ``target``. An older version never overwrites a newer one.

    The table is partitioned by load ``period``, so a merge rewrites only the latest partition and any older
    partitions that contain an updated leg.
    """

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy(*LEG_KEY)
            .agg(
                *to_aliased_columns(
                    {
                        "version": LATEST_VERSION,
                        "first_loaded_ts": "min(first_loaded_ts)",
                    }
                )
            )
            .selectExpr(*LEG_KEY, "version.*", "first_loaded_ts")
            .selectExpr("*", f"{first_day('updated_ts', period)} AS load_period")
        )

    staging = target.warehouse.table(f"work_{target.name}_incoming")
    upsert(
        target,
        staging.replace(
            get_latest_versions(legs.selectExpr("*", "updated_ts AS first_loaded_ts"))
        ),
        LEG_KEY,
        get_latest_versions,
    )
    staging.drop()


def latest_leg_upsert(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert online legs from the lookback window into ``current_legs`` and return it with each leg's merge action."""
    legs = Inputs(spark, source).checked(ONLINE.table).table(ONLINE.table)
    target = (
        (warehouse or Warehouse.trial(spark))
        .table("current_legs", "load_period", LEG_KEY)
        .create(CURRENT_LEGS_SCHEMA)
    )
    lookback_start = literal(run.loaded_from)
    initialize_if_empty(
        target,
        lambda: merge_legs(target, legs.filter(f"updated_ts < {lookback_start}")),
    )
    merge_legs(target, legs.filter(f"updated_ts >= {lookback_start}"))
    action = rules(
        {
            f"updated_ts < {lookback_start}": "kept",
            f"first_loaded_ts < {lookback_start}": "updated",
        },
        "inserted",
    )
    return target.read().selectExpr(*LEG_KEY, *VERSION_COLUMNS, f"{action} AS action")
