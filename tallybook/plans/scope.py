"""Determine the scope of an incremental refresh: the channel-days and months affected by recently loaded rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions import labels
from tallybook.functions.expressions import (
    Sql,
    is_in,
    any_of,
    literal,
    to_aliased_columns,
)
from tallybook.functions.filters import HAS_DAY
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.enrich import with_local_time_columns
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

CHANNEL_DAY = ["channel", "settled_day_local"]


@dataclass(frozen=True)
class ChannelDays:
    """A set of settlement days per channel.

    Its size is bounded by the number of calendar days, regardless of the number of legs. Collecting it to the driver
    allows a literal filter that prunes partitions and row groups, which a join wouldn't.
    """

    by_channel: Mapping[str, set[date]]

    @classmethod
    def of(cls, df: DataFrame) -> ChannelDays:
        """Collect the distinct channel-days in ``df``."""
        by_channel = defaultdict(set)
        for channel, day in (
            df.filter(HAS_DAY).selectExpr(*CHANNEL_DAY).distinct().collect()
        ):
            by_channel[channel].add(day)
        return cls(dict(by_channel))

    @classmethod
    def refreshed(cls, legs: DataFrame, run: RunParams) -> ChannelDays:
        """Collect the channel-days of legs loaded in the run's lookback window, regardless of status."""
        return cls.of(legs.filter(is_recently_loaded(run)))

    @property
    def days(self) -> set[date]:
        return set().union(*self.by_channel.values())

    def contains(self) -> Sql:
        """Return a predicate for rows whose (channel, settlement day) pair is in this set."""
        return any_of(
            f"channel = {literal(channel)} AND {is_in('settled_day_local', days)}"
            for channel, days in sorted(
                self.by_channel.items(), key=lambda entry: str(entry[0])
            )
        )


def is_recently_loaded(run: RunParams) -> Sql:
    return f"{run.conventions.lookback_column} >= {literal(run.loaded_from)}"


def prune_to_recent_loads(inputs: Inputs, run: RunParams) -> Inputs:
    """Prune the inputs to the lookback window where the storage layout allows. Legs outside the window may remain."""
    return (
        inputs.loaded(since=run.loaded_from)
        if run.conventions.lookback_column == "updated_ts"
        else inputs
    )


def find_affected_periods(legs: DataFrame, run: RunParams) -> DataFrame:
    """Return the distinct channels, days and months of recently loaded legs in a single scan."""
    recent_legs = with_local_time_columns(
        legs.filter(f"{is_recently_loaded(run)} AND {HAS_DAY}"), run.conventions
    )
    return recent_legs.select(
        *CHANNEL_DAY, *to_aliased_columns(labels.calendar_columns(), "settled_month")
    ).distinct()


def listed(periods: DataFrame, column: str) -> set:
    """Collect the distinct non-null values of a day or month column."""
    return {row[0] for row in periods.select(column).collect()} - {None}


def refresh_day_list(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save the settlement days affected by rows loaded in the lookback window, per channel."""
    recent_legs = (
        prune_to_recent_loads(Inputs(spark, source), run)
        .legs()
        .filter(f"{is_recently_loaded(run)} AND {HAS_DAY}")
    )
    days = recent_legs.groupBy(*CHANNEL_DAY).agg(
        *to_aliased_columns({"updated_rows": "count(*)"})
    )
    return (warehouse or Warehouse.trial(spark)).save("refreshed_days", days)


def refresh_month_list(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Save the reporting months affected by rows loaded in the lookback window, with a channel count for each."""
    periods = find_affected_periods(
        prune_to_recent_loads(Inputs(spark, source), run).legs(), run
    )
    months = periods.groupBy("settled_month").agg(
        *to_aliased_columns({"channels": "count(DISTINCT channel)"})
    )
    return (warehouse or Warehouse.trial(spark)).save("refreshed_months", months)
