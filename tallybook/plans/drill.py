"""Fault-injection drill for the nightly run: fail it partway through publishing, then restart it."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import is_in, to_aliased_columns
from tallybook.functions.measures import totals
from tallybook.operators.merge import count_rows_by_partition
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.marts import Marts, seed_from_history
from tallybook.plans.nightly import REPLACE_DAYS, ROLL_UP_DETAIL, run_nightly
from tallybook.plans.scope import CHANNEL_DAY
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Table, Warehouse


class SimulatedOutage(RuntimeError):
    """Raised to simulate a failure during a drill."""


@dataclass(frozen=True)
class FailingTable(Table):
    """A table that, when armed, simulates a worst-case overwrite failure: half the partitions written, half dropped."""

    armed: Event = field(default_factory=Event)

    @classmethod
    def like(cls, table: Table) -> FailingTable:
        return cls(table.warehouse, table.name, table.partition_by, table.cluster_by)

    def overwrite_partitions(self, df: DataFrame) -> None:
        if not self.armed.is_set():
            super().overwrite_partitions(df)
            return
        partitions = sorted(count_rows_by_partition(self, df), key=str)
        midpoint = len(partitions) // 2
        super().overwrite_partitions(
            df.filter(is_in(self.partition_by, partitions[:midpoint]))
        )
        self.drop_partitions(partitions[midpoint:])
        raise SimulatedOutage(
            f"Stopped after {midpoint} of {len(partitions)} partitions of {self.name}."
        )


def run_until_outage(
    inputs: Inputs, marts: Marts, run: RunParams, failing_step: str
) -> bool:
    """Run the nightly job, injecting a failure when ``failing_step`` writes to the daily mart.

    Return True if the failure was triggered, or False if the step had nothing to write.
    """
    failing_table = FailingTable.like(marts.daily)

    def on_step_start(step: str) -> None:
        if step == failing_step:
            failing_table.armed.set()
        else:
            failing_table.armed.clear()

    try:
        run_nightly(inputs, replace(marts, daily=failing_table), run, on_step_start)
    except SimulatedOutage:
        return True
    return False


def daily_refresh_restart(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Simulate two outages and restarts on a trial copy of the daily mart, and return its totals by channel and day."""
    inputs = Inputs(spark, source)
    marts = Marts.open(Warehouse.trial(spark))
    seed_from_history(inputs, marts.daily)
    for step in (REPLACE_DAYS, ROLL_UP_DETAIL):
        run_until_outage(inputs, marts, run, step)
    run_nightly(inputs, marts, run)
    aggregates = {
        **totals("gross_handle", "finance_revenue"),
        "event_count": "count(DISTINCT event_id)",
    }
    return marts.daily.read().groupBy(*CHANNEL_DAY).agg(*to_aliased_columns(aggregates))
