"""Replay historical tables through the streaming queries to test them on real data before deployment.

All rows are processed over several micro-batches. The query is stopped after the first batch and restarted from its
checkpoint to simulate a deployment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybook.channels import CHANNELS, ONLINE
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Table, Warehouse
from tallybook.streaming import deposits, legs
from tallybook.streaming.endpoints import Feed

BATCHES = 3
MAX_FILES_PER_BATCH = 500

# With this trigger interval, a query processes one micro-batch immediately and then idles.
ONE_SHOT_INTERVAL = "36500 days"


class ReplaySource(Feed):
    """Streams historical tables. Tables with enough files are read in place; others are first split into new files."""

    def __init__(
        self,
        landing: str,
        history: Inputs,
        table_names: Sequence[str],
        num_batches: int = BATCHES,
    ):
        super().__init__(landing, history)
        self._batches = num_batches
        self._sources = dict(
            zip(
                table_names,
                run_concurrently(
                    self.spark, *[partial(self._prepare, name) for name in table_names]
                ),
            )
        )

    def path(self, name: str) -> str:
        return self._sources[name][0]

    def batch_limit(self, name: str) -> dict[str, int]:
        files_per_batch = max(round(self._sources[name][1] / self._batches), 1)
        return {"maxFilesPerTrigger": min(files_per_batch, MAX_FILES_PER_BATCH)}

    def _prepare(self, name: str) -> tuple[str, int]:
        """Return the directory to stream a table from and its file count, writing a split copy if needed."""
        df = self.static.table(name)
        file_count, row_count = (
            df.groupBy("_metadata.file_path")
            .count()
            .selectExpr("count(*)", "sum(count)")
            .first()
        )
        if file_count >= self._batches and self.static.path(name):
            return self.static.path(name), file_count
        landing_path = super().path(name)
        df.write.option(
            "maxRecordsPerFile", math.ceil((row_count or 0) / self._batches)
        ).parquet(landing_path)
        return landing_path, len(
            self.spark.read.schema(df.schema).parquet(landing_path).inputFiles()
        )


def replay(
    history: Inputs,
    table_names: Sequence[str],
    start_query: Callable[[Feed, Table], StreamingQuery],
) -> DataFrame:
    """Replay the given tables through a streaming query in a scratch warehouse and return the final output."""
    warehouse = Warehouse.trial(history.spark)
    feed = ReplaySource(warehouse.folder("landing"), history, table_names)
    target = warehouse.table("replayed")

    feed.every = ONE_SHOT_INTERVAL
    initial_query = start_query(feed, target)
    while not initial_query.lastProgress and not initial_query.awaitTermination(0.05):
        pass
    initial_query.stop()

    feed.every = None
    start_query(feed, target).awaitTermination()
    history.spark.catalog.refreshTable(target.identifier)
    return target.read()


def stream_refresh_scope(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Replay all legs and return the refresh status of each channel and settlement day."""
    table_names = [channel.table for channel in CHANNELS]
    return replay(
        Inputs(spark, source), table_names, partial(legs.start_refresh_scope, run=run)
    )


def stream_daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Replay online legs and return the intraday totals by day, state and market group."""
    return replay(Inputs(spark, source), [ONLINE.table], legs.start_daily_totals)


def stream_corrected_totals(spark: SparkSession, source: str) -> DataFrame:
    """Replay all online leg versions and return daily totals for the latest version of each leg."""
    return replay(Inputs(spark, source), [ONLINE.table], legs.start_corrected_totals)


def stream_leg_risk_match(spark: SparkSession, source: str) -> DataFrame:
    """Replay online legs and risk features and return the matched legs with their margins."""
    return replay(
        Inputs(spark, source),
        [ONLINE.table, "risk_features"],
        legs.start_leg_risk_match,
    )


def stream_card_fees(spark: SparkSession, source: str) -> DataFrame:
    """Replay all deposits and return deduplicated card deposits with their processor and fees."""
    return replay(Inputs(spark, source), ["deposits"], deposits.start_card_fees).drop(
        "batch_id"
    )


def stream_decline_rate_windows(spark: SparkSession, source: str) -> DataFrame:
    """Replay all deposits and return decline rates per merchant account and 24-hour sliding window."""
    return replay(Inputs(spark, source), ["deposits"], deposits.start_decline_rates)


def stream_deposit_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Replay all deposits and return each customer's bursts of deposit attempts."""
    start_query = partial(deposits.start_deposit_bursts, period="month")
    return replay(Inputs(spark, source), ["deposits"], start_query).selectExpr(
        "user_id",
        "first_ts",
        "last_ts",
        "attempts",
        "failures",
        "double(completed_amount) AS completed_amount",
    )
