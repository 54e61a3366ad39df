"""Streaming sources and sinks: read Parquet files from a landing directory and write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import INPUT_SCHEMAS, to_ddl
from tallybook.sources.warehouse import Table, Warehouse

# Caps the micro-batch size, which also limits how many rows a single key can send to one task.
BYTES_PER_BATCH = 64 * 2**30


class Feed(Inputs):
    """Reads input tables as streams of the Parquet files that arrive in ``<landing>/<table>/``.

    ``static`` provides the lookup tables. With a trigger interval such as '1 minute' in ``every``, a query runs until
    it is stopped. Without one, it processes the available data and terminates, which suits scheduled jobs.
    """

    def __init__(
        self,
        landing: str,
        static: Inputs,
        every: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ):
        super().__init__(static.spark, landing)
        self.static = static
        self.every = every
        self._bytes_per_batch = bytes_per_batch

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def batch_limit(self, name: str) -> dict[str, int]:
        return {"maxBytesPerTrigger": self._bytes_per_batch}

    def table(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).options(
            **self.batch_limit(name)
        )
        return reader.parquet(self.path(name)).selectExpr(*INPUT_SCHEMAS[name])


def write_append_stream(
    table: Table, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink commits each batch exactly once."""
    return (
        _build_stream_writer(table, stream_df, "append", every)
        .format("parquet")
        .toTable(table.create(dict(stream_df.dtypes)).identifier)
    )


def write_complete_stream(
    table: Table, totals: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Overwrite a table with the complete result of a streaming aggregation on each micro-batch.

    Intended for aggregates whose key cardinality is bounded by the date range rather than the data volume.
    """
    return write_foreach_batch(
        table,
        totals,
        lambda target, batch_df, _: target.replace(batch_df),
        every,
        mode="complete",
    )


def write_foreach_batch(
    table: Table,
    stream_df: DataFrame,
    batch_handler: Callable[[Table, DataFrame, int], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(table, batch_df, batch_id)`` for each micro-batch. A restart may retry the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the table to the micro-batch's own SparkSession, because file listings are cached per session.
        warehouse = Warehouse(batch_df.sparkSession, table.warehouse.database)
        batch_handler(replace(table, warehouse=warehouse), batch_df, batch_id)

    return (
        _build_stream_writer(table, stream_df, mode, every)
        .foreachBatch(process_batch)
        .start()
    )


def _build_stream_writer(
    table: Table, stream_df: DataFrame, mode: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if unset."""
    checkpoint = table.warehouse.folder(f"checkpoints/{table.name}")
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
