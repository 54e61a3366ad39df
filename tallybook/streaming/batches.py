"""Helpers for streaming tables partitioned by batch ID.

A micro-batch reads only the output of earlier batches and writes only its own partition, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallybook.functions.expressions import to_aliased_columns
from tallybook.operators.merge import resume_rewrite, rewrite
from tallybook.sources.warehouse import Table

BATCH = {"batch_id": "bigint"}
BATCHES_PER_FOLD = 200


@contextmanager
def held(
    target: Table, batch: DataFrame, name: str = "incoming"
) -> Iterator[DataFrame]:
    """Materialize a micro-batch in a staging table, so it can be read multiple times and Spark knows its size."""
    staging_table = target.warehouse.table(f"work_{target.name}_{name}")
    yield staging_table.replace(batch)
    staging_table.drop()


def write_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    table.overwrite_partitions(rows.selectExpr("*", f"{batch_id}L AS batch_id"))


def compact_batches(
    table: Table,
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Periodically compact the small partitions of the preceding batches into one clustered partition."""
    resume_rewrite(table)
    if batch_id > 0 and batch_id % BATCHES_PER_FOLD == 0:
        ids_to_compact = range(batch_id - BATCHES_PER_FOLD, batch_id)
        rows = transform(table.read(ids_to_compact).drop("batch_id"))
        rewrite(
            table,
            rows.selectExpr("*", f"{ids_to_compact[-1]}L AS batch_id"),
            ids_to_compact,
        )


def update_balances(
    balances: Table, deltas: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Add ``deltas`` to the previous batch's balances, then write and return the result.

    Keys whose first measure sums to 0 are dropped. Intended for aggregates whose key cardinality is bounded by the
    date range rather than the data volume.
    """
    measure_cols = [name for name in deltas.columns if name not in keys]
    combined = balances.read([batch_id - 1]).drop("batch_id").unionByName(deltas)
    totals = combined.groupBy(*keys).agg(
        *to_aliased_columns({name: f"sum({name})" for name in measure_cols})
    )
    write_batch(balances, totals.filter(f"{measure_cols[0]} <> 0"), batch_id)
    balances.drop_partitions([batch_id - 2])
    return balances.read([batch_id]).drop("batch_id")
