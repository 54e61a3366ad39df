"""Delete, replace, upsert and compaction operations for partitioned Parquet tables.

Parquet tables can only be overwritten by partition, and Spark's overwrite isn't atomic. Whenever a partition's new
content depends on its old content, it is therefore staged in a work table first. Every operator that reads the table
starts by resuming any interrupted overwrite. Unchanged partitions aren't rewritten.

Only lists of partition values are collected to the driver; their size is bounded by the table's partition count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.functions.classify import flag
from tallybook.functions.expressions import Sql, is_in, is_true, to_aliased_columns
from tallybook.operators.compare import TotalsMismatchError
from tallybook.operators.joins import semi_join
from tallybook.operators.layout import (
    TASK,
    Sizes,
    repartition_by_period,
    count_rows_by_period,
)
from tallybook.sources.schemas import TEXT, to_ddl
from tallybook.sources.warehouse import Table
from tallybook.sources.work import WorkArea

ROWS_PER_FILE = 2_000_000

# Cap each task's share of a write so that a skewed partition doesn't cause a straggler, unless the cap would make
# files smaller than the minimum fraction of ROWS_PER_FILE.
LARGEST_TASK_SHARE = 1 / 8
SMALLEST_FILE_SHARE = 1 / 20

# Sorting this many mart rows takes about 400 MB.
SORTED_ROWS_PER_TASK = 500_000

# Skip the shuffle for a partition that averages at least this many rows per input split: each split becomes a file.
ROWS_PER_PIECE = 2_000

COMPACTED = {"part": TEXT, "signature": TEXT}


@dataclass(frozen=True)
class Compaction:
    partitions: int
    rows: int
    files_before: int
    files_after: int


def count_rows_by_partition(table: Table, rows: DataFrame) -> Sizes:
    """Count ``rows`` by the partition column of ``table``."""
    return count_rows_by_period(rows, table.partition_by)


def append(table: Table, rows: DataFrame) -> None:
    """Append the materialised ``rows`` to the table, in as few files per partition as the row counts allow."""
    row_counts = count_rows_by_partition(table, rows)
    if row_counts:
        table.append(
            _arrange_into_files(
                table, rows, row_counts, _target_rows_per_task(row_counts)
            )
        )


def publish(
    table: Table,
    rows: DataFrame,
    partitions: Collection = (),
    row_counts: Sizes | None = None,
) -> None:
    """Overwrite the partitions present in ``rows``, and drop any of ``partitions`` that are absent from it.

    An unpartitioned table is fully overwritten. ``rows`` must be materialised outside the table, so that the write can
    be retried after a failure.
    """
    if not table.partition_by:
        table.replace(rows)
        return
    row_counts = (
        count_rows_by_partition(table, rows) if row_counts is None else row_counts
    )
    if row_counts:
        table.overwrite_partitions(_prepare_for_write(table, rows, row_counts))
    table.drop_partitions(
        _stringify_partitions(partitions) - _stringify_partitions(row_counts)
    )


def rewrite(
    table: Table,
    rows: DataFrame,
    partitions: Collection = (),
    row_counts: Sizes | None = None,
    stored: DataFrame | None = None,
) -> None:
    """Like ``publish``, but stage ``rows`` first because they are derived from the table itself.

    ``stored`` holds already materialised rows for other partitions, which join the same write without being staged.
    """
    work_area = _rewrite_area(table)
    if work_area.is_done("rows"):
        raise RuntimeError(
            f"An earlier rewrite of {table.name} must be finished before its rows are read."
        )
    drop_candidates = list(
        _stringify_partitions(partitions) - _stringify_partitions(row_counts or ())
    )
    staged_df = work_area.keep("rows", lambda: rows, note=drop_candidates)
    publish(
        table,
        staged_df if stored is None else staged_df.unionByName(stored),
        drop_candidates,
        row_counts,
    )
    work_area.clear()


def resume_rewrite(table: Table) -> None:
    """Complete an interrupted ``rewrite``. Call this before computing anything from the table's rows."""
    work_area = _rewrite_area(table)
    if work_area.is_done("rows"):
        publish(table, work_area.rows("rows"), work_area.note("rows") or ())
        work_area.clear()


def initialize_if_empty(table: Table, initial_load: Callable[[], None]) -> None:
    """Run ``initial_load`` if the table is empty. If it has rows after an unfinished load, raise and keep them."""
    resume_rewrite(table)
    work_area = WorkArea(table.warehouse, f"{table.name}_fill")
    if not table.partitions():
        work_area.once("begun", lambda: None)
        initial_load()
        work_area.clear()
    elif work_area.is_done("begun"):
        raise RuntimeError(
            f"The first load of {table.name} didn't finish. Drop that table to start over, "
            f"or drop {work_area.progress_table} to keep its rows."
        )


def replace_where(
    table: Table,
    scope: Sql,
    rows: DataFrame | None = None,
    partitions: Collection | None = None,
) -> None:
    """Delete the rows that match the predicate ``scope`` and insert the materialised ``rows``, if any.

    ``partitions`` limits the scan to partitions where the predicate can match. New rows must satisfy the predicate,
    which makes the operation idempotent.
    """
    resume_rewrite(table)
    existing_df = table.read(partitions)
    rows = existing_df.limit(0) if rows is None else rows
    status_df = existing_df.selectExpr(
        table.partition_by, f"{flag(scope, 'deleted', 'kept')} AS fate"
    ).unionByName(
        rows.selectExpr(table.partition_by, f"{flag(scope, 'added', 'astray')} AS fate")
    )
    status_counts: dict[str, dict] = {
        "deleted": {},
        "kept": {},
        "added": {},
        "astray": {},
    }
    for partition, status, count in (
        status_df.groupBy(table.partition_by, "fate").count().collect()
    ):
        status_counts[status][partition] = count
    if status_counts["astray"]:
        raise ValueError(
            f"{sum(status_counts['astray'].values())} new rows lie outside the scope replaced in {table.name}."
        )

    changed_partitions = {*status_counts["deleted"], *status_counts["added"]}
    partitions_to_merge = changed_partitions & status_counts["kept"].keys()
    row_counts = {
        part: status_counts["kept"].get(part, 0) + status_counts["added"].get(part, 0)
        for part in {*partitions_to_merge, *status_counts["added"]}
    }
    if partitions_to_merge:
        needs_merge = is_true(is_in(table.partition_by, partitions_to_merge))
        merged_df = (
            table.read(partitions_to_merge)
            .filter(f"NOT {is_true(scope)}")
            .unionByName(rows.filter(needs_merge))
        )
        rewrite(
            table,
            merged_df,
            changed_partitions,
            row_counts,
            stored=rows.filter(f"NOT {needs_merge}"),
        )
    else:
        publish(table, rows, changed_partitions, row_counts)


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the materialised ``rows`` into the table. Both must have unique keys; a key may change partition.

    ``merge_fn`` reduces existing and new rows to one row per key. A scan of the key columns finds the partitions to
    rewrite; the others aren't read any further.
    """
    resume_rewrite(table)
    if not table.partitions():
        publish(table, rows)
        return
    matched_df = semi_join(table.read(), rows, keys).select(table.partition_by)
    affected_partitions = [
        row[0]
        for row in matched_df.unionByName(rows.select(table.partition_by))
        .distinct()
        .collect()
    ]
    if affected_partitions:
        rewrite(
            table,
            merge_fn(table.read(affected_partitions).unionByName(rows)),
            affected_partitions,
        )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> Compaction:
    """Rewrite partitions changed since the last compaction into clustered files of about ``rows_per_file`` rows.

    The rows are staged and their counts validated per partition before any file is replaced. The table
    ``<name>_compacted`` records each partition's file signature after the last compaction.
    """
    resume_rewrite(table)
    state_table = table.warehouse.table(f"{table.name}_compacted").create(COMPACTED)
    changed_partitions = {
        part
        for part, _ in table.signatures().items() - set(state_table.read().collect())
    }
    files_before = len(table.read().inputFiles())
    row_counts = count_rows_by_partition(table, table.read(changed_partitions))
    if row_counts:
        work_area = _rewrite_area(table)

        def validate_row_counts(df: DataFrame) -> None:
            if count_rows_by_partition(table, df) != row_counts:
                raise TotalsMismatchError(
                    f"The copy of {table.name} is incomplete; the table is unchanged."
                )

        staged_df = work_area.keep(
            "rows", lambda: table.read(row_counts), verify=validate_row_counts
        )
        table.overwrite_partitions(
            _arrange_into_files(table, staged_df, row_counts, rows_per_file)
        )
        work_area.clear()
        signatures = pa.Table.from_pylist(
            [dict(zip(COMPACTED, entry)) for entry in table.signatures().items()]
        )
        state_table.replace(table.spark.createDataFrame(signatures, to_ddl(COMPACTED)))
    return Compaction(
        len(row_counts),
        sum(row_counts.values()),
        files_before,
        len(table.read().inputFiles()),
    )


def _prepare_for_write(table: Table, rows: DataFrame, row_counts: Sizes) -> DataFrame:
    """Prepare rows for writing as sorted files, shuffling only the partitions that are small or fragmented."""
    colocated_partitions = _find_colocated_partitions(table, rows, row_counts)
    remaining_counts = {
        partition: size
        for partition, size in row_counts.items()
        if partition not in colocated_partitions
    }
    if not colocated_partitions:
        return _arrange_into_files(
            table, rows, row_counts, _target_rows_per_task(row_counts)
        )
    sort_cols = [table.partition_by, *table.cluster_by]
    is_colocated = is_true(is_in(table.partition_by, colocated_partitions))
    if not remaining_counts:
        return rows.sortWithinPartitions(*sort_cols)
    shuffled_df = _repartition_by_size(
        table,
        rows.filter(f"NOT {is_colocated}"),
        remaining_counts,
        _target_rows_per_task(remaining_counts),
    )
    return (
        rows.filter(is_colocated)
        .unionByName(shuffled_df)
        .sortWithinPartitions(*sort_cols)
    )


def _find_colocated_partitions(table: Table, rows: DataFrame, row_counts: Sizes) -> set:
    """Return the partitions that are read in large splits, by tasks whose total input is small enough to sort."""
    if max(row_counts.values()) < ROWS_PER_PIECE:
        return set()
    task_assignments = rows.selectExpr(
        f"{table.partition_by} AS part", f"spark_partition_id() AS {TASK}"
    )
    split_sizes = (
        task_assignments.groupBy("part", TASK)
        .count()
        .selectExpr("*", f"sum(count) OVER (PARTITION BY {TASK}) AS load")
    )
    is_colocated = (
        f"avg(count) >= {ROWS_PER_PIECE} AND max(load) <= {SORTED_ROWS_PER_TASK}"
    )
    return {
        row.part
        for row in split_sizes.groupBy("part")
        .agg(*to_aliased_columns({"fits": is_colocated}))
        .filter("fits")
        .collect()
    }


def _target_rows_per_task(row_counts: Sizes) -> float:
    return min(
        SORTED_ROWS_PER_TASK,
        max(
            LARGEST_TASK_SHARE * sum(row_counts.values()),
            SMALLEST_FILE_SHARE * ROWS_PER_FILE,
        ),
    )


def _arrange_into_files(
    table: Table, rows: DataFrame, row_counts: Sizes, rows_per_task: float
) -> DataFrame:
    """Repartition and sort so that a small partition becomes one file and a large one is split evenly across tasks."""
    return _repartition_by_size(
        table, rows, row_counts, rows_per_task
    ).sortWithinPartitions(table.partition_by, *table.cluster_by)


def _repartition_by_size(
    table: Table, rows: DataFrame, row_counts: Sizes, rows_per_task: float
) -> DataFrame:
    sort_cols = [table.partition_by, *table.cluster_by]
    large_partitions = {
        partition: size
        for partition, size in row_counts.items()
        if size > rows_per_task
    }
    small_partitions = {
        partition: size
        for partition, size in row_counts.items()
        if partition not in large_partitions
    }
    is_large = is_true(is_in(table.partition_by, large_partitions))
    small_df = repartition_by_period(
        rows.filter(f"NOT {is_large}"),
        table.partition_by,
        small_partitions,
        sort_cols,
        rows_per_task,
    ).drop(TASK)
    if not large_partitions:
        return small_df

    # Use each row's position in its source file as the range key's tiebreaker, so even identical rows can be split.
    indexed_df = rows.filter(is_large).selectExpr(
        "*", "monotonically_increasing_id() AS _position"
    )
    num_ranges = math.ceil(sum(large_partitions.values()) / rows_per_task)
    large_df = indexed_df.repartitionByRange(num_ranges, *sort_cols, "_position").drop(
        "_position"
    )
    return small_df.unionByName(large_df)


def _stringify_partitions(partitions: Collection) -> set:
    return {None if value is None else str(value) for value in partitions}


def _rewrite_area(table: Table) -> WorkArea:
    return WorkArea(table.warehouse, f"{table.name}_rewrite")
