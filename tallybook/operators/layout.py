"""Repartitioning of wide rows by day or month, so that task count grows with the data and task size stays bounded."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from tallybook.functions.expressions import Sql, literal

# A mart row takes about 1 KB in an aggregation hash table, and a task may hold four such tables.
SUMMED_ROWS_PER_TASK = 100_000

TASK = "_task"

Sizes = Mapping[Any, int]


def count_rows_by_period(rows: DataFrame, period: str) -> Sizes:
    """Count the rows for each value of ``period``. The result size is bounded by the number of calendar periods."""
    return dict(rows.groupBy(period).count().collect())


def repartition_by_period(
    rows: DataFrame,
    period: str,
    row_counts: Sizes,
    spread_by: Iterable[Sql],
    rows_per_task: float,
) -> DataFrame:
    """Repartition ``rows`` into tasks of up to about ``rows_per_task`` rows, adding the partition ID as ``TASK``.

    Small periods are packed into shared tasks without being split. Large ones are split by the hash of ``spread_by``.
    """
    period_groups = _group_adjacent_periods(
        row_counts, rows_per_task, rows.sparkSession.sparkContext.defaultParallelism
    )
    task_counts = [
        math.ceil(size / rows_per_task) for size in period_groups.values()
    ] or [1]
    task_offsets = accumulate(task_counts, initial=0)

    # Binary search for each row's period group, unrolled to stay in generated code. Nulls go to the first group.
    indexed_df = rows.selectExpr("*", "0 AS _at")
    for step in (
        1 << power for power in reversed(range((len(task_counts) - 1).bit_length()))
    ):
        should_advance = (
            f"get({_array_literal(period_groups)}, _at + {step}) <= {period}"
        )
        indexed_df = indexed_df.selectExpr(
            "* EXCEPT (_at)", f"_at + if({should_advance}, {step}, 0) AS _at"
        )
    salt = (
        f"int(pmod(xxhash64({', '.join(spread_by)}), {_array_literal(task_counts)}[_at]))"
        if max(task_counts) > 1
        else "0"
    )
    assigned_df = indexed_df.selectExpr(
        "* EXCEPT (_at)", f"{_array_literal(task_offsets)}[_at] + {salt} AS {TASK}"
    )
    return assigned_df.repartitionById(sum(task_counts), TASK)


def repartition_for_aggregation(
    rows: DataFrame, period: str, keys: Iterable[Sql], census: DataFrame | None = None
) -> DataFrame:
    """Repartition for an aggregation with nearly as many groups as rows, where map-side aggregation would only spill.

    All rows in a group must have the same ``period`` and ``keys``. Any aggregation that also groups by ``TASK`` then
    needs no further shuffle. Pass ``census`` to count periods from a DataFrame that is cheaper to read than ``rows``.
    """
    row_counts = count_rows_by_period(rows if census is None else census, period)
    return repartition_by_period(rows, period, row_counts, keys, SUMMED_ROWS_PER_TASK)


def _group_adjacent_periods(
    row_counts: Sizes, rows_per_task: float, parallelism: int
) -> Sizes:
    """Pack consecutive periods into groups, and map the first period of each group to the group's row count.

    A group either fits in one task or is a single period that needs several.
    """
    rows_per_core = sum(row_counts.values()) / parallelism
    groups = {}
    group_start = None
    group_size = math.inf
    for period in sorted(row_counts, key=lambda value: (value is not None, value)):
        if (
            group_size >= rows_per_core
            or group_size + row_counts[period] > rows_per_task
        ):
            group_start, group_size = period, 0
        groups[group_start] = group_size = group_size + row_counts[period]
    return groups


def _array_literal(values: Iterable) -> Sql:
    return f"array({', '.join(map(literal, values))})"
