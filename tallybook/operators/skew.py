"""Data skew mitigation through salting and time slicing.

Skewed keys are detected eagerly by counting the key columns when an operator is called. The list only affects the
execution plan: unlisted keys are processed normally with the same result, and if no key is skewed, the plan has no
skew handling at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_aliased_columns,
    to_column_map,
)
from tallybook.operators.joins import lookup, identity_key_mapping

ROWS_PER_PART = 20_000
MAX_PARTS = 65_536

# Caps the list of skewed keys that is collected and broadcast. Any key cut from it holds under 0.01% of the rows.
MAX_BUSY_KEYS = 10_000

# Caps the total slices across all skewed keys, which are also broadcast. Above it, all slices grow proportionally.
MAX_SLICES = 1 << 22
QUANTILES_PER_SLICE = 4


def find_skewed_keys(key_loads: DataFrame) -> DataFrame | None:
    """Return the most skewed keys with their bucket counts in ``_parts``, or None if no key needs multiple buckets.

    ``key_loads`` has one row per key, with its ``_load`` measured in buckets.
    """
    top_keys = (
        key_loads.filter("_load > 1").orderBy(F.desc("_load")).limit(MAX_BUSY_KEYS)
    )
    bucket_counts = top_keys.selectExpr(
        "* EXCEPT (_load)", f"least(bigint(ceil(_load)), {MAX_PARTS}) AS _parts"
    )
    arrow_table = bucket_counts.toArrow()
    return (
        key_loads.sparkSession.createDataFrame(arrow_table, bucket_counts.schema)
        if arrow_table.num_rows
        else None
    )


def join_skewed_keys(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a ``find_skewed_keys`` result to avoid a shuffle. Its columns are null for non-skewed keys."""
    return lookup(
        rows, F.broadcast(skewed_keys), identity_key_mapping(keys), null_safe=True
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting skewed keys of ``rows`` by the hash of the ``spread_by`` columns.

    Use it when ``right_df`` is aggregated on ``keys``: Spark then reuses that partitioning and no longer splits skewed
    partitions automatically. Only the rows of ``right_df`` with skewed keys are replicated. Pass ``census`` to count
    keys from a DataFrame that is cheaper to read than ``rows``.
    """
    census = rows if census is None else census
    skewed_keys = find_skewed_keys(
        census.groupBy(*keys).agg(
            *to_aliased_columns({"_load": f"count(*) / {rows_per_part}"})
        )
    )
    if skewed_keys is None:
        return rows.join(right_df, list(keys), how)
    num_buckets = "coalesce(_parts, 1)"
    salt = f"pmod(xxhash64({', '.join(spread_by)}), {num_buckets})"
    all_salts = f"explode(sequence(0L, {num_buckets} - 1))"
    salted_df = join_skewed_keys(rows, skewed_keys, keys).selectExpr(
        "* EXCEPT (_parts)", f"{salt} AS _salt"
    )
    replicated_df = join_skewed_keys(right_df, skewed_keys, keys).selectExpr(
        "* EXCEPT (_parts)", f"{all_salts} AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class TimeSlices:
    """Sorted time slice boundaries for each skewed key. ``longest`` is the maximum length of a boundary list."""

    keys: Sequence[str]
    bounds: DataFrame
    longest: int

    def locate(self, rows: DataFrame, time_exprs: Columns) -> DataFrame:
        """Add ``_is_busy`` and the first slice that may contain each of ``time_exprs``. Non-skewed keys get slice 0.

        A very frequent timestamp appears as a boundary several times and so gets dedicated slices, which extend to the
        first slice of the next timestamp. The binary search is unrolled so that it stays in generated code.
        """
        search_cols = {f"{name}_tick": expr for name, expr in time_exprs.items()}
        indexed_df = join_skewed_keys(rows, self.bounds, self.keys).withColumns(
            to_column_map(search_cols | dict.fromkeys(time_exprs, "0"))
        )
        for step in (
            1 << power for power in reversed(range(self.longest.bit_length()))
        ):
            next_indices = {
                name: f"{name} + if(get(_bounds, {name} + {step - 1}) < {name}_tick, {step}, 0)"
                for name in time_exprs
            }
            indexed_df = indexed_df.withColumns(to_column_map(next_indices))
        return indexed_df.withColumn("_is_busy", F.expr("_bounds IS NOT NULL")).drop(
            "_bounds", *search_cols
        )

    def assign(self, rows: DataFrame, at: Sql, salt: Sql) -> DataFrame:
        """Add ``_is_busy`` and the ``_slice`` for ``at`` (in microseconds). If several match, ``salt`` selects one."""
        indexed_df = self.locate(rows, {"_slice": at, "_last_slice": f"{at} + 1"})
        salted_slice = F.expr(f"_slice + pmod({salt}, _last_slice - _slice + 1)")
        return indexed_df.withColumn("_slice", salted_slice).drop("_last_slice")


def compute_time_slices(
    census: DataFrame, keys: Sequence[str], at: Sql, load_expr: Sql
) -> TimeSlices | None:
    """Split each key whose aggregate ``load_expr`` exceeds 1 into that many time slices with equal row counts.

    The boundaries are per-key quantiles of ``at``, so a burst gets slices in proportion to its row count. Returns None
    if no key is skewed.
    """
    skewed_keys = find_skewed_keys(
        census.groupBy(*keys).agg(*to_aliased_columns({"_load": load_expr}))
    )
    if skewed_keys is None:
        return None
    max_key_slices, total_slices = skewed_keys.selectExpr(
        "max(_parts)", "sum(_parts)"
    ).first()
    scale_factor = min(MAX_SLICES / total_slices, 1)
    num_quantiles = QUANTILES_PER_SLICE * math.ceil(max_key_slices * scale_factor)
    # A long list of probabilities parses much faster as a single string than as separate literals.
    probabilities = ",".join(str(i / num_quantiles) for i in range(num_quantiles))
    quantiles = {
        "_grid": f"percentile_approx({at}, CAST(split('{probabilities}', ',') AS array<double>), {2 * num_quantiles})"
    }
    bounds_expr = f"transform(sequence(1, _parts - 1), part -> _grid[int(part * {num_quantiles} div _parts)]) AS _bounds"
    slice_counts = skewed_keys.withColumn(
        "_parts", F.expr(f"greatest(floor(_parts * {scale_factor}D), 2)")
    )
    skewed_df = join_skewed_keys(census, slice_counts, keys).filter(
        "_parts IS NOT NULL"
    )
    bounds = (
        skewed_df.groupBy(*keys, "_parts")
        .agg(*to_aliased_columns(quantiles))
        .selectExpr(*keys, bounds_expr)
    )
    return TimeSlices(
        keys,
        census.sparkSession.createDataFrame(bounds.toArrow(), bounds.schema),
        max_key_slices - 1,
    )
