"""Lookup joins and key-based filters.

Tables have no broadcast hints: Spark broadcasts a side that is under its size threshold, and otherwise shuffles both
sides and splits skewed partitions. Only a bit set of bounded size is always broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_select_exprs,
    any_of,
    literal,
)

# Maximum number of rows in the bit set for each key; each row holds one 64-bit word.
BIT_SET_ROWS = 1 << 20

# Key values are grouped into this many equal-width buckets, which are merged into at most MAX_RANGES ranges.
STRETCHES = 1 << 14
MAX_RANGES = 64


class DuplicateKeyError(ValueError):
    """Raised when a table that must have unique keys contains duplicates."""


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Columns,
    where: Sql = "true",
    null_safe: bool = False,
) -> DataFrame:
    """Left-join the non-key columns of ``table`` onto ``rows``.

    ``on`` maps each key column of the table to an expression over ``rows``; ``where`` is an additional join condition.
    """
    # Project derived keys so they are computed once per row; in the join condition they run at every sort comparison.
    derived_keys = {
        f"_own_{key}": expr for key, expr in on.items() if not expr.isidentifier()
    }
    left_keys = {
        key: expr if expr.isidentifier() else f"_own_{key}" for key, expr in on.items()
    }
    right_keys = {key: f"_other_{key}" for key in on}
    conditions = [
        f"{left_keys[key]} {'<=>' if null_safe else '='} {right_keys[key]}"
        for key in on
    ]
    right_df = table.toDF(*[right_keys.get(name, name) for name in table.columns])
    joined_df = rows.selectExpr("*", *to_select_exprs(derived_keys)).join(
        right_df, F.expr(" AND ".join([*conditions, f"({where})"])), "left"
    )
    return joined_df.drop(*derived_keys, *right_keys.values())


def identity_key_mapping(keys: Sequence[str]) -> Columns:
    """Build the ``on`` mapping for a lookup whose join keys have the same names on both sides."""
    return {key: key for key in keys}


def semi_join(rows: DataFrame, scope: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``scope``, without adding or removing duplicates."""
    return rows.join(scope.selectExpr(*keys), list(keys), "left_semi")


def anti_join(rows: DataFrame, scope: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys don't occur in ``scope``. Rows with a null key are kept, as with SQL DELETE."""
    return rows.join(scope.selectExpr(*keys), list(keys), "left_anti")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: Sql) -> DataFrame:
    """Keep the rows whose value for each of ``keys`` may occur in ``keys_df``, without shuffling ``rows``.

    Each key is one or more expressions with the same meaning on both sides. The values in ``keys_df`` populate a
    single-hash Bloom filter. Apply it before a join: false positives increase with tens of millions of values, but
    there are no false negatives.
    """

    def word_index_expr(key_index: Sql | int, hash_expr: Sql) -> Sql:
        return f"{key_index} * {BIT_SET_ROWS} + pmod(shiftright({hash_expr}, 6), {BIT_SET_ROWS})"

    def bit_mask_expr(hash_expr: Sql) -> Sql:
        return f"shiftleft(1L, int({hash_expr} & 63))"

    hash_exprs = [f"xxhash64({key})" for key in keys]
    hashes_df = keys_df.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (number, hashed)"
    )
    bit_set = hashes_df.groupBy(F.expr(word_index_expr("number", "hashed"))).agg(
        F.expr(f"bit_or({bit_mask_expr('hashed')})")
    )
    for key_index, hash_expr in enumerate(hash_exprs):
        is_set = F.expr(
            f"_row = {word_index_expr(key_index, hash_expr)} AND _bits & {bit_mask_expr(hash_expr)} <> 0"
        )
        rows = rows.join(
            F.broadcast(bit_set.toDF("_row", "_bits")), is_set, "left_semi"
        )
    return rows


def build_key_range_filter(keys_df: DataFrame, key: str) -> Sql:
    """Build a predicate on the integer or string column ``key`` that matches all its values in ``keys_df``.

    The predicate consists of a few ranges that exclude the widest gaps between values. On a table sorted by the key,
    predicate pushdown lets the Parquet reader skip the remaining data, even if one value is an outlier.
    """
    min_value, max_value = keys_df.agg(F.min(key), F.max(key)).first()
    if min_value is None:
        return "false"
    if isinstance(min_value, str):
        prefix_len = len(commonprefix([min_value.encode(), max_value.encode()]))
        numeric_key = f"bigint(conv(hex(rpad(substring(binary({key}), {prefix_len + 1}, 7), 7, X'00')), 16, 10))"
        min_value, max_value = (
            int.from_bytes(bound.encode()[prefix_len:][:7].ljust(7, b"\0"))
            for bound in (min_value, max_value)
        )
    else:
        numeric_key = key
    bucket_id = F.expr(f"{numeric_key} div {(max_value - min_value) // STRETCHES + 1}")
    buckets = sorted(
        keys_df.dropna(subset=key)
        .groupBy(bucket_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    split_points = sorted(
        heapq.nlargest(
            MAX_RANGES - 1,
            range(1, len(buckets)),
            lambda i: buckets[i][0] - buckets[i - 1][0],
        )
    )
    ranges = [
        (buckets[start][1], buckets[stop - 1][2])
        for start, stop in pairwise([0, *split_points, len(buckets)])
    ]
    return any_of(
        f"{key} >= {literal(lower)} AND {key} <= {literal(upper)}"
        for lower, upper in ranges
    )


def assert_unique(table: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` on duplicate keys, which would silently multiply rows in a lookup."""
    duplicate = table.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(f"Repeated key: {duplicate.asDict()}")
