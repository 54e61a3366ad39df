"""Table profiling and audit statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_select_exprs,
    literal,
    quoted,
)

# 2**12 HyperLogLog registers estimate a distinct count with a standard error of 1.6%.
SKETCH_PRECISION = 12


def distinct_sketch(column: Sql) -> Sql:
    """Build an aggregate expression for a mergeable HyperLogLog sketch of the column's distinct non-null values."""
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION})"


def aggregate_to_rows(df: DataFrame, aggregations: Iterable[Columns]) -> DataFrame:
    """Return one row per set of aggregate expressions in ``aggregations``, using a single scan of ``df``."""
    structs = ", ".join(
        f"struct({', '.join(to_select_exprs(exprs))})" for exprs in aggregations
    )
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column."""

    def build_stat_exprs(name: str) -> Columns:
        column = quoted(name)
        return {
            "column_name": literal(name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "distinct_estimate": f"hll_sketch_estimate({distinct_sketch(column)})",
        }

    return aggregate_to_rows(df, map(build_stat_exprs, df.columns))


def audit_tables(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return each table's row count and date range. ``tables`` maps names to (DataFrame, date column) pairs."""
    audits = [
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"date(min({date_col})) AS min_date",
            f"date(max({date_col})) AS max_date",
        )
        for name, (df, date_col) in tables.items()
    ]
    return reduce(DataFrame.unionByName, audits)
