"""Per-partition summary statistics, used to answer table-wide queries without a full scan.

Each summary stores a signature of the data files it was computed from. Data files are immutable, so a file listing is
enough to detect stale summaries, even after writes by other jobs or an interrupted run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_select_exprs,
    is_in,
    is_true,
    literal,
    to_aliased_columns,
    quoted,
)
from tallybook.operators.profile import distinct_sketch
from tallybook.session import ScratchSpace
from tallybook.sources.warehouse import Table

# Value sizes in bytes, as estimated by the optimizer. Strings are measured; all other types default to eight bytes.
NARROW_TYPE_WIDTHS = {"boolean": 1, "int": 4, "date": 4}
TIME_TYPES = ("date", "timestamp_ntz")

# Aggregates that merge a column's partition summaries, keyed by catalog statistic name.
TABLE_SIZE_STATS = {"rows": "sum(rows)", "bytes": "sum(bytes)"}
COUNT_STATS = {
    "nullCount": "sum(nulls)",
    "distinctCount": "hll_sketch_estimate(hll_union_agg(sketch))",
    "avgLen": "coalesce(ceil(try_divide(sum(total_length), sum(rows - nulls))), max(max_length))",
    "maxLen": "max(max_length)",
}
MIN_MAX_STATS = {
    bound: f"coalesce(string({bound}({bound}_number)), date_format({bound}({bound}_time), 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    for bound in ("min", "max")
}


class PartitionSummaries:
    """Manages the ``<name>_summaries`` table, which has one row per partition (``part``) and ``column_name``.

    Each row holds the partition's ``rows`` and ``bytes``, and the column's ``nulls``, lengths, HLL ``sketch`` and
    bounds: ``min_number`` and ``max_number`` for exact numerics, ``min_time`` and ``max_time`` for temporal types.
    """

    def __init__(self, table: Table):
        self._table = table
        self._store = table.warehouse.table(f"{table.name}_summaries")

    def read(self) -> DataFrame:
        """Return the stored summaries as of the last refresh."""
        return self._store.read()

    def refresh(self) -> DataFrame:
        """Refresh the summaries incrementally, scanning only changed partitions, and return all summaries."""
        current_signatures = self._table.signatures()
        stored_signatures = self._known()
        stale_partitions = {
            part for part, _ in current_signatures.items() ^ stored_signatures.items()
        }
        if not self._store.exists() or (
            stale_partitions and stale_partitions >= stored_signatures.keys()
        ):
            return self._store.replace(self._summarise(current_signatures))
        if not stale_partitions:
            return self._store.read()
        unchanged_df = self._store.read().filter(
            f"NOT {is_true(is_in('part', stale_partitions))}"
        )
        refreshed_df = self._summarise(
            {
                part: current_signatures[part]
                for part in stale_partitions & current_signatures.keys()
            }
        )
        with ScratchSpace(self._table.spark) as scratch:
            return self._store.replace(
                scratch.store(unchanged_df.unionByName(refreshed_df))
            )

    def candidates(self, condition: Sql) -> set[str | None]:
        """Return the partitions that have a summary row matching ``condition``, or a missing or stale summary."""
        pruned_signatures = self._known(f"count_if({condition}) = 0")
        return {
            part
            for part, _ in self._table.signatures().items() - pruned_signatures.items()
        }

    def update_catalog(self) -> None:
        """Merge the summaries into table and column statistics and write them to the catalog for the optimizer."""
        merged_stats = (
            self.refresh()
            .groupBy("column_name")
            .agg(
                *to_aliased_columns(
                    {**TABLE_SIZE_STATS, **COUNT_STATS, **MIN_MAX_STATS}
                )
            )
            .collect()
        )
        dtypes = dict(self._table.read().dtypes)
        column_stats = {}
        for row in merged_stats:
            min_max = {
                bound: _format_stat_value(row[bound], dtypes[row.column_name])
                for bound in MIN_MAX_STATS
                if row[bound]
            }
            column_stats[row.column_name] = {
                name: row[name] for name in COUNT_STATS
            } | min_max
        row_count, size_bytes = (
            (merged_stats[0].rows, merged_stats[0].bytes) if merged_stats else (0, 0)
        )
        self._table.set_statistics(row_count, size_bytes, column_stats)

    def _known(self, having: Sql = "true") -> dict[str | None, str]:
        if not self._store.exists():
            return {}
        flagged_df = (
            self._store.read()
            .groupBy("part", "signature")
            .agg(F.expr(having).alias("wanted"))
        )
        return dict(flagged_df.filter("wanted").drop("wanted").collect())

    def _summarise(self, signatures: dict[str | None, str]) -> DataFrame:
        df = self._table.read(signatures)
        stat_structs = ", ".join(
            f"struct({', '.join(to_select_exprs(_column_stat_exprs(*column)))})"
            for column in df.dtypes
        )
        size_expr = "sum(if(_metadata.row_index = 0, _metadata.file_size, 0))"
        stats_df = df.groupBy(
            *to_aliased_columns({"part": f"string({self._table.partition_by})"})
        ).agg(
            *to_aliased_columns(
                {
                    "rows": "count(*)",
                    "bytes": size_expr,
                    "columns": f"array({stat_structs})",
                }
            )
        )
        encoded_signatures = ",".join(
            f"{part or ''}={signature}" for part, signature in signatures.items()
        )
        signature_expr = f"str_to_map({literal(encoded_signatures)}, ',', '=')[coalesce(part, '')] AS signature"
        return stats_df.selectExpr(
            "part", signature_expr, "rows", "bytes", "columns"
        ).selectExpr("* EXCEPT (columns)", "inline(columns)")


def _column_stat_exprs(name: str, dtype: str) -> Columns:
    column = quoted(name)
    number_expr = (
        column if dtype in ("int", "bigint") or dtype.startswith("decimal") else "NULL"
    )
    time_expr = column if dtype in TIME_TYPES else "NULL"
    width = NARROW_TYPE_WIDTHS.get(dtype, 8)
    return {
        "column_name": literal(name),
        "nulls": f"count(*) - count({column})",
        "total_length": (
            f"sum(length({column}))"
            if dtype == "string"
            else f"{width} * count({column})"
        ),
        "max_length": (
            f"coalesce(max(length({column})), 0)"
            if dtype == "string"
            else literal(width)
        ),
        "sketch": distinct_sketch(column),
        **{
            f"{bound}_number": f"CAST({_min_max_expr(bound, number_expr)} AS decimal(38, 10))"
            for bound in ("min", "max")
        },
        **{
            f"{bound}_time": f"CAST({_min_max_expr(bound, time_expr)} AS timestamp_ntz)"
            for bound in ("min", "max")
        },
    }


def _min_max_expr(bound: str, column: Sql) -> Sql:
    return column if column == "NULL" else f"{bound}({column})"


def _format_stat_value(value: str, dtype: str) -> str:
    """Format a min/max value for the catalog: dates without a time component, numbers at their type's scale."""
    if dtype in TIME_TYPES:
        return value.partition(" ")[0] if dtype == "date" else value
    scale = dtype.removesuffix(")").partition(",")[2] or 0
    return f"{Decimal(value):.{scale}f}"
