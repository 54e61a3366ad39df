"""Audit metrics and statistics for the published marts."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import to_select_exprs, is_true, literal
from tallybook.operators.profile import compute_column_statistics, audit_tables
from tallybook.operators.summaries import PartitionSummaries
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.marts import Marts, is_expired, aggregate_monthly
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Table, Warehouse

SUMMARY_AUDIT_AGGREGATES = {
    "row_count": "coalesce(sum(rows), 0)",
    "min_date": "date(min(min_time))",
    "max_date": "date(max(max_time))",
}
IS_TEMPORAL_COLUMN = "data_type IN ('date', 'timestamp_ntz')"


def write_audit(marts: Marts, name: str = "mart_audit") -> DataFrame:
    """Write each mart's row count and date range, computed from the stored tables."""
    audit_inputs = {
        "daily": (marts.daily.read(), "settled_day_local"),
        "recent": (marts.recent.read(), "settled_day_local"),
        "monthly": (marts.monthly.read(), "settled_month"),
    }
    return marts.warehouse.save(name, audit_tables(audit_inputs))


def write_statistics(table: Table) -> DataFrame:
    """Refresh the optimizer statistics for ``table`` and write its column statistics to ``<name>_statistics``."""
    table.analyze()
    return table.warehouse.save(
        f"{table.name}_statistics", compute_column_statistics(table.read())
    )


def profile_marts(marts: Marts) -> DataFrame:
    """Write the column statistics of the three marts, and return their union."""
    stats_dfs = run_concurrently(
        marts.warehouse.spark,
        *[partial(write_statistics, table) for table in marts.tables],
    )
    name_exprs = [f"{literal(table.name)} AS table_name" for table in marts.tables]
    labelled_dfs = [
        df.selectExpr(name_expr, "*") for name_expr, df in zip(name_exprs, stats_dfs)
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def finalize_run(marts: Marts) -> None:
    """Refresh the optimizer statistics and write the audit table after a load. Only changed partitions are scanned."""
    run_concurrently(
        marts.warehouse.spark,
        *[PartitionSummaries(table).update_catalog for table in marts.tables],
    )
    audit_dfs = [
        PartitionSummaries(table)
        .read()
        .filter(f"column_name = {literal(table.partition_by)}")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            *to_select_exprs(SUMMARY_AUDIT_AGGREGATES),
        )
        for table in marts.tables
    ]
    marts.warehouse.save("mart_audit", reduce(DataFrame.union, audit_dfs))


def get_optimizer_statistics(marts: Marts) -> DataFrame:
    """Return the optimizer statistics stored in the catalog for each column of each mart."""
    rows, spark = [], marts.warehouse.spark
    for table, (row_count, column_stats) in zip(
        marts.tables,
        run_concurrently(spark, *[table.statistics for table in marts.tables]),
    ):
        rows += [
            {"mart": table.name, "row_count": row_count, **stats}
            for stats in column_stats.values()
        ]
    string_cols = (
        "mart",
        "col_name",
        "data_type",
        "num_nulls",
        "distinct_count",
        "min",
        "max",
    )
    arrow_table = pa.Table.from_pylist(
        rows,
        pa.schema({"row_count": pa.int64(), **dict.fromkeys(string_cols, pa.string())}),
    )
    zero_if_empty = "if(row_count = 0, 0, NULL)"
    return spark.createDataFrame(arrow_table).selectExpr(
        "mart",
        "col_name AS column_name",
        "row_count",
        f"coalesce(bigint(num_nulls), {zero_if_empty}) AS null_count",
        f"coalesce(bigint(distinct_count), {zero_if_empty}) AS distinct_estimate",
        *[
            f"double(if(data_type LIKE 'decimal%', {bound}, NULL)) AS {bound}_number"
            for bound in ("min", "max")
        ],
        *[
            f"CAST(if({IS_TEMPORAL_COLUMN}, {bound}, NULL) AS timestamp_ntz) AS {bound}_time"
            for bound in ("min", "max")
        ],
    )


def mart_audit(
    spark: SparkSession,
    source: str,
    run: RunParams = CUTOVER_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish daily, recent and monthly snapshots of the legacy mart, and audit the stored tables."""
    warehouse = warehouse or Warehouse.trial(spark)
    history_df = Inputs(spark, source).checked("daily_mart").table("daily_mart")
    snapshots = Marts(
        *[
            warehouse.table(f"{name}_snapshot")
            for name in ("daily", "recent", "monthly")
        ]
    )
    run_concurrently(
        spark,
        lambda: snapshots.daily.replace(history_df),
        lambda: snapshots.recent.replace(
            history_df.filter(f"NOT {is_true(is_expired(run))}")
        ),
        lambda: snapshots.monthly.replace(aggregate_monthly(history_df)),
    )
    return write_audit(snapshots, "snapshot_audit")


def mart_statistics(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a snapshot of the legacy mart with row, null and distinct counts for each of its columns."""
    snapshot = (warehouse or Warehouse.trial(spark)).table("daily_snapshot")
    snapshot.replace(Inputs(spark, source).checked("daily_mart").table("daily_mart"))
    return write_statistics(snapshot)
