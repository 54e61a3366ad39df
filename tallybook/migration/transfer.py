"""Migrate tables to the new system by renaming columns, unioning channels, or exporting and reloading CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CHANNELS, ONLINE, RETAIL
from tallybook.functions import labels
from tallybook.functions.expressions import is_in, literal, to_column_map, quoted
from tallybook.migration.mapping import parse_column_mappings
from tallybook.operators.compare import validate_totals_match
from tallybook.operators.profile import aggregate_to_rows
from tallybook.sources.delimited import export_csv, load_csv
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import INPUT_SCHEMAS, MONEY
from tallybook.sources.warehouse import Warehouse


class ColumnRename(NamedTuple):
    src_column: str
    written_column: str
    outcome: str


def plan_renames(
    columns: Sequence[str], target_names: Mapping[str, str]
) -> list[ColumnRename]:
    """Plan column renames, rejecting any that collide with another column's current or target name, ignoring case."""

    def resolve_rename(column: str) -> ColumnRename:
        if column not in target_names:
            return ColumnRename(column, column, "unmapped")
        reserved_names = {
            name.lower()
            for other in columns
            if other != column
            for name in (other, target_names.get(other, other))
        }
        if target_names[column].lower() in reserved_names:
            return ColumnRename(column, column, "conflict")
        return ColumnRename(column, target_names[column], "mapped")

    return [resolve_rename(column) for column in columns]


def migrate_table(
    df: DataFrame,
    identifier_map: DataFrame,
    src_schema: str,
    src_table: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Write ``df`` with its mapped column names, then write and return an audit table with one row per column."""
    column_mappings = parse_column_mappings(
        identifier_map.filter(f"src_schema = {literal(src_schema)}")
    ).filter(
        f"src_table = {literal(src_table)} AND {is_in('src_column', df.columns)} AND is_complete"
    )
    renames = plan_renames(
        df.columns, dict(column_mappings.select("src_column", "delta_column").collect())
    )
    migrated_df = warehouse.save(
        f"{src_table}_moved", df.toDF(*[rename.written_column for rename in renames])
    )

    audit_records = [
        {
            **{field: literal(value) for field, value in rename._asdict().items()},
            "row_count": "count(*)",
            "non_null_count": f"count({quoted(rename.written_column)})",
        }
        for rename in renames
    ]
    return warehouse.save(
        f"{src_table}_renames", aggregate_to_rows(migrated_df, audit_records)
    )


def apply_column_map(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the online legs to their mapped column names and return the per-column audit table."""
    legs, identifier_map = map(
        Inputs(spark, source).checked(ONLINE.table).table,
        (ONLINE.table, "identifier_map"),
    )
    return migrate_table(
        legs,
        identifier_map,
        "wagering",
        ONLINE.table,
        warehouse or Warehouse.trial(spark),
    )


def legs_conformed_union(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Union all channels' legs under a conformed schema with boolean flags, then write and return the table."""
    legs = (
        Inputs(spark, source).checked(*[channel.table for channel in CHANNELS]).legs()
    )
    conformed_legs = legs.withColumns(to_column_map(labels.origin())).selectExpr(
        "channel",
        "bet_id",
        "leg_id",
        "concat(state_id, '-', CAST(bet_id AS string), '-', CAST(leg_id AS string)) AS leg_ref",
        "source_id",
        "state_id",
        "user_id",
        "placed_ts",
        "settled_ts",
        "settled_day_local",
        "updated_ts",
        "bet_status",
        "bet_result",
        "in_play",
        "cashed_out",
        "is_profit_boost",
        "gross_stake",
        "free_bet",
        "ggr",
        "trading_revenue",
    )
    return (warehouse or Warehouse.trial(spark)).save("legs_conformed", conformed_legs)


def legs_export_reload(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Round-trip the retail legs through CSV into a typed table, validate the totals, and return its main columns."""
    warehouse = warehouse or Warehouse.trial(spark)
    legs = Inputs(spark, source).checked(RETAIL.table).table(RETAIL.table)
    schema = INPUT_SCHEMAS[RETAIL.table]
    transfer_dir = warehouse.folder(f"transfers/{uuid.uuid4().hex}")

    export_csv(legs, f"{transfer_dir}/export")
    reloaded_legs = load_csv(
        f"{transfer_dir}/export",
        schema,
        warehouse.table(f"{RETAIL.table}_loaded"),
        f"{transfer_dir}/quarantine",
    )
    validate_totals_match(
        legs,
        reloaded_legs,
        [name for name, data_type in schema.items() if data_type == MONEY],
    )
    return reloaded_legs.selectExpr(
        "bet_id",
        "leg_id",
        "updated_ts",
        "settled_day_local",
        "sport_name",
        "market_name",
        "event_name",
        "selection_name",
        "business_unit_name",
        "mc_code",
        "is_same_game_plus",
        "in_play",
        "leg_price",
        "gross_stake",
    )
