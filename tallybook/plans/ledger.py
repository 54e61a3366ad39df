"""The shared ledger that tells consumers when each table was last refreshed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from tallybook.functions.expressions import is_in, literal, to_column_map
from tallybook.operators.joins import anti_join
from tallybook.operators.merge import resume_rewrite, rewrite
from tallybook.params import FULL_RUN, INTRADAY_RUN, REPORTING_ZONE
from tallybook.sources.schemas import TEXT, TIME
from tallybook.sources.warehouse import Table, Warehouse

LEDGER_SCHEMA = {
    "schema_name": TEXT,
    "table_name": TEXT,
    "intra_update_ts": TIME,
    "update_ts": TIME,
}
LEDGER_KEY = ["schema_name", "table_name"]

# Timestamp columns updated by each run type. Other types, such as test runs, are not recorded.
TIMESTAMP_COLUMNS_BY_RUN_TYPE = {
    INTRADAY_RUN: ["intra_update_ts"],
    FULL_RUN: ["intra_update_ts", "update_ts"],
}


def get_or_create_ledger(warehouse: Warehouse) -> Table:
    """Return the warehouse's ledger (one row per table), creating an empty one if it doesn't exist."""
    return warehouse.table("run_ledger").create(LEDGER_SCHEMA)


def upsert_ledger_entries(
    entries: DataFrame,
    schema_name: str,
    table_names: Sequence[str],
    run_type: str,
    finished_at: datetime,
) -> DataFrame:
    """Return ``entries`` with updated refresh timestamps for ``table_names``, inserting any missing entries.

    ``finished_at`` must be timezone-aware. It is stored as local time in the reporting time zone, truncated to seconds.
    """
    if finished_at.tzinfo is None:
        raise ValueError("The finishing time needs a time zone.")
    local_ts = finished_at.astimezone(ZoneInfo(REPORTING_ZONE)).replace(
        tzinfo=None, microsecond=0
    )
    key_values = ", ".join(
        f"({literal(schema_name)}, {literal(table_name)})"
        for table_name in sorted(set(table_names))
    )
    new_entries = anti_join(
        entries.sparkSession.sql(f"VALUES {key_values}").toDF(*LEDGER_KEY),
        entries,
        LEDGER_KEY,
    )
    is_refreshed = (
        f"schema_name = {literal(schema_name)} AND {is_in('table_name', table_names)}"
    )
    timestamp_exprs = {
        name: f"if({is_refreshed}, {literal(local_ts)}, {name})"
        for name in TIMESTAMP_COLUMNS_BY_RUN_TYPE[run_type]
    }
    return entries.unionByName(new_entries, allowMissingColumns=True).withColumns(
        to_column_map(timestamp_exprs)
    )


def record_run(
    ledger: Table,
    schema_name: str,
    table_names: Sequence[str],
    run_type: str,
    finished_at: datetime,
) -> None:
    """Write a run's completion time to the ledger table."""
    if table_names and run_type in TIMESTAMP_COLUMNS_BY_RUN_TYPE:
        resume_rewrite(ledger)
        rewrite(
            ledger,
            upsert_ledger_entries(
                ledger.read(), schema_name, table_names, run_type, finished_at
            ),
        )
