"""Tests for the nightly run, restarts and backfill, using a small history where each day covers a scenario."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest

from tallybook.channels import CANADA, ONLINE, RETAIL
from tallybook.params import CUTOVER_RUN, FULL_RUN, INTRADAY_RUN
from tallybook.plans import sql
from tallybook.plans.backfill import run_backfill
from tallybook.plans.drill import run_until_outage
from tallybook.plans.ledger import get_or_create_ledger, record_run
from tallybook.plans.marts import Marts, seed_from_history
from tallybook.plans.merges import (
    latest_leg_upsert,
    merge_channel_day_totals,
    merge_legs,
)
from tallybook.plans.nightly import REPLACE_DAYS, ROLL_UP_DETAIL, run_nightly
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART, INPUT_SCHEMAS, MONTHLY_MART
from tests.builders import make_df, leg, mart_row, write_tables
from tests.support import (
    reopen_with_empty_catalog,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    get_table_names,
)

RECENT_LOAD_TS = "2025-11-03 08:00:00"
MARTS = ("daily", "recent", "monthly")
PUBLISHED_TABLES = {
    *MARTS,
    *[f"{name}_summaries" for name in MARTS],
    "run_ledger",
    "mart_audit",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("history"),
        legs_online=[
            leg(1, "2025-11-02"),
            leg(1, "2025-11-02"),
            leg(2, "2025-11-03", settled_ts=None),
            leg(3, "2025-10-15", updated_ts=RECENT_LOAD_TS, gross_stake=7),
            leg(3, "2025-10-15"),
            leg(4, "2025-09-10", updated_ts=RECENT_LOAD_TS, bet_status="r"),
            leg(5, "2024-07-04", updated_ts=RECENT_LOAD_TS),
            leg(6, "2025-05-05"),
            leg(7, None),
        ],
        legs_retail=[leg(8, "2025-11-01")],
        legs_canada=[leg(9, "2025-05-05")],
        daily_mart=[
            mart_row("2025-11-02", event_id="1"),
            mart_row("2025-11-02", RETAIL.name, event_id="2"),
            *[mart_row("2025-10-21", event_id=event) for event in "12"],
            *[
                mart_row(
                    "2025-10-15", CANADA.name, event_id=event, free_bet_handle=None
                )
                for event in "112"
            ],
            mart_row("2025-10-14", selection_name="", settled_day=None),
            mart_row("2025-09-10"),
            mart_row("2025-05-05"),
            mart_row("2025-05-05"),
            mart_row("2024-07-31", settled_day="2024-08-01"),
            mart_row("2024-07-31", RETAIL.name),
            mart_row("2024-02-02", handicap_value=0),
            mart_row(None, event_id="3", settled_month="2025-11-01"),
        ],
    )


@pytest.fixture
def inputs(spark, source) -> Inputs:
    return Inputs(spark, source)


@pytest.fixture
def marts(inputs, warehouse) -> Marts:
    marts = Marts.open(warehouse)
    seed_from_history(inputs, marts.daily, marts.recent)
    return marts


def assert_marts_match_single_run(marts: Marts, source: str) -> None:
    for table, columns in zip(marts.tables, (DAILY_MART, DAILY_MART, MONTHLY_MART)):
        assert_matches_sql(
            table.read().selectExpr(*columns),
            source,
            f"WITH {sql.MARTS_AFTER_RUN} FROM {table.name}",
        )


def test_nightly_run_publishes_all_marts_and_is_idempotent(inputs, marts, source):
    files_before = data_files(marts.daily)
    run_nightly(inputs, marts, replace(CUTOVER_RUN, run_type=INTRADAY_RUN))
    assert_marts_match_single_run(marts, source)

    daily_files = data_files(marts.daily)
    recent_files = data_files(marts.recent)
    assert (
        daily_files["2025-05-05"] == files_before["2025-05-05"]
        and daily_files["2025-10-21"] == files_before["2025-10-21"]
    )
    assert "2025-09-10" not in daily_files
    assert {day for day in recent_files if day.startswith("2024")} == {"2024-07-31"}
    assert get_table_names(marts.warehouse) == PUBLISHED_TABLES
    ledger_df = (
        get_or_create_ledger(marts.warehouse)
        .read()
        .selectExpr("table_name", "intra_update_ts IS NOT NULL", "update_ts")
    )
    assert_same_rows(ledger_df, [(table.name, True, None) for table in marts.tables])
    audit_df = marts.warehouse.table("mart_audit").read().filter("table_name = 'daily'")
    assert_same_rows(
        audit_df,
        [("daily", marts.daily.read().count(), date(2024, 2, 2), date(2025, 11, 3))],
    )

    run_nightly(inputs, marts, CUTOVER_RUN)
    assert_marts_match_single_run(marts, source)


def test_restart_reuses_staged_rows_when_sources_change(
    spark, inputs, marts, source, tables
):
    empty_inputs = Inputs(spark, tables())
    assert run_until_outage(inputs, marts, CUTOVER_RUN, REPLACE_DAYS)
    assert run_until_outage(empty_inputs, marts, CUTOVER_RUN, ROLL_UP_DETAIL)
    assert get_or_create_ledger(marts.warehouse).read().isEmpty()

    reopened_marts = Marts.open(reopen_with_empty_catalog(marts.warehouse))
    run_nightly(empty_inputs, reopened_marts, CUTOVER_RUN)
    assert_marts_match_single_run(reopened_marts, source)
    assert get_table_names(reopened_marts.warehouse) == PUBLISHED_TABLES


def test_next_nightly_run_completes_interrupted_run_first(inputs, marts, source):
    assert run_until_outage(inputs, marts, CUTOVER_RUN, REPLACE_DAYS)
    with pytest.raises(RuntimeError, match="unfinished"):
        run_backfill(inputs, marts, CUTOVER_RUN)
    run_nightly(inputs, marts, replace(CUTOVER_RUN, as_of=date(2025, 11, 8)))

    totals = (
        marts.daily.read().groupBy("channel", "settled_day_local").sum("gross_handle")
    )
    totals = totals.toDF("channel", "day", "total")
    query = "SELECT channel, settled_day_local AS day, sum(gross_handle) AS total FROM daily GROUP BY ALL"
    assert_matches_sql(totals, source, f"WITH {sql.MARTS_AFTER_RUN} {query}")
    assert_same_rows(
        marts.recent.read([date(2025, 10, 21)]).select("event_id", "bet_count"),
        [(None, 2)],
    )


def test_backfill_is_idempotent_and_independent_of_channel_order(
    inputs, warehouse, source
):
    marts = Marts.open(warehouse)
    run_backfill(inputs, marts, CUTOVER_RUN, [CANADA, RETAIL])
    run_backfill(inputs, marts, CUTOVER_RUN, [RETAIL, ONLINE])

    daily_subquery = f"({sql.BACKFILLED_DAILY})"
    assert_matches_sql(
        marts.daily.read().selectExpr(*DAILY_MART), source, f"FROM {daily_subquery}"
    )
    recent_query = f"FROM {daily_subquery} WHERE settled_day >= '2024-08-01'"
    assert_matches_sql(
        marts.recent.read().selectExpr(*DAILY_MART), source, recent_query
    )
    assert_matches_sql(
        marts.monthly.read().selectExpr(*MONTHLY_MART),
        source,
        sql.monthly_rollup_sql(daily_subquery),
    )


def test_ledger_records_local_time_and_ignores_unknown_run_types(warehouse):
    ledger = get_or_create_ledger(warehouse)
    record_run(
        ledger, "", ["daily"], FULL_RUN, datetime(2025, 1, 1, 5, tzinfo=timezone.utc)
    )
    record_run(
        ledger,
        "ours",
        ["daily", "monthly"],
        FULL_RUN,
        datetime(2025, 11, 2, 5, 30, 15, 700_000, timezone.utc),
    )
    record_run(
        ledger,
        "ours",
        ["daily"],
        INTRADAY_RUN,
        datetime(2025, 11, 4, 9, tzinfo=timezone.utc),
    )
    record_run(
        ledger,
        "ours",
        ["daily", "new"],
        "Test",
        datetime(2025, 11, 5, tzinfo=timezone.utc),
    )
    assert_same_rows(
        ledger.read().selectExpr(
            "schema_name", "table_name", "string(intra_update_ts)", "string(update_ts)"
        ),
        [
            ("", "daily", "2025-01-01 00:00:00", "2025-01-01 00:00:00"),
            ("ours", "daily", "2025-11-04 04:00:00", "2025-11-02 01:30:15"),
            ("ours", "monthly", "2025-11-02 01:30:15", "2025-11-02 01:30:15"),
        ],
    )


def test_merge_channel_day_totals_is_idempotent(spark, warehouse, source):
    merged_df = merge_channel_day_totals(spark, source, warehouse=warehouse)
    assert_matches_sql(merged_df, source, sql.MERGE_CHANNEL_DAY_TOTALS)
    rerun_df = merge_channel_day_totals(spark, source, warehouse=warehouse).drop(
        "action"
    )
    assert_matches_sql(
        rerun_df,
        source,
        f"SELECT * EXCLUDE action FROM ({sql.MERGE_CHANNEL_DAY_TOTALS})",
    )


def test_leg_upsert_ignores_duplicate_and_stale_versions(spark, warehouse, source):
    latest_leg_upsert(spark, source, warehouse=warehouse)
    current_legs = warehouse.table("current_legs", "load_period")
    files_before = data_files(current_legs)
    merge_legs(
        current_legs,
        make_df(
            spark, INPUT_SCHEMAS[ONLINE.table], [leg(3, "2025-10-20", gross_stake=99)]
        ),
    )
    assert_matches_sql(
        latest_leg_upsert(spark, source, warehouse=warehouse),
        source,
        sql.LATEST_LEG_UPSERT,
    )
    assert data_files(current_legs)["2025-05-01"] == files_before["2025-05-01"]
