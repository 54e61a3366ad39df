"""Tests for consecutive nightly runs: partition pruning, state between runs, mart maintenance and reconciliation."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tallybook.channels import CANADA, ONLINE, RETAIL
from tallybook.operators.compare import TotalsMismatchError
from tallybook.operators.merge import append
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans import tie_out
from tallybook.plans.audit import finalize_run
from tallybook.plans.marts import Marts, replace_months
from tallybook.plans.nightly import (
    daily_refresh_next_day,
    daily_refresh_run,
    run_nightly,
)
from tallybook.plans.scope import ChannelDays, prune_to_recent_loads
from tallybook.plans.upkeep import maintain_marts
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART, INPUT_SCHEMAS
from tests.builders import make_df, leg, mart_row
from tests.support import (
    assert_same_rows,
    data_files,
    list_partition_files,
    collect_rows,
    unreadable,
)


def test_next_nightly_run_rolls_up_expired_detail_and_advances_retention_cutoff(
    spark, tables, warehouse
):
    late_update_ts = "2025-11-30 10:00:00"
    source = tables(
        legs_online=[
            leg(1, "2025-11-16"),
            leg(2, "2025-11-16", event_id=8),
            leg(3, "2025-11-29", updated_ts=late_update_ts),
        ],
        daily_mart=[mart_row("2024-08-31"), mart_row("2024-09-01")],
    )
    published_df = daily_refresh_next_day(
        spark, source, RunParams(date(2025, 12, 1)), warehouse
    )
    metrics_df = published_df.selectExpr(
        "day(run_date)", "mart", "string(date(period))", "gross_handle", "event_count"
    )
    first_run_rows = [
        ("2024-08-31", 1.0, 0),
        ("2024-09-01", 1.0, 0),
        ("2025-11-16", 20.0, 2),
    ]
    second_run_rows = [
        ("2024-08-31", 1.0, 0),
        ("2024-09-01", 1.0, 0),
        ("2025-11-16", 20.0, 0),
        ("2025-11-29", 10.0, 1),
    ]
    expected = {
        (30, "daily"): first_run_rows,
        (30, "recent"): first_run_rows,
        (30, "monthly"): [("2025-11-01", 20.0, 0)],
        (1, "daily"): second_run_rows,
        (1, "recent"): second_run_rows[1:],
        (1, "monthly"): [("2025-11-01", 30.0, 0)],
    }
    assert_same_rows(
        metrics_df, [(*key, *row) for key, rows in expected.items() for row in rows]
    )


def test_nightly_run_skips_unchanged_partitions_but_finds_misplaced_rows_and_refreshes_stats(
    spark, tables, warehouse
):
    history = [
        mart_row("2024-02-02"),
        mart_row("2025-05-05", CANADA.name, gross_handle=-3),
        mart_row("2025-10-02"),
    ]
    history += [
        mart_row("2025-06-06", settled_day="2024-08-15"),
        mart_row("2025-07-07", settled_month="2025-12-01"),
    ]
    daily_refresh_run(
        spark,
        tables(daily_mart=[*history, mart_row("2025-11-02", event_id="1")]),
        CUTOVER_RUN,
        warehouse,
    )
    marts = Marts.open(warehouse)
    unchanged_days = ("2024-02-02", "2025-05-05", "2025-10-02")
    append(
        marts.daily,
        make_df(spark, DAILY_MART, [mart_row("2025-06-06", event_id="added by hand")]),
    )

    with unreadable(
        [
            *list_partition_files(marts.daily, *unchanged_days),
            *list_partition_files(marts.recent, *unchanged_days, "2025-07-07"),
        ]
    ):
        run_nightly(
            Inputs(spark, tables(legs_online=[leg(1, "2025-12-01")])),
            marts,
            RunParams(date(2025, 12, 2)),
        )

    retained_partitions = [
        "2025-05-05",
        "2025-06-06",
        "2025-07-07",
        "2025-10-02",
        "2025-11-02",
        "2025-12-01",
    ]
    assert marts.recent.partitions() == retained_partitions
    assert_same_rows(
        marts.recent.read(["2025-06-06"]).select("settled_day"),
        [(datetime(2025, 6, 6),)],
    )
    assert_same_rows(
        marts.daily.read().filter("event_id IS NOT NULL").select("event_id"), [("7",)]
    )
    assert marts.monthly.read().groupBy().sum("gross_handle").first()[0] == 11
    audit_df = warehouse.table("mart_audit").read().filter("table_name = 'daily'")
    assert_same_rows(audit_df, [("daily", 8, date(2024, 2, 2), date(2025, 12, 1))])
    handle_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {marts.daily.identifier} gross_handle").collect()
    )
    assert [
        float(handle_stats[name])
        for name in ("min", "max", "num_nulls", "distinct_count")
    ] == [-3, 10, 0, 3]


def test_rerun_keeps_leg_with_null_settled_ts_in_recent_mart_after_rollup(
    spark, tables, warehouse
):
    corrected_leg = leg(
        1, "2025-10-15", settled_ts=None, updated_ts="2025-11-03 08:00:00"
    )
    source = tables(
        legs_online=[corrected_leg],
        daily_mart=[mart_row("2025-10-15", RETAIL.name, event_id="1")],
    )
    for _ in range(2):
        daily_refresh_run(spark, source, CUTOVER_RUN, warehouse)
        recent_df = (
            Marts.open(warehouse)
            .recent.read()
            .select("channel", "settled_day", "event_id")
        )
        assert_same_rows(
            recent_df,
            [(ONLINE.name, None, None), (RETAIL.name, datetime(2025, 10, 15), None)],
        )


def test_lookback_prunes_older_load_date_partitions(spark, tmp_path):
    legs_df = make_df(
        spark,
        INPUT_SCHEMAS[ONLINE.table],
        [leg(1, "2025-10-31"), leg(2, "2025-03-03", updated_ts="2025-11-01")],
    )
    table_path = Path(tmp_path, f"{ONLINE.table}.parquet")
    legs_df.selectExpr("*", "date(updated_ts) AS load_date").write.partitionBy(
        "load_date"
    ).parquet(str(table_path))
    with unreadable(table_path.glob("load_date=2025-10-31/*.parquet")):
        recent_legs_df = prune_to_recent_loads(
            Inputs(spark, str(tmp_path)), CUTOVER_RUN
        ).legs([ONLINE])
        assert ChannelDays.refreshed(recent_legs_df, CUTOVER_RUN).days == {
            date(2025, 3, 3)
        }


@pytest.fixture
def marts(spark, warehouse) -> Marts:
    """Return marts with matching totals for three months, with each row written twice."""
    marts = Marts.open(warehouse)
    days = ["2025-01-05", "2025-02-05", "2025-03-05"]
    daily_df = make_df(
        spark,
        DAILY_MART,
        [*map(mart_row, days), mart_row(None, RETAIL.name, event_name="a longer name")],
    )
    for table in (marts.daily, marts.recent) * 2:
        append(table, daily_df)
    replace_months(marts.monthly, daily_df)
    append(
        marts.monthly,
        spark.createDataFrame(
            marts.monthly.read().toArrow(), marts.monthly.read().schema
        ),
    )
    return marts


def test_maintenance_compacts_all_marts_and_merged_stats_match_full_scan(marts):
    rows_before = [collect_rows(table.read()) for table in marts.tables]
    report_df = maintain_marts(marts)
    assert report_df.count() == 128
    recent_stats_df = report_df.filter("mart = 'recent'").drop("mart")
    assert_same_rows(
        recent_stats_df.filter(
            "column_name IN ('gross_handle', 'settled_day_local', 'event_id')"
        ),
        [
            ("gross_handle", 8, 0, 1, 1.0, 1.0, None, None, 8.0),
            (
                "settled_day_local",
                8,
                2,
                3,
                None,
                None,
                datetime(2025, 1, 5),
                datetime(2025, 3, 5),
                None,
            ),
            ("event_id", 8, 8, 0, None, None, None, None, None),
        ],
    )
    file_counts_df = (
        marts.warehouse.table("compaction_report")
        .read()
        .select("table_name", "files_before", "files_after")
    )
    assert_same_rows(
        file_counts_df, [("daily", 8, 4), ("recent", 8, 4), ("monthly", 6, 3)]
    )
    for table, rows in zip(marts.tables, rows_before):
        assert_same_rows(table.read(), rows)

    merged_count, merged_stats = marts.daily.statistics()
    marts.daily.analyze()
    scanned_count, scanned_stats = marts.daily.statistics()
    populated_columns = [
        name for name, stats in scanned_stats.items() if stats["distinct_count"] != "0"
    ]
    assert (merged_count, [merged_stats[name] for name in populated_columns]) == (
        scanned_count,
        [scanned_stats[name] for name in populated_columns],
    )


def test_cost_based_optimizer_uses_merged_stats(spark, marts, capsys, request):
    finalize_run(marts)
    spark.conf.set("spark.sql.cbo.enabled", "true")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.cbo.enabled"))
    spark.table(marts.daily.identifier).groupBy("settled_month").count().explain("cost")
    assert "rowCount=4)" in next(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Aggregate")
    )


def test_tie_out_reports_and_rebuilds_only_mismatched_months(spark, marts):
    marts.monthly.drop_partitions([datetime(2025, 1, 1)])
    extra_rows = [
        mart_row("2025-02-05", finance_revenue=0.01, gross_handle=0),
        mart_row("2025-02-09", CANADA.name),
    ]
    append(marts.recent, make_df(spark, DAILY_MART, extra_rows))
    files_before = [data_files(table) for table in marts.tables]

    assert tie_out.tie_out(marts).count() == 7
    assert_same_rows(
        marts.warehouse.table("tie_out_mismatches").read(),
        [
            (
                "monthly",
                ONLINE.name,
                datetime(2025, 1, 1),
                2.0,
                None,
                2.0,
                None,
                "daily_only",
            ),
            (
                "recent",
                ONLINE.name,
                datetime(2025, 2, 1),
                2.0,
                2.0,
                2.0,
                2.01,
                "differs",
            ),
            (
                "recent",
                CANADA.name,
                datetime(2025, 2, 1),
                None,
                1.0,
                None,
                1.0,
                "mart_only",
            ),
        ],
    )
    assert_same_rows(
        tie_out.compare_marts(marts, CUTOVER_RUN).groupBy("verdict").count(),
        [("match", 6)],
    )
    daily_files, recent_files, monthly_files = map(data_files, marts.tables)
    assert (
        daily_files == files_before[0]
        and recent_files["2025-03-05"] == files_before[1]["2025-03-05"]
    )
    assert all(
        monthly_files[month] == files for month, files in files_before[2].items()
    )


def test_tie_out_fails_if_mismatch_remains_after_rebuild(marts, monkeypatch):
    marts.monthly.drop_partitions([datetime(2025, 1, 1)])
    monkeypatch.setattr(tie_out, "replace_months", lambda *args: None)
    with pytest.raises(TotalsMismatchError, match="still differs"):
        tie_out.tie_out(marts)
