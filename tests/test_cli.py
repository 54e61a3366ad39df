"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallybook.channels import CANADA, RETAIL
from tallybook.cli import build_parser, main
from tallybook.jobs import JOBS
from tallybook.operators.merge import append
from tallybook.plans.marts import Marts
from tallybook.sources.schemas import INPUT_SCHEMAS
from tests.builders import (
    make_arrow_table,
    charge,
    make_deposit,
    make_df,
    leg,
    mart_row,
)
from tests.support import assert_same_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_channels_are_selected_by_key():
    args = build_parser().parse_args(
        ["history_backfill", "--source", "in", "--channels", "canada", "retail"]
    )
    assert args.channels == [CANADA, RETAIL]


def test_run_params_are_passed_to_job(spark, tables, tmp_path):
    source = tables(legs_online=[leg(1, "2025-06-09"), leg(2, "2025-06-08")])
    run_args = ["--run-date", "2025-06-10", "--lookback-days", "1"]
    main(
        [
            "refresh_day_list",
            "--source",
            source,
            *run_args,
            "--output",
            str(tmp_path / "days"),
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "days")), [("US Online", date(2025, 6, 9), 1)]
    )


def test_job_writes_to_specified_database_and_table(spark, warehouse, tables):
    deposits = [make_deposit(1, "2024-01-01"), make_deposit(2, "2025-01-01")]
    source = tables(deposits=deposits, gateway_transactions=map(charge, (1, 2)))
    target_args = ["--database", warehouse.database, "--table", "cards"]
    main(
        [
            "card_declines_table",
            "--source",
            source,
            "--since",
            "2025-01-01",
            *target_args,
        ],
        spark,
    )
    assert_same_rows(warehouse.table("cards").read().select("deposit_id"), [(2,)])


def test_maintenance_commands_report_on_published_marts(spark, warehouse):
    daily = Marts.open(warehouse).daily
    for _ in range(2):
        append(
            daily,
            make_df(
                spark,
                INPUT_SCHEMAS["daily_mart"],
                [mart_row("2025-06-01"), mart_row(None)],
            ),
        )
    for command in ("audit", "statistics", "compact"):
        main(["marts", command, "--database", warehouse.database], spark)

    def read_report(name: str, condition: str = "table_name = 'daily'"):
        return warehouse.table(name).read().filter(condition)

    assert_same_rows(
        read_report("mart_audit"), [("daily", 4, date(2025, 6, 1), date(2025, 6, 1))]
    )
    assert_same_rows(
        read_report("daily_statistics", "column_name = 'settled_day_local'"),
        [("settled_day_local", 4, 2, 1)],
    )
    assert_same_rows(
        read_report("compaction_report").select("files_before", "files_after"), [(4, 2)]
    )

    for command in ("maintain", "tie-out"):
        main(
            [
                "marts",
                command,
                "--database",
                warehouse.database,
                "--run-date",
                "2025-11-04",
            ],
            spark,
        )
    assert_same_rows(
        read_report("compaction_report").select("files_before", "files_after"), [(2, 2)]
    )
    assert_same_rows(
        read_report("tie_out_mismatches", "verdict = 'daily_only'").select("mart"),
        [("monthly",), ("recent",)],
    )


def test_stream_processes_available_data_and_terminates(
    spark, warehouse, tables, tmp_path
):
    (tmp_path / "deposits").mkdir()
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS["deposits"], [make_deposit(1)]),
        tmp_path / "deposits" / "first.parquet",
    )
    path_args = [
        "--source",
        tables(gateway_transactions=[charge(1)]),
        "--landing",
        str(tmp_path),
    ]
    main(
        ["stream", "decline_rates", *path_args, "--database", warehouse.database], spark
    )
    assert warehouse.table("decline_rates").read().count() == 4
