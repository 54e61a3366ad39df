"""Tests for physical plan properties that can't be verified from query results on small tables."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tallybook.channels import CHANNELS, ONLINE
from tallybook.params import CUTOVER_RUN
from tallybook.plans.staging import stage_refreshed_days
from tallybook.reports import finance, product, trends
from tallybook.sources.inputs import Inputs
from tests.support import sample_data_path

JIT_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Provide a function that returns a job's untruncated plan. Auto-broadcast is off by default to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")

    def get_plan(job, mode: str = "simple", broadcast_up_to: str = "-1") -> str:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
        job(session, sample_data_path("sf0.001")).explain(mode)
        return capsys.readouterr().out

    return get_plan


def staging(spark, source, channels=CHANNELS):
    return stage_refreshed_days(Inputs(spark, source), CUTOVER_RUN, channels)


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def test_staging_does_one_wide_scan_per_table_and_pushes_down_day_filter(explain):
    plan = explain(staging)
    assert len(find_file_scans(plan, "risk_features")) == 1
    assert (
        sorted("gross_stake" in scan for scan in find_file_scans(plan, "legs_"))
        == [False] * 3 + [True] * 3
    )
    assert all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(settled_day_local", scan)
        for scan in find_file_scans(plan, "legs_")
    )
    assert not re.search("Cartesian|NestedLoop|Python|SortAggregate", plan)
    assert [
        "bit_or" in child_plan
        for child_plan in re.findall(r"- BroadcastExchange.*\n(.*\n.*)", plan)
    ] == [True]


def test_staging_computes_sums_after_last_shuffle(explain):
    after_last_shuffle, _, before_last_shuffle = explain(
        staging, broadcast_up_to="10m"
    ).partition("- Exchange")
    assert (
        "partial_sum(gross_stake" in after_last_shuffle
        and "partial_sum(gross_stake" not in before_last_shuffle
    )


@pytest.mark.parametrize(
    ("channels", "broadcast_up_to"), [(CHANNELS, "-1"), ([ONLINE], "10m")]
)
def test_staging_codegen_stays_below_jit_method_size_limit(
    explain, channels, broadcast_up_to
):
    code = explain(partial(staging, channels=channels), "codegen", broadcast_up_to)
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)
    ]
    assert method_sizes and all(
        0 < size < JIT_HUGE_METHOD_LIMIT for size in method_sizes
    ), method_sizes


def test_report_prunes_unused_columns(explain):
    required_columns = {
        "bet_status",
        "bet_result",
        "placed_ts",
        "event_start_ts",
        "in_play",
        "gross_stake",
        "ggr",
    }
    plan = explain(product.time_to_off_bands)
    scanned_columns = [
        set(re.findall(r"(\w+):", scan.partition("struct<")[2]))
        for scan in find_file_scans(plan, "legs_")
    ]
    assert scanned_columns == [required_columns] * 3


def test_rankings_apply_top_n_limit_before_shuffle(explain):
    assert "TakeOrderedAndProject" in explain(finance.costliest_bets)
    assert re.search(r"WindowGroupLimit .*Partial", explain(trends.top_events_by_week))
