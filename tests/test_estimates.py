"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallybook.channels import ONLINE
from tallybook.plans.audit import mart_statistics
from tallybook.reports import estimates, sql
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DAILY_MART
from tests.builders import leg, write_tables
from tests.support import assert_same_rows, collect_rows, run_sql, sample_data_path


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def source(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_data_path("sf0.1")
    rng = random.Random(1)

    def make_edge_case_leg(bet_id: int) -> dict:
        return leg(
            bet_id // 2,
            rng.choice(["2025-09-30", "2025-10-01", "2025-10-02", None]),
            user_id=rng.choice([1, None, bet_id]),
            event_id=rng.choice([None, bet_id % 3, bet_id]),
            state_code=rng.choice(["nj", "NJ", "pa", "fd", None]),
            bet_type=None if bet_id < 3 else "straight",
            gross_stake=rng.choice([-5, 0, 10, 10, bet_id]),
        )

    return write_tables(
        tmp_path_factory.mktemp("odd"),
        legs_online=[make_edge_case_leg(i) for i in range(1500)] * 2,
    )


def test_approx_active_bettors_are_within_five_percent(spark, source):
    exact = {row[:3]: row[3] for row in run_sql(source, sql.EXACT_ACTIVE_BETTORS)[1]}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_active_bettors(spark, source))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - bettors) <= max(2, 0.05 * bettors)
        for group, bettors in exact.items()
    )


def test_high_cardinality_sketches_ignore_duplicates_and_support_single_day_refresh(
    spark, warehouse, tables
):
    base_df = Inputs(
        spark, tables(legs_online=[leg(1, "2025-10-01"), leg(2, "2025-10-02")])
    ).legs([ONLINE])
    user_ids_expr = (
        "explode(sequence(bet_id * 50000, bet_id * 50000 + 99999)) AS user_id"
    )
    exploded_df = base_df.selectExpr("* EXCEPT (user_id)", user_ids_expr)
    sketch_table = warehouse.table("bettor_days", "local_month")

    def refresh_and_estimate(legs_df, refresh_days=None) -> tuple:
        estimates.refresh_bettor_days(sketch_table, legs_df, refresh_days)
        return tuple(
            estimates.estimate_active_bettors(sketch_table.read())
            .filter("state_id IS NULL")
            .first()
        )[2:]

    leg_count, bettor_count = refresh_and_estimate(exploded_df)
    assert leg_count == 200_000 and bettor_count == pytest.approx(150_000, rel=0.05)
    assert refresh_and_estimate(exploded_df.union(exploded_df).repartition(5)) == (
        400_000,
        bettor_count,
    )
    leg_count, bettor_count = refresh_and_estimate(base_df, [date(2025, 10, 2)])
    assert leg_count == 200_001 and bettor_count == pytest.approx(100_001, rel=0.05)


def test_approx_quantiles_are_observed_stakes_within_rank_tolerance(spark, source):
    exact = {row[:2]: row[2] for row in run_sql(source, sql.EXACT_BET_STAKES)[1]}
    estimated = estimates.approx_stake_quantiles(spark, source).collect()
    assert {row[:2] for row in estimated} == exact.keys()
    for row in estimated:
        stakes = exact[row[:2]]
        assert row.bets == len(stakes)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in stakes
            assert bisect_left(stakes, row[name]) <= (quantile + 0.002) * row.bets
            assert bisect_right(stakes, row[name]) >= (quantile - 0.002) * row.bets


def test_detects_all_heavy_keys_and_excludes_infrequent_keys(spark, source):
    [(total_rows,)] = run_sql(source, "SELECT count(*) FROM legs_online")[1]
    exact = {row[:2]: row[2] for row in run_sql(source, sql.EXACT_KEY_ROWS)[1]}
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_heavy_keys(spark, source))
    }
    assert (
        estimated.keys()
        >= {key for key, count in exact.items() if count >= 0.005 * total_rows}
        != set()
    )
    for key, count in estimated.items():
        assert (
            exact[key] >= 0.004 * total_rows
            and abs(count - exact[key]) <= 0.001 * total_rows
        )


def test_empty_table_has_no_heavy_keys(spark, tables):
    assert estimates.approx_heavy_keys(spark, tables()).collect() == []


def test_column_statistics_are_within_tolerance_and_persisted(spark, warehouse):
    source = sample_data_path("sf0.01")
    count_exprs = ", ".join(
        f"[count(*), count(*) - count({name}), count(DISTINCT {name})]"
        for name in DAILY_MART
    )
    exact = dict(
        zip(DAILY_MART, run_sql(source, f"SELECT {count_exprs} FROM daily_mart")[1][0])
    )
    statistics = collect_rows(mart_statistics(spark, source, warehouse))
    assert sorted(row[0] for row in statistics) == sorted(DAILY_MART)
    for name, row_count, null_count, distinct_count in statistics:
        assert [row_count, null_count] == exact[name][:2]
        assert abs(distinct_count - exact[name][2]) <= max(2, 0.15 * exact[name][2])
    assert_same_rows(warehouse.table("daily_snapshot_statistics").read(), statistics)
