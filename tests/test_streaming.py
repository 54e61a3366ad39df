"""Streaming tests for late, duplicate and corrected records, restarting the query for each set of input files."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.session import CLUSTER_SETTINGS
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import INPUT_SCHEMAS
from tallybook.streaming import batches, corrections, deposits, legs
from tallybook.streaming.endpoints import Feed, write_append_stream
from tallybook.streaming.replay import replay
from tests.builders import (
    make_arrow_table,
    charge,
    make_deposit,
    features,
    make_df,
    leg,
)
from tests.support import (
    assert_same_rows,
    data_files,
    list_partition_files,
    count_scanned_rows,
    unreadable,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with the cluster's state store settings and AQE disabled, as it is for stateful streams."""
    session = spark.newSession()
    for key, value in {
        **CLUSTER_SETTINGS,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def feed(spark, tables, tmp_path) -> Feed:
    return Feed(
        str(tmp_path),
        Inputs(spark, tables(gateway_transactions=[charge(1), charge(2)])),
    )


@pytest.fixture
def run(spark, feed, warehouse):
    """Return a helper that writes rows to each source table, runs a stream to completion and reads the target table."""

    def write_inputs_and_run(start_query, **rows_by_table: list[dict]):
        for name, rows in rows_by_table.items():
            Path(feed.path(name)).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[name], rows),
                Path(feed.path(name), f"{uuid.uuid4()}.parquet"),
            )
        target = warehouse.table("target")
        start_query(feed, target).awaitTermination()
        spark.catalog.refreshTable(target.identifier)
        return target.read()

    return write_inputs_and_run


def fail_once_after(monkeypatch, module, sink_name: str) -> None:
    """Patch a sink to fail once after writing, so that Spark retries the same micro-batch on restart."""
    original_sink = getattr(module, sink_name)

    def write_then_fail(*args, **kwargs) -> None:
        original_sink(*args, **kwargs)
        monkeypatch.setattr(module, sink_name, original_sink)
        raise RuntimeError("Stopped before the batch was committed.")

    monkeypatch.setattr(module, sink_name, write_then_fail)


def test_corrections_retract_older_versions_and_batch_retry_is_idempotent(
    run, monkeypatch
):
    start_query = legs.start_corrected_totals
    first_batch = [
        leg(1, "2025-11-01"),
        leg(1, "2025-11-01"),
        leg(2, "2025-11-02"),
        leg(3, "2025-11-02"),
    ]
    totals_df = run(start_query, legs_online=first_batch)
    assert_same_rows(
        totals_df,
        [(date(2025, 11, 1), 1, 10.0, 10.0), (date(2025, 11, 2), 2, 20.0, 20.0)],
    )

    reopened_leg = leg(1, "2025-11-01", bet_status="r")
    resettled_leg = leg(2, "2025-11-03", ggr=-4)
    stale_leg = leg(3, "2025-10-01", gross_stake=99)
    fail_once_after(monkeypatch, legs, "correct_totals")
    with pytest.raises(StreamingQueryException, match="before the batch was committed"):
        run(
            start_query,
            legs_online=[reopened_leg, resettled_leg, stale_leg, first_batch[-1]],
        )
    assert_same_rows(
        run(start_query),
        [(date(2025, 11, 2), 1, 10.0, 10.0), (date(2025, 11, 3), 1, 10.0, -4.0)],
    )


def test_corrections_apply_after_version_history_is_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLD", 2)
    totals_table = warehouse.table("totals")
    rows_by_batch = [
        [leg(1, "2025-11-01")],
        [leg(1, "2025-11-02"), leg(2, "2025-11-02")],
        [],
        [leg(1, "2025-11-03")],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        corrections.correct_totals(
            totals_table,
            make_df(spark, INPUT_SCHEMAS["legs_online"], rows_by_batch[batch_id]),
            batch_id,
        )
    assert_same_rows(
        totals_table.read(), [(date(2025, 11, day), 1, 10.0, 10.0) for day in (2, 3)]
    )
    assert warehouse.table("totals_versions").partitions() == ["1", "3"]
    assert warehouse.table("totals_versions").read().filter("batch_id = 1").count() == 2
    assert warehouse.table("totals_balances").partitions() == ["2", "3"]


def test_late_deposit_merges_two_bursts_and_batch_retry_is_idempotent(
    run, warehouse, monkeypatch
):
    start_query = deposits.start_deposit_bursts
    columns = ["first_ts", "last_ts", "attempts", "failures", "completed_amount"]
    old_ts = datetime(2023, 1, 5)
    start_ts = datetime(2024, 5, 31, 23, 30)
    end_ts = datetime(2024, 6, 1, 0, 30)
    first_batch = [
        make_deposit(1, start_ts),
        make_deposit(2, end_ts, payment_status="failed"),
        make_deposit(3, old_ts),
        make_deposit(4, user_id=None),
    ]
    assert run(start_query, deposits=first_batch).count() == 3
    files_before = data_files(warehouse.table("target"))

    fail_once_after(monkeypatch, deposits, "extend_bursts")
    with pytest.raises(StreamingQueryException, match="before the batch was committed"):
        run(
            start_query,
            deposits=[
                first_batch[0],
                make_deposit(5, "2024-06-01", deposit_amount=None),
            ],
        )
    assert_same_rows(
        run(start_query).select(*columns),
        [(old_ts, old_ts, 1, 0, 100), (start_ts, end_ts, 3, 1, 100)],
    )
    assert data_files(warehouse.table("target")).keys() == {"2023-01-05", "2024-06-01"}
    assert (
        data_files(warehouse.table("target"))["2023-01-05"]
        == files_before["2023-01-05"]
    )


def test_correction_to_old_bet_does_not_scan_full_version_history(spark, warehouse):
    template_df = make_df(spark, INPUT_SCHEMAS["legs_online"], [leg()]).drop("bet_id")
    history_df = template_df.selectExpr(
        "*", "explode(shuffle(sequence(1L, 600000L))) AS bet_id"
    )
    corrections.correct_totals(warehouse.table("totals"), history_df, 0)
    batch_df = make_df(spark, {"bet_id": "bigint"}, [(7,), (599_990,), (600_001,)])
    current_df = corrections.get_current_versions(
        warehouse.table("totals_versions"), batch_df, 1
    )
    assert count_scanned_rows(current_df, "totals_versions") <= 50_000
    assert {row.bet_id for row in current_df.collect()} == {7, 599_990}


def test_deposit_batch_prunes_transactions_scan(spark, warehouse):
    template_df = make_df(
        spark, INPUT_SCHEMAS["gateway_transactions"], [charge(0)]
    ).drop("transaction_id")
    id_expr = "explode(transform(sequence(100000, 699999), number -> 't' || number)) AS transaction_id"
    transactions_df = warehouse.save(
        "transactions", template_df.selectExpr("*", id_expr)
    )
    unmatched_deposits = [
        make_deposit(9),
        make_deposit(1, processor_transaction_id=None),
    ]
    batch_df = make_df(
        spark,
        INPUT_SCHEMAS["deposits"],
        [make_deposit(100_007), make_deposit(699_990), *unmatched_deposits],
    )
    joined_df = deposits.with_charges(batch_df, transactions_df)
    assert count_scanned_rows(joined_df, "transactions") <= 50_000
    assert {row.deposit_id for row in joined_df.collect()} == {100_007, 699_990}


def test_deposit_batch_prunes_verified_users_scan(spark, warehouse):
    users_df = warehouse.save(
        "users", spark.range(600_000).selectExpr("id AS user_id", "'NJ' AS state_code")
    )
    deposit_rows = [
        make_deposit(deposit_id, user_id=user_id)
        for deposit_id, user_id in enumerate([7, 599_990, None])
    ]
    filtered_df = deposits._prefilter_for_batch(
        users_df, make_df(spark, INPUT_SCHEMAS["deposits"], deposit_rows), "user_id"
    )
    assert count_scanned_rows(filtered_df, "users") <= 50_000
    assert {row.user_id for row in filtered_df.collect()} == {7, 599_990}


def test_burst_merge_skips_earlier_partitions_and_updates_only_users_in_batch(
    run, warehouse
):
    start_query = deposits.start_deposit_bursts
    run(
        start_query,
        deposits=[
            make_deposit(1, "2024-04-30 12:00:00"),
            make_deposit(2),
            make_deposit(3, user_id=2),
        ],
    )
    with unreadable(list_partition_files(warehouse.table("target"), "2024-04-30")):
        bursts_df = run(start_query, deposits=[make_deposit(4, "2024-05-01 12:30:00")])
    assert_same_rows(
        bursts_df.select("user_id", "attempts", "batch_id"),
        [(1, 1, 0), (1, 2, 1), (2, 1, 0)],
    )


@pytest.mark.parametrize(
    ("start", "sink", "rows", "count"),
    [
        ("start_card_fees", "append_fees", 2, "count(*)"),
        ("start_decline_rates", "update_decline_rates", 8, "sum(attempts)"),
    ],
)
def test_deposit_batch_retry_is_idempotent(run, monkeypatch, start, sink, rows, count):
    run(getattr(deposits, start), deposits=[make_deposit(1)])
    fail_once_after(monkeypatch, deposits, sink)
    with pytest.raises(StreamingQueryException, match="before the batch was committed"):
        run(getattr(deposits, start), deposits=[make_deposit(2)])
    assert run(getattr(deposits, start)).selectExpr(count).first()[0] == rows


def test_legs_and_features_join_regardless_of_arrival_order(run):
    start_query = legs.start_leg_risk_match
    assert run(
        start_query,
        legs_online=[leg(1), leg(3)],
        risk_features=[features(2, base_margin=0.25)],
    ).isEmpty()
    joined_df = run(
        start_query,
        legs_online=[leg(2), leg(2)],
        risk_features=[features(1), features(3, feed="ca")],
    )
    assert_same_rows(
        joined_df.select("bet_id", "margin"), [(1, None), (2, 0.25), (2, 0.25)]
    )


def test_deduplicates_deposits_across_batches_without_dropping_late_records(run):
    recent_deposit = make_deposit(1, "2025-11-01")
    late_deposit = make_deposit(2, "2023-01-01")
    run(deposits.start_card_fees, deposits=[recent_deposit, recent_deposit])
    assert_same_rows(
        run(deposits.start_card_fees, deposits=[recent_deposit, late_deposit]).select(
            "deposit_id"
        ),
        [(1,), (2,)],
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_stops_after_first_batch_and_resumes_remaining_batches(
    spark, tmp_path, files
):
    history_df = make_df(
        spark, INPUT_SCHEMAS["legs_online"], map(leg, range(12))
    ).coalesce(1)
    history_df.write.option("maxRecordsPerFile", 12 // files).parquet(
        str(tmp_path / "legs_online.parquet")
    )
    queries = []

    def start_query(feed, target):
        queries.append(
            write_append_stream(target, feed.table("legs_online"), feed.every)
        )
        return queries[-1]

    assert_same_rows(
        replay(Inputs(spark, str(tmp_path)), ["legs_online"], start_query), history_df
    )
    assert [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ] == [[0], [1, 2]]
