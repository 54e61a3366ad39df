"""Tests for payment processors, fees, retries and reconciliation breaks, using synthetic deposits."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tallybook.payments.analysis import (
    decline_retry_recovery,
    deposit_gateway_reconcile,
)
from tallybook.payments.cards import Processor
from tallybook.payments.declines import (
    SOURCES,
    card_declines_both_cutoffs,
    card_declines_table,
    enrich_payments,
)
from tallybook.sources.inputs import Inputs
from tests.builders import charge, make_deposit
from tests.support import assert_same_rows


def test_processor_network_and_fees(spark, tables):
    charges = [
        charge(1, merchant_account_id="skill_tf", card_type="Apple Pay - MasterCard"),
        charge(
            2,
            merchant_account_id="casino_WP2",
            card_type="Visa Express",
            transaction_status="processor_declined",
        ),
        charge(3, merchant_account_id="book_bank", card_type="Orbix"),
        charge(4, merchant_account_id=None, card_type=None),
        charge(5, instrument_type="bank_account"),
    ]
    deposits = [make_deposit(n, user_id=n) for n in range(1, 7)]
    source = tables(
        deposits=deposits, gateway_transactions=charges, verified_users=[(1, "NJ")]
    )
    columns = [
        "deposit_id",
        "processor",
        "network",
        "fee_fixed",
        "fee_variable",
        "fees_total",
        "kyc_state",
    ]
    assert_same_rows(
        card_declines_table(spark, source).select(*columns),
        [
            (1, "Teak", "mastercard", 0.06, 0.15, 0.21, "NJ"),
            (2, "Willow", "american express", 0.05, None, None, None),
            (3, "Cedar", "Orbix", None, None, None, None),
            (4, "Alder", None, 0.01, 0.01, 0.02, None),
        ],
    )


def test_enrich_payments_accepts_custom_processor_fees(spark, tables):
    inputs = Inputs(
        spark, tables(deposits=[make_deposit(1)], gateway_transactions=[charge(1)])
    )
    processors = [Processor("Flat", Decimal("1"), Decimal("0.5"))]
    enriched_df = enrich_payments(*map(inputs.table, SOURCES), processors=processors)
    assert_same_rows(enriched_df.select("processor", "fees_total"), [("Flat", 51.0)])


def test_rerun_overwrites_both_decline_tables(spark, warehouse, tables):
    timestamps = ["2022-06-30 23:59:59", "2022-07-01", "2023-01-01"]
    source = tables(
        deposits=[make_deposit(n, ts) for n, ts in enumerate(timestamps)],
        gateway_transactions=map(charge, range(3)),
    )
    long_cutoff = date(2022, 7, 1)
    standard_cutoff = date(2023, 1, 1)
    for _ in range(2):
        monthly_counts = card_declines_both_cutoffs(spark, source, warehouse).select(
            "cutoff", "deposit_month", "row_count"
        )
        assert_same_rows(
            monthly_counts,
            [
                (long_cutoff, long_cutoff, 1),
                (long_cutoff, standard_cutoff, 1),
                (standard_cutoff, standard_cutoff, 1),
            ],
        )


def test_recovery_is_strictly_after_decline_and_within_one_hour(spark, tables):
    declined = [
        make_deposit(
            n, "2024-05-01 12:00:00.5", user_id=n or None, payment_status="failed"
        )
        for n in range(4)
    ]
    completed = [
        make_deposit(10, "2024-05-01 12:10:00", user_id=None),
        make_deposit(11, "2024-05-01 12:00:00.5", user_id=1),
        make_deposit(12, "2024-05-01 13:00:00.500001", user_id=1),
        make_deposit(13, "2024-05-01 13:00:00.5", user_id=2),
        make_deposit(15, "2024-05-01 12:00:02", user_id=3),
        make_deposit(14, "2024-05-01 12:00:02", user_id=3, payment_method="wallet"),
    ]
    charges = [charge(n, transaction_status="gateway_rejected") for n in range(4)]
    source = tables(deposits=(declined + completed) * 2, gateway_transactions=charges)
    recoveries = decline_retry_recovery(spark, source)
    assert_same_rows(
        recoveries.select("deposit_id", "recovery_deposit_id", "seconds_to_recovery"),
        [(0, None, None), (1, None, None), (2, 13, 3600), (3, 14, 1)],
    )


def test_reconciliation_reports_first_matching_issue_per_break(spark, tables):
    deposits = [
        make_deposit(1),
        make_deposit(1),
        make_deposit(2, processor_transaction_id=None),
        make_deposit(3, deposit_amount=5),
        make_deposit(4, processor_transaction_id="t3"),
        make_deposit(5, deposit_amount=None),
        make_deposit(6, payment_status=None),
        make_deposit(7, payment_method="wallet"),
    ]
    source = tables(
        deposits=deposits, gateway_transactions=map(charge, (1, 3, 5, 6, 7))
    )
    breaks = deposit_gateway_reconcile(spark, source)
    assert_same_rows(
        breaks.select("deposit_id", "transaction_id", "issue"),
        [
            (2, None, "no_transaction"),
            (3, "t3", "shared_transaction"),
            (4, "t3", "shared_transaction"),
            (5, "t5", "amount_differs"),
            (6, "t6", "status_differs"),
            (None, "t7", "no_deposit"),
        ],
    )
