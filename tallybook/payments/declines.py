"""The card-decline table: every card deposit with its gateway outcome, fees and the customer's verified state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.clock import first_day
from tallybook.functions.expressions import literal, to_aliased_columns
from tallybook.functions.measures import UNROUNDED_DECIMAL_TYPE, total, totals
from tallybook.payments.cards import (
    NETWORK,
    PROCESSORS,
    Processor,
    card_deposits,
    with_fees,
)
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

SOURCES = ("deposits", "gateway_transactions", "verified_users")

# Start dates of the standard and long-history tables.
STANDARD_CUTOFF = date(2023, 1, 1)
LONG_CUTOFF = date(2022, 7, 1)

COLUMNS = (
    "deposit_id",
    "user_id",
    "product",
    "product_id",
    "deposit_ts",
    "deposit_date",
    "complete_ts",
    "payment_method",
    "deposit_amount",
    "payment_status",
    "processor",
    "amount_authorized",
    "amount_submitted",
    "currency",
    "instrument_type",
    "network",
    "card_type",
    "issuing_bank",
    "transaction_status",
    "response_code",
    "response_text",
    "response_type",
    "issuing_country",
    "network_token",
    "healthcare",
    "card_bin",
    "debit",
    "rejection_reason",
    "requested_amount",
    "fee_fixed",
    "fee_variable",
    "fees_total",
    "kyc_state",
)


def enrich_payments(
    deposits: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
    since: date = STANDARD_CUTOFF,
    processors: Sequence[Processor] = PROCESSORS,
) -> DataFrame:
    """Build the card-decline table's rows for deposits made on or after ``since``."""
    card_deposits_df = card_deposits(
        deposits.filter(f"deposit_ts >= {literal(since)}"), transactions
    )
    return (
        with_fees(card_deposits_df, processors)
        .join(users.selectExpr("user_id", "state_code AS kyc_state"), "user_id", "left")
        .selectExpr("*", f"{NETWORK} AS network", "date(deposit_ts) AS deposit_date")
        .selectExpr(*COLUMNS)
    )


def card_declines_table(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    since: date = STANDARD_CUTOFF,
    table: str = "card_declines",
) -> DataFrame:
    """Rebuild ``table`` from the card deposits made on or after ``since``, and return the saved table."""
    inputs = Inputs(spark, source).checked(*SOURCES)
    return (warehouse or Warehouse.trial(spark)).save(
        table, enrich_payments(*map(inputs.table, SOURCES), since)
    )


def card_declines_both_cutoffs(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[date] = (STANDARD_CUTOFF, LONG_CUTOFF),
) -> DataFrame:
    """Publish one card-decline table per cut-off, and return their deposit and fee totals per month and processor.

    The sources are joined once, for the earliest cut-off; tables for later cut-offs are filtered from that result.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    earliest_cutoff, *later_cutoffs = sorted(set(cutoffs))
    base_df = card_declines_table(
        spark, source, warehouse, earliest_cutoff, _cutoff_table_name(earliest_cutoff)
    )
    dfs_by_cutoff = {earliest_cutoff: base_df}
    for cutoff in later_cutoffs:
        dfs_by_cutoff[cutoff] = warehouse.save(
            _cutoff_table_name(cutoff),
            base_df.filter(f"deposit_date >= {literal(cutoff)}"),
        )

    labelled_dfs = [
        df.selectExpr("*", f"{literal(cutoff)} AS cutoff")
        for cutoff, df in dfs_by_cutoff.items()
    ]
    fee_totals = {
        name: total(f"CAST({name} AS {UNROUNDED_DECIMAL_TYPE})")
        for name in ("fee_fixed", "fee_variable", "fees_total")
    }
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy(
            "cutoff",
            *to_aliased_columns({"deposit_month": first_day("deposit_date", "month")}),
            "processor",
        )
        .agg(
            *to_aliased_columns(
                {"row_count": "count(*)", **totals("deposit_amount"), **fee_totals}
            )
        )
    )


def _cutoff_table_name(cutoff: date) -> str:
    return f"card_declines_from_{cutoff:%Y%m%d}"
