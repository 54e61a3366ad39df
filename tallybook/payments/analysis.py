"""Card deposit analysis: decline rates by issuer, subsequent customer activity and ledger-to-gateway reconciliation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions.classify import rules
from tallybook.functions.clock import elapsed, first_day
from tallybook.functions.expressions import is_true, literal, to_aliased_columns
from tallybook.functions.measures import safe_divide, sum_or_zero
from tallybook.operators.skew import salted_join
from tallybook.operators.timeline import forward_asof_join, sum_forward_window
from tallybook.payments.cards import (
    IS_CARD_PAYMENT,
    IS_CHARGED,
    IS_COMPLETED,
    NETWORK,
    card_attempts,
    deduplicate_deposits,
)
from tallybook.payments.declines import STANDARD_CUTOFF
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs

RETRY_WINDOW = timedelta(minutes=60)
BETTING_WINDOW = timedelta(hours=24)


def _load_card_attempts(inputs: Inputs, *columns: str) -> DataFrame:
    return card_attempts(
        inputs.table("deposits"), inputs.table("gateway_transactions"), *columns
    )


def decline_rates_by_issuer(
    spark: SparkSession, source: str, since: date = STANDARD_CUTOFF
) -> DataFrame:
    """Return the decline rate and most frequent decline response code per issuing bank and card network."""
    group_keys = {"network": NETWORK, "code": "if(is_declined, response_code, NULL)"}
    decline_count = "sum(if(is_declined, deposits, 0))"
    aggregates = {
        "attempts": "sum(deposits)",
        "declines": decline_count,
        "decline_rate": safe_divide(decline_count, "sum(deposits)"),
        "declined_amount": sum_or_zero("amount", "is_declined"),
        "top_response_code": "min(if(code IS NULL, NULL, struct(-deposits, code))).code",
    }
    return (
        _load_card_attempts(Inputs(spark, source), "deposit_ts", "deposit_amount")
        .filter(f"deposit_ts >= {literal(since)}")
        .groupBy("issuing_bank", "is_declined", *to_aliased_columns(group_keys))
        .agg(
            *to_aliased_columns(
                {"deposits": "count(*)", "amount": "sum(deposit_amount)"}
            )
        )
        .groupBy("issuing_bank", "network")
        .agg(*to_aliased_columns(aggregates))
    )


def decline_retry_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Match each declined card deposit to the customer's next completed deposit, by any method, within an hour."""
    inputs = Inputs(spark, source)
    declined_df = _load_card_attempts(inputs, "user_id", "deposit_ts").filter(
        "is_declined"
    )
    completed_df = inputs.table("deposits").filter(IS_COMPLETED)
    return forward_asof_join(
        declined_df.selectExpr("deposit_id", "response_code", "user_id", "deposit_ts"),
        deduplicate_deposits(
            completed_df, "user_id", "deposit_ts", "payment_method", "deposit_amount"
        ),
        key="user_id",
        at="deposit_ts",
        tolerance=RETRY_WINDOW,
        columns=["deposit_id", "payment_method", "deposit_amount"],
    ).selectExpr(
        "deposit_id",
        "response_code",
        "next.deposit_id AS recovery_deposit_id",
        "next.payment_method AS recovery_method",
        "next.deposit_amount AS recovery_amount",
        f"{elapsed('deposit_ts', 'next.deposit_ts', timedelta(seconds=1))} AS seconds_to_recovery",
    )


def betting_after_deposit(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate online stakes in the 24 hours after each card deposit attempt, by month and decline status."""
    inputs = Inputs(spark, source)
    attempts_df = _load_card_attempts(inputs, "user_id", "deposit_ts").filter(
        "user_id IS NOT NULL"
    )
    attempt_stakes_df = sum_forward_window(
        materialise(
            attempts_df.selectExpr("deposit_id", "user_id", "deposit_ts", "is_declined")
        ),
        inputs.table(ONLINE.table),
        key="user_id",
        probe_at="deposit_ts",
        event_at="placed_ts",
        span=BETTING_WINDOW,
        amounts={"legs": "1", "stake": "gross_stake"},
    )
    aggregates = {
        "attempts": "count(*)",
        "followed_by_bet": "count_if(legs > 0)",
        "following_handle": sum_or_zero("stake"),
    }
    group_keys = {
        "deposit_month": first_day("deposit_ts", "month"),
        "is_declined": "is_declined",
    }
    return attempt_stakes_df.groupBy(*to_aliased_columns(group_keys)).agg(
        *to_aliased_columns(aggregates)
    )


def deposit_gateway_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Return every discrepancy between the deposit ledger and the card gateway, labelled with its ``issue`` type."""
    inputs = Inputs(spark, source)
    join_key = "processor_transaction_id"
    card_deposits_df = inputs.table("deposits").filter(IS_CARD_PAYMENT)
    deduplicated_df = deduplicate_deposits(
        card_deposits_df, join_key, "deposit_amount", "payment_status"
    )
    transaction_refs_df = card_deposits_df.groupBy(join_key).agg(
        *to_aliased_columns({"is_shared": "min(deposit_id) <> max(deposit_id)"})
    )
    transactions_df = (
        inputs.table("gateway_transactions")
        .selectExpr("*", f"transaction_id AS {join_key}")
        .join(transaction_refs_df, join_key, "left")
    )

    issue_rules = {
        "transaction_id IS NULL": "no_transaction",
        "is_shared": "shared_transaction",
        "deposit_amount IS DISTINCT FROM requested_amount": "amount_differs",
        f"{is_true(IS_COMPLETED)} <> {is_true(IS_CHARGED)}": "status_differs",
    }
    deposit_issues_df = (
        salted_join(
            deduplicated_df,
            transactions_df,
            [join_key],
            spread_by=["deposit_id"],
            how="left",
            census=card_deposits_df,
        )
        .selectExpr(
            "deposit_id",
            "transaction_id",
            f"{rules(issue_rules)} AS issue",
            "deposit_amount",
            "requested_amount",
        )
        .filter("issue IS NOT NULL")
    )
    unmatched_transactions_df = transactions_df.filter("is_shared IS NULL").selectExpr(
        "transaction_id", "'no_deposit' AS issue", "requested_amount"
    )
    return deposit_issues_df.unionByName(
        unmatched_transactions_df, allowMissingColumns=True
    )
