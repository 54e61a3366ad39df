"""Card deposit filters, processor and network classification, and fee calculation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.classify import coalesce, rules
from tallybook.functions.expressions import to_select_exprs, is_in, is_true, literal
from tallybook.functions.text import contains_any

# Predicates on the source-system codes used by the deposit ledger and the gateway.
IS_CARD_PAYMENT = "payment_method = 'card_gateway'"
IS_COMPLETED = "payment_status = 'completed'"
HAS_FAILED = "payment_status = 'failed'"
IS_CARD_CHARGE = is_in("instrument_type", ["credit_card", "apple_pay_card"])
IS_DECLINED = is_in("transaction_status", ["processor_declined", "gateway_rejected"])
IS_CHARGED = is_in("transaction_status", ["settled", "settling"])

# Maps a substring of card_type to its card network; the first match wins.
NETWORKS = {
    "expr": "american express",
    "master": "mastercard",
    "discov": "discover",
    "visa": "visa",
}
NETWORK = coalesce(
    rules(
        {
            contains_any("card_type", [substring]): name
            for substring, name in NETWORKS.items()
        }
    ),
    "card_type",
)


@dataclass(frozen=True)
class Processor:
    """A card processor with its fee schedule and merchant accounts, matched by exact ID or by substring."""

    name: str
    fixed_fee: Decimal | None = None
    rate: Decimal | None = None
    accounts: Sequence[str] = ()
    fragments: Sequence[str] = ()


# The last processor is the default for unmatched accounts.
PROCESSORS = (
    Processor(
        "Teak", Decimal("0.06"), Decimal("0.0015"), accounts=("book_tf", "skill_tf")
    ),
    Processor("Cedar", accounts=("book_bank",)),
    Processor(
        "Willow",
        Decimal("0.05"),
        Decimal("0.001"),
        accounts=("book_east",),
        fragments=("wp",),
    ),
    Processor("Alder", Decimal("0.01"), Decimal("0.0001")),
)


def deduplicate_deposits(deposits: DataFrame, *columns: str) -> DataFrame:
    """Select ``deposit_id`` and ``columns`` and deduplicate. Duplicate ledger rows are always exact copies."""
    return deposits.selectExpr("deposit_id", *columns).distinct()


def card_charges(transactions: DataFrame) -> DataFrame:
    """Filter gateway transactions to card charges and add an ``is_declined`` flag."""
    return transactions.filter(IS_CARD_CHARGE).selectExpr(
        "*", f"{is_true(IS_DECLINED)} AS is_declined"
    )


def card_deposits(deposits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join card deposits to their gateway transactions, including the ``is_declined`` flag."""
    return deposits.filter(IS_CARD_PAYMENT).join(
        card_charges(transactions), F.expr("processor_transaction_id = transaction_id")
    )


def card_attempts(
    deposits: DataFrame, transactions: DataFrame, *columns: str
) -> DataFrame:
    """Like ``card_deposits``, but with the ledger deduplicated and pruned to ``columns`` and those the join needs."""
    return card_deposits(
        deduplicate_deposits(
            deposits, "payment_method", "processor_transaction_id", *columns
        ),
        transactions,
    )


def with_fees(df: DataFrame, processors: Sequence[Processor] = PROCESSORS) -> DataFrame:
    """Add the ``processor`` and its fees: a fixed fee on every attempt and a variable fee on settled charges."""
    account_col = "merchant_account_id"
    exact_rules = {
        is_in(account_col, processor.accounts): processor.name
        for processor in processors
        if processor.accounts
    }
    substring_rules = {
        contains_any(account_col, processor.fragments): processor.name
        for processor in processors
        if processor.fragments
    }
    processor_expr = rules({**exact_rules, **substring_rules}, processors[-1].name)

    fixed_fee = rules(
        {
            f"processor = {literal(processor.name)}": processor.fixed_fee
            for processor in processors
        }
    )
    rate = rules(
        {
            f"processor = {literal(processor.name)}": processor.rate
            for processor in processors
        }
    )
    variable_fee = f"if(transaction_status = 'settled', {rate} * deposit_amount, NULL)"
    fees = {
        "fee_fixed": fixed_fee,
        "fee_variable": variable_fee,
        "fees_total": f"{fixed_fee} + {variable_fee}",
    }
    fees_as_doubles = {name: f"double({fee})" for name, fee in fees.items()}
    return df.selectExpr("*", f"{processor_expr} AS processor").selectExpr(
        "*", *to_select_exprs(fees_as_doubles)
    )
