"""Streaming queries over deposits."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.clock import first_day
from tallybook.functions.expressions import Sql, any_of, literal
from tallybook.functions.measures import safe_divide
from tallybook.operators.joins import (
    anti_join,
    semi_join,
    build_key_range_filter,
    prefilter_by_keys,
)
from tallybook.operators.merge import resume_rewrite, rewrite
from tallybook.operators.skew import salted_join
from tallybook.operators.timeline import merge_spans
from tallybook.payments.cards import (
    IS_CARD_PAYMENT,
    HAS_FAILED,
    IS_COMPLETED,
    card_charges,
    with_fees,
)
from tallybook.payments.declines import STANDARD_CUTOFF
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import TEXT, TIME
from tallybook.sources.warehouse import Table
from tallybook.streaming.batches import (
    BATCH,
    update_balances,
    compact_batches,
    held,
    write_batch,
)
from tallybook.streaming.endpoints import Feed, write_foreach_batch

FEES = {
    "deposit_id": "bigint",
    "deposit_date": "date",
    "processor": TEXT,
    **dict.fromkeys(["fee_fixed", "fee_variable", "fees_total"], "double"),
    "kyc_state": TEXT,
}

WINDOW = {"window_start": TIME, "merchant_account_id": TEXT}
WINDOW_COUNTS = {"attempts": "bigint", "declines": "bigint"}

BURST_GAP = timedelta(minutes=30)
BURST_COUNTS = {
    "attempts": "bigint",
    "failures": "bigint",
    "completed_amount": "decimal(28,2)",
}
BURSTS = {
    "user_id": "bigint",
    "first_ts": TIME,
    "last_ts": TIME,
    **BURST_COUNTS,
    "first_day": "date",
    **BATCH,
    "period": "date",
}


def _deduplicate_deposit_stream(feed: Feed, predicate: Sql) -> DataFrame:
    """Filter the deposit stream and deduplicate it by ID, keeping the first arrival. The state store holds only IDs."""
    return feed.table("deposits").filter(predicate).dropDuplicates(["deposit_id"])


def start_card_fees(
    feed: Feed, target: Table, since: date = STANDARD_CUTOFF
) -> StreamingQuery:
    """Start a query that appends deduplicated card deposits with their processor, fees and customer KYC state."""
    fees = target.warehouse.table(target.name, "batch_id", ["deposit_date"]).create(
        {**FEES, **BATCH}
    )
    card_deposits = _deduplicate_deposit_stream(
        feed, f"{IS_CARD_PAYMENT} AND deposit_ts >= {literal(since)}"
    )
    return write_foreach_batch(
        fees, card_deposits, partial(append_fees, lookups=feed.static), feed.every
    )


def append_fees(
    fees: Table, deposits: DataFrame, batch_id: int, lookups: Inputs
) -> None:
    """Enrich and write a micro-batch of new card deposits. A salted join handles skew from pooled accounts."""
    compact_batches(fees, batch_id)
    with held(fees, deposits) as batch_df:
        users = _prefilter_for_batch(
            lookups.table("verified_users"), batch_df, "user_id"
        )
        kyc_states = users.selectExpr("user_id", "state_code AS kyc_state")
        charged = with_fees(
            with_charges(batch_df, lookups.table("gateway_transactions"))
        )
        enriched = salted_join(
            charged, kyc_states, ["user_id"], ["deposit_id"], "left", census=batch_df
        )
        write_batch(
            fees,
            enriched.selectExpr("*", "date(deposit_ts) AS deposit_date").selectExpr(
                *FEES
            ),
            batch_id,
        )


def with_charges(batch_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inner join staged deposits to their gateway card transactions.

    The join is salted to handle skewed transaction IDs.
    """
    keyed = batch_df.withColumnRenamed(
        "processor_transaction_id", "transaction_id"
    ).dropna(subset="transaction_id")
    charges = card_charges(_prefilter_for_batch(transactions, keyed, "transaction_id"))
    return salted_join(keyed, charges, ["transaction_id"], ["deposit_id"])


def _prefilter_for_batch(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a lookup table by the batch's join keys. Enables data skipping if the table is sorted by ``key``."""
    return prefilter_by_keys(
        table.filter(build_key_range_filter(batch_df, key)), batch_df, key
    )


def start_decline_rates(feed: Feed, target: Table) -> StreamingQuery:
    """Start a query that tracks card decline rates per merchant account over 24-hour windows sliding every 6 hours."""
    attempts = _deduplicate_deposit_stream(feed, IS_CARD_PAYMENT).select(
        "deposit_id", "deposit_ts", "processor_transaction_id"
    )
    return write_foreach_batch(
        target, attempts, partial(update_decline_rates, lookups=feed.static), feed.every
    )


def update_decline_rates(
    rates: Table, deposits: DataFrame, batch_id: int, lookups: Inputs
) -> None:
    """Update the sliding-window decline rates with a micro-batch of new card deposits."""
    balances = rates.warehouse.table(f"{rates.name}_balances", "batch_id").create(
        {**WINDOW, **WINDOW_COUNTS, **BATCH}
    )
    with held(rates, deposits) as batch_df:
        charged = with_charges(batch_df, lookups.table("gateway_transactions"))
        deltas = charged.withColumn(
            "window", F.window("deposit_ts", "24 hours", "6 hours")
        ).selectExpr(
            "window.start AS window_start",
            "merchant_account_id",
            "1 AS attempts",
            "int(is_declined) AS declines",
        )
        window_counts = update_balances(balances, deltas, list(WINDOW), batch_id)
    rates.replace(
        window_counts.selectExpr(
            "*", f"{safe_divide('declines', 'attempts')} AS decline_rate"
        )
    )


def start_deposit_bursts(
    feed: Feed, target: Table, period: str = "day"
) -> StreamingQuery:
    """Start a query that sessionizes each customer's deposit attempts into bursts with gaps of at most 30 minutes.

    The table is partitioned by the ``period`` in which a burst ends. Use 'month' when each batch spans years.
    """
    bursts = target.warehouse.table(target.name, "period", ["user_id"]).create(BURSTS)
    attempts = _deduplicate_deposit_stream(feed, "user_id IS NOT NULL").selectExpr(
        "user_id",
        "deposit_ts AS first_ts",
        "deposit_ts AS last_ts",
        "1 AS attempts",
        f"if({HAS_FAILED}, 1, 0) AS failures",
        f"if({IS_COMPLETED}, coalesce(deposit_amount, 0), 0) AS completed_amount",
    )
    return write_foreach_batch(
        bursts, attempts, partial(extend_bursts, period=period), feed.every
    )


def extend_bursts(
    bursts: Table, attempts: DataFrame, batch_id: int, period: str = "month"
) -> None:
    """Merge a micro-batch of single-attempt bursts into ``bursts``. A late attempt may merge two existing bursts.

    Partitions that end before the batch's time range are pruned. Only customers in the batch are sorted and merged,
    and only partitions where their bursts may change are rewritten. Merged rows are tagged with the batch ID so that
    a retried batch is detected and skipped.
    """
    resume_rewrite(bursts)
    with held(bursts, attempts) as batch_df:
        period_expr = first_day("last_ts", period)
        time_ranges = (
            batch_df.groupBy(F.expr(period_expr))
            .agg(F.min("first_ts"), F.max("last_ts"))
            .collect()
        )
        within_gap = any_of(
            _overlaps(start - BURST_GAP, end + BURST_GAP, period)
            for _, start, end in time_ranges
        )
        candidates = prefilter_by_keys(
            bursts.read().filter(within_gap), batch_df, "user_id"
        )
        last_batch_by_period = dict(
            candidates.groupBy("period").agg(F.max("batch_id")).collect()
        )

        if time_ranges and batch_id not in last_batch_by_period.values():
            existing = bursts.read(
                {*last_batch_by_period, *[row[0] for row in time_ranges]}
            )
            spans = (
                semi_join(existing, batch_df, ["user_id"])
                .selectExpr(*batch_df.columns)
                .unionByName(batch_df)
            )
            merged = merge_spans(
                spans, ["user_id"], "first_ts", "last_ts", BURST_GAP, list(BURST_COUNTS)
            ).selectExpr(
                "*",
                "date(first_ts) AS first_day",
                f"{batch_id}L AS batch_id",
                f"{period_expr} AS period",
            )
            rewrite(
                bursts,
                merged.unionByName(anti_join(existing, batch_df, ["user_id"])),
                last_batch_by_period,
            )


def _overlaps(start: datetime, end: datetime, period: str) -> Sql:
    """Build a predicate for bursts that overlap the range from ``start`` to ``end``.

    The date filters are logically redundant, but unlike the timestamp filters they prune partitions and row groups.
    """
    date_filter = f"period >= {first_day(literal(start), period)} AND first_day <= {literal(end.date())}"
    return (
        f"{date_filter} AND last_ts >= {literal(start)} AND first_ts <= {literal(end)}"
    )
