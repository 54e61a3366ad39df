"""Streaming queries over bet legs."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tallybook.channels import ONLINE
from tallybook.functions import labels
from tallybook.functions.expressions import to_select_exprs, literal, to_aliased_columns
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE
from tallybook.functions.measures import leg_totals, risk_signal_columns
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.plans.enrich import feature_key, with_groupings, with_local_time_columns
from tallybook.plans.scope import CHANNEL_DAY
from tallybook.sources.warehouse import Table
from tallybook.streaming.corrections import correct_totals
from tallybook.streaming.endpoints import (
    Feed,
    write_append_stream,
    write_foreach_batch,
    write_complete_stream,
)


def start_refresh_scope(
    feed: Feed, target: Table, run: RunParams = CUTOVER_RUN
) -> StreamingQuery:
    """Start a query that tracks the last update per channel and settlement day, and whether ``run`` must refresh it."""
    channel_days = (
        feed.legs()
        .filter(HAS_DAY)
        .groupBy(*CHANNEL_DAY)
        .agg(
            *to_aliased_columns(
                {"row_count": "count(*)", "last_updated_ts": "max(updated_ts)"}
            )
        )
        .selectExpr(
            "*", f"last_updated_ts >= {literal(run.loaded_from)} AS needs_refresh"
        )
    )
    return write_complete_stream(target, channel_days, feed.every)


def start_daily_totals(feed: Feed, target: Table) -> StreamingQuery:
    """Start a query that aggregates online leg counts, stakes and revenue by reporting day, state and market group."""
    legs = with_local_time_columns(
        feed.legs([ONLINE]).filter(f"{IS_REPORTABLE} AND settled_ts IS NOT NULL")
    )
    group_keys = {
        "settled_day": "settled_on",
        "state_id": labels.origin()["state_id"],
        **labels.market_columns(),
    }
    grouped = with_groupings(legs, feed.static.table("market_groupings")).groupBy(
        *to_aliased_columns(group_keys)
    )
    return write_complete_stream(
        target, grouped.agg(*to_aliased_columns(leg_totals())), feed.every
    )


def start_leg_risk_match(feed: Feed, target: Table) -> StreamingQuery:
    """Start a stream-stream join of online legs and risk features that appends each matched leg with its margin."""
    leg_cols = ["bet_id", "leg_id", "placed_ts", "updated_ts", "gross_stake"]
    legs = feed.legs([ONLINE]).selectExpr(
        *leg_cols, f"{feature_key()['leg_id']} AS leg_key"
    )
    margins = (
        feed.table("risk_features")
        .filter(f"feed = {literal(ONLINE.risk_feed)}")
        .selectExpr(
            "bet_id",
            "placed_ts",
            "leg_id AS leg_key",
            *to_select_exprs(risk_signal_columns(), "margin"),
        )
    )
    matched_legs = legs.join(margins, ["bet_id", "leg_key", "placed_ts"])
    return write_append_stream(
        target, matched_legs.selectExpr(*leg_cols, "margin"), feed.every
    )


def start_corrected_totals(feed: Feed, target: Table) -> StreamingQuery:
    """Start a query that maintains daily online totals using only the latest version of each leg."""
    return write_foreach_batch(
        target, feed.table(ONLINE.table), correct_totals, feed.every
    )
