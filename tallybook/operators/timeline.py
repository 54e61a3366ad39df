"""Per-key time-series operators that avoid range joins and sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallybook.functions.clock import MICROSECOND, slot, to_local_micros
from tallybook.functions.expressions import (
    Columns,
    Sql,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.operators.skew import ROWS_PER_PART, TimeSlices, compute_time_slices

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
    hot_key_slices: TimeSlices | None,
    peek: Sequence[str] = (),
    salt: Sql = "0",
) -> DataFrame:
    """Add ``running_<amount>``, the cumulative sum per key up to and including the time in ``_at``, and a ``next``
    struct with the ``peek`` columns of the key's next row.

    Keys in ``hot_key_slices`` are sorted per time slice. One carry-over row per slice supplies the totals of earlier
    slices and the first row of the next slice. ``salt`` distributes rows with the same ``_at``; it must be 0 for rows
    with amounts, so that they sort first and are included in the totals of all tied rows.
    """
    lookahead_struct = f"struct({', '.join(['_at', *peek])})"

    def build_window_exprs(partition_cols: Sequence[str]) -> dict[str, str]:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _at NULLS FIRST)"
        )
        running_totals = {
            f"running_{name}": f"coalesce(sum({name}) {over_clause}, 0)"
            for name in amounts
        }
        next_slice_row = (
            "NULL" if hot_key_slices is None else f"first(_beyond) {over_clause}"
        )
        return {
            **running_totals,
            "next": f"coalesce(lead({lookahead_struct}) {over_clause}, {next_slice_row})",
        }

    if hot_key_slices is None:
        return df.selectExpr("*", *to_select_exprs(build_window_exprs(keys)))

    sliced_df = hot_key_slices.assign(df, "_at", salt)
    slice_window = f"PARTITION BY {', '.join(keys)} ORDER BY _slice"
    preceding_totals = {
        name: f"sum({name}) OVER ({slice_window} {PRECEDING_ROWS_FRAME})"
        for name in amounts
    }
    carry_over_df = (
        sliced_df.filter("_is_busy")
        .groupBy(*keys, "_slice")
        .agg(
            *to_aliased_columns(
                {
                    "_opening": f"min({lookahead_struct})",
                    **{name: f"sum({name})" for name in amounts},
                }
            )
        )
        .selectExpr(
            *keys,
            "_slice",
            f"lead(_opening) OVER ({slice_window}) AS _beyond",
            *to_select_exprs(preceding_totals),
        )
    )
    return (
        sliced_df.drop("_is_busy")
        .unionByName(carry_over_df, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (_slice, _beyond)",
            *to_select_exprs(build_window_exprs([*keys, "_slice"])),
        )
        .filter("_at IS NOT NULL")
    )


def sum_forward_window(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_at: str,
    event_at: str,
    span: timedelta,
    amounts: Columns,
    rows_per_partition: int = ROWS_PER_PART,
) -> DataFrame:
    """For each probe row, sum ``amounts`` over the events with the same key in ``[probe_at, probe_at + span)``.

    Rows in ``probes`` must be distinct. Each sum is the difference of two running totals, so an event is read once
    regardless of how many windows contain it.
    """
    events = events.filter(f"{key} IS NOT NULL AND {event_at} IS NOT NULL")
    event_totals_df = events.groupBy(
        key, *to_aliased_columns({"_at": to_local_micros(event_at)})
    ).agg(
        *to_aliased_columns(
            {name: f"sum({amount})" for name, amount in amounts.items()}
        )
    )
    exclusive_start = f"{to_local_micros(probe_at)} - 1"
    boundaries_df = probes.selectExpr(
        "*",
        f"stack(2, -1, {exclusive_start}, 1, {exclusive_start} + {span // MICROSECOND}) AS (_sign, _at)",
    )
    key_times_df = events.selectExpr(key, f"{to_local_micros(event_at)} AS _at").union(
        boundaries_df.select(key, "_at")
    )
    hot_key_slices = compute_time_slices(
        key_times_df, [key], "_at", f"count(*) / {rows_per_partition}"
    )

    timeline_df = event_totals_df.unionByName(boundaries_df, allowMissingColumns=True)
    salt = f"if(_sign IS NULL, 0, xxhash64({', '.join(probes.columns)}))"
    return (
        with_running_totals(
            timeline_df, [key], list(amounts), hot_key_slices, salt=salt
        )
        .filter("_sign IS NOT NULL")
        .groupBy(*probes.columns)
        .agg(
            *to_aliased_columns(
                {name: f"sum(_sign * running_{name})" for name in amounts}
            )
        )
    )


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    tolerance: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with ``at`` and ``columns`` of the key's earliest event strictly after the probe and
    within ``tolerance``, or null if there is none. Ties are broken by ``columns`` in ascending order.

    Time is bucketed into slots of length ``tolerance``. Each event is replicated to its own slot and the previous one,
    so each window partition covers one key and slot. Null-key probes cannot match and are salted to avoid skew.
    """
    slot_expr = slot(at, tolerance)
    candidates_df = events.filter(f"{key} IS NOT NULL AND {at} IS NOT NULL").selectExpr(
        key,
        at,
        f"struct({at}, {', '.join(columns)}) AS _offer",
        f"stack(2, {slot_expr} - 1, {slot_expr}) AS _slot",
    )
    # Sort by time descending. Probes sort first on ties, so their frame contains only strictly later events.
    descending_window = f"PARTITION BY {key}, _slot ORDER BY {at} DESC, _offer IS NOT NULL ROWS UNBOUNDED PRECEDING"
    return (
        probes.selectExpr("*", f"if({key} IS NULL, xxhash64(*), {slot_expr}) AS _slot")
        .unionByName(candidates_df, allowMissingColumns=True)
        .selectExpr("*", f"min(_offer) OVER ({descending_window}) AS _later")
        .filter("_offer IS NULL")
        .selectExpr(
            *probes.columns,
            f"if(_later.{at} - {at} <= {literal(tolerance)}, _later, NULL) AS next",
        )
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    amounts: Sequence[str],
) -> DataFrame:
    """Merge each key's time intervals that are at most ``max_gap`` apart, summing their ``amounts``.

    Intervals that start in the same slot of length ``max_gap`` always merge, so they are pre-aggregated. The window
    then processes at most one row per slot, regardless of how many rows a key has.
    """
    aggregates = to_aliased_columns(
        {
            start_col: f"min({start_col})",
            end_col: f"max({end_col})",
            **{name: f"sum({name})" for name in amounts},
        }
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}"
    previous_max_end = f"max({end_col}) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    return (
        spans.groupBy(*keys, *to_aliased_columns({"_slot": slot(start_col, max_gap)}))
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"if({start_col} - {previous_max_end} <= {literal(max_gap)}, 0, 1) AS _opens",
        )
        .selectExpr("*", f"sum(_opens) OVER ({window_spec}) AS _span")
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )
