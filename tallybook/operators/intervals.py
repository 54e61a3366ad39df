"""Operators on half-open validity intervals ``[start_ts, end_ts)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallybook.functions.clock import to_local_micros
from tallybook.functions.expressions import Sql, to_aliased_columns
from tallybook.operators.joins import lookup, identity_key_mapping
from tallybook.operators.skew import ROWS_PER_PART, TimeSlices, compute_time_slices
from tallybook.operators.timeline import with_running_totals

IS_VALID_INTERVAL = "start_ts < end_ts"

# Approximate limit on the intervals compared with each row; longer histories are split into time slices.
SHORT_HISTORY_THRESHOLD = 64


def point_in_time_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    rows_per_part: int = ROWS_PER_PART,
    spread_by: Sql = "*",
) -> DataFrame:
    """Left-join each row to every interval that has the same key and contains its ``timestamp_col``.

    Keys with many rows or a long history are joined in time slices. This distributes their rows across tasks and
    compares each row only with nearby intervals. Rows that share a timestamp are salted by the ``spread_by`` columns.
    """
    intervals = intervals.filter(IS_VALID_INTERVAL)
    return _join(
        df,
        intervals,
        keys,
        timestamp_col,
        _plan_skew_slices(df, intervals, keys, timestamp_col, rows_per_part),
        spread_by,
    )


def weighted_point_in_time_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    rows_per_part: int = ROWS_PER_PART,
    spread_by: Sql = "*",
) -> DataFrame:
    """Like ``point_in_time_join``, but for aggregation: each joined row represents ``depth`` equivalent intervals.

    The intervals of skewed keys are flattened first, so the result stays close to the size of ``df`` however much they
    overlap. The interval bounds aren't returned.
    """
    intervals = intervals.filter(IS_VALID_INTERVAL)
    slices = _plan_skew_slices(df, intervals, keys, timestamp_col, rows_per_part)
    weighted_df = intervals.selectExpr("*", "1L AS depth")
    if slices is not None:
        flagged_df = slices.locate(weighted_df, {})
        group_cols = [
            name for name in intervals.columns if name not in ("start_ts", "end_ts")
        ]
        flattened_df = flatten_intervals(
            flagged_df.filter("_is_busy"), group_cols, rows_per_part
        ).filter("depth > 0")
        weighted_df = (
            flagged_df.filter("NOT _is_busy")
            .select(weighted_df.columns)
            .union(flattened_df.select(weighted_df.columns))
        )
    return _join(df, weighted_df, keys, timestamp_col, slices, spread_by).drop(
        "start_ts", "end_ts"
    )


def count_covering_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    rows_per_part: int = ROWS_PER_PART,
    spread_by: Sql = "*",
) -> DataFrame:
    """Add ``depth``, the number of the key's intervals that contain ``timestamp_col``, without duplicating rows."""
    slices = _plan_skew_slices(
        df, intervals.filter(IS_VALID_INTERVAL), keys, timestamp_col, rows_per_part
    )
    segments = (
        flatten_intervals(intervals, keys, rows_per_part)
        .filter("depth > 0")
        .drop("opened", "closed")
    )
    return (
        _join(df, segments, keys, timestamp_col, slices, spread_by)
        .drop("start_ts", "end_ts")
        .fillna({"depth": 0})
    )


def flatten_intervals(
    intervals: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Flatten each key's intervals into non-overlapping segments, from its earliest start to its latest end.

    ``depth`` is the number of intervals covering a segment (0 in a gap). ``opened`` counts the intervals that start
    at the segment's start, and ``closed`` counts those that end at its end.
    """
    intervals = intervals.filter(IS_VALID_INTERVAL)
    slices = compute_time_slices(
        intervals, keys, to_local_micros("start_ts"), f"2 * count(*) / {rows_per_part}"
    )
    endpoints = (
        intervals.selectExpr(
            *keys, "stack(2, start_ts, 1, 0, end_ts, 0, 1) AS (moment, opened, closed)"
        )
        .groupBy(*keys, "moment")
        .agg(*to_aliased_columns({"opened": "sum(opened)", "closed": "sum(closed)"}))
        .selectExpr(
            "*", f"{to_local_micros('moment')} AS _at", "opened - closed AS depth"
        )
    )
    segment_exprs = [
        "moment AS start_ts",
        "next.moment AS end_ts",
        "running_depth AS depth",
        "opened",
        "next.closed",
    ]
    running_totals = with_running_totals(
        endpoints, keys, ["depth"], slices, peek=["moment", "closed"]
    )
    return running_totals.filter("next IS NOT NULL").selectExpr(*keys, *segment_exprs)


def _plan_skew_slices(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    rows_per_part: int,
) -> TimeSlices | None:
    key_times = df.selectExpr(
        *keys, f"{timestamp_col} AS moment", "true AS is_row"
    ).union(intervals.selectExpr(*keys, "start_ts", "false"))
    row_count = "count_if(is_row)"
    interval_count = "count_if(NOT is_row)"
    load_expr = f"greatest({row_count} / {rows_per_part}, least({row_count}, {interval_count}) / {SHORT_HISTORY_THRESHOLD})"
    return compute_time_slices(key_times, keys, to_local_micros("moment"), load_expr)


def _join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    slices: TimeSlices | None,
    spread_by: Sql,
) -> DataFrame:
    if slices is not None:
        df = slices.assign(
            df.selectExpr("*", f"xxhash64({spread_by}) AS _salt"),
            to_local_micros(timestamp_col),
            "_salt",
        )
        df = df.drop("_salt", "_is_busy")
        slice_ranges = slices.locate(
            intervals,
            {"_from": to_local_micros("start_ts"), "_to": to_local_micros("end_ts")},
        )
        intervals = slice_ranges.selectExpr(
            *intervals.columns, "explode(sequence(bigint(_from), _to)) AS _slice"
        )
        keys = [*keys, "_slice"]
    return lookup(
        df,
        intervals,
        identity_key_mapping(keys),
        where=f"start_ts <= {timestamp_col} AND {timestamp_col} < end_ts",
    ).drop("_slice")
