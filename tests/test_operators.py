"""Compare the generic operators with brute-force results on random rows with key skew, duplicates, ties and nulls.

Tests run with ``rows_per_part`` large enough that no key counts as skewed, and small enough to split the hot key.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tallybook.operators import joins, skew
from tallybook.operators.compare import (
    TotalsMismatchError,
    reconcile,
    validate_totals_match,
)
from tallybook.operators.encounters import Encounters
from tallybook.operators.graph import connected_components
from tallybook.operators.intervals import (
    flatten_intervals,
    count_covering_intervals,
    point_in_time_join,
    weighted_point_in_time_join,
)
from tallybook.operators.joins import anti_join, semi_join
from tallybook.operators.timeline import (
    merge_spans,
    forward_asof_join,
    sum_forward_window,
)
from tests.builders import make_df
from tests.support import assert_same_rows, collect_rows

EVENTS_SCHEMA = {"id": "int", "key": "bigint", "at": "timestamp_ntz"}
PERIODS_SCHEMA = {
    "key": "bigint",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "label": "string",
}
DST_START_DATE = datetime(2025, 3, 9)

parametrize_plain_and_split = pytest.mark.parametrize(
    "rows_per_part", [100_000, 7], ids=["plain", "split"]
)


def timestamp_at_minute(minute: int) -> datetime:
    return DST_START_DATE + timedelta(minutes=minute)


def generate_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([1] * 12 + [None] * 3 + list(range(2, 20)))


def generate_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, generate_skewed_key(rng), timestamp_at_minute(5 * rng.randrange(100)))
        for n in range(count)
    ]


def generate_periods(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    starts = [5 * rng.randrange(-10, 100) for _ in range(count)]
    durations = [-5, 0, 5, 20, 60, 100_000]
    periods = [
        (
            generate_skewed_key(rng),
            timestamp_at_minute(start),
            timestamp_at_minute(start + rng.choice(durations)),
            rng.choice(["a", "b", None]),
        )
        for start in starts
    ]
    return [*periods, *periods[:10], (1, timestamp_at_minute(0), None, "a")]


def find_covering_periods(
    periods: list[tuple], key: int | None, ts: datetime
) -> list[tuple]:
    return [
        period
        for period in periods
        if key is not None
        and period[0] == key
        and period[2]
        and period[1] <= ts < period[2]
    ]


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_semi_and_anti_joins_follow_sql_semantics_for_duplicates_and_null_keys(spark):
    df = make_df(spark, {"key": "int"}, [(1,), (1,), (2,), (None,)])
    keys_df = make_df(spark, {"key": "int"}, [(1,), (1,), (None,)])
    assert_same_rows(semi_join(df, keys_df, ["key"]), [(1,), (1,)])
    assert_same_rows(anti_join(df, keys_df, ["key"]), [(2,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(spark, EVENTS_SCHEMA, generate_events(1, 200))
    right_df = make_df(
        spark,
        {"key": "bigint", "name": "string"},
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    assert_same_rows(
        skew.salted_join(left_df, right_df, ["key"], ["id"], how, rows_per_part=7),
        left_df.join(right_df, "key", how),
    )


def test_skewed_keys_over_limit_fall_back_to_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 2)
    df = make_df(spark, EVENTS_SCHEMA, generate_events(2, 200))
    counts = df.groupBy("key").count()
    assert (
        skew.find_skewed_keys(counts.selectExpr("key", "count / 3 AS _load")).count()
        == 2
    )
    assert_same_rows(
        skew.salted_join(df, counts, ["key"], ["id"], rows_per_part=3),
        df.join(counts, "key"),
    )


@parametrize_plain_and_split
def test_interval_joins(spark, rows_per_part):
    events = generate_events(3, 200) * 2
    periods = generate_periods(4, 100)
    join_args = (
        make_df(spark, EVENTS_SCHEMA, events),
        make_df(spark, PERIODS_SCHEMA, periods),
        ["key"],
        "at",
        rows_per_part,
    )
    event_matches = [
        (event, find_covering_periods(periods, *event[1:])) for event in events
    ]

    expected = [
        (*event, *period[1:])
        for event, matches in event_matches
        for period in matches or [(None,) * 4]
    ]
    assert_same_rows(point_in_time_join(*join_args), expected)
    assert_same_rows(
        count_covering_intervals(*join_args),
        [(*event, len(matches)) for event, matches in event_matches],
    )

    weights = Counter()
    for *event, label, depth in collect_rows(weighted_point_in_time_join(*join_args)):
        weights[*event, label] += depth or 1
    assert weights == Counter((*row[:3], row[-1]) for row in expected)


@pytest.mark.parametrize(
    "tick",
    ["id * 10800", "0L", "id % 3"],
    ids=["burst", "one instant", "three instants"],
)
def test_skewed_key_slices_stay_near_target_size_for_any_time_distribution(spark, tick):
    burst_df = spark.range(1_000_000).selectExpr("id", "1 AS key", f"{tick} AS at")
    df = burst_df.union(spark.sql("VALUES (-1L, 1, -100000000000000L), (-2L, 2, 5L)"))
    sliced_df = skew.compute_time_slices(df, ["key"], "at", "count(*) / 20000").assign(
        df, "at", "hash(id)"
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().selectExpr("max(count)").first()[0]
        <= 40_000
    )


@parametrize_plain_and_split
def test_rows_with_tied_timestamps_match_all_covering_periods_and_simultaneous_events(
    spark, rows_per_part
):
    events = make_df(
        spark, EVENTS_SCHEMA, [(n, 1, timestamp_at_minute(10)) for n in range(100)]
    )
    spans = [(0, 10, "over"), (10, 11, "begins"), (5, 20, "lasts"), (11, 20, "later")]
    periods = make_df(
        spark,
        PERIODS_SCHEMA,
        [
            (1, timestamp_at_minute(start), timestamp_at_minute(end), label)
            for start, end, label in spans
        ],
    )
    joined_df = point_in_time_join(events, periods, ["key"], "at", rows_per_part)
    assert_same_rows(
        joined_df.groupBy("label").count(), [("begins", 100), ("lasts", 100)]
    )
    sums = sum_forward_window(
        events,
        events,
        "key",
        "at",
        "at",
        timedelta(microseconds=1),
        {"n": "1"},
        rows_per_part,
    )
    assert_same_rows(sums.groupBy("n").count(), [(100, 100)])


def test_prefilter_keeps_all_matches_when_bitset_is_undersized(spark, monkeypatch):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 50)
    assert_same_rows(joins.prefilter_by_keys(df, keys_df, "id", "id % 7"), keys_df)
    monkeypatch.setattr(joins, "BIT_SET_ROWS", 1)
    assert_same_rows(
        joins.prefilter_by_keys(df, keys_df, "id").intersect(keys_df), keys_df
    )


@pytest.mark.parametrize(
    ("kind", "wanted", "left_out"),
    [
        ("bigint", [-(2**63), -5, 0, 3, 2**63 - 1], 2**62),
        ("string", ["t", "t'1", "t-2", "t-20", "té"], "tm"),
    ],
)
def test_key_range_filter_covers_all_keys_and_excludes_widest_gaps(
    spark, monkeypatch, kind, wanted, left_out
):
    monkeypatch.setattr(joins, "MAX_RANGES", 3)
    keys = [(key,) for key in wanted]
    range_filter = joins.build_key_range_filter(
        make_df(spark, {"key": kind}, [*keys, (None,)]), "key"
    )
    assert_same_rows(
        make_df(spark, {"key": kind}, [*keys, (left_out,)]).filter(range_filter), keys
    )


def test_weighted_join_does_not_fan_out_on_overlapping_periods(spark):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [(n, 1, timestamp_at_minute(1000 + n)) for n in range(500)],
    )
    periods = make_df(
        spark,
        PERIODS_SCHEMA,
        [
            (1, timestamp_at_minute(n), timestamp_at_minute(10_000), "a")
            for n in range(500)
        ],
    )
    assert_same_rows(
        weighted_point_in_time_join(events, periods, ["key"], "at").select("depth"),
        [(500,)] * 500,
    )


@parametrize_plain_and_split
def test_flatten_intervals(spark, rows_per_part):
    periods = generate_periods(5, 100)
    spans_by_key = defaultdict(list)
    for key, start, end, _ in periods:
        if end and start < end:
            spans_by_key[key].append((start, end))

    expected = []
    for key, spans in spans_by_key.items():
        starts, ends = zip(*spans)
        boundaries = sorted({*starts, *ends})
        for start, end in zip(boundaries, boundaries[1:]):
            depth = sum(
                span_start <= start < span_end for span_start, span_end in spans
            )
            expected.append(
                (key, start, end, depth, starts.count(start), ends.count(end))
            )
    assert_same_rows(
        flatten_intervals(
            make_df(spark, PERIODS_SCHEMA, periods), ["key"], rows_per_part
        ),
        expected,
    )


@parametrize_plain_and_split
def test_sum_forward_window(spark, rows_per_part):
    probes = generate_events(6, 80)
    events = generate_events(7, 200) * 2
    window = timedelta(minutes=30)

    def build_expected_row(probe_id: int, key: int | None, probe_ts: datetime) -> tuple:
        ids = [
            n
            for n, event_key, ts in events
            if key is not None
            and event_key == key
            and probe_ts <= ts < probe_ts + window
        ]
        return probe_id, key, probe_ts, len(ids), sum(ids)

    input_dfs = make_df(spark, EVENTS_SCHEMA, probes), make_df(
        spark, EVENTS_SCHEMA, events
    )
    actual = sum_forward_window(
        *input_dfs,
        "key",
        "at",
        "at",
        window,
        {"events": "1", "ids": "id"},
        rows_per_part,
    )
    assert_same_rows(actual, [build_expected_row(*probe) for probe in probes])


def test_forward_asof_join(spark):
    probes = generate_events(8, 150)
    events = generate_events(9, 150)
    tolerance = timedelta(minutes=20)

    def build_expected_row(probe_id: int, key: int | None, probe_ts: datetime) -> tuple:
        same_key_events = [
            (ts, n)
            for n, event_key, ts in events
            if key is not None and event_key == key
        ]
        candidates = [
            (ts, n)
            for ts, n in same_key_events
            if probe_ts < ts <= probe_ts + tolerance
        ]
        return probe_id, min(candidates)[1] if candidates else None

    actual = forward_asof_join(
        make_df(spark, EVENTS_SCHEMA, probes),
        make_df(spark, EVENTS_SCHEMA, events),
        "key",
        "at",
        tolerance,
        ["id"],
    )
    assert_same_rows(
        actual.selectExpr("id", "next.id AS next_id"),
        [build_expected_row(*probe) for probe in probes],
    )


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    schema = {
        "key": "int",
        "first": "timestamp_ntz",
        "last": "timestamp_ntz",
        "n": "int",
    }
    spans = [
        (1, 0, 100),
        (1, 40, 45),
        (1, 130, 130),
        (1, 161, 161),
        (1, 161, 161),
        (None, 0, 0),
        (None, 30, 30),
    ]
    df = make_df(
        spark,
        schema,
        [
            (key, timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for key, start, end in spans
        ],
    )
    assert_same_rows(
        merge_spans(df, ["key"], "first", "last", timedelta(minutes=30), ["n"]),
        [
            (1, timestamp_at_minute(0), timestamp_at_minute(130), 3),
            (1, timestamp_at_minute(161), timestamp_at_minute(161), 2),
            (None, timestamp_at_minute(0), timestamp_at_minute(30), 2),
        ],
    )


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = random.Random(10).sample(range(10_000, 20_000), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, 2001 + n) for n in range(50)],
        (-1, -2),
        (-2, -1),
        (5000, 5001),
    ]
    nodes_by_component = defaultdict(set)
    edges_with_self_loop = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [*edges, (7000, 7000)]
    )
    for node, component in connected_components(edges_with_self_loop).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


@parametrize_plain_and_split
@pytest.mark.parametrize("actors", [120, 20], ids=["passers-by", "regulars"])
def test_encounters(spark, rows_per_part, actors):
    rng = random.Random(11)
    tolerance = timedelta(seconds=60)

    def generate_event() -> tuple:
        actor = rng.choice([0] * 20 + list(range(1, actors)))
        place = rng.choice([1] * 6 + list(range(2, 12)))
        offset = timedelta(
            seconds=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
        )
        return actor, place, DST_START_DATE + offset

    events = [generate_event() for _ in range(260)] * 2
    events += [
        (actor + id_offset, *rest)
        for actor, *rest in events
        if actor % 5 == 0
        for id_offset in (1000, 2000)
    ]
    events += [
        (3000, 99, timestamp_at_minute(minute)) for minute in range(0, 12, 2)
    ] + [(3001, 99, timestamp_at_minute(n)) for n in (-1, 4, 11)]
    expected_edges = {
        (a, b)
        for a, place_a, ts_a in events
        for b, place_b, ts_b in events
        if a != b and place_a == place_b and abs(ts_a - ts_b) <= tolerance
    }
    schema = {"actor": "bigint", "place": "bigint", "moment": "timestamp_ntz"}
    encounters = Encounters(make_df(spark, schema, events), tolerance, rows_per_part)

    assert_same_rows(
        encounters.partner_counts(), Counter(a for a, _ in expected_edges).items()
    )
    assert find_connected_components(
        collect_rows(encounters.spanning_edges())
    ) == find_connected_components(list(expected_edges))


def test_partner_counts_avoid_pair_explosion_for_single_burst(spark):
    num_actors = 200_000
    burst_df = spark.range(num_actors).selectExpr(
        "id AS actor", "1L AS place", "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS moment"
    )
    counts = Encounters(burst_df, timedelta(seconds=60)).partner_counts()
    assert_same_rows(counts.groupBy("partners").count(), [(num_actors - 1, num_actors)])


def test_partner_counts_avoid_pair_explosion_for_repeated_or_synchronized_bets(spark):
    num_actors = 100_000
    start = "TIMESTAMP_NTZ '2025-01-01 12:00:30'"
    repeated_bets = spark.range(2 * num_actors).selectExpr(
        f"id % {num_actors} AS actor",
        "1L AS place",
        f"timestampadd(MICROSECOND, id * 300, {start}) AS moment",
    )
    synchronized_bets = spark.range(2 * num_actors).selectExpr(
        f"{num_actors} + id div 2", "2 + id % 2", start
    )
    counts = Encounters(
        repeated_bets.union(synchronized_bets), timedelta(seconds=60)
    ).partner_counts()
    assert_same_rows(
        counts.groupBy("partners").count(), [(num_actors - 1, 2 * num_actors)]
    )


def test_partner_counts_avoid_pair_explosion_for_multiple_bursts_with_jitter_and_isolated_bets(
    spark,
):
    num_actors = 100_000
    start = "TIMESTAMP_NTZ '2025-01-01 12:00:30'"
    place_expr = "explode(array(-1, -2 - id % 2, -4 - id % 5, id)) AS place"
    bets = (
        spark.range(num_actors)
        .selectExpr("id AS actor", place_expr)
        .filter("place <> -1 OR actor % 10 < 5")
    )
    ts_expr = f"timestampadd(MICROSECOND, pmod(xxhash64(actor, place), 50000000), {start}) AS moment"
    counts = Encounters(
        bets.selectExpr("*", ts_expr), timedelta(seconds=60)
    ).partner_counts()

    def count_matching_buckets(bucket: int) -> int:
        return sum(
            max(bucket, other) < 5 or bucket % 2 == other % 2 or bucket % 5 == other % 5
            for other in range(10)
        )

    expected = [
        (
            bucket,
            count_matching_buckets(bucket) * num_actors // 10 - 1,
            num_actors // 10,
        )
        for bucket in range(10)
    ]
    assert_same_rows(counts.groupBy(counts.actor % 10, "partners").count(), expected)


def test_reconcile_distinguishes_null_from_zero_and_compares_row_counts(spark):
    schema = {"key": "string", "amount": "int"}
    old_df = make_df(
        spark,
        schema,
        [("same", 1), (None, None), ("zero", None), ("split", 2), ("gone", 1)],
    )
    new_df = make_df(
        spark,
        schema,
        [("same", 1), (None, None), ("zero", 0), ("split", 1), ("split", 1), ("", 1)],
    )
    assert_same_rows(
        reconcile(old_df, new_df, ["key"], ["amount"]).select(
            "key", "verdict", "differences"
        ),
        [
            ("same", "match", ""),
            (None, "match", ""),
            ("zero", "differs", "amount"),
            ("split", "differs", "rows"),
            ("gone", "old_only", "rows,amount"),
            ("", "new_only", "rows,amount"),
        ],
    )


def test_checksum_validation_detects_single_changed_string(spark):
    schema = {"name": "string", "amount": "int"}
    source_df = make_df(spark, schema, [("a", 1), ("b", 2)])
    validate_totals_match(
        source_df, make_df(spark, schema, [("b", 2), ("a", 1)]), ["amount"]
    )
    with pytest.raises(TotalsMismatchError, match="in checksum"):
        validate_totals_match(
            source_df, make_df(spark, schema, [("a ", 1), ("b", 2)]), ["amount"]
        )
