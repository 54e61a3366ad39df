"""Tests for identifier mapping edge cases and the reports written by the cutover jobs."""

from __future__ import annotations

import json

import pytest

from tallybook.migration.lookup import (
    LookupStatus,
    identifier_lookup,
    mapping_log_by_file,
)
from tallybook.migration.mapping import TARGET_FIELDS, flatten_identifier_map
from tallybook.migration.parity import compare_mart_versions, parallel_run_reconcile
from tallybook.migration.transfer import migrate_table, plan_renames
from tallybook.sources.schemas import DAILY_MART, INPUT_SCHEMAS
from tests.builders import make_df, leg, mart_row
from tests.support import assert_same_rows


def target(*fields: str | None) -> dict:
    return dict(zip(TARGET_FIELDS, fields))


SHOP_MAPPING = {
    "orders": {
        "id": target("c", "s", "t", "key"),
        "note": target("c", "s", "u", ""),
        "é x": target("c", "s", "t", "e"),
    },
    "unmapped": {"id": target("c", None, "t", "key")},
    "empty": {},
}

# Synthetic mapping documents that are intentionally malformed.
MALFORMED = [
    '{"t": {"c": ',
    "",
    "null",
    "[]",
    '[{"t": {}}]',
    '{"t": 1}',
    '{"t": null}',
    '{"t": {"c": "x"}}',
]
MALFORMED += [
    '{"t": {"c": null}}',
    "{'t': {}}",
    '{"t": {}} trailing',
    '{"t": {}}, {"u": {}}',
    '{"t": {}, "u": [1]}',
]
MALFORMED += [
    f'{{"t": {{"c": {{"delta_table": {value}}}}}}}'
    for value in ('{"x": 1}', "[1]", "false", "7")
]
MALFORMED += ['{"t": "{}"}', '{"t": {}, "t": null}']

EXPECTED_TARGETS = {
    "shop.orders.id": ["c.s.t.key"],
    "shop.orders.é x": ["c.s.t.e"],
    "shop.orders": ["c.s.t", "c.s.u"],
    "shop.orders.": ["c.s.t", "c.s.u"],
    None: LookupStatus.MALFORMED,
    "": LookupStatus.MALFORMED,
    "shop": LookupStatus.MALFORMED,
    "shop.orders.id.": LookupStatus.MALFORMED,
    ".": LookupStatus.UNKNOWN_SCHEMA,
    "Shop.orders": LookupStatus.UNKNOWN_SCHEMA,
    "shop.orders ": LookupStatus.UNKNOWN_TABLE,
    "retired.orders": LookupStatus.UNKNOWN_TABLE,
    "broken.t": LookupStatus.UNKNOWN_TABLE,
    "shop.orders.ID": LookupStatus.UNKNOWN_COLUMN,
    "shop.empty.id": LookupStatus.UNKNOWN_COLUMN,
    "shop.orders.note": LookupStatus.INCOMPLETE_COLUMN,
    "shop.unmapped.id": LookupStatus.INCOMPLETE_COLUMN,
    "shop.unmapped": LookupStatus.UNMAPPED_TABLE,
    "shop.empty": LookupStatus.UNMAPPED_TABLE,
}


@pytest.fixture
def requests(tables) -> str:
    return tables(
        identifier_map=[
            ("shop", json.dumps(SHOP_MAPPING, indent=1)),
            ("retired", "{}"),
            ("broken", MALFORMED[-1]),
        ],
        identifier_requests=[
            (
                request_id,
                "ready.sql" if isinstance(expected, list) else "open.sql",
                name,
            )
            for request_id, (name, expected) in enumerate(EXPECTED_TARGETS.items())
        ],
    )


def test_lookup_returns_targets_or_first_failure_reason(spark, warehouse, requests):
    failures = [
        (name, status)
        for name, status in EXPECTED_TARGETS.items()
        if isinstance(status, LookupStatus)
    ]
    resolved = [
        (target_name, name, 0)
        for name, expected in EXPECTED_TARGETS.items()
        if isinstance(expected, list)
        for target_name in expected
    ]
    actual = identifier_lookup(spark, requests, warehouse).drop("request_id")
    assert_same_rows(
        actual, resolved + [(None, name, status.value) for name, status in failures]
    )
    report = warehouse.table("failed_requests").read().select("dotted_name", "reason")
    assert_same_rows(report, [(name, status.name.lower()) for name, status in failures])


def test_mapping_log_lists_targets_and_placeholders(spark, warehouse, requests):
    file_summary = mapping_log_by_file(spark, requests, warehouse)
    assert_same_rows(
        file_summary,
        [("ready.sql", 4, 4, 0, 0, True), ("open.sql", 15, 0, 11, 4, False)],
    )
    log = {
        row.dotted_name: (row.targets, row.placeholder)
        for row in warehouse.table("mapping_log").read().collect()
    }
    assert log["shop.orders"] == (["c.s.t", "c.s.u"], None)
    assert log["shop.orders "] == (None, "[SHOP_ORDERS _PLACEHOLDER]")
    assert log["shop"] == (None, None)


def test_flatten_keeps_last_duplicate_key_and_reports_malformed_schemas(
    spark, warehouse, tables
):
    duplicate_keys_json = """{"t": {"gone": {}}, "t": {"c": {"delta_table": "gone"}, "d": {},
        "c": {"delta_column": "first", "delta_column": "last", "remark": [1]}}}"""
    documents = [
        ("repeats", duplicate_keys_json),
        ("retired", "{}"),
        *[(text, text) for text in MALFORMED],
    ]
    assert_same_rows(
        flatten_identifier_map(spark, tables(identifier_map=documents), warehouse),
        [
            ("repeats", "t", "c", None, None, None, "last", False),
            ("repeats", "t", "d", None, None, None, None, False),
        ],
    )
    assert_same_rows(
        warehouse.table("unreadable_schemas").read(), [(text,) for text in MALFORMED]
    )


def test_conflicting_renames_are_skipped():
    proposed_names = {"a": "same", "b": "SAME", "c": "E", "d": "D", "f": "a"}
    assert [
        tuple(rename) for rename in plan_renames(list("abcdef"), proposed_names)
    ] == [
        ("a", "a", "conflict"),
        ("b", "b", "conflict"),
        ("c", "c", "conflict"),
        ("d", "D", "mapped"),
        ("e", "e", "unmapped"),
        ("f", "f", "conflict"),
    ]


def test_migrate_table_preserves_values_and_column_order_with_special_characters(
    spark, warehouse
):
    mapping = json.dumps({"t": {"a": target("c", "s", "t", "it's a.b `c`")}})
    source_df = make_df(
        spark, {"a": "int", "b": "string"}, [(1, None), (1, None), (None, "x")]
    )
    report = migrate_table(
        source_df,
        make_df(spark, INPUT_SCHEMAS["identifier_map"], [("s", mapping)]),
        "s",
        "t",
        warehouse,
    )
    assert_same_rows(
        report, [("a", "it's a.b `c`", "mapped", 3, 2), ("b", "b", "unmapped", 3, 1)]
    )
    migrated_df = warehouse.table("t_moved").read()
    assert migrated_df.dtypes == [("it's a.b `c`", "int"), ("b", "string")]
    assert_same_rows(migrated_df, source_df)


@pytest.mark.parametrize(
    ("settled", "outcome"),
    [("2025-11-02 17:00", (1, 0, True)), ("2025-11-02 02:00", (2, 2, False))],
)
def test_parallel_run_passes_only_if_every_day_matches(
    spark, warehouse, tables, settled, outcome
):
    parallel_run_reconcile(
        spark, tables(legs_online=[leg(settled_ts=settled)]), warehouse
    )
    assert_same_rows(warehouse.table("parallel_run_outcome").read(), [outcome])
    assert warehouse.table("parallel_run_mismatches").read().count() == outcome[1]


def test_mart_versions_are_compared_by_composite_key(spark, warehouse):
    unchanged_row = mart_row("2025-06-01")
    day = "2025-06-02"
    old_rows = [
        unchanged_row,
        mart_row(day, free_bet_handle=None),
        mart_row(day, price_group=None),
    ]
    new_rows = [
        unchanged_row,
        mart_row(day, free_bet_handle=0),
        mart_row(day, price_group=""),
    ]
    counts = compare_mart_versions(
        make_df(spark, DAILY_MART, old_rows),
        make_df(spark, DAILY_MART, new_rows),
        warehouse,
    )
    assert_same_rows(counts.drop("settled_month"), [("US Online", 1, 1, 1, 1)])
    changed_df = (
        warehouse.table("mart_versions_mismatches").read().filter("verdict = 'differs'")
    )
    diff_df = changed_df.select(
        "differences", "old_free_bet_handle", "new_free_bet_handle"
    )
    assert_same_rows(diff_df, [("free_bet_handle", None, 0)])
