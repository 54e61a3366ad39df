"""Tests for the cutover checks and the rules they validate, using hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

from tallybook.channels import CANADA, ONLINE, RETAIL
from tallybook.functions.text import title_case
from tallybook.migration import parity
from tallybook.migration.mapping import (
    TARGET_FIELDS,
    parse_column_mappings,
    mapping_target_collisions,
)
from tallybook.plans.enrich import prefilter_features
from tallybook.quality.marts import mart_grain_check
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import INPUT_SCHEMAS
from tests.builders import features, make_df, leg, mart_row
from tests.support import assert_same_rows


def test_title_case_uppercases_first_letters(spark):
    names_df = make_df(
        spark,
        {"name": "string"},
        [("ǆa ßa",), ("ÉCOLE  d'été ",), ("plain-TEXT 1a",), ("",), (None,)],
    )
    expected = [("Ǆa SSa",), ("École  D'été ",), ("Plain-text 1a",), ("",), (None,)]
    assert_same_rows(names_df.selectExpr(title_case("name")), expected)


def test_title_case_drift_reports_only_values_shown_in_marts(spark, tables):
    source = tables(
        legs_online=[
            leg(1, selection_name="o'neil"),
            leg(2, "2025-10-20", selection_name="too-old"),
        ],
        legs_retail=[
            leg(
                3, business_unit_name="tip-a-top", shop_channel="self-service terminal"
            ),
            leg(4, business_unit_name="bet-n-go", shop_channel="self-service terminal"),
            leg(5, business_unit_name="still-open", bet_status="o"),
        ],
    )
    assert_same_rows(
        parity.title_case_drift(spark, source),
        [
            ("selection_name", "o'neil", "O'neil", "O'Neil", 1),
            (
                "shop_channel",
                "self-service terminal",
                "Self-service Terminal",
                "Self-Service Terminal",
                2,
            ),
            ("business_unit_name", "bet-n-go", "Bet-n-go", "Bet-N-Go", 1),
        ],
    )


def test_time_to_off_drifts_at_minute_boundary_and_dst_transition(spark, tables):
    boundary_leg = leg(
        1, placed_ts="2025-10-01 12:00:59", event_start_ts="2025-10-01 12:31:01"
    )
    dst_leg = leg(
        2,
        placed_ts="2025-11-02 05:30:00",
        event_start_ts="2025-11-02 06:45:00",
        gross_stake=4,
        ggr=-1,
    )
    drift_df = parity.time_to_off_drift(
        spark, tables(legs_online=[boundary_leg, boundary_leg, dst_leg, leg(3)])
    )
    assert_same_rows(
        drift_df,
        [
            ("30m - 1h", "0m - 30m", 2, 20.0, 20.0),
            ("0m - 30m", "1h - 2h", 1, 4.0, -1.0),
        ],
    )


def test_stale_rows_remain_only_for_refreshed_days_without_reportable_legs(
    spark, tables
):
    reopened_leg = leg(
        1, "2025-09-10", bet_status="r", updated_ts="2025-11-03 08:00:00"
    )
    history = [
        mart_row("2025-09-10"),
        mart_row("2025-09-10", gross_handle=4),
        mart_row("2025-09-10", RETAIL.name),
    ]
    history += [mart_row("2025-11-02"), mart_row("2025-01-01")]
    source = tables(legs_online=[reopened_leg, leg(2)], daily_mart=history)
    assert_same_rows(
        parity.merge_scope_leftovers(spark, source),
        [(ONLINE.name, date(2025, 9, 10), 2, 5.0, 2.0)],
    )


def test_null_price_leg_is_staged_differently_under_converted_rules(spark, tables):
    source = tables(legs_canada=[leg(1), leg(2, leg_price=None, gross_stake=3)])
    mismatches_df = parity.converted_staging_parity(spark, source)
    actual = mismatches_df.select(
        "channel", "price_group", "verdict", "old_gross_handle", "new_gross_handle"
    )
    assert_same_rows(
        actual,
        [
            (CANADA.name, None, "old_only", 3, None),
            (CANADA.name, "51.01 +", "new_only", None, 3),
        ],
    )


def test_grain_check_counts_duplicates_excluding_largest_row_per_key(spark, tables):
    day = "2025-05-05"
    duplicates = [mart_row(day, gross_handle=stake) for stake in (5, 2, 1)]
    rows = [
        *duplicates,
        *[mart_row(day, state_id=None)] * 2,
        mart_row(day, state_id="NJ"),
        mart_row(day, RETAIL.name),
    ]
    assert_same_rows(
        mart_grain_check(spark, tables(daily_mart=rows)),
        [(ONLINE.name, date(2025, 5, 5), 2, 3, 4.0)],
    )


def test_target_collisions_span_schemas_ignore_case_and_skip_incomplete_targets(
    spark, tables
):
    def make_mapping_json(**columns: str) -> str:
        return json.dumps(
            {
                "t": {
                    old: dict(zip(TARGET_FIELDS, new.split(".")))
                    for old, new in columns.items()
                }
            }
        )

    first_json = make_mapping_json(a="c.s.t.ID", b="c.s.t.own", c="c.s.t.")
    second_json = make_mapping_json(a="c.S.t.id", c="c.s.t.")
    collisions_df = mapping_target_collisions(
        spark, tables(identifier_map=[("one", first_json), ("two", second_json)])
    )
    assert_same_rows(
        collisions_df,
        [("c.s.t.id", "one", "t", "a", 2), ("c.s.t.id", "two", "t", "a", 2)],
    )


def test_malformed_entry_is_ignored_when_overridden_by_duplicate_key(spark):
    # Synthetic JSON document with deliberate duplicate keys and unexpected value types.
    fields = r'{"delta_table": false, "delta_table": "false", "delta_column": "{\"x\": \u00e9\\", "note": [1]}'
    document = f'{{"t": null, "t": {{"": 7, "": {fields}}}}}'
    mappings_df = parse_column_mappings(
        make_df(spark, INPUT_SCHEMAS["identifier_map"], [("s", document)])
    )
    assert_same_rows(
        mappings_df, [("s", "t", "", None, None, "false", '{"x": é\\', False)]
    )


def test_prefilter_keeps_only_features_of_staged_bets_regardless_of_age(spark, tables):
    old_ts = "2025-01-02 03:00:00"
    matched = [features(1), features(2, placed_ts=old_ts)]
    unmatched = [
        features(3),
        features(1, feed="ca"),
        features(1, placed_ts="2025-06-06 12:00:00"),
    ]
    inputs = Inputs(
        spark,
        tables(
            legs_online=[leg(1), leg(2, placed_ts=old_ts)],
            risk_features=matched + unmatched,
        ),
    )
    filtered_df = prefilter_features(inputs.table("risk_features"), inputs.legs())
    assert_same_rows(
        filtered_df, make_df(spark, INPUT_SCHEMAS["risk_features"], matched)
    )
