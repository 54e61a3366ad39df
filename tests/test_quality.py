"""Tests for the tables that the data quality checks write in addition to their returned results."""

from __future__ import annotations

from tallybook.quality.legs import leg_validation
from tallybook.quality.lookups import risk_key_audit
from tallybook.sources.schemas import INPUT_SCHEMAS
from tests.builders import features, leg
from tests.support import assert_same_rows


def test_every_leg_is_accepted_or_quarantined_with_all_columns(
    spark, warehouse, tables
):
    valid_leg = leg(1, in_play=None, leg_numbers=None)
    source = tables(
        legs_online=[
            valid_leg,
            valid_leg,
            leg(2, cashed_out=1, leg_price=None, gross_stake=-1),
        ],
        legs_retail=[leg(3, day=None, mc_code="m"), leg(4, day=None, bet_status="o")],
    )
    quarantined_df = leg_validation(spark, source, warehouse).select(
        "bet_id", "reasons"
    )
    assert_same_rows(
        quarantined_df,
        [(2, "bad_flag,bad_price,negative_stake"), (3, "missing_settlement")],
    )

    for table, expected_bet_ids in {
        "legs_online": [1, 1],
        "legs_retail": [4],
        "legs_canada": [],
    }.items():
        accepted_df = warehouse.table(f"{table}_accepted").read()
        assert dict(accepted_df.dtypes) == INPUT_SCHEMAS[table]
        assert [row.bet_id for row in accepted_df.collect()] == expected_bet_ids
    assert_same_rows(
        warehouse.table("legs_quarantine").read().select("user_id", "mc_code"),
        [(1, None), (None, "m")],
    )
    assert_same_rows(
        warehouse.table("legs_quarantine_counts").read(),
        [
            *[
                ("US Online", rule, 1)
                for rule in ("bad_flag", "bad_price", "negative_stake")
            ],
            ("US Retail", "missing_settlement", 1),
        ],
    )


def test_unmatched_features_are_stored_with_mismatch_reason(spark, warehouse, tables):
    cases = [
        (features(1, feed="ca"), "unknown_bet"),
        (features(1, placed_ts="2025-10-01 12:00:00.000001"), "time_mismatch"),
        (features(1, leg_id="1\n"), "unreadable_leg"),
        (features(1, leg_id="9" * 19), "unreadable_leg"),
        (features(1, leg_id=" 01 "), "repairable_leg"),
        (features(2, leg_id="10"), "unknown_leg"),
    ]
    source = tables(
        legs_online=[leg(1), leg(1)],
        legs_retail=[leg(2, leg_id=10)],
        risk_features=[features(1), features(2), *[row for row, _ in cases]],
    )
    assert_same_rows(
        risk_key_audit(spark, source, warehouse).filter("outcome = 'matched'"),
        [("us", "matched", 2)],
    )
    unmatched_df = (
        warehouse.table("unmatched_risk_features").read().select("leg_id", "outcome")
    )
    assert_same_rows(unmatched_df, [(row["leg_id"], outcome) for row, outcome in cases])
