"""Tests that check each model's optimality conditions or holdout error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallybook.models.calibration import price_calibration_fit
from tallybook.models.declines import card_decline_model
from tallybook.models.margins import margin_fill_model
from tallybook.models.sharps import unreviewed_customer_scores
from tallybook.payments.sql import CARDS_CTE
from tallybook.sources.sql import LEGS_CTE, ON_FEATURES
from tests.builders import charge, make_deposit, features, leg
from tests.support import assert_same_rows, collect_rows, run_sql, sample_data_path

# Each entry is (job, model name, maximum ratio of model error to baseline error, dataset SQL). The SQL selects
# a training-set flag followed by the job's output columns, ending with the label.
MODELS = {
    "declines": (
        card_decline_model,
        "card_decline",
        0.95,
        f"WITH {CARDS_CTE} SELECT deposit_ts < '2025-01-01', deposit_id, is_declined FROM attempts",
    ),
    "margins": (
        margin_fill_model,
        "margin_fill",
        0.25,
        f"""WITH {LEGS_CTE} SELECT l.placed_ts < '2025-09-01', l.bet_id, l.leg_id, l.placed_ts, base_margin
        FROM legs l LEFT JOIN risk_features r ON {ON_FEATURES} WHERE channel = 'US Online'""",
    ),
    "sharps": (
        unreviewed_customer_scores,
        "sharp_customer",
        0.9,
        """SELECT min(start_ts) < '2024-03-01', user_id,
            bool_or(coalesce(liability_group IN ('Sharp', 'Restricted'), false)) FILTER (start_ts IS NOT NULL)
        FROM (SELECT DISTINCT user_id FROM legs_online WHERE user_id IS NOT NULL)
        LEFT JOIN customer_profiles USING (user_id) GROUP BY user_id""",
    ),
}


@pytest.mark.parametrize("model", MODELS)
def test_model_beats_training_mean_baseline_on_holdout(spark, warehouse, model):
    job, name, max_error_ratio, query = MODELS[model]
    source = sample_data_path("sf0.1")
    dataset = run_sql(source, query)[1]
    predictions = collect_rows(job(spark, source, warehouse))
    assert_same_rows(
        [row[:-1] for row in predictions], [row[1:] for row in dataset if not row[0]]
    )

    training_mean = np.mean(
        [float(row[-1]) for row in dataset if row[0] and row[-1] is not None]
    )
    labels, scores = np.array(
        [(float(row[-2]), row[-1]) for row in predictions if row[-2] is not None]
    ).T
    mse = np.mean((labels - scores) ** 2)
    baseline_mse = np.mean((labels - training_mean) ** 2)
    assert mse <= max_error_ratio * baseline_mse
    assert all(math.isfinite(row[-1]) for row in predictions)

    report = warehouse.table(f"{name}_evaluation").read().first()
    assert (report.mean_squared_error, report.baseline_squared_error) == pytest.approx(
        (mse, baseline_mse)
    )
    assert PipelineModel.load(report.model_folder).stages


@pytest.mark.parametrize(
    "past", [[], ["settled"] * 4, ["settled", "processor_declined"] * 4], ids=len
)
def test_decline_model_scores_unseen_and_null_values_for_any_training_set(
    spark, tables, past
):
    unseen_values = {
        "merchant_account_id": None,
        "card_type": None,
        "issuing_bank": "never seen",
    }
    source = tables(
        deposits=[
            *[make_deposit(n) for n in range(len(past))],
            *[
                make_deposit(100 + n, "2025-01-01", deposit_amount=amount)
                for n, amount in enumerate([None, None, -5])
            ]
            * 2,
        ],
        gateway_transactions=[
            *[charge(n, transaction_status=status) for n, status in enumerate(past)],
            charge(100, **unseen_values),
            charge(
                101,
                transaction_status="gateway_rejected",
                response_code="2000",
                **unseen_values,
            ),
            charge(102),
        ],
    )
    scores = {
        row.deposit_id: row.decline_probability
        for row in card_decline_model(spark, source).collect()
    }
    assert scores.keys() == {100, 101, 102} and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101]


def test_margin_prediction_is_finite_for_null_features(spark, tables):
    null_features = dict.fromkeys(
        [
            "sport_name",
            "bet_type",
            "price_type_code",
            "leg_numbers",
            "in_play",
            "leg_price",
        ]
    )
    source = tables(
        legs_online=[
            *[leg(n, placed_ts="2025-01-01", leg_numbers=n) for n in range(1, 5)],
            *[leg(9, **null_features)] * 2,
        ],
        risk_features=[
            features(n, placed_ts="2025-01-01", base_margin=n / 20) for n in range(1, 5)
        ],
    )
    first, second = margin_fill_model(spark, source).collect()
    assert (
        first == second and first.base_margin is None and 0 < first.predicted_margin < 1
    )


def test_review_list_contains_customers_without_profiles(spark, warehouse, tables):
    betting_patterns = [
        {"percent_max_bet": 0.9, "stake_factor": 0.1},
        {"percent_max_bet": None, "stake_factor": None},
    ]
    source = tables(
        legs_online=[
            *[
                leg(user, user_id=user, **betting_patterns[user % 2])
                for user in range(23)
            ],
            leg(99, user_id=None),
        ],
        customer_profiles=[
            *[
                (user, "nj", "2023-01-01", None, ["Sharp", None][user % 2])
                for user in range(20)
            ],
            (20, "nj", "2024-03-01", None, "sharp"),
        ],
    )
    scores = unreviewed_customer_scores(spark, source, warehouse)
    assert_same_rows(
        scores.select("user_id", "is_sharp"), [(20, False), (21, None), (22, None)]
    )
    review_scores = dict(warehouse.table("customer_review_list").read().collect())
    assert (
        review_scores.keys() == {21, 22} and review_scores[21] < 0.5 < review_scores[22]
    )


def make_single_bet_legs(*outcomes: tuple[float, int, int]) -> list[dict]:
    """Build single-bet legs from (price, win count, loss count) tuples."""
    results = [
        (price, result)
        for price, wins, losses in outcomes
        for result in ["won"] * wins + ["lost"] * losses
    ]
    return [leg(leg_price=price, bet_result=result) for price, result in results]


def test_calibration_fits_fair_prices_exactly_and_returns_null_for_separable_outcomes(
    spark, tables
):
    source = tables(
        legs_online=[
            *make_single_bet_legs((2, 5, 5), (4, 2, 6), (1.25, 4, 1), (1, 0, 3)),
            leg(cashed_out=-1),
            leg(bet_result="void"),
        ],
        legs_retail=make_single_bet_legs((2, 3, 0), (3, 1, 1), (4, 0, 3)),
        legs_canada=make_single_bet_legs((2, 0, 1), (3, 0, 1)),
    )
    assert_same_rows(
        price_calibration_fit(spark, source),
        [
            ("US Online", 23, 11, 0.0, 1.0),
            ("US Retail", 8, 4, None, None),
            ("Canada Online", 2, 0, None, None),
        ],
    )


def test_calibration_reaches_maximum_likelihood_even_for_nearly_separable_outcomes(
    spark, tables
):
    nearly_separable_source = tables(
        legs_online=make_single_bet_legs(
            (1.01, 200, 0), (2, 0, 1), (2.01, 1, 0), (5000, 0, 200)
        ),
        legs_retail=make_single_bet_legs((2, 3, 1), (2.001, 1, 3)),
        legs_canada=make_single_bet_legs((1.000001, 1, 50), (999999, 50, 1)),
    )
    for source in (nearly_separable_source, sample_data_path("sf0.01")):
        outcomes_query = f"""WITH {LEGS_CTE} SELECT channel, -ln(leg_price - 1), bet_result = 'won' FROM settled
            WHERE bet_result <> 'void' AND leg_numbers = 1 AND leg_price > 1 AND cashed_out IS DISTINCT FROM -1"""
        outcomes = run_sql(source, outcomes_query)[1]
        fits = price_calibration_fit(spark, source).collect()
        assert len(fits) == 3
        for fit in fits:
            x, won = np.array([row[1:] for row in outcomes if row[0] == fit.channel]).T
            residuals = won - 1 / (1 + np.exp(-(fit.intercept + fit.slope * x)))
            assert (fit.legs, fit.wins) == (len(x), won.sum())
            assert [residuals.sum(), residuals @ x] == pytest.approx([0, 0], abs=1e-8)
