"""Predict the probability that a card deposit is declined."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import to_select_exprs, literal, to_aliased_columns
from tallybook.models.training import train_and_score
from tallybook.payments.cards import NETWORK, card_attempts
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

SPLIT_DATE = date(2025, 1, 1)

# To avoid target leakage, use only features available before the issuer responds.
CARD_FEATURES = [
    "merchant_account_id",
    "instrument_type",
    "issuing_bank",
    "issuing_country",
    "network_token",
    "debit",
]

# Bucket the log amount in steps of 0.5 so similar deposits can be aggregated into one weighted row.
DERIVED_FEATURES = {
    "network": NETWORK,
    "size": "round(2 * ln(greatest(deposit_amount, 1))) / 8",
}
FEATURES = [*CARD_FEATURES, *DERIVED_FEATURES]

# Feature hashing keeps the model size fixed and needs no vocabulary of training values.
NUM_HASHED_FEATURES = 2**13

# A prior of this strength shrinks the coefficients of rare banks towards zero.
REGULARIZATION_STRENGTH = 3.0


def decline_pipeline(rows: float) -> Pipeline:
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=REGULARIZATION_STRENGTH / rows,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=FEATURES, outputCol="features"
    )
    return Pipeline(stages=[hasher, regression])


def card_decline_model(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    split: date = SPLIT_DATE,
) -> DataFrame:
    """Train on card deposits before ``split`` and predict the decline probability of deposits on or after it."""
    inputs = Inputs(spark, source)
    attempts = card_attempts(
        inputs.table("deposits"),
        inputs.table("gateway_transactions"),
        "deposit_ts",
        "deposit_amount",
    ).selectExpr(
        "*", *to_select_exprs(DERIVED_FEATURES), "double(is_declined) AS label"
    )
    is_before_split = f"deposit_ts < {literal(split)}"
    scores = train_and_score(
        warehouse or Warehouse.trial(spark),
        "card_decline",
        decline_pipeline,
        examples=attempts.filter(is_before_split)
        .groupBy(*FEATURES, "label")
        .agg(*to_aliased_columns({"weight": "count(*)"})),
        cases=attempts.filter(f"NOT {is_before_split}"),
        keep=["deposit_id", "is_declined"],
        untrained=0.5,
    )
    return scores.withColumnRenamed("score", "decline_probability")
