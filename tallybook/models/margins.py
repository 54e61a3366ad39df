"""Predict the expected margin of every leg, including legs with no margin in the risk feed."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions.expressions import (
    Columns,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.functions.vocabulary import SAME_GAME_CODE
from tallybook.models.training import train_and_score
from tallybook.plans.enrich import with_features
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

SPLIT_DATE = date(2025, 9, 1)
MAX_LEGS = 25
NUM_HASHED_FEATURES = 2**9
REGULARIZATION_STRENGTH = 1.0


def margin_features() -> Columns:
    """Build the feature expressions for the margin model.

    Margins compound over a bet's legs, so most features scale with the leg count, at a rate that depends on bet type.
    If the leg count is missing or invalid, it is estimated from the bet's odds, which roughly double with each leg.
    """
    estimated_leg_count = "int(round(log2(greatest(price_actual, 2))))"
    leg_count = (
        f"least(if(leg_numbers > 0, leg_numbers, {estimated_leg_count}), {MAX_LEGS})"
    )
    compounded_margin = f"1 - pow(0.95, {leg_count})"
    return {
        "length": f"string({leg_count})",
        "compounded": compounded_margin,
        "same_game": f"if(price_type_code = {literal(SAME_GAME_CODE)}, {compounded_margin}, 0)",
        "live": f"if(in_play, {compounded_margin}, 0)",
        "kind": "lower(bet_type)",
        "sport": "sport_name",
    }


def margin_pipeline(rows: float) -> Pipeline:
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(margin_features()),
        outputCol="features",
    )
    ridge = LinearRegression(
        weightCol="weight", regParam=REGULARIZATION_STRENGTH / rows, solver="normal"
    )
    return Pipeline(stages=[hasher, ridge])


def margin_fill_model(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    split: date = SPLIT_DATE,
) -> DataFrame:
    """Train on online legs with a known margin placed before ``split``, and predict the margin of every later leg."""
    inputs = Inputs(spark, source)
    features = margin_features()
    legs = with_features(
        inputs.legs([ONLINE]), inputs.table("risk_features")
    ).selectExpr("*", *to_select_exprs(features), "double(base_margin) AS label")
    is_before_split = f"placed_ts < {literal(split)}"
    # Least squares only needs the mean label and row count for each distinct feature combination.
    feature_groups = legs.filter(
        f"{is_before_split} AND base_margin IS NOT NULL"
    ).groupBy(*features)
    scores = train_and_score(
        warehouse or Warehouse.trial(spark),
        "margin_fill",
        margin_pipeline,
        examples=feature_groups.agg(
            *to_aliased_columns({"label": "avg(label)", "weight": "count(*)"})
        ),
        cases=legs.filter(f"NOT {is_before_split}"),
        keep=["bet_id", "leg_id", "placed_ts", "base_margin"],
        untrained=0.0,
    )
    return scores.withColumnRenamed("score", "predicted_margin")
