"""Identify customers whose betting behavior resembles that of customers the risk team has flagged as sharp."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions.expressions import is_in, is_true, literal, to_aliased_columns
from tallybook.models.training import train_and_score
from tallybook.risk.customers import IS_NEAR_LIMIT
from tallybook.session import materialise
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

SPLIT_DATE = date(2024, 3, 1)
SHARP_GROUPS = ["Sharp", "Restricted"]
REGULARIZATION_STRENGTH = 5.0

# Per-customer betting features. Values are clipped so that a single leg with bad data can't dominate.
BEHAVIOR_FEATURES = {
    "activity": "ln(count(*))",
    "limit_use": "avg(least(greatest(double(percent_max_bet), 0), 1.5))",
    "stake_factor": "avg(least(greatest(coalesce(double(stake_factor), 1), 0), 2))",
    "stake_size": "avg(log1p(abs(gross_stake)))",
    "near_limit_share": f"count_if({IS_NEAR_LIMIT}) / count(*)",
    "restricted_share": "count_if(stake_factor < 1) / count(*)",
    "single_share": "count_if(leg_numbers = 1) / count(*)",
    "in_play_share": "count_if(in_play) / count(*)",
    "won_share": "count_if(bet_result = 'won') / count(*)",
}


def sharp_pipeline(rows: float) -> Pipeline:
    regression = LogisticRegression(
        family="binomial", regParam=REGULARIZATION_STRENGTH / rows, maxIter=50, tol=1e-4
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(BEHAVIOR_FEATURES), outputCol="features"),
            regression,
        ]
    )


def unreviewed_customer_scores(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    split: date = SPLIT_DATE,
) -> DataFrame:
    """Train on customers first reviewed before ``split``, score the rest, and write a list of unreviewed customers."""
    inputs = Inputs(spark, source)
    warehouse = warehouse or Warehouse.trial(spark)
    review_aggregates = {
        "is_sharp": f"bool_or({is_true(is_in('liability_group', SHARP_GROUPS))})",
        "first_review_ts": "min(start_ts)",
    }
    labels_df = (
        inputs.table("customer_profiles")
        .groupBy("user_id")
        .agg(*to_aliased_columns(review_aggregates))
    )
    features_df = (
        inputs.legs([ONLINE])
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*to_aliased_columns(BEHAVIOR_FEATURES))
    )
    customers = materialise(
        features_df.join(labels_df, "user_id", "left").selectExpr(
            "*", "double(is_sharp) AS label"
        )
    )

    is_reviewed_before_split = is_true(f"first_review_ts < {literal(split)}")
    scores = train_and_score(
        warehouse,
        "sharp_customer",
        sharp_pipeline,
        examples=customers.filter(is_reviewed_before_split).selectExpr(
            "*", "1 AS weight"
        ),
        cases=customers.filter(f"NOT {is_reviewed_before_split}"),
        keep=["user_id", "is_sharp"],
        untrained=0.5,
    ).withColumnRenamed("score", "sharp_probability")
    warehouse.save(
        "customer_review_list", scores.filter("is_sharp IS NULL").drop("is_sharp")
    )
    return scores
