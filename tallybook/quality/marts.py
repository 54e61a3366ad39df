"""Data quality checks for the legacy daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import to_aliased_columns
from tallybook.functions.measures import total
from tallybook.plans.scope import CHANNEL_DAY
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import DIMENSIONS


def repeated_combinations(daily_rows: DataFrame) -> DataFrame:
    """Count duplicate dimension combinations per channel-day, with their surplus rows and stakes.

    The surplus covers every row of a combination except the one with the largest stake.
    """
    surplus_exprs = {
        "rows": "count(*) - 1",
        "handle": "sum(gross_handle) - max(gross_handle)",
    }
    agg_exprs = {
        "repeated_combinations": "count(*)",
        "surplus_rows": "sum(rows)",
        "surplus_handle": total("handle"),
    }
    return (
        daily_rows.groupBy(*DIMENSIONS)
        .agg(*to_aliased_columns(surplus_exprs))
        .filter("rows > 0")
        .groupBy(*CHANNEL_DAY)
        .agg(*to_aliased_columns(agg_exprs))
    )


def mart_grain_check(spark: SparkSession, source: str) -> DataFrame:
    """Find channel-days that violate the daily mart's grain, which indicates a duplicate load."""
    return repeated_combinations(Inputs(spark, source).table("daily_mart"))
