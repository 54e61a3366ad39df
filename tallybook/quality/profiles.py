"""Data quality checks for customers' risk category history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions.clock import first_day
from tallybook.functions.expressions import is_true, to_aliased_columns
from tallybook.functions.filters import HAS_DAY, IS_REPORTABLE
from tallybook.functions.measures import total, sum_or_zero
from tallybook.operators.intervals import (
    IS_VALID_INTERVAL,
    flatten_intervals,
    count_covering_intervals,
)
from tallybook.plans.enrich import PROFILE_KEY
from tallybook.sources.inputs import Inputs


def profile_interval_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count profile rows, invalid intervals, overlapping intervals and gaps per customer and state.

    An interval has no overlaps if and only if it forms a single segment of depth 1, so no self-join is needed.
    """
    profiles = Inputs(spark, source).table("customer_profiles")
    validity_flags = profiles.selectExpr(
        *PROFILE_KEY, f"{is_true(IS_VALID_INTERVAL)} AS is_usable"
    )
    segments = flatten_intervals(profiles, PROFILE_KEY).selectExpr(
        *PROFILE_KEY,
        "depth = 0 AS is_gap",
        "depth = 1 AND opened = 1 AND closed = 1 AS is_alone",
    )
    agg_exprs = {
        "profile_rows": "count(is_usable)",
        "invalid_rows": "count_if(NOT is_usable)",
        "overlapping_rows": "count_if(is_usable) - count_if(is_alone)",
        "gaps": "count_if(is_gap)",
    }
    return (
        validity_flags.unionByName(segments, allowMissingColumns=True)
        .groupBy(*PROFILE_KEY)
        .agg(*to_aliased_columns(agg_exprs))
    )


def profile_double_count(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly online stakes and revenue that the marts double-count because of overlapping profiles."""
    inputs = Inputs(spark, source)
    legs = inputs.legs([ONLINE]).filter(f"{IS_REPORTABLE} AND {HAS_DAY}")
    agg_exprs = {
        "legs": "count(*)",
        "uncovered_legs": "count_if(depth = 0)",
        "repeated_legs": "count_if(depth > 1)",
        "true_handle": total("gross_stake"),
        "extra_handle": sum_or_zero("gross_stake * (depth - 1)", "depth > 1"),
        "extra_revenue": sum_or_zero("ggr * (depth - 1)", "depth > 1"),
    }
    legs_with_depth = count_covering_intervals(
        legs,
        inputs.table("customer_profiles"),
        PROFILE_KEY,
        "placed_ts",
        spread_by="bet_id",
    )
    return legs_with_depth.groupBy(
        *to_aliased_columns({"local_month": first_day("settled_day_local", "month")})
    ).agg(*to_aliased_columns(agg_exprs))
