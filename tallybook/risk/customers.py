"""Customer liability groups, betting results and linked accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import ONLINE
from tallybook.functions import labels
from tallybook.functions.expressions import to_select_exprs, literal, to_aliased_columns
from tallybook.functions.filters import IS_REAL_ACCOUNT, IS_REPORTABLE
from tallybook.functions.measures import total, sum_or_zero
from tallybook.functions.vocabulary import UNREVIEWED
from tallybook.operators.encounters import Encounters
from tallybook.operators.graph import connected_components
from tallybook.operators.intervals import point_in_time_join
from tallybook.operators.skew import salted_join
from tallybook.params import CUTOVER_RUN, RunParams
from tallybook.payments.cards import IS_COMPLETED, deduplicate_deposits
from tallybook.plans.enrich import PROFILE_KEY, with_features
from tallybook.session import materialise, run_concurrently
from tallybook.sources.inputs import Inputs

IS_NEAR_LIMIT = "percent_max_bet > 0.8"
LINK_TOLERANCE = timedelta(seconds=60)


def liability_at_placement(spark: SparkSession, source: str) -> DataFrame:
    """Return online legs with the customer's liability group at placement time, one row per matching profile."""
    inputs = Inputs(spark, source)
    leg_columns = ["bet_id", "leg_id", "user_id", "placed_ts", "gross_stake"]
    profiles = inputs.table("customer_profiles")
    legs_with_profiles = point_in_time_join(
        inputs.legs([ONLINE]), profiles, PROFILE_KEY, "placed_ts", spread_by="bet_id"
    )
    return legs_with_profiles.selectExpr(
        *leg_columns,
        "start_ts AS profile_start_ts",
        *to_select_exprs(labels.liability_columns()),
    )


def customer_risk_summary(
    spark: SparkSession, source: str, run: RunParams = CUTOVER_RUN
) -> DataFrame:
    """Summarise actual and expected revenue, limit usage, deposits and current liability group per online customer.

    Each source is aggregated to one row per customer before joining, so pooled accounts do not skew the joins.
    """
    inputs = Inputs(spark, source)
    legs = inputs.legs([ONLINE]).filter(f"{IS_REPORTABLE} AND user_id IS NOT NULL")
    agg_exprs = {
        "bets": "count(DISTINCT bet_id)",
        "gross_handle": sum_or_zero("gross_stake"),
        "finance_revenue": sum_or_zero("ggr"),
        "near_limit_handle": sum_or_zero("gross_stake", IS_NEAR_LIMIT),
        "base_exp_revenue": sum_or_zero("gross_stake * base_margin"),
    }
    bet_totals = (
        with_features(legs, inputs.table("risk_features"))
        .groupBy("user_id")
        .agg(*to_aliased_columns(agg_exprs))
    )
    deposit_totals = (
        deduplicate_deposits(
            inputs.table("deposits").filter(IS_COMPLETED), "user_id", "deposit_amount"
        )
        .groupBy("user_id")
        .agg(*to_aliased_columns({"deposited": total("deposit_amount")}))
    )
    current_groups = (
        inputs.table("customer_profiles")
        .filter(f"start_ts <= {literal(run.as_of)} AND {literal(run.as_of)} < end_ts")
        .groupBy("user_id")
        .agg(
            *to_aliased_columns(
                {
                    "current_group": "max(struct(start_ts, liability_group)).liability_group"
                }
            )
        )
    )
    return (
        bet_totals.join(deposit_totals, "user_id", "left")
        .join(current_groups, "user_id", "left")
        .fillna({"deposited": 0.0, "current_group": UNREVIEWED})
    )


def linked_account_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that place near-limit singles on the same selection within a minute of each other.

    Each group is a connected component. Returns one row per linked account with the group's minimum ``user_id`` as
    ``group_id``, the group size and the account's number of direct links.
    """
    singles = (
        Inputs(spark, source)
        .legs([ONLINE])
        .filter(f"leg_numbers = 1 AND {IS_NEAR_LIMIT} AND {IS_REAL_ACCOUNT}")
        .filter("user_id IS NOT NULL AND selection_id IS NOT NULL")
        .selectExpr("user_id AS actor", "selection_id AS place", "placed_ts AS moment")
    )
    cooccurrences = Encounters(singles, LINK_TOLERANCE)
    components, link_counts = run_concurrently(
        spark,
        lambda: connected_components(cooccurrences.spanning_edges()).toDF(
            "user_id", "ring"
        ),
        lambda: materialise(cooccurrences.partner_counts()).toDF(
            "user_id", "direct_links"
        ),
    )
    component_stats = components.groupBy("ring").agg(
        *to_aliased_columns({"group_id": "min(user_id)", "group_size": "count(*)"})
    )
    return (
        salted_join(components, component_stats, ["ring"], spread_by=["user_id"])
        .drop("ring")
        .join(link_counts, "user_id")
    )
