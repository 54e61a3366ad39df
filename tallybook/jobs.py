"""Registry of jobs that can be run by name. Each takes a session and an input source, and returns a DataFrame."""

from tallybook.migration import lookup, mapping, parity, transfer
from tallybook.models import calibration, margins, sharps
from tallybook.models.declines import card_decline_model
from tallybook.payments import analysis, declines
from tallybook.plans import (
    audit,
    backfill,
    drill,
    merges,
    nightly,
    scope,
    staging,
    tie_out,
    upkeep,
)
from tallybook.quality import legs, lookups, marts, profiles
from tallybook.reports import estimates, finance, product, trends
from tallybook.risk import customers
from tallybook.streaming import deposits as deposit_streams
from tallybook.streaming import legs as leg_streams
from tallybook.streaming import replay

JOBS = (
    nightly.daily_refresh_run,
    nightly.daily_refresh_next_day,
    drill.daily_refresh_restart,
    tie_out.mart_tie_out,
    backfill.history_backfill,
    scope.refresh_day_list,
    scope.refresh_month_list,
    staging.staging_online,
    staging.staging_retail,
    staging.staging_canada,
    staging.staging_union_rows,
    upkeep.purge_refreshed_days,
    upkeep.stale_detail_days,
    upkeep.daily_detail_rollup,
    upkeep.recent_retention_swap,
    merges.merge_channel_day_totals,
    merges.latest_leg_upsert,
    audit.mart_audit,
    audit.mart_statistics,
    product.sport_groups,
    product.sport_names,
    product.market_groups,
    product.time_to_off_bands,
    product.bet_shape_labels,
    product.price_limit_bands,
    product.shop_labels,
    product.local_calendar,
    product.period_market_handle,
    product.display_names_detail_gate,
    finance.daily_base_measures,
    finance.expected_revenue,
    finance.override_margin_revenue,
    finance.matched_flagged_stake,
    finance.last_90_days_by_state,
    finance.costliest_bets,
    finance.promotion_cost,
    trends.monthly_hold_trend,
    trends.actual_vs_expected_margin,
    trends.top_events_by_week,
    estimates.approx_active_bettors,
    estimates.approx_stake_quantiles,
    estimates.approx_heavy_keys,
    declines.card_declines_table,
    declines.card_declines_both_cutoffs,
    analysis.decline_rates_by_issuer,
    analysis.decline_retry_recovery,
    analysis.betting_after_deposit,
    analysis.deposit_gateway_reconcile,
    mapping.flatten_identifier_map,
    mapping.mapping_target_collisions,
    lookup.identifier_lookup,
    lookup.table_mapping_coverage,
    lookup.missing_mapping_placeholders,
    lookup.mapping_log_by_file,
    transfer.apply_column_map,
    transfer.legs_conformed_union,
    transfer.legs_export_reload,
    parity.parallel_run_reconcile,
    parity.converted_staging_parity,
    parity.conversion_label_drift,
    parity.lookback_missed_days,
    parity.merge_scope_leftovers,
    parity.time_to_off_drift,
    parity.title_case_drift,
    legs.leg_validation,
    legs.reportable_leg_funnel,
    legs.bet_integrity_check,
    legs.load_lateness,
    profiles.profile_interval_audit,
    profiles.profile_double_count,
    lookups.risk_feature_coverage,
    lookups.retail_leg_key_collisions,
    lookups.risk_key_audit,
    lookups.ungrouped_markets,
    marts.mart_grain_check,
    customers.liability_at_placement,
    customers.customer_risk_summary,
    customers.linked_account_groups,
    calibration.price_calibration_fit,
    card_decline_model,
    margins.margin_fill_model,
    sharps.unreviewed_customer_scores,
    replay.stream_refresh_scope,
    replay.stream_daily_totals,
    replay.stream_corrected_totals,
    replay.stream_leg_risk_match,
    replay.stream_card_fees,
    replay.stream_decline_rate_windows,
    replay.stream_deposit_bursts,
)

# Maintenance tasks for published marts.
MART_MAINTENANCE_TASKS = {
    "audit": audit.write_audit,
    "statistics": audit.profile_marts,
    "compact": upkeep.compact_marts,
    "maintain": upkeep.maintain_marts,
    "tie-out": tie_out.tie_out,
}

# Streaming jobs, keyed by target table name.
STREAMS = {
    "refresh_scope": leg_streams.start_refresh_scope,
    "daily_totals": leg_streams.start_daily_totals,
    "corrected_totals": leg_streams.start_corrected_totals,
    "leg_margins": leg_streams.start_leg_risk_match,
    "card_fees": deposit_streams.start_card_fees,
    "decline_rates": deposit_streams.start_decline_rates,
    "deposit_bursts": deposit_streams.start_deposit_bursts,
}
