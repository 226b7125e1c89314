"""Registry of named reports that can be generated from a persisted warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakestar.plans import audits, estimates, history, quality
from lakestar.plans.learning import engagement, segments
from lakestar.plans.reports import market, movements, trends
from lakestar.sources.warehouse import Warehouse

ReportFn = Callable[[Warehouse], DataFrame]


def _report_from_tables(
    report_fn: Callable[..., DataFrame], *table_names: str
) -> ReportFn:
    return lambda warehouse: report_fn(*(warehouse[name] for name in table_names))


def _report_from_feeds(audit_fn: Callable[[audits.Feeds], DataFrame]) -> ReportFn:
    return lambda warehouse: audit_fn(warehouse.raw_feeds())


REPORTS: dict[str, ReportFn] = {
    # Reports that require a warehouse build.
    "overview_totals": _report_from_tables(market.totals_cube, "int_models_tagged"),
    "top_authors": _report_from_tables(market.leading_authors, "int_models_tagged"),
    "task_ranking": _report_from_tables(
        market.ranked_tasks, "dim_tasks", "int_models_tagged"
    ),
    "author_concentration": _report_from_tables(market.concentration, "stg_models"),
    "creation_cohorts": _report_from_tables(market.quarterly_cohorts, "stg_models"),
    "download_pareto": _report_from_tables(market.pareto_curve, "stg_models"),
    "domain_monthly_trend": trends.monthly_domain_trend,
    "likes_regression": _report_from_tables(engagement.expected_likes, "stg_models"),
    "inflated_download_scores": _report_from_tables(
        engagement.inflation_scores, "int_models_tagged"
    ),
    "author_segments": _report_from_tables(segments.segment_authors, "dim_authors"),
    "orphan_fact_rows": quality.orphans,
    "unaccepted_task_values": _report_from_tables(
        quality.unaccepted_tasks, "stg_models"
    ),
    # Reports that require the daily fact table.
    "library_monthly_share": _report_from_tables(
        trends.monthly_library_share, "fact_model_daily"
    ),
    "top_models_per_task": _report_from_tables(
        trends.monthly_task_leaders, "fact_model_daily"
    ),
    "generative_weekly_share": _report_from_tables(
        trends.weekly_generative_share, "fact_model_daily", "task_categories"
    ),
    "trending_models": _report_from_tables(trends.weekly_risers, "fact_model_daily"),
    "task_daily_adoption": _report_from_tables(
        trends.daily_task_adoption, "fact_model_daily"
    ),
    "tier_transitions": _report_from_tables(
        trends.monthly_tier_moves, "fact_model_daily"
    ),
    "task_growth_breakdown": _report_from_tables(
        trends.monthly_task_growth, "fact_model_daily"
    ),
    "model_download_changes": _report_from_tables(
        movements.level_changes, "fact_model_daily"
    ),
    "library_migrations": _report_from_tables(
        movements.library_moves, "fact_model_daily"
    ),
    "listing_streaks": _report_from_tables(movements.streaks, "fact_model_daily"),
    "leaderboard_moves": _report_from_tables(movements.leaderboard, "fact_model_daily"),
    "download_spikes": _report_from_tables(movements.spikes, "fact_model_daily"),
    "approx_download_quantiles": _report_from_tables(
        estimates.download_percentiles, "fact_model_daily"
    ),
    # Reports that require the replayed SCD history tables.
    "scd_interval_check": _report_from_tables(
        history.interval_problems, "scd_models_nightly"
    ),
    "tiers_as_of": _report_from_tables(history.weekly_tier_mix, "scd_model_popularity"),
    "fact_version_lookup": _report_from_tables(
        history.activity_with_versions, "fact_model_daily", "scd_models_nightly"
    ),
    # Reports that require only the raw tables.
    "bad_raw_values": _report_from_feeds(
        lambda feeds: audits.count_findings(audits.find_invalid_rows(feeds))
    ),
    "duplicate_raw_keys": _report_from_feeds(audits.repeated_keys),
    "raw_schema_drift": _report_from_feeds(audits.field_inventory),
    "daily_load_health": _report_from_feeds(audits.load_health),
    "raw_staging_reconciliation": lambda warehouse: audits.reconcile_staging(
        warehouse.raw_history("models")
    ),
    "stale_staged_models": lambda warehouse: audits.find_stale_models(
        warehouse.raw_history("models")
    ),
}
