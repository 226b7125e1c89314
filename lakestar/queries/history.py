"""SCD Type 2 history of models and authors, and the queries built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakestar.plans import history
from lakestar.plans.dimensions import author_dimension
from lakestar.plans.staging import refresh_staged_models
from lakestar.plans.tagging import with_author_type, with_domain_and_tier
from lakestar.queries.scenario import iter_monthly_runs, create_temp_warehouse
from lakestar.sources.inputs import Inputs
from lakestar.sources.scratch import materialize


def scd_models_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the staged models over three monthly runs, preserving the history that the model dimension overwrites.

    Returns one row per version. A version opens when a model appears or its last-modified time advances, and closes
    when the next one opens or the model is removed from staging.
    """
    warehouse = create_temp_warehouse(spark)
    for run_time, raw in iter_monthly_runs(Inputs(spark, data_dir)):
        staged = refresh_staged_models(warehouse.table("stg_models"), raw, run_time)
        history.snapshot_models(
            warehouse.table("scd_dim_models"), with_domain_and_tier(staged), run_time
        )
    return warehouse["scd_dim_models"]


def scd_authors_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the author dimension over three monthly runs, to track changes in each author's tier and focus.

    Authors have no modification time, so a version opens at the run that detects a change in tier, primary task or
    primary library.
    """
    warehouse = create_temp_warehouse(spark)
    for run_time, raw in iter_monthly_runs(Inputs(spark, data_dir)):
        staged = refresh_staged_models(warehouse.table("stg_models"), raw, run_time)
        authors = author_dimension(with_author_type(staged))
        history.snapshot_authors(warehouse.table("scd_dim_authors"), authors, run_time)
    return warehouse["scd_dim_authors"]


def scd_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store the history that nightly snapshots would have produced, using the raw data.

    Runs in a single pass instead of once per night. ``opened_at`` is the midnight at which a version would have opened.
    """
    versions = history.build_nightly_versions(
        history.build_nightly_states(Inputs(spark, data_dir)["raw_models"])
    )
    return create_temp_warehouse(spark).store("scd_models_nightly", versions)


def scd_popularity_history(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = ("downloads_count",)
) -> DataFrame:
    """Store the history of each model's downloads and tier, which a snapshot based on last-modified time misses.

    A version opens at the midnight after a day on which a ``tracked`` column changed.
    """
    versions = history.build_popularity_versions(
        Inputs(spark, data_dir)["raw_models"], tracked
    )
    return create_temp_warehouse(spark).store("scd_model_popularity", versions)


def scd_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nightly versions whose validity intervals have no start, end before they start, overlap or follow a gap.

    These problems come from the source's modification times and would distort any point-in-time report.
    """
    states = history.build_nightly_states(Inputs(spark, data_dir)["raw_models"])
    return history.interval_problems(history.build_nightly_versions(states))


def tiers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the models and downloads in each popularity tier as of the start of each past week."""
    return history.weekly_tier_mix(
        history.build_popularity_versions(Inputs(spark, data_dir)["raw_models"])
    )


def fact_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily fact row to the nightly model version that was valid at its ingestion time (an as-of join).

    No rows are dropped or duplicated. ``tier_differs`` flags rows where the history lags behind the downloads.
    """
    states = materialize(
        history.build_nightly_states(Inputs(spark, data_dir)["raw_models"])
    )
    return history.activity_with_versions(
        states.filter("is_present"), history.build_nightly_versions(states)
    )
