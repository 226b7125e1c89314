"""Data quality checks, audits and build comparisons."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.checks import (
    ERROR_AFTER_HOURS,
    WARN_AFTER_HOURS,
    union_violations,
    check_freshness,
    run_checks,
    select_checks,
)
from lakestar.operators.compare import compare_by_key, compare_rows
from lakestar.plans import audits, quality
from lakestar.plans.build import get_warehouse_checks
from lakestar.plans.dimensions import model_dimension
from lakestar.plans.facts import build_activity_rows
from lakestar.plans.staging import filter_loaded_before, stage_datasets, stage_models
from lakestar.plans.tagging import tag_models
from lakestar.queries import scenario
from lakestar.queries.scenario import (
    MONTHLY_RUNS,
    RUN_DATE,
    RUN_TIME,
    create_temp_warehouse,
    derive_staged_models,
)
from lakestar.sources.inputs import FEEDS, Inputs
from lakestar.sources.scratch import checkpoint


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_time: datetime = RUN_TIME,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Check raw table freshness. By default, report a warning after 24 hours without a load and an error after 48.

    One row per raw table, with its latest load time, that load's age and a ``status``. A table that has never been
    loaded is an error.
    """
    inputs = Inputs(spark, data_dir)
    tables = {f"raw_{feed}": inputs[f"raw_{feed}"] for feed in FEEDS}
    return check_freshness(tables, check_time, warn_after_hours, error_after_hours)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on staged models: key, downloads and accepted tasks.

    One row per check, with its failure count and ``status``. Unknown tasks only warn, because the source often adds
    new ones. Use ``Check.violations`` to get the failing rows.
    """
    checked_columns = dict.fromkeys(check.column for check in quality.STAGING_CHECKS)
    staged = checkpoint(
        derive_staged_models(Inputs(spark, data_dir)).select(*checked_columns)
    )
    return run_checks(spark, quality.STAGING_CHECKS, {"stg_models": staged}).drop(
        "table_name"
    )


def mart_checks(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (),
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Check the star schema after the three monthly runs: keys, referential integrity, ranges and recency.

    One row per check, with its failure count and ``status``; ``tables`` and ``kinds`` filter which checks run.
    Use ``Check.violations`` to get the failing rows and the failure reason.
    """
    checks = select_checks(quality.get_star_schema_checks(RUN_DATE), tables, kinds)
    required_tables = {table for check in checks for table, _ in check.needs()}
    return run_checks(
        spark,
        checks,
        scenario.build_star_schema(Inputs(spark, data_dir), names=required_tables),
    ).drop("severity")


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that fail any staging or star schema check to an audit table for troubleshooting.

    The audit table stores each full row. The result lists the check, the offending value and the affected model.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = scenario.build_star_schema(inputs, inputs["major_labs"])
    warehouse.store("stg_models", derive_staged_models(inputs))
    violations = warehouse.store(
        "check_violations", union_violations(get_warehouse_checks(RUN_TIME), warehouse)
    )
    return violations.withColumn(
        "model_id", F.get_json_object("row", "$.model_id")
    ).drop("row")


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows whose model, author, task or date is missing from the rebuilt dimensions.

    The fact table retains history while dimensions are overwritten, so models dropped from staging leave orphans.
    """
    return quality.orphans(scenario.build_star_schema(Inputs(spark, data_dir)))


def unaccepted_task_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the task tags that trigger the accepted-values warning, and how much of the catalogue they account for.

    ``fixable`` marks tags that differ from an accepted value only in case or leading and trailing spaces.
    """
    return quality.unaccepted_tasks(derive_staged_models(Inputs(spark, data_dir)))


def bad_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing, unparseable and negative raw values that staging would silently default or drop.

    The rows are written to the audit table ``bad_raw_rows``; the result counts them by file, field and problem.
    """
    invalid_rows = audits.find_invalid_rows(Inputs(spark, data_dir).raw_feeds())
    return audits.count_findings(
        create_temp_warehouse(spark).store("bad_raw_rows", invalid_rows)
    )


def duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs duplicated within a load, distinguishing exact duplicates from conflicting records.

    The duplicates conflict if ``document_count`` is greater than 1.
    """
    return audits.repeated_keys(Inputs(spark, data_dir).raw_feeds())


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, distinct and duplicate values in each parsed scalar column of both staging tables."""
    inputs = Inputs(spark, data_dir)
    excluded_columns = (
        "tags_raw",
        "ingested_at",
        "source_file",
        "loaded_at",
        "model_name_audit",
    )
    staged = {
        "stg_models": derive_staged_models(inputs),
        "stg_datasets": stage_datasets(inputs["raw_datasets"], RUN_TIME),
    }
    return audits.profile_columns(
        {name: df.drop(*excluded_columns) for name, df in staged.items()}
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source's top-level fields and JSON types, and when each was first and last seen.

    The raw layer does not enforce a document schema, so this report is where schema drift becomes visible.
    """
    return audits.field_inventory(Inputs(spark, data_dir).raw_feeds())


def raw_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw models with staging, counting each row as missing a key, superseded, below threshold or staged.

    One row per file, with four counts that sum to its row count.
    """
    return audits.reconcile_staging(Inputs(spark, data_dir)["raw_models"])


def stale_staged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged models that are stale because an older fetch was loaded after a newer one.

    Staging deduplicates by load time, so a late or reloaded file takes precedence. Each row identifies that file
    and its lag.
    """
    return audits.find_stale_models(Inputs(spark, data_dir)["raw_models"])


def daily_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load status, late-arriving rows and freshness at midnight for each feed and day.

    Days without a load are included. A row is late if it was loaded more than 24 hours after it was fetched.
    """
    return audits.load_health(Inputs(spark, data_dir).raw_feeds())


def compare_fact_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally loaded fact table with a full refresh.

    One row per combination of values that occurs more often on one ``side`` than on the other.
    """
    inputs = Inputs(spark, data_dir)
    incremental = scenario.load_fact_monthly(inputs, create_temp_warehouse(spark))
    refreshed = build_activity_rows(
        tag_models(derive_staged_models(inputs), RUN_DATE), RUN_DATE
    )
    columns = [
        "model_id",
        "author",
        "pipeline_tag",
        "library_name",
        "popularity_tier",
        "downloads_count",
        "likes_count",
    ]
    return compare_rows(
        incremental, refreshed, columns, sides=("incremental", "full_refresh")
    )


def compare_model_builds(
    spark: SparkSession, data_dir: str, old_run_time: datetime = MONTHLY_RUNS[-2]
) -> DataFrame:
    """List the models that were added, removed or changed since an earlier build of the model dimension.

    For a changed model, ``changed_columns`` lists the columns that differ.
    """
    raw = Inputs(spark, data_dir)["raw_models"]
    old_dim, new_dim = (
        model_dimension(tag_models(stage_models(df, run_time), run_time.date()))
        for df, run_time in (
            (filter_loaded_before(raw, old_run_time), old_run_time),
            (raw, RUN_TIME),
        )
    )
    columns = [
        "author",
        "created_at",
        "domain_group",
        "library_name",
        "model_name",
        "pipeline_tag",
        "popularity_tier",
        "tags_raw",
        "updated_at",
    ]
    tier_columns = {
        f"{side}_tier": F.col(side)["popularity_tier"] for side in ("old", "new")
    }
    return (
        compare_by_key(old_dim, new_dim, "model_id", columns)
        .withColumns(tier_columns)
        .drop("old", "new")
    )
