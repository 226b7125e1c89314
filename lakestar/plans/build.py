"""Scheduled jobs: build the warehouse, publish it after data quality checks, and run the daily pipeline.

Every write is atomic and idempotent. To recover from a failure at any point, rerun the same job with the
same timestamps.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import to_naive_utc
from lakestar.operators.checks import (
    ERROR,
    Check,
    CheckSummary,
    check_freshness,
    report_results,
    run_checks,
)
from lakestar.operators.increments import Source
from lakestar.operators.joins import lookup_join, union_all
from lakestar.operators.labels import decode_labels
from lakestar.operators.merge import keep_departed
from lakestar.plans import dimensions
from lakestar.plans.facts import load_activity
from lakestar.plans.history import snapshot_models
from lakestar.plans.ingestion import ingest, load_new_files
from lakestar.plans.quality import STAGING_CHECKS, get_star_schema_checks
from lakestar.plans.staging import (
    MIN_DOWNLOADS,
    refresh_staged_datasets,
    refresh_staged_models,
)
from lakestar.plans.tagging import tag_models
from lakestar.session import run_concurrently
from lakestar.sources.inputs import FEEDS
from lakestar.sources.landing import LandingZone
from lakestar.sources.warehouse import FACT_TABLE, LiveWarehouse, Warehouse, get_layer

DIMENSIONS = ("dim_authors", "dim_tasks", "dim_models", "dim_date")
STAR_SCHEMA = (*DIMENSIONS, FACT_TABLE)
PUBLISHED_TABLES = ("stg_models", "int_models_tagged", *STAR_SCHEMA)
BUILT_TABLES = ("task_categories", "stg_datasets", "scd_dim_models", *PUBLISHED_TABLES)
BUILD_STEPS = ("staging", "snapshot", "dimensions", "fact")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildConfig:
    """Reference data and settings for a warehouse build.

    ``major_labs`` is persisted in the warehouse. If omitted, the stored labs are used, falling back to the defaults.

    The fact table retains rows for models that drop out of staging. These orphaned rows fail the referential integrity
    checks unless ``keeps_departed`` retains the models, and their authors and tasks, in the dimensions. The checks
    cover model keys; ``tests_all_dimensions`` extends them to author, task and date keys.
    """

    task_categories: DataFrame
    major_labs: DataFrame | None = None
    min_downloads: int = MIN_DOWNLOADS
    keeps_departed: bool = False
    tests_all_dimensions: bool = False


@dataclass(frozen=True)
class DailySchedule:
    """Run times for the three steps of the daily pipeline."""

    fetch: datetime
    load: datetime
    build: datetime


def build_models(
    warehouse: Warehouse,
    raw_models: Source,
    rules: BuildConfig,
    run_time: datetime,
    full_refresh: bool = False,
) -> DataFrame:
    """Write the staged and tagged models and return the latter. Downstream steps read these instead of the raw JSON."""
    staging_table = warehouse.table("stg_models")
    staged = refresh_staged_models(
        staging_table, raw_models, run_time, rules.min_downloads, full_refresh
    )
    if rules.major_labs is not None:
        warehouse.table("major_labs").overwrite(rules.major_labs)
    major_labs = warehouse["major_labs"] if "major_labs" in warehouse else None
    return warehouse.store(
        "int_models_tagged",
        tag_models(staged, to_naive_utc(run_time).date(), major_labs),
    )


def build_dimensions(
    warehouse: Warehouse,
    tagged: DataFrame,
    rules: BuildConfig,
    run_time: datetime,
    names: Collection[str] = DIMENSIONS,
) -> None:
    """Rebuild the dimensions listed in ``names``. They are independent, so they are written concurrently."""
    builders = {
        "dim_authors": (partial(dimensions.author_dimension, tagged), "author_key"),
        "dim_tasks": (
            partial(dimensions.task_dimension, tagged, rules.task_categories),
            "task_key",
        ),
        "dim_models": (partial(dimensions.model_dimension, tagged), "model_key"),
        "dim_date": (
            partial(
                dimensions.date_dimension,
                warehouse.spark,
                to_naive_utc(run_time).date(),
            ),
            None,
        ),
    }

    def write_dimension(name: str) -> None:
        build, key = builders[name]
        if key and rules.keeps_departed:
            keep_departed(warehouse.table(name), build(), key)
        else:
            warehouse.table(name).overwrite(build())

    run_concurrently(
        warehouse.spark,
        *(partial(write_dimension, name) for name in builders if name in names),
    )


def build_fact(
    warehouse: Warehouse,
    tagged: DataFrame,
    run_time: datetime,
    full_refresh: bool = False,
) -> None:
    """Load the activity fact table. Run this after the dimensions, so the referenced dimension rows already exist."""
    load_activity(warehouse.table(FACT_TABLE), lambda _: tagged, run_time, full_refresh)


def get_warehouse_checks(
    run_time: datetime, all_dimensions: bool = False
) -> list[Check]:
    """Return the post-build data quality checks for staging and the star schema."""
    return [
        *STAGING_CHECKS,
        *get_star_schema_checks(to_naive_utc(run_time).date(), all_dimensions),
    ]


def check_warehouse(
    warehouse: Warehouse, run_time: datetime, all_dimensions: bool = False
) -> CheckSummary:
    """Validate the stored tables and write the results to ``check_results``, using the run time as ``run_id``."""
    run_id = int(f"{to_naive_utc(run_time):%Y%m%d%H%M%S}")
    checks = get_warehouse_checks(run_time, all_dimensions)
    results = run_checks(warehouse.spark, checks, warehouse).withColumn(
        "run_id", F.lit(run_id)
    )
    results_table = warehouse.table("check_results").replace_partitions(
        results, [run_id], clustered=True
    )
    return report_results(results_table.read([run_id]))


def build_tables(
    warehouse: Warehouse,
    raw: Mapping[str, Source],
    rules: BuildConfig,
    run_time: datetime,
    full_refresh: bool = False,
    steps: Collection[str] = BUILD_STEPS,
) -> None:
    """Run the selected steps in ``BUILD_STEPS`` order. Each step reads the stored output of upstream steps.

    ``full_refresh`` reprocesses all raw rows and rebuilds the fact table from the current models; the SCD Type 2
    history is always preserved.
    """
    if unknown := set(steps) - set(BUILD_STEPS):
        raise ValueError(f"there is no build step named {', '.join(sorted(unknown))}")
    warehouse.finish_change()
    if "staging" in steps:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("task_categories").overwrite(rules.task_categories),
            lambda: build_models(
                warehouse, raw["models"], rules, run_time, full_refresh
            ),
            lambda: refresh_staged_datasets(
                warehouse.table("stg_datasets"), raw["datasets"], run_time, full_refresh
            ),
        )
    tagged = warehouse["int_models_tagged"]
    if "snapshot" in steps:
        snapshot_models(warehouse.table("scd_dim_models"), tagged, run_time)
    if "dimensions" in steps:
        build_dimensions(
            warehouse,
            tagged,
            replace(rules, task_categories=warehouse["task_categories"]),
            run_time,
        )
    if "fact" in steps:
        build_fact(warehouse, tagged, run_time, full_refresh)


def build_warehouse(
    warehouse: Warehouse,
    raw: Mapping[str, Source],
    rules: BuildConfig,
    run_time: datetime,
    full_refresh: bool = False,
) -> CheckSummary:
    """Build all tables from each feed's raw table and validate them. Failed checks do not roll back the build."""
    build_tables(warehouse, raw, rules, run_time, full_refresh)
    return check_warehouse(warehouse, run_time, rules.tests_all_dimensions)


def build_and_publish(
    sandbox: Warehouse,
    live: LiveWarehouse,
    raw_models: Source,
    rules: BuildConfig,
    run_time: datetime,
) -> CheckSummary:
    """Write-audit-publish the star schema: build in ``sandbox``, then publish to ``live`` unless checks report an error."""
    sandbox.finish_change()
    sandbox.table("task_categories").overwrite(rules.task_categories)
    tagged = build_models(sandbox, raw_models, rules, run_time)
    build_dimensions(sandbox, tagged, rules, run_time)
    build_fact(sandbox, tagged, run_time)
    summary = check_warehouse(sandbox, run_time, rules.tests_all_dimensions)
    if summary.status == ERROR:
        _log.warning(
            "tests have failed, so %s stays at release %d", live.root, live.release
        )
    else:
        live.publish(sandbox, PUBLISHED_TABLES)
    return summary


def run_day(
    warehouse: Warehouse,
    zone: LandingZone,
    catalogs: Mapping[str, DataFrame],
    rules: BuildConfig,
    times: DailySchedule,
) -> tuple[CheckSummary, CheckSummary]:
    """Ingest each feed's daily catalog extract into the landing zone, load the new files, and build the warehouse.

    Returns the source freshness and data quality summaries. The results of both are also persisted.
    """
    for feed in FEEDS:
        ingest(zone, catalogs[feed], feed, times.fetch)
    run_concurrently(
        warehouse.spark,
        *(partial(load_new_files, zone, warehouse, feed, times.load) for feed in FEEDS),
    )

    raw = warehouse.raw_tables()
    freshness = check_freshness(
        {f"raw_{feed}": table.read() for feed, table in raw.items()}, times.build
    )
    return report_results(
        warehouse.store("source_freshness", freshness)
    ), build_warehouse(warehouse, raw, rules, times.build)


def count_table_rows(
    warehouse: Warehouse, names: Sequence[str] = BUILT_TABLES
) -> DataFrame:
    """Return ``table_name``, ``layer`` and ``row_count`` per stored table as of this call, even if evaluated later."""
    # Add one placeholder row per table so empty tables also get a count.
    placeholders = warehouse.spark.range(len(names), numPartitions=1).toDF("number")
    indexed_tables = (
        warehouse[name].selectExpr(f"{index} AS number")
        for index, name in enumerate(names)
    )
    counts = (
        union_all([placeholders, *indexed_tables])
        .groupBy("number")
        .agg((F.count("*") - 1).alias("row_count"))
    )
    return decode_labels(
        counts, ["table_name", "layer"], [(name, get_layer(name)) for name in names]
    )


def read_enriched_activity(warehouse: Warehouse) -> DataFrame:
    """Read the fact table enriched with author tier, task display name and model version count."""
    authors = warehouse["dim_authors"].select("author_key", "author_tier")
    tasks = warehouse["dim_tasks"].select("task_key", "task_display_name")
    version_counts = (
        warehouse["scd_dim_models"]
        .groupBy("model_id")
        .agg(F.count("*").alias("version_count"))
    )
    enriched = lookup_join(
        lookup_join(warehouse[FACT_TABLE], authors, "author_key", "model_id"),
        tasks,
        "task_key",
        "model_id",
    )
    return enriched.join(version_counts, "model_id", "left").fillna(0, "version_count")
