"""CLI command handlers. Handlers that run data quality checks return the resulting status."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators import checks
from lakestar.operators.joins import union_all
from lakestar.plans import build, facts, history, ingestion, quality
from lakestar.plans.archive import archive_models
from lakestar.plans.reports.dashboard import REPORTS
from lakestar.plans.retraction import retract_files
from lakestar.queries.index import QUERIES
from lakestar.sources.files import create_file_stream_reader
from lakestar.sources.inputs import (
    FEEDS,
    RAW_SCHEMA,
    SCHEMAS,
    TASK_CATEGORIES_SCHEMA,
    Inputs,
)
from lakestar.sources.landing import LandingZone
from lakestar.sources.scratch import checkpoint
from lakestar.sources.seeds import read_seed
from lakestar.sources.tables import create_empty_df
from lakestar.sources.warehouse import LAYERS, LiveWarehouse, Warehouse, open_warehouse
from lakestar.streaming.current import AuthorTotals, DailyFact, LatestModels
from lakestar.streaming.job import StreamJob
from lakestar.streaming.loading import FileLoader
from lakestar.streaming.monitors import DomainWindows, TierMilestones
from lakestar.streaming.versions import ModelVersions

STREAM_JOBS = {
    "latest_models": LatestModels,
    "author_totals": AuthorTotals,
    "daily_fact": DailyFact,
    "model_versions": ModelVersions,
    "domain_windows": DomainWindows,
    "tier_milestones": TierMilestones,
}


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize a new warehouse from existing raw tables, without copying them."""
    Warehouse(spark, options.warehouse).adopt_raw_tables(Inputs(spark, options.inputs))


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Write selected catalogue entries to the landing zone as date-partitioned JSON Lines."""
    inputs = Inputs(spark, options.inputs)
    zone = LandingZone(spark, options.landing)
    for feed in options.feeds:
        defaults = ingestion.DAILY_SELECTIONS[feed]
        limit = None if options.all else options.limit or defaults.limit
        selection = replace(
            defaults,
            limit=limit,
            sort_by=options.sort_by,
            descending=options.descending,
            tag=options.tag,
        )
        ingestion.ingest(zone, inputs[f"catalog_{feed}"], feed, options.at, selection)


def load(spark: SparkSession, options: Namespace) -> None:
    """Append newly landed files to the raw tables, and quarantine invalid records."""
    zone = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    load_results = (
        ingestion.load_new_files(zone, warehouse, feed, options.at, options.days)
        for feed in FEEDS
    )
    _write_or_show(
        union_all(load_results).filter("NOT skipped").drop("skipped"), options
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Load landed files as a stream. Use either this or the load command on a warehouse, not both."""
    loader = FileLoader(Warehouse(spark, options.warehouse))
    _run_stream(
        loader,
        LandingZone(spark, options.landing).stream_lines(options.batch_bytes),
        options,
    )


def build_warehouse(spark: SparkSession, options: Namespace) -> str | None:
    """Build the staging, history, dimension and fact tables from the raw tables, and test them."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = warehouse.raw_tables()
    config = _load_build_rules(warehouse, options)
    build.build_tables(
        warehouse,
        raw,
        config,
        options.at,
        options.full_refresh,
        options.only or build.BUILD_STEPS,
    )
    return (
        None
        if options.only
        else build.check_warehouse(warehouse, options.at, options.all_dimensions).status
    )


def publish(spark: SparkSession, options: Namespace) -> str:
    """Build and test the star schema, and publish it to a live warehouse unless a test reports an error."""
    sandbox = Warehouse(spark, options.warehouse)
    live = LiveWarehouse(spark, options.live)
    raw = sandbox.table("raw_models")
    config = _load_build_rules(sandbox, options)
    return build.build_and_publish(sandbox, live, raw, config, options.at).status


def day(spark: SparkSession, options: Namespace) -> str:
    """Run the daily pipeline: ingest, load, check freshness, build and test."""
    inputs = Inputs(spark, options.inputs)
    warehouse = Warehouse(spark, options.warehouse)
    catalogs = {feed: inputs[f"catalog_{feed}"] for feed in FEEDS}
    zone = LandingZone(spark, options.landing)
    schedule = build.DailySchedule(options.at, options.at, options.at)
    outcomes = build.run_day(
        warehouse, zone, catalogs, _load_build_rules(warehouse, options), schedule
    )
    return checks.most_severe_status(outcome.status for outcome in outcomes)


def daily_fact(spark: SparkSession, options: Namespace) -> None:
    """Refresh the daily fact table (one row per model and day), or backfill a date range."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.finish_change()
    fact = warehouse.table("fact_model_daily")
    raw = warehouse.raw_history("models")
    if options.days:
        facts.backfill_daily_activity(fact, raw, tuple(options.days))
    else:
        facts.refresh_daily_activity(
            fact,
            raw if "archived_models" in warehouse else warehouse.table("raw_models"),
        )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Move superseded raw models to the archive, so that staging no longer reads them."""
    print(
        f"{archive_models(Warehouse(spark, options.warehouse), options.before)} rows archived"
    )


def retract(spark: SparkSession, options: Namespace) -> None:
    """Retract loaded model files, restate downstream tables, and output the changes."""
    _write_or_show(
        retract_files(Warehouse(spark, options.warehouse), options.paths, options.at),
        options,
    )


def replay_history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the model SCD tables from raw data, as if a snapshot had run every night."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.finish_change()
    raw = warehouse.raw_history("models")
    warehouse.store(
        "scd_models_nightly",
        history.build_nightly_versions(history.build_nightly_states(raw)),
    )
    warehouse.store(
        "scd_model_popularity", history.build_popularity_versions(raw, options.tracked)
    )


def run_tests(spark: SparkSession, options: Namespace) -> str:
    """Run the data tests, optionally filtered by layer, table or kind."""
    warehouse = open_warehouse(spark, options.warehouse)
    tables = [
        *options.tables,
        *(name for layer in options.layers for name in LAYERS[layer]),
    ]
    selected_checks = checks.select_checks(
        build.get_warehouse_checks(options.at, options.all_dimensions),
        tables,
        options.kinds,
    )
    outcome = checks.report_results(
        checkpoint(checks.run_checks(spark, selected_checks, warehouse))
    )
    _write_or_show(
        (
            checks.union_violations(selected_checks, warehouse)
            if options.violations
            else outcome.results
        ),
        options,
    )
    return outcome.status


def integrity(spark: SparkSession, options: Namespace) -> str:
    """Check referential integrity between the fact table and all four dimensions, without publishing."""
    warehouse = open_warehouse(spark, options.warehouse)
    outcome = checks.report_results(
        checkpoint(quality.summarize_referential_integrity(warehouse))
    )
    _write_or_show(
        quality.orphans(warehouse) if options.violations else outcome.results, options
    )
    return outcome.status


def freshness(spark: SparkSession, options: Namespace) -> str:
    """Check how long ago each raw table was last loaded."""
    tables = {
        f"raw_{feed}": df
        for feed, df in Warehouse(spark, options.warehouse).raw_feeds().items()
    }
    outcome = checks.report_results(
        checkpoint(
            checks.check_freshness(
                tables, options.at, options.warn_after, options.error_after
            )
        )
    )
    _write_or_show(outcome.results, options)
    return outcome.status


def stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table incrementally by streaming raw model rows from a directory of Parquet files."""
    warehouse = Warehouse(spark, options.warehouse)
    job_class = STREAM_JOBS[options.job]
    lookups = [_load_task_categories(warehouse)] if job_class is DailyFact else []
    job = job_class(spark, f"{warehouse.root}/streams/{options.job}", *lookups)
    _run_stream(
        job,
        create_file_stream_reader(spark, RAW_SCHEMA, options.batch_bytes).parquet(
            options.source
        ),
        options,
    )
    _write_or_show(job.result(), options)


def report(spark: SparkSession, options: Namespace) -> None:
    """Generate a report or an audit from the stored tables."""
    _write_or_show(
        REPORTS[options.name](open_warehouse(spark, options.warehouse)), options
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query with the stored tables registered as views."""
    open_warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options)


def list_tables(spark: SparkSession, options: Namespace) -> None:
    """List the stored tables with their layers and row counts."""
    warehouse = open_warehouse(spark, options.warehouse)
    _write_or_show(
        build.count_table_rows(warehouse, warehouse.names()).orderBy(
            "layer", "table_name"
        ),
        options,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files, and print the directories that its last two versions no longer reference."""
    warehouse = open_warehouse(spark, options.warehouse)
    if isinstance(warehouse, LiveWarehouse):
        raise ValueError(
            f"{warehouse.root} is read by release, and a release may still need any of its folders"
        )
    warehouse.finish_change()
    for folder in (
        warehouse.table(options.table).compact().unused_folders(keep_versions=2)
    ):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables, in a temporary warehouse."""
    _write_or_show(QUERIES[options.name](spark, options.inputs), options)


def _load_task_categories(warehouse: Warehouse) -> DataFrame:
    if "task_categories" in warehouse:
        return warehouse["task_categories"]
    return create_empty_df(warehouse.spark, TASK_CATEGORIES_SCHEMA)


def _load_build_rules(warehouse: Warehouse, options: Namespace) -> build.BuildConfig:
    paths = {
        "task_categories": options.task_categories,
        "major_labs": options.major_labs,
    }
    seeds = {
        name: read_seed(warehouse.spark, path, SCHEMAS[name])
        for name, path in paths.items()
        if path
    }
    lookups = {"task_categories": _load_task_categories(warehouse)} | seeds
    return build.BuildConfig(
        **lookups,
        min_downloads=options.min_downloads,
        keeps_departed=options.keep_departed,
    )


def _run_stream(job: StreamJob, source_df: DataFrame, options: Namespace) -> None:
    if options.every:
        job.start(source_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(source_df)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
