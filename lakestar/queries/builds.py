"""End-to-end scheduled pipeline runs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.times import date_literal
from lakestar.operators.checks import ERROR, WARN
from lakestar.operators.joins import union_all
from lakestar.plans import build
from lakestar.plans.quality import summarize_referential_integrity
from lakestar.queries import scenario
from lakestar.queries.scenario import INGESTION_DAY, MONTHLY_RUNS, RUN_TIME
from lakestar.sources.inputs import FEEDS, Inputs
from lakestar.sources.scratch import create_scratch_folder
from lakestar.sources.warehouse import FACT_TABLE, LiveWarehouse, Warehouse


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a warehouse over three monthly runs, from the raw tables to the star schema and its history.

    Returns one row per run and table, with the table's layer and its row count after that run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = scenario.create_temp_warehouse(spark)
    feeds = inputs.raw_feeds()
    rules = scenario.rules(inputs)
    row_counts = []
    for run_time in MONTHLY_RUNS:
        raw = {
            feed: scenario.filter_visible_to_run(df, run_time)
            for feed, df in feeds.items()
        }
        build.build_warehouse(warehouse, raw, rules, run_time)
        row_counts.append(
            build.count_table_rows(warehouse).select(
                date_literal(run_time.date()).alias("run_date"), "*"
            )
        )
    return union_all(row_counts)


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema monthly in a sandbox, and publish it only if no data quality check reports an error.

    Returns one row per run: error and warning counts, whether it was published, and sandbox and live row counts after it.
    """
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark)
    sandbox = Warehouse(spark, f"{root}/sandbox")
    live = LiveWarehouse(spark, f"{root}/live")
    rules = scenario.rules(inputs)
    run_summaries = []
    for run_time, raw in scenario.iter_monthly_runs(inputs):
        previous_release = live.release
        outcome = build.build_and_publish(sandbox, live, raw, rules, run_time)
        check_summary = outcome.results.agg(
            date_literal(run_time.date()).alias("run_date"),
            F.count_if(F.col("status") == ERROR).cast("int").alias("failed_checks"),
            F.count_if(F.col("status") == WARN).cast("int").alias("warned_checks"),
            F.lit(live.release > previous_release).alias("published"),
        )
        row_counts = {
            "sandbox_fact_rows": _row_count_literal(sandbox, FACT_TABLE),
            "live_fact_rows": _row_count_literal(live, FACT_TABLE),
            "live_model_rows": _row_count_literal(live, "dim_models"),
        }
        run_summaries.append(check_summary.withColumns(row_counts))
    return union_all(run_summaries)


def star_integrity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``checked_publish``, but an orphaned foreign key to any of the four dimensions also blocks publishing.

    Returns one row per run and foreign key: the number of fact rows with that key, of orphaned rows, and of distinct
    missing keys, plus whether the run was published and the live fact table's row count after it.
    """
    inputs = Inputs(spark, data_dir)
    root = create_scratch_folder(spark)
    sandbox = Warehouse(spark, f"{root}/sandbox")
    live = LiveWarehouse(spark, f"{root}/live")
    rules = replace(scenario.rules(inputs), tests_all_dimensions=True)
    run_summaries = []
    for run_time, raw in scenario.iter_monthly_runs(inputs):
        previous_release = live.release
        build.build_and_publish(sandbox, live, raw, rules, run_time)
        integrity = summarize_referential_integrity(sandbox).select(
            date_literal(run_time.date()).alias("run_date"), "*"
        )
        publish_status = {
            "published": F.lit(live.release > previous_release),
            "live_fact_rows": _row_count_literal(live, FACT_TABLE),
        }
        run_summaries.append(integrity.withColumns(publish_status))
    return union_all(run_summaries)


def _row_count_literal(warehouse: Warehouse, name: str) -> Column:
    return F.lit(warehouse[name].count() if name in warehouse else 0).cast("bigint")


def ingest_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, then run the daily pipeline once: fetch, land, load, snapshot, update the marts and validate.

    Returns one row per resulting fact row, with the run that wrote it, its author tier, its task name and its
    model's version count.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = scenario.create_warehouse_with_raw_tables(inputs)
    rules = scenario.rules(inputs)
    build.build_warehouse(warehouse, warehouse.raw_tables(), rules, RUN_TIME)
    catalogs = {feed: inputs[f"catalog_{feed}"] for feed in FEEDS}
    build.run_day(
        warehouse,
        scenario.create_temp_landing_zone(spark),
        catalogs,
        rules,
        INGESTION_DAY,
    )
    return build.read_enriched_activity(warehouse).select(
        "model_id",
        scenario.run_number("loaded_at", (RUN_TIME, INGESTION_DAY.build)).alias(
            "run_no"
        ),
        "activity_id",
        "downloads_count",
        "ingested_at",
        "author_tier",
        "task_display_name",
        "version_count",
    )
