"""Warehouse maintenance: retracting loaded files and archiving history."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.documents import with_fields
from lakestar.operators.joins import union_all
from lakestar.plans.archive import archive_models
from lakestar.plans.build import build_dimensions, build_models
from lakestar.plans.facts import backfill_daily_activity
from lakestar.plans.retraction import retract_files
from lakestar.plans.staging import MODEL_ID
from lakestar.queries import scenario
from lakestar.queries.scenario import MONTHLY_RUNS, RUN_TIME
from lakestar.session import run_concurrently
from lakestar.sources.inputs import RAW_COLUMNS, Inputs

FAULTY_FOLDERS = (
    "bronze/models/year=2025/month=01/day=15/",
    "bronze/models/year=2025/month=02/day=28/",
)


def retract_loaded_files(
    spark: SparkSession, data_dir: str, paths: Collection[str] = FAULTY_FOLDERS
) -> DataFrame:
    """Build the staged models, author dimension and daily fact table, then retract the files under ``paths``.

    ``paths`` defaults to two daily partitions. One row per model, author or fact row that the retraction added,
    removed or changed, with its old and new downloads. Each table is identified by the name of the query that
    builds it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = scenario.create_warehouse_with_raw_tables(inputs)
    config = scenario.rules(inputs)

    def build_models_and_authors() -> None:
        tagged = build_models(
            warehouse, warehouse.table("raw_models"), config, RUN_TIME
        )
        build_dimensions(warehouse, tagged, config, RUN_TIME, ["dim_authors"])

    fact = warehouse.table("fact_model_daily")
    run_concurrently(
        spark,
        build_models_and_authors,
        lambda: backfill_daily_activity(fact, warehouse["raw_models"]),
    )
    change_log = retract_files(warehouse, paths, RUN_TIME).replace(
        "fact_model_daily", "fact_daily_backfill", "table_name"
    )
    return change_log.select(
        "table_name", "row_key", "change_type", "old_downloads", "new_downloads"
    )


def archive_raw_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTHLY_RUNS[:2]
) -> DataFrame:
    """Archive superseded raw model records older than each cutoff in turn (by default January 1, then February 1).

    Returns every stored row unchanged, with its model ID and whether it is ``active`` or in the ``archive``.
    Staging the active rows produces the same result as staging the full history.
    """
    warehouse = scenario.create_warehouse_with_raw_tables(Inputs(spark, data_dir))
    for cutoff in cutoffs:
        archive_models(warehouse, cutoff)
    locations = {"raw_models": "active", "archived_models": "archive"}
    dfs = (
        warehouse[name].withColumn("stored_in", F.lit(locations[name]))
        for name in locations
        if name in warehouse
    )
    return with_fields(union_all(dfs), MODEL_ID).select(
        "stored_in", "model_id", *RAW_COLUMNS
    )
