"""Run schedule and setup helpers shared by the queries."""

from collections.abc import Collection, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.documents import Field
from lakestar.functions.times import time_literal
from lakestar.plans import facts
from lakestar.plans.build import (
    DIMENSIONS,
    DailySchedule,
    BuildConfig,
    build_dimensions,
)
from lakestar.plans.staging import DOWNLOADS, filter_loaded_before, stage_models
from lakestar.plans.tagging import tag_models
from lakestar.session import run_concurrently
from lakestar.sources.inputs import TASK_CATEGORIES_SCHEMA, Inputs
from lakestar.sources.landing import LandingZone
from lakestar.sources.scratch import create_scratch_folder
from lakestar.sources.tables import create_empty_df
from lakestar.sources.warehouse import FACT_TABLE, Warehouse

MONTHLY_RUNS = (datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1))
RUN_TIME = MONTHLY_RUNS[-1]
RUN_DATE = RUN_TIME.date()
INGESTION_DAY = DailySchedule(
    fetch=datetime(2025, 3, 9, 6),
    load=datetime(2025, 3, 9, 7),
    build=datetime(2025, 3, 9, 8),
)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark))


def create_temp_landing_zone(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone that lasts until the application ends."""
    return LandingZone(spark, create_scratch_folder(spark))


def create_warehouse_with_raw_tables(inputs: Inputs) -> Warehouse:
    """Create a temporary warehouse initialized with the raw tables from ``inputs``."""
    warehouse = create_temp_warehouse(inputs.spark)
    warehouse.adopt_raw_tables(inputs)
    return warehouse


def rules(inputs: Inputs) -> BuildConfig:
    """Return a build config that uses the lookup tables from ``inputs``."""
    return BuildConfig(inputs["task_categories"], inputs["major_labs"])


def filter_visible_to_run(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return the raw rows visible to a monthly run. The final run gets all rows, even those with a null load time."""
    return raw if run_time == RUN_TIME else filter_loaded_before(raw, run_time)


def iter_monthly_runs(inputs: Inputs) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp of each monthly run and the raw models visible to it."""
    raw = inputs["raw_models"]
    return (
        (run_time, filter_visible_to_run(raw, run_time)) for run_time in MONTHLY_RUNS
    )


def run_number(
    timestamp_column: str, run_times: tuple[datetime, ...] = MONTHLY_RUNS
) -> Column:
    """Return the 1-based position in ``run_times`` of the value in ``timestamp_column``."""
    return F.array_position(
        F.array(*map(time_literal, run_times)), F.col(timestamp_column)
    ).cast("int")


def derive_staged_models(inputs: Inputs) -> DataFrame:
    """Compute the staged models for the final run directly from the inputs."""
    return stage_models(inputs["raw_models"], RUN_TIME)


def derive_tagged_models(inputs: Inputs) -> DataFrame:
    """Compute the tagged models for the final run directly from the inputs."""
    return tag_models(derive_staged_models(inputs), RUN_DATE, inputs["major_labs"])


def daily_fact(inputs: Inputs, *extra_fields: Field) -> DataFrame:
    """Compute the daily fact rows, with only the columns derived from downloads and ``extra_fields``."""
    return facts.build_daily_activity(
        inputs["raw_models"], values=(DOWNLOADS, *extra_fields)
    )


def load_fact_monthly(
    inputs: Inputs, warehouse: Warehouse, full_refresh: bool = False
) -> DataFrame:
    """Load the activity fact table for each monthly run and return its final contents."""
    for run_time, raw in iter_monthly_runs(inputs):
        facts.load_activity(
            warehouse.table(FACT_TABLE),
            facts.make_tagged_source(raw, run_time),
            run_time,
            full_refresh,
        )
    return warehouse[FACT_TABLE]


def build_star_schema(
    inputs: Inputs,
    major_labs: DataFrame | None = None,
    names: Collection[str] = DIMENSIONS,
) -> Warehouse:
    """Build a warehouse with facts from all monthly runs and the named dimensions as of the final run.

    Uses an empty task lookup, so tasks are not enriched with display labels.
    """
    spark = inputs.spark
    warehouse = create_temp_warehouse(inputs.spark)

    def load_dimensions() -> None:
        tagged = warehouse.store(
            "int_models_tagged",
            tag_models(derive_staged_models(inputs), RUN_DATE, major_labs),
        )
        build_dimensions(
            warehouse,
            tagged,
            BuildConfig(create_empty_df(spark, TASK_CATEGORIES_SCHEMA)),
            RUN_TIME,
            names,
        )

    run_concurrently(
        spark, load_dimensions, lambda: load_fact_monthly(inputs, warehouse)
    )
    return warehouse
