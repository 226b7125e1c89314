"""Dimension and fact tables of the star schema."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.merge import keep_departed
from lakestar.plans import datasets, dimensions, facts
from lakestar.plans.build import build_models
from lakestar.plans.staging import get_latest_datasets
from lakestar.queries import scenario
from lakestar.queries.scenario import (
    RUN_DATE,
    RUN_TIME,
    create_temp_warehouse,
    run_number,
)
from lakestar.sources.inputs import Inputs
from lakestar.sources.warehouse import FACT_TABLE


def dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the author dimension: staged model totals per author and the resulting author tier.

    Each row also includes the author's first and last activity, and their most frequent task and library.
    """
    authors = dimensions.author_dimension(
        scenario.derive_tagged_models(Inputs(spark, data_dir))
    )
    return create_temp_warehouse(spark).store("dim_authors", authors)


def dim_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the task dimension: totals for each task tag in use, with display labels from the lookup table.

    Tasks missing from the lookup fall back to their tag as the display name.
    """
    inputs = Inputs(spark, data_dir)
    tasks = dimensions.task_dimension(
        scenario.derive_staged_models(inputs), inputs["task_categories"]
    )
    return create_temp_warehouse(spark).store("dim_tasks", tasks)


def dim_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model dimension: each staged model's current state, with author and task foreign keys."""
    models = dimensions.model_dimension(
        scenario.derive_tagged_models(Inputs(spark, data_dir))
    )
    return create_temp_warehouse(spark).store("dim_models", models)


def dim_models_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the model dimension over three monthly runs, using soft deletes to avoid orphaned fact rows.

    A model that is no longer in staging keeps its last row, with ``is_active`` set to false.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for run_time, raw in scenario.iter_monthly_runs(inputs):
        tagged = build_models(warehouse, raw, scenario.rules(inputs), run_time)
        keep_departed(
            warehouse.table("dim_models"),
            dimensions.model_dimension(tagged),
            "model_key",
        )
    return warehouse["dim_models"]


def dim_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset dimension: each dataset's current state, classified by the same rules as models."""
    inputs = Inputs(spark, data_dir)
    df = datasets.build_dataset_dimension(
        get_latest_datasets(inputs["raw_datasets"]), RUN_DATE, inputs["major_labs"]
    )
    return create_temp_warehouse(spark).store("dim_datasets", df)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    first: date = dimensions.CALENDAR_START,
    last: date | None = None,
) -> DataFrame:
    """Write the date dimension: one row per day, by default from 2020 through the day after the latest load."""
    if last is None:
        latest_load = (
            Inputs(spark, data_dir)["raw_models"].agg(F.max("ingested_at")).first()[0]
        )
        one_day = timedelta(days=1)
        last = (
            min(latest_load.date(), date.max - one_day) + one_day
            if latest_load
            else RUN_DATE
        )
    return create_temp_warehouse(spark).store(
        "dim_date", dimensions.date_dimension(spark, last, first)
    )


def bridge_model_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-tag bridge table, so dashboards can slice the fact table by licence, language or topic.

    One row per staged model and tag. A model's weights sum to 1 within each tag type, with a null tag for types it
    lacks, so a weighted aggregation over one type counts each download once.
    """
    bridge = dimensions.build_tag_bridge(
        scenario.derive_staged_models(Inputs(spark, data_dir))
    )
    return create_temp_warehouse(spark).store("bridge_model_tags", bridge)


def fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity fact table from scratch, as in an initial load or full refresh.

    One row per staged model, with its measures and its model, author, task and load date keys.
    """
    fact = create_temp_warehouse(spark).table(FACT_TABLE)
    tagged_source = facts.make_tagged_source(
        Inputs(spark, data_dir)["raw_models"], RUN_TIME
    )
    facts.load_activity(fact, tagged_source, RUN_TIME, full_refresh=True)
    return fact.read().drop("loaded_at")


def fact_incremental(
    spark: SparkSession, data_dir: str, full_refresh: bool = False
) -> DataFrame:
    """Load the activity fact table over three monthly runs, merging only rows past the high-water mark.

    Existing rows are retained when their model changes or leaves staging, so the table accumulates history. With
    ``full_refresh``, every run rebuilds the table instead.
    """
    return scenario.load_fact_monthly(
        Inputs(spark, data_dir), create_temp_warehouse(spark), full_refresh
    ).drop("loaded_at")


def fact_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table over three monthly runs with schema evolution.

    The second run adds ``domain_group``; the third adds ``author_type`` and omits ``library_name``. The table is
    never rebuilt: added columns are null in older rows, and omitted columns are null in newer rows.
    """
    inputs = Inputs(spark, data_dir)
    fact = create_temp_warehouse(spark).table(FACT_TABLE)
    cols_v1 = facts.ACTIVITY_COLUMNS
    cols_v2 = (*cols_v1, "domain_group")
    cols_v3 = (*(name for name in cols_v2 if name != "library_name"), "author_type")
    for (run_time, raw), columns in zip(
        scenario.iter_monthly_runs(inputs), (cols_v1, cols_v2, cols_v3), strict=True
    ):
        facts.load_activity(
            fact,
            facts.make_tagged_source(raw, run_time, inputs["major_labs"]),
            run_time,
            columns=columns,
        )
    return fact.read().select(
        "activity_id",
        run_number("loaded_at").alias("run_no"),
        "model_id",
        "ingested_at",
        "downloads_count",
        "library_name",
        "domain_group",
        "author_type",
    )


def fact_daily_backfill(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Backfill the daily fact table from the full raw history, with one row per model and load date.

    This table feeds the trend reports. It is partitioned by date, so a range of ``days`` can be rebuilt
    independently.
    """
    fact = create_temp_warehouse(spark).table("fact_model_daily")
    facts.backfill_daily_activity(fact, Inputs(spark, data_dir)["raw_models"], days)
    return fact.read()


def fact_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily fact table over three monthly runs, parsing and writing only the new dates in each.

    The result matches ``fact_daily_backfill``. Unlike the activity fact table, it includes the days between runs.
    """
    fact = create_temp_warehouse(spark).table("fact_model_daily")
    for _, raw in scenario.iter_monthly_runs(Inputs(spark, data_dir)):
        facts.refresh_daily_activity(fact, raw)
    return fact.read()


def fact_dataset_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset activity history, with one row per dataset and load date."""
    df = datasets.build_daily_dataset_activity(Inputs(spark, data_dir)["raw_datasets"])
    return create_temp_warehouse(spark).store("fact_dataset_daily", df)


def fact_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and redelivered files into the daily fact table, keyed by model and date.

    Only the affected date partitions are rewritten. ``outcome`` indicates whether a row was ``replaced``,
    ``inserted`` or ``kept``.
    """
    inputs = Inputs(spark, data_dir)
    fact = create_temp_warehouse(spark).table("fact_model_daily")
    facts.backfill_daily_activity(fact, inputs["raw_models"])
    facts.merge_landed_days(fact, inputs["landing_lines"])
    merged = fact.read().select(
        *facts.DAILY_KEY,
        "author",
        "library_name",
        "downloads_count",
        "likes_count",
        "outcome"
    )
    return merged.fillna("kept", "outcome")


def fact_late_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = facts.FETCH_LOOKBACK
) -> DataFrame:
    """Load a fact table by fetch time over three monthly runs, with a lookback window for late-arriving files.

    ``lookback`` defaults to three days. One row per model and fetch; ``first_run`` is the run that inserted it.
    """
    fact = create_temp_warehouse(spark).table("fact_model_fetches")
    for run_time, raw in scenario.iter_monthly_runs(Inputs(spark, data_dir)):
        facts.load_fetches(fact, raw, run_time, lookback)
    return (
        fact.read()
        .withColumn("first_run", run_number("first_loaded_at"))
        .drop("first_loaded_at", "fetch_date")
    )
