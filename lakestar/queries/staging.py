"""Queries for the staging and intermediate layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakestar.functions.text import normalize_label
from lakestar.plans import staging
from lakestar.plans.tagging import tag_models
from lakestar.queries.scenario import RUN_TIME, iter_monthly_runs, create_temp_warehouse
from lakestar.sources.inputs import Inputs


def parse_model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw model document into typed columns, tolerating malformed values.

    One row per raw row. Unparseable counts default to 0, unparseable timestamps and tag lists become null, and a
    document that is not a JSON object yields no fields. Invalid values never fail the job.
    """
    return staging.parse_models(Inputs(spark, data_dir)["raw_models"])


def stg_models(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    min_downloads: int = staging.MIN_DOWNLOADS,
) -> DataFrame:
    """Parse and write each model's latest record, if that record meets the download threshold.

    These staged models feed the star schema and the current-state reports.
    """
    staged = staging.stage_models(
        Inputs(spark, data_dir)["raw_models"], run_time, min_downloads
    )
    return create_temp_warehouse(spark).store("stg_models", staged)


def stg_models_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the staged models over three monthly runs, parsing only the newly loaded rows in each.

    The result matches ``stg_models``. For previously loaded rows, a run reads only the load time column.
    """
    staging_table = create_temp_warehouse(spark).table("stg_models")
    for run_time, raw in iter_monthly_runs(Inputs(spark, data_dir)):
        staging.refresh_staged_models(staging_table, raw, run_time)
    return staging_table.read()


def stg_datasets(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse and write every raw dataset record that has an ID.

    A dataset appears once for each time it was loaded, and there is no download threshold.
    """
    staged = staging.stage_datasets(Inputs(spark, data_dir)["raw_datasets"], run_time)
    return create_temp_warehouse(spark).store("stg_datasets", staged)


def int_models_tagged(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the staged models enriched with domain, popularity tier, author type, age and likes per 1,000 downloads.

    The business rules are applied once here to keep all marts consistent.
    """
    inputs = Inputs(spark, data_dir)
    tagged = tag_models(
        staging.stage_models(inputs["raw_models"], run_time),
        run_time.date(),
        inputs["major_labs"],
    )
    return create_temp_warehouse(spark).store("int_models_tagged", tagged)


def latest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest record per dataset, so totals do not count a dataset once per load.

    Each row also includes the dataset's load count and when it was first loaded.
    """
    return staging.get_latest_datasets(Inputs(spark, data_dir)["raw_datasets"])


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each catalogue model's author, task and library labels, so variants are grouped together.

    Labels are lowercased and trimmed; null or empty labels become ``Unknown``.
    """
    return Inputs(spark, data_dir)["catalog_models"].select(
        "id",
        normalize_label("author").alias("author_clean"),
        normalize_label("pipeline_tag").alias("task_clean"),
        normalize_label("library_name").alias("library_clean"),
    )
