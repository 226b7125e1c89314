"""Streaming jobs, each replaying a full input table in three batches with a restart after every batch."""

from pyspark.sql import DataFrame, SparkSession

from lakestar.queries.scenario import create_temp_landing_zone, create_temp_warehouse
from lakestar.sources.inputs import Inputs
from lakestar.sources.scratch import create_scratch_folder
from lakestar.streaming.current import AuthorTotals, DailyFact, LatestModels
from lakestar.streaming.job import StreamJob
from lakestar.streaming.loading import FileLoader, LineLoader
from lakestar.streaming.monitors import DomainWindows, TierMilestones
from lakestar.streaming.replay import NUM_DELIVERIES, delivery_number, replay
from lakestar.streaming.versions import ModelVersions


def _replay_raw_models(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Inputs(job.spark, data_dir)["raw_models"], "ingested_at")


def stream_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of landed lines into raw tables exactly once, despite redelivery and restarts.

    One row per non-blank line, read back from the raw and quarantine tables.
    """
    return replay(
        LineLoader(spark, create_scratch_folder(spark)),
        Inputs(spark, data_dir)["landing_lines"],
        "landed_at",
    )


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing zone and load each file into a warehouse's raw tables when it arrives.

    One row per file, with its loaded and rejected line counts.
    """
    landing_zone = create_temp_landing_zone(spark)
    loader = FileLoader(create_temp_warehouse(spark))
    lines = Inputs(spark, data_dir)["landing_lines"]
    delivery_column = delivery_number(lines, "landed_at")
    for delivery_index in range(NUM_DELIVERIES):
        landing_zone.restore(lines.filter(delivery_column == delivery_index))
        loader.catch_up(landing_zone.stream_lines())
    return loader.result()


def stream_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each model's latest record, handling out-of-order arrivals.

    Models below the download threshold are retained, with ``is_staged`` set to false.
    """
    return _replay_raw_models(
        LatestModels(spark, create_scratch_folder(spark)), data_dir
    )


def stream_author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update author totals and tiers, retracting the contributions of superseded records.

    Totals and maximums can therefore decrease, and authors with no remaining models are removed.
    """
    return _replay_raw_models(
        AuthorTotals(spark, create_scratch_folder(spark)), data_dir
    )


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming records into the daily fact table by model and date, enriched with task names.

    A newer record replaces the existing row, or deletes it if the record is below the download threshold. There is
    no cutoff for late-arriving records.
    """
    job = DailyFact(
        spark, create_scratch_folder(spark), Inputs(spark, data_dir)["task_categories"]
    )
    return _replay_raw_models(job, data_dir).select(
        "model_id",
        "activity_date",
        "activity_id",
        "pipeline_tag",
        "task_display_name",
        "popularity_tier",
        "downloads_count",
        "likes_count",
        "ingested_at",
    )


def stream_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's version history (SCD Type 2), inserting late-arriving records in chronological order.

    One row per model and last-modified timestamp, valid until the model's next version.
    """
    return _replay_raw_models(
        ModelVersions(spark, create_scratch_folder(spark)), data_dir
    )


def stream_domain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetched records and count them per domain in sliding seven-day windows.

    Records loaded more than 72 hours after they were fetched are routed to a separate table instead.
    """
    return _replay_raw_models(
        DomainWindows(spark, create_scratch_folder(spark)), data_dir
    )


def stream_tier_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a model first reaches a higher popularity tier.

    A model's initial tier triggers no alert. An earlier record that arrives late corrects or retracts the alert.
    """
    return _replay_raw_models(
        TierMilestones(spark, create_scratch_folder(spark)), data_dir
    )
