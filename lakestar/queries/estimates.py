"""Sketch-based and machine learning queries. Their results are estimates, not exact values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakestar.plans import estimates
from lakestar.plans.dimensions import author_dimension
from lakestar.plans.learning import engagement, forecast, segments, tasks
from lakestar.plans.staging import TASK
from lakestar.plans.tagging import tag_models
from lakestar.queries.scenario import (
    RUN_DATE,
    daily_fact,
    create_temp_warehouse,
    derive_staged_models,
)
from lakestar.sources.inputs import Inputs
from lakestar.sources.scratch import checkpoint, create_scratch_folder


def approx_active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct model and author counts for each domain per day, per month and overall.

    One small sketch is stored per day and domain, and longer periods are rolled up from those sketches alone.
    """
    sketches = estimates.build_daily_sketches(Inputs(spark, data_dir)["raw_models"])
    return estimates.estimate_active_counts(
        create_temp_warehouse(spark).store("daily_activity_sketches", sketches)
    )


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate four download percentiles per domain and month, to check whether the tier thresholds still fit."""
    return estimates.download_percentiles(daily_fact(Inputs(spark, data_dir), TASK))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tags on at least one percent of each month's raw model records, without counting the long tail."""
    return estimates.find_frequent_tags(Inputs(spark, data_dir)["raw_models"])


def predict_missing_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict a model's missing task from its library, architecture and tags.

    Returns one row per unlabelled or held-out model, scored by the saved classifier. Held-out rows measure its accuracy.
    """
    examples = checkpoint(
        tasks.build_task_examples(Inputs(spark, data_dir)["catalog_models"])
    )
    return tasks.infer_tasks(
        examples, f"{create_scratch_folder(spark)}/task_classifier"
    )


def forecast_downloads(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2025, 2, 15)
) -> DataFrame:
    """Forecast each model's downloads from its history before ``first_test_day``, and backtest on the remaining days.

    Each row has the forecast, the actual value, and the last known value as a naive baseline.
    """
    return forecast.backtest(daily_fact(Inputs(spark, data_dir)), first_test_day)


def likes_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress likes on downloads and domain, to find models with more or fewer likes than expected.

    ``like_ratio`` is above 1 for a model with more likes than expected.
    """
    return engagement.expected_likes(derive_staged_models(Inputs(spark, data_dir)))


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors by output, reach and likes into four segments, to complement the rule-based tiers."""
    return segments.segment_authors(
        author_dimension(
            tag_models(derive_staged_models(Inputs(spark, data_dir)), RUN_DATE)
        )
    )


def inflated_download_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged model for anomalously high downloads relative to its likes and age.

    The score is in robust standard deviations; ``is_suspect`` flags the outliers to review before relying on a ranking.
    """
    return engagement.inflation_scores(
        tag_models(derive_staged_models(Inputs(spark, data_dir)), RUN_DATE)
    )
