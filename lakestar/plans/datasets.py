"""Star schema for datasets. It mirrors the model star schema and shares its date dimension.

There is no download threshold: every loaded dataset is included.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.classify import popularity_tier
from lakestar.functions.keys import date_key, surrogate_key
from lakestar.functions.measures import age_in_days, per_thousand
from lakestar.functions.times import date_literal
from lakestar.plans import staging
from lakestar.plans.tagging import with_author_type


def build_dataset_dimension(
    datasets: DataFrame, run_date: date, major_labs: DataFrame | None = None
) -> DataFrame:
    """Build one row per dataset with its current attributes. ``datasets`` holds the latest record for each dataset."""
    return with_author_type(datasets, major_labs, "dataset_id").select(
        surrogate_key("dataset_id").alias("dataset_key"),
        "dataset_id",
        "author",
        "author_type",
        "paper_id",
        popularity_tier().alias("popularity_tier"),
        age_in_days(F.col("created_at"), date_literal(run_date)).alias(
            "dataset_age_days"
        ),
        "created_at",
        "updated_at",
        "first_ingested_at",
        "ingested_at",
    )


def build_daily_dataset_activity(raw: DataFrame) -> DataFrame:
    """Build one row per dataset and load date from that day's latest record.

    ``likes_per_1k_downloads`` is null when there are no downloads.
    """
    downloads = F.col("downloads_count")
    records = staging.get_latest_per_day(
        raw, staging.DATASET_ID, (staging.AUTHOR, staging.DOWNLOADS, staging.LIKES)
    )
    return records.select(
        "dataset_id",
        "activity_date",
        surrogate_key("dataset_id", "activity_date").alias("activity_id"),
        surrogate_key("dataset_id").alias("dataset_key"),
        date_key("activity_date").alias("activity_date_key"),
        "author",
        popularity_tier().alias("popularity_tier"),
        downloads,
        "likes_count",
        F.when(downloads > 0, per_thousand(F.col("likes_count"), downloads)).alias(
            "likes_per_1k_downloads"
        ),
        "ingested_at",
    )
