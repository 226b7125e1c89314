"""Dimension tables of the star schema. Each is fully rebuilt from the tagged models on every run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.classify import author_tier, domain_group
from lakestar.functions.keys import date_key, surrogate_key
from lakestar.functions.measures import rounded_mean
from lakestar.functions.text import TAG_FACETS, UNKNOWN, classify_tag, distinct_tags
from lakestar.functions.times import quarter_label, year_month
from lakestar.operators.calendar import date_spine
from lakestar.operators.ranking import rollup_with_modes

CALENDAR_START = date(2020, 1, 1)
NO_DESCRIPTION = "No description"


def with_dimension_keys(models: DataFrame) -> DataFrame:
    """Add the model, author and task surrogate keys without joining the dimensions."""
    return models.withColumns(
        {
            "model_key": surrogate_key("model_id"),
            "author_key": surrogate_key("author"),
            "task_key": surrogate_key("pipeline_tag"),
        }
    )


def author_dimension(tagged: DataFrame) -> DataFrame:
    """Build one row per author with totals, first and last activity, most frequent task and library, and tier."""
    authors = rollup_with_modes(
        tagged.filter(F.col("author").isNotNull()),
        by=["author", "author_type"],
        measures={
            "total_models": (F.sum, F.lit(1)),
            "total_downloads": (F.sum, F.col("downloads_count")),
            "total_likes": (F.sum, F.col("likes_count")),
            "max_model_downloads": (F.max, F.col("downloads_count")),
            "first_model_date": (F.min, F.col("created_at")),
            "last_activity_date": (F.max, F.col("updated_at")),
        },
        modes={"primary_task": "pipeline_tag", "primary_library": "library_name"},
    )
    return authors.fillna(UNKNOWN, ["primary_task", "primary_library"]).select(
        surrogate_key("author").alias("author_key"),
        F.col("author").alias("author_name"),
        "author_type",
        "total_models",
        "total_downloads",
        "total_likes",
        rounded_mean(F.col("total_downloads"), F.col("total_models")).alias(
            "avg_downloads_per_model"
        ),
        "max_model_downloads",
        "first_model_date",
        "last_activity_date",
        "primary_task",
        "primary_library",
        author_tier().alias("author_tier"),
    )


def task_dimension(models: DataFrame, task_categories: DataFrame) -> DataFrame:
    """Build one row per task in use, with totals and the lookup's display name and description where available."""
    tasks = (
        models.filter(F.col("pipeline_tag").isNotNull())
        .groupBy("pipeline_tag")
        .agg(
            F.count("*").alias("model_count"),
            F.sum("downloads_count").alias("total_downloads"),
            F.sum("likes_count").alias("total_likes"),
        )
    )
    return tasks.join(task_categories, "pipeline_tag", "left").select(
        surrogate_key("pipeline_tag").alias("task_key"),
        "pipeline_tag",
        F.coalesce("display_name", "pipeline_tag").alias("task_display_name"),
        domain_group().alias("domain_group"),
        F.coalesce("description", F.lit(NO_DESCRIPTION)).alias("task_description"),
        "model_count",
        "total_downloads",
        rounded_mean(F.col("total_downloads"), F.col("model_count")).alias(
            "avg_downloads"
        ),
        "total_likes",
    )


def model_dimension(tagged: DataFrame) -> DataFrame:
    """Build one row per model with its current attributes and its author and task foreign keys."""
    return with_dimension_keys(tagged).select(
        "model_key",
        "model_id",
        "model_name",
        "author",
        "author_key",
        "pipeline_tag",
        "task_key",
        "library_name",
        "domain_group",
        "popularity_tier",
        "author_type",
        "tags_raw",
        "model_age_days",
        "created_at",
        "updated_at",
        "ingested_at",
    )


def build_tag_bridge(models: DataFrame) -> DataFrame:
    """Build a bridge table with one row per model and tag, to filter and group facts by tag through ``model_key``.

    ``tag_kind`` is one of the ``TAG_FACETS``; a model with no tags in a facet gets one row with a null tag.
    ``weight`` sums to 1 per model and facet, so a weighted sum over one facet counts each download once.
    """
    model_tags = models.select(
        surrogate_key("model_id").alias("model_key"),
        distinct_tags("tags_raw").alias("tags"),
    )
    model_facets = model_tags.withColumn("tag_kind", F.explode(F.lit(list(TAG_FACETS))))
    facet_tags = model_facets.withColumn(
        "tags", F.filter("tags", lambda tag: classify_tag(tag) == F.col("tag_kind"))
    )
    weight = 1 / F.greatest(F.size("tags"), F.lit(1))
    return facet_tags.select(
        "model_key",
        F.explode_outer("tags").alias("tag"),
        "tag_kind",
        weight.alias("weight"),
    )


def date_dimension(
    spark: SparkSession, last: date, first: date = CALENDAR_START
) -> DataFrame:
    """Build one row per day. ``day_of_week`` starts at 0 for Sunday; ``week_of_year`` is the ISO week."""
    day = F.col("day")
    return date_spine(spark, first, last).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.dayname(day).alias("day_name_short"),
        F.weekofyear(day).alias("week_of_year"),
        (F.weekday(day) < 5).alias("is_weekday"),
        year_month(day).alias("year_month"),
        quarter_label(day).alias("quarter_label"),
    )
