"""The intermediate layer: enrich staged models with classifications and derived measures."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.classify import (
    DEFAULT_MAJOR_LABS,
    author_type,
    domain_group,
    popularity_tier,
)
from lakestar.functions.measures import age_in_days, per_thousand
from lakestar.functions.times import date_literal
from lakestar.operators.joins import lookup_join


def with_author_type(
    df: DataFrame, major_labs: DataFrame | None = None, key: str = "model_id"
) -> DataFrame:
    """Add ``author_type``. ``major_labs`` has one row per ``author``; if omitted, the default labs are used."""
    author = F.col("author")
    if major_labs is None:
        return df.withColumn(
            "author_type", author_type(author, author.isin(*DEFAULT_MAJOR_LABS))
        )
    joined = lookup_join(
        df, major_labs.selectExpr("author", "true AS _is_lab"), "author", key
    )
    return joined.select(
        *df.columns, author_type(author, F.col("_is_lab")).alias("author_type")
    )


def with_domain_and_tier(models: DataFrame) -> DataFrame:
    """Add ``domain_group`` and ``popularity_tier``."""
    return models.withColumns(
        {"domain_group": domain_group(), "popularity_tier": popularity_tier()}
    )


def with_measures(models: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``model_age_days``, measured on ``as_of_date``, and ``likes_per_1k_downloads``."""
    return models.withColumns(
        {
            "model_age_days": age_in_days(F.col("created_at"), as_of_date),
            "likes_per_1k_downloads": per_thousand(
                F.col("likes_count"), F.col("downloads_count")
            ),
        }
    )


def tag_models(
    staged: DataFrame, run_date: date, major_labs: DataFrame | None = None
) -> DataFrame:
    """Add domain, popularity tier, author type, age on ``run_date`` and likes per thousand downloads."""
    return with_measures(
        with_author_type(with_domain_and_tier(staged), major_labs),
        date_literal(run_date),
    )
