"""Dashboard reports on catalogue rankings, market share and adoption trends.

Current-state reports read the staged models, and trend reports read the daily fact table. Download counts are
snapshots, not increments, so weekly and monthly aggregates use only each model's latest row in the period.
"""

from pyspark.sql import DataFrame, SparkSession

from lakestar.plans.dimensions import task_dimension
from lakestar.plans.reports import catalog, market, movements, trends
from lakestar.plans.staging import AUTHOR, LIBRARY, LIKES, TASK, get_latest_datasets
from lakestar.plans.tagging import tag_models
from lakestar.queries.scenario import (
    RUN_DATE,
    daily_fact,
    derive_staged_models,
    build_star_schema,
    derive_tagged_models,
)
from lakestar.sources.inputs import Inputs
from lakestar.sources.scratch import checkpoint


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model, author, library, download and like counts by domain, popularity tier and author type.

    Every subtotal is included; ``All`` marks a rolled-up column.
    """
    return market.totals_cube(derive_tagged_models(Inputs(spark, data_dir)))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 authors by downloads, with their market share and top model."""
    return market.leading_authors(derive_tagged_models(Inputs(spark, data_dir)))


def task_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tasks by downloads, overall and within their domain.

    Each row also includes the exact median and 90th percentile of likes per 1,000 downloads across the task's models.
    """
    inputs = Inputs(spark, data_dir)
    tagged = tag_models(derive_staged_models(inputs), RUN_DATE)
    models = checkpoint(
        tagged.select(
            "pipeline_tag", "downloads_count", "likes_count", "likes_per_1k_downloads"
        )
    )
    return market.ranked_tasks(
        task_dimension(models, inputs["task_categories"]), models
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure author concentration in each domain: top-five share, Herfindahl index and Gini index."""
    return market.concentration(derive_staged_models(Inputs(spark, data_dir)))


def creation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current models by domain and creation quarter, and report each cohort's size and performance."""
    return market.quarterly_cohorts(derive_staged_models(Inputs(spark, data_dir)))


def download_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staged models by downloads, with a cumulative share that shows how concentrated usage is.

    ``in_head`` marks the top models needed to reach 80 percent of all downloads.
    """
    return market.pareto_curve(derive_staged_models(Inputs(spark, data_dir)))


def domain_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month trends by domain and author type from the stored star schema.

    ``growth`` compares downloads with the previous calendar month, and is null if the group had no row that month.
    """
    inputs = Inputs(spark, data_dir)
    return trends.monthly_domain_trend(build_star_schema(inputs, inputs["major_labs"]))


def library_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each library's monthly download share and rank, along with its share in the previous month."""
    return trends.monthly_library_share(daily_fact(Inputs(spark, data_dir), LIBRARY))


def top_models_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten models by downloads for each month and task, with their share of the task total."""
    return trends.monthly_task_leaders(
        daily_fact(Inputs(spark, data_dir), TASK, AUTHOR)
    )


def generative_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly share of models and downloads for generative tasks.

    The task lookup defines which tasks are generative; tasks it does not classify count as ``unknown``.
    """
    inputs = Inputs(spark, data_dir)
    return trends.weekly_generative_share(
        daily_fact(inputs, TASK), inputs["task_categories"]
    )


def trending_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten models by relative download growth for each week and domain."""
    return trends.weekly_risers(daily_fact(Inputs(spark, data_dir), TASK))


def task_daily_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of models and downloads per task, with a seven-day moving average.

    A model's latest row is forward-filled for up to six days, so a missed load does not look like a drop in usage.
    """
    return trends.daily_task_adoption(daily_fact(Inputs(spark, data_dir), TASK))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month model transitions for each pair of popularity tiers.

    A model with no row in a month is ``Absent`` for that month, so entries and exits are also counted.
    """
    return trends.monthly_tier_moves(daily_fact(Inputs(spark, data_dir)))


def task_growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each task's monthly change in downloads to separate real adoption from churn in the fetched list.

    One row per month and task, with downloads for both months, downloads of models that entered, exited or moved
    between tasks, and the change among retained models.
    """
    return trends.monthly_task_growth(daily_fact(Inputs(spark, data_dir), TASK))


def model_download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas in downloads and likes between consecutive snapshots of each model."""
    return movements.level_changes(daily_fact(Inputs(spark, data_dir), LIKES))


def library_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model migrations between libraries, ignoring spelling-only changes."""
    return movements.library_moves(daily_fact(Inputs(spark, data_dir), LIBRARY))


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streaks of consecutive load dates on which each model appears in the fetched list.

    One row per model and streak. A day with no loads does not end a streak.
    """
    return movements.streaks(daily_fact(Inputs(spark, data_dir)))


def leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top 20 models, with entries, exits and rank changes since the previous load date."""
    return movements.leaderboard(daily_fact(Inputs(spark, data_dir)))


def download_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a model's downloads are at least three times its median over the previous 14 days."""
    return movements.spikes(daily_fact(Inputs(spark, data_dir)))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models, datasets and downloads for each tag, such as a licence, language or topic."""
    inputs = Inputs(spark, data_dir)
    return catalog.tag_totals(inputs["catalog_models"], inputs["catalog_datasets"])


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag pairs that co-occur on at least five models, such as a library with a task or licence.

    ``lift`` is greater than 1 if the tags co-occur more often than expected by chance.
    """
    return catalog.tag_associations(Inputs(spark, data_dir)["catalog_models"])


def dataset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged models to the datasets referenced in their tags, to show which datasets drive the most downloads.

    Includes both unreferenced datasets and referenced datasets that were never loaded.
    """
    inputs = Inputs(spark, data_dir)
    return catalog.dataset_demand(
        derive_staged_models(inputs), get_latest_datasets(inputs["raw_datasets"])
    )


def author_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each author's models, datasets and papers in one profile."""
    inputs = Inputs(spark, data_dir)
    return catalog.author_profiles(
        derive_staged_models(inputs), get_latest_datasets(inputs["raw_datasets"])
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse's coverage of the full catalogue for each domain, by models and by downloads.

    Only the top models are fetched, so coverage indicates how representative the reports are. Also counts the staged
    models that have since been removed from the catalogue.
    """
    inputs = Inputs(spark, data_dir)
    return catalog.coverage(inputs["catalog_models"], derive_staged_models(inputs))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the author, task and library labels that differ only in case or leading and trailing spaces.

    The dimensions match labels exactly, so each variant is aggregated separately. ``usual_spelling`` is the variant
    used by the most models.
    """
    return catalog.spelling_variants(Inputs(spark, data_dir)["catalog_models"])
