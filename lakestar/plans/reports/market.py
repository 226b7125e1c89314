"""Current market share and ranking reports. ``models`` is the staged or tagged table, with one row per model."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.classify import POPULARITY_THRESHOLDS, author_tier, domain_group
from lakestar.functions.measures import label_with_max_score, to_wide_decimal
from lakestar.functions.times import to_utc_date, quarter_label
from lakestar.operators.ordered import (
    compute_cumulative_distribution,
    quantile,
    with_rank,
    with_running_totals,
)
from lakestar.operators.ranking import top_rows
from lakestar.sources.scratch import checkpoint

ALL = "All"


def totals_cube(tagged: DataFrame) -> DataFrame:
    """Aggregate every combination of domain, popularity tier and author type, labeling subtotals ``All``."""
    dims = ["domain_group", "popularity_tier", "author_type"]
    distinct_cols = ["author", "library_name"]
    metrics = {
        "models": F.count("*"),
        "downloads": F.sum("downloads_count"),
        "likes": F.sum("likes_count"),
    }
    # Pre-aggregate by author and by library so the cube does not expand every model row eightfold.
    pre_aggregated = tagged.groupingSets(
        [[*dims, column] for column in distinct_cols], *dims, *distinct_cols
    ).agg(
        *(
            F.when(F.grouping("author") == 1, expr).alias(name)
            for name, expr in metrics.items()
        )
    )
    cube = checkpoint(
        pre_aggregated.cube(*dims).agg(
            F.sum("models").alias("model_count"),
            F.count_distinct("author").alias("author_count"),
            F.count_distinct("library_name").alias("library_count"),
            F.sum("downloads").alias("total_downloads"),
            F.sum("likes").alias("total_likes"),
        )
    )
    grand_total = (
        cube.filter(F.coalesce(*dims).isNull()).select("total_downloads").scalar()
    )
    return cube.fillna(ALL, dims).withColumn(
        "download_share", F.try_divide("total_downloads", grand_total)
    )


def leading_authors(tagged: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top authors by downloads, with their share of all downloads and their most downloaded model."""
    totals = checkpoint(
        tagged.groupBy("author", "author_type").agg(
            F.count("*").alias("total_models"),
            F.sum("downloads_count").alias("total_downloads"),
            F.max("downloads_count").alias("flagship_downloads"),
            label_with_max_score("model_id", "downloads_count").alias(
                "flagship_model_id"
            ),
        )
    )
    ranked = top_rows(
        totals.filter(F.col("author").isNotNull()),
        [F.desc("total_downloads"), F.asc("author")],
        limit,
    )
    return ranked.select(
        F.col("author").alias("author_name"),
        "list_position",
        "author_type",
        author_tier().alias("author_tier"),
        "total_models",
        "total_downloads",
        F.try_divide(
            "total_downloads", totals.agg(F.sum("total_downloads")).scalar()
        ).alias("download_share"),
        "flagship_model_id",
        F.try_divide("flagship_downloads", "total_downloads").alias("flagship_share"),
    )


def ranked_tasks(tasks: DataFrame, tagged: DataFrame) -> DataFrame:
    """Rank tasks by downloads, overall and within each domain, and add exact engagement quantiles."""
    models_with_task = tagged.filter(F.col("pipeline_tag").isNotNull())
    engagement = (
        compute_cumulative_distribution(
            models_with_task, ["pipeline_tag"], "likes_per_1k_downloads"
        )
        .groupBy("pipeline_tag")
        .agg(
            quantile(0.5).alias("median_engagement"),
            quantile(0.9).alias("p90_engagement"),
        )
    )
    totals = tasks.select(
        "pipeline_tag",
        "task_display_name",
        "domain_group",
        "model_count",
        "total_downloads",
    )
    scoped_totals = totals.withColumn(
        "scope", F.explode(F.array(F.lit(ALL), "domain_group"))
    )
    is_overall = F.col("scope") == ALL
    ranked = (
        with_rank(scoped_totals, ["scope"], "total_downloads", "rank", "share")
        .groupBy(totals.columns)
        .agg(
            F.max_by("rank", is_overall).alias("overall_rank"),
            F.min_by("rank", is_overall).alias("domain_rank"),
            F.min_by("share", is_overall).alias("domain_share"),
        )
    )
    return ranked.join(engagement, "pipeline_tag", "left")


def concentration(models: DataFrame) -> DataFrame:
    """Measure download concentration across authors per domain: top-five share, Herfindahl index and Gini index."""
    author_totals = (
        models.filter(F.col("author").isNotNull())
        .groupBy(domain_group().alias("domain_group"), "author")
        .agg(F.sum("downloads_count").alias("downloads"))
    )
    # Tied authors occupy consecutive ranks, so their terms can be summed in closed form.
    value, n_tied, n_below, n_authors = (
        F.col(name) for name in ("value", "rows", "rows_before", "rows_overall")
    )
    n_above = n_authors - n_below - n_tied
    n_in_top_five = F.greatest(F.lit(0), F.least(n_tied, 5 - n_above))
    downloads = F.sum(value * n_tied)
    total = downloads.cast("double")
    by_domain = compute_cumulative_distribution(
        author_totals, ["domain_group"], "downloads"
    ).groupBy("domain_group")
    return by_domain.agg(
        F.sum(n_tied).alias("author_count"),
        downloads.alias("total_downloads"),
        F.try_divide(F.sum(value * n_in_top_five), total).alias("top5_share"),
        F.try_divide(F.sum(F.pow(value, 2) * n_tied), total * total).alias("hhi"),
        F.try_divide(
            F.sum(to_wide_decimal(value * n_tied) * (n_below - n_above)),
            total * F.sum(n_tied),
        ).alias("gini"),
    )


def quarterly_cohorts(models: DataFrame) -> DataFrame:
    """Compute counts and download metrics for current models by domain and creation quarter."""
    cohort_cols = ["domain_group", "quarter_start"]
    with_cohort = models.filter(F.col("created_at").isNotNull()).withColumns(
        {
            "domain_group": domain_group(),
            "quarter_start": F.trunc(to_utc_date("created_at"), "quarter"),
        }
    )
    downloads = F.col("value")
    row_count = F.col("rows")
    popular_count = F.when(
        downloads >= POPULARITY_THRESHOLDS["Popular"], row_count
    ).otherwise(0)
    cohorts = (
        compute_cumulative_distribution(with_cohort, cohort_cols, "downloads_count")
        .groupBy(*cohort_cols)
        .agg(
            F.sum(row_count).alias("model_count"),
            F.sum(downloads * row_count).alias("total_downloads"),
            quantile(0.5).alias("median_downloads"),
            (F.sum(popular_count) / F.sum(row_count)).alias("popular_share"),
        )
    )
    running_total = F.sum("model_count").over(
        Window.partitionBy("domain_group").orderBy("quarter_start")
    )
    return cohorts.select(
        *cohort_cols,
        quarter_label("quarter_start").alias("quarter_label"),
        "model_count",
        running_total.alias("cumulative_models"),
        "total_downloads",
        "median_downloads",
        "popular_share",
    )


def pareto_curve(models: DataFrame, head: Fraction = Fraction(4, 5)) -> DataFrame:
    """Rank models by downloads with a cumulative share; ``in_head`` flags those needed to reach the ``head`` share."""
    counts = models.select("model_id", "downloads_count", F.lit(1).alias("models"))
    order_by = [F.desc("downloads_count"), F.asc("model_id")]
    preceding = F.col("downloads_count_before")
    total = F.col("downloads_count_overall")
    running_total = preceding + F.col("downloads_count")
    return with_running_totals(
        counts, [], order_by, ["models", "downloads_count"]
    ).select(
        "model_id",
        "downloads_count",
        (F.col("models_before") + 1).alias("list_position"),
        running_total.alias("cumulative_downloads"),
        F.try_divide(running_total, total).alias("cumulative_share"),
        (
            to_wide_decimal(preceding) * head.denominator
            < to_wide_decimal(total) * head.numerator
        ).alias("in_head"),
    )
