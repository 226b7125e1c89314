"""Reports on tags, authors and usage across models and datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.classify import domain_group
from lakestar.functions.measures import label_with_max_score
from lakestar.functions.text import (
    normalize_label,
    tag_kind,
    distinct_tags,
    extract_tag_value,
)
from lakestar.operators.itemsets import find_frequent_pairs


def _union_models_and_datasets(
    models: DataFrame, datasets: DataFrame, downloads_col: str
) -> DataFrame:
    """Union both tables, populating either ``model_downloads`` or ``dataset_downloads`` to mark each row's source."""
    return models.withColumn(
        "model_downloads", F.zeroifnull(downloads_col)
    ).unionByName(
        datasets.withColumn("dataset_downloads", F.zeroifnull(downloads_col)),
        allowMissingColumns=True,
    )


def tag_totals(catalog_models: DataFrame, catalog_datasets: DataFrame) -> DataFrame:
    """Return each tag's prefix, model and dataset counts, and download totals."""
    tag = F.col("tag")
    exploded = _union_models_and_datasets(
        catalog_models, catalog_datasets, "downloads"
    ).withColumn("tag", F.explode(distinct_tags("tags")))
    return exploded.groupBy(tag).agg(
        tag_kind(tag).alias("tag_kind"),
        F.count("model_downloads").alias("model_count"),
        F.count("dataset_downloads").alias("dataset_count"),
        F.zeroifnull(F.sum("model_downloads")).alias("model_downloads"),
        F.zeroifnull(F.sum("dataset_downloads")).alias("dataset_downloads"),
    )


def tag_associations(catalog_models: DataFrame, min_models: int = 5) -> DataFrame:
    """Find tag pairs that co-occur on at least ``min_models`` models; ``lift`` > 1 means a positive association."""
    model_tags = catalog_models.select(
        F.col("id").alias("basket"), F.explode(distinct_tags("tags")).alias("item")
    )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return find_frequent_pairs(model_tags, min_models).select(
        F.col("item_a").alias("tag_a"),
        F.col("item_b").alias("tag_b"),
        F.col("baskets").alias("pair_models"),
        F.col("baskets_a").alias("a_models"),
        F.col("baskets_b").alias("b_models"),
        (
            F.col("baskets").cast("double")
            * catalog_models.agg(F.count("*")).scalar()
            / count_product
        ).alias("lift"),
    )


def dataset_demand(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Aggregate staged models by their ``dataset:`` tags, including unreferenced and unknown datasets."""
    tags = models.withColumn("tag", F.explode(distinct_tags("tags_raw")))
    refs = tags.withColumn(
        "dataset_id", extract_tag_value(F.col("tag"), "dataset")
    ).filter(F.col("dataset_id") != "")
    metrics = {
        "model_count": F.count("*"),
        "author_count": F.count_distinct("author"),
        "model_downloads": F.sum("downloads_count"),
    }
    demand = refs.groupBy("dataset_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return demand.join(
        datasets.withColumn("is_known", F.lit(True)), "dataset_id", "full"
    ).select(
        "dataset_id",
        F.col("is_known").isNotNull().alias("is_known"),
        F.col("author").alias("dataset_author"),
        F.col("downloads_count").alias("dataset_downloads"),
        *(F.zeroifnull(name).alias(name) for name in metrics),
    )


def author_profiles(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize each author's models and datasets. The inputs must have one row per model or dataset."""
    model_count = F.count("model_downloads")
    dataset_count = F.count("dataset_downloads")
    entries = _union_models_and_datasets(models, datasets, "downloads_count").filter(
        F.col("author").isNotNull()
    )
    return entries.groupBy("author").agg(
        F.when(dataset_count == 0, "models")
        .when(model_count == 0, "datasets")
        .otherwise("both")
        .alias("publishes"),
        model_count.alias("model_count"),
        F.zeroifnull(F.sum("model_downloads")).alias("model_downloads"),
        dataset_count.alias("dataset_count"),
        F.zeroifnull(F.sum("dataset_downloads")).alias("dataset_downloads"),
        F.count_distinct("paper_id").alias("paper_count"),
        F.min("created_at").alias("first_created"),
    )


def coverage(catalog_models: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute staging coverage of the catalog per domain, and count staged models no longer in the catalog.

    The join key is ``model_id``, falling back to the catalog's ``id`` when null. Models are grouped by their catalog
    domain, or by their staging domain if removed from the catalog. Null and negative downloads are treated as zero.
    """
    catalog = catalog_models.select(
        F.coalesce("model_id", "id").alias("model_id"),
        domain_group().alias("listed_domain"),
        F.greatest("downloads", F.lit(0)).alias("downloads"),
    )
    models = catalog.join(
        staged.select("model_id", domain_group().alias("staged_domain")),
        "model_id",
        "full",
    )
    in_catalog = F.col("listed_domain").isNotNull()
    is_staged = F.col("staged_domain").isNotNull()
    domain_totals = models.groupBy(
        F.coalesce("listed_domain", "staged_domain").alias("domain_group")
    ).agg(
        F.count_if(in_catalog).alias("catalog_models"),
        F.count_if(in_catalog & is_staged).alias("covered_models"),
        F.count_if(~in_catalog).alias("removed_models"),
        F.zeroifnull(F.sum("downloads")).alias("catalog_downloads"),
        F.zeroifnull(F.sum(F.when(is_staged, F.col("downloads")))).alias(
            "covered_downloads"
        ),
    )
    return domain_totals.withColumn(
        "download_coverage", F.try_divide("covered_downloads", "catalog_downloads")
    )


def spelling_variants(catalog_models: DataFrame) -> DataFrame:
    """Find authors, tasks and libraries with multiple spellings, and report the most common spelling of each."""
    labels = catalog_models.unpivot(
        [], ["author", "pipeline_tag", "library_name"], "column_name", "spelling"
    )
    spelling_counts = labels.groupBy("column_name", "spelling").agg(
        F.count("*").alias("models")
    )
    variants = spelling_counts.groupBy(
        "column_name", normalize_label("spelling", default=None).alias("label")
    ).agg(
        F.count("*").alias("spelling_count"),
        F.sum("models").alias("model_count"),
        label_with_max_score("spelling", "models").alias("usual_spelling"),
        (F.sum("models") - F.max("models")).alias("deviating_models"),
    )
    return variants.filter(F.col("label").isNotNull() & (F.col("spelling_count") > 1))
