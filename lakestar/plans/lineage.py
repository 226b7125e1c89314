"""Model lineage derived from ``base_model:`` tags. ``catalog_df`` is the model catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.text import distinct_tags, extract_tag_value
from lakestar.operators.descendants import aggregate_descendants
from lakestar.operators.graph import connected_components, find_roots, page_rank
from lakestar.operators.joins import lookup_join
from lakestar.sources.scratch import materialize


def build_parent_edges(catalog_df: DataFrame, *columns: str) -> DataFrame:
    """Build one edge per tag that references another known model: ``id``, ``parent_id`` and ``tag_index``.

    Each of ``columns`` is included for the model and, as ``parent_<column>``, for its parent.
    """
    tags_df = catalog_df.select(
        "id", *columns, F.posexplode("tags").alias("tag_index", "tag")
    )
    parent_refs_df = tags_df.withColumn(
        "parent_id", extract_tag_value(F.col("tag"), "base_model")
    ).drop("tag")
    parents_df = catalog_df.selectExpr(
        *(f"{name} AS parent_{name}" for name in ("id", *columns))
    )
    return lookup_join(
        parent_refs_df.filter(F.col("parent_id") != F.col("id")),
        parents_df,
        "parent_id",
        "id",
        "inner",
    )


def find_foundation_models(catalog_df: DataFrame) -> DataFrame:
    """Return each model's first parent, plus the root and depth of its first-parent chain unless it reaches a cycle.

    Most models are leaf nodes. They are excluded from the traversal and inherit their parent's root afterwards.
    """
    edges_df = materialize(
        build_parent_edges(catalog_df)
        .groupBy("id")
        .agg(F.min_by("parent_id", "tag_index").alias("parent_id"))
    )
    base_models_df = (
        edges_df.select(F.col("parent_id").alias("id"))
        .distinct()
        .join(edges_df, "id", "left")
    )
    roots_df = find_roots(base_models_df.toDF("node", "parent")).withColumnRenamed(
        "node", "parent_id"
    )
    lineage_df = catalog_df.select("id").join(
        lookup_join(edges_df, roots_df, "parent_id", "id"), "id", "left"
    )
    is_root = F.col("parent_id").isNull()
    return lineage_df.select(
        "id",
        "parent_id",
        F.when(is_root, F.col("id")).otherwise(F.col("root")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth") + 1).cast("int").alias("depth"),
        (~is_root & F.col("root").isNull()).alias("reaches_cycle"),
    )


def compute_descendant_totals(catalog_df: DataFrame) -> DataFrame:
    """Compute child and descendant counts, descendant downloads and generations for each model with children.

    Leaf models with the same parents have the same ancestors. They are collapsed into one weighted node, so
    the many fine-tunes of a popular model cost no more to traverse than one.
    """
    edges_df = materialize(
        build_parent_edges(catalog_df).select("id", "parent_id").distinct()
    )
    base_models_df = edges_df.select(
        F.col("parent_id").alias("id"), F.col("parent_id").alias("base_id")
    ).distinct()
    derived_df = edges_df.groupBy("id").agg(
        F.sort_array(F.collect_list("parent_id")).alias("parents")
    )
    nodes_df = materialize(
        derived_df.join(catalog_df.select("id", "downloads"), "id")
        .join(base_models_df, "id", "left")
        .groupBy("parents", "base_id")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("models"),
            F.zeroifnull(F.sum("downloads")).alias("downloads"),
        )
    )
    child_counts_df = (
        nodes_df.select(F.explode("parents").alias("id"), "models")
        .groupBy("id")
        .sum("models")
    )
    totals_df = child_counts_df.join(
        aggregate_descendants(nodes_df, ["models", "downloads"]).withColumnRenamed(
            "node", "id"
        ),
        "id",
    )
    renamed_df = totals_df.toDF(
        "id", "child_count", "descendant_count", "descendant_downloads", "generations"
    )
    return catalog_df.select("id", "author").join(renamed_df, "id")


def find_model_families(catalog_df: DataFrame) -> DataFrame:
    """Return each model with the minimum id, size and total downloads of its connected component."""
    components_df = connected_components(
        build_parent_edges(catalog_df).selectExpr("id as source", "parent_id as target")
    )
    labelled_df = catalog_df.join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    )
    members_df = materialize(
        labelled_df.select(
            "id", "downloads", F.coalesce("component", "id").alias("component")
        )
    )
    totals_df = members_df.groupBy("component").agg(
        F.min("id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.zeroifnull(F.sum("downloads")).alias("family_downloads"),
    )
    return lookup_join(
        members_df.drop("downloads"), totals_df, "component", "id", "inner"
    ).drop("component")


def compute_author_pagerank(catalog_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute author PageRank, where deriving from another author's model counts as an edge to that author."""
    model_edges_df = build_parent_edges(catalog_df, "author").drop("tag_index")
    cross_author_df = model_edges_df.filter(
        F.col("author") != F.col("parent_author")
    ).distinct()
    author_edges_df = materialize(
        cross_author_df.groupBy("author", "parent_author")
        .count()
        .toDF("source", "target", "weight")
    )
    incoming_weights_df = author_edges_df.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("incoming_weight")
    )
    authors_df = catalog_df.select(F.col("author").alias("node")).dropna().distinct()
    ranked_df = page_rank(authors_df, author_edges_df, iterations).join(
        incoming_weights_df, "node", "left"
    )
    return ranked_df.select(
        F.col("node").alias("author"),
        F.zeroifnull("incoming_weight").alias("incoming_weight"),
        F.col("score").alias("influence"),
    )


def compute_license_flows(catalog_df: DataFrame) -> DataFrame:
    """Aggregate derived model counts and downloads by base model licences and derived model licences.

    A model's licences are all its ``license:`` tags, sorted and comma-separated, or null if it declares none. A model
    counts once per distinct licence list among its base models. ``is_relicensed`` is true if it declares a licence
    that the base model does not, and null if either declares none.
    """
    licenses = F.array_sort(
        distinct_tags(
            F.transform("tags", lambda tag: extract_tag_value(tag, "license"))
        )
    )
    with_licenses_df = catalog_df.withColumn(
        "licenses", F.when(F.size(licenses) > 0, licenses)
    )
    derived_df = build_parent_edges(with_licenses_df, "licenses", "downloads").select(
        "id", "downloads", "parent_licenses", "licenses"
    )
    license_groups = derived_df.distinct().groupBy("parent_licenses", "licenses")
    return license_groups.agg(
        F.array_join("parent_licenses", ", ").alias("base_license"),
        F.array_join("licenses", ", ").alias("license"),
        F.count("*").alias("model_count"),
        F.zeroifnull(F.sum("downloads")).alias("total_downloads"),
        (F.array_size(F.array_except("licenses", "parent_licenses")) > 0).alias(
            "is_relicensed"
        ),
    ).drop("parent_licenses", "licenses")
