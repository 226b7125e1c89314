"""Tests for tag, dataset and lineage plans on small inputs with hand-computed expected values."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from lakestar.functions.text import TAG_FACETS
from lakestar.plans import datasets, dimensions, lineage, staging
from lakestar.plans.reports import catalog
from tests.support import assert_df_rows, create_df, jan, raw_table, make_raw_record

ENTRY_SCHEMA = "id string, author string, downloads bigint, tags array<string>"


def compute_md5_key(text):
    return md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def entries(spark):
    """Catalog entries whose lineage forms a diamond from ``root`` to ``merge``, plus a two-node cycle."""
    rows = [
        ("root", "x", 1, ["license:mit", "license:apache", "en"]),
        ("left", "y", 10, ["base_model:root", "license:mit", "en"]),
        (
            "right",
            "y",
            100,
            ["base_model:root", "base_model:root", "base_model:unknown"],
        ),
        (
            "merge",
            "y",
            1000,
            ["base_model:right", "base_model:left", "license:mit", "license:closed"],
        ),
        ("hen", None, None, ["base_model:egg", "base_model:hen"]),
        ("egg", None, 5, ["base_model:hen"]),
    ]
    return create_df(spark, rows, ENTRY_SCHEMA)


@pytest.fixture(scope="module")
def staged(spark):
    tags = [
        "license:mit",
        "license:apache",
        "en",
        "tf",
        "arxiv:1",
        "dataset:d",
        "dataset:gone",
        "en",
        None,
        "",
    ]
    records = make_raw_record("a", jan(1), 600, author="x", tags=tags), make_raw_record(
        "b", jan(1), 400, author="y"
    )
    return staging.stage_models(raw_table(spark, *records), jan(2))


@pytest.fixture(scope="module")
def raw_datasets(spark):
    latest_record = make_raw_record(
        "d",
        jan(3, 9),
        10_000,
        author="x",
        likes=25,
        paperswithcode_id="p",
        createdAt=jan(1),
    )
    return raw_table(
        spark,
        make_raw_record("d", jan(2), 0, likes=3),
        make_raw_record("d", jan(3), 7),
        latest_record,
    )


def test_tag_bridge_weights_preserve_download_totals_per_tag_kind(staged):
    joined_df = dimensions.build_tag_bridge(staged).join(
        dimensions.with_dimension_keys(staged), "model_key"
    )
    weighted_downloads = F.sum(F.col("weight") * F.col("downloads_count"))
    assert_df_rows(
        joined_df.groupBy("tag_kind").agg(weighted_downloads),
        *((kind, 1000.0) for kind in TAG_FACETS),
    )
    assert_df_rows(
        joined_df.filter("tag_kind IN ('language', 'topic')")
        .groupBy("tag_kind", "tag")
        .agg(weighted_downloads),
        *(("language", "en", 600.0), ("language", None, 400.0)),
        *(("topic", "tf", 300.0), ("topic", "arxiv:1", 300.0), ("topic", None, 400.0)),
    )


def test_relicensing_is_flagged_only_for_licenses_absent_from_base_model(entries):
    assert_df_rows(
        lineage.compute_license_flows(entries),
        ("apache, mit", "mit", 1, 10, False),
        ("mit", "closed, mit", 1, 1000, True),
        ("apache, mit", None, 1, 100, None),
        (None, "closed, mit", 1, 1000, None),
        (None, None, 2, 5, None),
    )


def test_coverage_matches_entry_when_id_and_model_id_differ(spark, staged):
    rows = [
        ("renamed", "a", None, 30),
        ("b", None, None, 20),
        ("new", "new", None, 50),
        ("odd", "odd", None, -9),
    ]
    catalog_df = create_df(
        spark, rows, "id string, model_id string, pipeline_tag string, downloads bigint"
    )
    assert_df_rows(
        catalog.coverage(catalog_df, staged), ("Other", 4, 2, 0, 100, 50, 0.5)
    )


def test_tag_totals_and_associations(spark, entries):
    totals_df = catalog.tag_totals(
        entries, create_df(spark, [("d", None, 7, ["en", "en"])], ENTRY_SCHEMA)
    )
    assert_df_rows(
        totals_df.filter("tag IN ('en', 'license:mit')").drop("tag"),
        ("plain", 2, 1, 11, 7),
        ("license", 3, 0, 1011, 0),
    )
    assert_df_rows(
        catalog.tag_associations(entries, min_models=2),
        ("en", "license:mit", 2, 2, 3, 2.0),
    )


def test_spelling_variants(spark):
    rows = [("Lab", "a", None), ("lab ", "a", " "), ("Lab", "b", "")]
    labels_df = create_df(
        spark, rows, "author string, pipeline_tag string, library_name string"
    )
    assert_df_rows(
        catalog.spelling_variants(labels_df), ("author", "lab", 2, 3, "Lab", 1)
    )


def test_dataset_demand_and_author_profiles(staged, raw_datasets):
    latest_datasets_df = staging.get_latest_datasets(raw_datasets)
    demand_df = catalog.dataset_demand(staged, latest_datasets_df)
    assert_df_rows(
        demand_df,
        ("d", True, "x", 10_000, 1, 1, 600),
        ("gone", False, None, None, 1, 1, 600),
    )
    profiles_df = catalog.author_profiles(staged, latest_datasets_df)
    assert_df_rows(
        profiles_df,
        ("x", "both", 1, 600, 1, 10_000, 1, jan(1)),
        ("y", "models", 1, 400, 0, 0, 0, None),
    )


def test_dataset_dimension_and_fact(raw_datasets):
    dimension_df = datasets.build_dataset_dimension(
        staging.get_latest_datasets(raw_datasets), jan(11).date()
    )
    assert_df_rows(
        dimension_df,
        (
            compute_md5_key("d"),
            "d",
            "x",
            "Community",
            "p",
            "Growing",
            10,
            jan(1),
            None,
            jan(2),
            jan(3, 9),
        ),
    )
    assert_df_rows(
        datasets.build_daily_dataset_activity(raw_datasets).select(
            "activity_id", "dataset_key", "likes_per_1k_downloads"
        ),
        *(
            (compute_md5_key("d-2025-01-02"), compute_md5_key("d"), None),
            (compute_md5_key("d-2025-01-03"), compute_md5_key("d"), 2.5),
        ),
    )


def test_roots_follow_the_first_parent(entries):
    assert_df_rows(
        lineage.find_foundation_models(entries).filter(
            "id IN ('root', 'merge', 'hen')"
        ),
        *(
            ("root", None, "root", 0, False),
            ("merge", "right", "root", 2, False),
            ("hen", "egg", None, None, True),
        ),
    )


def test_descendant_totals_count_distinct_descendants_and_exclude_self(entries):
    assert_df_rows(
        lineage.compute_descendant_totals(entries).drop("author"),
        *(("root", 2, 3, 1110, 2), ("left", 1, 1, 1000, 1), ("right", 1, 1, 1000, 1)),
        *(("hen", 1, 1, 5, 1), ("egg", 1, 1, 0, 1)),
    )


def test_model_families_are_connected_components(entries):
    assert_df_rows(
        lineage.find_model_families(entries).drop("id"),
        *[("left", 4, 1111)] * 4,
        *[("egg", 2, 5)] * 2,
    )


def test_author_pagerank_after_one_iteration(entries):
    # Author y links only to x. Author x is a dangling node, so its score of 0.5 is redistributed evenly.
    base_score = (0.15 + 0.85 * 0.5) / 2
    assert_df_rows(
        lineage.compute_author_pagerank(entries, iterations=1),
        ("x", 2, base_score + 0.85 * 0.5),
        ("y", 0, base_score),
    )
