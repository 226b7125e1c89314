"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from lakestar import sizing
from lakestar.operators.checks import run_checks
from lakestar.operators.joins import lookup_join
from lakestar.plans import facts, staging
from lakestar.plans.quality import STAGING_CHECKS
from lakestar.queries.index import QUERIES
from lakestar.sources.inputs import Inputs
from lakestar.sources.scratch import materialize
from tests.support import jan, get_physical_plan, values


@pytest.fixture
def raw(spark, sample_dir, monkeypatch):
    """Return the raw models, with sizing patched so that they are planned as a large input."""
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    return Inputs(spark, sample_dir)["raw_models"]


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_parse_models_parses_json_once_without_shuffle(raw):
    parsed_df = staging.parse_models(raw).filter(
        "downloads_count > 5 AND author IS NOT NULL"
    )
    assert (
        get_physical_plan(parsed_df).count("from_json("),
        count_shuffles(parsed_df),
    ) == (1, 0)


def test_fact_rows_use_one_shuffle_with_partial_window_group_limit(raw):
    activity_df = facts.build_activity_rows(
        facts.make_tagged_source(raw, jan(9))(None), jan(9).date()
    )
    assert count_shuffles(activity_df) == 1
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(activity_df))
    assert "Join" not in get_physical_plan(activity_df)


def test_daily_fact_computes_surrogate_keys_after_last_shuffle(raw):
    after_shuffle, before_shuffle = get_physical_plan(
        facts.build_daily_activity(raw, to_store=True)
    ).split("Exchange ", 1)
    assert "md5(" in after_shuffle and "md5(" not in before_shuffle


def test_watermark_filter_is_pushed_down_to_raw_scan(raw):
    assert "PushedFilters: [Or(GreaterThan(ingested_at" in get_physical_plan(
        facts.make_tagged_source(raw, jan(9))(jan(5))
    )


def test_source_freshness_reads_only_ingestion_timestamp(spark, sample_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(QUERIES["source_freshness"](spark, sample_dir)),
    )
    assert read_schemas == ["struct<ingested_at:timestamp_ntz>"] * 2


def test_top_n_query_avoids_shuffle(spark, sample_dir):
    top_models_df = QUERIES["top_models_with_tag"](spark, sample_dir)
    assert (
        "TakeOrderedAndProject" in get_physical_plan(top_models_df)
        and count_shuffles(top_models_df) == 0
    )


def test_quality_checks_on_same_table_share_one_scan(spark, raw):
    results_df = run_checks(
        spark,
        STAGING_CHECKS,
        {"stg_models": materialize(staging.stage_models(raw, jan(9)))},
    )
    assert (
        get_physical_plan(results_df).count("FileScan"),
        count_shuffles(results_df),
    ) == (1, 2)


def test_lookup_join_broadcasts_only_small_tables(spark):
    df = spark.range(10**7).selectExpr("id", "id AS row")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, spark.range(10), "id", "row")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, spark.range(10**9), "id", "row")
    )


def test_small_input_with_duplicate_rows_is_repartitioned_evenly(spark):
    repartitioned_df = sizing.repartition_for_parsing(
        spark.range(100_000, numPartitions=1).selectExpr("'{}' AS raw_data")
    )
    assert list(
        values(repartitioned_df.selectExpr("spark_partition_id()")).values()
    ) == [50_000, 50_000]


def test_large_partitions_are_split_for_writing(spark):
    large_df = spark.range(10**9).selectExpr("id % 3 AS day")
    assert "REBALANCE_PARTITIONS_BY_COL" in get_physical_plan(
        sizing.cluster_for_writing(large_df, "day")
    )
