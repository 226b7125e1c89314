"""Tests for keyed upserts and watermark-based incremental loads."""

from datetime import timedelta

import pytest

from lakestar.operators.merge import (
    DuplicateKeyError,
    load_incrementally,
    merge_into,
    apply_batch,
    upsert,
)
from lakestar.sources.tables import Table
from tests.support import multiset, create_df, jan, collect_as_dict, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "fact", "day")


@pytest.fixture
def rows(spark):
    def build_df(*records):
        dated_rows = [
            (key, timestamp, value, timestamp and timestamp.date())
            for key, timestamp, value in records
        ]
        return create_df(
            spark, dated_rows, "id string, at timestamp_ntz, value int, day date"
        )

    return build_df


def load(table, source_df, **options):
    load_incrementally(table, lambda _: source_df, ["id"], "at", **options)
    return collect_as_dict(table.read(), "id", "value")


def test_upsert_updates_and_inserts_without_matching_null_keys(spark):
    target_df = create_df(spark, [("a", 1), ("b", 2), (None, 3)], "id string, n int")
    batch_df = create_df(spark, [("b", None), ("c", 5), (None, 6)], "id string, n int")
    assert values(upsert(target_df, batch_df, ["id"], outcome="outcome")) == multiset(
        ("a", 1, None),
        ("b", None, "replaced"),
        ("c", 5, "inserted"),
        (None, 3, None),
        (None, 6, "inserted"),
    )


def test_upsert_preserves_target_only_and_insert_only_columns(spark):
    target_df = create_df(
        spark, [("a", 1, "old"), ("b", 1, "old")], "id string, run int, lost string"
    )
    batch_df = create_df(
        spark, [("b", 2, "new"), ("c", 2, "new")], "id string, run int, gained string"
    )
    merged_df = upsert(target_df, batch_df, ["id"], insert_only=["run"])
    assert values(merged_df) == multiset(
        ("a", 1, "old", None), ("b", 1, "old", "new"), ("c", 2, None, "new")
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table, rows):
    table.overwrite(rows(("a", jan(1), 1), ("b", jan(2), 2)))
    first_day_writes = table.partition_writes()["2025-01-01"]
    for _ in range(2):
        merge_into(table, rows(("b", jan(2), 20), ("c", jan(3), 30)), ["id"])
        assert collect_as_dict(table.read(), "id", "value") == {
            "a": 1,
            "b": 20,
            "c": 30,
        }
    assert table.partition_writes()["2025-01-01"] == first_day_writes


def test_small_batch_shuffles_only_matching_target_rows(spark):
    target_df = spark.range(10**6).selectExpr("'old' AS state", "id")
    batch_df = create_df(
        spark, [("new", 7, 1), ("new", -1, 1)], "state string, id bigint, gained int"
    )
    matched_counts = []

    def count_and_upsert(matched_df, updates_df):
        matched_counts.append(matched_df.count())
        return upsert(matched_df, updates_df, ["id"])

    merged_df = apply_batch(target_df, batch_df, ["id"], count_and_upsert)
    assert (matched_counts, merged_df.columns) == ([1], batch_df.columns)
    assert values(merged_df.groupBy("state", "gained").count()) == multiset(
        ("old", None, 10**6 - 1), ("new", 1, 2)
    )


def test_merge_rejects_duplicate_keys_before_writing(table, rows):
    table.overwrite(rows(("a", jan(1), 1)))
    with pytest.raises(DuplicateKeyError):
        merge_into(table, rows(("b", jan(1), 2), ("b", jan(1), 3)), ["id"])
    assert (table.version(), table.unused_folders()) == (1, [])

    merge_into(table, rows((None, jan(1), 2), (None, jan(1), 3)), ["id"])
    assert table.read().count() == 3


def test_incremental_runs_load_only_rows_after_watermark(table, rows):
    assert load(table, rows(("a", jan(5), 1), ("undated", None, 2))) == {
        "a": 1,
        "undated": 2,
    }
    batch_df = rows(
        ("older", jan(4), 3),
        ("equal", jan(5), 4),
        ("newer", jan(5, 1), 5),
        ("undated too", None, 6),
    )
    assert (
        load(table, batch_df)
        == load(table, batch_df)
        == {"a": 1, "undated": 2, "newer": 5}
    )


def test_lookback_includes_late_arriving_rows(table, rows):
    load(table, rows(("a", jan(5), 1)))
    late_df = rows(
        ("a", jan(5), 10), ("inside", jan(2, 1), 2), ("on the bound", jan(2), 3)
    )
    assert load(table, late_df, lookback=timedelta(days=3)) == {"a": 10, "inside": 2}


def test_empty_table_stays_empty_until_full_refresh(table, rows):
    assert load(table, rows()) == load(table, rows(("a", jan(1), 1))) == {}
    assert load(table, rows(("a", jan(1), 1)), full_refresh=True) == {"a": 1}
