"""Tests for archiving raw history and retracting loaded files."""

import random
import shutil
from collections import Counter
from dataclasses import replace

import pytest

from lakestar import sizing
from lakestar.plans import build, facts
from lakestar.plans.archive import archive_models
from lakestar.plans.ingestion import load_new_files
from lakestar.plans.retraction import retract_files
from lakestar.plans.staging import stage_models
from lakestar.sources.inputs import TASK_CATEGORIES_SCHEMA
from lakestar.sources.tables import create_empty_df
from lakestar.sources.warehouse import Warehouse
from tests.support import (
    multiset,
    create_df,
    jan,
    list_parquet_files,
    raw_table,
    make_raw_record,
    measure_shuffle_bytes,
    stopping_before,
    values,
)

pytestmark = pytest.mark.slow

# The malformed JSON document is synthetic test data.
SUPERSEDED_RECORDS = [
    make_raw_record("copied", jan(1)),
    make_raw_record("copied", jan(3)),
    make_raw_record("recent", jan(1)),
    make_raw_record("undated", jan(3)),
    ("oops", jan(1), "a.json"),
    (None, jan(3), "a.json"),
]
RETAINED_RECORDS = [
    make_raw_record("copied", jan(3)),
    make_raw_record("recent", jan(5)),
    make_raw_record("recent", jan(6)),
    make_raw_record("undated", None),
    make_raw_record("unpopular", jan(1), 5),
    (None, None, "a.json"),
]

VALID_LOAD = [
    make_raw_record("falls back", jan(1), 500, author="x"),
    make_raw_record("returns", jan(1), 300, author="y"),
    make_raw_record("untouched", jan(1), 700, author="x"),
    make_raw_record(
        "untouched", jan(2), 800, "bad-but-not-in-the-folder.json", author="x"
    ),
]
FAULTY_LOAD = [
    *[make_raw_record("falls back", jan(2), 900, "bad/1.json", author="x")] * 2,
    make_raw_record("returns", jan(2), 5, "bad/1.json", author="y"),
    make_raw_record("vanishes", None, 200, "bad/2.json", author="z"),
    (None, jan(2), "bad/2.json"),
]
RESTATED_TABLES = ("stg_models", "int_models_tagged", "dim_authors", "fact_model_daily")
EXPECTED_CHANGES = multiset(
    ("stg_models", "changed", 900, 500),
    ("stg_models", "added", None, 300),
    ("stg_models", "removed", 200, None),
    ("dim_authors", "changed", 1700, 1300),
    ("dim_authors", "added", None, 300),
    ("dim_authors", "removed", 200, None),
    ("fact_model_daily", "removed", 900, None),
)


def append_loads(warehouse, *loads):
    for records in loads:
        warehouse.table("raw_models").append(raw_table(warehouse.spark, *records))
    return warehouse


def build_warehouse(warehouse, **overrides):
    raw_models = warehouse.table("raw_models")
    config = replace(
        build.BuildConfig(create_empty_df(warehouse.spark, TASK_CATEGORIES_SCHEMA)),
        **overrides,
    )
    build.build_dimensions(
        warehouse,
        build.build_models(warehouse, raw_models, config, jan(3)),
        config,
        jan(3),
        ["dim_authors"],
    )
    facts.refresh_daily_activity(
        warehouse.table("fact_model_daily"), raw_models, config.min_downloads
    )
    return warehouse


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version() for name in warehouse.names()}


def test_archiving_retains_one_copy_of_each_latest_record_and_is_append_only(
    spark, warehouse
):
    active_table = append_loads(
        warehouse,
        SUPERSEDED_RECORDS + RETAINED_RECORDS,
        [make_raw_record("late", jan(9))],
    ).table("raw_models")
    archive_table = warehouse.table("archived_models")
    latest_write = active_table.writes()[-1]
    assert archive_models(warehouse, jan(2)) == 3
    initial_writes = archive_table.writes()
    assert archive_models(warehouse, jan(5)) == 3
    assert (
        archive_table.writes()[:1] == initial_writes
        and latest_write in active_table.writes()
    )
    assert values(archive_table.read()) == Counter(SUPERSEDED_RECORDS)
    assert values(active_table.read()) == Counter(
        [*RETAINED_RECORDS, make_raw_record("late", jan(9))]
    )
    assert values(stage_models(active_table.read(), jan(9))) == values(
        stage_models(warehouse.raw_history("models"), jan(9))
    )

    files_before = list_parquet_files(warehouse.root)
    assert archive_models(warehouse, jan(5)) == 0
    assert list_parquet_files(warehouse.root) == files_before


@pytest.mark.parametrize("stop", ["_changes", "archived_models", "raw_models"])
def test_interrupted_archiving_recovers_when_load_runs_before_retry(
    warehouse, zone, stop
):
    append_loads(warehouse, SUPERSEDED_RECORDS + RETAINED_RECORDS)
    with stopping_before(stop):
        archive_models(warehouse, jan(5))
    load_new_files(zone, warehouse, "models", jan(9))
    archive_models(warehouse, jan(5))
    assert values(warehouse["raw_models"]) == Counter(RETAINED_RECORDS)
    assert values(warehouse["archived_models"]) == Counter(SUPERSEDED_RECORDS)


def test_archived_and_retracted_files_are_not_reloaded(spark, warehouse, zone):
    for day in (1, 2, 3):
        zone.land(
            create_df(spark, [("a",)], "modelId string").coalesce(1), "models", jan(day)
        )
    load_new_files(zone, warehouse, "models", jan(3))
    retract_files(warehouse, ["bronze/models/year=2025/month=01/day=03/"], jan(4))
    assert archive_models(warehouse, jan(4)) == 1
    assert values(load_new_files(zone, warehouse, "models", jan(5)), "skipped") == {
        (True,): 3
    }
    assert warehouse["raw_models"].count() == 1


@pytest.fixture(scope="module")
def polluted(spark, tmp_path_factory):
    return build_warehouse(
        append_loads(
            Warehouse(spark, tmp_path_factory.mktemp("polluted")),
            VALID_LOAD[:3],
            VALID_LOAD[3:] + FAULTY_LOAD,
        )
    )


@pytest.fixture
def copy(spark, polluted, tmp_path):
    return Warehouse(spark, shutil.copytree(polluted.root, tmp_path / "copy"))


@pytest.fixture(scope="module")
def assert_retracted(spark, tmp_path_factory):
    clean_warehouse = build_warehouse(
        append_loads(Warehouse(spark, tmp_path_factory.mktemp("clean")), VALID_LOAD)
    )
    expected = {name: values(clean_warehouse[name]) for name in RESTATED_TABLES}

    def assert_warehouse_state(warehouse):
        assert {name: values(warehouse[name]) for name in RESTATED_TABLES} == expected
        assert values(warehouse.raw_history("models")) == Counter(VALID_LOAD)
        assert (
            values(stage_models(warehouse["raw_models"], jan(3)))
            == expected["stg_models"]
        )
        assert values(warehouse["retracted_models"]) == Counter(FAULTY_LOAD)
        log_df = warehouse["retraction_log"]
        assert (
            values(
                log_df, "table_name", "change_type", "old_downloads", "new_downloads"
            )
            == EXPECTED_CHANGES
        )

    return assert_warehouse_state


def test_retraction_matches_clean_build_and_skips_unaffected_partitions(
    polluted, copy, assert_retracted
):
    assert values(retract_files(copy, ["bad/"], jan(9))) == values(
        copy["retraction_log"]
    )
    assert_retracted(copy)
    writes_before, writes_after = (
        warehouse.table("fact_model_daily").partition_writes()
        for warehouse in (polluted, copy)
    )
    assert writes_before["2025-01-01"] == writes_after["2025-01-01"]
    assert polluted.table("raw_models").writes()[0] in copy.table("raw_models").writes()

    versions_after_retraction = get_table_versions(copy)
    assert all(
        retract_files(copy, paths, jan(10)).isEmpty()
        for paths in (["bad/"], ["bad"], [])
    )
    assert get_table_versions(copy) == versions_after_retraction


@pytest.mark.parametrize(
    "stop", ["_changes", "raw_models", "dim_authors", "retraction_log"]
)
def test_interrupted_retraction_produces_same_tables_and_log_on_retry(
    spark, copy, assert_retracted, stop
):
    with stopping_before(stop):
        retract_files(copy, ["bad/1.json", "bad/2.json"], jan(9))
    retract_files(Warehouse(spark, copy.root), ["bad/1.json", "bad/2.json"], jan(9))
    assert_retracted(copy)


def test_retraction_applies_to_archive_and_restores_superseded_records(
    copy, assert_retracted
):
    assert archive_models(copy, jan(3)) == 5
    retract_files(copy, ["bad/"], jan(9))
    assert_retracted(copy)


def test_retraction_respects_build_config(warehouse):
    build_warehouse(
        append_loads(warehouse, VALID_LOAD + FAULTY_LOAD),
        min_downloads=850,
        keeps_departed=True,
    )
    retract_files(warehouse, ["bad/"], jan(9))
    assert warehouse["stg_models"].isEmpty() and warehouse["fact_model_daily"].isEmpty()
    assert values(warehouse["dim_authors"], "author_name", "is_active") == multiset(
        ("x", False)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large warehouse by zeroing the size thresholds and disabling automatic broadcast joins."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_retraction_without_broadcast_produces_same_tables(
    copy, assert_retracted, as_if_large
):
    archive_models(copy, jan(3))
    retract_files(copy, ["bad/"], jan(9))
    assert_retracted(copy)


def generate_long_history():
    """Generate 40 days of records for five models, with synthetic cards totaling 1 MB of random, hard-to-compress text."""
    rng = random.Random(0)
    return [
        make_raw_record(f"m{n}", jan(day), card=rng.randbytes(2500).hex())
        for n in range(5)
        for day in range(1, 41)
    ]


def test_retraction_does_not_shuffle_payloads_of_superseded_records(
    spark, warehouse, as_if_large
):
    append_loads(
        warehouse,
        generate_long_history(),
        [make_raw_record("m0", jan(41), 900, "bad/1.json")],
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: retract_files(warehouse, ["bad/"], jan(42))
        )
        < 200_000
    )


@pytest.mark.parametrize(
    "store", [facts.backfill_daily_activity, facts.refresh_daily_activity]
)
def test_daily_fact_write_does_not_shuffle_payloads_of_records_without_ties(
    spark, warehouse, as_if_large, store
):
    tied_records = [
        make_raw_record("tied", jan(1), downloads)
        for downloads in (1000, 904, 903, 904, 2000)
    ]
    raw_df = append_loads(
        warehouse, generate_long_history(), tied_records[:2], tied_records[2:]
    )["raw_models"]
    fact_table_name = "fact_model_daily"
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: store(warehouse.table(fact_table_name), raw_df)
        )
        < 200_000
    )
    assert values(warehouse[fact_table_name]) == values(
        facts.build_daily_activity(raw_df)
    )
    assert values(
        warehouse[fact_table_name].filter("model_id = 'tied'"), "downloads_count"
    ) == multiset((904,))
