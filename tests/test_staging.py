"""Tests for model deduplication and incremental refresh of the staging and daily fact tables."""

import pytest

from lakestar.operators.increments import get_next_increment
from lakestar.plans import facts, staging
from tests.support import (
    multiset,
    jan,
    collect_as_dict,
    list_parquet_files,
    raw_table,
    make_raw_record,
    count_parquet_rows,
    values,
)

RUN_TIME = jan(20)
FIRST_LOAD = [
    make_raw_record("stays", jan(1)),
    make_raw_record("falls", jan(2), 500),
    make_raw_record("undated", None, 50),
]
LATER_LOADS = {
    "newer rows": [
        make_raw_record("falls", jan(2, 5), 50),
        make_raw_record("new", jan(3)),
        make_raw_record("undated", jan(3), 900),
    ],
    "backdated rows": [
        make_raw_record("stays", jan(1, 5), 700),
        make_raw_record("falls", jan(2), 600, "z.json"),
    ],
    "undated rows": [make_raw_record("stays", None, 800)],
}


def test_selects_latest_record_before_applying_download_threshold(spark):
    raw_df = raw_table(
        spark,
        *(
            make_raw_record("by time", jan(2), 101),
            make_raw_record("by time", jan(1), 900, "z.json"),
        ),
        *(
            make_raw_record("undated", None, 102),
            make_raw_record("undated", jan(9), 900),
        ),
        *(
            make_raw_record("by file", jan(1), 103, "b.json"),
            make_raw_record("by file", jan(1), 900),
        ),
        *(
            make_raw_record("by text", jan(1), 904),
            make_raw_record("by text", jan(1), 1000),
            make_raw_record("by text", jan(1), 904),
        ),
        *(
            make_raw_record("fallen", jan(2), 99),
            make_raw_record("fallen", jan(1), 900),
            make_raw_record(None, jan(1)),
        ),
    )
    downloads_by_model = collect_as_dict(
        staging.stage_models(raw_df, RUN_TIME), "model_id", "downloads_count"
    )
    assert downloads_by_model == {
        "by time": 101,
        "undated": 102,
        "by file": 103,
        "by text": 904,
    }


def test_threshold_and_run_time_are_configurable(spark):
    staged_df = staging.stage_models(
        raw_table(spark, make_raw_record("a", jan(1), 5)), RUN_TIME, min_downloads=5
    )
    assert values(staged_df, "model_id", *staging.AUDIT_COLUMNS) == multiset(
        ("a", RUN_TIME, "stg_models")
    )


def test_stage_datasets_keeps_duplicates_and_low_download_counts(spark):
    raw_df = raw_table(
        spark,
        make_raw_record("a", jan(1), -3),
        make_raw_record("a", jan(1), -3),
        make_raw_record(None, jan(1)),
    )
    assert values(
        staging.stage_datasets(raw_df, RUN_TIME), "dataset_id", "downloads_count"
    ) == multiset(("a", -3), ("a", -3))


@pytest.fixture(params=["stored table", "plain rows"])
def load(request, spark, warehouse):
    """Provide a function that appends to the raw table and returns it as a Table or DataFrame; jobs accept both."""

    def append_records(*records):
        table = warehouse.table("raw_models").append(raw_table(spark, *records))
        return table if request.param == "stored table" else table.read()

    return append_records


@pytest.mark.parametrize("later", LATER_LOADS)
def test_incremental_refresh_matches_full_rebuild(warehouse, load, later):
    for records, run_time in ((FIRST_LOAD, jan(10)), (LATER_LOADS[later], RUN_TIME)):
        source = load(*records)
        staging.refresh_staged_models(warehouse.table("stg_models"), source, run_time)
        staging.refresh_staged_datasets(
            warehouse.table("stg_datasets"), source, run_time
        )
        facts.refresh_daily_activity(warehouse.table("fact_model_daily"), source)
    raw_df = warehouse["raw_models"]
    assert values(warehouse["stg_models"]) == values(
        staging.stage_models(raw_df, RUN_TIME)
    )
    assert values(warehouse["stg_datasets"]) == values(
        staging.stage_datasets(raw_df, RUN_TIME)
    )
    assert values(warehouse["fact_model_daily"]) == values(
        facts.build_daily_activity(raw_df)
    )


def test_new_dataset_row_does_not_rewrite_existing_files(warehouse, load):
    staging_table = warehouse.table("stg_datasets")
    staging.refresh_staged_datasets(staging_table, load(*FIRST_LOAD), jan(10))
    files_before = list_parquet_files(staging_table.path)
    staging.refresh_staged_datasets(
        staging_table, load(make_raw_record("new", jan(2, 5))), RUN_TIME
    )
    assert (
        count_parquet_rows(list_parquet_files(staging_table.path) - files_before) == 1
    )
    assert values(warehouse["stg_datasets"], "loaded_at") == {(RUN_TIME,): 4}


def test_backdated_row_rebuilds_only_its_partition(warehouse, load):
    fact_table = warehouse.table("fact_model_daily")
    facts.refresh_daily_activity(
        fact_table, load(*(make_raw_record("a", jan(day, 1)) for day in (1, 2, 3)))
    )
    writes_before = fact_table.partition_writes()
    facts.refresh_daily_activity(fact_table, load(make_raw_record("b", jan(2, 9))))
    assert [
        day
        for day, writes in fact_table.partition_writes().items()
        if writes != writes_before[day]
    ] == ["2025-01-02"]
    assert fact_table.read().count() == 4


def test_processed_writes_are_not_reread_unless_raw_is_compacted(spark, warehouse):
    source_table = warehouse.table("raw_models")
    staging_table = warehouse.table("stg_models")
    staging.refresh_staged_models(
        staging_table,
        source_table.append(raw_table(spark, make_raw_record("a", jan(1)))),
        RUN_TIME,
    )
    processed_files = set(source_table.read().inputFiles())
    source_table.append(raw_table(spark, make_raw_record("b", jan(2))))
    increment = get_next_increment(
        staging_table, source_table, "ingested_at", {"min_downloads": 100}
    )
    for df in (increment.rows, increment.day_rows, increment.added):
        assert df.count() == 1 and processed_files.isdisjoint(df.inputFiles())
    assert get_next_increment(
        staging_table, source_table.compact(), "ingested_at", {"min_downloads": 100}
    ).is_whole


def test_increment_skips_processed_rows_unless_settings_change(spark, warehouse):
    staging_table = warehouse.table("stg_models")
    raw_df = raw_table(spark, *FIRST_LOAD, make_raw_record("new", jan(3)))
    staging.refresh_staged_models(
        staging_table, raw_table(spark, *FIRST_LOAD), RUN_TIME
    )
    with_same_settings, with_new_settings = (
        get_next_increment(
            staging_table, raw_df, "ingested_at", {"min_downloads": threshold}
        )
        for threshold in (100, 10)
    )
    assert values(with_same_settings.rows, "ingested_at") == multiset(
        (jan(3),), (None,)
    )
    assert values(with_new_settings.rows) == values(raw_df)


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse):
    fact_table = warehouse.table("fact_model_daily")
    facts.backfill_daily_activity(
        fact_table,
        raw_table(spark, *(make_raw_record("a", jan(day)) for day in (1, 2, 3, 4))),
    )
    corrected_df = raw_table(
        spark, *(make_raw_record("a", jan(day, 23), 500) for day in (1, 3, 4))
    )
    facts.backfill_daily_activity(
        fact_table, corrected_df, (jan(2).date(), jan(3).date())
    )
    downloads_by_date = collect_as_dict(
        fact_table.read(), "activity_date_key", "downloads_count"
    )
    assert downloads_by_date == {20250101: 100, 20250103: 500, 20250104: 100}


def test_refresh_after_backfill_stays_incremental_without_duplicates(spark, warehouse):
    fact_table = warehouse.table("fact_model_daily")
    records = [make_raw_record("a", jan(day)) for day in (1, 2, 3, 4)]
    facts.refresh_daily_activity(fact_table, raw_table(spark, *records[:2]))
    first_day_writes = fact_table.partition_writes()["2025-01-01"]
    facts.backfill_daily_activity(
        fact_table, raw_table(spark, *records), (jan(3).date(), jan(3).date())
    )
    facts.refresh_daily_activity(fact_table, raw_table(spark, *records))
    assert (fact_table.read().count(), fact_table.partition_writes()["2025-01-01"]) == (
        4,
        first_day_writes,
    )


def test_loads_in_same_millisecond_merge_into_one_activity_row(spark, warehouse):
    first_ts, second_ts = (
        jan(1).replace(microsecond=microsecond) for microsecond in (100, 900)
    )
    fact_table = warehouse.table("fact_model_activity")
    for records in (
        [make_raw_record("a", first_ts)],
        [make_raw_record("a", first_ts), make_raw_record("a", second_ts, 200)],
    ):
        facts.load_activity(
            fact_table,
            facts.make_tagged_source(raw_table(spark, *records), RUN_TIME),
            RUN_TIME,
        )
    assert values(fact_table.read(), "ingested_at", "downloads_count") == multiset(
        (second_ts, 200)
    )


def test_late_arriving_file_within_lookback_is_loaded_once(spark, warehouse):
    fact_table = warehouse.table("fact_model_fetches")
    initial_records = [make_raw_record("a", jan(9), _ingested_at=jan(9))]
    late_records = [
        make_raw_record(model_id, jan(12), 500, _ingested_at=jan(day))
        for model_id, day in (("a", 9), ("late", 7), ("lost", 6))
    ]
    facts.load_fetches(fact_table, raw_table(spark, *initial_records), jan(10))
    for _ in range(2):
        facts.load_fetches(
            fact_table, raw_table(spark, *initial_records, *late_records), RUN_TIME
        )
        actual_rows = values(
            fact_table.read(), "model_id", "downloads_count", "first_loaded_at"
        )
        assert actual_rows == multiset(("a", 500, jan(10)), ("late", 500, RUN_TIME))


def test_load_handles_fetch_timestamps_outside_python_datetime_range(spark, warehouse):
    timestamps = {
        "year 0": "0001-01-01T00:30:00+01:00",
        "usual": "2025-01-01",
        "year 10000": "9999-12-31T23:30:00-01:00",
    }
    timestamps |= {
        "within the lookback": "9999-12-30",
        "behind the watermark": "2025-01-02",
    }
    fact_table = warehouse.table("fact_model_fetches")
    source_table = warehouse.table("raw_models")
    for day, (model_id, timestamp) in enumerate(timestamps.items(), 1):
        facts.load_fetches(
            fact_table,
            source_table.append(
                raw_table(
                    spark, make_raw_record(model_id, jan(day), _ingested_at=timestamp)
                )
            ),
            RUN_TIME,
        )
    assert values(fact_table.read(), "model_id") == multiset(
        *zip(list(timestamps)[:-1])
    )
