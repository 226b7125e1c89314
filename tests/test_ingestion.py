"""Tests for writing catalog entries to the landing zone and loading each file exactly once."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from lakestar.plans import ingestion
from lakestar.plans.ingestion import Selection
from lakestar.sources.files import Folder
from lakestar.sources.tables import Table
from lakestar.sources.warehouse import Warehouse
from lakestar.streaming.loading import FileLoader
from tests.support import (
    multiset,
    create_df,
    jan,
    collect_as_dict,
    stopping_before,
    values,
)

FETCH_TIME = datetime(2025, 3, 9, 6, 5, 4)
DAY_PARTITION_PATH = "bronze/models/year=2025/month=03/day=09"
# The truncated line is synthetic test data.
RAW_JSON_LINES = '{"id": "a"}\n{"id": "a"}\n\n  \n{"id": "cut\n[1]\n'


@pytest.fixture
def catalog(spark):
    rows = [
        ("b", 5, ["x"], jan(1)),
        ("a", 5, None, None),
        ("c", None, ["x"], None),
        ("d", 1, ["X", "x"], None),
    ]
    return create_df(
        spark,
        rows,
        "id string, downloads bigint, tags array<string>, created_at timestamp_ntz",
    )


@pytest.fixture
def deliver(tmp_path):
    def write_landing_file(path, text=RAW_JSON_LINES):
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        return path

    return write_landing_file


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(3), "abd"),
        (Selection(9, descending=False), "dabc"),
        (Selection(2, "id", tag="x"), "dc"),
    ],
)
def test_selection_sorts_nulls_last_and_breaks_ties_by_id(catalog, selection, expected):
    assert collect_as_dict(
        ingestion.list_entries(catalog, selection), "list_position", "id"
    ) == dict(enumerate(expected, 1))


def test_landed_file_has_timestamped_name_and_preserves_null_fields(
    zone, catalog, tmp_path
):
    ingestion.ingest(zone, catalog, "models", FETCH_TIME, Selection(1))
    assert json.loads(
        (
            tmp_path / "landing" / DAY_PARTITION_PATH / "models_20250309_060504.json"
        ).read_text()
    ) == {
        "id": "a",
        "downloads": 5,
        "tags": None,
        "createdAt": None,
        "_ingested_at": "2025-03-09T06:05:04.000000",
        "_source": "catalog_api_models",
    }


def test_ingest_is_idempotent_and_preserves_earlier_files(zone, catalog):
    for run_time in (FETCH_TIME, FETCH_TIME, FETCH_TIME.replace(hour=7)):
        assert (
            ingestion.ingest(zone, catalog, "models", run_time, Selection(None)).count()
            == 4
        )
    assert (
        zone.read_lines(zone.day_folders(FETCH_TIME.date(), FETCH_TIME.date())).count()
        == 8
    )


def test_interrupted_move_does_not_lose_or_duplicate_records(spark, zone, monkeypatch):
    def copy_then_fail(folder, source, target, original_move=Folder.move):
        if not target.startswith("bronze/"):
            return original_move(folder, source, target)
        Path(folder.path, target).parent.mkdir(parents=True)
        shutil.copy(Path(folder.path, source), Path(folder.path, target))
        raise OSError("stopped by the test")

    records_df = spark.range(9, numPartitions=3)
    with stopping_before("landing"):
        zone.land(records_df.limit(1), "models", FETCH_TIME)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", copy_then_fail)
        zone.land(records_df, "models", FETCH_TIME)
    assert values(
        zone.read_records(
            zone.land(records_df, "models", FETCH_TIME), records_df.schema
        ),
        "id",
    ) == values(records_df)


def test_batch_is_loaded_atomically(spark, zone, warehouse, deliver, tmp_path):
    records_df = spark.range(9, numPartitions=3)
    other_file = deliver(f"{DAY_PARTITION_PATH}/other.json")
    for path in zone.land_in_steps(records_df, "models", FETCH_TIME):
        assert (tmp_path / "landing" / path).exists()
        assert values(
            ingestion.load_new_files(zone, warehouse, "models", jan(1)), "source_file"
        ) == multiset((other_file,))
        assert set(
            values(zone.read_days(FETCH_TIME.date(), FETCH_TIME.date()), "source_file")
        ) == {(other_file,)}
    for day in (2, 3):
        assert list(zone.land_in_steps(records_df, "models", FETCH_TIME)) == []
        ingestion.load_new_files(zone, warehouse, "models", jan(day))
        assert values(warehouse["raw_models"], "ingested_at") == {
            (jan(1),): 2,
            (jan(2),): 9,
        }


def test_batch_completed_during_file_listing_is_deferred_to_next_load(
    spark, zone, monkeypatch
):
    steps = zone.land_in_steps(spark.range(9, numPartitions=3), "models", FETCH_TIME)
    original_read = zone._read
    next(steps)
    monkeypatch.setattr(
        zone, "_read", lambda *args: (original_read(*args), list(steps))[0]
    )
    assert [zone.files("models").count() for _ in range(2)] == [0, 3]


def test_load_handles_unusual_paths_and_byte_order_marks(
    spark, zone, warehouse, tmp_path
):
    paths = [
        f"{DAY_PARTITION_PATH}/{name}.json" for name in ("short", "x" * 200, "é" * 5000)
    ]
    lines = ["\ufeff{}", "\ufeff{}", "{}"]
    rows = [
        (path, line_no, line) for path in paths for line_no, line in enumerate(lines, 1)
    ]
    zone.restore(
        create_df(spark, rows, "file_path string, line_no bigint, line string")
    )
    files_df = ingestion.load_new_files(zone, warehouse, "models", jan(1))
    assert values(files_df) == multiset(
        *((path, "models", False, 1, 2, 0) for path in paths)
    )
    assert values(warehouse["rejected_models"], "line") == {(lines[0],): 6}

    loader = FileLoader(Warehouse(spark, tmp_path / "streamed"))
    loader.catch_up(zone.stream_lines())
    assert values(loader.result()) == multiset(
        *((path, "models", 1, 2) for path in paths)
    )


def test_load_scans_each_previous_raw_write_only_once(
    zone, warehouse, deliver, monkeypatch
):
    raw_table = warehouse.table("raw_models")
    scanned_writes = []
    original_scan = Table._scan
    monkeypatch.setattr(
        raw_table,
        "_scan",
        lambda schema, writes: scanned_writes.extend(writes)
        or original_scan(raw_table, schema, writes),
    )
    for i in range(3):
        deliver(f"{DAY_PARTITION_PATH}/{i}.json")
        ingestion.load_new_files(zone, warehouse, "models", jan(1))
    assert scanned_writes == raw_table.writes()[:2]

    raw_table.compact()
    deliver("bronze/models/year=2025/month=03/day=10/outside.json")
    files_df = ingestion.load_new_files(
        zone, warehouse, "models", jan(2), days=(FETCH_TIME.date(), FETCH_TIME.date())
    )
    assert values(files_df, "skipped") == {(True,): 3}


def test_each_file_is_loaded_once_and_bad_lines_are_quarantined(
    zone, warehouse, deliver
):
    path = deliver(f"{DAY_PARTITION_PATH}/a b+[1]%.json")
    first_load, second_load = (
        values(ingestion.load_new_files(zone, warehouse, "models", jan(day)))
        for day in (1, 2)
    )
    assert (first_load, second_load) == (
        multiset((path, "models", False, 2, 2, 2)),
        multiset((path, "models", True, 0, 0, 0)),
    )
    assert values(warehouse["raw_models"]) == multiset(
        *[('{"id": "a"}', jan(1), path)] * 2
    )
    reasons = collect_as_dict(warehouse["rejected_models"], "line", "reason")
    assert reasons == {
        '{"id": "cut': "malformed JSON object",
        "[1]": "not a JSON object",
    }


@pytest.mark.parametrize("table", ["rejected_models", "raw_models"])
def test_interrupted_load_does_not_lose_or_duplicate_rows(
    zone, warehouse, deliver, table
):
    deliver(f"{DAY_PARTITION_PATH}/a.json")
    deliver(f"{DAY_PARTITION_PATH}/nothing-readable.json", "oops\n")
    with stopping_before(table):
        ingestion.load_new_files(zone, warehouse, "models", jan(1))
    for _ in range(2):
        ingestion.load_new_files(zone, warehouse, "models", jan(1))
    assert (warehouse["raw_models"].count(), warehouse["rejected_models"].count()) == (
        2,
        3,
    )


def test_many_files_are_loaded_across_multiple_commits(
    zone, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(ingestion, "FILES_PER_COMMIT", 2)
    paths = [deliver(f"{DAY_PARTITION_PATH}/{i}.json") for i in range(4)]
    files_df = ingestion.load_new_files(zone, warehouse, "models", jan(1))
    assert collect_as_dict(files_df, "source_file", "loaded_rows") == dict.fromkeys(
        paths, 2
    )
    assert warehouse["raw_models"].count() == 8


def test_date_range_reads_only_matching_partitions(zone, deliver):
    for day in (8, 9, 10):
        deliver(f"bronze/models/year=2025/month=03/day={day:02d}/{day}.json")
    files = zone.read_lines(
        zone.day_folders(date(2025, 3, 9), date(2025, 3, 20))
    ).inputFiles()
    assert {Path(file).name for file in files} == {"9.json", "10.json"}


def test_file_stream_resumes_after_failure_between_table_writes(
    zone, warehouse, deliver
):
    first_path = deliver(f"{DAY_PARTITION_PATH}/a.json")
    with stopping_before("rejected_models"):
        FileLoader(warehouse).catch_up(zone.stream_lines())
    second_path = deliver(f"{DAY_PARTITION_PATH}/b.json")
    loader = FileLoader(warehouse)
    loader.catch_up(zone.stream_lines())
    assert values(loader.result()) == multiset(
        (first_path, "models", 2, 2), (second_path, "models", 2, 2)
    )


def test_file_stream_rejects_tables_written_by_batch_load(zone, warehouse, deliver):
    deliver(f"{DAY_PARTITION_PATH}/a.json")
    ingestion.load_new_files(zone, warehouse, "models", jan(1))
    with pytest.raises(Exception, match="rows could be doubled"):
        FileLoader(warehouse).catch_up(zone.stream_lines())
    assert warehouse["raw_models"].count() == 2
