"""Tests for SCD Type 2 history built by incremental snapshots and by single-pass replay."""

from datetime import datetime
from itertools import product

import pytest

from lakestar.operators import scd2
from lakestar.sources.tables import Table
from tests.support import (
    multiset,
    create_df,
    jan,
    collect_as_dict,
    stopping_before,
    values,
)

SOURCE_SCHEMA = "id string, updated_at timestamp_ntz, n int"
TIMESTAMP_STRATEGY = scd2.TimestampStrategy("updated_at")
VERSION_COLUMNS = ("id", "n", "valid_from", "valid_to", "is_current")


@pytest.fixture
def history(spark, tmp_path):
    return Table(spark, tmp_path / "history", "is_current")


def apply_snapshot(
    history,
    run_time,
    rows,
    strategy=TIMESTAMP_STRATEGY,
    schema=SOURCE_SCHEMA,
    **options,
):
    scd2.take_snapshot(
        history,
        create_df(history.spark, rows, schema),
        "id",
        strategy,
        run_time,
        **options,
    )
    return values(history.read(), *VERSION_COLUMNS)


def test_existing_key_gets_new_version_only_when_updated_at_increases(history):
    initial_rows = [
        (key, jan(2), 1) for key in ("newer", "equal", "older", "lost time", "gone")
    ]
    apply_snapshot(history, jan(10), [*initial_rows, ("no time", None, 1)])
    update_times = {
        "newer": jan(3),
        "equal": jan(2),
        "older": jan(1),
        "lost time": None,
        "no time": jan(3),
        "new": jan(4),
    }
    updated_rows = [(key, time, 2) for key, time in update_times.items()]
    expected = multiset(
        ("newer", 1, jan(2), jan(3), False),
        ("newer", 2, jan(3), None, True),
        ("equal", 1, jan(2), None, True),
        ("older", 1, jan(2), None, True),
        ("lost time", 1, jan(2), None, True),
        ("no time", 1, None, None, True),
        ("gone", 1, jan(2), jan(11), False),
        ("new", 2, jan(4), None, True),
    )
    with stopping_before("history"):
        apply_snapshot(history, jan(11), updated_rows)
    assert history.read().filter("is_current AND n = 1").count() == 6
    assert (
        apply_snapshot(history, jan(11), updated_rows)
        == apply_snapshot(history, jan(11), updated_rows)
        == expected
    )


def test_missing_keys_can_be_left_open(history):
    initial_versions = apply_snapshot(history, jan(10), [("a", jan(1), 1)])
    assert apply_snapshot(history, jan(11), [], close_missing=False) == initial_versions
    assert values(scd2.fill_open_valid_to(history.read()), "valid_to") == multiset(
        (datetime(9999, 12, 31),)
    )


def test_snapshot_supports_schema_evolution(history):
    apply_snapshot(history, jan(10), [("a", jan(1), 1), ("b", jan(1), 1)])
    updated_rows = [("a", jan(2), "x"), ("b", jan(1), "x")]
    apply_snapshot(
        history,
        jan(11),
        updated_rows,
        schema="id string, updated_at timestamp_ntz, gained string",
    )
    assert values(history.read(), "id", "n", "gained") == multiset(
        ("a", 1, None), ("a", None, "x"), ("b", 1, None)
    )


@pytest.mark.parametrize("by_value", [False, True])
def test_replay_matches_incremental_snapshots_for_all_four_run_sequences(
    spark, history, by_value
):
    run_times = [jan(day) for day in range(10, 14)]
    states = [
        (
            str(key),
            None if state == "absent" else state,
            run_index,
            run_times[run_index],
            state != "absent",
        )
        for key, sequence in enumerate(
            product(["absent", None, jan(1), jan(2), jan(3)], repeat=len(run_times))
        )
        for run_index, state in enumerate(sequence)
    ]
    strategy = (
        scd2.CheckColumnsStrategy(["updated_at"]) if by_value else TIMESTAMP_STRATEGY
    )
    for run_time in run_times:
        snapshot_versions = apply_snapshot(
            history,
            run_time,
            [state[:3] for state in states if state[3:] == (run_time, True)],
            strategy,
        )

    states_df = create_df(
        spark, states, f"{SOURCE_SCHEMA}, run_time timestamp_ntz, is_present boolean"
    )
    if by_value:
        replayed_df = scd2.replay_by_value(states_df, "id", ["updated_at"])
    else:
        replayed_df = scd2.replay_by_timestamp(states_df, "id", "updated_at")
    assert values(replayed_df, *VERSION_COLUMNS) == snapshot_versions


def test_point_in_time_lookup_returns_latest_valid_version(spark):
    versions_df = create_df(
        spark,
        [
            ("a", 1, jan(2), jan(6)),
            ("a", 2, jan(4), jan(5)),
            ("a", 3, None, jan(9)),
            ("a", 4, jan(8), None),
        ],
        "id string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    expected = {jan(1): None, jan(2): 1, jan(4): 2, jan(5): 1, jan(6): None, jan(20): 4}
    events_df = create_df(
        spark, [("a", time) for time in expected], "id string, at timestamp_ntz"
    )
    assert (
        collect_as_dict(
            scd2.with_version_at(events_df, versions_df, "id", "at"),
            "at",
            "version.version_no",
        )
        == expected
    )
