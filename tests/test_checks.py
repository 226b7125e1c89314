"""Tests for data quality and source freshness checks."""

from datetime import date, timedelta

import pytest

from lakestar.operators import checks
from lakestar.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Recency,
    Relationship,
    Satisfies,
    Unique,
)
from lakestar.plans.build import get_warehouse_checks
from tests.support import multiset, create_df, jan, collect_as_dict, values

DAY = date(2025, 1, 10)
EXPECTED_FAILURE_COUNTS = {
    NotNull("facts", "id"): 2,
    Unique("facts", "id"): 1,
    AcceptedRange("facts", "n", least=0): 1,
    AcceptedRange("facts", "n", least=0, greatest=5, name="both bounds"): 2,
    AcceptedValues("facts", "id", values=("a",), severity=checks.WARN): 3,
    Satisfies("facts", "n", condition="n <> 0"): 1,
    Relationship(
        "facts", "id", parent="parents", parent_column="key", reason="no parent"
    ): 3,
    Recency("facts", "day", on_day=DAY + timedelta(2), max_age_days=2): 0,
    Recency("facts", "day", on_day=DAY + timedelta(3), max_age_days=2, name="stale"): 1,
    Recency("empty", "day", on_day=DAY, max_age_days=2, name="never loaded"): 1,
    Unique("empty", "id", name="nothing to repeat"): 0,
}


@pytest.fixture
def tables(spark):
    rows = [
        ("a", 0, DAY),
        ("b", -1, None),
        ("b", 5, None),
        ("b", 6, None),
        (None, None, None),
        (None, 1, None),
    ]
    facts_df = create_df(spark, rows, "id string, n int, day date")
    parents_df = create_df(spark, [("a",), ("a",), ("unused",), (None,)], "key string")
    return {"facts": facts_df, "parents": parents_df, "empty": facts_df.limit(0)}


def test_failure_counts_match_violating_rows(spark, tables):
    failure_counts = collect_as_dict(
        checks.run_checks(spark, list(EXPECTED_FAILURE_COUNTS), tables),
        "check_name",
        "failures",
    )
    violations = values(
        checks.union_violations(EXPECTED_FAILURE_COUNTS, tables), "check_name"
    )
    violation_counts = {
        check.name: violations[(check.name,)] for check in EXPECTED_FAILURE_COUNTS
    }
    assert (
        failure_counts
        == violation_counts
        == {check.name: failures for check, failures in EXPECTED_FAILURE_COUNTS.items()}
    )


def test_violations_include_failure_reason(tables):
    check = AcceptedRange("facts", "n", least=0, reason="negative")
    assert values(check.violations(tables), "id", "n", "failure_reason") == multiset(
        ("b", -1, "negative")
    )


def test_warning_is_not_an_error(spark, tables):
    def get_status(*selected_checks):
        return checks.report_results(
            checks.run_checks(spark, selected_checks, tables)
        ).status

    warning_check = NotNull("facts", "id", severity=checks.WARN)
    assert get_status(NotNull("empty", "id")) == checks.PASS
    assert get_status(warning_check) == checks.WARN
    assert get_status(warning_check, Unique("facts", "id")) == checks.ERROR


def test_execution_error_does_not_block_other_checks(spark, tables):
    selected_checks = [
        NotNull("nowhere", "id"),
        NotNull("facts", "nothing"),
        NotNull("empty", "id"),
    ]
    results = values(
        checks.run_checks(spark, selected_checks, tables),
        "table_name",
        "failures",
        "status",
    )
    assert results == multiset(
        ("nowhere", None, "error"), ("facts", None, "error"), ("empty", 0, "pass")
    )


def test_checks_are_selected_by_table_and_kind():
    all_checks = get_warehouse_checks(jan(1))
    assert len(checks.select_checks(all_checks)) == 21
    selected_checks = checks.select_checks(
        all_checks, tables=["dim_models"], names=["unique"]
    )
    assert [check.column for check in selected_checks] == ["model_key", "model_id"]


def test_freshness_thresholds_are_exclusive(spark):
    now = jan(10)
    microsecond = timedelta(microseconds=1)
    load_times = {
        "24h": jan(9),
        "over 24h": jan(9) - microsecond,
        "48h": jan(8),
        "over 48h": jan(8) - microsecond,
        "never": None,
    }
    raw_tables = {
        name: create_df(spark, [(time,)], "ingested_at timestamp_ntz")
        for name, time in load_times.items()
    }
    statuses = collect_as_dict(
        checks.check_freshness(raw_tables, now), "source_table", "status"
    )
    assert statuses == {
        "24h": "pass",
        "over 24h": "warn",
        "48h": "warn",
        "over 48h": "error",
        "never": "error",
    }
