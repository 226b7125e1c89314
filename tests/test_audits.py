"""Tests for each audit on a small raw dataset, using hand-computed expected values."""

import pytest

from lakestar.plans import audits
from tests.support import assert_df_rows, create_df, jan, raw_table, make_raw_record


@pytest.fixture(scope="module")
def raw(spark):
    """Create the raw input rows. The truncated JSON and unparseable download count are synthetic test cases."""
    return raw_table(
        spark,
        make_raw_record("a", jan(3), 500, "one", _ingested_at=jan(3)),
        make_raw_record("a", jan(3), 500, "two", _ingested_at=jan(3)),
        make_raw_record("a", jan(3), "12k", "two"),
        make_raw_record("a", jan(6), 300, "late", _ingested_at=jan(2)),
        make_raw_record("b", jan(3), -1, "one"),
        ('{"modelId": "cut', jan(3), "two"),
    )


def test_counts_invalid_values(raw):
    findings_df = audits.count_findings(audits.find_invalid_rows({"models": raw})).drop(
        "feed"
    )
    assert_df_rows(
        findings_df.filter("field_name NOT IN ('createdAt', 'lastModified')"),
        *(
            ("one", "likes", "missing", 2),
            ("two", "likes", "missing", 2),
            ("late", "likes", "missing", 1),
        ),
        ("one", "downloads", "negative", 1),
        ("two", "downloads", "unreadable", 1),
        ("two", "raw_data", "unreadable", 1),
    )


def test_reports_duplicate_keys(raw):
    assert_df_rows(
        audits.repeated_keys({"models": raw}), ("models", "a", jan(3), 3, 2, 2, 0, 500)
    )


def test_column_profile(spark):
    tables = {
        "t": create_df(spark, zip(["", "x", "x", None]), "c string"),
        "e": create_df(spark, [], "c string"),
    }
    assert_df_rows(
        audits.profile_columns(tables), ("t", "c", 4, 1, 2, 1), ("e", "c", 0, 0, 0, 0)
    )


def test_field_inventory(raw):
    fields_df = (
        audits.field_inventory({"models": raw})
        .filter("field_name = 'downloads'")
        .drop("feed", "field_name")
    )
    assert_df_rows(
        fields_df,
        ("number", 4, 0.8, jan(3), jan(6)),
        ("string", 1, 0.2, jan(3), jan(3)),
    )


def test_staging_reconciliation_counts_each_raw_row_once(raw):
    assert_df_rows(
        audits.reconcile_staging(raw),
        ("one", 2, 0, 1, 1, 0),
        ("two", 3, 1, 2, 0, 0),
        ("late", 1, 0, 0, 0, 1),
    )


def test_detects_stale_model_from_late_arriving_file(raw):
    assert_df_rows(
        audits.find_stale_models(raw), ("a", "late", jan(2), jan(3), 24.0, 300, 500)
    )


def test_load_health(raw):
    assert_df_rows(
        audits.load_health({"models": raw}).drop("feed", "newest_load"),
        (jan(3).date(), 5, 2, 0, "pass"),
        (jan(4).date(), 0, 0, 0, "warn"),
        (jan(5).date(), 0, 0, 0, "error"),
        (jan(6).date(), 1, 1, 1, "pass"),
    )
