"""Boundary-value tests for column expression builders."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakestar.functions import classify, measures, text, times
from lakestar.functions.documents import COUNT, TEXT, TEXT_LIST, TIME, Field, json_type
from lakestar.functions.keys import date_key, surrogate_key
from lakestar.operators.documents import with_fields
from lakestar.plans.tagging import with_author_type
from tests.support import create_df, collect_as_dict


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column on each key of ``cases`` and maps each key to its result."""

    def evaluate_column(column, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = create_df(spark, rows, schema).select(column).collect()
        return {case: row[0] for case, row in zip(cases, results, strict=True)}

    return evaluate_column


def parse_field_values(spark, field_type, json_values):
    raw_df = create_df(
        spark,
        [(value, f'{{"f": {value}}}') for value in json_values],
        "json string, raw_data string",
    )
    return collect_as_dict(
        with_fields(raw_df, Field("value", "f", field_type)), "json", "value"
    )


def test_count_fields_parse_numbers_and_integer_strings(spark):
    valid = {
        "17": 17,
        '"17"': 17,
        '"-017"': -17,
        "1.6": 1,
        "-1.6": -1,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        '"12k"',
        '"1.6"',
        '" 17"',
        '"+17"',
        '""',
        "true",
        "null",
        "[1]",
        str(2**63),
        f'"{2**63}"',
        "1e30",
    ]
    assert parse_field_values(
        spark, COUNT, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid, 0)


def test_time_fields_parse_iso_strings_to_utc(spark):
    valid = {
        '"2024-03-02T23:29:04.000Z"': datetime(2024, 3, 2, 23, 29, 4),
        '"2024-03-02T23:29:04-02:30"': datetime(2024, 3, 3, 1, 59, 4),
        '"2024-03-02T00:10:00+00:30"': datetime(2024, 3, 1, 23, 40),
        '"2024-03-10T02:30:00.1234569"': datetime(2024, 3, 10, 2, 30, 0, 123456),
        '"2024-02-29"': datetime(2024, 2, 29),
    }
    invalid = [
        '"2023-02-29"',
        '"2024-3-2"',
        '"2024"',
        '"2024-03-02T25:00:00"',
        '"2024-03-02T10:00"',
        "20240302",
    ]
    assert parse_field_values(spark, TIME, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_text_fields_unescape_strings_and_serialize_other_values_as_json(spark):
    cases = {
        r'" café\n"': " café\n",
        "7": "7",
        "true": "true",
        "[1,2]": "[1,2]",
        "null": None,
        '"null"': "null",
    }
    assert parse_field_values(spark, TEXT, cases) == cases


def test_list_fields_preserve_order_duplicates_and_nulls(spark):
    cases = {
        '["b", null, "a", "b", 1]': ["b", None, "a", "b", "1"],
        "[]": [],
        '"a"': None,
        '"[1]"': None,
        "{}": None,
    }
    assert parse_field_values(spark, TEXT_LIST, cases) == cases


def test_field_extraction_requires_a_single_valid_json_object(spark):
    # The invalid documents are synthetic test data.
    invalid = [
        '{"f": "x"',
        '{"f": "x"} x',
        '{"f": "x"},{"f": "y"}',
        '{"f": "x"}]}',
        '[{"f": "x"}]',
        "{'f': 'x'}",
        "",
    ]
    missing_field = ['{"F": "x"}', '{"inner": {"f": "x"}}']
    valid = [' {"f": "x"}\t', json.dumps({"long": "y" * 200_000, "f": "x"})]
    raw_df = create_df(
        spark,
        [(document,) for document in [*invalid, *missing_field, *valid]],
        "raw_data string",
    )
    results = collect_as_dict(
        with_fields(raw_df, Field("value", "f", TEXT)), "raw_data", "value"
    )
    assert results == dict.fromkeys([*invalid, *missing_field]) | dict.fromkeys(
        valid, "x"
    )


def test_json_types(evaluate):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e99": "number",
        "false": "boolean",
        "null": "null",
    }
    cases |= {"[{}]": "array", '{"<": []}': "object"}
    assert evaluate(json_type(F.parse_json("a")), "a string", cases) == cases


def test_surrogate_key_hashes_concatenated_columns_and_propagates_nulls(evaluate):
    cases = {
        ("é", 1): hashlib.md5("é-1".encode()).hexdigest(),
        ("x", None): None,
        (None, 1): None,
    }
    assert evaluate(surrogate_key("a", "b"), "a string, b int", cases) == cases


def test_date_key(evaluate):
    cases = {date(2025, 3, 9): 20250309, None: None}
    assert evaluate(date_key("a"), "a date", cases) == cases


def test_popularity_bounds_are_inclusive(evaluate):
    cases = {
        9_999: "Emerging",
        10_000: "Growing",
        99_999: "Growing",
        100_000: "Popular",
        1_000_000: "Mega",
    }
    assert evaluate(classify.popularity_tier("a"), "a bigint", cases) == cases


def test_author_tier_bounds_are_inclusive(evaluate):
    cases = {
        10**6 - 1: "Tier 4 - Emerging",
        10**6: "Tier 3 - Growing",
        10**7: "Tier 2 - Notable",
    }
    cases[10**8] = "Tier 1 - Major"
    assert evaluate(classify.author_tier("a"), "a bigint", cases) == cases


def test_domain_group_requires_exact_match(evaluate):
    cases = {
        "fill-mask": "NLP",
        "robotics": "RL & Robotics",
        "Fill-Mask": "Other",
        " robotics": "Other",
        None: "Other",
    }
    assert evaluate(classify.domain_group("a"), "a string", cases) == cases


def test_author_types_are_case_sensitive(spark):
    cases = {
        "EleutherAI": "Major Lab",
        "my-university-lab": "Academic",
        "academics": "Academic",
    }
    cases |= dict.fromkeys(["eleutherai", "MyUniversity", None], "Community")
    authors_df = create_df(spark, [(author,) for author in cases], "author string")
    assert (
        collect_as_dict(with_author_type(authors_df), "author", "author_type") == cases
    )


def test_per_thousand_rounds_the_quotient_to_six_decimals(evaluate):
    cases = {
        (1, 3): 333.333,
        (2, 3): 666.667,
        (1, 2_000_000): 0.001,
        (-1, 2_000_000): -0.001,
        (5, 0): None,
    }
    assert (
        evaluate(
            measures.per_thousand(F.col("a"), F.col("b")), "a bigint, b bigint", cases
        )
        == cases
    )


def test_rounded_mean_rounds_half_away_from_zero(evaluate):
    cases = {(5, 2): 3.0, (-5, 2): -3.0, (7, 3): 2.0}
    assert (
        evaluate(
            measures.rounded_mean(F.col("a"), F.col("b")), "a bigint, b bigint", cases
        )
        == cases
    )


def test_age_counts_calendar_days(evaluate):
    cases = {datetime(2025, 1, 1, 23, 59, 59): 1, datetime(2025, 1, 3): -1, None: None}
    age = measures.age_in_days(F.col("a"), times.date_literal(date(2025, 1, 2)))
    assert evaluate(age, "a timestamp_ntz", cases) == cases


def test_normalize_label(evaluate):
    cases = {
        " É b ": "é b",
        "\tA": "\ta",
        "Unknown": "unknown",
        "  ": "Unknown",
        None: "Unknown",
    }
    assert evaluate(text.normalize_label("a"), "a string", cases) == cases


def test_format_timestamp_millis_truncates_and_pads_fractional_seconds(evaluate):
    cases = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000",
        datetime(2025, 1, 1, 0, 0, 0, 500_000): "2025-01-01 00:00:00.500",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "1969-12-31 23:59:59.999",
    }
    assert (
        evaluate(times.format_timestamp_millis(F.col("a")), "a timestamp_ntz", cases)
        == cases
    )


def test_time_literal_and_utc_now_ignore_session_time_zone(spark):
    tokyo_time = datetime(2025, 1, 1, 3, tzinfo=timezone(timedelta(hours=9)))
    literal_time, now = (
        spark.range(1).select(times.time_literal(tokyo_time), times.utc_now()).first()
    )
    assert literal_time == datetime(2024, 12, 31, 18)
    assert abs(now - times.to_naive_utc(datetime.now(UTC))) < timedelta(minutes=5)
