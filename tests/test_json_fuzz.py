"""Fuzz tests comparing JSON parsing and casting with Python's parser on corrupted synthetic documents."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from lakestar.functions.documents import (
    COUNT,
    DOCUMENT_COLUMN,
    TEXT,
    TIME,
    Field,
    build_object_schema,
    output_column,
)
from lakestar.functions.times import to_naive_utc
from lakestar.operators.documents import with_document
from tests.support import create_df

FIELDS = (
    Field("name", "name", TEXT),
    Field("n", "count", COUNT),
    Field("at", "time", TIME),
)
VALID_JSON = (
    r'{"name": "a\"b\u00e9", "skipped": [1.5e2, {"x": null}, "\\"], "count": -120, "time": "2024-02-29T23:59:09.5Z"}',
    r'{"count": "9223372036854775807", "time": "2024-12-31T10:00:00+05:30", "other": {"count": true}}',
    r'{"time": "2023-10-31", "count": 10.75}',
)
MUTATION_CHARS = "{}[]\",:\\ \t'.-+eE0123459TZ/#"
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
)


def generate_corrupted_json(rng):
    text = rng.choice(VALID_JSON)
    for _ in range(rng.choice([1, 1, 2, 3])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + "".join(rng.choices(MUTATION_CHARS, k=rng.choice([0, 1, 1])))
            + text[pos + rng.randrange(2) :]
        )
    return text


def parse_count(value):
    is_integer_string = isinstance(value, str) and re.fullmatch(r"-?\d+", value)
    if (is_integer_string or type(value) in (int, Decimal)) and -(
        2**63
    ) - 1 < Decimal(value) < 2**63:
        return int(value)
    return 0


def parse_timestamp(value):
    try:
        return (
            to_naive_utc(datetime.fromisoformat(value))
            if re.fullmatch(ISO_TIMESTAMP_PATTERN, value)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_expected_fields(text):
    try:
        document = json.loads(text, parse_float=Decimal)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, None, 0, None
    return (
        True,
        document.get("name"),
        parse_count(document.get("count")),
        parse_timestamp(document.get("time")),
    )


def test_corrupted_json_parsing_matches_python(spark):
    rng = random.Random(5)
    json_df = create_df(
        spark, {(generate_corrupted_json(rng),) for _ in range(20_000)}, "text string"
    )
    parsed_df = with_document(json_df, "text", build_object_schema(*FIELDS))
    actual_rows = parsed_df.select(
        "text", parsed_df[DOCUMENT_COLUMN].isNotNull(), *map(output_column, FIELDS)
    ).collect()
    assert 0.1 < sum(row[1] for row in actual_rows) / len(actual_rows) < 0.9
    assert [
        (row, parse_expected_fields(row.text))
        for row in actual_rows
        if row[1:] != parse_expected_fields(row.text)
    ] == []


def test_edge_case_json_parsing_matches_python(spark):
    boundary_counts = [
        "9.223372036854775808e18",
        "9223372036854775807.5",
        "9223372036854775808",
        "-9.223372036854775808e18",
    ]
    sentinel_injection = '{"name": "b"},{"_lakestar_end_of_text":""}]} junk'
    json_df = create_df(
        spark,
        zip(
            [
                sentinel_injection,
                *(f'{{"count": {count}}}' for count in (*boundary_counts, "9e18")),
            ]
        ),
        "text string",
    )
    parsed_df = with_document(json_df, "text", build_object_schema(*FIELDS))
    for row in parsed_df.select(
        "text", parsed_df[DOCUMENT_COLUMN].isNotNull(), *map(output_column, FIELDS)
    ).collect():
        assert row[1:] == parse_expected_fields(row.text)
