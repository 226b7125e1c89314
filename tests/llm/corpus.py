"""Helpers for building small synthetic test corpora."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def get_tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizers")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(seed, num_words=80):
    """Generate sentences of synthetic words. Texts with different seeds share almost no word trigrams."""
    rng = random.Random(seed)

    def generate_word():
        syllables = rng.choices(
            "ka lo mi ner su té va ot ri".split(), k=rng.randint(1, 4)
        )
        return (
            "".join(syllables) + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        )

    return "".join(generate_word() for _ in range(num_words)).strip()


def replace_words(text, *positions, word="changed"):
    words = text.split()
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, list(rows), DOCUMENT_SCHEMA).repartition(partitions)


def make_edge_case_rows():
    """Return rows covering nulls, blank text, duplicate rows and IDs, special characters and very long text."""
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(1)),
        (None, None),
        (2, None),
        (3, ""),
        (4, " \t\r\n\v\f"),
        (5, "One"),
        (6, "oNE\n"),
        (7, "İstanbul ΣΟΦΟΣ e\u0301 \u00a0 日本語\u3000😀 \x00\x1f <|endoftext|> it's"),
        (-8, generate_text(4, 40_000)),
        (2**63 - 1, "x" * 5000),
    ]


def with_conflicting_columns(df, *column_names):
    """Add columns that collide with an operator's internal column names, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("row", "_salt", "a.b", *column_names)}
    )


def assert_conflicting_columns_preserved(result, *column_names):
    assert result.select(
        "row", "_salt", "`a.b`", *column_names
    ).distinct().collect() == [("mine",) * (3 + len(column_names))]
