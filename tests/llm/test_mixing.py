import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakestar import sizing
from lakestar.llm import mixing
from lakestar.llm.columns import word_count
from lakestar.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from lakestar.operators import joins
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    multiset,
    create_df,
    collect_as_dict,
    get_physical_plan,
    values,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def create_weights_df(spark, **weights):
    return create_df(spark, weights.items(), "source string, weight double")


def totals(rows, value_fn):
    totals_by_source = Counter()
    for row in rows:
        totals_by_source[row.source] += value_fn(row)
    return totals_by_source


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = create_df(
        spark, [("b",), (None,), ("B",), ("😀",), ("\uffee",), ("b",)], "source string"
    )
    expected = {"B": 1, "b": 2, "\uffee": 3, "😀": 1, None: 2}
    assert (
        collect_as_dict(
            assign_cyclic_weights(sources_df, (1, 2, 3)), "source", "weight"
        )
        == expected
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of the 1,000-word budget, c is capped at 30. Half of the other 970 exceeds b's cap of 450, so a gets the remaining 520.
    doc_counts = {"a": 83, "b": 15, "c": 1, "unweighted": 1}
    docs_df = create_df(
        spark,
        [(n, source, 10) for source, count in doc_counts.items() for n in range(count)],
        DOCUMENT_SIZE_SCHEMA,
    )
    rows = mix_sources(
        docs_df,
        create_weights_df(spark, a=1.0, b=1.0, c=1.0, absent=5.0),
        F.col("words"),
    ).collect()
    expected = {"a": 520, "b": 450, "c": 30, "unweighted": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert totals(rows, lambda row: row.size * row.copies) == Counter(expected)


@pytest.mark.parametrize("tilt", [1.0, 0.0])
def test_tilted_sampling_rates_meet_targets_and_round_deterministically(spark, tilt):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", None], [12, 3, 3, 2], k=900)
    docs_df = create_df(
        spark,
        [(n, s, int(rng.lognormvariate(4, 1.3))) for n, s in enumerate(sources)],
        DOCUMENT_SIZE_SCHEMA,
    )
    weights_df = assign_cyclic_weights(docs_df, (2, 3, 1, 2))
    rows = mix_sources(docs_df, weights_df, F.col("words"), length_tilt=tilt).collect()

    expected_sizes = totals(rows, lambda row: row.size * row.rate)
    sampled_sizes = totals(rows, lambda row: row.size * row.copies)
    for source, target in {row.source: row.target for row in rows}.items():
        assert expected_sizes[source] == pytest.approx(target, rel=2e-4)
        assert sampled_sizes[source] == pytest.approx(target, rel=2e-3)
        unclipped_rows = [
            row
            for row in rows
            if row.source == source and row.size and 1e-200 < row.rate < 3
        ]
        multipliers = [math.log(row.rate) / row.size**tilt for row in unclipped_rows]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
    assert (
        len({row.rate for row in rows if row.source == "hot" and row.size}) > 100 * tilt
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )

    rerun_df = mix_sources(
        docs_df.repartition(5), weights_df, F.col("words"), length_tilt=tilt
    )
    assert collect_as_dict(rerun_df, "doc_id", "copies") == {
        row.doc_id: row.copies for row in rows
    }


def test_allocates_remainder_copies_exactly_under_skew_without_sorting_documents(
    spark, monkeypatch
):
    docs_df = create_df(
        spark,
        [(n, "hot" if n < 900 else "rare", 10) for n in range(1000)],
        DOCUMENT_SIZE_SCHEMA,
    )
    weights_df = create_weights_df(spark, hot=777.0, rare=223.0)
    monkeypatch.setattr(mixing, "LANES", 7)
    mixed_df = mix_sources(docs_df, weights_df, F.col("words"))
    assert values(mixed_df, "source", "copies") == {
        ("hot", 0): 123,
        ("hot", 1): 777,
        ("rare", 2): 77,
        ("rare", 3): 23,
    }
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    assert values(
        mix_sources(docs_df, weights_df, F.col("words")), "doc_id", "copies"
    ) == values(mixed_df, "doc_id", "copies")


def test_duplicate_rows_can_get_different_copy_counts(spark):
    docs_df = create_df(
        spark, [(1, "a", 10)] * 7 + [(None, "b", 10)] * 3, DOCUMENT_SIZE_SCHEMA
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, a=1.0, b=1.0), F.col("words")
    )
    assert values(mixed_df, "source", "copies") == {
        ("a", 0): 2,
        ("a", 1): 5,
        ("b", 1): 1,
        ("b", 2): 2,
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "size",
        "copies",
        "stratum",
        "lane",
        "weight",
    )
    docs_df = docs_df.withColumn("source", F.lit(None).cast("string"))
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1,)), word_count("text")
    )
    expected = [
        (doc_id, len((text or "").encode().split()), 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert values(mixed_df, "doc_id", "size", "copies") == multiset(*expected)
    assert_conflicting_columns_preserved(mixed_df, "stratum", "lane", "weight")


def test_repeats_rows_by_copy_count(spark):
    df = create_df(spark, [(1, 0), (2, 1), (3, 2)], "col int, copies int")
    assert values(repeat_rows(df), "col") == multiset((2,), (3,), (3,))
