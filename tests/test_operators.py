"""Tests for ranking, ordering, join and comparison operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar import sizing
from lakestar.operators import joins, ordered, ranking
from lakestar.operators.calendar import MAX_SPINE_DAYS, date_spine
from lakestar.operators.compare import compare_by_key, compare_rows
from lakestar.operators.itemsets import ITEM_BLOCK_SIZE, find_frequent_pairs
from lakestar.plans.dimensions import date_dimension
from tests.support import (
    assert_same_rows,
    multiset,
    create_df,
    collect_as_dict,
    get_physical_plan,
    values,
)


@pytest.fixture(scope="module")
def amounts():
    """Return (id, group, amount) rows with many ties, one skewed group and one null group."""
    rng = random.Random(1)
    return [
        (row_id, rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randrange(1, 40))
        for row_id in range(300)
    ]


@pytest.fixture
def table(spark, amounts):
    """Yield the rows as a DataFrame, with AQE coalescing disabled so that groups span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield create_df(spark, amounts, "id int, grp string, amount bigint")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_group_amounts(amounts, group):
    return [amount for _, row_group, amount in amounts if row_group == group]


def test_tied_rows_keep_tie_breaker_even_when_filter_is_saturated(spark, monkeypatch):
    df = spark.range(1000).selectExpr(
        "id", "nullif(if(id < 400, id DIV 2, id), 0) AS grp", "string(id) AS text"
    )

    def get_ids_with_tie_breaker():
        text_by_id = collect_as_dict(
            ranking.nullify_unused_tie_breaker(df, ["grp"], "text"), "id", "text"
        )
        assert len(text_by_id) == 1000
        return {row_id for row_id, text in text_by_id.items() if text == str(row_id)}

    assert get_ids_with_tie_breaker() == set(range(400))
    monkeypatch.setattr(ranking, "FILTER_WORDS", 2)
    assert get_ids_with_tie_breaker() > set(range(400))


def test_first_per_key_treats_null_as_a_key(table, amounts):
    expected = {
        group: row_id
        for row_id, group, _ in sorted(amounts, key=lambda row: (row[2], -row[0]))
    }
    assert (
        collect_as_dict(
            ranking.first_per_key(table, ["grp"], [F.desc("amount"), F.asc("id")]),
            "grp",
            "id",
        )
        == expected
    )


def test_running_totals_sum_strictly_preceding_rows(table, amounts):
    totals_df = ordered.with_running_totals(
        table, ["grp"], [F.asc("amount")], ["amount"]
    )
    expected = [
        (
            row_id,
            sum(other for other in get_group_amounts(amounts, group) if other < amount),
            sum(get_group_amounts(amounts, group)),
        )
        for row_id, group, amount in amounts
    ]
    assert values(totals_df, "id", "amount_before", "amount_overall") == multiset(
        *expected
    )


def test_ties_share_global_rank(table, amounts):
    expected = {
        row_id: 1 + sum(other > amount for _, _, other in amounts)
        for row_id, _, amount in amounts
    }
    assert (
        collect_as_dict(
            ordered.with_rank(table, [], "amount", "rank", "share"), "id", "rank"
        )
        == expected
    )


def test_next_value_crosses_partition_boundaries(table, amounts):
    expected = {
        row_id: min(
            (
                other_id
                for other_id, other_group, _ in amounts
                if other_group == group and other_id > row_id
            ),
            default=None,
        )
        for row_id, group, _ in amounts
    }
    assert (
        collect_as_dict(
            ordered.with_next_value(table, ["grp"], "id", "next"), "id", "next"
        )
        == expected
    )


def test_quantiles_are_exact(table, amounts):
    probabilities = [0, 0.5, 0.9, 1]
    quantiles_df = (
        ordered.compute_cumulative_distribution(table, ["grp"], "amount")
        .groupBy("grp")
        .agg(*map(ordered.quantile, probabilities))
    )
    expected = [
        (group, *np.quantile(get_group_amounts(amounts, group), probabilities))
        for group in ("hot", "a", "z", None)
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_modes_ignore_nulls_and_break_ties_by_smallest_value(spark):
    rows = [
        ("a", "y", None),
        ("a", "x", None),
        ("a", None, None),
        ("a", None, None),
        ("b", "z", ""),
        ("b", "z", None),
    ]
    rollup_df = ranking.rollup_with_modes(
        create_df(spark, rows, "grp string, task string, library string"),
        by=["grp"],
        measures={"rows": (F.sum, F.lit(1))},
        modes={"top_task": "task", "top_library": "library"},
    )
    assert values(rollup_df) == multiset(("a", 4, "x", None), ("b", 2, "z", ""))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, table, monkeypatch, how):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    labels_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "grp string, label int"
    )
    joined_df = joins.lookup_join(table, labels_df, "grp", "id", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df) == values(table.join(labels_df, "grp", how))


def test_frequent_pair_counts_are_exact_for_large_and_duplicate_baskets(spark):
    rng = random.Random(2)
    items = [f"i{n:03d}" for n in range(3 * ITEM_BLOCK_SIZE)]
    baskets = [
        rng.sample(items, length)
        for length in [1, 2, ITEM_BLOCK_SIZE, ITEM_BLOCK_SIZE + 1, 80, 90] * 2
    ]
    baskets += baskets[:4]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(create_df(spark, rows, "basket int, item string"), 5)
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 5]
    assert values(pairs_df, "item_a", "item_b", "baskets") == multiset(*expected)


def test_rows_are_compared_as_multisets(spark):
    left_df = create_df(spark, [("a",), ("a",), ("a",), (None,), ("same",)], "x string")
    right_df = create_df(spark, [("a",), (None,), ("",), ("same",)], "x string")
    assert values(compare_rows(left_df, right_df, ["x"])) == multiset(
        ("left", "a", 2), ("right", "", 1)
    )


def test_compare_by_key_reports_changed_columns(spark):
    schema = "id int, x string, tags array<string>"
    before_df = create_df(
        spark, [(1, None, None), (2, None, ["a", "b"]), (3, None, None)], schema
    )
    after_df = create_df(
        spark, [(1, None, None), (2, "", ["b", "a"]), (4, None, None)], schema
    )
    changes = values(
        compare_by_key(before_df, after_df, "id", ["x", "tags"]),
        "id",
        "change_type",
        "changed_columns",
    )
    assert changes == multiset(
        (2, "changed", "x,tags"), (3, "removed", None), (4, "added", None)
    )


def test_date_dimension_attributes(spark):
    assert values(
        date_dimension(spark, date(2021, 1, 3), first=date(2021, 1, 1))
    ) == multiset(
        (
            20210101,
            date(2021, 1, 1),
            2021,
            1,
            1,
            "January",
            1,
            5,
            "Fri",
            53,
            True,
            "2021-01",
            "Q1-2021",
        ),
        (
            20210102,
            date(2021, 1, 2),
            2021,
            1,
            1,
            "January",
            2,
            6,
            "Sat",
            53,
            False,
            "2021-01",
            "Q1-2021",
        ),
        (
            20210103,
            date(2021, 1, 3),
            2021,
            1,
            1,
            "January",
            3,
            0,
            "Sun",
            53,
            False,
            "2021-01",
            "Q1-2021",
        ),
    )


def test_date_spine_is_capped_and_can_be_empty(spark):
    assert (
        date_spine(spark, date(2020, 1, 1), date(2999, 1, 1)).count() == MAX_SPINE_DAYS
    )
    assert date_spine(spark, date(2020, 1, 1), date(2019, 1, 1)).isEmpty()
