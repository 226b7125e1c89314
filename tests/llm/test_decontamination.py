import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestar.llm.decontamination import BenchmarkIndex, ShiftTable, find_contamination
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    multiset,
    create_df,
    collect_as_dict,
    get_physical_plan,
    values,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


short_text_strategy = st.lists(
    st.sampled_from(["a", "B", "b", "c,", "é"]), max_size=30
).map(" ".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(short_text_strategy, min_size=1, max_size=30),
    st.lists(short_text_strategy, max_size=6),
    st.integers(1, 13),
)
def test_search_matches_brute_force(texts, items, ngram_size):
    ids = pa.array(list(map(str, range(len(items)))), pa.string())
    matches = (
        BenchmarkIndex(ids, pa.array(items, pa.string()), ngram_size)
        .search(pa.array(texts))
        .to_pylist()
    )
    actual = [
        (row["n_words"], tuple(row["hit_words"]), tuple(sorted(row["item_ids"])))
        for row in matches
    ]
    assert actual == [
        brute_force_contamination(text, list(enumerate(items)), ngram_size)
        for text in texts
    ]


def test_shift_table_skips_most_positions_in_clean_text(monkeypatch):
    index = BenchmarkIndex(pa.array(["1"]), pa.array([generate_text(1, 500)]), 13)
    probe_counts = []
    original_block_hashes = ShiftTable._block_hashes
    monkeypatch.setattr(
        ShiftTable,
        "_block_hashes",
        lambda *args: probe_counts.append(len(args[2])) or original_block_hashes(*args),
    )
    assert (
        index.search(pa.array([generate_text(2, 20_000)])).to_pylist()[0]["hit_words"]
        == []
    )
    assert sum(probe_counts) < 20_000 / 9


@pytest.mark.parametrize("index_bytes", [1 << 20, 1000])
def test_edge_cases_match_brute_force_with_single_or_sharded_index(spark, index_bytes):
    items = [
        *((n, generate_text(n + 50, 30)) for n in range(12)),
        (20, "one"),
        (20, "IT S"),
        (21, None),
        (22, "?!"),
    ]
    items += [(None, generate_text(3, 20)), (23, generate_text(50, 30))]
    rng = random.Random(0)
    injected_texts = [
        f"{generate_text(n, rng.randint(0, 900))} {text} {generate_text(-n, 5)}"
        for n, (_, text) in enumerate(items, 99)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(injected_texts, 100),
        (200, f"{items[2][1]}\n{items[10][1]}"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "found"
    )

    result = find_contamination(
        docs, create_df(spark, items, BENCHMARK_SCHEMA), index_bytes=index_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 13)) for doc_id, text in rows
    ]
    assert values(result, "doc_id", "n_words", "hit_words", "item_ids") == multiset(
        *expected
    )
    assert_conflicting_columns_preserved(result, "found")


def test_flags_contamination_at_five_percent_overlap_without_shuffle(spark):
    item_text = " ".join(f"w{n}" for n in range(13))
    docs = create_df(
        spark,
        [(1, item_text + " x" * 247), (2, item_text + " x" * 248), (3, item_text[3:])],
        "doc_id int, text string",
    )
    result = find_contamination(
        docs, create_df(spark, [(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert collect_as_dict(result, "doc_id", "contaminated") == {
        1: True,
        2: False,
        3: False,
    }
    plan = get_physical_plan(result.filter("NOT contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
