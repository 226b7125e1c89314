from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakestar.llm.arrays import sizes_to_offsets
from lakestar.llm.grammar import compress
from lakestar.llm.token_shards import (
    read_shard_index,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import multiset


def ids_of(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 2**30]), min_size=1), min_size=1),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_compression_round_trips_any_token_range(sequences, repeats, data):
    token_ids = np.concatenate(sequences * repeats)
    offsets = sizes_to_offsets(np.array(list(map(len, sequences * repeats))))
    grammar = compress(token_ids, offsets)
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert np.array_equal(grammar.token_bounds(), offsets)
    assert np.array_equal(grammar.expand(0, len(token_ids)), token_ids)
    assert np.array_equal(grammar.expand(start, stop), token_ids[start:stop])


def test_overlapping_pairs_are_replaced_most_frequent_first():
    sequences = [[1, 2, 3]] * 4 + [[2, 3]]
    grammar = compress(
        np.concatenate(sequences), sizes_to_offsets(np.array(list(map(len, sequences))))
    )
    assert (grammar.rules.tolist(), grammar.lengths.tolist()) == (
        [[2, 3], [1, 4]],
        [2, 3],
    )
    assert grammar.sequence.tolist() == [5, 5, 5, 5, 4]


def test_repeated_token_run_compresses_to_logarithmic_size():
    grammar = compress(np.full(2**16, 7), np.array([0, 2**16]))
    assert len(grammar.rules) + len(grammar.sequence) < 24


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_store_all_token_ids_in_document_order(spark, tmp_path, name):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n % 20, 300)) for n in range(500, 100, -1)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "start", "ids", "file"
    )
    write_token_shards(
        docs_df, tmp_path, get_tokenizer_path(name), end_id=2, shard_tokens=1000
    )
    stored_rows = sorted(
        read_token_shards(spark, tmp_path).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]
    assert multiset(*((row.doc_id, ids_of(row)) for row in stored_rows)) == multiset(
        *expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
        None,
    ]
    stream = list(chain.from_iterable(map(ids_of, stored_rows)))
    assert all(
        tuple(stream[row.start : row.start + len(row.ids) // 4]) == ids_of(row)
        for row in stored_rows
    )

    shards = read_shard_index(spark, tmp_path).orderBy("start").collect()
    assert sum(shard.bytes for shard in shards) < len(stream)
    for start, stop in [
        (5, 9),
        (max(shards[-1].start - 3, 0), len(stream) + 10),
        (7, 7),
    ]:
        chunks = (
            read_token_range(spark, tmp_path, start, stop).orderBy("start").collect()
        )
        assert list(chain.from_iterable(map(ids_of, chunks))) == stream[start:stop]


def test_single_task_starts_new_shard_after_each_full_batch(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "a " * 1_100_000)] * 3, partitions=1)
    write_token_shards(
        docs_df, tmp_path, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    shards = read_shard_index(spark, tmp_path).orderBy("offset").collect()
    assert [shard.start for shard in shards] == [0, 1_100_001, 2_200_002]
    chunks = (
        read_token_range(spark, tmp_path, 2_200_001, 2_200_003)
        .orderBy("start")
        .collect()
    )
    assert [ids_of(chunk) for chunk in chunks] == [(2,), (320,)]
