import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestar.llm import golomb
from lakestar.llm.exact_dedup import find_exact_duplicates, prefilter_by_fingerprint
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import multiset, values


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**62)).map(sorted))
def test_golomb_round_trip(numbers):
    assert golomb.decode(golomb.encode(np.array(numbers, np.int64))).tolist() == numbers


def test_golomb_encoded_size_is_near_delta_entropy():
    hashes = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(hashes)) / len(hashes) < 12 + 1.6


@pytest.mark.parametrize("spare_bits", [12, -6])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, spare_bits
):
    whitespace_variants = [
        "a b",
        "a \t\nb",
        " a b",
        "\n\na b",
        "a b ",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    texts = [
        *whitespace_variants,
        *(generate_text(n % 140, 9) for n in range(200)),
        *["hot"] * 100,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, partitions=5),
        "id",
        "digest",
        "suspect",
        "kept",
    )
    assert values(find_exact_duplicates(docs, spare_bits=spare_bits)) == multiset(
        *brute_force_dedup(rows)
    )


def test_prefilter_flags_only_duplicates(spark):
    docs = create_documents_df(
        spark, ((n, generate_text(n % 290, 9)) for n in range(300)), partitions=4
    )
    candidates = prefilter_by_fingerprint(docs, "doc_id", "text", spare_bits=20).filter(
        "suspect IS NOT NULL"
    )
    assert sorted(row.id for row in candidates.collect()) == [
        *range(10),
        *range(290, 300),
    ]
