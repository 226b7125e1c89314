import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakestar.llm import token_counts
from lakestar.llm.encoders import JsonEncoder
from lakestar.llm.token_counts import count_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import multiset, values

# Text fragments whose tokenization is most likely to change at a chunk or word boundary.
TOKENIZER_EDGE_CASES = [
    *(
        "<|endoftext|>",
        "<|",
        "</s>",
        "'re",
        "'",
        "ll",
        "!!",
        "123",
        "a",
        "Word",
        "İ",
        "Σ",
        "e\u0301",
        "\u0323",
    ),
    *(
        "\u1112\u1161",
        "\u11ab",
        "😀",
        "日本",
        " ",
        "  ",
        "\n",
        "\t\n ",
        "\u00a0",
        "\u2003",
        "\x1f",
        "\x85",
    ),
    *("É", "ß", "ÿ", "×", ".", ",", "?"),
]


def make_reference_token_counter(filename):
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(filename))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture
def attempts(monkeypatch):
    """Record the number of documents processed by each splice attempt."""
    doc_counts = []
    original_splice = token_counts._splice
    monkeypatch.setattr(
        token_counts,
        "_splice",
        lambda df: doc_counts.append(original_splice(df).count())
        or original_splice(df),
    )
    return doc_counts


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(name)
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "".join(rng.choices(TOKENIZER_EDGE_CASES, k=rng.randint(1, 900))))
            for n in range(150)
        ),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "document", "chunk"
    )
    counts_df = count_tokens(
        docs_df, get_tokenizer_path(name), chunk_chars=150, overlap_chars=80
    )
    reference_counter = make_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == multiset(*expected)
    assert_conflicting_columns_preserved(counts_df, "document", "chunk")


def test_overlap_widens_only_for_documents_without_stable_boundary(spark, attempts):
    texts = [
        generate_text(1, 900),
        f"{generate_text(2, 300)} {'abc' * 150} {generate_text(3, 300)}",
        "xyz" * 1000,
    ]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        get_tokenizer_path("word_bpe_49k.json"),
        chunk_chars=200,
        overlap_chars=100,
    )
    reference_counter = make_reference_token_counter("word_bpe_49k.json")
    assert values(counts_df, "doc_id", "n_tokens") == multiset(
        *enumerate(map(reference_counter, texts))
    )
    assert attempts == [3, 2, 1]


def test_wordwise_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoder = JsonEncoder(tokenizer.to_str().encode())
    assert encoder.is_wordwise
    assert not JsonEncoder(
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str().encode()
    ).is_wordwise

    @settings(deadline=None, database=None, derandomize=True, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TOKENIZER_EDGE_CASES) | st.text(max_size=4)).map(
                "".join
            ),
            min_size=1,
        )
    )
    def check(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
            assert (
                token_ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    check()
