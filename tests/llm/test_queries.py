"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

import corpus_pipeline
from lakestar.llm import queries, statements
from lakestar.sources.scratch import materialize
from tests.llm.corpus import (
    replace_words,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
EXACT_MATCH_QUERIES = {
    queries.warc_round_trip: statements.WARC_ROUND_TRIP_SQL,
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.similar_documents: statements.SIMILAR_DOCUMENTS_SQL,
}
OTHER_QUERIES = (
    queries.source_mix,
    queries.document_tokens,
    queries.quality_scores,
    queries.token_stream,
    queries.pseudonymised_documents,
    queries.document_licenses,
)


def write_tables(spark, folder, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(
            create_df(spark, rows_by_table.get(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_queries(spark, data_dir, jobs=(*EXACT_MATCH_QUERIES, *OTHER_QUERIES)):
    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(
            zip(
                jobs,
                pool.map(lambda job: job(spark, data_dir).collect(), jobs),
                strict=True,
            )
        )


@pytest.fixture(scope="module", autouse=True)
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield lambda sql: connection.execute(sql).fetchall()


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_query_matches_reference_sql(results, sample, query):
    assert_same_rows(results[query], sample(EXACT_MATCH_QUERIES[query]))


def test_token_counts_and_stream_match_reference_tokenizer(results, sample, tokenizer):
    expected_counts = []
    expected_stream = []
    offset = 0
    for doc_id, text in sample("SELECT doc_id, text FROM documents ORDER BY doc_id"):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 2048)
        )
        expected_stream.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert_same_rows(results[queries.document_tokens], expected_counts)
    assert_same_rows(results[queries.token_stream], expected_stream)


def test_source_mix_meets_every_target(results):
    rows = results[queries.source_mix]
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.01) and all(
        row.taken <= 3 * row.size for row in rows
    )


def test_quality_model_recall_on_held_out_labels(results, sample):
    labels = dict(sample("SELECT doc_id, quality FROM labels"))
    rows = results[queries.quality_scores]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_replaces_pii_and_preserves_other_text(results, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{16,}\b"
    )
    pseudonymised_texts = {
        row.doc_id: row.text for row in results[queries.pseudonymised_documents]
    }
    for doc_id, text in sample("SELECT doc_id, text FROM documents"):
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(pseudonymised_texts[doc_id])
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub(
            "", pseudonymised_texts[doc_id]
        )


def test_detects_license_notices_without_false_positives(results, sample):
    family_keywords = {
        "Apache": "apache license",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu general",
        "MIT": "the mit license",
    }
    family_keywords["proprietary"] = "rights reserved"
    detected_families = {
        row.doc_id: row.license_families for row in results[queries.document_licenses]
    }
    for doc_id, text in sample("SELECT doc_id, lower(text) FROM documents"):
        assert detected_families[doc_id] == [
            family for family, keyword in family_keywords.items() if keyword in text
        ]


@pytest.mark.slow
def test_empty_tables_return_empty_results(spark, tmp_path):
    assert not any(
        run_queries(
            spark,
            write_tables(spark, tmp_path),
            (corpus_pipeline.run, *EXACT_MATCH_QUERIES, *OTHER_QUERIES),
        ).values()
    )


@pytest.mark.slow
def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(99, 40)
    clean_docs = {n: generate_text(n, 60 + n % 90) for n in range(100, 300)}
    spam_docs = {n: "BUY!! " * (n % 90 + 60) for n in range(300, 360)}
    injected_docs = {
        400: clean_docs[100],
        401: replace_words(clean_docs[170], 50),
        402: f"{generate_text(402, 60)} {benchmark_text}",
    }
    texts = [
        *clean_docs.items(),
        *spam_docs.items(),
        *injected_docs.items(),
        *make_edge_case_rows(),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, [*"aaab", None][n % 5], None)
            for n, (doc_id, text) in enumerate(texts)
        ],
        labels=[(n, int(n in clean_docs), None) for n in range(100, 360)],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"),
        "score",
        "contaminated",
        "size",
        "copies",
    )
    input_dtypes, counts_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.filter("doc_id BETWEEN 100 AND 999").collect()
        )

    assert counts_by_stage["quality"] == Counter([*clean_docs, *injected_docs])
    assert counts_by_stage["near_duplicates"] == Counter([*clean_docs, 402])
    assert counts_by_stage["decontamination"] == Counter(list(clean_docs))
    assert (
        counts_by_stage["mixing"].keys() <= clean_docs.keys()
        and 1 < max(counts_by_stage["mixing"].values()) <= 3
    )
    assert counts_by_stage["token_output"] == counts_by_stage["mixing"]
