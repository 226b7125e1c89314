"""Queries that run each corpus operator with its production settings, given a Spark session and an input directory.

The directory contains the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables, each as ``<name>.parquet``.
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.columns import word_count
from lakestar.llm.decontamination import find_contamination
from lakestar.llm.exact_dedup import find_exact_duplicates
from lakestar.llm.jaccard_join import JaccardJoin
from lakestar.llm.licenses import fit_license_model, scan_licenses
from lakestar.llm.mixing import assign_cyclic_weights, mix_sources
from lakestar.llm.quality import fit_quality_model, score_quality
from lakestar.llm.surrogates import replace_personal_data
from lakestar.llm.token_counts import count_tokens
from lakestar.llm.token_shards import read_token_shards, write_token_shards
from lakestar.llm.warc import read_warc, resolve_revisits, write_warc
from lakestar.sources.scratch import create_scratch_folder, materialize

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
CAPTURE_TIME = datetime(2025, 3, 1)
TOKENIZER_FILENAME = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2
MIN_QUALITY = 0.7
SURROGATE_SECRET_CONFIG_KEY = "spark.lakestar.surrogates.secret"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes (``taken``) when source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
        max_copies=MAX_COPIES,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload size, digest and revisit status."""
    folder = create_scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), folder, CAPTURE_TIME)
    records = resolve_revisits(read_warc(spark, folder).drop("file", "url", "payload"))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_tokenizer_path(),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    scored = with_quality_score(read_table(spark, data_dir, "documents"), data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with identical text after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's start offset and token id checksum."""
    return round_trip_token_shards(
        read_table(spark, data_dir, "documents"), create_scratch_folder(spark)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates (word 3-gram Jaccard >= 0.9)."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates. Uses a publicly known key if ``SURROGATE_SECRET_CONFIG_KEY`` is unset."""
    key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, "public key for trial runs")
    pseudonymised = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("replacements").cast("bigint").alias("n_replaced"),
        "replacements",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "license_families", "findings"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` using a quality model trained on the labels outside the holdout set."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return score_quality(docs, fit_quality_model(docs, train_labels))


def round_trip_token_shards(docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards to ``folder`` and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_shards(docs, folder, get_tokenizer_path(), EOS_TOKEN_ID)
    stored_docs = read_token_shards(docs.sparkSession, folder)
    return stored_docs.select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4 AS n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
