"""Training data pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
All stages except the last preserve the input schema. Inputs may contain nulls in any column and duplicate rows; each
stage documents how it handles them. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import queries
from lakestar.llm.columns import unpack_row, pack_row, word_count
from lakestar.llm.decontamination import find_contamination
from lakestar.llm.jaccard_join import JaccardJoin
from lakestar.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from lakestar.sources.scratch import create_scratch_folder, materialize

OUTPUT_CONFIG_KEY = "spark.lakestar.corpus.output"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string."""
    scored_df = queries.with_quality_score(
        docs.select(pack_row(), "doc_id", "text"), sf_dir
    )
    return unpack_row(scored_df.filter(F.col("score") >= queries.MIN_QUALITY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words never match."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Texts without words are kept."""
    flagged_df = find_contamination(
        docs.select(pack_row(), "text"), queries.read_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(flagged_df.filter(~F.col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Upsampled copies keep their id."""
    mixed_df = mix_sources(
        docs.select(pack_row(), "doc_id", "source", "text"),
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        word_count("text"),
        identity=("doc_id", "text"),
        max_copies=queries.MAX_COPIES,
    )
    return unpack_row(repeat_rows(mixed_df.select("row", "copies")))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to shards, and return its location and checksum as read back from the files.

    Shards go to the new directory set by ``OUTPUT_CONFIG_KEY``. If it is unset, they last until the application exits.
    """
    return queries.round_trip_token_shards(
        docs, spark.conf.get(OUTPUT_CONFIG_KEY, None) or create_scratch_folder(spark)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
