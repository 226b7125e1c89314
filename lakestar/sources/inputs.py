"""The warehouse's input tables, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "raw_data string, ingested_at timestamp_ntz, source_file string"
RAW_COLUMNS = ("raw_data", "ingested_at", "source_file")
LANDING_LINES_SCHEMA = (
    "file_path string, line_no bigint, line string, landed_at timestamp_ntz"
)
TASK_CATEGORIES_SCHEMA = "pipeline_tag string, display_name string, description string, is_generative boolean"

_CATALOG_ENTRY_SCHEMA = (
    "id string, author string, downloads bigint, likes bigint, tags array<string>, "
    "created_at timestamp_ntz, last_modified timestamp_ntz, description string"
)

SCHEMAS = {
    "raw_models": RAW_SCHEMA,
    "raw_datasets": RAW_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "catalog_models": (
        f"{_CATALOG_ENTRY_SCHEMA}, model_id string, pipeline_tag string, library_name string, "
        "config struct<model_type: string, architectures: array<string>>"
    ),
    "catalog_datasets": f"{_CATALOG_ENTRY_SCHEMA}, paperswithcode_id string",
    "task_categories": TASK_CATEGORIES_SCHEMA,
    "major_labs": "author string",
}

FEEDS = ("models", "datasets")


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored as ``<folder>/<name>.parquet``, e.g. ``inputs["raw_models"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def raw_feeds(self) -> dict[str, DataFrame]:
        """Return both raw tables, keyed by feed name."""
        return {feed: self[f"raw_{feed}"] for feed in FEEDS}
