"""Write records to the landing zone and load them into the raw tables."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.documents import to_time
from lakestar.operators.joins import union_all
from lakestar.plans.ingestion import (
    DAILY_SELECTIONS,
    Selection,
    fetch_records,
    ingest,
    list_entries,
    load_new_files,
    summarize_days,
)
from lakestar.queries.scenario import (
    INGESTION_DAY,
    create_temp_landing_zone,
    create_temp_warehouse,
    run_number,
    create_warehouse_with_raw_tables,
)
from lakestar.session import run_concurrently
from lakestar.sources.inputs import FEEDS, TASK_CATEGORIES_SCHEMA, Inputs
from lakestar.sources.scratch import create_scratch_folder
from lakestar.sources.seeds import read_seed, write_seed

TEXT_CLASSIFIERS = Selection(1000, tag="text-classification")


def _provenance_columns() -> list[Column]:
    return [
        to_time(F.col("_ingested_at")).alias("fetched_at"),
        F.col("_source").alias("source_label"),
        F.regexp_replace("source_file", "/[^/]*$", "").alias("folder"),
    ]


def ingest_models(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DAILY_SELECTIONS["models"],
    run_time: datetime = INGESTION_DAY.fetch,
) -> DataFrame:
    """Write the 1,000 most downloaded models as JSON Lines to the landing zone's partition for the run date.

    Each record is written in full, with its fetch time and source. Returns one row per record, read back from the
    files to show that the round trip is lossless.
    """
    records = ingest(
        create_temp_landing_zone(spark),
        Inputs(spark, data_dir)["catalog_models"],
        "models",
        run_time,
        selection,
    )
    return records.select(
        "id",
        F.col("modelId").alias("model_id"),
        "author",
        "downloads",
        "tags",
        "description",
        F.col("lastModified").alias("last_modified"),
        "config.model_type",
        *_provenance_columns(),
    )


def ingest_datasets(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DAILY_SELECTIONS["datasets"],
    run_time: datetime = INGESTION_DAY.fetch,
) -> DataFrame:
    """Write the 500 most downloaded datasets as JSON Lines to the landing zone's partition for the run date.

    Like ``ingest_models``, returns one row per record, read back from the files.
    """
    catalog = Inputs(spark, data_dir)["catalog_datasets"]
    return ingest(
        create_temp_landing_zone(spark), catalog, "datasets", run_time, selection
    ).select(
        "id",
        "author",
        "downloads",
        "likes",
        "tags",
        "paperswithcode_id",
        F.col("createdAt").alias("created_at"),
        *_provenance_columns(),
    )


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pending file into the raw tables exactly once, and quarantine malformed lines.

    Returns one row per file: whether it was skipped because its path is already in the raw table, its loaded,
    rejected and blank line counts, and its row count in the raw table after the load.
    """
    inputs = Inputs(spark, data_dir)
    landing_zone = create_temp_landing_zone(spark)
    warehouse = create_warehouse_with_raw_tables(inputs)
    landing_zone.restore(inputs["landing_lines"])
    load_tasks = [
        partial(load_new_files, landing_zone, warehouse, feed, INGESTION_DAY.load)
        for feed in FEEDS
    ]
    file_stats = union_all(run_concurrently(spark, *load_tasks))

    raw = union_all(
        warehouse[f"raw_{feed}"].withColumn("feed", F.lit(feed)) for feed in FEEDS
    )
    row_counts = raw.groupBy("source_file", "feed").agg(F.count("*").alias("raw_rows"))
    return file_stats.join(row_counts, ["source_file", "feed"], "left").fillna(
        0, "raw_rows"
    )


def landing_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full catalogue in three attempts, two of which are interrupted, and run a load after each.

    The first attempt stops partway through the models batch and the second through the datasets batch, each with data
    already in the final folder. Returns one row per resulting raw row, with ``load_no`` as the attempt after which it
    was loaded. Every entry appears exactly once, and none is loaded before its batch is complete.
    """
    inputs = Inputs(spark, data_dir)
    landing_zone = create_temp_landing_zone(spark)
    warehouse = create_temp_warehouse(spark)
    run_time = INGESTION_DAY.fetch
    failure_points = (*FEEDS, None)
    load_times = tuple(
        INGESTION_DAY.load + timedelta(hours=attempt)
        for attempt in range(len(failure_points))
    )
    for failing_feed, load_time in zip(failure_points, load_times, strict=True):
        for feed in FEEDS:
            records = fetch_records(
                inputs[f"catalog_{feed}"], feed, run_time, Selection(None)
            )
            if feed == failing_feed:
                next(landing_zone.land_in_steps(records, feed, run_time), None)
                break
            landing_zone.land(records, feed, run_time)
        run_concurrently(
            spark,
            *(
                partial(load_new_files, landing_zone, warehouse, feed, load_time)
                for feed in FEEDS
            ),
        )

    raw = union_all(
        df.withColumn("feed", F.lit(feed)) for feed, df in warehouse.raw_feeds().items()
    )
    record_schema = "id string, author string, downloads bigint, tags array<string>, _ingested_at string"
    return raw.withColumn("record", F.from_json("raw_data", record_schema)).select(
        "feed",
        *(f"record.{name}" for name in ("id", "author", "downloads", "tags")),
        to_time(F.col("record._ingested_at")).alias("fetched_at"),
        run_number("ingested_at", load_times).alias("load_no"),
    )


def load_task_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task lookup as an editable CSV seed file, and load it back as a typed lookup table.

    The round trip preserves quotes, line breaks, leading and trailing spaces, and nulls as distinct from empty strings.
    """
    path = f"{create_scratch_folder(spark)}/task_categories.csv"
    write_seed(Inputs(spark, data_dir)["task_categories"], path)
    return create_temp_warehouse(spark).store(
        "task_categories", read_seed(spark, path, TASK_CATEGORIES_SCHEMA)
    )


def landing_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 2),
    last: date = date(2025, 3, 5),
) -> DataFrame:
    """Summarize the landing zone for a date range, without reading partitions outside it.

    Returns one row per feed and date partition, with counts of files, lines, parseable records and distinct ids.
    """
    landing_zone = create_temp_landing_zone(spark)
    landing_zone.restore(Inputs(spark, data_dir)["landing_lines"])
    return summarize_days(landing_zone, first, last)


def top_models_with_tag(
    spark: SparkSession, data_dir: str, selection: Selection = TEXT_CLASSIFIERS
) -> DataFrame:
    """List the most downloaded catalogue models with a given tag, by default the top 1,000 text classifiers.

    ``selection`` sets the tag, the sort column, the sort direction and the limit.
    """
    entries = list_entries(Inputs(spark, data_dir)["catalog_models"], selection)
    return entries.select(
        "id", "list_position", "author", "pipeline_tag", "downloads", "likes"
    )
