"""The staging layer: parse raw JSON documents into typed rows and deduplicate to the latest record per model."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.audit import AUDIT_COLUMNS, build_audit_columns
from lakestar.functions.documents import COUNT, TEXT, TEXT_LIST, TIME, Field
from lakestar.functions.times import to_utc_date, time_literal
from lakestar.operators.documents import with_fields
from lakestar.operators.increments import Source, day_partition_key, get_next_increment
from lakestar.operators.merge import apply_batch, upsert
from lakestar.operators.ranking import nullify_unused_tie_breaker, first_per_key
from lakestar.sizing import is_broadcastable
from lakestar.sources.scratch import materialize
from lakestar.sources.tables import Table
from lakestar.sources.warehouse import AUDITED_AT

MIN_DOWNLOADS = 100

MODEL_ID = Field("model_id", "modelId", TEXT)
MODEL_NAME = Field("model_name", "id", TEXT)
DATASET_ID = Field("dataset_id", "id", TEXT)
AUTHOR = Field("author", "author", TEXT)
TASK = Field("pipeline_tag", "pipeline_tag", TEXT)
LIBRARY = Field("library_name", "library_name", TEXT)
PAPER = Field("paper_id", "paperswithcode_id", TEXT)
DOWNLOADS = Field("downloads_count", "downloads", COUNT)
LIKES = Field("likes_count", "likes", COUNT)
TAGS = Field("tags_raw", "tags", TEXT_LIST)
CREATED = Field("created_at", "createdAt", TIME)
UPDATED = Field("updated_at", "lastModified", TIME)
FETCHED = Field("fetched_at", "_ingested_at", TIME)

MODEL_VALUES = (
    MODEL_NAME,
    AUTHOR,
    TASK,
    LIBRARY,
    DOWNLOADS,
    LIKES,
    TAGS,
    CREATED,
    UPDATED,
)
DATASET_VALUES = (AUTHOR, TAGS, DOWNLOADS, LIKES, PAPER, CREATED, UPDATED)
FEED_KEYS = {"models": MODEL_ID, "datasets": DATASET_ID}


def latest_first_order() -> list[Column]:
    """Return the sort order for deduplicating raw rows, latest first.

    A null ingestion time counts as latest. Source file and raw JSON break ties, so the result is deterministic
    regardless of partitioning.
    """
    return [
        F.desc_nulls_first("ingested_at"),
        F.desc("source_file"),
        F.desc("raw_data"),
    ]


def latest_raw_row(*extra_columns: str) -> Column:
    """Aggregate to a struct of the first raw row in ``latest_first_order``, including its ``extra_columns``."""
    return F.max(_sortable_raw_row(*extra_columns))


def earliest_raw_row() -> Column:
    """Aggregate to a struct of the last raw row in ``latest_first_order``."""
    return F.min(_sortable_raw_row())


def _sortable_raw_row(*extra_columns: str) -> Column:
    return F.struct(
        F.col("ingested_at").isNull().alias("undated"),
        "ingested_at",
        "source_file",
        "raw_data",
        *extra_columns
    )


def parse_keyed_rows(
    raw: DataFrame, key: Sequence[Field], value_fields: Sequence[Field] = ()
) -> DataFrame:
    """Add ``key`` and ``value_fields`` to raw rows in a single parse, and drop rows with a null key field."""
    return with_fields(raw, *key, *value_fields).dropna(
        subset=[field.column for field in key]
    )


def filter_loaded_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows ingested before ``cutoff``, i.e. those visible to a run at that time."""
    return raw.filter(F.col("ingested_at") < time_literal(cutoff))


def meets_download_threshold(min_downloads: int = MIN_DOWNLOADS) -> Column:
    """Return a predicate for models with enough downloads to be included in reports."""
    return F.col("downloads_count") >= min_downloads


def with_audit_columns(df: DataFrame, table_name: str, run_time: datetime) -> DataFrame:
    """Add audit columns that identify the run and the target table."""
    return df.withColumns(build_audit_columns(table_name, run_time))


def parse_models(raw: DataFrame) -> DataFrame:
    """Parse raw model rows into typed columns. No rows are dropped."""
    fields = (MODEL_ID, *MODEL_VALUES, FETCHED)
    return with_fields(raw, *fields).select(
        *(field.column for field in fields), "ingested_at", "source_file"
    )


def get_latest_models(raw: DataFrame, value_fields: Sequence[Field]) -> DataFrame:
    """Return each model's latest raw row. Only the key is parsed before deduplication, and ``value_fields`` after."""
    return with_fields(
        first_per_key(
            parse_keyed_rows(raw, [MODEL_ID]), ["model_id"], latest_first_order()
        ),
        *value_fields,
        spread=False
    )


def with_activity_date(raw: DataFrame) -> DataFrame:
    """Add the UTC ingestion date as ``activity_date``, dropping rows with a null ingestion time."""
    return raw.filter(F.col("ingested_at").isNotNull()).withColumn(
        "activity_date", to_utc_date("ingested_at")
    )


def get_latest_per_day(
    raw: DataFrame, key: Field, value_fields: Sequence[Field], with_text: bool = True
) -> DataFrame:
    """Return the latest raw row for each ``key`` and ``activity_date``.

    Most keys have one row per day, so ``value_fields`` are parsed together with the key. If ``with_text`` is false,
    ``raw_data`` is omitted from the result and shuffled only where it may break a tie, at the cost of a second parse.
    """
    records = parse_keyed_rows(with_activity_date(raw), [key], value_fields)
    dedup_key = [key.column, "activity_date"]
    if with_text:
        return first_per_key(records, dedup_key, latest_first_order())
    pruned = nullify_unused_tie_breaker(
        records, [key.column, "ingested_at", "source_file"], "raw_data"
    )
    return first_per_key(pruned, dedup_key, latest_first_order()).drop("raw_data")


def _parse_latest_models(raw: DataFrame) -> DataFrame:
    value_columns = (field.column for field in MODEL_VALUES)
    return get_latest_models(raw, MODEL_VALUES).select(
        "model_id", *value_columns, "ingested_at", "source_file"
    )


def stage_models(
    raw: DataFrame, run_time: datetime, min_downloads: int = MIN_DOWNLOADS
) -> DataFrame:
    """Return one typed row per model, from its latest record.

    The download threshold is applied after deduplication, so a model that has fallen below it is excluded even if
    an older record would qualify.
    """
    eligible = _parse_latest_models(raw).filter(meets_download_threshold(min_downloads))
    return with_audit_columns(eligible, "stg_models", run_time)


def refresh_staged_models(
    staged: Table,
    raw: Source,
    run_time: datetime,
    min_downloads: int = MIN_DOWNLOADS,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally refresh a table to match ``stage_models``, parsing only rows from the earliest new one onward.

    A model's latest row in that range is also its latest overall, so it replaces or deletes the stored row. The cost
    therefore depends on how late rows arrive, not on the length of the history. Returns the stored rows.
    """
    increment = get_next_increment(
        staged, raw, "ingested_at", {"min_downloads": min_downloads}, full_refresh
    )
    models = _parse_latest_models(increment.rows)
    if not increment.is_whole:
        existing = staged.read().drop(*AUDIT_COLUMNS)
        key = ["model_id"]
        models = apply_batch(
            existing,
            models if is_broadcastable(existing) else materialize(models),
            key,
            partial(upsert, key=key),
        )
    eligible = models.filter(meets_download_threshold(min_downloads))
    return increment.target.overwrite(
        with_audit_columns(eligible, "stg_models", run_time)
    ).read()


def stage_datasets(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return one typed row per raw record that has an id; a dataset appears once per load."""
    value_columns = (field.column for field in DATASET_VALUES)
    parsed = parse_keyed_rows(raw, [DATASET_ID], DATASET_VALUES).select(
        "dataset_id", *value_columns, "ingested_at"
    )
    return with_audit_columns(parsed, "stg_datasets", run_time)


def refresh_staged_datasets(
    staged: Table, raw: Source, run_time: datetime, full_refresh: bool = False
) -> None:
    """Refresh a warehouse table to match ``stage_datasets`` by appending new rows, without rewriting existing files.

    The audit columns change for all rows on every run, so they are added on read instead of being stored. Rows from
    unaffected days are copied only if ``raw`` is not a stored table and has received backdated rows, which cannot be
    distinguished from the other rows of the same day.
    """
    increment = get_next_increment(staged, raw, "ingested_at", {}, full_refresh)
    target = increment.target.noting({AUDITED_AT: run_time.isoformat()})
    datasets = stage_datasets(increment.added, run_time).drop(*AUDIT_COLUMNS)
    if increment.is_whole:
        target.overwrite(datasets)
    elif increment.replaced_days:
        target.overwrite(
            staged.read()
            .filter(~day_partition_key("ingested_at").isin(*increment.replaced_days))
            .union(datasets)
        )
    else:
        target.append(datasets)


def get_latest_datasets(raw: DataFrame) -> DataFrame:
    """Return each dataset's latest record as a typed row, with its record count and first ingestion time."""
    grouped = (
        parse_keyed_rows(raw, [DATASET_ID])
        .groupBy("dataset_id")
        .agg(
            latest_raw_row().alias("newest"),
            F.count("*").alias("record_count"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )
    value_fields = (AUTHOR, PAPER, DOWNLOADS, LIKES, CREATED, UPDATED)
    return with_fields(
        grouped.select("*", "newest.*"), *value_fields, spread=False
    ).select(
        "dataset_id",
        *(field.column for field in value_fields),
        "ingested_at",
        "record_count",
        "first_ingested_at"
    )
