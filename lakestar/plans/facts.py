"""Model activity fact tables at three grains.

``fact_model_activity`` has one row for each model's latest record at each run, ``fact_model_daily`` one per
model and ingestion date, and ``fact_model_fetches`` one per model and fetch.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.documents import Field
from lakestar.functions.keys import date_key, surrogate_key
from lakestar.functions.times import (
    to_utc_date,
    date_range,
    format_timestamp_millis,
    to_naive_utc,
    time_literal,
)
from lakestar.operators.calendar import is_in_date_spine
from lakestar.operators.increments import Source, get_next_increment
from lakestar.operators.merge import load_incrementally, merge_into
from lakestar.operators.ranking import first_per_key
from lakestar.plans import staging
from lakestar.plans.dimensions import CALENDAR_START, with_dimension_keys
from lakestar.plans.staging import MIN_DOWNLOADS, meets_download_threshold
from lakestar.plans.tagging import tag_models, with_domain_and_tier, with_measures
from lakestar.sizing import cluster_for_writing
from lakestar.sources.landing import extract_feed, extract_folder_date
from lakestar.sources.tables import Table

ACTIVITY_COLUMNS = (
    "activity_id",
    "model_key",
    "author_key",
    "task_key",
    "activity_date_key",
    "model_id",
    "author",
    "pipeline_tag",
    "library_name",
    "popularity_tier",
    "downloads_count",
    "likes_count",
    "likes_per_1k_downloads",
    "model_age_days",
    "activity_date",
    "ingested_at",
)
DAILY_KEY = ("model_id", "activity_date")
DAILY_VALUES = (
    staging.AUTHOR,
    staging.TASK,
    staging.LIBRARY,
    staging.DOWNLOADS,
    staging.LIKES,
    staging.CREATED,
)
FETCH_LOOKBACK = timedelta(hours=72)

_DERIVED_COLUMNS = {
    staging.AUTHOR: ("author_key",),
    staging.TASK: ("task_key", "domain_group"),
    staging.LIBRARY: (),
    staging.LIKES: ("likes_per_1k_downloads",),
    staging.CREATED: ("model_age_days",),
}

TaggedModelSource = Callable[[datetime | None], DataFrame]


def build_activity_rows(
    tagged_df: DataFrame, run_date: date, columns: tuple[str, ...] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Build one fact row per tagged model. The date key is null for dates outside the run's date spine."""
    activity_date = to_utc_date("ingested_at")
    activity_df = with_dimension_keys(tagged_df).withColumns(
        {
            "activity_id": surrogate_key(
                "model_id", format_timestamp_millis(F.col("ingested_at"))
            ),
            "activity_date": activity_date,
            "activity_date_key": F.when(
                is_in_date_spine(activity_date, CALENDAR_START, run_date),
                date_key(activity_date),
            ),
        }
    )
    return activity_df.select(*columns)


def make_tagged_source(
    raw: DataFrame,
    run_time: datetime,
    major_labs: DataFrame | None = None,
    min_downloads: int = MIN_DOWNLOADS,
) -> TaggedModelSource:
    """Create a source for ``load_activity`` that reads only the raw rows after the watermark.

    A model's latest record is after the watermark if and only if it is the latest of its records after the
    watermark, so older history can be skipped. Rows with a null ``ingested_at`` are still needed: they sort as
    the latest record and therefore exclude their model.
    """

    def read_tagged_models(watermark: datetime | None) -> DataFrame:
        ingested_at = F.col("ingested_at")
        recent_df = (
            raw
            if watermark is None
            else raw.filter(
                (ingested_at > time_literal(watermark)) | ingested_at.isNull()
            )
        )
        return tag_models(
            staging.stage_models(recent_df, run_time, min_downloads),
            to_naive_utc(run_time).date(),
            major_labs,
        )

    return read_tagged_models


def load_activity(
    fact: Table,
    tagged_source: TaggedModelSource,
    run_time: datetime,
    full_refresh: bool = False,
    columns: tuple[str, ...] = ACTIVITY_COLUMNS,
) -> None:
    """Upsert the models ingested after the fact table's watermark, setting ``loaded_at`` to the run time.

    ``columns`` may differ between runs: new columns are added to the schema and none are dropped. A full refresh
    keeps only each model's latest record; use ``build_daily_activity`` to rebuild history.
    """

    def build_candidates(watermark: datetime | None) -> DataFrame:
        activity_df = build_activity_rows(
            tagged_source(watermark), to_naive_utc(run_time).date(), columns
        )
        return activity_df.withColumn("loaded_at", time_literal(run_time))

    load_incrementally(
        fact,
        build_candidates,
        ["activity_id"],
        "ingested_at",
        full_refresh=full_refresh,
    )


def build_daily_rows(
    records_df: DataFrame, min_downloads: int = MIN_DOWNLOADS
) -> DataFrame:
    """Build daily fact rows from one record per model and ``activity_date`` with the ``DAILY_VALUES`` columns."""
    activity_date = F.col("activity_date")
    eligible_df = records_df.filter(meets_download_threshold(min_downloads))
    return with_dimension_keys(
        with_measures(with_domain_and_tier(eligible_df), activity_date)
    ).select(
        *DAILY_KEY,
        surrogate_key(*DAILY_KEY).alias("activity_id"),
        "model_key",
        "author_key",
        "task_key",
        date_key(activity_date).alias("activity_date_key"),
        "author",
        "pipeline_tag",
        "library_name",
        "domain_group",
        "popularity_tier",
        "downloads_count",
        "likes_count",
        "likes_per_1k_downloads",
        "model_age_days",
        "ingested_at",
    )


def build_daily_activity(
    raw: DataFrame,
    min_downloads: int = MIN_DOWNLOADS,
    values: Sequence[Field] = DAILY_VALUES,
    to_store: bool = False,
) -> DataFrame:
    """Build one row per model and ingestion date from that day's latest record, if it meets the download threshold.

    Spark cannot prune fields from the JSON parse, so callers can limit ``values`` to downloads and any other fields
    they need. Omitted fields and the columns derived from them are dropped from the result.

    With ``to_store``, rows are clustered by date. The shuffle excludes the raw text and runs before the keys are
    added, as they account for most of a fact row's size.
    """
    records_df = staging.get_latest_per_day(
        raw, staging.MODEL_ID, values, with_text=not to_store
    )
    if to_store:
        records_df = cluster_for_writing(
            records_df.filter(meets_download_threshold(min_downloads)), "activity_date"
        )
    omitted_fields = [field for field in _DERIVED_COLUMNS if field not in values]
    daily_df = build_daily_rows(
        records_df.withColumns({field.column: F.lit(None) for field in omitted_fields}),
        min_downloads,
    )
    return daily_df.drop(
        *(
            name
            for field in omitted_fields
            for name in (field.column, *_DERIVED_COLUMNS[field])
        )
    )


def backfill_daily_activity(
    fact: Table, raw: DataFrame, days: tuple[date, date] | None = None
) -> None:
    """Rebuild the whole daily fact table, or only the partitions in the inclusive date range ``days``."""
    if days is None:
        fact.overwrite(build_daily_activity(raw, to_store=True), clustered=True)
        return
    start_date, end_date = days
    start_time = datetime.combine(start_date, time.min)
    end_time = datetime.combine(end_date, time.max)
    in_range_df = raw.filter(
        F.col("ingested_at").between(time_literal(start_time), time_literal(end_time))
    )
    rebuilt_df = build_daily_activity(in_range_df, to_store=True)
    fact.noting(fact.note()).replace_partitions(
        rebuilt_df, date_range(start_date, end_date), clustered=True
    )


def refresh_daily_activity(
    fact: Table, raw: Source, min_downloads: int = MIN_DOWNLOADS
) -> None:
    """Refresh the table to match ``build_daily_activity``, rebuilding only the partitions with new raw rows."""
    increment = get_next_increment(
        fact, raw, "ingested_at", {"min_downloads": min_downloads}
    )
    rebuilt_df = build_daily_activity(increment.day_rows, min_downloads, to_store=True)
    if increment.is_whole:
        increment.target.overwrite(rebuilt_df, clustered=True)
    else:
        increment.target.replace_partitions(rebuilt_df, increment.days, clustered=True)


def build_landed_daily_activity(lines_df: DataFrame) -> DataFrame:
    """Build daily fact rows from landed lines, using the folder date as the activity date even for late arrivals."""
    path = F.col("file_path")
    dated_df = lines_df.filter(extract_feed(path) == "models").withColumn(
        "activity_date", extract_folder_date(path)
    )
    raw_df = dated_df.dropna(subset="activity_date").withColumnsRenamed(
        {"line": "raw_data", "landed_at": "ingested_at"}
    )
    records_df = staging.parse_keyed_rows(raw_df, [staging.MODEL_ID], DAILY_VALUES)
    return build_daily_rows(
        first_per_key(records_df, DAILY_KEY, [path.desc(), F.desc("line_no")])
    )


def merge_landed_days(fact: Table, lines_df: DataFrame) -> None:
    """Upsert late-arriving and re-sent files into the daily fact table. ``outcome`` records each row's merge result."""
    merge_into(
        fact, build_landed_daily_activity(lines_df), DAILY_KEY, outcome="outcome"
    )


def load_fetches(
    fact: Table, raw: Source, run_time: datetime, lookback: timedelta = FETCH_LOOKBACK
) -> None:
    """Load one row per model and fetch time, with a ``lookback`` window before the latest stored fetch.

    Files can be loaded days after they were fetched, so a strict watermark on the fetch time would miss them.
    The lookback is safe because rows are upserted by key. ``first_loaded_at`` is the run that inserted the row.

    Only raw rows ingested since the last run are parsed: earlier runs have already stored anything the older
    rows could contribute within the lookback window. An empty fact table gets a full load.
    """
    is_empty = not fact.partitions()
    increment = get_next_increment(
        fact, raw, "ingested_at", {"lookback": str(lookback)}, start_over=is_empty
    )
    merge_key = ["model_id", "fetched_at"]
    records_df = staging.parse_keyed_rows(
        increment.rows,
        [staging.MODEL_ID, staging.FETCHED],
        [staging.DOWNLOADS, staging.LIKES],
    )
    eligible_df = first_per_key(
        records_df, merge_key, staging.latest_first_order()
    ).filter(meets_download_threshold())
    candidates_df = eligible_df.select(
        *merge_key,
        "downloads_count",
        "likes_count",
        "ingested_at",
        time_literal(run_time).alias("first_loaded_at"),
        to_utc_date("fetched_at").alias("fetch_date"),
    )
    load_incrementally(
        increment.target,
        lambda _: candidates_df,
        merge_key,
        "fetched_at",
        lookback,
        full_refresh=is_empty,
        insert_only=["first_loaded_at"],
    )
