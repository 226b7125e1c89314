"""Data quality audits of the raw tables and of how staging processes them.

``feeds`` maps each feed name to its raw table.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.documents import (
    VARIANT_MAP_SCHEMA,
    COUNT,
    DOCUMENT_COLUMN,
    Field,
    json_type,
    build_object_schema,
)
from lakestar.functions.times import to_utc_date, hours_between, midnight_after
from lakestar.operators.calendar import explode_date_range
from lakestar.operators.checks import staleness_status
from lakestar.operators.documents import with_document, with_fields
from lakestar.operators.joins import union_all
from lakestar.plans import staging
from lakestar.sources.scratch import checkpoint

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

Feeds = Mapping[str, DataFrame]


def _all_rows(feeds: Feeds) -> DataFrame:
    return union_all(
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()
    )


def find_invalid_rows(feeds: Feeds) -> DataFrame:
    """Return raw rows with values that staging would default or drop, each with a ``findings`` array."""
    value_fields = (staging.DOWNLOADS, staging.LIKES, staging.CREATED, staging.UPDATED)
    return _all_rows(
        {
            feed: _with_findings(raw, staging.FEED_KEYS[feed], *value_fields)
            for feed, raw in feeds.items()
        }
    )


def _with_findings(raw: DataFrame, *fields: Field) -> DataFrame:
    """Filter to invalid rows and add ``findings``. Most rows are valid, so the arrays are built after the filter."""
    problems = {field.name: _classify_field_problem(field) for field in fields}
    invalid = with_document(raw, "raw_data", build_object_schema(*fields)).filter(
        F.coalesce(*problems.values()).isNotNull()
    )
    field_findings = F.filter(
        F.array(*starmap(_build_finding, problems.items())),
        lambda x: x["problem"].isNotNull(),
    )
    parse_findings = F.array(_build_finding("raw_data", F.lit("unreadable")))
    return invalid.withColumn(
        "findings",
        F.when(F.col(DOCUMENT_COLUMN).isNull(), parse_findings).otherwise(
            field_findings
        ),
    ).drop(DOCUMENT_COLUMN)


def _build_finding(field_name: str, problem: Column) -> Column:
    return F.struct(F.lit(field_name).alias("field_name"), problem.alias("problem"))


def _classify_field_problem(field: Field) -> Column:
    value = field.converted()
    problem = F.when(field.is_missing(), "missing").when(value.isNull(), "unreadable")
    return problem.when(value < 0, "negative") if field.kind is COUNT else problem


def count_findings(invalid_rows: DataFrame) -> DataFrame:
    """Count invalid rows by feed, source file, field and problem."""
    findings = invalid_rows.select("feed", "source_file", F.inline("findings"))
    return findings.groupBy(findings.columns).agg(F.count("*").alias("row_count"))


def repeated_keys(feeds: Feeds) -> DataFrame:
    """Find IDs duplicated within a single load. A ``document_count`` above 1 means the duplicates conflict."""
    records = _all_rows(
        {
            feed: with_fields(
                raw,
                replace(staging.FEED_KEYS[feed], column="record_id"),
                staging.DOWNLOADS,
            )
            for feed, raw in feeds.items()
        }
    )
    keys = ["feed", "record_id", "ingested_at"]
    # Hash each document to avoid shuffling the full payload.
    hashed = records.dropna(subset=keys).withColumn(
        "digest", F.unhex(F.sha2("raw_data", 256))
    )
    by_file_or_digest = hashed.groupingSets(
        [[*keys, "source_file"], [*keys, "digest"]], *keys, "source_file", "digest"
    )
    subtotals = by_file_or_digest.agg(
        F.count("*").alias("rows"), F.max("downloads_count").alias("downloads")
    )
    totals = subtotals.groupBy(*keys).agg(
        F.sum(F.when(F.col("digest").isNotNull(), F.col("rows"))).alias("row_count"),
        F.count("source_file").alias("file_count"),
        F.count("digest").alias("document_count"),
        F.min("downloads").alias("min_downloads"),
        F.max("downloads").alias("max_downloads"),
    )
    return totals.filter(F.col("row_count") > 1)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and duplicated values for every column, scanning each table once."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stringified = df.select(
            F.lit(1).alias("_weight"),
            *(F.col(column).cast("string") for column in df.columns),
        )
        # Add a zero-weight placeholder row so the columns of an empty table still get zero counts.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(0).alias("_weight")
        )
        padded = stringified.unionByName(
            placeholder, allowMissingColumns=True
        ).withColumn("table_name", F.lit(name))
        return padded.unpivot(
            ["table_name", "_weight"], df.columns, "column_name", "value"
        )

    frequency = F.col("copies")
    is_not_null = F.col("value").isNotNull()
    unpivoted = union_all(unpivot_table(name, df) for name, df in tables.items())
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        F.sum("_weight").alias("copies")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_not_null, 0).otherwise(frequency)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.count_if(is_not_null & (frequency > 1)).alias("repeated_values"),
    )


def field_inventory(feeds: Feeds) -> DataFrame:
    """List each feed's top-level fields and JSON types, with their frequency and first and last seen times."""
    parsed = with_document(_all_rows(feeds), "raw_data", VARIANT_MAP_SCHEMA).filter(
        F.col(DOCUMENT_COLUMN).isNotNull()
    )
    fields = parsed.select(
        "feed",
        "ingested_at",
        F.posexplode_outer(DOCUMENT_COLUMN).alias("index", "field_name", "value"),
    )
    # Count each object once, at its first field. The outer explode keeps a null-field row so empty objects count too.
    field_stats = checkpoint(
        fields.groupBy(
            "feed", "field_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.zeroifnull("index") == 0).alias("objects"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    feed_totals = field_stats.groupBy("feed").agg(
        F.sum("objects").alias("feed_objects")
    )
    joined = field_stats.filter(F.col("field_name").isNotNull()).join(
        F.broadcast(feed_totals), "feed"
    )
    share = F.col("row_count") / F.col("feed_objects")
    return joined.select(
        "feed",
        "field_name",
        "json_type",
        "row_count",
        share.alias("row_share"),
        "first_seen",
        "last_seen",
    )


def reconcile_staging(
    raw: DataFrame, min_downloads: int = staging.MIN_DOWNLOADS
) -> DataFrame:
    """Count the null-key, superseded, below-threshold and staged rows in each raw model file."""
    is_null_key = F.col("model_id").isNull()
    meets_threshold = staging.meets_download_threshold(min_downloads)
    # Group keyed rows by model and null-key rows by file, so both counts come from a single parse.
    groups = (
        with_fields(raw, staging.MODEL_ID)
        .groupBy("model_id", F.when(is_null_key, F.col("source_file")))
        .agg(staging.latest_raw_row().alias("newest"), F.count("*").alias("rows"))
    )
    outcomes = (
        with_fields(
            groups.select("model_id", "rows", "newest.*"),
            staging.DOWNLOADS,
            spread=False,
        )
        .groupBy("source_file")
        .agg(
            F.sum(F.when(is_null_key, F.col("rows"))).alias("keyless_rows"),
            F.count_if(~is_null_key & ~meets_threshold).alias("below_threshold_rows"),
            F.count_if(~is_null_key & meets_threshold).alias("staged_rows"),
        )
    )
    counts = (
        raw.groupBy("source_file")
        .agg(F.count("*").alias("raw_rows"))
        .join(outcomes, "source_file", "left")
        .fillna(0)
    )
    superseded = (
        F.col("raw_rows")
        - F.col("keyless_rows")
        - F.col("below_threshold_rows")
        - F.col("staged_rows")
    )
    return counts.withColumn("superseded_rows", superseded).select(
        "source_file",
        "raw_rows",
        "keyless_rows",
        "superseded_rows",
        "below_threshold_rows",
        "staged_rows",
    )


def find_stale_models(
    raw: DataFrame, min_downloads: int = staging.MIN_DOWNLOADS
) -> DataFrame:
    """Find models whose staged record came from a late-arriving file and is not their most recently fetched record.

    ``latest_downloads`` is the maximum count in the latest fetch. Records without a fetch timestamp are not treated
    as evidence of staleness.
    """
    records = staging.parse_keyed_rows(
        raw, [staging.MODEL_ID], [staging.FETCHED, staging.DOWNLOADS]
    )
    fetch_columns = ("fetched_at", "downloads_count")
    models = records.groupBy("model_id").agg(
        staging.latest_raw_row(*fetch_columns).alias("staged"),
        F.max(F.struct(*fetch_columns)).alias("latest"),
    )
    staged, latest = F.col("staged"), F.col("latest")
    is_stale = (staged["downloads_count"] >= min_downloads) & (
        staged["fetched_at"] < latest["fetched_at"]
    )
    return models.filter(is_stale).select(
        "model_id",
        "staged.source_file",
        staged["fetched_at"].alias("staged_fetched_at"),
        latest["fetched_at"].alias("latest_fetched_at"),
        hours_between(staged["fetched_at"], latest["fetched_at"]).alias("hours_behind"),
        staged["downloads_count"].alias("staged_downloads"),
        latest["downloads_count"].alias("latest_downloads"),
    )


def load_health(
    feeds: Feeds, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Report volume, late-arriving rows and freshness per feed, for every day from its first load to its last."""
    loaded = with_fields(
        _all_rows(feeds).filter(F.col("ingested_at").isNotNull()), staging.FETCHED
    )
    counts = {
        "row_count": F.count("*"),
        "file_count": F.count_distinct("source_file"),
        "late_rows": F.count_if(
            F.col("ingested_at") - F.col("fetched_at") > F.lit(late_after)
        ),
    }
    day = F.col("day")
    daily_loads = loaded.groupBy("feed", to_utc_date("ingested_at").alias("day")).agg(
        F.max("ingested_at").alias("newest_load"),
        *(count.alias(name) for name, count in counts.items()),
    )
    day_before_next_load = F.date_sub(
        F.lead(day).over(Window.partitionBy("feed").orderBy(day)), 1
    )
    date_ranges = daily_loads.withColumn("until", F.coalesce(day_before_next_load, day))
    return date_ranges.withColumn(
        "load_date", explode_date_range(day, F.col("until"))
    ).select(
        "feed",
        "load_date",
        *(
            F.when(F.col("load_date") == day, F.col(name)).otherwise(0).alias(name)
            for name in counts
        ),
        "newest_load",
        staleness_status(
            hours_between(F.col("newest_load"), midnight_after("load_date"))
        ).alias("status"),
    )
