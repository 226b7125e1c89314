"""SCD Type 2 model history: snapshots, rebuilds from raw data, validation and point-in-time lookups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.times import midnight_after
from lakestar.operators import scd2
from lakestar.operators.calendar import explode_date_range
from lakestar.operators.ranking import top_per_group
from lakestar.plans import staging
from lakestar.plans.tagging import with_domain_and_tier
from lakestar.sources.scratch import checkpoint
from lakestar.sources.tables import Table

SNAPSHOT_COLUMNS = (
    "model_id",
    "model_name",
    "author",
    "pipeline_tag",
    "library_name",
    "downloads_count",
    "likes_count",
    "popularity_tier",
    "domain_group",
    "created_at",
    "updated_at",
)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def snapshot_models(history: Table, tagged_df: DataFrame, run_time: datetime) -> None:
    """Open a version for each model whose ``updated_at`` has advanced, and close versions missing from the source."""
    # Partitioning by the key alone lets the comparison with the open versions reuse this shuffle.
    source_df = top_per_group(
        tagged_df, ["model_id"], [F.desc_nulls_last("updated_at")], 1
    ).select(*SNAPSHOT_COLUMNS)
    scd2.take_snapshot(
        history, source_df, "model_id", scd2.TimestampStrategy("updated_at"), run_time
    )


def snapshot_authors(history: Table, authors_df: DataFrame, run_time: datetime) -> None:
    """Open a version for each row of the author dimension whose tier, primary task or primary library has changed."""
    tracked_columns = ("author_tier", "primary_task", "primary_library")
    scd2.take_snapshot(
        history,
        authors_df.select("author_name", *tracked_columns),
        "author_name",
        scd2.CheckColumnsStrategy(tracked_columns),
        run_time,
    )


def build_nightly_states(
    raw_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Reconstruct each model's staged state as of the midnight after each of its ingestion dates.

    On other nights the staged row is unchanged and a snapshot is a no-op, so these rows are sufficient to
    replay the nightly snapshots. ``extra_columns`` lists additional staged columns to include.
    """
    default_fields = (staging.TASK, staging.LIBRARY, staging.DOWNLOADS, staging.UPDATED)
    fields = [
        field
        for field in staging.MODEL_VALUES
        if field in default_fields or field.column in extra_columns
    ]
    replay_columns = {
        "run_time": midnight_after("activity_date"),
        "is_present": staging.meets_download_threshold(),
    }
    records_df = staging.get_latest_per_day(raw_df, staging.MODEL_ID, fields).drop(
        "raw_data", "source_file"
    )
    return with_domain_and_tier(records_df).withColumns(replay_columns)


def build_nightly_versions(states_df: DataFrame) -> DataFrame:
    """Replay the output of ``build_nightly_states`` as nightly snapshots, versioned by last-modified time."""
    value_columns = (
        "pipeline_tag",
        "library_name",
        "downloads_count",
        "popularity_tier",
    )
    versions_df = scd2.replay_by_timestamp(states_df, "model_id", "updated_at")
    return versions_df.select(
        "model_id", "version_no", "opened_at", *VALIDITY_COLUMNS, *value_columns
    )


def build_popularity_versions(
    raw_df: DataFrame, tracked_columns: Sequence[str] = ("downloads_count",)
) -> DataFrame:
    """Build a history with a new version whenever any of ``tracked_columns`` changes, regardless of ``updated_at``."""
    versions_df = scd2.replay_by_value(
        build_nightly_states(raw_df, tracked_columns), "model_id", tracked_columns
    )
    return versions_df.select(
        "model_id",
        *VALIDITY_COLUMNS,
        *dict.fromkeys([*tracked_columns, "downloads_count", "popularity_tier"]),
    )


def interval_problems(versions: DataFrame) -> DataFrame:
    """Return the versions that have no start, end before they start, overlap an earlier version or follow a gap."""
    preceding_window = (
        Window.partitionBy("model_id")
        .orderBy("version_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_from = F.col("valid_from")
    previous_end = F.col("previous_end")
    problem = (
        F.when(valid_from.isNull(), "no_start")
        .when(F.col("valid_to") < valid_from, "inverted")
        .when(valid_from < previous_end, "overlap")
        .when(valid_from > previous_end, "gap")
    )
    checked_df = versions.withColumn(
        "previous_end", F.max("valid_to").over(preceding_window)
    ).select(
        "model_id",
        "version_no",
        problem.alias("problem"),
        "valid_from",
        "valid_to",
        "previous_end",
    )
    return checked_df.filter(F.col("problem").isNotNull())


def weekly_tier_mix(versions: DataFrame) -> DataFrame:
    """Return model and download totals per tier as of each Monday at 00:00, and how many models have changed since.

    Each version emits a positive delta on the first Monday it covers and a negative delta on the first Monday it
    no longer covers. Running sums over the deltas avoid a range join between all versions and all Mondays.
    """

    def build_delta(timestamp_column: str, sign: int) -> Column:
        day_before = (F.col(timestamp_column) - F.expr("interval 1 microsecond")).cast(
            "date"
        )
        return F.struct(
            F.next_day(day_before, "Mon").alias("monday"), F.lit(sign).alias("sign")
        )

    measures = {
        "model_count": F.lit(1),
        "total_downloads": F.col("downloads_count"),
        "changed_since": F.col("valid_to").isNotNull().cast("int"),
    }
    deltas_df = checkpoint(
        versions.select(
            "*",
            F.inline(
                F.array(build_delta("valid_from", 1), build_delta("valid_to", -1))
            ),
        )
        .filter(F.col("monday").isNotNull())
        .groupBy("popularity_tier", "monday")
        .agg(
            F.max("valid_from").cast("date").alias("last_start"),
            *(
                F.sum(F.col("sign") * measure).alias(name)
                for name, measure in measures.items()
            ),
        )
    )
    tier_window = Window.partitionBy("popularity_tier").orderBy("monday")
    running_totals_df = deltas_df.select(
        "popularity_tier",
        "monday",
        F.date_sub(F.lead("monday").over(tier_window), 1).alias("unchanged_until"),
        *(F.sum(name).over(tier_window).alias(name) for name in measures),
    )
    intervals_df = running_totals_df.withColumn(
        "until", F.least("unchanged_until", deltas_df.agg(F.max("last_start")).scalar())
    )
    mondays = explode_date_range(F.col("monday"), F.col("until"), step=7)
    return intervals_df.filter(F.col("model_count") > 0).select(
        mondays.alias("as_of_date"), "popularity_tier", *measures
    )


def activity_with_versions(daily: DataFrame, versions: DataFrame) -> DataFrame:
    """Point-in-time join each daily fact row to the model version that was valid at its ingestion time."""
    version = F.col("version")
    lookup_df = versions.select(
        "model_id",
        "version_no",
        "valid_from",
        "valid_to",
        "library_name",
        "popularity_tier",
    )
    return scd2.with_version_at(daily, lookup_df, "model_id", "ingested_at").select(
        "model_id",
        "activity_date",
        "downloads_count",
        version["version_no"].alias("version_no"),
        version["valid_from"].alias("valid_from"),
        version["library_name"].alias("version_library"),
        version["popularity_tier"].alias("version_tier"),
        (version["popularity_tier"] != F.col("popularity_tier")).alias("tier_differs"),
    )
