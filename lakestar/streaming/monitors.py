"""Monitors and alerts on a stream of raw model rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.classify import POPULARITY_THRESHOLDS, domain_group
from lakestar.functions.times import to_utc_date
from lakestar.operators.documents import with_fields
from lakestar.plans import staging
from lakestar.session import run_concurrently
from lakestar.sources.scratch import checkpoint
from lakestar.sources.tables import Table
from lakestar.streaming.changes import ChangeLog
from lakestar.streaming.job import (
    StatefulJob,
    StreamJob,
    append_once,
    reduce_into_partitions,
    collect_partition_values,
)


class DomainWindows(StreamJob):
    """Counts distinct observations per domain in seven-day sliding windows starting at each midnight.

    Records ingested more than ``max_delay`` after being fetched are routed to a side table. Lateness is evaluated
    per record instead of with an event-time watermark, because a single fetch timestamp in the future would advance
    the watermark past valid records.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = timedelta(hours=72)
    ):
        super().__init__(spark, root)
        self.max_delay = max_delay

    def late_records(self) -> Table:
        """Return the table of raw rows that arrived too late to be counted."""
        return self.table("late_records")

    def daily_totals(self) -> Table:
        """Return the table of observation counts and max downloads per day and domain, which windows roll up."""
        return self.table("daily_totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = with_fields(
            stream, staging.MODEL_ID, staging.FETCHED, staging.TASK, staging.DOWNLOADS
        )
        is_late = F.col("ingested_at") - F.col("fetched_at") > F.lit(self.max_delay)
        return records.dropna(subset=["model_id", "fetched_at", "ingested_at"]).select(
            "model_id",
            "fetched_at",
            to_utc_date("fetched_at").alias("fetch_date"),
            domain_group().alias("domain_group"),
            F.col("downloads_count").alias("max_downloads"),
            F.when(is_late, F.struct(*stream.columns)).alias("late_row"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        records = checkpoint(batch)
        is_late = F.col("late_row").isNotNull()
        late_rows = records.filter(is_late).select(
            "model_id", "fetched_at", "late_row.*"
        )
        run_concurrently(
            self.spark,
            lambda: append_once(self.late_records(), late_rows, batch_id),
            lambda: self._count(records.filter(~is_late).drop("late_row")),
        )

    def _count(self, on_time_rows: DataFrame) -> None:
        group_keys = ["fetch_date", "domain_group"]
        max_downloads = F.max("max_downloads").alias("max_downloads")
        observations = self.table("observations", "fetch_date")
        days = collect_partition_values(on_time_rows, "fetch_date")
        reduce_into_partitions(
            observations,
            days,
            on_time_rows,
            lambda df: df.groupBy(*group_keys, "model_id", "fetched_at").agg(
                max_downloads
            ),
        )
        totals = (
            observations.read(days)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("observation_count"), max_downloads)
        )
        table = self.daily_totals()
        if table.exists():
            totals = totals.unionByName(
                table.read().filter(~F.col("fetch_date").cast("string").isin(days))
            )
        table.overwrite(totals)

    def result(self) -> DataFrame:
        daily_totals = self.daily_totals().read()
        sliding_window = F.window(
            F.col("fetch_date").cast("timestamp_ntz"), "7 days", "1 day"
        )
        window_totals = daily_totals.groupBy(sliding_window, "domain_group").agg(
            F.sum("observation_count").alias("observation_count"),
            F.max("max_downloads").alias("max_downloads"),
        )
        return window_totals.select(
            F.col("window.start").alias("window_start"), "*"
        ).drop("window")


class TierMilestones(StatefulJob):
    """Maintains one alert for each higher popularity tier that a model reaches after it is first seen.

    Spark's state store holds one small row per model: when it was first seen and when it first reached each
    tier. These are minimums, so late records correct them automatically. Only the models in a batch are emitted.
    """

    def alerts(self) -> ChangeLog:
        """Return the change log listing the tier promotions of each model that has ever been in a higher tier."""
        return self.change_log("tier_alerts", "model_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = with_fields(stream, staging.MODEL_ID, staging.DOWNLOADS).dropna(
            subset=["model_id", "ingested_at"]
        )
        downloads = F.col("downloads_count")

        def build_milestone(tier: str, threshold: int) -> Column:
            earliest = F.min(
                F.when(
                    downloads >= threshold,
                    F.struct("ingested_at", (-downloads).alias("descending")),
                )
            )
            return F.struct(
                F.lit(tier).alias("popularity_tier"),
                earliest["ingested_at"].alias("reached_at"),
                F.min("ingested_at").alias("first_seen"),
                (-earliest["descending"]).alias("downloads_count"),
            )

        tiers = F.array(
            *(
                build_milestone(tier, threshold)
                for tier, threshold in POPULARITY_THRESHOLDS.items()
            )
        )
        return (
            records.filter(staging.meets_download_threshold())
            .groupBy("model_id")
            .agg(tiers.alias("tiers"))
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        high_tier_models = batch.filter(
            F.exists("tiers", lambda tier: tier["reached_at"].isNotNull())
        )
        promotions = F.filter(
            "tiers", lambda tier: tier["reached_at"] > tier["first_seen"]
        )
        self.alerts().add(
            high_tier_models.select("model_id", promotions.alias("alerts")), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts().read().select("model_id", F.inline("alerts"))
