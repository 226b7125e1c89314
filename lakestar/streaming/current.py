"""Streaming jobs that maintain the latest model, author and daily state from raw model rows.

Records can arrive arbitrarily late, so the latest record for each key is retained indefinitely, along with the
source file and raw text used as tie-breakers.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.classify import author_tier
from lakestar.operators.documents import with_fields
from lakestar.operators.joins import lookup_join
from lakestar.operators.ranking import first_per_key
from lakestar.plans import staging
from lakestar.plans.facts import DAILY_KEY, DAILY_VALUES, build_daily_rows
from lakestar.sizing import broadcast_if_small, is_broadcastable
from lakestar.sources.scratch import short_lived_spills
from lakestar.sources.tables import Table
from lakestar.streaming.changes import ChangeLog
from lakestar.streaming.job import (
    StatefulJob,
    StreamJob,
    reduce_into_partitions,
    collect_partition_values,
)


class LatestModels(StatefulJob):
    """Maintains the latest record for each model so that staging does not have to rescan the full history."""

    values = (
        staging.AUTHOR,
        staging.TASK,
        staging.LIBRARY,
        staging.DOWNLOADS,
        staging.LIKES,
        staging.UPDATED,
    )

    def models(self) -> ChangeLog:
        """Return the change log of each model's latest typed ``values``. The raw text stays in the state store."""
        return self.change_log("latest_models", "model_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            staging.parse_keyed_rows(stream, [staging.MODEL_ID])
            .groupBy("model_id")
            .agg(staging.latest_raw_row().alias("raw"))
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.models().add(self._typed(batch), batch_id)

    def result(self) -> DataFrame:
        return (
            self.models()
            .read()
            .withColumn("is_staged", staging.meets_download_threshold())
        )

    def _typed(self, batch: DataFrame) -> DataFrame:
        records = with_fields(
            batch.select("model_id", "raw.*"), *self.values, spread=False
        )
        return records.select(
            "model_id",
            *(field.column for field in self.values),
            "ingested_at",
            "source_file"
        )


class AuthorTotals(LatestModels):
    """Maintains each author's totals and tier, based on the latest record of each of their models.

    A superseded record must be retracted, and a maximum cannot be updated by subtraction. Totals are therefore
    recomputed, but only for the authors who gain or lose a record in the batch.
    """

    values = (staging.AUTHOR, staging.DOWNLOADS, staging.LIKES)

    def totals(self) -> ChangeLog:
        """Return the change log of totals per author. Authors with no remaining models have ``total_models`` of 0."""
        return self.change_log("author_totals", "author_name")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_spills(self.spark) as spill:
            updates = spill(self._typed(batch))
            records = (
                self._of_touched_authors(updates, spill)
                if self.models().table.exists()
                else updates
            )
            # Write totals first: once the models are updated, a retried batch cannot find their previous authors.
            self.totals().add(_aggregate_author_totals(records), batch_id)
            self.models().add(updates, batch_id)

    def result(self) -> DataFrame:
        return self.totals().read().filter(F.col("total_models") > 0)

    def _of_touched_authors(
        self, updates: DataFrame, spill: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest records of the updated models' old and new authors, plus a placeholder row per author."""
        models = self.models()
        authors = spill(
            models.read(updates)
            .select("author")
            .union(updates.select("author"))
            .distinct()
        )
        candidate_ids = (
            models.table.read()
            .join(broadcast_if_small(authors), "author", "left_semi")
            .select("model_id")
        )
        unchanged = models.read(
            spill(candidate_ids.join(updates, "model_id", "left_anti"))
        )
        author_records = updates.unionByName(
            unchanged.join(authors, "author", "left_semi")
        )
        return author_records.unionByName(authors, allowMissingColumns=True)


def _aggregate_author_totals(records: DataFrame) -> DataFrame:
    meets_threshold = staging.meets_download_threshold()
    downloads = F.when(meets_threshold, F.col("downloads_count"))
    likes = F.when(meets_threshold, F.col("likes_count"))
    by_author = records.dropna(subset="author").groupBy(
        F.col("author").alias("author_name")
    )
    return by_author.agg(
        F.count(downloads).alias("total_models"),
        F.sum(downloads).alias("total_downloads"),
        F.sum(likes).alias("total_likes"),
        F.max(downloads).alias("max_model_downloads"),
    ).withColumn("author_tier", author_tier())


class DailyFact(StreamJob):
    """Maintains the daily fact table with task names, overwriting only the date partitions present in each batch.

    The latest record per model and day is retained even if it is below the download threshold. This prevents an
    older record from restoring a fact row that a newer record has removed.
    """

    def __init__(self, spark: SparkSession, root: str, task_categories: DataFrame):
        super().__init__(spark, root)
        self.task_names = task_categories.select("pipeline_tag", "display_name")

    def fact(self) -> Table:
        """Return the fact table, with one row per model and day that meets the download threshold."""
        return self.table("fact_model_daily", "activity_date")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        records_table = self.table("daily_records", "activity_date")
        dated = staging.with_activity_date(batch)
        parsed = staging.parse_keyed_rows(dated, [staging.MODEL_ID], DAILY_VALUES)
        days = collect_partition_values(dated, "activity_date")
        reduce_into_partitions(
            records_table,
            days,
            parsed,
            lambda df: first_per_key(df, DAILY_KEY, staging.latest_first_order()),
        )

        fact_rows = build_daily_rows(records_table.read(days))
        enriched = lookup_join(fact_rows, self.task_names, "pipeline_tag", "model_id")
        display_name = F.coalesce("display_name", "pipeline_tag").alias(
            "task_display_name"
        )
        # Rows read by date partition stay clustered by date as long as the lookup table is broadcast.
        self.fact().replace_partitions(
            enriched.select(*fact_rows.columns, display_name),
            days,
            is_broadcastable(self.task_names),
        )

    def result(self) -> DataFrame:
        return self.fact().read()
