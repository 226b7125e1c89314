"""Streaming ingestion from the landing zone into raw tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import utc_now
from lakestar.operators.joins import union_all
from lakestar.operators.merge import read_partitions_or_empty
from lakestar.plans.ingestion import BLANK, LOADED, REJECTED, classify_lines
from lakestar.session import run_concurrently
from lakestar.sources.inputs import FEEDS
from lakestar.sources.landing import extract_feed, extract_folder_date
from lakestar.sources.scratch import checkpoint
from lakestar.sources.tables import Table, create_empty_df
from lakestar.sources.warehouse import Warehouse
from lakestar.streaming.job import StreamJob, append_once, collect_partition_values

LINE_KEY = ["source_file", "line_no"]


def _classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of known feeds, with ``feed``, ``status`` and ``reason`` columns."""
    feed_lines = lines.withColumn("feed", extract_feed(F.col("source_file"))).dropna(
        subset="feed"
    )
    return classify_lines(feed_lines).filter(F.col("status") != BLANK).drop("record_id")


def _matches_status_and_feed(status: str, feed: str) -> Column:
    return (F.col("status") == status) & (F.col("feed") == feed)


class FileLoader(StreamJob):
    """Appends files from ``LandingZone.stream_lines`` to a warehouse's raw tables and quarantines invalid lines.

    Processed files are tracked in the streaming checkpoint. The job must therefore be the only writer of
    these tables, and it fails on tables written by anything else.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/_file_loader")
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _classify_feed_lines(stream).withColumn("ingested_at", utc_now())

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.warehouse.finish_change()
        lines = checkpoint(batch)
        routes = {}
        for feed in FEEDS:
            loaded = lines.filter(_matches_status_and_feed(LOADED, feed))
            rejected = lines.filter(_matches_status_and_feed(REJECTED, feed))
            routes[f"raw_{feed}"] = loaded.selectExpr(
                "line AS raw_data", "ingested_at", "source_file"
            )
            routes[f"rejected_{feed}"] = rejected.select(
                "source_file", "line", "reason", "ingested_at"
            )
        append_tasks = (
            partial(append_once, self.warehouse.table(name), rows, batch_id)
            for name, rows in routes.items()
        )
        run_concurrently(self.spark, *append_tasks)

    def result(self) -> DataFrame:
        """Return ``feed``, ``loaded_rows`` and ``rejected_rows`` for each processed file."""
        status_by_table = {f"raw_{feed}": LOADED for feed in FEEDS} | {
            f"rejected_{feed}": REJECTED for feed in FEEDS
        }
        status_dfs = (
            self.warehouse[name].select("source_file", F.lit(status).alias("status"))
            for name, status in status_by_table.items()
            if name in self.warehouse
        )
        lines = union_all(
            [
                create_empty_df(self.spark, "source_file string, status string"),
                *status_dfs,
            ]
        )
        counts = (
            F.count_if(F.col("status") == status).alias(f"{status}_rows")
            for status in (LOADED, REJECTED)
        )
        return lines.groupBy("source_file").agg(
            extract_feed(F.col("source_file")).alias("feed"), *counts
        )


class LineLoader(StreamJob):
    """Appends each numbered line in a stream exactly once to its feed's raw table or to the quarantine table.

    A line can be redelivered months later, so a watermark could never safely expire deduplication state. Each
    batch is deduplicated against the target tables instead. They are partitioned by the source file's folder
    date, so only the keys in the batch's own partitions are read.
    """

    def raw_table(self, feed: str) -> Table:
        """Return the table of loaded lines for ``feed``."""
        return self.table(f"raw_{feed}", "folder_date")

    def quarantine(self) -> Table:
        """Return the table of rejected lines from all feeds, each with its ``reason``."""
        return self.table("rejected_lines", "folder_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _classify_feed_lines(
            stream.withColumnRenamed("file_path", "source_file")
        ).select(
            *LINE_KEY,
            "feed",
            "status",
            F.col("line").alias("raw_data"),
            F.col("landed_at").alias("ingested_at"),
            "reason",
            extract_folder_date(F.col("source_file")).alias("folder_date"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        lines = checkpoint(batch.distinct())
        routes = [
            (
                self.raw_table(feed),
                lines.filter(_matches_status_and_feed(LOADED, feed)).drop("reason"),
            )
            for feed in FEEDS
        ]
        routes.append((self.quarantine(), lines.filter(F.col("status") == REJECTED)))
        days = collect_partition_values(lines, "folder_date")
        run_concurrently(
            self.spark,
            *(partial(_append_new_lines, table, rows, days) for table, rows in routes),
        )

    def result(self) -> DataFrame:
        tables = [*map(self.raw_table, FEEDS), self.quarantine()]
        return union_all(table.read().drop("reason", "folder_date") for table in tables)


def _append_new_lines(table: Table, lines: DataFrame, days: list) -> None:
    table.append(
        lines.join(
            read_partitions_or_empty(table, days, lines).select(*LINE_KEY),
            LINE_KEY,
            "left_anti",
        )
    )
