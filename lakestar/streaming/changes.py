"""A keyed table for streaming upserts, with write cost proportional to the micro-batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.ranking import first_per_key
from lakestar.sizing import broadcast_if_small
from lakestar.sources.tables import Table

WRITES_PER_MERGE = 16


class ChangeLog:
    """A merge-on-read table: batches are appended, and reads return the row from the latest batch for each ``key``.

    Replaying a batch is therefore idempotent. To limit the file count, every ``WRITES_PER_MERGE`` writes at one level
    are compacted into one write at the next. Over a million batches, a row is written at most five times.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.table = Table(spark, path, "level")
        self._key = list(key)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch and compact any full levels. Keys must be unique within the batch."""
        batch_df = rows.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "level": F.lit(0)}
        )
        self.table.replace_partitions(batch_df, partitions=[], clustered=True)
        level = 0
        while (
            len(self.table.partition_writes().get(str(level), ())) >= WRITES_PER_MERGE
        ):
            compacted_df = self._latest(self.table.read([level])).withColumn(
                "level", F.lit(level + 1)
            )
            self.table.replace_partitions(compacted_df, [level], clustered=True)
            level += 1

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``keys_df``."""
        df = self.table.read()
        if keys_df is not None:
            df = df.join(
                broadcast_if_small(keys_df).select(self._key), self._key, "left_semi"
            )
        return self._latest(df).drop("batch_id", "level")

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self._key, [F.desc("batch_id")])
