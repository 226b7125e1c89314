"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestar.operators.merge import apply_batch_to_partitions
from lakestar.sources.tables import Table
from lakestar.streaming.changes import ChangeLog

ReduceFn = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """A job that incrementally updates tables from a stream. Its tables and checkpoint are stored under ``root``.

    After a failure, Spark replays the uncommitted micro-batch, so every implementation of ``update`` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output from its tables."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job with the given trigger, for example ``processingTime="10 minutes"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table ``name`` under the job's root."""
        return Table(self.spark, f"{self.root}/{name}", partition_by)


class StatefulJob(StreamJob):
    """A job that aggregates by key in Spark's state store and emits the keys updated by each micro-batch."""

    output_mode = "update"

    def change_log(self, name: str, *key: str) -> ChangeLog:
        """Return the change log ``name`` under the job's root, keyed by ``key``."""
        return ChangeLog(self.spark, f"{self.root}/{name}", key)


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch unless it has already been committed. This stream must be the table's only writer."""
    last_batch_id = table.note().get("batch_id")
    if table.exists() and (last_batch_id is None or last_batch_id > batch_id):
        raise RuntimeError(
            f"{table.path} does not match the stream's saved progress; rows could be doubled"
        )
    if last_batch_id != batch_id:
        table.noting({"batch_id": batch_id}).append(rows)


def collect_partition_values(
    rows: DataFrame, partition_column: str
) -> list[str | None]:
    """Collect the distinct partition values of ``rows`` as strings, since Python dates cannot exceed year 9999."""
    return [
        value
        for (value,) in rows.select(F.col(partition_column).cast("string"))
        .distinct()
        .collect()
    ]


def reduce_into_partitions(
    table: Table, partitions: list, rows: DataFrame, reduce_fn: ReduceFn
) -> None:
    """Merge ``rows`` into their ``partitions`` by applying ``reduce_fn`` to each model's existing and new rows.

    If ``reduce_fn`` is order-independent and idempotent (a maximum, for example), so is the merge:
    late records and replayed batches need no special handling.
    """

    def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return reduce_fn(existing.select(incoming.columns).unionByName(incoming))

    apply_batch_to_partitions(table, partitions, rows, ["model_id"], merge_rows)
