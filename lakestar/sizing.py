"""Size-based broadcast and partitioning heuristics. They affect performance only, never results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 8 * 1024 * 1024
# Spark's minimum file split size, regardless of how many cores are idle.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
# Compressed JSON size at which parsing time outweighs task startup overhead.
PARSE_TASK_BYTES = 256 * 1024
SINGLE_TASK_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` from Spark's plan statistics. Returns a very large value if the size is unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``rows`` is within the broadcast threshold."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a file split. Larger inputs are returned unchanged."""
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // PARSE_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def cluster_for_writing(rows: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by ``partition_column`` to avoid writing a small file per task and partition.

    The rebalance hint splits large partitions across tasks, but would coalesce a small table into a single task.
    If the inputs are small enough to fit in one task, the rows are hash-partitioned across the cores instead.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(
            int(leaves.apply(index).stats().sizeInBytes())
            for index in range(leaves.size())
        )
        > SINGLE_TASK_BYTES
    ):
        return rows.hint("rebalance", partition_column)
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, partition_column
    )
