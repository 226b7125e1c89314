"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import time_literal
from lakestar.sources.files import BATCH_BYTES, Folder, create_file_stream_reader
from lakestar.streaming.job import StreamJob

NUM_DELIVERIES = 3


def delivery_number(
    df: DataFrame, time_column: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return each row's zero-based index among equal-width time buckets. Null timestamps go in the last bucket."""
    timestamp = F.col(time_column)
    start, end = df.agg(F.min(timestamp), F.max(timestamp)).first()
    cutoffs = (
        [
            start + (end - start) * step / num_deliveries
            for step in range(1, num_deliveries)
        ]
        if start
        else []
    )
    return F.coalesce(
        *(
            F.when(timestamp < time_literal(cutoff), index)
            for index, cutoff in enumerate(cutoffs)
        ),
        F.lit(num_deliveries - 1),
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    time_column: str,
    num_deliveries: int = NUM_DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deliver ``df`` to the job's input directory in ``num_deliveries`` chunks, oldest first, and return its result.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    root = Folder(job.spark, job.root)
    deliveries = df.withColumn(
        "delivery", delivery_number(df, time_column, num_deliveries)
    )
    deliveries.write.partitionBy("delivery").parquet(f"{root.path}/waiting")
    if df.isEmpty():
        # A job creates its tables on the first batch, so deliver one even if the input is empty.
        df.write.parquet(f"{root.path}/waiting/delivery=0")
    reader = create_file_stream_reader(job.spark, df.schema, batch_bytes)
    for index in range(num_deliveries):
        if root.exists(f"waiting/delivery={index}"):
            root.move(f"waiting/delivery={index}", f"inbox/{index}")
            job.catch_up(reader.parquet(f"{root.path}/inbox"))
    return job.result()
