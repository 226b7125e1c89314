"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakestar.sources.files import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = Folder(spark, tempfile.gettempdir()).make_temporary("lakestar")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return Folder(spark, get_scratch_root(spark)).make_temporary("lakestar")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, so that downstream consumers do not recompute it."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but backed by Parquet, which allows column pruning and gives accurate size statistics.

    Iterative joins need this, because a checkpoint inherits the size estimate of the plan it replaces and
    every join multiplies the estimates of its inputs.
    """
    return _round_trip_parquet(df, f"{create_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def short_lived_spills(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant whose files are deleted on context exit, for long-running streams' batches."""
    with Folder(spark, get_scratch_root(spark)).short_lived("lakestar") as folder:
        yield lambda df: _round_trip_parquet(df, f"{folder}/{uuid.uuid4().hex}")


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize one iteration's result. Returns the DataFrame, followed by the metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        )
    )
    return materialized_df, *observation.get.values()
