"""Keyed upserts and watermark-driven incremental loads."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import (
    MICROSECOND,
    micros_to_clamped_datetime,
    to_epoch_micros,
    from_epoch_micros,
)
from lakestar.sizing import cluster_for_writing, is_broadcastable
from lakestar.sources.scratch import materialize
from lakestar.sources.tables import NULL_PARTITION, Table, create_empty_df

# Up to this many partitions, writing one file per partition from every task is cheaper than a shuffle.
SMALL_PARTITION_COUNT = 4

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the merge ambiguous."""


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    outcome: str | None = None,
) -> DataFrame:
    """Update target rows that match the batch on ``key`` and insert unmatched batch rows. Null keys never match.

    New batch columns are added and are null in untouched rows. Updated rows keep their existing values for
    columns missing from the batch or listed in ``insert_only``. If ``outcome`` names a column, it is set
    to ``replaced`` or ``inserted`` in the affected rows.
    """
    joined = target.select(*key, F.struct("*").alias("_stored")).join(
        batch.select(*key, F.struct("*").alias("_incoming")), list(key), "full"
    )

    def build_merge_expr(name: str) -> str:
        existing_value = f"_stored.`{name}`" if name in target.columns else "NULL"
        if name == outcome:
            return f"CASE WHEN _incoming IS NULL THEN {existing_value} WHEN _stored IS NULL THEN 'inserted' ELSE 'replaced' END"
        if name not in batch.columns:
            return existing_value
        use_incoming = (
            "_stored IS NULL" if name in insert_only else "_incoming IS NOT NULL"
        )
        return f"IF({use_incoming}, _incoming.`{name}`, {existing_value})"

    output_columns = dict.fromkeys(
        [*target.columns, *batch.columns, *([outcome] if outcome else [])]
    )
    return joined.selectExpr(
        *(f"{build_merge_expr(name)} AS `{name}`" for name in output_columns)
    )


def keep_departed(table: Table, snapshot: DataFrame, key: str) -> None:
    """Overwrite a table with ``snapshot``, soft-deleting keys that are no longer present.

    Soft-deleted keys keep their last row with ``is_active`` set to false. All other rows are marked active.
    """
    df = snapshot.withColumn("is_active", F.lit(True))
    if table.exists():
        df = upsert(table.read().withColumn("is_active", F.lit(False)), df, [key])
    table.overwrite(df)


def apply_batch(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], merge_fn: MergeFn
) -> DataFrame:
    """Apply ``merge_fn(existing, batch)``, which must not change existing rows whose key is absent from the batch.

    If the table is large and the batch is small enough to broadcast, only rows matching the batch's keys are merged
    and the rest bypass the shuffle. ``materialize`` the batch first so that its actual size is known.
    """
    if is_broadcastable(existing) or not is_broadcastable(batch):
        return merge_fn(existing, batch)
    batch_keys = F.broadcast(batch.select(*key).distinct())
    matched, unmatched = (
        existing.join(batch_keys, list(key), how) for how in ("left_semi", "left_anti")
    )
    return merge_fn(matched.select(existing.columns), batch).unionByName(
        unmatched, allowMissingColumns=True
    )


def read_partitions_or_empty(
    table: Table, partitions: Sequence[object], template_df: DataFrame
) -> DataFrame:
    """Read ``partitions``, or return an empty DataFrame with ``template_df``'s schema if the table does not exist."""
    return (
        table.read(partitions)
        if table.exists()
        else create_empty_df(table.spark, template_df.schema)
    )


def apply_batch_to_partitions(
    table: Table,
    partitions: Sequence[object],
    batch: DataFrame,
    key: Sequence[str],
    merge_fn: MergeFn,
) -> None:
    """Run ``apply_batch`` on the ``partitions`` affected by a batch. No other partitions are read or written."""

    def merge_and_cluster(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        df = merge_fn(existing, incoming)
        return (
            cluster_for_writing(df, table.partition_by)
            if len(partitions) > SMALL_PARTITION_COUNT
            else df
        )

    merged = apply_batch(
        read_partitions_or_empty(table, partitions, batch),
        batch,
        key,
        merge_and_cluster,
    )
    table.replace_partitions(merged, partitions, clustered=True)


def merge_into(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    outcome: str | None = None,
) -> None:
    """Upsert a batch into a table. Raises ``DuplicateKeyError`` before writing if the batch has duplicate keys.

    For a partitioned table, only the partitions affected by the batch are read and rewritten, so a row's
    key must determine its partition.
    """
    batch = materialize(batch)
    partition = (
        F.col(table.partition_by).cast("string") if table.partition_by else F.lit(None)
    )
    key_counts = batch.groupBy(partition.alias("_partition"), *key).agg(
        F.call_function("count", *key).alias("_copies")
    )
    max_count_by_partition = dict(
        key_counts.groupBy("_partition").agg(F.max("_copies")).collect()
    )
    if max(max_count_by_partition.values(), default=0) > 1:
        raise DuplicateKeyError(
            f"the batch for {table.path} repeats values of ({', '.join(key)})"
        )

    merge_fn = partial(upsert, key=key, insert_only=insert_only, outcome=outcome)
    if table.partition_by:
        apply_batch_to_partitions(
            table, list(max_count_by_partition), batch, key, merge_fn
        )
    else:
        table.overwrite(apply_batch(table.read(), batch, key, merge_fn))


def get_high_watermark(table: Table, time_column: str) -> int | None:
    """Return the max ``time_column`` in epoch microseconds. If partitioned by its date, only the last day is read."""
    days = sorted(
        set(table.partitions()) - {NULL_PARTITION},
        key=lambda day: [int(n) for n in day.rsplit("-", 2)],
    )
    return (
        table.read(days[-1:] if table.partition_by else None)
        .agg(to_epoch_micros(F.max(time_column)))
        .first()[0]
    )


def load_incrementally(
    table: Table,
    read_source: Callable[[datetime | None], DataFrame],
    key: Sequence[str],
    time_column: str,
    lookback: timedelta = timedelta(0),
    full_refresh: bool = False,
    insert_only: Sequence[str] = (),
) -> None:
    """Load all source rows on the first run or a full refresh; otherwise merge only the new rows.

    A row is new if its timestamp is later than the high watermark minus ``lookback``. This cutoff is passed to
    ``read_source`` (``None`` for a full load), which may use it to prune its scan. An existing table with no
    timestamps has no watermark, so it receives new columns but no rows until it is fully refreshed. If the table
    is partitioned, it must be by the date of ``time_column``.
    """
    if full_refresh or not table.exists():
        table.overwrite(read_source(None))
    elif (watermark := get_high_watermark(table, time_column)) is not None:
        cutoff_micros = watermark - lookback // MICROSECOND
        batch = read_source(micros_to_clamped_datetime(cutoff_micros)).filter(
            F.col(time_column) > from_epoch_micros(cutoff_micros)
        )
        merge_into(table, batch, key, insert_only)
    else:
        _log.warning(
            "%s holds no %s and takes no rows until it is fully refreshed",
            table.path,
            time_column,
        )
        table.append(read_source(None).limit(0))
