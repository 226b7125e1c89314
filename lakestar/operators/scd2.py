"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

``take_snapshot`` applies one snapshot run to a stored history. ``replay_by_timestamp`` and ``replay_by_value``
backfill the result of many runs in a single pass, without looping over the runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions.keys import surrogate_key
from lakestar.functions.times import format_timestamp_millis, time_literal
from lakestar.sources.tables import Table


@dataclass(frozen=True)
class TimestampStrategy:
    """Detect a change when a row's modification timestamp advances. The new version starts at that timestamp."""

    column: str

    def start(self, row: Column, run_time: Column) -> Column:
        return row[self.column]

    def has_changed(self, version: Column, row: Column) -> Column:
        return row[self.column] > version["valid_from"]


@dataclass(frozen=True)
class CheckColumnsStrategy:
    """Detect a change when any tracked column differs. The new version starts at the run time."""

    tracked: Sequence[str]

    def start(self, row: Column, run_time: Column) -> Column:
        return run_time

    def has_changed(self, version: Column, row: Column) -> Column:
        old_values, new_values = (
            F.struct(*(record[name] for name in self.tracked))
            for record in (version, row)
        )
        return old_values != new_values


def apply_scd2_changes(
    open_versions: DataFrame,
    source: DataFrame,
    key: str,
    strategy: TimestampStrategy | CheckColumnsStrategy,
    run_time: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Apply changes from a source with one row per key to the open versions.

    Returns every input version, closed if its key has changed or (with ``close_missing``) is missing from the source,
    plus a new version for each key that has changed or has no open version.
    """
    version = F.col("_version")
    row = F.col("_row")
    run_timestamp = time_literal(run_time)
    joined = open_versions.select(key, F.struct("*").alias("_version")).join(
        source.select(key, F.struct("*").alias("_row")), key, "full"
    )
    start = strategy.start(row, run_timestamp)
    changed = version.isNotNull() & row.isNotNull() & strategy.has_changed(version, row)

    def build_version(
        parent: str, scd_id: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        values = F.expr(
            f"struct({', '.join(f'{parent}.`{name}`' for name in source.columns)}) AS values"
        )
        return F.struct(
            values,
            scd_id.alias("scd_id"),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    end = F.when(changed, start).when(
        row.isNull() & F.lit(close_missing), run_timestamp
    )
    existing = build_version("_version", version["scd_id"], version["valid_from"], end)
    new_id = surrogate_key(
        row[key], F.coalesce(format_timestamp_millis(start), F.lit(""))
    )
    new = build_version("_row", new_id, start, F.lit(None).cast("timestamp_ntz"))
    versions = (
        F.when(version.isNull(), F.array(new))
        .when(changed, F.array(existing, new))
        .otherwise(F.array(existing))
    )
    exploded = joined.select(F.inline(versions))
    return exploded.selectExpr(
        "values.*", "scd_id", "valid_from", "valid_to", "valid_to IS NULL AS is_current"
    )


def take_snapshot(
    history: Table,
    source: DataFrame,
    key: str,
    strategy: TimestampStrategy | CheckColumnsStrategy,
    run_time: datetime,
    close_missing: bool = True,
) -> None:
    """Merge a source into a history table partitioned by ``is_current``.

    Closed versions are neither read nor rewritten. The merge is idempotent.
    """
    if history.partition_by != "is_current":
        raise ValueError(
            f"the history at {history.path} must be partitioned by is_current"
        )
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    open_versions = source.limit(0).withColumns(
        {"scd_id": F.lit(None).cast("string"), "valid_from": null_timestamp}
    )
    if history.exists():
        open_versions = history.read([True]).unionByName(
            open_versions, allowMissingColumns=True
        )
        stored_values = open_versions.drop(
            "scd_id", "valid_from", "valid_to", "is_current"
        )
        source = source.unionByName(stored_values.limit(0), allowMissingColumns=True)
    versions = apply_scd2_changes(
        open_versions, source, key, strategy, run_time, close_missing
    )
    history.replace_partitions(versions, [True], clustered=True)


def fill_open_valid_to(
    history: DataFrame, open_end: datetime = datetime(9999, 12, 31)
) -> DataFrame:
    """Set a far-future ``valid_to`` on current versions, for tools that filter with ``BETWEEN``."""
    return history.withColumn(
        "valid_to", F.coalesce("valid_to", time_literal(open_end))
    )


def replay_by_timestamp(states: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Reconstruct the versions that ``TimestampStrategy`` snapshots would have produced.

    ``states`` has one row per key and ``run_time`` at which the source may have changed for that key;
    ``is_present`` indicates whether the key was in the source. Each key therefore has at most one row per run.
    """
    key_window = Window.partitionBy(key).orderBy("run_time")
    # Gaps and islands: an island is a period in which the key is continuously present. Its open version starts at
    # the running maximum timestamp, unless its first timestamp is null, which no later one can be compared with.
    islands = states.withColumn(
        "_spell", F.count_if(~F.col("is_present")).over(key_window)
    )
    preceding = Window.partitionBy(key, "_spell", "is_present").orderBy("run_time")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    is_newer = F.first(updated_at).over(preceding).isNotNull() & (
        F.col(updated_at) > F.max(updated_at).over(preceding)
    )
    events = islands.withColumn(
        "_is_event", (F.count("*").over(preceding) == 0) | is_newer
    ).drop("_spell")
    return _build_versions(
        events,
        key,
        F.when(F.col("is_present"), F.col(updated_at)).otherwise(F.col("run_time")),
    )


def replay_by_value(
    states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Reconstruct ``CheckColumnsStrategy`` snapshot versions. See ``replay_by_timestamp`` for the ``states`` format."""
    values = F.struct("is_present", *tracked_columns)
    changed = ~values.eqNullSafe(
        F.lag(values).over(Window.partitionBy(key).orderBy("run_time"))
    )
    return _build_versions(
        states.withColumn("_is_event", changed), key, F.col("run_time")
    )


def _build_versions(states: DataFrame, key: str, effective_time: Column) -> DataFrame:
    """Build versions from change events. Each closes the previous version and opens a new one if the key is present."""
    key_window = Window.partitionBy(key).orderBy("run_time")
    events = states.filter("_is_event").withColumn("valid_from", effective_time)
    versions = events.withColumn(
        "valid_to", F.lead("valid_from").over(key_window)
    ).filter("is_present")
    numbered = versions.withColumns(
        {
            "is_current": F.col("valid_to").isNull(),
            "version_no": F.row_number().over(key_window),
        }
    )
    return numbered.withColumnRenamed("run_time", "opened_at").drop(
        "_is_event", "is_present"
    )


def with_version_at(
    df: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Add a ``version`` struct by point-in-time join: the key's version valid at the row's timestamp, or null.

    If versions overlap, the highest ``version_no`` is used. A key has at most one version per snapshot run,
    so its versions are collected into one small array and the join never duplicates rows.
    """
    value_columns = [
        name for name in history.columns if name not in (key, "version_no")
    ]
    versions_desc = F.sort_array(
        F.collect_list(F.struct("version_no", *value_columns)), asc=False
    )
    joined = df.join(
        history.groupBy(key).agg(versions_desc.alias("_versions")), key, "left"
    )
    as_of = F.col(time_column)

    def is_valid(version: Column) -> Column:
        return (version["valid_from"] <= as_of) & (
            version["valid_to"].isNull() | (version["valid_to"] > as_of)
        )

    return joined.withColumn("version", F.get(F.filter("_versions", is_valid), 0)).drop(
        "_versions"
    )
