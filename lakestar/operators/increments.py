"""Incremental reads from append-only sources.

Progress is committed atomically with the target table's write. Reading incrementally never changes the result:
if rows were removed from the source or the job's settings changed, the source is read again in full.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import to_utc_date, to_epoch_micros, from_epoch_micros
from lakestar.sources.tables import NULL_PARTITION, Table

# New rows are detected from the write history of a Table, or by scanning the time column of a DataFrame.
Source = Table | DataFrame

_MICROS_PER_DAY = 86_400_000_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Increment:
    """New source data, and the ``target`` to write to so that progress is committed with the result.

    Days are identified by their partition names. Jobs can choose among three views of the data:

    * ``rows``: all rows at or after the earliest new timestamp, plus null timestamps. All other rows are strictly older.
    * ``day_rows``: all rows for the ``days`` that contain new data.
    * ``added``: only the new rows, except that ``replaced_days`` are included in full.

    If ``is_whole`` is set, all three contain the entire source.
    """

    target: Table
    rows: DataFrame
    day_rows: DataFrame
    added: DataFrame
    days: tuple[str, ...] = ()
    replaced_days: tuple[str, ...] = ()
    is_whole: bool = False


def get_next_increment(
    table: Table,
    source: Source,
    time_column: str,
    settings: Mapping[str, object],
    start_over: bool = False,
) -> Increment:
    """Return the data in an append-only ``source`` that ``table`` has not yet processed."""
    note = {"settings": dict(settings)}
    progress = (
        table.note()
        if not start_over and table.note().get("settings") == note["settings"]
        else {}
    )
    build_increment = (
        _increment_from_writes
        if isinstance(source, Table)
        else _increment_from_daily_counts
    )
    increment = build_increment(table, source, time_column, progress, note)
    if increment.is_whole and table.exists() and not start_over:
        _log.warning(
            "the source or the settings of %s have changed; reading the whole source",
            table.path,
        )
    return increment


def day_partition_key(time_column: str) -> Column:
    """Return the UTC date partition name of a timestamp, as used by ``Increment``."""
    return F.coalesce(to_utc_date(time_column).cast("string"), F.lit(NULL_PARTITION))


def _day_filter(time_column: str, days: list[str], min_micros: int | None) -> Column:
    """Match rows in ``days``. The timestamp bound is redundant, but unlike the day check it can be pushed down."""
    midnight_micros = min_micros and min_micros - min_micros % _MICROS_PER_DAY
    return _min_time_filter(time_column, midnight_micros) & day_partition_key(
        time_column
    ).isin(days)


def _min_time_filter(time_column: str, min_micros: int | None) -> Column:
    timestamp = F.col(time_column)
    return (
        timestamp.isNull()
        if min_micros is None
        else timestamp.isNull() | (timestamp >= from_epoch_micros(min_micros))
    )


def _full_increment(target: Table, df: DataFrame) -> Increment:
    return Increment(target, df, df, df, is_whole=True)


def _increment_from_writes(
    table: Table, source: Table, time_column: str, progress: dict, note: dict
) -> Increment:
    """Build an increment from the write history, tracking each run's processed writes, days and max timestamp.

    Only new writes are scanned. An older write is reread only if it may contain rows that the job requests.
    """
    runs, writes = progress.get("runs", []), set(source.writes())
    processed_writes = {write for run in runs for write in run["writes"]}
    is_full_load = "runs" not in progress or not processed_writes <= writes
    runs, new_writes = (
        ([], sorted(writes))
        if is_full_load
        else (runs, sorted(writes - processed_writes))
    )

    added = source.read_writes(new_writes)
    timestamp = F.col(time_column)
    aggregates = (
        to_epoch_micros(F.min(timestamp)),
        to_epoch_micros(F.max(timestamp)),
        F.sort_array(F.collect_set(day_partition_key(time_column))),
    )
    min_micros, max_micros, days = added.agg(*aggregates).first()
    if new_writes:
        runs = [*runs, {"writes": new_writes, "days": days, "latest": max_micros}]
    target = table.noting(note | {"runs": runs})
    if is_full_load:
        return _full_increment(target, added)

    def is_recent(run: dict) -> bool:
        return NULL_PARTITION in run["days"] or (
            None not in (min_micros, run["latest"]) and run["latest"] >= min_micros
        )

    recent_df = source.read_writes(
        write for run in runs if is_recent(run) for write in run["writes"]
    )
    affected_days_df = source.read_writes(
        write for run in runs if set(days) & set(run["days"]) for write in run["writes"]
    )
    rows = recent_df.filter(_min_time_filter(time_column, min_micros))
    day_rows = affected_days_df.filter(_day_filter(time_column, days, min_micros))
    return Increment(target, rows, day_rows, added, tuple(days))


def _increment_from_daily_counts(
    table: Table, source: DataFrame, time_column: str, progress: dict, note: dict
) -> Increment:
    """The note holds the latest time taken in and each day's number of rows, which gives backdated rows away."""
    timestamp = F.col(time_column)
    watermark = progress.get("through")
    previous_counts = progress.get("counts", {})
    is_after_watermark = (
        timestamp.isNotNull()
        if watermark is None
        else timestamp > from_epoch_micros(watermark)
    )
    daily_stats = (
        source.groupBy(day_partition_key(time_column).alias("name"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_after_watermark).alias("later_rows"),
            to_epoch_micros(F.min(timestamp)).alias("first"),
            to_epoch_micros(F.min(F.when(is_after_watermark, timestamp))).alias(
                "first_later"
            ),
            to_epoch_micros(F.max(timestamp)).alias("last"),
        )
        .collect()
    )
    new_watermark = max(
        (day.last for day in daily_stats if day.last is not None), default=None
    )
    target = table.noting(
        note
        | {
            "through": new_watermark,
            "counts": {day.name: day.rows for day in daily_stats},
        }
    )
    counts_to_watermark = {day.name: day.rows - day.later_rows for day in daily_stats}
    if "counts" not in progress or any(
        counts_to_watermark.get(name, 0) < row_count
        for name, row_count in previous_counts.items()
    ):
        return _full_increment(target, source)

    late_data_days = [
        name
        for name, row_count in counts_to_watermark.items()
        if row_count > previous_counts.get(name, 0)
    ]
    start_by_day = {day.name: day.first_later for day in daily_stats if day.later_rows}
    start_by_day |= {
        day.name: day.first for day in daily_stats if day.name in late_data_days
    }
    min_micros = min(
        (start for start in start_by_day.values() if start is not None), default=None
    )
    rows = source.filter(_min_time_filter(time_column, min_micros))
    day_rows = source.filter(_day_filter(time_column, list(start_by_day), min_micros))
    added = rows.filter(
        is_after_watermark | day_partition_key(time_column).isin(late_data_days)
    )
    return Increment(
        target,
        rows,
        day_rows,
        added,
        tuple(start_by_day),
        tuple(name for name in late_data_days if name in previous_counts),
    )
