"""Catalogue ingestion: select entries, add metadata, write to the landing zone and load the raw tables."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.documents import (
    DOCUMENT_COLUMN,
    TEXT,
    Field,
    build_object_schema,
    output_column,
)
from lakestar.functions.times import to_naive_utc, time_literal
from lakestar.operators.documents import with_document
from lakestar.operators.joins import union_all
from lakestar.operators.ranking import top_rows
from lakestar.sources.landing import LandingZone, extract_feed, extract_folder_date
from lakestar.sources.scratch import checkpoint
from lakestar.sources.tables import Table, create_empty_df
from lakestar.sources.warehouse import Warehouse

LOADED = "loaded"
REJECTED = "rejected"
BLANK = "blank"
FILES_PER_COMMIT = 10_000

# Maps catalogue column names to the source's JSON field names.
JSON_FIELD_NAMES = {
    "model_id": "modelId",
    "created_at": "createdAt",
    "last_modified": "lastModified",
}

_RECORD_ID = Field("record_id", "id", TEXT)


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting catalogue entries: the top ``limit`` by ``sort_by``, optionally filtered by ``tag``.

    A ``limit`` of ``None`` selects all entries, unordered, for a full catalogue extract.
    """

    limit: int | None
    sort_by: str = "downloads"
    descending: bool = True
    tag: str | None = None


DAILY_SELECTIONS = {"models": Selection(1000), "datasets": Selection(500)}


def list_entries(catalog_df: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected entries, with their ``list_position`` if a limit is set.

    Nulls sort last and ties are broken by ascending id.
    """
    if selection.tag is not None:
        catalog_df = catalog_df.filter(F.array_contains("tags", selection.tag))
    if selection.limit is None:
        return catalog_df
    sort_order = F.desc_nulls_last if selection.descending else F.asc_nulls_last
    return top_rows(
        catalog_df, [sort_order(selection.sort_by), F.asc("id")], selection.limit
    )


def with_ingestion_metadata(
    records_df: DataFrame, source: str, run_time: datetime
) -> DataFrame:
    """Add the batch's fetch timestamp and source as metadata columns."""
    fetched_at = to_naive_utc(run_time).isoformat(timespec="microseconds")
    return records_df.withColumns(
        {"_ingested_at": F.lit(fetched_at), "_source": F.lit(source)}
    )


def fetch_records(
    catalog_df: DataFrame, feed: str, run_time: datetime, selection: Selection
) -> DataFrame:
    """Return a feed's selected entries in the landing schema: source field names plus ingestion metadata."""
    entries_df = list_entries(catalog_df, selection).drop("list_position")
    return with_ingestion_metadata(
        entries_df.withColumnsRenamed(JSON_FIELD_NAMES), f"catalog_api_{feed}", run_time
    )


def ingest(
    zone: LandingZone,
    catalog_df: DataFrame,
    feed: str,
    run_time: datetime,
    selection: Selection | None = None,
) -> DataFrame:
    """Write a feed's selection (the daily one by default) to the landing zone and return the records read back."""
    records_df = fetch_records(
        catalog_df, feed, run_time, selection or DAILY_SELECTIONS[feed]
    )
    return zone.read_records(zone.land(records_df, feed, run_time), records_df.schema)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each ``line``, plus a ``reason`` if it is rejected and a ``record_id`` if it has one.

    A line is ``loaded`` if it is exactly one JSON object, ``blank`` if it has only spaces, otherwise ``rejected``.
    """
    line = F.col("line")
    status = (
        F.when(F.col(DOCUMENT_COLUMN).isNotNull(), LOADED)
        .when(F.trim(line) == "", BLANK)
        .otherwise(REJECTED)
    )
    reason = F.when(F.ltrim(line).startswith("{"), "malformed JSON object").otherwise(
        "not a JSON object"
    )
    return with_document(lines_df, "line", build_object_schema(_RECORD_ID)).select(
        *lines_df.columns,
        status.alias("status"),
        F.when(status == REJECTED, reason).alias("reason"),
        output_column(_RECORD_ID),
    )


def load_new_files(
    zone: LandingZone,
    warehouse: Warehouse,
    feed: str,
    load_time: datetime,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Append new landing zone files to the feed's raw table and quarantine their invalid lines.

    A file's rows are committed atomically, so the raw table is the source of truth for what has been loaded: loaded
    files are not reopened, and an interrupted load is safe to rerun. If ``days`` gives an inclusive date range, only
    the folders in that range are listed. A file still counts as loaded after its rows are archived or retracted.

    Returns one row per landed file: ``source_file``, ``feed``, whether it was ``skipped``, and its
    ``loaded_rows``, ``rejected_rows`` and ``blank_rows``.
    """
    warehouse.finish_change()
    raw = warehouse.table(f"raw_{feed}")
    quarantine = warehouse.table(f"rejected_{feed}")
    removed_row_tables = {
        status: warehouse.table(f"{status}_{feed}")
        for status in ("archived", "retracted")
    }
    ledger_df = _update_ledger(
        warehouse.table(f"files_of_{feed}"),
        {LOADED: raw, REJECTED: quarantine, **removed_row_tables},
    )
    is_rejected = F.col("status") == REJECTED
    loaded_files_df = ledger_df.filter(~is_rejected).drop("status").distinct()
    quarantined_files_df = ledger_df.filter(is_rejected).drop("status")
    flagged_files_df = zone.files(feed, days).join(
        loaded_files_df.withColumn("skipped", F.lit(True)), "source_file", "left"
    )
    files_df = checkpoint(flagged_files_df.fillna(False, "skipped"))
    batch_counts = [
        _load_lines(
            zone.read_lines(locations), raw, quarantine, quarantined_files_df, load_time
        )
        for locations in _batches(files_df.filter(~F.col("skipped")))
    ]
    return files_df.join(union_all(batch_counts), "source_file", "left").select(
        "source_file",
        F.lit(feed).alias("feed"),
        "skipped",
        *(
            F.zeroifnull(status).alias(f"{status}_rows")
            for status in (LOADED, REJECTED, BLANK)
        ),
    )


def _update_ledger(ledger: Table, tables: Mapping[str, Table]) -> DataFrame:
    """Update and return the ledger: one (``source_file``, ``status``) row for each table containing the file's lines.

    The ledger's metadata tracks which writes to ``tables`` it has processed, so each write is read once and an
    interrupted run cannot leave the ledger inconsistent with the tables. Compacting a table triggers a full rebuild.
    """
    writes = {status: table.writes() for status, table in tables.items()}
    processed_writes = ledger.note()
    is_incremental = processed_writes.keys() == writes.keys() and all(
        set(processed_writes[status]) <= set(writes[status]) for status in tables
    )
    entries = [create_empty_df(ledger.spark, "source_file string, status string")]
    for status, table in tables.items():
        if new_writes := set(writes[status]) - set(
            processed_writes[status] if is_incremental else ()
        ):
            entries.append(
                table.read_writes(new_writes)
                .select("source_file", F.lit(status).alias("status"))
                .distinct()
            )
    target = ledger.noting(writes)
    return (target.append if is_incremental else target.overwrite)(
        union_all(entries)
    ).read()


def _batches(files_df: DataFrame) -> Iterator[list[str]]:
    """Yield file locations in batches of at most ``FILES_PER_COMMIT``."""
    while True:
        batch = [
            location
            for (location,) in files_df.select("location")
            .orderBy("location")
            .take(FILES_PER_COMMIT)
        ]
        yield batch
        if len(batch) < FILES_PER_COMMIT:
            return
        files_df = files_df.filter(F.col("location") > batch[-1])


def _load_lines(
    lines_df: DataFrame,
    raw: Table,
    quarantine: Table,
    quarantined_files_df: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Write a batch of complete files to the raw and quarantine tables and return line counts by file and status."""
    status = F.col("status")
    classified_df = (
        classify_lines(lines_df)
        .withColumn("ingested_at", time_literal(load_time))
        .drop("record_id")
        .persist()
    )
    try:
        # Write rejected lines first, skipping files that are already quarantined. If the job fails between the two
        # writes, the files still count as new and the retry appends only the missing rows.
        rejected_df = classified_df.filter(status == REJECTED).join(
            quarantined_files_df, "source_file", "left_anti"
        )
        quarantine.append(
            rejected_df.select("source_file", "line", "reason", "ingested_at")
        )
        raw.append(
            classified_df.filter(status == LOADED).selectExpr(
                "line as raw_data", "ingested_at", "source_file"
            )
        )
        status_counts = [
            F.count_if(status == name).alias(name) for name in (LOADED, REJECTED, BLANK)
        ]
        return checkpoint(classified_df.groupBy("source_file").agg(*status_counts))
    finally:
        classified_df.unpersist()


def summarize_days(zone: LandingZone, first: date, last: date) -> DataFrame:
    """Count the landed files, lines, records and distinct ids per feed and day in a date range."""
    lines_df = classify_lines(zone.read_days(first, last))
    path = F.col("source_file")
    return lines_df.groupBy(
        extract_feed(path).alias("feed"), extract_folder_date(path).alias("folder_date")
    ).agg(
        F.count_distinct(path).alias("file_count"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("status") == LOADED).alias("record_count"),
        F.count_distinct("record_id").alias("distinct_ids"),
    )
