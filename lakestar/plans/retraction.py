"""Retract faulty source files from a built warehouse.

Only the affected models, authors and daily fact partitions are recomputed. All tables are updated atomically, so an
interrupted retraction can be rerun and produces the same tables and the same log.
"""

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import (
    to_epoch_micros,
    to_naive_utc,
    from_epoch_micros,
    time_literal,
)
from lakestar.operators.compare import compare_by_key
from lakestar.operators.increments import day_partition_key
from lakestar.operators.joins import lookup_join, union_all
from lakestar.operators.merge import upsert
from lakestar.operators.ranking import first_per_matching_key
from lakestar.plans.dimensions import author_dimension
from lakestar.plans.facts import build_daily_activity
from lakestar.plans.staging import (
    MIN_DOWNLOADS,
    MODEL_ID,
    parse_keyed_rows,
    latest_first_order,
    stage_models,
)
from lakestar.plans.tagging import tag_models
from lakestar.session import run_concurrently
from lakestar.sizing import broadcast_if_small, is_broadcastable
from lakestar.sources.inputs import RAW_COLUMNS
from lakestar.sources.scratch import materialize
from lakestar.sources.tables import (
    ROW_ID_COLUMNS,
    Table,
    with_row_location,
    create_empty_df,
)
from lakestar.sources.warehouse import Warehouse

ACTIVE, ARCHIVE = "raw_models", "archived_models"
CHANGES_SCHEMA = (
    "table_name string, row_key string, change_type string, old_downloads bigint, new_downloads bigint, "
    "changed_columns string"
)

TableResolver = Callable[[str], Table]

_log = logging.getLogger(__name__)


def retract_files(
    warehouse: Warehouse, paths: Collection[str], run_time: datetime
) -> DataFrame:
    """Move the raw model rows loaded from ``paths`` to ``retracted_models``, and restate the downstream tables.

    A path that ends in a slash matches all files under that folder. Staged and tagged models, the author dimension and
    the daily fact, where they exist, are recomputed from the remaining rows: a retracted record is replaced by an older
    one, restored from the archive if needed. The other dimensions are updated by the next build. The activity fact and
    the snapshots record the state at past runs and are left unchanged.

    Returns the rows this call appended to ``retraction_log``: one per ``table_name`` and ``row_key`` that was
    ``added``, ``removed`` or ``changed``. If no row matches the paths, no table is written.
    """
    is_faulty = _matches_source_paths(paths)
    changes = [create_empty_df(warehouse.spark, CHANGES_SCHEMA)]
    audit_columns = {"retracted_at": time_literal(run_time)}
    with warehouse.changing_together() as table:
        source_tables = [ACTIVE, ARCHIVE] if ARCHIVE in warehouse else [ACTIVE]
        history = union_all(
            with_row_location(warehouse[name]).withColumn("_home", F.lit(name))
            for name in source_tables
        )
        faulty = history.filter(is_faulty)
        remaining = history.filter(~is_faulty)
        if faulty.isEmpty():
            _log.warning("no raw row is left to retract from %s", ", ".join(paths))
            return changes[0].withColumns(audit_columns)

        models = materialize(
            parse_keyed_rows(faulty, [MODEL_ID]).select("model_id").distinct()
        )
        successors = materialize(
            first_per_matching_key(
                parse_keyed_rows(remaining, [MODEL_ID]), models, latest_first_order()
            )
        )
        model_changes, fact_changes, _ = run_concurrently(
            warehouse.spark,
            partial(
                _restate_models,
                table,
                models,
                successors.select(*RAW_COLUMNS),
                run_time,
            ),
            partial(
                _restate_days,
                table("fact_model_daily"),
                faulty,
                remaining.select(*RAW_COLUMNS),
            ),
            partial(_quarantine_and_restore, table, is_faulty, faulty, successors),
        )
        change_log = materialize(
            union_all([*changes, *model_changes, *fact_changes]).withColumns(
                audit_columns
            )
        )
        table("retraction_log").append(change_log)
    return change_log


def _matches_source_paths(paths: Collection[str]) -> Column:
    source_file = F.col("source_file")
    prefix_matches = (
        source_file.startswith(path) for path in paths if path.endswith("/")
    )
    return source_file.isNotNull() & reduce(
        or_, prefix_matches, source_file.isin(list(paths))
    )


def _quarantine_and_restore(
    table: TableResolver, is_faulty: Column, faulty: DataFrame, successors: DataFrame
) -> None:
    """Quarantine the faulty rows, and restore the archived records that are now the latest for their model."""
    active = table(ACTIVE)
    archive = table(ARCHIVE)
    is_archived = F.col("_home") == ARCHIVE
    restored = successors.filter(is_archived).select(faulty.columns)
    table("retracted_models").append(faulty.select(*RAW_COLUMNS))

    writes = active.writes_of(faulty.filter(~is_archived))
    rows = (
        active.read_writes(writes)
        .filter(~is_faulty)
        .union(restored.select(*RAW_COLUMNS))
    )
    active.noting(active.note()).replace_writes(rows, writes)

    if archive.exists() and (
        writes := archive.writes_of(faulty.filter(is_archived).union(restored))
    ):
        valid_rows = with_row_location(archive.read_writes(writes)).filter(~is_faulty)
        rows = valid_rows.join(
            broadcast_if_small(restored.select(ROW_ID_COLUMNS)),
            ROW_ID_COLUMNS,
            "left_anti",
        )
        archive.replace_writes(rows.select(*RAW_COLUMNS), writes)


def _restate_models(
    table: TableResolver, models: DataFrame, newest: DataFrame, run_time: datetime
) -> list[DataFrame]:
    """Restage ``models`` from their ``newest`` raw rows, as of the last staging run, and recompute their authors."""
    staged_table = table("stg_models")
    tagged_table = table("int_models_tagged")
    labs = table("major_labs")
    if not staged_table.exists():
        return []
    (built_at,) = staged_table.read().select("loaded_at").first() or (
        to_naive_utc(run_time),
    )
    apply_tags = partial(
        tag_models,
        run_date=built_at.date(),
        major_labs=labs.read() if labs.exists() else None,
    )

    before, unaffected = _split_by_keys(staged_table, models)
    after = materialize(
        stage_models(newest, built_at, _get_min_downloads(staged_table))
    )
    # Three writes read these rows. Materialize them unless the join is broadcast, to avoid repeating the shuffle.
    staged = (
        unaffected if is_broadcastable(models) else materialize(unaffected)
    ).unionByName(after)
    authors = materialize(
        before.unionByName(after).select("author").dropna().distinct()
    )
    *_, author_changes = run_concurrently(
        staged_table.spark,
        lambda: staged_table.noting(staged_table.note()).overwrite(staged),
        lambda: tagged_table.exists() and tagged_table.overwrite(apply_tags(staged)),
        lambda: _restate_authors(table("dim_authors"), authors, apply_tags(staged)),
    )
    return [
        _changes("stg_models", before, after, "model_id", "downloads_count"),
        *author_changes,
    ]


def _restate_authors(
    dimension: Table, authors: DataFrame, tagged: DataFrame
) -> list[DataFrame]:
    """Recompute the aggregates for ``authors``. With soft deletes, an author with no models is marked inactive."""
    if not dimension.exists():
        return []
    before, unaffected = _split_by_keys(dimension, authors.toDF("author_name"))
    after = author_dimension(
        lookup_join(tagged, authors, "author", "model_id", "left_semi")
    )
    if "is_active" in before.columns:
        inactive = before.withColumn("is_active", F.lit(False))
        after = upsert(
            inactive, after.withColumn("is_active", F.lit(True)), ["author_key"]
        )
    after = materialize(after)
    dimension.overwrite(unaffected.unionByName(after))
    return [_changes("dim_authors", before, after, "author_name", "total_downloads")]


def _restate_days(
    fact: Table, faulty: DataFrame, remaining: DataFrame
) -> list[DataFrame]:
    """Rebuild the partitions for days on which a faulty row was ingested. Other partitions are not rewritten."""
    if not fact.exists():
        return []
    ingested_at = F.col("ingested_at")
    partition_key = day_partition_key("ingested_at")
    first_day_start = to_epoch_micros(
        F.min(ingested_at).cast("date").cast("timestamp_ntz")
    )
    days, start_micros = (
        faulty.filter(ingested_at.isNotNull())
        .agg(F.collect_set(partition_key), first_day_start)
        .first()
    )
    if not days:
        return []
    # The timestamp bound is implied by the day filter, but unlike that filter it can be pushed down to the file scan.
    affected_rows = remaining.filter(
        (ingested_at >= from_epoch_micros(start_micros)) & partition_key.isin(days)
    )
    before = fact.read(days)
    after = materialize(build_daily_activity(affected_rows, _get_min_downloads(fact)))
    fact.noting(fact.note()).replace_partitions(after, days)
    return [
        _changes("fact_model_daily", before, after, "activity_id", "downloads_count")
    ]


def _get_min_downloads(table: Table) -> int:
    """Return the download threshold that the table was built with."""
    return table.note().get("settings", {}).get("min_downloads", MIN_DOWNLOADS)


def _split_by_keys(table: Table, keys: DataFrame) -> list[DataFrame]:
    """Split a table into the rows that match ``keys`` and those that do not."""
    df = table.read()
    lookup_keys = broadcast_if_small(keys)
    return [
        df.join(lookup_keys, keys.columns, how).select(df.columns)
        for how in ("left_semi", "left_anti")
    ]


def _changes(
    table_name: str,
    before: DataFrame,
    after: DataFrame,
    key: str,
    downloads_column: str,
) -> DataFrame:
    return compare_by_key(
        before, after, key, [column for column in before.columns if column != key]
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("row_key"),
        "change_type",
        F.col("old")[downloads_column].alias("old_downloads"),
        F.col("new")[downloads_column].alias("new_downloads"),
        "changed_columns",
    )
