"""Archival of superseded records from the raw table that staging reads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.times import time_literal
from lakestar.operators.ranking import first_per_key
from lakestar.plans.staging import MODEL_ID, parse_keyed_rows, latest_first_order
from lakestar.session import run_concurrently
from lakestar.sizing import broadcast_if_small
from lakestar.sources.inputs import RAW_COLUMNS
from lakestar.sources.scratch import materialize
from lakestar.sources.tables import ROW_ID_COLUMNS, with_row_location
from lakestar.sources.warehouse import Warehouse


def archive_models(warehouse: Warehouse, cutoff: datetime) -> int:
    """Move raw model records ingested before ``cutoff`` to ``archived_models`` and return the number of rows moved.

    One copy of each model's latest record is retained, so staging output is unchanged. Rows with a null ingestion
    time are also retained; old rows without a model ID are always archived. The archive is append-only, and only the
    raw table's writes that contain old rows are replaced. Both tables are committed together, so an interrupted run
    is safe to retry.
    """
    is_old = F.col("ingested_at") < time_literal(cutoff)
    with warehouse.changing_together() as get_table:
        raw_table = get_table("raw_models")
        raw = with_row_location(raw_table.read())
        old_rows = raw.filter(is_old)
        retained = materialize(_get_old_rows_to_retain(raw, is_old))
        archive_count = old_rows.count() - retained.count()
        if archive_count:
            superseded = old_rows.join(
                broadcast_if_small(retained.select(ROW_ID_COLUMNS)),
                ROW_ID_COLUMNS,
                "left_anti",
            )
            writes = raw_table.writes_of(old_rows)
            remaining = (
                raw_table.read_writes(writes)
                .filter(~is_old.eqNullSafe(True))
                .union(retained.select(*RAW_COLUMNS))
            )
            run_concurrently(
                warehouse.spark,
                lambda: get_table("archived_models").append(
                    superseded.select(*RAW_COLUMNS)
                ),
                lambda: raw_table.noting(raw_table.note()).replace_writes(
                    remaining, writes
                ),
            )
    return archive_count


def _get_old_rows_to_retain(raw: DataFrame, is_old: Column) -> DataFrame:
    """Return the old rows that are the latest record for their model.

    Newer rows always outrank old ones, so their payload does not need to be shuffled.
    """
    candidates = parse_keyed_rows(raw, [MODEL_ID]).withColumn(
        "raw_data", F.when(is_old, F.col("raw_data"))
    )
    return (
        first_per_key(candidates, ["model_id"], latest_first_order())
        .filter(is_old)
        .drop("model_id")
    )
