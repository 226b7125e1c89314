"""Audit columns that record which run built each row."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.times import time_literal

AUDIT_COLUMNS = ("loaded_at", "model_name_audit")


def build_audit_columns(table_name: str, run_time: datetime) -> dict[str, Column]:
    """Return the ``AUDIT_COLUMNS`` expressions for a table built at ``run_time``."""
    return dict(
        zip(AUDIT_COLUMNS, (time_literal(run_time), F.lit(table_name)), strict=True)
    )
