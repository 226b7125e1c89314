"""Helpers for passing input columns through an operator without name collisions.

An operator's output columns replace input columns of the same name. All other columns pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct, so an operator can safely use any other column name."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``row``, followed by ``result_columns``, which replace fields of the same name."""
    replaced_columns = {name.lower() for name in result_columns}
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *result_columns
    )


def row_join_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null join key that uses a text hash to distinguish rows with duplicate or null ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    ).alias("identity")


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.zeroifnull(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
