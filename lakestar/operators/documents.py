"""Schema-on-read for JSON string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.documents import (
    DOCUMENT_COLUMN,
    Field,
    build_object_schema,
    output_column,
    parse_enveloped,
    sole_object,
)
from lakestar.sizing import repartition_for_parsing


def with_document(
    df: DataFrame, json_column: str, schema: str, spread: bool = True
) -> DataFrame:
    """Parse ``json_column`` with ``schema`` into ``document``, which is null unless it is exactly one JSON object.

    The value is produced by exploding a one-element array. Spark cannot push a filter through the generator, so it
    cannot duplicate the parse in the filter and each string is parsed only once. ``spread`` repartitions the input
    across cores, which is unnecessary if it has just been shuffled.
    """
    input_df = repartition_for_parsing(df) if spread else df
    parsed = input_df.withColumn("_envelope", parse_enveloped(json_column, schema))
    return parsed.withColumn(
        DOCUMENT_COLUMN, F.explode(F.array(sole_object("_envelope")))
    ).drop("_envelope")


def with_fields(df: DataFrame, *fields: Field, spread: bool = True) -> DataFrame:
    """Add a typed column per field, parsing ``raw_data`` once. If it is not a JSON object, all fields are missing."""
    parsed = with_document(df, "raw_data", build_object_schema(*fields), spread)
    return parsed.select("*", *map(output_column, fields)).drop(DOCUMENT_COLUMN)
