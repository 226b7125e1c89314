"""Seeds: manually maintained lookup tables, stored as CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark always reads an unquoted empty field as null, but preserves a quoted one as an empty string
# only if nullValue is non-empty. This sentinel should never appear in a file.
_NULL_SENTINEL = "\x00null\x00"


def write_seed(df: DataFrame, path: str) -> None:
    """Write a seed table as CSV, with nulls as unquoted empty fields and empty strings as quoted ones."""
    df.write.options(**_CSV_OPTIONS).csv(str(path))


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed table. A header or value that does not match ``schema`` fails the job that reads it."""
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _NULL_SENTINEL,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(str(path))
    )
