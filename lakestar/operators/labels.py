"""Label decoding for queries that compute many counts at once."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_labels(
    df: DataFrame, label_columns: Sequence[str], labels: Sequence[Sequence[str]]
) -> DataFrame:
    """Replace the ``number`` column with ``label_columns``, populated from the entry of ``labels`` at that index.

    Only the index is shuffled, and the labels are embedded as a literal to avoid a join.
    """
    row_labels = F.from_json(F.lit(json.dumps(labels)), "array<array<string>>")[
        F.col("number")
    ]
    return df.select(
        *(row_labels[index].alias(name) for index, name in enumerate(label_columns)),
        "*"
    ).drop("number")
