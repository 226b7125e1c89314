"""Model version history (SCD Type 2) built from a stream of raw model rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.documents import with_fields
from lakestar.operators.ordered import with_next_value
from lakestar.plans import staging
from lakestar.streaming.changes import ChangeLog
from lakestar.streaming.job import StatefulJob

_VERSION_FIELDS = (staging.TASK, staging.LIBRARY, staging.DOWNLOADS)


class ModelVersions(StatefulJob):
    """Maintains one version per model and last-modified timestamp, using the earliest ingested values.

    Each version is valid until the next one starts. ``valid_to`` is derived at read time, so a late record with a
    new timestamp splits an existing validity interval without rewriting any stored rows.
    """

    def history(self) -> ChangeLog:
        """Return the change log of versions, keyed by model and last-modified timestamp."""
        return self.change_log("model_versions", "model_id", "valid_from")

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = staging.parse_keyed_rows(stream, [staging.MODEL_ID, staging.UPDATED])
        versions = records.groupBy("model_id", F.col("updated_at").alias("valid_from"))
        return versions.agg(staging.earliest_raw_row().alias("raw"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        records = with_fields(
            batch.select("model_id", "valid_from", "raw.*"),
            *_VERSION_FIELDS,
            spread=False,
        )
        columns = [
            "model_id",
            "valid_from",
            *(field.column for field in _VERSION_FIELDS),
            "ingested_at",
        ]
        self.history().add(records.select(columns), batch_id)

    def result(self) -> DataFrame:
        return with_next_value(
            self.history().read(), ["model_id"], "valid_from", "valid_to"
        ).select(
            "model_id",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *(field.column for field in _VERSION_FIELDS),
            F.col("ingested_at").alias("first_ingested_at"),
        )
