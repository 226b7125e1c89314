"""The warehouse catalog: table locations, layers and partitioning."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lakestar.functions.audit import build_audit_columns
from lakestar.session import run_concurrently
from lakestar.sources.files import Journal
from lakestar.sources.inputs import FEEDS, RAW_SCHEMA, Inputs
from lakestar.sources.tables import Table

FACT_TABLE = "fact_model_activity"
DEFAULT_LAYER = "default"
# If a table's commit metadata has this key, audit columns for that run time are added on read.
AUDITED_AT = "audited_at"

LAYERS = {
    DEFAULT_LAYER: ("task_categories", "major_labs"),
    "raw": ("raw_models", "raw_datasets", "archived_models"),
    "staging": ("stg_models", "stg_datasets"),
    "intermediate": ("int_models_tagged",),
    "snapshots": (
        "scd_dim_models",
        "scd_dim_authors",
        "scd_models_nightly",
        "scd_model_popularity",
    ),
    "marts": (
        "dim_authors",
        "dim_tasks",
        "dim_models",
        "dim_datasets",
        "dim_date",
        "bridge_model_tags",
        FACT_TABLE,
        "fact_model_daily",
        "fact_model_fetches",
        "fact_dataset_daily",
        "daily_activity_sketches",
    ),
    "audit": (
        "check_results",
        "check_violations",
        "source_freshness",
        "rejected_models",
        "rejected_datasets",
        "retracted_models",
        "retraction_log",
        "files_of_models",
        "files_of_datasets",
        "bad_raw_rows",
    ),
}

PARTITION_COLUMNS = {
    "scd_dim_models": "is_current",
    "scd_dim_authors": "is_current",
    FACT_TABLE: "activity_date",
    "fact_model_daily": "activity_date",
    "fact_model_fetches": "fetch_date",
    "fact_dataset_daily": "activity_date",
    "check_results": "run_id",
}


def get_layer(name: str) -> str:
    """Return the layer a table belongs to, falling back to the default layer."""
    return next(
        (layer for layer, names in LAYERS.items() if name in names), DEFAULT_LAYER
    )


class Warehouse:
    """A catalog of tables under ``<root>/<layer>/<name>``. Read a table with ``warehouse["dim_models"]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}
        self._changes = Journal(spark, f"{self.root}/_changes")
        self._finishing = Lock()

    def table(self, name: str) -> Table:
        """Return a handle to the named table with its configured layer and partitioning. It need not exist yet."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark,
                f"{self.root}/{get_layer(name)}/{name}",
                PARTITION_COLUMNS.get(name),
            )
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        table = self.table(name)
        df = table.read()
        run_time = table.note().get(AUDITED_AT)
        return (
            df.withColumns(build_audit_columns(name, datetime.fromisoformat(run_time)))
            if run_time
            else df
        )

    def names(self) -> list[str]:
        """Return the names of existing tables across all layers."""
        return [name for names in LAYERS.values() for name in names if name in self]

    def raw_history(self, feed: str) -> DataFrame:
        """Return all raw rows of a feed, including archived rows."""
        active_df = self[f"raw_{feed}"]
        archive_name = f"archived_{feed}"
        return (
            active_df.unionByName(self[archive_name])
            if archive_name in self
            else active_df
        )

    def raw_feeds(self) -> dict[str, DataFrame]:
        """Return the ``raw_history`` of both feeds, keyed by feed name."""
        return {feed: self.raw_history(feed) for feed in FEEDS}

    def raw_tables(self) -> dict[str, Table]:
        """Return both raw tables, excluding archives, for jobs that process their writes incrementally."""
        return {feed: self.table(f"raw_{feed}") for feed in FEEDS}

    def adopt_raw_tables(self, inputs: Inputs) -> None:
        """Initialize the raw tables by registering the historical data in ``inputs`` without copying it."""
        for feed in FEEDS:
            self.table(f"raw_{feed}").adopt(inputs.path(f"raw_{feed}"), RAW_SCHEMA)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name).overwrite(df).read()

    @contextmanager
    def changing_together(self) -> Iterator[Callable[[str], Table]]:
        """Open a multi-table transaction and yield a lookup function like ``table``. Each table may be written once.

        Reads inside the block do not see pending writes. On exit, all writes are recorded in one journal entry and then
        committed. A failure before that entry changes nothing; after it, ``finish_change`` rolls the writes forward.
        """
        self.finish_change()
        pending_commits = {}

        def stage_commit(name: str, version: int, manifest: dict) -> None:
            if name in pending_commits:
                raise ValueError(f"{name} is written twice in one change")
            pending_commits[name] = version, manifest

        yield lambda name: self.table(name).deferring(partial(stage_commit, name))
        if pending_commits:
            self._changes.add(self._changes.latest() + 1, pending_commits)
            self.finish_change()

    def finish_change(self) -> None:
        """Roll forward the latest multi-table transaction if it was interrupted. Jobs call this before writing."""
        with self._finishing:
            if transaction_id := self._changes.latest():
                for name, (version, manifest) in self._changes.read(
                    transaction_id
                ).items():
                    self.table(name).enact(version, manifest)

    def create_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view of the same name."""
        for name in self.names():
            self[name].createOrReplaceTempView(name)


class LiveWarehouse(Warehouse):
    """A warehouse published in atomic releases, so that readers never see a mix of old and new tables.

    An instance is pinned to the release that was current at its creation, or to the last one it published.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._releases = Journal(spark, f"{root}/_releases")
        self.release = self._releases.latest()
        self._copies: dict[str, dict] = (
            self._releases.read(self.release) if self.release else {}
        )

    def __contains__(self, name: str) -> bool:
        return name in self._copies

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(f"{name} has not been published to {self.root}")
        return self.table(name).read(version=self._copies[name]["version"])

    def publish(self, sandbox: Warehouse, names: Iterable[str]) -> None:
        """Copy tables from ``sandbox``, then publish them atomically as a new release."""
        tasks = {
            name: partial(
                _sync_table,
                sandbox.table(name),
                self.table(name),
                self._copies.get(name),
            )
            for name in names
        }
        release_manifest = self._copies | dict(
            zip(tasks, run_concurrently(self.spark, *tasks.values()), strict=True)
        )
        self._releases.add(self.release + 1, release_manifest)
        self.release, self._copies = self.release + 1, release_manifest


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` for reading, pinned to its current release if one has been published."""
    live = LiveWarehouse(spark, root)
    return live if live.release else Warehouse(spark, root)


def _sync_table(source: Table, target: Table, last_copy: dict | None) -> dict:
    """Sync ``source`` to ``target``, copying only changed partitions if ``target`` still matches ``last_copy``."""
    target_unchanged = (
        last_copy is not None and last_copy["version"] == target.version()
    )
    writes = source.partition_writes()
    if (
        target_unchanged
        and source.partition_by
        and source.columns() == target.columns()
    ):
        prev_writes = last_copy["source_writes"]
        changed_partitions = [
            name
            for name in writes.keys() | prev_writes.keys()
            if writes.get(name) != prev_writes.get(name)
        ]
        target.replace_partitions(
            source.read(changed_partitions), changed_partitions, clustered=True
        )
    else:
        target.overwrite(source.read())
    return {"version": target.version(), "source_writes": writes}
