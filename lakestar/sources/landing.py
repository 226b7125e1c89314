"""The landing zone: JSON Lines files under ``bronze/<feed>/year=YYYY/month=MM/day=DD/``.

A landed file is identified by its path relative to the zone root. It is stored either as a single file or, to allow
parallel writes, as part files in a ``file=<escaped path>`` folder within its date partition. A path that is not
usable as a folder name is replaced by its hash, and the mapping is recorded in the ``_paths`` table.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.functions.times import date_range, to_naive_utc
from lakestar.session import run_concurrently
from lakestar.sizing import broadcast_if_small
from lakestar.sources.files import (
    BATCH_BYTES,
    Folder,
    create_file_stream_reader,
    without_wildcards,
)
from lakestar.sources.inputs import FEEDS
from lakestar.sources.tables import create_empty_df

_DAY_FOLDER_PATTERN = r"^bronze/[^/]+/year=(\d{4})/month=(\d\d)/day=(\d\d)/"
_DATE_PART_GROUPS = {"year": 1, "month": 2, "day": 3}
_PARTS_FOLDER_PREFIX = "file="
_PATHS_TABLE = "_paths"
_BATCHES = "_batches"
_DRAFTED = ".drafted"
_COMPLETE = ".complete"
_BATCH_NAME_PATTERN = r"/([a-z]+_\d{8}_\d{6})(_\d+_\d+)?\.json\z"
# File systems limit file names to 255 bytes.
_MAX_ESCAPED_PATH_LENGTH = 240
# Spark's text reader drops a byte-order mark at the start of a file. This prefix preserves it in part files.
_ESCAPE_PREFIX = "\u2060"
_JSON_LINES_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def day_folder(feed: str, day: date) -> str:
    """Return the path of a feed's date partition, relative to the zone root."""
    return f"bronze/{feed}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def extract_feed(path: Column) -> Column:
    """Extract the feed name from a landing path, or null if no feed matches."""
    return F.coalesce(
        *(F.when(path.startswith(f"bronze/{feed}/"), feed) for feed in FEEDS)
    )


def extract_folder_date(path: Column) -> Column:
    """Extract the partition date from a landing path, or null if it is missing or invalid."""
    date_parts = [
        F.regexp_extract(path, _DAY_FOLDER_PATTERN, group)
        for group in _DATE_PART_GROUPS.values()
    ]
    return F.concat_ws("-", *date_parts).try_cast("date")


def _get_batch_location(feed: str, run_time: datetime) -> tuple[str, str]:
    """Return a batch's folder and file name prefix."""
    run_time = to_naive_utc(run_time)
    return day_folder(feed, run_time), f"{feed}_{run_time:%Y%m%d_%H%M%S}"


def _encode_parts_folder_name(path: Column) -> Column:
    """Return the path if it is usable as a folder name, otherwise its hash. Escaping at most triples the length."""
    max_length = F.length(path) + 2 * F.length(F.regexp_replace(path, r"[\w.-]+", ""))
    return F.when(
        (max_length <= _MAX_ESCAPED_PATH_LENGTH) & path.rlike(r"^[ -~]*\z"), path
    ).otherwise(F.sha2(path, 256))


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _strip_escape_prefix(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    unescaped_line = F.regexp_replace(
        line, f"^{_ESCAPE_PREFIX}(?={_ESCAPE_PREFIX}*\ufeff)", ""
    )
    return lines_df.withColumn(
        "line", F.when(line.startswith(_ESCAPE_PREFIX), unescaped_line).otherwise(line)
    )


class LandingZone:
    """Append-only storage for landed files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def land(self, records_df: DataFrame, feed: str, run_time: datetime) -> list[str]:
        """Write one JSON object per record, including null fields, to ``<feed>_YYYYMMDD_HHMMSS*.json``.

        A batch is identified by its feed and run time, to the second. Retries are idempotent: an interrupted batch is
        resumed and a completed one is left unchanged. Returns the paths of the batch's files.
        """
        for _ in self.land_in_steps(records_df, feed, run_time):
            pass
        folder, batch = _get_batch_location(feed, run_time)
        return [
            f"{self._root.path}/{folder}/{name}"
            for name in self._root.list(folder)
            if name.startswith(batch)
        ]

    def land_in_steps(
        self, records_df: DataFrame, feed: str, run_time: datetime
    ) -> Iterator[str]:
        """Land a batch, yielding each file's path once it is in its date partition. Safe to interrupt at any point.

        Files are staged outside ``bronze/`` and a marker records the staging folder. They are then moved one by one,
        and a second marker completes the batch. This avoids atomic folder renames, which object stores do not support.
        Between the two markers, ``files`` and ``read_days`` exclude the entire batch.
        """
        folder, batch = _get_batch_location(feed, run_time)
        staged_marker, complete_marker = (
            f"{_BATCHES}/{batch}{state}" for state in (_DRAFTED, _COMPLETE)
        )
        if self._root.exists(complete_marker):
            return
        if not self._root.exists(staged_marker):
            staging_dir = f"_drafts/{batch}-{uuid.uuid4().hex}"
            records_df.write.options(
                ignoreNullFields=False, **_JSON_LINES_OPTIONS
            ).json(f"{self._root.path}/{staging_dir}")
            self._root.create_text(staged_marker, staging_dir)
        staging_dir = self._root.read_text(staged_marker)
        for name in self._root.list(staging_dir):
            if match := re.fullmatch(r"part-(\d+)-.*-c(\d+)\.json", name):
                suffix = (
                    f"_{match[1]}_{match[2]}" if int(match[1]) or int(match[2]) else ""
                )
                # Where a move is a copy followed by a delete, a failure in between leaves the file in both places.
                if not self._root.exists(target := f"{folder}/{batch}{suffix}.json"):
                    self._root.move(f"{staging_dir}/{name}", target)
                yield target
        self._root.create_text(complete_marker, staging_dir)

    def restore(self, lines_df: DataFrame) -> None:
        """Restore landed files from archived lines (``file_path``, ``line_no``, ``line``).

        Duplicate copies of a line (same path and line number) are written once. The files must not already exist in
        the zone, and no stream may read the zone during the restore.
        """
        paths_df = lines_df.select(F.col("file_path").alias("path")).distinct()
        hashed_df = paths_df.select(
            _encode_parts_folder_name(F.col("path")).alias("source_file"), "path"
        ).filter("source_file != path")

        def write_hashed_paths() -> None:
            if not hashed_df.isEmpty():
                hashed_df.write.mode("append").parquet(
                    f"{self._root.path}/{_PATHS_TABLE}/rows"
                )

        run_concurrently(
            self.spark,
            write_hashed_paths,
            *(partial(self._restore_feed, lines_df, feed) for feed in FEEDS),
        )

    def _restore_feed(self, lines_df: DataFrame, feed: str) -> None:
        path, line = F.col("file_path"), F.col("line")
        deduped_df = (
            lines_df.filter(path.startswith(f"bronze/{feed}/"))
            .select(path, "line_no", line)
            .distinct()
        )
        escaped_line = F.when(
            line.contains("\ufeff"),
            F.regexp_replace(line, f"^(?={_ESCAPE_PREFIX}*\ufeff)", _ESCAPE_PREFIX),
        )
        partitioned_df = deduped_df.hint("rebalance", "file_path").select(
            *(
                F.regexp_extract(path, _DAY_FOLDER_PATTERN, group).alias(part)
                for part, group in _DATE_PART_GROUPS.items()
            ),
            _encode_parts_folder_name(path).alias("file"),
            "line_no",
            escaped_line.otherwise(line).alias("line"),
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *_DATE_PART_GROUPS, "file", "line_no"
        ).drop("line_no")
        sorted_df.write.mode("append").partitionBy(*_DATE_PART_GROUPS, "file").text(
            f"{self._root.path}/bronze/{feed}"
        )

    def day_folders(
        self, start_date: date, end_date: date, feeds: Sequence[str] = FEEDS
    ) -> list[str]:
        """Return the paths of existing date partitions in the inclusive range, without listing any others."""
        folders = [
            day_folder(feed, day)
            for feed in feeds
            for day in date_range(start_date, end_date)
        ]
        return [
            f"{self._root.path}/{folder}"
            for folder in folders
            if self._root.exists(folder)
        ]

    def files(self, feed: str, date_bounds: Sequence[date] | None = None) -> DataFrame:
        """List a feed's files as ``source_file`` and ``location``, optionally within inclusive ``date_bounds``.

        No files are opened. Files from incomplete batches are excluded.
        """

        def list_files() -> DataFrame:
            if date_bounds:
                locations = self.day_folders(*date_bounds, [feed])
            else:
                locations = (
                    [f"{self._root.path}/bronze/{feed}"]
                    if self._root.exists(f"bronze/{feed}")
                    else []
                )
            return self._read(
                self.spark.read.format("binaryFile"), locations, "path string"
            )

        files_df = self._without_unfinished_batches(list_files)
        location = F.regexp_replace(
            "path", rf"(/{_PARTS_FOLDER_PREFIX}[^/]+)/[^/]+\z", "$1"
        )
        return files_df.select("source_file", location.alias("location")).distinct()

    def read_lines(self, locations: Sequence[str]) -> DataFrame:
        """Read the given files or folders as text, returning ``line`` and ``source_file``."""
        return _strip_escape_prefix(
            self._read(
                self.spark.read.format("text").schema("line string"),
                locations,
                "line string",
            )
        )

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the lines of all feeds in the inclusive date range, excluding incomplete batches."""
        return self._without_unfinished_batches(
            lambda: self.read_lines(self.day_folders(start_date, end_date))
        )

    def stream_lines(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream ``line`` and ``source_file`` for the whole zone, processing each file once.

        A file is picked up as soon as it lands, even if its batch is incomplete.
        """
        lines_df = create_file_stream_reader(
            self.spark, "line string", batch_bytes
        ).text(f"{self._root.path}/bronze")
        return _strip_escape_prefix(self._with_source_file(lines_df))

    def read_records(self, locations: Sequence[str], schema: StructType) -> DataFrame:
        """Read records written by ``land`` from the given files or folders, adding ``source_file``."""
        reader = (
            self.spark.read.format("json")
            .schema(schema)
            .options(mode="FAILFAST", **_JSON_LINES_OPTIONS)
        )
        return self._read(reader, locations, schema.toDDL())

    def _without_unfinished_batches(
        self, list_files: Callable[[], DataFrame]
    ) -> DataFrame:
        """Exclude incomplete batches, including any that complete mid-listing and so may be only partly listed."""
        completed = self._batches(_COMPLETE)
        df = list_files()
        incomplete = sorted(self._batches(_DRAFTED) - completed)
        return (
            df.filter(
                ~F.regexp_extract("source_file", _BATCH_NAME_PATTERN, 1).isin(
                    incomplete
                )
            )
            if incomplete
            else df
        )

    def _batches(self, state: str) -> set[str]:
        return {
            name.removesuffix(state)
            for name in self._root.list(_BATCHES)
            if name.endswith(state)
        }

    def _read(
        self, reader: DataFrameReader, locations: Sequence[str], schema_ddl: str
    ) -> DataFrame:
        if not locations:
            return create_empty_df(self.spark, f"{schema_ddl}, source_file string")
        df = reader.option("recursiveFileLookup", True).load(
            [without_wildcards(path) for path in locations]
        )
        return self._with_source_file(df)

    def _with_source_file(self, df: DataFrame) -> DataFrame:
        path = F.col("_path")
        root = self._root.absolute_path().rstrip("/")
        relative_path = F.substr(
            path, F.instr(path, f"{root}/bronze/") + len(f"{root}/")
        )
        folder = F.split_part(path, F.lit("/"), F.lit(-2))
        decoded_path = _unescape(F.substr(folder, F.lit(len(_PARTS_FOLDER_PREFIX) + 1)))
        source_file = F.when(
            folder.startswith(_PARTS_FOLDER_PREFIX), decoded_path
        ).otherwise(relative_path)
        with_path_df = df.withColumn("_path", _unescape(F.col("_metadata.file_path")))
        with_source_df = with_path_df.withColumn("source_file", source_file).drop(
            "_path"
        )
        if not self._root.exists(_PATHS_TABLE):
            return with_source_df
        lookup_path = without_wildcards(f"{self._root.path}/{_PATHS_TABLE}/rows")
        hashed_df = (
            self.spark.read.schema("source_file string, path string")
            .parquet(lookup_path)
            .toDF("source_file", "_path")
        )
        resolved_df = with_source_df.join(
            broadcast_if_small(hashed_df.distinct()), "source_file", "left"
        )
        return resolved_df.withColumn(
            "source_file", F.coalesce(path, "source_file")
        ).select(with_source_df.columns)
