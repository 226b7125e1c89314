"""Utilities for distributing this library to executors and accessing shared storage from Python tasks."""

import io
import re
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from lakestar.llm.arrays import SLICE_BYTES
from lakestar.sources.files import Folder
from lakestar.sources.scratch import create_scratch_folder

_PACKAGE_NAME = "lakestar"
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-tasks.zip"
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_distribution_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers and limit the Arrow batch size.

    Spark's default batch size is up to 64 MB, and both the JVM and the worker hold several copies of each batch. A
    batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    with _distribution_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        folder = Folder(spark, create_scratch_folder(spark))
        folder.create_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def resolve_output_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a fully qualified folder. Raises ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, Folder(spark, path).location())
    if folder.list():
        raise FileExistsError(f"{path} is not empty")
    return folder


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL)
    return (
        (LocalFileSystem(), local_match[1])
        if local_match
        else FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))
    )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path`` on success.

    A failed task leaves no visible partial file, and a retry writes the same file again.
    """
    fs, target_path = _resolve_filesystem(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, file_path = _resolve_filesystem(path)
    return fs.open_input_file(file_path)


def read_rows(path: str) -> list[dict]:
    """Read all rows of a small Parquet folder. Returns an empty list if the folder does not exist."""
    fs, folder = _resolve_filesystem(path)
    entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    rows = []
    for entry in entries:
        if entry.extension == "parquet":
            with parquet.ParquetFile(entry.path, filesystem=fs) as parquet_file:
                rows += parquet_file.read(use_threads=False).to_pylist()
    return rows
