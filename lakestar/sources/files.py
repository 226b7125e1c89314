"""File system utilities for any storage Spark is configured to use: local, HDFS or an object store."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES = 64 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a recursive file stream reader that processes a backlog in micro-batches of about ``batch_bytes``."""
    # Without a large maxFileAge, files copied in with an old modification time would be skipped.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A Hadoop file system folder, which need not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def location(self) -> str:
        """Return the fully qualified path, with scheme and host, which resolves identically in every application."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._fs.makeQualified(self._resolve("")).toUri().getPath()

    def exists(self, name: str = "") -> bool:
        """Return whether a file or subfolder exists. Checks this folder if ``name`` is omitted."""
        return self._fs.exists(self._resolve(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the context exits."""
        path = self.make_temporary(prefix)
        hadoop_path = self._path_class(path)
        try:
            yield path
        finally:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Raises ``FileExistsError`` if the target already exists."""
        destination = self._resolve(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target} exists already")
        if not self._fs.exists(destination.getParent()):
            self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._resolve(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing to a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)


class Journal:
    """An append-only log of versioned JSON entries in a folder. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version, or 0 if the journal is empty.

        Versions are contiguous, so an exponential search finds the latest without listing years of entries.
        """
        low, high = 0, 1
        while self._has(high):
            low, high = high, 2 * high
        return low + bisect_left(
            range(low + 1, high), True, key=lambda version: not self._has(version)
        )

    def read(self, version: int) -> Any:
        """Read the entry for the given version."""
        return json.loads(self._folder.read_text(self._name(version)))

    def add(self, version: int, entry: Any) -> None:
        """Commit the next entry. Raises ``FileExistsError`` if another writer has already committed that version."""
        self._folder.create_text(self._name(version), json.dumps(entry))

    def _has(self, version: int) -> bool:
        return self._folder.exists(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
