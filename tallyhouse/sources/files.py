"""Directory utilities and versioned JSON records on any Hadoop-compatible file system."""

import json
import time
import uuid
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. Nothing was changed, so retry the job."""


class Folder:
    """A directory on HDFS, an object store or local disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default scheme and host for a bare path."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._root).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was published by another writer"
            )

    def date_in_name_order(self) -> None:
        """Set increasing modification times so that a stream reads the files in name order."""
        now_millis = int(time.time() * 1000)
        for index, name in enumerate(self.names()):
            self._fs.setTimes(self._child(name), now_millis + index, -1)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str):
        super().__init__(spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


class Record:
    """A small versioned JSON document. Each write adds a numbered file; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its content, or (0, {}) if nothing has been written."""
        # Versions are contiguous, so exponential search avoids listing a long version history.
        version, step = 0, 1
        while step:
            if self._folder.has(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, self.read(version) if version else {}

    def read(self, version: int | None = None) -> dict:
        """Return the content at `version`, defaulting to the latest."""
        if version is None:
            return self.latest()[1]
        return json.loads(self._folder.read_text(_file_name(version)))

    def write(self, content: dict, after_version: int | None = None) -> None:
        """Commit `content` as a new version. Fail if `after_version` is given but is now stale."""
        version = self.latest()[0] if after_version is None else after_version
        self._folder.publish(
            _file_name(version + 1), json.dumps(content, default=str).encode()
        )


class PendingWrite(NamedTuple):
    record: "Record | DraftRecord"
    version: int
    content: dict


class DraftRecord:
    """A record wrapper that buffers writes in `pending_writes` instead of committing them."""

    def __init__(
        self, record: "Record | DraftRecord", pending_writes: list[PendingWrite]
    ):
        self.path = record.path
        self._record = record
        self._held = pending_writes

    def _own(self) -> dict[int, dict]:
        return {w.version: w.content for w in self._held if w.record.path == self.path}

    def latest(self) -> tuple[int, dict]:
        return max(self._own().items(), default=None) or self._record.latest()

    def read(self, version: int | None = None) -> dict:
        if version is None:
            return self.latest()[1]
        pending = self._own()
        return pending[version] if version in pending else self._record.read(version)

    def write(self, content: dict, after_version: int | None = None) -> None:
        version = self.latest()[0] if after_version is None else after_version
        round_tripped_content = json.loads(json.dumps(content, default=str))
        self._held.append(
            PendingWrite(self._record, version + 1, round_tripped_content)
        )


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
