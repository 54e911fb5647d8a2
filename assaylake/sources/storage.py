"""Directory listings and small metadata files on any Hadoop-compatible file system.

Table data is never read or written here; Spark jobs do that.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from assaylake.concurrency import parallel_for_each


class Folder:
    """A path on HDFS, an object store or the local disk. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> Iterator[str]:
        """Yield child names, skipping hidden entries as Spark does. A missing folder yields nothing."""
        if not self.exists():
            return
        entries = self.file_system.listStatusIterator(self.hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def matches(self, pattern: str) -> Any:
        """Return the file statuses matching a glob under this folder. Taking their ``len`` needs no per-file call."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self.file_system.globStatus(
                Folder(self.spark, f"{escaped_path}/{pattern}").hadoop_path
            )
            or []
        )

    def size_bytes(self) -> int:
        return (
            self.file_system.getContentSummary(self.hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def move_files(self, names: Iterable[str], destination: "Folder") -> None:
        """Move files in parallel, since each move is a copy on an object store."""
        parallel_for_each(lambda name: self.move(name, destination), list(names))

    def move(
        self, name: str, destination: "Folder", new_name: str | None = None
    ) -> None:
        """Move a file from this folder to ``destination``. Raises FileExistsError instead of overwriting."""
        source = self / name
        target = destination / (new_name or name)
        if target.exists():
            raise FileExistsError(target.path)
        destination.create()
        if not self.file_system.rename(source.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, name: str) -> dict[str, Any]:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Atomically write a new single-line JSON file."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self.file_system.create((self / temp_name).hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)


class Journal:
    """An append-only log of sequentially numbered JSON entries. Spark can read the folder as a table."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._seen = 0

    def last_number(self) -> int:
        """Return the 1-based number of the latest entry, or 0 if the journal is empty.

        Entry numbers are contiguous, so an exponential search finds the end of a long journal
        without listing the folder.
        """
        last_seen, step = self._seen, 1
        while step:
            if (self.folder / self._name(last_seen + step)).exists():
                last_seen, step = last_seen + step, step * 2
            else:
                step //= 2
        self._seen = last_seen
        return last_seen

    def entry(self, entry_no: int) -> dict[str, Any]:
        return self.folder.read_json(self._name(entry_no))

    def path(self, entry_no: int) -> str:
        return (self.folder / self._name(entry_no)).path

    def last(self) -> dict[str, Any] | None:
        entry_no = self.last_number()
        return self.entry(entry_no) if entry_no else None

    def write(self, entry_no: int, entry: dict[str, Any]) -> None:
        """Write entry ``entry_no``. Raises FileExistsError if another writer has already written it."""
        self.folder.write_json(self._name(entry_no), entry)

    def append(self, entry: dict[str, Any]) -> None:
        self.write(self.last_number() + 1, entry)

    @staticmethod
    def _name(entry_no: int) -> str:
        return f"{entry_no:010d}.json"
