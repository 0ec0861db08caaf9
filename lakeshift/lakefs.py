"""Listing and moving lake paths through Hadoop's FileSystem, so object stores work too.

Only metadata calls run here, on the driver; rows never pass through it.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    is_dir: bool
    size: int


def is_hidden(name: str) -> bool:
    """Names Spark's readers skip: markers, checksums and attempt directories."""
    return name.startswith("_") or name.startswith(".")


class LakeFS:
    """Thin access to ``org.apache.hadoop.fs.FileSystem`` for existence checks and listings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looked up once: finding a class by its name asks the JVM once for every part of the name.
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def listing(self, path: str) -> list[Entry]:
        """Direct children of a directory; empty if it does not exist."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return [
            Entry(status.getPath().getName(), bool(status.isDirectory()), int(status.getLen()))
            for status in fs.listStatus(p)
        ]

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def renames_in_place(self, path: str) -> bool:
        """Whether a rename only changes a name here; object stores copy the data instead."""
        return self._fs(path).getUri().getScheme() in ("file", "hdfs", "viewfs")

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def write_text(self, path: str, text: str) -> None:
        """Create a small file (a ledger record) in one call; fails if it exists."""
        fs = self._fs(path)
        stream = fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def create_exclusively(self, path: str) -> bool:
        """Create an empty file; false if it exists. Of several callers at once, one succeeds."""
        fs = self._fs(path)
        try:
            if fs.getUri().getScheme() == "file":  # Hadoop's own create only looks first and then writes
                self._jvm.java.nio.file.Files.createFile(self._jvm.java.io.File(self._path(path).toUri().getPath()).toPath(), self._no_attributes())
            else:
                fs.create(self._path(path), False).close()
        except Py4JJavaError as exc:
            if "AlreadyExists" in exc.java_exception.getClass().getName():
                return False
            raise
        return True

    def _no_attributes(self):
        kind = self._jvm.java.nio.file.attribute.FileAttribute
        return self._gateway.new_array(kind, 0)

    def touch(self, path: str) -> None:
        """Write a small file anew, so that its time is the storage's present; fails if it is gone."""
        fs = self._fs(path)
        fs.getFileStatus(self._path(path))
        stream = fs.create(self._path(path), True)
        stream.write(bytearray(b"."))
        stream.close()

    def modified(self, path: str) -> dict[str, int]:
        """When each file of a directory was last written, in milliseconds of the storage's clock."""
        return {s.getPath().getName(): int(s.getModificationTime()) for s in self._fs(path).listStatus(self._path(path))}

    def delete_own(self, path: str) -> None:
        """Remove a scratch path that the caller created earlier in the same run."""
        self._fs(path).delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(p.getFileSystem(self._conf).makeQualified(p).toString())
