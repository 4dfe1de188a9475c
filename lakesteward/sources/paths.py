"""Metadata operations on the file systems that Spark itself reads and writes."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import SparkSession

from lakesteward.functions.times import EPOCH


class SharedPath:
    """A path resolved by the session's Hadoop configuration, with the same schemes and credentials as Spark."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute URI, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted child names, except those starting with `_` or `.`. Empty if the directory is missing."""
        fs, path = self._resolve()
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified(self) -> datetime:
        """Return the last modification time in UTC."""
        fs, path = self._resolve()
        return EPOCH + timedelta(
            milliseconds=fs.getFileStatus(path).getModificationTime()
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by writing a temporary file and renaming it."""
        fs, temp_path = (self / f"_{uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"could not publish {name} in {self.uri}")
