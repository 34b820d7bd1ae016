"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def write_with_metrics(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None, **metrics: str
) -> dict[str, int]:
    """Write Parquet to a new path; return the ``rows`` count and SQL metrics from the same pass."""
    observation = Observation()
    exprs = (
        expr(sql).alias(name) for name, sql in {"rows": "count(*)", **metrics}.items()
    )
    rows.observe(observation, *exprs).write.options(**options or {}).parquet(path)
    return observation.get


class Folder:
    """A folder on a Hadoop file system, which is resolved from the path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.holds(""):
            return []
        return sorted(
            item.getPath().getName() for item in self._files.listStatus(self._entry(""))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))


class ManagedFolder(Folder):
    """A new, uniquely named folder. The library never deletes files outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry, or the whole folder if no name is given."""
        self._files.delete(self._entry(name), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._files.deleteOnExit(self._entry(""))
