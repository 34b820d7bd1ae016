"""Versioned outputs with atomic replacement.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed rerun
loses both. Instead, this module writes data to a new subfolder, a *part*, and then creates a
numbered commit file. Readers use the latest commit. An interrupted write leaves the previous
version readable, and nothing is ever deleted.

    <root>/_commits/00000001.json
    <root>/part-<id>/...

Each output supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchbook.storage.files import Folder


@dataclass(frozen=True)
class Version:
    """A commit: the parts that make up the output, and the writer's metadata (``notes``)."""

    number: int
    parts: list[str]
    notes: dict[str, Any]


class VersionedFolder(Folder):
    """A folder of parts with a commit log that tracks which are current."""

    def new_part(self) -> str:
        """Return a unique part name. Readers ignore the part until it is committed."""
        return f"part-{uuid.uuid4().hex}"

    def commit(
        self, after: Version | None, parts: Sequence[str], **metadata: Any
    ) -> Version:
        """Commit the parts as a new version. Raise if ``after`` is no longer the latest version."""
        version = Version(after.number + 1 if after else 1, list(parts), metadata)
        self.create_text(_commit_path(version.number), json.dumps(asdict(version)))
        return version

    @contextmanager
    def replacing(self, **metadata: Any) -> Iterator[str]:
        """Yield a new path to write to, and commit it as the output if the block succeeds."""
        base_version = self.latest()
        part = self.new_part()
        yield self.path(part)
        self.commit(base_version, [part], **metadata)

    def location(self) -> str:
        """Return the path written by the last successful ``replacing`` block."""
        return self.path(self.current().parts[0])

    def latest(self) -> Version | None:
        """Return the current version, or None before the first commit."""
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        upper = 1
        while self.holds(_commit_path(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        offset = bisect.bisect(
            candidates, False, key=lambda n: not self.holds(_commit_path(n))
        )
        return self.version(upper // 2 + offset) if upper > 1 else None

    def current(self) -> Version:
        """Return the current version, or raise if nothing has been committed."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def version(self, number: int) -> Version:
        """Read the commit with the given version number."""
        return Version(**json.loads(self.read_text(_commit_path(number))))


def publish(
    df: DataFrame, root: str, partition_by: Sequence[str] = (), **metadata: Any
) -> str:
    """Atomically replace the table in ``root`` with ``df``, and return its Parquet folder."""
    folder = VersionedFolder(df.sparkSession, root)
    with folder.replacing(schema=df.schema.jsonValue(), **metadata) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest table published in ``root``, using the schema it was written with."""
    folder = VersionedFolder(spark, root)
    version = folder.current()
    schema = StructType.fromJson(version.notes["schema"])
    return (
        spark.read.schema(schema)
        .parquet(folder.path(version.parts[0]))
        .select(*schema.names)
    )


def find_unreferenced_parts(spark: SparkSession, root: str) -> list[str]:
    """List the superseded and uncommitted parts of all outputs in and below ``root``.

    A retention job may delete them while no job is writing and no reader uses an old version.
    """
    folder = VersionedFolder(spark, root)
    version, unreferenced = folder.latest(), []
    for name in folder.names():
        if version and name.startswith("part-") and name not in version.parts:
            unreferenced.append(folder.path(name))
        elif not name.startswith(("part-", "_")):
            unreferenced += find_unreferenced_parts(spark, folder.path(name))
    return unreferenced


def _commit_path(number: int) -> str:
    return f"_commits/{number:08}.json"
