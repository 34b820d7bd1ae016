"""Intermediate results that survive executor loss.

They are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import itertools
import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vouchbook.storage.files import ManagedFolder, write_with_metrics


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vouchbook-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for use when no output path is given."""
    return ManagedFolder(spark, get_checkpoint_folder(spark), prefix).root


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, for plans that reuse it."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class StagedTable:
    """A table in a ``ScratchFolder``, with the metrics collected during the write."""

    rows: DataFrame
    counts: dict[str, int]
    name: str


class ScratchFolder:
    """A staging folder for the intermediate results of a loop or batch, deleted on context exit.

    Unlike a checkpoint, a staged table has accurate size statistics for planning downstream joins,
    and it can be deleted as soon as it is no longer needed.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_folder(spark), prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def stage(
        self, rows: DataFrame, replaces: StagedTable | None = None, **metrics: str
    ) -> StagedTable:
        """Write a DataFrame and read it back, collecting the ``rows`` count and SQL metrics."""
        name = f"step-{next(self._numbers)}"
        metric_values = write_with_metrics(rows, self._folder.path(name), **metrics)
        if replaces is not None:
            self._folder.remove(replaces.name)
        staged_df = self._spark.read.schema(rows.schema).parquet(
            self._folder.path(name)
        )
        return StagedTable(staged_df, metric_values, name)
