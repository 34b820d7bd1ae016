"""Shared streaming job logic: startup, exactly-once batch writes and replay."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.session import STREAMING_SETTINGS, default_settings
from vouchbook.sources.schemas import SCHEMAS
from vouchbook.sources.tables import Tables, read_table
from vouchbook.storage.keyed import KeyedTable
from vouchbook.storage.scratch import ScratchFolder
from vouchbook.storage.versions import VersionedFolder


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a table in ``output``.

    The checkpoint is stored in the same folder, so a job restarted on that folder resumes where
    it stopped. Batches that Spark retries are detected by the batch id committed with the table.
    """

    #: Name of the stream's source table.
    reads = "rewards"
    #: Upsert key columns; if empty, batches are appended.
    keys: Sequence[str] = ()
    #: Layouts of the output table and of the state table (``memory``); see ``KeyedTable``.
    layout: str | None = None
    memory_layout: str | None = None
    #: Whether a batch may scan all history. If so, a replay's batch count does not grow with input.
    scans_history = False

    def __init__(
        self, tables: Tables, output: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.output = output
        self.rules = rules
        self.table = KeyedTable(self.spark, f"{output}/table", self.keys, self.layout)
        self.memory = KeyedTable(
            self.spark, f"{output}/memory", layout=self.memory_layout
        )

    def prepare(self) -> None:
        """Run any batch setup needed before each start of the stream."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, including any stateful operations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        """Commit one staged micro-batch of ``transform`` output, together with its batch id."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start on any stream with the declared schema. The default trigger is ``availableNow``."""
        self.prepare()
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update" if self.keys else "append")
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**(trigger or {"availableNow": True}))
        )
        with default_settings(self.spark, STREAMING_SETTINGS):
            return writer.start()

    def follow(
        self, landing: str, files_per_batch: int, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming the Parquet files that arrive in the ``landing`` folder."""
        reader = self.spark.readStream.schema(SCHEMAS[self.reads])
        stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        return self.start(stream, **trigger)

    def replay(self, source: str, batches: int = 3) -> DataFrame:
        """Replay the table stored in ``source`` as micro-batches and return the job's result."""
        copy_path = f"{self.output}/landing"
        landing, num_files = _prepare_landing_folder(
            self.spark, source, self.reads, copy_path, batches
        )
        cores = self.spark.sparkContext.defaultParallelism
        max_files = max(num_files // batches, 1)
        # State partitions are never coalesced, so Spark's default partition count rarely fits.
        with default_settings(self.spark, {"spark.sql.shuffle.partitions": str(cores)}):
            query = self.follow(
                landing, max_files if self.scans_history else min(max_files, cores)
            )
        query.awaitTermination()
        return self.result()

    def remember(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently append rows and their ``batch_id`` to ``memory`` for later batches."""
        if batch_id > self.memory.progress().get("batch_id", -1):
            state_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
            self.memory.update(state_df, batch_id=batch_id)

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.progress().get("batch_id", -1):
            # Staging gives the batch size statistics and lets AQE split skewed keys in its joins.
            with ScratchFolder(self.spark, "batch") as scratch:
                self.store(scratch.stage(batch).rows, batch_id, scratch)
        else:
            # Already committed, but Spark only commits its state store if the batch is evaluated.
            batch.write.format("noop").mode("append").save()


def deduplicate_changes(batch: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the batch's distinct changes that are not already in the table.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a change to one task.
    """
    if not table.version():
        return batch.distinct()
    return batch.distinct().join(table.read(near=batch), "change_id", "left_anti")


def _prepare_landing_folder(
    spark: SparkSession, source: str, name: str, copy_path: str, batches: int
) -> tuple[str, int]:
    """Return a folder with the table in enough files for ``batches``, and its file count.

    A micro-batch reads whole files, so a table with too few is first copied into smaller ones.
    """
    df = read_table(spark, source, name)
    if (num_files := len(df.inputFiles())) >= max(batches, 2):
        return f"{source}/{name}.parquet", num_files
    copy_folder = VersionedFolder(spark, copy_path)
    if copy_folder.latest() is None:
        with copy_folder.replacing() as path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(path)
    path = copy_folder.location()
    return path, len(spark.read.schema(df.schema).parquet(path).inputFiles())
