"""Streaming views over the ledger's change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vouchbook.functions.periods import day_of, hour_of
from vouchbook.jobs.detail_store import DetailStore
from vouchbook.jobs.live_report import LiveCityReport
from vouchbook.operators.joins import union_by_name
from vouchbook.plans.ledger.entries import is_live
from vouchbook.plans.reports.managers import KPI_INPUT_COLUMNS
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import ScratchFolder
from vouchbook.streaming.job import StreamJob, deduplicate_changes


class HourlyActivityStream(StreamJob):
    """Counts changes by hour and type to reveal spikes in deletions and backdated entries."""

    reads = "reward_changes"
    keys = ("hour_start", "change_type")
    layout = "unix_date(date(hour_start))"
    memory_layout = "change_id"

    def transform(self, stream: DataFrame) -> DataFrame:
        is_backdated = day_of(col("create_time")) < day_of(col("changed_at"))
        return stream.select(
            "change_id",
            hour_of(col("changed_at")).alias("hour_start"),
            "change_type",
            lit(1).alias("changes"),
            ((col("change_type") != "delete") & ~is_live())
            .cast("int")
            .alias("not_live"),
            is_backdated.eqNullSafe(True).cast("int").alias("backdated"),
            col("create_time").alias("oldest_entry_at"),
        )

    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        keys = list(self.keys)
        self.remember(deduplicate_changes(batch, self.memory), batch_id)
        partials = self.memory.read().where(col("batch_id") == batch_id)
        if self.table.version():
            partials = union_by_name(
                partials, self.table.find(partials.select(keys).distinct())
            )
        hourly_totals = partials.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in ("changes", "not_live", "backdated")),
            F.min("oldest_entry_at").alias("oldest_entry_at"),
        )
        self.table.update(hourly_totals, batch_id=batch_id)


class CitySummaryStream(StreamJob):
    """Publishes the city report on startup and after every batch of changes.

    Only the orders affected by a batch are reconciled again, and only their deltas are applied
    to the report's aggregates. The job can be restarted on the same folder with the next run date.
    """

    reads = "reward_changes"
    scans_history = True

    def __init__(
        self, tables: Tables, output: str, rules: Rules = DEFAULT_RULES, *, as_of: date
    ) -> None:
        super().__init__(tables, output, rules)
        self._detail = DetailStore(tables, output, KPI_INPUT_COLUMNS, rules)
        self._report = LiveCityReport(self._detail, output, as_of)
        self._detail.followers.append(self._report.follow)

    def prepare(self) -> None:
        self._detail.initialise()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        # Applying a batch is idempotent, so its id does not need to be recorded.
        self._detail.apply(reward_changes=batch)

    def result(self) -> DataFrame:
        return self._report.read()
