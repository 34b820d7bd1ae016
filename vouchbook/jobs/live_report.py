"""Incrementally maintained city report, updated from each batch of changes to the stored detail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit, when

from vouchbook.functions.periods import ONE_DAY, date_range_inclusive, day_of
from vouchbook.jobs.detail_store import DetailStore
from vouchbook.operators.grouping import aggregate_measures
from vouchbook.plans.ledger.entries import acquired_invitee
from vouchbook.plans.ledger.reconciliation import filter_in_scope
from vouchbook.plans.reports.managers import (
    city_summary,
    compute_manager_kpis,
    get_report_periods,
)
from vouchbook.storage.keyed import KeyedTable
from vouchbook.storage.versions import publish, read_published

# Cluster the counts by day. All-time manager/city counts have a null day and sort first.
_LAYOUT_EXPR = "coalesce(unix_date(day), -1000000)"


class LiveCityReport:
    """Publishes the city report for a run date after each ``DetailStore`` batch.

    Maintains two kinds of signed counts: all-time rows per manager and city, used to assign each
    manager a city, and daily activity. A batch adds the new rows of its entries and retracts the
    old ones. The report then reads only the all-time counts and the days it covers. The counts do
    not depend on the run date, so the same folder can be reused for the next one.
    """

    def __init__(self, store: DetailStore, root: str, as_of: date) -> None:
        self._store = store
        self._spark = store.tables.spark
        self._as_of = as_of
        self._summary = f"{root}/summary"
        self._tallies = KeyedTable(
            self._spark, f"{root}/tallies", layout=_LAYOUT_EXPR, summed="copies"
        )
        self._published_version = None

    def read(self) -> DataFrame:
        """Read the latest published report."""
        return read_published(self._spark, self._summary)

    def follow(self) -> None:
        """Sync the counts and the report with the store; a callback for its ``followers``."""
        detail_table = self._store.table
        synced_version = self._tallies.progress().get("detail_version")
        version = detail_table.version()
        if synced_version != version:
            delta_df = self._tallied(self._signed_rows(synced_version))
            self._tallies.update(delta_df, detail_version=version)
        if self._published_version != version:
            publish(self._report(), self._summary, as_of=self._as_of.isoformat())
            self._published_version = version

    def _signed_rows(self, synced_version: int | None) -> DataFrame:
        """Return the detail's delta since ``synced_version``, negating ``copies`` on old rows."""
        detail_table = self._store.table
        if synced_version is None:
            return detail_table.read()
        if synced_version == detail_table.version() - 1:
            old_df = detail_table.find(detail_table.last_keys(), synced_version)
            new_df = detail_table.written_since(synced_version)
        else:
            old_df = detail_table.read(synced_version)
            new_df = detail_table.read()
        return new_df.union(old_df.withColumn("copies", -col("copies")))

    def _tallied(self, df: DataFrame) -> DataFrame:
        """Aggregate all rows into manager/city counts, and timestamped rows into daily activity."""
        days = array_distinct(array(day_of(col("ordered_at")), lit(None)))
        exploded_df = df.where("manager_name IS NOT NULL").withColumn(
            "day", explode(days)
        )
        is_activity = col("day").isNotNull()
        counts_df = exploded_df.select(
            "day",
            "manager_name",
            "referrer_city",
            when(is_activity, col("referrer_id")).alias("referrer_id"),
            when(is_activity, acquired_invitee(self._store.rules)).alias("invitee_id"),
            when(is_activity, col("billing_type")).alias("billing_type"),
            "copies",
        )
        return aggregate_measures(counts_df, copies=F.sum("copies")).where(
            "copies != 0"
        )

    def _report(self) -> DataFrame:
        start_date = min(
            period.start for period in get_report_periods(self._as_of).values()
        )
        days = lit([None, *date_range_inclusive(start_date, self._as_of - ONE_DAY)])
        counts_df = self._tallies.read(
            near=self._spark.range(1).select(explode(days).alias("day"))
        )
        detail_df = counts_df.withColumns(
            {
                "ordered_at": col("day").cast("timestamp_ntz"),
                "copies": expr("if(day IS NULL, copies, 0)"),
            }
        )
        in_scope_df = filter_in_scope(detail_df, self._store.tables.city_rules)
        return city_summary(
            compute_manager_kpis(in_scope_df, self._as_of, self._store.rules)
        )
