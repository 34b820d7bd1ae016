"""Report snapshots stored by run date."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructField, StructType

from vouchbook.storage.files import Folder, write_with_metrics
from vouchbook.storage.versions import VersionedFolder


class Snapshots:
    """Stores one versioned folder per run date, with one Parquet table per report.

    A date's reports are published atomically. Republishing a date replaces its entire snapshot,
    even if the new reports are empty, and leaves other dates unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = Folder(spark, root)

    def publish(self, as_of: date, reports: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write the reports, preserving row order, and return their row counts."""
        row_counts = {}
        with self.folder(as_of).replacing(reports=list(reports)) as path:
            for name, report_df in reports.items():
                snapshot_df = report_df.select(lit(as_of).alias("as_of"), "*")
                row_counts[name] = write_with_metrics(snapshot_df, f"{path}/{name}")[
                    "rows"
                ]
        return row_counts

    def folder(self, as_of: date) -> VersionedFolder:
        """Return the versioned folder for a run date."""
        return VersionedFolder(self._spark, self._root.path(as_of.isoformat()))

    def is_finished(self, as_of: date, report: str) -> bool:
        """Return whether the report has been fully published for the date."""
        return self._location(as_of, report) is not None

    def read(
        self, report: str, schema: StructType, as_of: date | None = None
    ) -> DataFrame:
        """Read a report for one run date or all published dates, with ``as_of`` as first column."""
        locations = (
            self._location(day, report) for day in ([as_of] if as_of else self._dates())
        )
        snapshot_schema = StructType([StructField("as_of", DateType()), *schema])
        return self._spark.read.schema(snapshot_schema).parquet(
            *filter(None, locations)
        )

    def _dates(self) -> list[date]:
        names = (
            name
            for name in self._root.names()
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        )
        return [date.fromisoformat(name) for name in names]

    def _location(self, as_of: date, report: str) -> str | None:
        folder = self.folder(as_of)
        version = folder.latest()
        if version is None or report not in version.notes["reports"]:
            return None
        return folder.path(f"{version.parts[0]}/{report}")
