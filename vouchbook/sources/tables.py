"""Input tables used by plans and jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from vouchbook.sources.schemas import SCHEMAS, validate_schema, conform_to_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema.

    The stored schema is validated first. Otherwise a missing column would be
    read as nulls, and the reports would silently show zeros.
    """
    path = f"{folder}/{name}.parquet"
    validate_schema(spark.read.parquet(path).schema, SCHEMAS[name], path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The programme's input tables. Each is loaded lazily, so a job needs only those it reads."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Return tables backed by ``<folder>/<name>.parquet``."""
        return cls(spark, lambda name: read_table(spark, folder, name))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        validated = {
            name: conform_to_schema(df, SCHEMAS[name], name)
            for name, df in overrides.items()
        }
        return Tables(
            self.spark,
            lambda name: validated[name] if name in validated else self._open(name),
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return any table by name, such as one of the ``LOOKUP_FEEDS``."""
        return self._open(name)

    @property
    def rewards(self) -> DataFrame:
        """The reward ledger: one row per entry, one or more entries per order."""
        return self._open("rewards")

    @property
    def reward_changes(self) -> DataFrame:
        """The ledger's change feed: inserts, updates and deletes, ordered by ``change_id``."""
        return self._open("reward_changes")

    @property
    def reward_dump(self) -> DataFrame:
        """Additional ledger entries delivered as raw text."""
        return self._open("reward_dump")

    @property
    def users(self) -> DataFrame:
        """Accounts of invitees, referrers and managers."""
        return self._open("users")

    @property
    def referrers(self) -> DataFrame:
        """Programme sign-ups, with home city and sign-up time."""
        return self._open("referrers")

    @property
    def cities(self) -> DataFrame:
        """City names by id."""
        return self._open("cities")

    @property
    def city_rules(self) -> DataFrame:
        """Rules that charge a city's costs to another or exclude its referrers from reports."""
        return self._open("city_rules")

    @property
    def override_orders(self) -> DataFrame:
        """Manually settled orders, for which the latest entry takes precedence."""
        return self._open("override_orders")

    @property
    def manager_roster(self) -> DataFrame:
        """Names of the managers shown on the scorecard."""
        return self._open("manager_roster")
