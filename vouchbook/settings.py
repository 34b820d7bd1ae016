"""CLI settings: business rules, rule lists and the source database."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.database import Database, Selection, extracted_tables
from vouchbook.sources.lists import tables_from_lists
from vouchbook.sources.tables import Tables


@dataclass(frozen=True)
class Settings:
    """Job configuration that is independent of the run date."""

    rules: Rules = DEFAULT_RULES
    lists: Mapping[str, Any] = field(default_factory=dict)
    database: Database | None = None
    selections: Mapping[str, Selection] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load a TOML file. The database password comes from the environment variable it names."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if unknown := config.keys() - {"rules", "lists", "database", "tables"}:
            raise ValueError(f"{path}: unknown sections {sorted(unknown)}")
        return cls(
            Rules(**config.get("rules", {})),
            config.get("lists", {}),
            (
                _build_database_config(**config["database"])
                if "database" in config
                else None
            ),
            {
                name: Selection(**options)
                for name, options in config.get("tables", {}).items()
            },
        )

    def tables(
        self, spark: SparkSession, source: str | None, extract_path: str
    ) -> Tables:
        """Load tables from Parquet ``source`` if given, else the database, and apply rule lists."""
        if source is not None:
            tables = Tables.from_parquet(spark, source)
        elif self.database is not None:
            tables = extracted_tables(
                spark, self.database, self.selections, extract_path
            )
        else:
            raise ValueError(
                "give a source folder, or a [database] section in the settings"
            )
        return tables.replacing(**tables_from_lists(spark, **self.lists))


def _build_database_config(
    url: str, password_env: str | None = None, **options: str
) -> Database:
    if password_env is not None:
        options["password"] = os.environ[password_env]
    return Database(url, options)
