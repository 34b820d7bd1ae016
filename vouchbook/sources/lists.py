"""Build rule tables from short lists, for teams that keep them in settings instead of tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from vouchbook.sources.schemas import SCHEMAS


def tables_from_lists(
    spark: SparkSession,
    override_orders: Collection[str] | None = None,
    manager_roster: Collection[str] | None = None,
    excluded_cities: Collection[str] | None = None,
    charge_to: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Build DataFrames from the given lists, keyed by table name for ``Tables.replacing``.

    ``excluded_cities`` and ``charge_to`` are combined into ``city_rules``.
    """
    rows_by_table = {}
    if override_orders is not None:
        rows_by_table["override_orders"] = zip(override_orders)
    if manager_roster is not None:
        rows_by_table["manager_roster"] = zip(manager_roster)
    if excluded_cities is not None or charge_to is not None:
        excluded = set(excluded_cities or ())
        charge_map = charge_to or {}
        cities = sorted(excluded | charge_map.keys())
        rows_by_table["city_rules"] = [
            (city, charge_map.get(city), city in excluded) for city in cities
        ]
    return {
        name: _create_dataframe(spark, name, rows)
        for name, rows in rows_by_table.items()
    }


def _create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    # Creating the DataFrame through Arrow gives Spark size statistics, so it can be broadcast.
    schema = SCHEMAS[name]
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
