"""Helpers for building test tables and comparing results with their reference SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from vouchbook.definitions import build_definition_sql
from vouchbook.sources.schemas import SCHEMAS
from vouchbook.storage.versions import Version, VersionedFolder

# Disable partition coalescing so that small inputs span many tasks, as a large table would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Also disable broadcast joins and lower the skew thresholds so that a few rows count as a hot key.
FORCE_SHUFFLE_CONF = {
    **NO_COALESCE_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_ledger_entry(
    reward_id: int, time: str | datetime | None = "2024-03-10", **overrides: Any
) -> dict:
    """Build a ledger row, by default a non-deleted new-customer booking with a unique order."""
    return {
        "reward_id": reward_id,
        "order_num": f"order{reward_id}",
        "openid": "ref1",
        "invitee_openid": f"customer{reward_id}",
        "biz_manager": "mgr1",
        "reward_city_id": 4,
        "order_amount": 12345,
        "reward": 500,
        "create_time": datetime.fromisoformat(time) if isinstance(time, str) else time,
        "order_type": "COMMON",
        "channel_level": "gold",
        "record_type": "master",
        "status": "paid",
        "adjust_reasons": None,
        "is_deleted": 0,
        **overrides,
    }


def make_change_record(
    change_id: int, change_type: str, changed_at: str, row: Mapping[str, Any]
) -> dict:
    """Build a change feed record."""
    timestamp = datetime.fromisoformat(changed_at)
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": timestamp,
        **row,
    }


def create_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from dicts or tuples, using the named input table's schema."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, source: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in the source folder."""
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(actual) == expected_rows


def assert_matches_reference(
    actual: DataFrame | pa.Table, name: str, source: str
) -> None:
    """Assert that the result matches the named reference SQL run on the same tables."""
    assert_same_rows(actual, run_sql(build_definition_sql(name), source))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select(spark_partition_id()).toArrow()[0]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_query_shuffles(df: DataFrame) -> list[tuple[float, str]]:
    """Execute the query and return the approximate row count and columns of each shuffle."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    columns = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput.*?: (.*)", plan))
    stages = re.findall(r"ShuffleQueryStage \((\d+)\), .*rowCount=([\d.E+]+)", plan)
    return [(float(row_count), columns[node_id]) for node_id, row_count in stages]


def get_write_shuffles(action: Callable[[], Any]) -> list[tuple[float, str]]:
    """Run ``action`` and return the shuffle row counts and columns for all its Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_and_write(writer, path):
        shuffles.extend(get_query_shuffles(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        action()
    return shuffles


class Stopped(Exception):
    """Raised to simulate a crash or node failure."""


@contextmanager
def stopping_at_commit(
    folder_name: str, after: bool = False, spared: int = 0
) -> Iterator[None]:
    """Inject a failure just before, or just after, a commit to a folder with the given name.

    The first ``spared`` matching commits succeed.
    """
    original_commit = VersionedFolder.commit
    commit_counter = count()

    def commit_with_failure(
        folder: VersionedFolder, *args: Any, **kwargs: Any
    ) -> Version:
        if Path(folder.root).name != folder_name or next(commit_counter) < spared:
            return original_commit(folder, *args, **kwargs)
        if after:
            original_commit(folder, *args, **kwargs)
        raise Stopped

    with patch.object(VersionedFolder, "commit", commit_with_failure):
        yield


def prefetch_results(
    request: pytest.FixtureRequest, run: Callable[[Any], Any]
) -> dict[Any, Future]:
    """Call ``run`` concurrently with the ``name`` parameter of each selected test using the fixture.

    Queries on small tables are dominated by single-threaded planning, so this makes the suite
    several times faster.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run, name) for name in names}


def _sort_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        column.name for column in table.schema if not pa.types.is_floating(column.type)
    ]
    return collect_tuples(table.sort_by([(name, "ascending") for name in sort_keys]))
