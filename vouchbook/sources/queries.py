"""Predefined import queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.operators.joins import union_by_name
from vouchbook.sources.tables import read_table
from vouchbook.sources.text_import import import_lines, read_accepted, read_quarantine
from vouchbook.storage.scratch import new_temp_path


def typed_reward_import(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Import raw text entries and return each line's parsed values and validation result."""
    output = output or new_temp_path(spark, "import")
    import_lines(read_table(spark, source, "reward_dump"), output, strict)
    return union_by_name(
        read_accepted(spark, output), read_quarantine(spark, output)
    ).selectExpr(
        "line_id",
        "order_num",
        "reward_city_id",
        "order_amount",
        "reward",
        "create_time",
        "is_deleted",
        "coalesce(bad_fields, '') AS bad_fields",
        "bad_fields IS NULL AS accepted",
    )
