"""Predefined estimation and sampling queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.plans.sketches.samples import draw_audit_sample
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables, read_table
from vouchbook.storage.scratch import new_temp_path
from vouchbook.storage.versions import publish, read_published


def manager_audit_sample(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Draw a deterministic sample of each manager's new-customer orders for phone audits."""
    return draw_audit_sample(Tables.from_parquet(spark, source), as_of, rules=rules)
