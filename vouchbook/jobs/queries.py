"""Built-in queries that run jobs over a folder of Parquet tables.

Each query runs a job, then reads back and returns its output. If ``output`` is not given, the job
writes to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.jobs.archive import archive_detail
from vouchbook.jobs.daily_report import prepared_reports, read_reports, run_daily_report
from vouchbook.jobs.display_export import export_reports, read_cells
from vouchbook.jobs.live_report import LiveCityReport
from vouchbook.jobs.version_history import build_version_history
from vouchbook.plans.ledger.lookups import expand_copies
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.schemas import LOOKUP_FEEDS
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import new_temp_path
from vouchbook.storage.versions import publish, read_published


def daily_report_run(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the city, manager and referrer reports for a run date and return their union."""
    output = output or new_temp_path(spark, "reports")
    run_daily_report(Tables.from_parquet(spark, source), output, as_of, rules)
    return read_reports(spark, output, as_of)


def case_blind_daily_report(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job with case-insensitive matching of statuses, codes and order numbers."""
    output = output or new_temp_path(spark, "reports")
    run_daily_report(
        Tables.from_parquet(spark, source), output, as_of, rules, case_blind=True
    )
    return read_reports(spark, output, as_of)


def report_display_export(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the three reports as display-formatted CSV files and return the exported cells."""
    output = output or new_temp_path(spark, "export")
    with prepared_reports(Tables.from_parquet(spark, source), as_of, rules) as (
        _,
        reports,
    ):
        if reports:
            export_reports(spark, reports, output, as_of)
    return read_cells(spark, output, as_of)


def detail_time_ordered_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Archive the reconciled detail by month, sorted by time, and return the numbered rows."""
    output = output or new_temp_path(spark, "archive")
    archive_detail(Tables.from_parquet(spark, source), output, rules)
    return read_published(spark, output).select(
        "line_no",
        "archive_month",
        "reward_id",
        "order_id",
        "ordered_at",
        "reward_amount",
    )


def ledger_version_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the version history of all ledger entries and return its main columns."""
    output = output or new_temp_path(spark, "history")
    tables = Tables.from_parquet(spark, source)
    publish(build_version_history(tables.rewards, tables.reward_changes), output)
    return read_published(spark, output).select(
        "reward_id",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "is_current",
        "order_num",
        "biz_manager",
        "reward",
        "status",
        "is_deleted",
    )
