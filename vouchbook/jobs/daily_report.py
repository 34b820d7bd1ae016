"""Daily job that builds the three reports from the source tables and publishes one snapshot."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from vouchbook.jobs.display_export import export_reports
from vouchbook.operators.joins import union_by_name
from vouchbook.plans.ledger.letter_case import normalise_case
from vouchbook.plans.ledger.reconciliation import build_counted_detail, filter_in_scope
from vouchbook.plans.reports.managers import (
    KPI_COLUMNS,
    city_summary,
    compute_manager_kpis,
    manager_scorecard,
)
from vouchbook.plans.reports.referrers import REFERRER_INPUT_COLUMNS, referrer_report
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.schemas import build_schema
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import ScratchFolder
from vouchbook.storage.snapshots import Snapshots

log = logging.getLogger(__name__)

_KPIS = dict.fromkeys(KPI_COLUMNS, LongType())
REPORT_SCHEMAS = {
    "city_summary": build_schema(city=StringType(), manager_count=LongType(), **_KPIS),
    "manager_scorecard": build_schema(
        city=StringType(), manager_name=StringType(), **_KPIS
    ),
    "referrer_report": build_schema(
        city=StringType(),
        referrer_name=StringType(),
        manager_name=StringType(),
        referrer_created_at=TimestampNTZType(),
        month_acquired=LongType(),
        yd_acquired=LongType(),
        lifetime_acquired=LongType(),
    ),
}


@dataclass(frozen=True)
class RunSummary:
    """A run's output location and the row counts of its reconciled detail and each report."""

    as_of: date
    detail_rows: int
    report_rows: Mapping[str, int]
    location: str | None

    @property
    def published(self) -> bool:
        """Whether the run published a snapshot."""
        return self.location is not None


def run_daily_report(
    tables: Tables,
    output: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    export_to: str | None = None,
    case_blind: bool = False,
) -> RunSummary:
    """Publish the three reports for a run date, replacing any earlier run for that date.

    The ledger is reconciled once and all reports are built from the resulting detail. If it is
    empty, nothing is published, so a broken extract cannot overwrite a valid snapshot. With
    ``export_to``, the reports are also exported there as display-formatted CSV. With
    ``case_blind``, ASCII case is ignored when comparing statuses, codes and order numbers.
    """
    if case_blind:
        tables = normalise_case(tables, rules)
    snapshots = Snapshots(tables.spark, output)
    with prepared_reports(tables, as_of, rules) as (detail_count, reports):
        if not reports:
            return RunSummary(as_of, detail_count, {}, None)
        report_counts = snapshots.publish(as_of, reports)
        if export_to is not None:
            export_reports(tables.spark, reports, export_to, as_of)
    location = snapshots.folder(as_of).location()
    log.info(
        "%s: %d detail rows; published %s in %s",
        as_of,
        detail_count,
        report_counts,
        location,
    )
    return RunSummary(as_of, detail_count, report_counts, location)


@contextmanager
def prepared_reports(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES
) -> Iterator[tuple[int, dict[str, DataFrame]]]:
    """Yield the detail row count and the reports (none if it is 0), valid only in the block."""
    roster_df = tables.manager_roster
    with ScratchFolder(tables.spark, "daily-report") as scratch:
        staged_detail = scratch.stage(
            build_counted_detail(tables, REFERRER_INPUT_COLUMNS, rules),
            copies="sum(copies)",
        )
        if not staged_detail.counts["rows"]:
            log.warning(
                "%s: the reconciled detail is empty; there is nothing to publish", as_of
            )
            yield 0, {}
            return
        in_scope_df = filter_in_scope(staged_detail.rows, tables.city_rules)
        kpis_df = scratch.stage(compute_manager_kpis(in_scope_df, as_of, rules)).rows
        reports = {
            "city_summary": city_summary(kpis_df),
            "manager_scorecard": manager_scorecard(kpis_df, roster_df),
            "referrer_report": referrer_report(in_scope_df, as_of, rules),
        }
        yield staged_detail.counts["copies"], reports


def read_report(
    spark: SparkSession, output: str, report_name: str, as_of: date | None = None
) -> DataFrame:
    """Read a published report for one run date, or for all dates if ``as_of`` is None."""
    return Snapshots(spark, output).read(
        report_name, REPORT_SCHEMAS[report_name], as_of
    )


def read_reports(
    spark: SparkSession, output: str, as_of: date | None = None
) -> DataFrame:
    """Read and union the three published reports, filling missing columns with null."""
    report_dfs = (
        read_report(spark, output, name, as_of).withColumn("report", lit(name))
        for name in REPORT_SCHEMAS
    )
    return union_by_name(*report_dfs).select(
        "as_of",
        "report",
        "city",
        "manager_name",
        "referrer_name",
        "referrer_created_at",
        "manager_count",
        *KPI_COLUMNS,
        "month_acquired",
        "lifetime_acquired",
    )
