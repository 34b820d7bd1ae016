"""Backfill of the city report over a range of run dates."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql.functions import col

from vouchbook.functions.periods import date_range_inclusive
from vouchbook.plans.reports.managers import city_summary
from vouchbook.plans.trends.kpi_history import compute_kpis_for_dates
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import checkpoint
from vouchbook.storage.snapshots import Snapshots

log = logging.getLogger(__name__)


def backfill_city_summary(
    tables: Tables,
    snapshots: Snapshots,
    first: date,
    last: date,
    rules: Rules = DEFAULT_RULES,
) -> list[date]:
    """Backfill the unfinished run dates from ``first`` to ``last``, inclusive, and return them.

    All dates are computed in one pass over the ledger and then committed individually. Rerunning
    after an interruption skips the committed dates and retries the one that was being written.
    """
    pending_dates = [
        as_of
        for as_of in date_range_inclusive(first, last)
        if not snapshots.is_finished(as_of, "city_summary")
    ]
    if pending_dates:
        summaries_df = checkpoint(
            city_summary(
                compute_kpis_for_dates(tables, pending_dates, rules), ["as_of"]
            )
        )
        for as_of in pending_dates:
            summary_df = summaries_df.where(col("as_of") == as_of).drop("as_of")
            row_counts = snapshots.publish(as_of, {"city_summary": summary_df})
            log.info("%s: published %s", as_of, row_counts)
    return pending_dates
