"""Archive of the full reconciled detail, partitioned by month and sorted by time."""

from __future__ import annotations

from pyspark.sql.functions import expr

from vouchbook.operators.ordered import number_rows
from vouchbook.plans.ledger.lookups import expand_copies
from vouchbook.plans.ledger.reconciliation import DETAIL_COLUMNS, build_wide_detail
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.versions import publish


def archive_detail(tables: Tables, output: str, rules: Rules = DEFAULT_RULES) -> str:
    """Replace the archive in ``output`` and return the folder that holds its months.

    ``line_no`` runs without gaps through all months. Rows without a time come first, in a month
    named ``undated``.
    """
    detail_df = expand_copies(
        build_wide_detail(tables, [*DETAIL_COLUMNS, "reward_id"], rules)
    )
    month = expr(
        "coalesce(substring_index(string(date(ordered_at)), '-', 2), 'undated')"
    )
    archive_df = (
        number_rows(detail_df, ["ordered_at", "reward_id"], "line_no")
        .withColumn("archive_month", month)
        .sortWithinPartitions("archive_month", "line_no")
    )
    return publish(archive_df, output, ["archive_month"])
