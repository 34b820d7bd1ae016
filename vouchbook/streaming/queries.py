"""Entry points that replay a stored table through a streaming job and return the result.

If ``output`` is omitted, the replay writes to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vouchbook.functions.periods import DEFAULT_RUN_DATE
from vouchbook.rules import DEFAULT_RULES, Rules
from vouchbook.sources.tables import Tables
from vouchbook.storage.scratch import new_temp_path
from vouchbook.streaming.alerts import (
    ActiveReferrerStream,
    BurstStream,
    QuickCancellationStream,
)
from vouchbook.streaming.feed import CitySummaryStream, HourlyActivityStream
from vouchbook.streaming.job import StreamJob
from vouchbook.streaming.ledger import EnrichedLedgerStream, OrderReconciliationStream


def stream_enriched_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich and append each change feed insert exactly once."""
    return _replay(EnrichedLedgerStream, spark, source, output, rules)


def stream_order_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update each order's reconciliation state as its entries arrive."""
    return _replay(OrderReconciliationStream, spark, source, output, rules)


def stream_city_summary(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_RUN_DATE + timedelta(days=7),
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the city report from the change feed."""
    return _replay(CitySummaryStream, spark, source, output, rules, as_of=as_of)


def stream_hourly_ledger_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the change feed by hour, including deletes and changes to earlier days."""
    return _replay(HourlyActivityStream, spark, source, output, rules)


def stream_active_referrer_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the time at which each referrer crossed the monthly activity threshold."""
    return _replay(ActiveReferrerStream, spark, source, output, rules)


def stream_quick_cancellations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match bookings to the reversals that follow within seven days."""
    return _replay(QuickCancellationStream, spark, source, output, rules)


def stream_acquisition_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect sessions in which one referrer signed up more than three customers."""
    return _replay(BurstStream, spark, source, output, rules)


def _replay(
    job: type[StreamJob],
    spark: SparkSession,
    source: str,
    output: str | None,
    rules: Rules,
    **settings: date,
) -> DataFrame:
    output = output or new_temp_path(spark, "stream")
    return job(Tables.from_parquet(spark, source), output, rules, **settings).replay(
        source
    )
