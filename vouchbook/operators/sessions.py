"""Sessionisation: group each key's events into sessions separated by an inactivity gap.

Time is bucketed into slots as long as the gap, so events in the same slot always share a session.
Events are pre-aggregated by slot, leaving at most one row per key and slot for the window function.
Window size is therefore bounded by the time range rather than by the key's event volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    sequence,
)

from vouchbook.functions.periods import interval, midnight, seconds_between
from vouchbook.operators.joins import lookup


def time_slot(time_col: str, gap: timedelta) -> Column:
    """Return the index of the ``gap``-sized slot that contains the timestamp."""
    seconds = floor(seconds_between(midnight(date.min), col(time_col))).cast("long")
    return floor(seconds / gap.total_seconds())


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events by key and slot to ``started_at``, ``ended_at`` and an ``entries`` count."""
    return events.groupBy(key, time_slot(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        count("*").alias("entries"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", col("started_at") - prev_max_end > interval(gap)
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("entries").alias("entries"),
            *aggregates,
        )
        .drop("session")
    )


def count_distinct_per_session(
    sessions: DataFrame,
    events: DataFrame,
    key: str,
    value_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each session's distinct count of ``value_col``. ``events`` needs a ``slot`` column."""
    covered_slots = explode(
        sequence(time_slot("started_at", gap), time_slot("ended_at", gap))
    )
    session_slots = sessions.select(key, "started_at", covered_slots.alias("slot"))
    counts = (
        lookup(events, session_slots, [key, "slot"], "inner")
        .groupBy(key, "started_at")
        .agg(count_distinct(value_col).alias(output_col))
    )
    return sessions.join(counts, [key, "started_at"], "left").fillna(0, [output_col])
