"""Streaming alerts for newly active referrers, quick cancellations and sign-up bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    row_number,
    sequence,
    sort_array,
    struct,
)

from vouchbook.functions.periods import interval, month_of
from vouchbook.operators.joins import lookup, union_by_name
from vouchbook.operators.sessions import (
    merge_partial_sessions,
    time_slot,
    build_partial_sessions,
)
from vouchbook.plans.ledger.entries import (
    is_master,
    is_reversal,
    filter_live_rewards,
    filter_new_customer_bookings,
)
from vouchbook.plans.trends.bursts import (
    SESSION_GAP,
    is_burst,
    assign_booking_slots,
    add_invitee_counts,
)
from vouchbook.storage.scratch import ScratchFolder
from vouchbook.streaming.job import StreamJob


class ActiveReferrerStream(StreamJob):
    """Reports when a referrer exceeds the activity threshold for a manager and month.

    Spark's state store counts bookings per invitee; an invitee is new if all their bookings are in
    the current batch. The table stores each group's total and its earliest invitees, which is
    enough to correct ``active_at`` when an entry arrives late.
    """

    keys = ("order_month", "biz_manager", "openid")
    layout = "unix_date(order_month)"

    def transform(self, stream: DataFrame) -> DataFrame:
        user_columns = ("biz_manager", "openid", "invitee_openid")
        bookings = filter_new_customer_bookings(
            stream, self.rules, *user_columns
        ).select(
            month_of(col("create_time")).alias("order_month"),
            *user_columns,
            "create_time",
        )
        return union_by_name(
            bookings, bookings.groupBy(*self.keys, "invitee_openid").count()
        )

    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        keys = list(self.keys)
        invitees = batch.groupBy(*keys, "invitee_openid").agg(
            F.min("create_time").alias("create_time"),
            expr("int(max(count) = count(create_time)) AS acquired"),
        )
        if self.table.version():
            existing = self.table.find(batch.select(keys).distinct())
            earliest = existing.select(*keys, inline("earliest"))
            invitees = union_by_name(
                invitees, earliest, existing.select(*keys, "acquired")
            )
        counts = invitees.groupBy(keys).agg(F.sum("acquired").alias("acquired"))
        self.table.update(
            counts.join(self._earliest(invitees), keys), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        threshold = self.rules.active_threshold
        active_referrers = self.table.read().where(col("acquired") > threshold)
        active_at = get("earliest", threshold)["create_time"]
        return active_referrers.select(
            *self.keys, active_at.alias("active_at"), "acquired"
        )

    def _earliest(self, invitees: DataFrame) -> DataFrame:
        """Collect the first ``active_threshold + 1`` invitees per group, in time order."""
        window = Window.partitionBy(*self.keys).orderBy("create_time", "invitee_openid")
        sorted_invitees = sort_array(
            collect_list(struct("create_time", "invitee_openid"))
        )
        return (
            invitees.where("invitee_openid IS NOT NULL")
            .groupBy(*self.keys, "invitee_openid")
            .agg(F.min("create_time").alias("create_time"))
            .withColumn("nth", row_number().over(window))
            .where(col("nth") <= self.rules.active_threshold + 1)
            .groupBy(*self.keys)
            .agg(sorted_invitees.alias("earliest"))
        )


class QuickCancellationStream(StreamJob):
    """Joins each booking to reversals of the same order within the following seven days.

    A pair is appended once both entries have arrived, regardless of arrival order.
    The join key is order and week, so entries far apart in time are never compared.
    """

    memory_layout = "week"
    within = timedelta(days=7)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_booking = is_master(self.rules)
        is_cancellation = is_reversal(self.rules)
        return (
            filter_live_rewards(stream, "order_num", "create_time")
            .where(is_booking | is_cancellation)
            .withColumns(
                {
                    "week": time_slot("create_time", self.within),
                    "is_booking": is_booking,
                }
            )
            .select(
                "order_num",
                "week",
                "is_booking",
                "reward_id",
                "create_time",
                "openid",
                "reward",
            )
        )

    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.remember(batch, batch_id)
        weeks = batch.selectExpr("explode(sequence(week - 1, week + 1)) AS week")
        candidates = self.memory.read(near=weeks)
        prior_candidates = candidates.where(col("batch_id") < batch_id)
        pairs = union_by_name(
            self._pairs(batch, candidates), self._pairs(prior_candidates, batch)
        )
        self.table.update(pairs, batch_id=batch_id)

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the bookings in ``left_df`` to their reversals in ``right_df``."""
        bookings = left_df.where("is_booking").withColumnsRenamed(
            {"reward_id": "master_id", "create_time": "booked_at"}
        )
        reversals = right_df.where("NOT is_booking").selectExpr(
            "order_num",
            "explode(array(week - 1, week)) AS week",
            "reward_id AS reversal_id",
            "create_time AS reversed_at",
        )
        delay = col("reversed_at") - col("booked_at")
        pairs = lookup(bookings, reversals, ["order_num", "week"], "inner")
        return pairs.where(
            delay.between(interval(timedelta()), interval(self.within))
        ).select(
            "master_id",
            "reversal_id",
            "order_num",
            "openid",
            "reward",
            "booked_at",
            "reversed_at",
        )


class BurstStream(StreamJob):
    """Sessionizes each referrer's bookings and reports the sessions that are bursts.

    Spark's session windows require a watermark and process a key's events in one task, so sessions
    are stored in a table instead. A batch rewrites only the sessions it starts, extends or merges.
    """

    keys = ("openid", "started_at")
    layout = "xxhash64(openid)"
    memory_layout = "slot"

    def transform(self, stream: DataFrame) -> DataFrame:
        return assign_booking_slots(stream, self.rules)

    def store(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.remember(batch, batch_id)
        partials = build_partial_sessions(batch, "openid", "create_time", SESSION_GAP)
        if self.table.version():
            partials = union_by_name(
                partials, self.table.find(batch.select("openid").distinct())
            )
        # New partial sessions have a slot; for stored sessions it is null.
        sessions = merge_partial_sessions(
            partials,
            "openid",
            SESSION_GAP,
            expr("count(slot) > 0 AS has_changed"),
            expr("collect_list(if(slot IS NULL, started_at, NULL)) AS replaced"),
        )
        changed_sessions = scratch.stage(
            sessions.where("has_changed").drop("has_changed")
        ).rows
        slots = sequence(
            time_slot("started_at", SESSION_GAP), time_slot("ended_at", SESSION_GAP)
        )
        bookings = self.memory.read(
            near=changed_sessions.select(explode(slots).alias("slot"))
        )
        self.table.update(
            add_invitee_counts(changed_sessions.drop("replaced"), bookings),
            cleared=changed_sessions.select(
                "openid", explode("replaced").alias("started_at")
            ),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().where(is_burst())
